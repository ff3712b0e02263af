"""DataFrame -> DataFrame operators. They are lazy, never create a session and never write."""
