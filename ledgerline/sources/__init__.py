"""Table sources and sinks: parquet inputs, JDBC extracts and the layered store."""
