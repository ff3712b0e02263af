"""Column expressions built from Spark built-ins (JVM-side, code-generated)."""
