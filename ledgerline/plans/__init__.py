"""Jobs over a folder of input tables: each function takes ``(spark, data_dir)`` and
returns the lazily planned result; run plans that write take a store as well."""
