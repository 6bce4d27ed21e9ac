"""End-to-end batch jobs. Each takes ``(spark, tables_dir)`` plus optional parameters and returns a DataFrame."""
