"""Column-expression helpers: parsing, text, time. All are built-in Spark expressions (no UDFs)."""
