"""Column expressions built from native Spark functions (no Python UDFs)."""
