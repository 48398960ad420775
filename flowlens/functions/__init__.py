"""Column expressions built only from Spark SQL built-ins."""
