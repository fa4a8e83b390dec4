"""Column expressions built from Spark's built-in functions, so they stay inside generated code."""
