"""Column expressions: pure functions from Columns to Columns, evaluated inside Spark's generated code."""
