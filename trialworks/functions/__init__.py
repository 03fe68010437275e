"""Column expressions (built-in Spark functions) for register text, dates and numbers."""
