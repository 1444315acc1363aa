"""Column expressions that use only Spark's built-in functions. Arguments are column names."""
