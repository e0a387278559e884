"""Column functions. Each takes a column name or a SQL expression and returns a ``Column``."""
