"""Column expressions for dates and money."""
