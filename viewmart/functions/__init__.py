"""Column expressions for parsing, cleaning and date handling."""
