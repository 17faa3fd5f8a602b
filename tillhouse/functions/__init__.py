"""Column expressions for parsing, naming, dates and exact decimal measures."""
