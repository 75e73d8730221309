"""Column expressions for parsing and formatting scalar values."""
