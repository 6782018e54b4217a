"""Column expressions for flight data."""
