"""Column expressions: returns, dates, windows, allocation rules and aggregates."""
