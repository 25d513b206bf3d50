"""Column expressions for numbers, JSON, CSV cells, column names, timestamps, formatting and metrics."""
