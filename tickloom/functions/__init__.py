"""Column expressions for timestamps, numbers and the JSON wire format."""
