"""Column expressions for labels, rounding, timestamps and JSON."""
