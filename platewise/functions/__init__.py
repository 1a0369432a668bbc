"""Column expressions for parsing free-text fields and for wall-clock arithmetic."""
