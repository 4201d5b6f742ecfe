"""Column expressions: tokenizing, number parsing and time arithmetic."""
