"""Column expressions, plus the few recurrences that cannot be expressed in SQL."""
