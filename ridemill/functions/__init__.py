"""Column expressions: calendar labels, wall-clock arithmetic, money and type conversion."""
