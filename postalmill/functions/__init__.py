"""Column expressions for street text, postal codes, delimited lines and tokens."""
