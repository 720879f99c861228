"""Column expressions: labels, codes, calendar fields and name handling."""
