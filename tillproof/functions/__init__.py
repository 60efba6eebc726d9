"""Column expressions: money, dates, identifiers and named measures."""
