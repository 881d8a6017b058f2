"""Column expressions: codes, names, numbers, dates and distances."""
