"""Column expressions: percentages, epoch arithmetic, text cleaning and strict JSON parsing."""
