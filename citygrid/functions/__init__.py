"""Column expressions: blank tests, label fills, numbers, dates and hours, CSV fields and export keys."""
