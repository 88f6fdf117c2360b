"""Column expressions: time arithmetic, strict text typing, CSV and JSON text."""
