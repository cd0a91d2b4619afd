"""Column expressions: line formats, score terms, time arithmetic and vectors."""
