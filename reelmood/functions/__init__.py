"""Column expressions and helpers for processing Arrow batches."""
