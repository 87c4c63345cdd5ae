"""Column expressions: keys, record rendering and time buckets."""
