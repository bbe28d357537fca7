"""Column expressions: UTC time, strict JSON, argument parsing and ordered aggregates."""
