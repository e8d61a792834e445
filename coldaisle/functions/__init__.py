"""Column expressions for payload parsing, time bucketing and efficiency metrics."""
