"""Column expressions: time arithmetic, durations, partition values, records."""
