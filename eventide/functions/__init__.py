"""Column expressions shared by the operators: time buckets and windows, JSON member
tests and size-checked broadcast hints."""
