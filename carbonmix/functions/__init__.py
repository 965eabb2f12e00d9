"""Column expressions and small time-series building blocks. Nothing here reads or writes storage."""
