"""Column expressions for IDs, hours and times, using only built-in Spark functions."""
