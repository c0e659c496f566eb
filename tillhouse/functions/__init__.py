"""Column expressions for money, timestamps and CSV cells, using only built-in Spark functions."""
