"""Column expressions shared across operators, using only built-in Spark functions."""
