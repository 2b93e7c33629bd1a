"""Column expressions shared by the operators, using only Spark built-in functions."""
