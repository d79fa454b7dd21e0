"""Column builders: every function returns a built-in Spark Column expression."""
