"""Market data: index rates, derivative marks, option surfaces and yield curves."""
