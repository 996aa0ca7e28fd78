"""Features, linear models and their metrics."""
