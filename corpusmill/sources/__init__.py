"""Data sources and sinks. Sinks only write to new locations and never delete or overwrite existing data."""
