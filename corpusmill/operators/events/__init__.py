"""Build tables and graphs from nested event annotations."""
