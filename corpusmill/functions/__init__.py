"""Row-level column functions that require no shuffle and also work on streaming DataFrames."""
