"""Operators that transform DataFrames or fit models, grouped by domain."""
