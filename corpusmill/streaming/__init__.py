"""Structured Streaming jobs over folders of incoming Parquet files.

Each stream checkpoints to ``<output>/_checkpoint``. When restarted with the same output, it resumes
without losing or duplicating rows. Late data is never dropped.
"""
