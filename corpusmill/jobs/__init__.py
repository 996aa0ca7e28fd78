"""End-to-end batch jobs.

Each module exposes a ``run(spark, <input paths>, output)`` entry point that returns the output directory.
Outputs become visible only once they are complete, so an interrupted job can safely be rerun.
"""
