"""Predefined queries over a directory of Parquet tables.

Each query is a function of ``(spark, sf_dir)``, where ``sf_dir`` contains one ``<table>.parquet`` per table in
:mod:`corpusmill.sources.tables`. Queries write only to the session's shared scratch directory. Those that can
be expressed in SQL have an equivalent DuckDB statement of the same name in :mod:`.sql`.
"""
