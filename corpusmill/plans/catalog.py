"""Discover and run predefined queries by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from corpusmill.plans import (
    documents,
    embeddings,
    events,
    messages,
    plots,
    releases,
    reviews,
    search,
    streams,
    topics,
)
from corpusmill.sources.versions import publish

SUBJECTS = (
    documents,
    embeddings,
    events,
    messages,
    plots,
    releases,
    reviews,
    search,
    streams,
    topics,
)


def all_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public functions defined in the query modules, keyed by name."""
    return {
        name: function
        for module in SUBJECTS
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def run(spark: SparkSession, name: str, tables: str, output: str) -> str:
    """Run a predefined query over a directory of tables and publish the result as Parquet."""
    queries = all_queries()
    if name not in queries:
        raise ValueError(
            f"there is no query {name!r}; choose from {', '.join(sorted(queries))}"
        )
    with publish(spark, output) as output_dir:
        queries[name](spark, tables).write.parquet(output_dir)
    return output_dir
