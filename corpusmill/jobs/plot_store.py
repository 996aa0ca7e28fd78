"""Maintain a table of the latest plot for each movie.

``plots`` is a keyed table that persists across loads. Each load publishes rows with a null ``movie_id``
to ``rejected``.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from corpusmill.core.ranking import latest_per_key
from corpusmill.core.runtime import run_concurrently
from corpusmill.sources.keyed_table import KeyedTable
from corpusmill.sources.tables import read_parquet
from corpusmill.sources.versions import publish


def run(spark: SparkSession, plots: str, output: str) -> str:
    """Read a batch of plots from Parquet and upsert it into the table."""
    return load(read_parquet(spark, plots, "plots"), output)


def load(plots: DataFrame, output: str) -> str:
    """Deduplicate the batch by ``movie_id``, keeping the highest ``line_no``, and upsert it into the table."""
    spark = plots.sparkSession
    has_movie_id = col("movie_id").isNotNull()
    with publish(spark, output) as version_dir:
        run_concurrently(
            spark,
            lambda: plots.filter(~has_movie_id).write.parquet(
                f"{version_dir}/rejected"
            ),
            lambda: get_plot_table(spark, output).upsert(
                latest_per_key(plots.filter(has_movie_id), ["movie_id"], "line_no")
            ),
        )
    return version_dir


def get_plot_table(spark: SparkSession, output: str) -> KeyedTable:
    """Return the keyed table of plots under ``output``."""
    return KeyedTable(
        spark,
        f"{output}/plots",
        ["movie_id"],
        "movie_id bigint, line_no bigint, plot string",
    )
