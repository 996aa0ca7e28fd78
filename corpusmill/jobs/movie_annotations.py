"""Build search documents by joining an external service's phrase and entity annotations with plots and titles.

``documents`` is a keyed table that persists across runs. Each run publishes a ``quarantine`` table of
rejected records, with their raw payload and rejection reason.
"""

from pyspark.sql import SparkSession

from corpusmill.core.runtime import run_concurrently
from corpusmill.operators.search.documents import with_titles
from corpusmill.operators.search.index import SearchIndex
from corpusmill.sources.deliveries import rejected_records, store_parsed, valid_records
from corpusmill.sources.tables import read_parquet
from corpusmill.sources.versions import publish


def run(
    spark: SparkSession, deliveries: str, plots: str, movies: str, output: str
) -> str:
    """Upsert a document for each plot that has a matching movie and valid phrase and entity records."""
    parsed_df = store_parsed(
        read_parquet(spark, deliveries, "plot_annotations", spread=True)
    )
    titled_plots_df = with_titles(
        read_parquet(spark, plots, "plots"), read_parquet(spark, movies, "movies")
    )
    with publish(spark, output) as version_dir:
        run_concurrently(
            spark,
            lambda: rejected_records(parsed_df).write.parquet(
                f"{version_dir}/quarantine"
            ),
            lambda: SearchIndex(spark, output).load(
                valid_records(parsed_df), titled_plots_df
            ),
        )
    return version_dir
