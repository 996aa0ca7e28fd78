"""Validate incoming event annotations and publish them as span, event and graph tables.

Outputs: the tables written by :func:`write_event_tables`, plus ``unlinked_arguments`` and ``document_counts``.
"""

from collections.abc import Mapping, Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, lit

from corpusmill.core.runtime import run_concurrently
from corpusmill.core.scratch import materialize, write_and_reload
from corpusmill.operators.events import annotations, event_graphs
from corpusmill.sources.delimited import read_json_lines
from corpusmill.sources.tables import SCHEMAS
from corpusmill.sources.versions import publish


def run(
    spark: SparkSession,
    deliveries: str,
    output: str,
    event_types: Sequence[str] | None = None,
    threshold: float = annotations.CONFIDENCE_THRESHOLD,
) -> str:
    """Load nested annotations from JSON Lines, deduplicate by ``doc_id`` and publish the event tables.

    Events are filtered to ``event_types`` if given, and graphs are pruned at the confidence ``threshold``.
    """
    raw_df = read_json_lines(spark, deliveries, SCHEMAS["event_annotations"])
    documents_df = materialize(raw_df.dropDuplicates(["doc_id"]), "annotations")
    annotations_df = annotations.keep_event_types(
        documents_df.select("doc_id", "entities", "events"), event_types
    )
    with publish(spark, output) as version_dir:
        tables, unlinked_df = run_concurrently(
            spark,
            lambda: write_event_tables(annotations_df, version_dir, threshold),
            lambda: write_and_reload(
                annotations.find_unlinked_arguments(annotations_df),
                f"{version_dir}/unlinked_arguments",
            ),
        )
        tables_to_count = {
            "n_spans": tables["spans"],
            "n_flat_rows": tables["flat_events"],
            "n_events": tables["compact_events"]
            .select("doc_id", "event_index")
            .distinct(),
            "n_nodes": tables["nodes"],
            "n_edges": tables["edges"],
            "n_unlinked": unlinked_df,
        }
        counts_df = documents_df.drop("entities", "events").join(
            _count_rows_per_document(tables_to_count), "doc_id", "left"
        )
        counts_df.fillna(0, list(tables_to_count)).write.parquet(
            f"{version_dir}/document_counts"
        )
    return version_dir


def write_event_tables(
    annotations_df: DataFrame, version_dir: str, threshold: float
) -> dict[str, DataFrame]:
    """Write ``spans``, ``flat_events``, ``compact_events``, ``nodes`` and ``edges``, and return them by name."""
    table_builders = {
        "spans": annotations.ordered_spans,
        "flat_events": annotations.join_events_entities,
        "compact_events": annotations.compact_events,
        "nodes": partial(event_graphs.compact_nodes, threshold=threshold),
        "edges": partial(event_graphs.compact_edges, threshold=threshold),
    }

    def write_table(name: str) -> DataFrame:
        return write_and_reload(
            table_builders[name](annotations_df), f"{version_dir}/{name}"
        )

    return dict(
        zip(
            table_builders,
            run_concurrently(
                annotations_df.sparkSession,
                *[partial(write_table, name) for name in table_builders],
            ),
        )
    )


def _count_rows_per_document(tables: Mapping[str, DataFrame]) -> DataFrame:
    tagged_dfs = [
        df.select("doc_id", lit(name).alias("table")) for name, df in tables.items()
    ]
    count_exprs = [count_if(col("table") == name).alias(name) for name in tables]
    return reduce(DataFrame.union, tagged_dfs).groupBy("doc_id").agg(*count_exprs)
