"""Build compact graphs of selected event types from press release text files, pruned by a confidence threshold.

Outputs, keyed by file name and line: the selected ``events`` with their triggers and arguments, and the graph ``edges``
and ``nodes``, excluding isolated nodes. Confidence is the weight of the rule that matched a span.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, format_string

from corpusmill.core.runtime import run_concurrently
from corpusmill.core.scratch import materialize
from corpusmill.jobs.release_events import KEYS, read_releases
from corpusmill.operators.events.annotations import CONFIDENCE_THRESHOLD, explode_events
from corpusmill.operators.events.event_graphs import compact_edges, compact_nodes
from corpusmill.operators.extraction.events import EVENT_TYPES, annotate_events
from corpusmill.operators.text.lexicon import Lexicon
from corpusmill.sources.versions import publish


def run(
    spark: SparkSession,
    releases: str,
    lexicon: str,
    output: str,
    event_types: Sequence[str] = EVENT_TYPES,
    threshold: float = CONFIDENCE_THRESHOLD,
) -> str:
    """Link the selected events to entities mentioned in the same sentence with confidence above ``threshold``."""
    documents_df = read_releases(spark, releases)
    loaded_lexicon = Lexicon.read(spark, lexicon)
    annotated_df = materialize(
        annotate_events(
            documents_df, KEYS, "text", loaded_lexicon, event_types, rule_scores=True
        ),
        "events",
    )
    event_type = col("event.triggers")[0]["type"].alias("event_type")
    events_df = (
        explode_events(annotated_df)
        .dropna(subset="event")
        .select(*KEYS, "event_index", event_type, "event.*")
    )
    with publish(spark, output) as version_dir:
        run_concurrently(
            spark,
            lambda: events_df.write.parquet(f"{version_dir}/events"),
            lambda: compact_edges(annotated_df, threshold).write.parquet(
                f"{version_dir}/edges"
            ),
            lambda: compact_nodes(annotated_df, threshold).write.parquet(
                f"{version_dir}/nodes"
            ),
        )
    return version_dir


def read_labelled_edges(spark: SparkSession, version_dir: str) -> DataFrame:
    """Read a published version's edges with their event type and endpoint labels (null for low confidence)."""
    events_df, edges_df, nodes_df = (
        spark.read.parquet(f"{version_dir}/{name}")
        for name in ("events", "edges", "nodes")
    )
    event_types_df = events_df.select(
        *KEYS, format_string("tr%d", "event_index").alias("src"), "event_type"
    )
    labelled_df = edges_df.join(event_types_df, [*KEYS, "src"])
    for endpoint in ("src", "dst"):
        labels_df = nodes_df.select(
            *KEYS,
            col("node_id").alias(endpoint),
            col("label").alias(f"{endpoint}_label"),
        )
        labelled_df = labelled_df.join(labels_df, [*KEYS, endpoint])
    return labelled_df.select(
        *KEYS, "src", "dst", "event_type", "role", "weight", "src_label", "dst_label"
    )
