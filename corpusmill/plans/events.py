"""Event annotation queries: flattened tables, per-document graphs and the organization co-occurrence network."""

from pyspark.sql import DataFrame, SparkSession

from corpusmill.core.scratch import scratch_path, write_and_reload
from corpusmill.jobs import event_tables
from corpusmill.operators.events import annotations, event_graphs
from corpusmill.operators.events.components import describe_components
from corpusmill.sources.tables import read_table


def event_annotation_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Export the annotations as JSON Lines, run the event table job and return its per-document counts."""
    annotations_path = scratch_path(spark, "annotations")
    read_table(spark, sf_dir, "event_annotations").write.json(annotations_path)
    run_dir = event_tables.run(
        spark, annotations_path, scratch_path(spark, "event-tables")
    )
    return spark.read.parquet(f"{run_dir}/document_counts")


def flatten_mentions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return one row per entity mention."""
    return annotations.flatten_mentions(_read_documents(spark, sf_dir))


def flatten_events(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return one row per argument and trigger of each event, including arguments with no matching entity."""
    return annotations.flatten_events(_read_documents(spark, sf_dir))


def join_events_entities(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Join each argument to its event's triggers and its entity's mentions."""
    return annotations.join_events_entities(_read_documents(spark, sf_dir))


def confidence_filter(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the triggers, mentions and arguments with a confidence above 0.5."""
    return annotations.filter_by_confidence(_read_documents(spark, sf_dir))


def canonical_mention(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the longest mention of each entity."""
    return annotations.select_canonical_mentions(_read_documents(spark, sf_dir))


def compact_events(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each event's type, triggers and mentions per role, and also write a wide table pivoted by role."""
    output_dir = scratch_path(spark, "compact-events")
    by_role = write_and_reload(
        annotations.compact_events(_read_documents(spark, sf_dir)), f"{output_dir}/long"
    )
    annotations.pivot_roles(by_role).write.parquet(f"{output_dir}/wide")
    return by_role


def annotation_spans(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's mention and trigger spans in text order, for highlighting."""
    return annotations.ordered_spans(_read_documents(spark, sf_dir))


def event_graph_edges(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the edges of each document's compact event graph."""
    return event_graphs.compact_edges(_read_documents(spark, sf_dir))


def event_graph_nodes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the nodes of each document's compact event graph."""
    return event_graphs.compact_nodes(_read_documents(spark, sf_dir))


def event_graph_full(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the edges and nodes of each document's full event graph and return the edges."""
    output_dir = scratch_path(spark, "event-graph")
    edges = write_and_reload(
        event_graphs.build_graph_edges(_read_documents(spark, sf_dir)),
        f"{output_dir}/edges",
    )
    event_graphs.build_graph_nodes(edges).write.parquet(f"{output_dir}/nodes")
    return edges


def entity_network_edges(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the pairs of organizations that co-occur in an event."""
    return event_graphs.build_entity_network(_read_documents(spark, sf_dir))


def entity_network_components(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the connected components of the organization co-occurrence network."""
    edges = entity_network_edges(spark, sf_dir).select("name_a", "name_b")
    return describe_components(edges).withColumnRenamed("node", "name")


def _read_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    raw_annotations = read_table(spark, sf_dir, "event_annotations")
    return raw_annotations.select("doc_id", "entities", "events").dropDuplicates(
        ["doc_id"]
    )
