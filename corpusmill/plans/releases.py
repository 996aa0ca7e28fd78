"""Press release queries: line-delimited files, entity recognition, coreference resolution and event extraction."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from corpusmill.core.scratch import scratch_path
from corpusmill.functions.text import strip
from corpusmill.jobs import release_events, targeted_graphs
from corpusmill.operators.extraction import coreference, entities
from corpusmill.operators.extraction.events import annotate_events, event_arguments
from corpusmill.operators.extraction.name_candidates import ORGANIZATION, PERSON
from corpusmill.operators.extraction.name_groups import group_names
from corpusmill.operators.models.metrics import grouping_metrics
from corpusmill.plans.inputs import load_lexicon
from corpusmill.sources.lines import read_lines, write_named_files
from corpusmill.sources.tables import read_table, table_path

KEYS = ["release_id"]
TAKEOVER_TYPES = ("CORPORATE_ACQUISITION", "CORPORATE_MERGER", "TENDER_OFFERING")


def release_doclines_scan(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Round-trip the releases through text files and return the stripped text with file name and line number."""
    return read_lines(spark, _export_files(spark, sf_dir)).withColumn(
        "text", strip("text")
    )


def release_event_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Export the releases as text files, run the event job on them and return its events by role."""
    run_dir = release_events.run(
        spark,
        _export_files(spark, sf_dir),
        table_path(sf_dir, "lexicon"),
        scratch_path(spark, "release-events"),
    )
    return spark.read.parquet(f"{run_dir}/compact_events")


def targeted_event_graph_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Export the releases, run the graph job and return the labelled edges of high-confidence takeover events."""
    lexicon_path = table_path(sf_dir, "lexicon")
    output_dir = scratch_path(spark, "graphs")
    run_dir = targeted_graphs.run(
        spark, _export_files(spark, sf_dir), lexicon_path, output_dir, TAKEOVER_TYPES
    )
    return targeted_graphs.read_labelled_edges(spark, run_dir)


def detect_entities(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Detect dates, amounts and names from the lexicon in each release."""
    mentions = _detect_mentions(spark, sf_dir).withColumnRenamed("text", "mention")
    return mentions.select(
        *KEYS, "begin_offset", "end_offset", "mention", "type", "score"
    )


def group_mentions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each release's mentions, with full names and aliases grouped into entities."""
    grouped = entities.with_entities(
        _detect_mentions(spark, sf_dir), KEYS
    ).withColumnRenamed("text", "mention")
    return grouped.select(
        *KEYS,
        "entity_index",
        "mention_index",
        "begin_offset",
        "mention",
        "type",
        "canonical",
        "group_score",
    )


def group_unlisted_names(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find each release's people and organizations, in the lexicon or not; group short forms without the alias list."""
    return group_names(
        _read_releases(spark, sf_dir), KEYS, "text", load_lexicon(spark, sf_dir)
    )


def name_group_agreement(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Evaluate the name groups inferred without the alias list against the reference groups built with it."""
    reference = group_mentions(spark, sf_dir).filter(
        col("type").isin(PERSON, ORGANIZATION)
    )
    mention_keys = [*KEYS, "begin_offset", "mention", "type"]
    entity_keys = [*KEYS, "entity_index"]
    return grouping_metrics(
        group_unlisted_names(spark, sf_dir), reference, mention_keys, entity_keys
    )


def detect_events(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Extract business events and their role-tagged arguments from each release."""
    return event_arguments(
        annotate_events(
            _read_releases(spark, sf_dir), KEYS, "text", load_lexicon(spark, sf_dir)
        )
    )


def resolve_coreferences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each release's pronouns and nominal mentions with the entities they resolve to, if any."""
    return coreference.resolve_coreferences(
        _read_releases(spark, sf_dir), KEYS, "text", load_lexicon(spark, sf_dir)
    )


def _read_releases(spark: SparkSession, sf_dir: str) -> DataFrame:
    return read_table(spark, sf_dir, "press_releases", spread=True)


def _detect_mentions(spark: SparkSession, sf_dir: str) -> DataFrame:
    return entities.detect_entities(
        _read_releases(spark, sf_dir), KEYS, "text", load_lexicon(spark, sf_dir)
    )


def _export_files(spark: SparkSession, sf_dir: str) -> str:
    export_dir = scratch_path(spark, "releases")
    write_named_files(
        read_table(spark, sf_dir, "press_releases"),
        export_dir,
        col("file_name"),
        "release_id",
    )
    return export_dir
