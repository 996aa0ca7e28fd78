"""Extract business events, with their participants, locations, dates and amounts, from press release text files.

Outputs: ``annotations`` as nested JSON Lines, and the tables written by :func:`.event_tables.write_event_tables`,
all keyed by file name and line number.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from corpusmill.core.runtime import run_concurrently
from corpusmill.functions.text import strip
from corpusmill.jobs.event_tables import write_event_tables
from corpusmill.operators.events.annotations import (
    CONFIDENCE_THRESHOLD,
    find_misaligned_spans,
    find_unlinked_arguments,
)
from corpusmill.operators.extraction.events import annotate_events
from corpusmill.operators.text.lexicon import Lexicon
from corpusmill.sources.delimited import materialize_json_lines
from corpusmill.sources.lines import read_lines
from corpusmill.sources.spreading import repartition_for_parallelism
from corpusmill.sources.versions import publish

KEYS = ["file_name", "line"]


def run(
    spark: SparkSession,
    releases: str,
    lexicon: str,
    output: str,
    event_types: Sequence[str] | None = None,
    threshold: float = CONFIDENCE_THRESHOLD,
) -> str:
    """Annotate files with one press release per line. Nothing is published if the annotations fail validation.

    Events are filtered to ``event_types`` if given, and graphs are pruned at the confidence ``threshold``.
    """
    documents_df = read_releases(spark, releases)
    with publish(spark, output) as version_dir:
        extracted_df = annotate_events(
            documents_df, KEYS, "text", Lexicon.read(spark, lexicon), event_types
        )
        annotations_df = materialize_json_lines(
            extracted_df, f"{version_dir}/annotations"
        )
        run_concurrently(
            spark,
            lambda: _assert_no_violations(
                find_misaligned_spans(annotations_df.join(documents_df, KEYS), "text"),
                "a span misses its text",
            ),
            lambda: _assert_no_violations(
                find_unlinked_arguments(annotations_df),
                "an argument points at no entity",
            ),
            lambda: write_event_tables(annotations_df, version_dir, threshold),
        )
    return version_dir


def read_releases(spark: SparkSession, path: str) -> DataFrame:
    """Read one press release per line as ``(file_name, line, text)``, trimming surrounding whitespace."""
    return repartition_for_parallelism(read_lines(spark, path), path, KEYS).withColumn(
        "text", strip("text")
    )


def _assert_no_violations(violations_df: DataFrame, message: str) -> None:
    first_violation = violations_df.first()
    if first_violation is not None:
        raise ValueError(f"{message}: {first_violation}")
