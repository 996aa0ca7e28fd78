"""Ingest raw source files into the table schemas defined in :mod:`.tables`.

Raw records have no ids, so each row's id is its position across the input files in name order.
"""

from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, get, get_json_object, lit, split
from pyspark.sql.types import StructType

from corpusmill.core.ranking import add_row_numbers
from corpusmill.sources.csv_ranges import csv_range_scans, has_large_files
from corpusmill.sources.delimited import csv_scans, read_csv, read_json_lines, read_tsv
from corpusmill.sources.deliveries import JOBS
from corpusmill.sources.lines import read_lines, with_line_numbers
from corpusmill.sources.messages import folder_of, read_messages
from corpusmill.sources.model_files import read_word_vectors
from corpusmill.sources.tables import SCHEMAS

# Schema of the annotation service's event records. Field order matches the target table.
_SPAN_SCHEMA = "struct<BeginOffset:int,EndOffset:int,Text:string,Type:string,Score:double,GroupScore:double>"
_ARGUMENT_SCHEMA = "struct<EntityIndex:int,Role:string,Score:double>"
EVENT_RECORD_SCHEMA = (
    f"File string, Line bigint, Entities array<struct<Mentions:array<{_SPAN_SCHEMA}>>>, "
    f"Events array<struct<Triggers:array<{_SPAN_SCHEMA}>,Arguments:array<{_ARGUMENT_SCHEMA}>>>"
)
UNKNOWN_LINE = -1


def read_raw(spark: SparkSession, path: str, table_name: str) -> DataFrame:
    """Read a table's raw files and cast them to its schema. Each function in ``READERS`` documents its format."""
    if table_name not in READERS:
        raise ValueError(
            f"{table_name!r} has no raw form; choose from {', '.join(READERS)}"
        )
    raw_df = READERS[table_name](spark, path)
    schema = StructType.fromDDL(SCHEMAS[table_name])
    return raw_df.toDF(*schema.names).select(
        [col(field.name).cast(field.dataType) for field in schema]
    )


def _read_reviews(spark: SparkSession, path: str) -> DataFrame:
    """Read CSV columns by position, ignoring header names: text, summary, verified, time, log votes and label."""
    schema = "text string, summary string, verified boolean, time double, votes double, label double"
    build_scans = csv_range_scans if has_large_files(spark, path) else csv_scans
    return _with_line_ids(build_scans(spark, path, schema, check_header=False))


def _read_plots(spark: SparkSession, path: str) -> DataFrame:
    """Read lines containing a movie id and an unquoted plot, separated by a tab."""
    fields = split("text", "\t", 2)
    return read_lines(spark, path, across_files=True).select(
        "line", fields[0].try_cast("long"), get(fields, 1)
    )


def _read_movies(spark: SparkSession, path: str) -> DataFrame:
    """Read headerless TSV with the nine columns of the movies table."""
    return read_tsv(spark, path, SCHEMAS["movies"])


def _read_plot_annotations(spark: SparkSession, path: str) -> DataFrame:
    """Read JSON Lines from the ``phrases`` and ``entities`` folders; ``Line`` is the plot's line number."""
    plot_line = coalesce(
        get_json_object("text", "$.Line").try_cast("long"), lit(UNKNOWN_LINE)
    )
    job_dfs = [
        read_lines(spark, f"{path}/{job}", across_files=True).select(
            col("line") * len(JOBS) + job_index, plot_line, lit(job), "text"
        )
        for job_index, job in enumerate(JOBS)
    ]
    return reduce(DataFrame.union, job_dfs)


def _read_messages(spark: SparkSession, path: str) -> DataFrame:
    """Read archives or a directory tree with one file per message, using the parent folder name as the category."""
    messages_df = add_row_numbers(
        read_messages(spark, path), ["path", "message_id"], "id"
    )
    return messages_df.select("id", "path", folder_of("path"), "content")


def _read_corpus_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read text files with one sentence per line."""
    return read_lines(spark, path, across_files=True).select("line", "text")


def _read_press_releases(spark: SparkSession, path: str) -> DataFrame:
    """Read text files with one press release per line."""
    return read_lines(spark, path, across_files=True).select(
        "line", "file_name", "text"
    )


def _read_event_annotations(spark: SparkSession, path: str) -> DataFrame:
    """Read JSON Lines with ``EVENT_RECORD_SCHEMA``, deduplicating redelivered releases on ``(File, Line)``."""
    df = read_json_lines(spark, path, EVENT_RECORD_SCHEMA)
    return add_row_numbers(
        df.dropDuplicates(["File", "Line"]), ["File", "Line"], "id"
    ).select("id", *df.columns)


def _read_word_vectors(spark: SparkSession, path: str) -> DataFrame:
    """Read a word2vec text file that lists the most frequent word first."""
    return read_word_vectors(spark, path).select("word", col("position") + 1, "vector")


def _read_word_pairs(spark: SparkSession, path: str) -> DataFrame:
    """Read headerless TSV of word pairs and their human-rated similarity scores."""
    schema = "word1 string, word2 string, human_score double"
    return _with_line_ids(csv_scans(spark, path, schema, header=False, separator="\t"))


def _read_lexicon(spark: SparkSession, path: str) -> DataFrame:
    """Read CSV with the header ``kind,entry,base,tag,weight``; the last three columns get defaults if empty."""
    df = read_csv(spark, path, SCHEMAS["lexicon"])
    return (
        df.withColumn("base", coalesce("base", "entry"))
        .fillna({"tag": "WORD", "weight": 1.0})
        .distinct()
    )


def _with_line_ids(scans: list[DataFrame]) -> DataFrame:
    return with_line_numbers(scans, across_files=True).drop("file_name")


READERS: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    "corpus_lines": _read_corpus_lines,
    "event_annotations": _read_event_annotations,
    "lexicon": _read_lexicon,
    "messages": _read_messages,
    "movies": _read_movies,
    "plot_annotations": _read_plot_annotations,
    "plots": _read_plots,
    "press_releases": _read_press_releases,
    "reviews": _read_reviews,
    "word_pairs": _read_word_pairs,
    "word_vectors": _read_word_vectors,
}
