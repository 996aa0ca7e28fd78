"""Schemas and readers for the tables used by the jobs."""

from pyspark.sql import DataFrame, SparkSession

from corpusmill.sources.csv_ranges import has_large_files, read_csv_in_ranges
from corpusmill.sources.delimited import read_csv
from corpusmill.sources.spreading import repartition_for_parallelism

EVENT_SPAN_SCHEMA = "struct<begin_offset:int,end_offset:int,text:string,type:string,score:double,group_score:double>"
EVENT_ARGUMENT_SCHEMA = "struct<entity_index:int,role:string,score:double>"
EVENT_COLUMNS = (
    f"entities array<struct<mentions:array<{EVENT_SPAN_SCHEMA}>>>, "
    f"events array<struct<triggers:array<{EVENT_SPAN_SCHEMA}>,arguments:array<{EVENT_ARGUMENT_SCHEMA}>>>"
)

SCHEMAS = {
    "benchmark": "item_id bigint, text string",
    "conversations": "conv_id bigint, turn bigint, role string, text string",
    "corpus_lines": "line_id bigint, text string",
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "embeddings": "vec_id bigint, embedding array<float>, label int",
    "event_annotations": f"doc_id bigint, file_name string, file_line bigint, {EVENT_COLUMNS}",
    "labels": "doc_id bigint, quality int, toxic int",
    "lexicon": "kind string, entry string, base string, tag string, weight double",
    "messages": "message_id bigint, path string, category string, content binary",
    "movies": (
        "movie_id bigint, catalog_id string, name string, release_date string, box_office_revenue double, "
        "runtime double, languages string, countries string, genres string"
    ),
    "pages": "page_id bigint, url string, html string",
    "plot_annotations": "delivery_id bigint, line_no bigint, job string, payload string",
    "plots": "line_no bigint, movie_id bigint, plot string",
    "press_releases": "release_id bigint, file_name string, text string",
    "reviews": (
        "review_id bigint, review_text string, summary string, verified boolean, review_time bigint, "
        "log_votes double, is_positive int"
    ),
    "topic_weights": "term string, weights array<double>",
    "word_pairs": "pair_id bigint, word1 string, word2 string, human_score double",
    "word_vectors": "word string, freq_rank bigint, vector array<float>",
}
UNIQUE_KEYS = {
    "corpus_lines": ["line_id"],
    "documents": ["doc_id"],
    "messages": ["message_id"],
    "pages": ["page_id"],
    "plots": ["line_no"],
    "press_releases": ["release_id"],
    "reviews": ["review_id"],
}


def table_path(folder: str, table_name: str) -> str:
    """Return the table's Parquet path under ``folder``."""
    return f"{folder}/{table_name}.parquet"


def read_table(
    spark: SparkSession, folder: str, table_name: str, spread: bool = False
) -> DataFrame:
    """Read a table by name from ``folder``; see :func:`read_parquet`."""
    return read_parquet(spark, table_path(folder, table_name), table_name, spread)


def read_parquet(
    spark: SparkSession, path: str, table_name: str, spread: bool = False
) -> DataFrame:
    """Read Parquet with the table's schema. Set ``spread`` to repartition small inputs before text processing."""
    df = spark.read.schema(SCHEMAS[table_name]).parquet(path)
    return (
        repartition_for_parallelism(df, path, UNIQUE_KEYS.get(table_name, ()))
        if spread
        else df
    )


def read_delimited(
    spark: SparkSession, path: str, table_name: str, tab_separated: bool = False
) -> DataFrame:
    """Read a table from CSV with a header or from headerless TSV. Large files are read in byte ranges."""
    csv_args = SCHEMAS[table_name], not tab_separated, "\t" if tab_separated else ","
    if has_large_files(spark, path):
        return read_csv_in_ranges(spark, path, *csv_args)
    df = read_csv(spark, path, *csv_args)
    return repartition_for_parallelism(
        df, path, UNIQUE_KEYS.get(table_name, ()), splittable=False
    )
