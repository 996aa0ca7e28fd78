"""Read and write CSV, TSV and JSON Lines with explicit schemas, preserving free text exactly."""

import re
from collections import defaultdict
from functools import reduce
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    isnan,
    lit,
    max_by,
    min_by,
    monotonically_increasing_id,
    regexp_count,
    when,
)
from pyspark.sql.types import StructType

QUOTE_OPTIONS = {
    "quote": '"',
    "escape": '"',
    # With the default value of this option, the reader drops NUL characters.
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

_GLOB_CHARACTER = re.compile(r"[][{}*?\\]")


def write_csv(
    df: DataFrame, path: str, header: bool = True, separator: str = ","
) -> None:
    """Write UTF-8 CSV, escaping quotes by doubling them. Null, NaN and empty strings become empty fields."""
    float_cols = [name for name, dtype in df.dtypes if dtype in ("float", "double")]
    cleaned_df = df.withColumns(
        {name: when(~isnan(name), col(name)) for name in float_cols}
    )
    cleaned_df.write.csv(
        path, header=header, sep=separator, lineSep="\n", emptyValue="", **QUOTE_OPTIONS
    )


def read_csv(
    spark: SparkSession,
    path: str,
    schema: StructType | str | None,
    header: bool = True,
    separator: str = ",",
    multiline: bool = True,
) -> DataFrame:
    """Read CSV, failing on a malformed record or a header that does not match the schema.

    If ``schema`` is None, types are inferred, which costs an extra pass. A ``multiline`` file may contain quoted
    line breaks and is read by a single task (see :mod:`.csv_ranges` for large files); other files are splittable.
    Line endings (LF or CRLF) are detected per file in an initial pass.
    """
    return reduce(
        DataFrame.union, csv_scans(spark, path, schema, header, separator, multiline)
    )


def csv_scans(
    spark: SparkSession,
    path: str,
    schema: StructType | str | None,
    header: bool = True,
    separator: str = ",",
    multiline: bool = True,
    check_header: bool = True,
) -> list[DataFrame]:
    """Return the rows of :func:`read_csv` as one file scan per line ending style."""
    options = {
        "inferSchema": schema is None,
        "enforceSchema": not check_header,
        "mode": "FAILFAST",
        **QUOTE_OPTIONS,
    }
    return [
        spark.read.csv(
            paths,
            schema,
            separator,
            header=header,
            multiLine=multiline,
            lineSep=line_ending,
            **options
        )
        for line_ending, paths in _group_files_by_line_ending(spark, path).items()
    ]


def write_tsv(df: DataFrame, path: str) -> None:
    """Write headerless tab-separated files."""
    write_csv(df, path, header=False, separator="\t")


def read_tsv(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Read headerless tab-separated files using the column names and types in ``schema``."""
    return read_csv(spark, path, schema, header=False, separator="\t")


def read_json_lines(
    spark: SparkSession, path: str, schema: StructType | str
) -> DataFrame:
    """Read nested JSON Lines, failing on any record that does not match the schema."""
    return spark.read.json(path, schema=schema, mode="FAILFAST")


def materialize_json_lines(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as JSON Lines and read it back."""
    df.write.json(path)
    return read_json_lines(df.sparkSession, path, df.schema)


def _group_files_by_line_ending(spark: SparkSession, path: str) -> dict[str, list[str]]:
    """Group paths by line ending. A file is CRLF if its last line ends in CR or its first ends in an unquoted CR."""
    line = col("value")
    lines_df = spark.read.text(path, lineSep="\n").select(
        col("_metadata.file_path").alias("uri"),
        col("_metadata.file_block_start").alias("split"),
        monotonically_increasing_id().alias("serial"),
        line.endswith("\r").alias("has_cr"),
        (line.endswith("\r") & (regexp_count(line, lit('"')) % 2 == 0)).alias(
            "has_unquoted_cr"
        ),
    )
    splits_df = lines_df.groupBy("uri", "split").agg(
        min_by("has_unquoted_cr", "serial").alias("first"),
        max_by("has_cr", "serial").alias("last"),
    )
    # Collects only one row per file, comparable to the file listing Spark already keeps on the driver.
    crlf_flags = (
        splits_df.groupBy("uri")
        .agg(min_by("first", "split") | max_by("last", "split"))
        .collect()
    )
    paths_by_ending = defaultdict(list)
    for uri, is_crlf in crlf_flags:
        paths_by_ending["\r\n" if is_crlf else "\n"].append(
            _GLOB_CHARACTER.sub(r"\\\g<0>", unquote(uri))
        )
    return (
        paths_by_ending
        if len(paths_by_ending) > 1
        else {next(iter(paths_by_ending), "\n"): [path]}
    )
