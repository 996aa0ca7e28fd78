"""Read and write text files with one document per line, using the line number as the document id."""

import shutil
from codecs import BOM_UTF8
from collections.abc import Iterator, Sequence
from functools import reduce
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    concat,
    count,
    lit,
    monotonically_increasing_id,
    regexp_replace,
    replace,
    struct,
    substring_index,
    url_decode,
)

from corpusmill.core.joins import collect_if_small
from corpusmill.core.ranking import add_row_numbers
from corpusmill.core.rows import create_local_dataframe
from corpusmill.core.scratch import materialize, scratch_path
from corpusmill.core.storage import Location
from corpusmill.functions.text import null_to_empty_string, replace_line_breaks, strip
from corpusmill.sources.task_files import (
    BUFFER_BYTES,
    create_file,
    escape_name,
    for_each_partition,
    open_file,
    iter_rows,
    unescape_name,
)


def read_lines(spark: SparkSession, path: str, across_files: bool = False) -> DataFrame:
    """Read LF-terminated UTF-8 lines as ``(file_name, line, text)``; see :func:`with_line_numbers`."""
    return with_line_numbers(
        [spark.read.text(path, lineSep="\n")], across_files
    ).withColumnRenamed("value", "text")


def with_line_numbers(
    scans: Sequence[DataFrame], across_files: bool = False
) -> DataFrame:
    """Union untransformed scans of distinct files and prepend ``file_name`` and ``line`` columns.

    ``line`` is the 0-based record index within each file or, with ``across_files``, across all files in name order.
    Large files are read in parallel splits, so the index is a record's position in its split plus the record count
    of all preceding splits. The scans are materialized first so that both values use the same split boundaries.
    """
    position_cols = (
        col("_metadata.file_path").alias("uri"),
        col("_metadata.file_block_start").alias("split"),
        monotonically_increasing_id().alias("serial"),
    )
    record_dfs = [
        scan.select(*position_cols, struct("*").dropFields("_metadata").alias("record"))
        for scan in scans
    ]
    lines_df = materialize(reduce(DataFrame.union, record_dfs), "lines")
    # This window processes one row per split, not every record.
    global_window = Window.orderBy(_sortable_name(col("uri")), "uri", "split")
    offset_window = global_window if across_files else global_window.partitionBy("uri")
    splits_df = (
        lines_df.groupBy("uri", "split")
        .agg(count("*").alias("n_lines"), F.min("serial").alias("first_serial"))
        .withColumn(
            "shift",
            F.sum("n_lines").over(offset_window) - col("n_lines") - col("first_serial"),
        )
        .withColumn("file_name", _file_name(col("uri")))
    )
    collected_splits = collect_if_small(splits_df)
    if collected_splits is not None:
        splits_df = broadcast(
            create_local_dataframe(
                lines_df.sparkSession, collected_splits, splits_df.schema
            )
        )
    return lines_df.join(splits_df, ["uri", "split"]).select(
        "file_name", (col("serial") + col("shift")).alias("line"), "record.*"
    )


def write_lines(df: DataFrame, path: str, text: Column | str = "text") -> None:
    """Write part files with one line per document. Reading them in name order preserves the sort order of ``df``."""
    df.select(replace_line_breaks(null_to_empty_string(text))).write.text(path)


def write_numbered_lines(
    df: DataFrame, path: str, key_col: str, text: str
) -> DataFrame:
    """Write one stripped document per line in key order, and return the ``(key_col, line)`` mapping."""
    write_lines(df.orderBy(key_col), path, strip(text))
    return add_row_numbers(df.select(key_col), [key_col], "line")


def write_named_files(
    df: DataFrame, folder: str, file_name: Column, order_by: str, text: str = "text"
) -> None:
    """Write a new folder with one file per ``file_name`` value and one line per document, sorted by ``order_by``."""
    target = Location(df.sparkSession, folder).require_new()
    target.make_folder()
    _write_in_parts(df.select(escape_name(file_name), order_by, text), str(target))


def write_file(df: DataFrame, path: str, order_by: str, text: str = "text") -> None:
    """Write a single new file with one line per document, sorted by ``order_by``."""
    target = Location(df.sparkSession, path).require_new()
    folder, _, name = str(target).rpartition("/")
    _write_in_parts(df.select(lit(name), order_by, text), folder)
    if not target.exists():
        target.write_bytes(b"")


def _write_in_parts(lines_df: DataFrame, folder_uri: str) -> None:
    """Write ``(file name, position, text)`` rows to their target files.

    Sorting and encoding run in parallel and produce part files, even if the data is skewed toward one target.
    Only the final merge, a streaming byte copy, runs as a single task per file.
    """
    spark = lines_df.sparkSession
    parts_uri = scratch_path(spark, "parts")

    def write_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partition_id = TaskContext.get().partitionId()
        for name, rows in groupby(iter_rows(batches), key=itemgetter(0)):
            with create_file(f"{parts_uri}/{name}/{partition_id}") as stream:
                stream.writelines(line for _, line in rows)
            yield pa.record_batch({"name": [name], "part": [partition_id]})

    def merge_parts(part_rows: Iterator[tuple]) -> None:
        for name, parts in groupby(part_rows, key=itemgetter(0)):
            _concatenate(
                [f"{parts_uri}/{name}/{partition_id}" for _, partition_id in parts],
                f"{folder_uri}/{name}",
            )

    encoded_line = (
        concat(replace_line_breaks(null_to_empty_string("text")), lit("\n"))
        .cast("binary")
        .alias("line")
    )
    sorted_df = (
        lines_df.toDF("name", "position", "text")
        .orderBy("name", "position")
        .select("name", encoded_line)
    )
    parts_df = sorted_df.mapInArrow(write_parts, "name string, part bigint")
    by_file_df = parts_df.repartition(
        spark.sparkContext.defaultParallelism, "name"
    ).sortWithinPartitions("name", "part")
    for_each_partition(by_file_df, merge_parts)


def _concatenate(part_uris: list[str], target_uri: str) -> None:
    with create_file(target_uri) as stream:
        # Readers strip a leading byte order mark (BOM), so write an extra one if the first line starts with a BOM.
        with open_file(part_uris[0]) as first_part:
            if first_part.read(len(BOM_UTF8)) == BOM_UTF8:
                stream.write(BOM_UTF8)
        for uri in part_uris:
            with open_file(uri) as source:
                shutil.copyfileobj(source, stream, BUFFER_BYTES)


def _sortable_name(uri: Column) -> Column:
    """Zero-pad Spark's part numbers to seven digits so that part 100000 sorts after part 99999."""
    return regexp_replace(
        regexp_replace(uri, r"/part-(?=\d{5}-)", "/part-0"),
        r"/part-(?=\d{6}-)",
        "/part-0",
    )


def _file_name(uri: Column) -> Column:
    escaped_name = url_decode(
        replace(substring_index(uri, "/", -1), lit("+"), lit("%2B"))
    )
    return unescape_name(escaped_name)
