"""Parallel reads and writes of a single large CSV file with newlines inside quoted fields.

A newline ends a record if and only if an even number of quotes precedes it in the file. The first pass counts the
quotes in each byte range and finds the offset of its first record for both even and odd quote parity. A cumulative sum
over the ranges gives the actual parity. The second pass extracts whole records for Spark to parse, without a shuffle.
"""

import csv
import io
import logging
import shutil
from codecs import BOM_UTF8
from collections.abc import Iterator
from functools import reduce
from itertools import pairwise
from urllib.parse import quote

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    from_csv,
    inline,
    lead,
    lit,
    sequence,
)
from pyspark.sql.types import StructType

from corpusmill.core.rows import explode_array
from corpusmill.core.scratch import materialize, scratch_path
from corpusmill.core.storage import Location
from corpusmill.sources.delimited import QUOTE_OPTIONS, csv_scans, write_csv
from corpusmill.sources.spreading import plan_ranges
from corpusmill.sources.task_files import (
    BUFFER_BYTES,
    CODEC_EXTENSIONS,
    merge_part_files,
    open_file,
    iter_rows,
)

CHUNK_BYTES = 4 << 20

_QUOTE, _LF = b'"\n'
# Spark's single-record CSV parser treats this character as a record terminator.
_UNPARSABLE = "\uffff".encode()
_RANGE_STATS_SCHEMA = "path string, length bigint, start bigint, n_quotes bigint, first array<bigint>, regular array<boolean>"
_CHUNKS_SCHEMA = (
    "_metadata struct<file_path:string,file_block_start:bigint>, records array<binary>"
)

log = logging.getLogger(__name__)


def write_csv_file(df: DataFrame, path: str) -> None:
    """Write one new file with a header in :func:`.write_csv` format; encode parts in parallel and merge in one task."""
    target = Location(df.sparkSession, path).require_new()
    parts_dir = scratch_path(df.sparkSession, "parts")
    header = io.StringIO()
    csv.writer(header, lineterminator="\n").writerow(df.columns)

    def concatenate_parts(uris: list[str], stream: pa.NativeFile) -> None:
        stream.write(header.getvalue().encode())
        for uri in uris:
            with open_file(uri) as part:
                shutil.copyfileobj(part, stream, BUFFER_BYTES)

    write_csv(df, parts_dir, header=False)
    merge_part_files(Location(df.sparkSession, parts_dir), target, concatenate_parts)


def read_csv_in_ranges(
    spark: SparkSession,
    path: str,
    schema: StructType | str,
    header: bool = True,
    separator: str = ",",
) -> DataFrame:
    """Read the same rows as :func:`.read_csv`, splitting files into byte ranges so parallelism scales with size.

    Each record may end in LF or CRLF. Quote parity cannot locate record boundaries if a file is compressed or has a
    quote in an unquoted field. The first pass detects these cases and falls back to one task per file for all files.
    """
    scans = csv_range_scans(spark, path, schema, header, separator)
    return reduce(DataFrame.union, [scan.drop("_metadata") for scan in scans])


def csv_range_scans(
    spark: SparkSession,
    path: str,
    schema: StructType | str,
    header: bool = True,
    separator: str = ",",
    check_header: bool = True,
) -> list[DataFrame]:
    """Build the scans for :func:`read_csv_in_ranges`, with path and range offset in ``_metadata`` as in a file scan."""
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    ranges = _find_record_ranges(
        spark.read.load(path, format="binaryFile").select("path", "length"), separator
    )
    if ranges is None:
        log.warning(
            "%s cannot be divided at its records; each file is read by one task", path
        )
        return csv_scans(
            spark, path, struct_type, header, separator, check_header=check_header
        )

    def extract_records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for uri, start, end in iter_rows(batches):
            metadata = pa.StructArray.from_arrays(
                [[quote(uri, "/:")], [start]], ["file_path", "file_block_start"]
            )
            skip_header = header and start == 0
            for records in filter(None, _read_records(uri, start, end)):
                if skip_header and check_header:
                    _check_header(records[0], struct_type.names, separator, uri)
                chunk = pa.array([records[skip_header:]], pa.list_(pa.binary()))
                skip_header = False
                yield pa.record_batch({"_metadata": metadata, "records": chunk})

    chunks = ranges.mapInArrow(extract_records, _CHUNKS_SCHEMA)
    options = {"sep": separator, "multiLine": True, "mode": "FAILFAST", **QUOTE_OPTIONS}
    fields = from_csv(col("record").cast("string"), struct_type.toDDL(), options)
    return [
        explode_array(chunks, ["_metadata"], "records", "record").select(
            "_metadata", inline(array(fields))
        )
    ]


def has_large_files(spark: SparkSession, path: str) -> bool:
    """Return whether the average file size at ``path`` exceeds ``spark.sql.files.maxPartitionBytes``."""
    location = Location(spark, path)
    return (
        location.exists()
        and location.size()
        > location.file_count() * spark._jconf.filesMaxPartitionBytes()
    )


def _find_record_ranges(files: DataFrame, separator: str) -> DataFrame | None:
    """Return record-aligned ``(path, start, end)`` ranges, one per partition, or None if any file is not splittable."""

    def inspect_ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for uri, length, start in iter_rows(batches):
            stats = _inspect_range(
                uri, start, min(start + range_bytes, length), separator.encode()
            )
            yield pa.RecordBatch.from_pylist(
                [{"path": uri, "length": length, "start": start, **stats}]
            )

    range_bytes, n_tasks = plan_ranges(files)
    starts = explode(sequence(lit(0), col("length") - 1, lit(range_bytes)))
    ranges = files.withColumn("start", starts).repartitionByRange(
        n_tasks, "path", "start"
    )
    # These windows run over one row per range, not over the records.
    file_window = Window.partitionBy("path").orderBy("start")
    cumulative_quotes = F.sum("n_quotes").over(file_window)
    parity = ((cumulative_quotes - col("n_quotes")) % 2).cast("int")
    balanced_at_eof = (col("start") + range_bytes < col("length")) | (
        cumulative_quotes % 2 == 0
    )
    resolved = materialize(
        ranges.mapInArrow(inspect_ranges, _RANGE_STATS_SCHEMA), "ranges"
    ).withColumns(
        {
            "first": col("first")[parity],
            "regular": col("regular")[parity]
            & balanced_at_eof
            & ~col("path").rlike(rf"(?i)\.({CODEC_EXTENSIONS})$"),
        }
    )
    if not resolved.filter("NOT regular").isEmpty():
        return None
    end = coalesce(lead("first").over(file_window), "length")
    return (
        resolved.filter("first >= 0")
        .select("path", "first", end)
        .repartitionByRange(n_tasks, "path", "first")
    )


def _inspect_range(uri: str, start: int, end: int, separator: bytes) -> dict:
    """Return a byte range's ``n_quotes``, plus ``first`` and ``regular`` indexed by the parity of preceding quotes.

    ``first`` is the offset of the first record after a newline in the range (0 at the start of the file), or -1 if
    there is none. ``regular`` is true if every opening quote follows a separator, newline or quote, every closing
    quote precedes one, and the range does not contain U+FFFF.
    """
    boundary_bytes = list(b'"\r\n' + separator)
    n_quotes = 0
    first_offsets = [-1, -1] if start else [0, 0]
    is_splittable = [True, True]
    with open_file(uri) as stream:
        for offset, n_bytes in _chunk_ranges(stream, start, end):
            prev_byte = (
                stream.read_at(1, offset - 1) if offset > _bom_length(stream) else b"\n"
            )
            padded = (
                prev_byte + stream.read_at(n_bytes + len(_UNPARSABLE), offset) + b"\n"
            )
            data = np.frombuffer(padded, np.uint8)
            quotes, newlines = (
                np.flatnonzero(data[1 : n_bytes + 1] == byte) for byte in (_QUOTE, _LF)
            )
            for parity in (0, 1):
                in_quotes = (parity + n_quotes) % 2
                neighbours = np.concatenate(
                    [data[quotes[in_quotes::2]], data[quotes[1 - in_quotes :: 2] + 2]]
                )
                is_splittable[parity] &= (
                    bool(np.isin(neighbours, boundary_bytes).all())
                    and _UNPARSABLE not in padded
                )
                if first_offsets[parity] < 0 and len(
                    ends := newlines[np.searchsorted(quotes, newlines) % 2 == in_quotes]
                ):
                    first_offsets[parity] = offset + int(ends[0]) + 1
            n_quotes += len(quotes)
    return {"n_quotes": n_quotes, "first": first_offsets, "regular": is_splittable}


def _read_records(uri: str, start: int, end: int) -> Iterator[list[bytes]]:
    """Yield the non-empty records of a record-aligned range, one list per chunk, with line terminators stripped."""
    remainder = b""
    with open_file(uri) as stream:
        for offset, n_bytes in _chunk_ranges(stream, start, end):
            buffer = (
                remainder
                + stream.read_at(n_bytes, offset)
                + b"\n" * (offset + n_bytes == end)
            )
            quotes, newlines = (
                np.flatnonzero(np.frombuffer(buffer, np.uint8) == byte)
                for byte in (_QUOTE, _LF)
            )
            ends = [-1, *newlines[np.searchsorted(quotes, newlines) % 2 == 0].tolist()]
            remainder = buffer[ends[-1] + 1 :]
            yield [
                record
                for prev, curr in pairwise(ends)
                if (record := buffer[prev + 1 : curr].removesuffix(b"\r"))
            ]


def _chunk_ranges(
    stream: pa.NativeFile, start: int, end: int
) -> Iterator[tuple[int, int]]:
    return (
        (pos, min(CHUNK_BYTES, end - pos))
        for pos in range(max(start, _bom_length(stream)), end, CHUNK_BYTES)
    )


def _bom_length(stream: pa.NativeFile) -> int:
    return len(BOM_UTF8) * (stream.read_at(len(BOM_UTF8), 0) == BOM_UTF8)


def _check_header(record: bytes, expected: list[str], separator: str, uri: str) -> None:
    actual = next(csv.reader([record.decode(errors="replace")], delimiter=separator))
    if [name.lower() for name in actual] != [name.lower() for name in expected]:
        raise ValueError(
            f"the header does not conform to the schema in {uri}: expected {expected}, found {actual}"
        )
