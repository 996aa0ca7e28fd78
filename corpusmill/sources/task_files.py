"""Executor-side file I/O for layouts that no Spark data source supports."""

import os
import posixpath
import re
import uuid
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    lit,
    regexp_replace,
    replace,
    try_url_decode,
    url_encode,
    when,
)

from corpusmill.core.storage import Location

BUFFER_BYTES = 1 << 20
BATCH_BYTES = 16 << 20
BATCH_ROWS = 10_000
# File extensions that Spark decompresses automatically.
CODEC_EXTENSIONS = "bz2|deflate|gz|gzip|lz4|snappy|zst|zstd"

# Maps Hadoop URI schemes to their Arrow equivalents.
_ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}
_EMPTY_NAME = "%"
_PENDING_PATTERN = re.compile("_pending-[0-9a-f]{32}$")


def open_file(uri: str) -> pa.NativeFile:
    """Open a file for reading."""
    filesystem, path = _resolve_uri(uri)
    return filesystem.open_input_file(path)


@contextmanager
def create_file(uri: str) -> Iterator[pa.NativeFile]:
    """Write a file atomically. If a task has multiple attempts, the output of the first to finish is kept."""
    filesystem, path = _resolve_uri(uri)
    folder = posixpath.dirname(path)
    staging_path = f"{folder}/_pending-{uuid.uuid4().hex}"
    filesystem.create_dir(folder)
    with filesystem.open_output_stream(staging_path, compression=None) as stream:
        yield stream
    if filesystem.get_file_info(path).is_file:
        filesystem.delete_file(staging_path)
    else:
        filesystem.move(staging_path, path)


def list_folder(folder_uri: str) -> Iterator[tuple[str, bool]]:
    """List ``(name, is_dir)`` for a folder's immediate files and subfolders, skipping staging files."""
    filesystem, path = _resolve_uri(folder_uri)
    if isinstance(filesystem, fs.LocalFileSystem):
        # os.scandir lists a mounted folder lazily, whereas Arrow loads the entire listing into memory.
        entries = (
            (entry.name, entry.is_dir(follow_symlinks=False), entry.is_file())
            for entry in os.scandir(path)
        )
    else:
        listing = filesystem.get_file_info(fs.FileSelector(path))
        entries = ((info.base_name, not info.is_file, info.is_file) for info in listing)
    return (
        (name, is_dir)
        for name, is_dir, is_file in entries
        if (is_dir or is_file) and not _PENDING_PATTERN.match(name)
    )


def for_each_partition(
    df: DataFrame, handler: Callable[[Iterator[tuple]], None]
) -> None:
    """Call ``handler`` on the rows of each partition, transferring them in Arrow batches."""

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        handler(iter_rows(batches))
        yield from ()

    df.mapInArrow(process_partition, "done boolean").write.format("noop").mode(
        "append"
    ).save()


def merge_part_files(
    source: Location,
    target: Location,
    merge: Callable[[list[str], pa.NativeFile], None],
) -> None:
    """Merge the part files in ``source`` into a new file in one task. ``merge`` receives their URIs in name order."""
    part_uris = [f"{source}/{name}" for name in source.names()]
    target_uri = str(target.require_new())

    def write_merged_file(_: Iterator[tuple]) -> None:
        with create_file(target_uri) as stream:
            merge(part_uris, stream)

    for_each_partition(target.spark.range(0, 1, numPartitions=1), write_merged_file)


def iter_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    """Yield the rows of Arrow batches as tuples."""
    for batch in batches:
        yield from zip(*(column.to_pylist() for column in batch.columns))


def to_arrow_batches(records: Iterable[dict]) -> Iterator[pa.RecordBatch]:
    """Group records into Arrow batches, bounded by row count and the total size of their ``content`` fields."""
    buffer, buffered_bytes = [], 0
    for record in records:
        buffer.append(record)
        buffered_bytes += len(record["content"])
        if buffered_bytes >= BATCH_BYTES or len(buffer) >= BATCH_ROWS:
            yield pa.RecordBatch.from_pylist(buffer)
            buffer, buffered_bytes = [], 0
    if buffer:
        yield pa.RecordBatch.from_pylist(buffer)


def escape_name(name: Column) -> Column:
    """Encode any value as a file name that prevents path traversal and is not treated as hidden or compressed."""
    encoded = replace(
        replace(url_encode(name), lit("+"), lit("%20")), lit("*"), lit("%2A")
    )
    escaped = regexp_replace(encoded, rf"^\.|\.(?=(?i:{CODEC_EXTENSIONS})$)", "%2E")
    return when(name == "", _EMPTY_NAME).otherwise(
        regexp_replace(escaped, "^_|_$", "%5F")
    )


def unescape_name(name: Column) -> Column:
    """Reverse :func:`escape_name`. Names with invalid escape sequences are returned unchanged."""
    decoded = try_url_decode(replace(name, lit("+"), lit("%2B")))
    return when(name == _EMPTY_NAME, "").otherwise(coalesce(decoded, name))


def _resolve_uri(uri: str) -> tuple[fs.FileSystem, str]:
    scheme, _, rest = uri.partition(":")
    if scheme == "file":
        return fs.LocalFileSystem(), "/" + rest.lstrip("/")
    return fs.FileSystem.from_uri(
        f"{_ARROW_SCHEMES.get(scheme, scheme)}:{quote(rest, safe='/:@')}"
    )
