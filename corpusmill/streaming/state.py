"""Keyed streaming state: settings for state larger than memory, and assembly of records from partial updates."""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, forall, inline, shiftright
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from corpusmill.core.runtime import clone_session

# Sentinel slot for pass-through rows, which are not stored in state.
NO_SLOT = -1
WITHDRAWN, PASSED, ADDED = -1, 0, 1
# Keys that differ only in this many low-order bits share a state page.
PAGE_BITS = 5

_PART_COLUMNS = ("key", "slot", "version", "content")
_ARROW_BATCH_ROWS_KEY = "spark.sql.execution.arrow.maxRecordsPerBatch"
_STATE_STORE_PREFIX = "spark.sql.streaming.stateStore"
STATE_SETTINGS = {
    f"{_STATE_STORE_PREFIX}.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    f"{_STATE_STORE_PREFIX}.rocksdb.changelogCheckpointing.enabled": "true",
    f"{_STATE_STORE_PREFIX}.rocksdb.boundedMemoryUsage": "true",
    # With fallocate, every partition preallocates megabytes of disk regardless of its state size.
    f"{_STATE_STORE_PREFIX}.rocksdb.allowFAllocate": "false",
    # This check guards chained stateful operators against late rows, but these streams have no watermark.
    "spark.sql.streaming.statefulOperator.checkCorrectness.enabled": "false",
}


def stateful_session(spark: SparkSession) -> SparkSession:
    """Clone ``spark`` with RocksDB state and changelog checkpointing; explicit settings take precedence."""
    session_conf = spark.conf.getAll
    return clone_session(
        spark,
        {name: session_conf.get(name, value) for name, value in STATE_SETTINGS.items()},
    )


def record_session(spark: SparkSession) -> SparkSession:
    """Create a stateful session for :func:`record_changes`, with small Arrow batches as each row may load a page."""
    session = stateful_session(spark)
    session.conf.set(
        _ARROW_BATCH_ROWS_KEY, spark.conf.getAll.get(_ARROW_BATCH_ROWS_KEY, "1000")
    )
    return session


def read_aggregate_state(
    spark: SparkSession, checkpoint: str, batch_id: int | None = None
) -> DataFrame:
    """Read the keys and running values of a stream's final aggregation as of its latest batch or a recent one."""
    return _read_state(spark, checkpoint, 0, batch_id).select("key.*", "value.*")


def read_aggregated_records(
    spark: SparkSession, checkpoint: str, batch_id: int | None = None
) -> DataFrame:
    """Read ``(key, contents)`` of the complete records in a stream that aggregates :func:`record_changes` output."""
    pages = _read_state(spark, checkpoint, 1, batch_id)
    records = pages.select(inline("value.groupState.records")).select("key", "contents")
    return records.where(forall("contents", lambda content: content.isNotNull()))


def record_changes(parts: DataFrame, n_slots: int) -> DataFrame:
    """Convert a stream of non-null ``(key, slot, version, content)`` into a ``(key, sign, contents)`` changelog.

    For each key, the state holds the content of the highest version in each zero-based slot; on a version tie, the
    first row to arrive is kept. A record is emitted as ``ADDED`` once all its slots are filled. When a batch changes
    it, the old record is emitted as ``WITHDRAWN`` and the new one as ``ADDED``, so sums over ``sign`` always reflect
    the current records. ``NO_SLOT`` rows bypass the state and are emitted as ``PASSED``, with their content at index 0.

    Spark adds milliseconds of overhead per group sent to Python, so adjacent keys, such as a file's line numbers,
    are stored and updated together as one page. Page size is bounded regardless of the number of keys.
    """
    # Spark pads the output with NaN, which would corrupt array and 64-bit integer columns.
    slot_cols = [f"slot_{i}" for i in range(n_slots)]
    to_output_pdf = partial(pd.DataFrame, columns=["key", "sign", *slot_cols])

    def update_page(
        _page_key: tuple, batches: Iterator[pd.DataFrame], state: GroupState
    ) -> Iterator[pd.DataFrame]:
        (stored_records,) = state.getOption or ([],)
        old_records = {
            key: (versions, contents) for key, versions, contents in stored_records
        }
        empty_record = ([None] * n_slots, [None] * n_slots)
        updates = {}
        for pdf in batches:
            passthrough_rows = []
            for key, slot, version, content in zip(
                *(pdf[name].tolist() for name in _PART_COLUMNS)
            ):
                if slot == NO_SLOT:
                    passthrough_rows.append(
                        (str(key), PASSED, content, *[None] * (n_slots - 1))
                    )
                    continue
                versions, contents = updates.setdefault(
                    key, tuple(map(list, old_records.get(key, empty_record)))
                )
                if versions[slot] is None or version > versions[slot]:
                    versions[slot], contents[slot] = version, content
            if passthrough_rows:
                yield to_output_pdf(passthrough_rows)
        if (new_records := old_records | updates) != old_records:
            state.update(([(key, *record) for key, record in new_records.items()],))
        change_rows = []
        for key, (_, new_contents) in updates.items():
            _, old_contents = old_records.get(key, empty_record)
            if new_contents != old_contents and None not in new_contents:
                signed_records = ((WITHDRAWN, old_contents), (ADDED, new_contents))
                change_rows += [
                    (str(key), sign, *record)
                    for sign, record in signed_records
                    if None not in record
                ]
        if change_rows:
            yield to_output_pdf(change_rows)

    typed = parts.selectExpr(
        "bigint(key)", "int(slot)", "bigint(version)", "string(content)"
    )
    paged = typed.mapInArrow(_keep_latest_versions, typed.schema).withColumn(
        "page", shiftright("key", PAGE_BITS)
    )
    changes = paged.groupBy("page").applyInPandasWithState(
        update_page,
        ", ".join(["key string, sign int", *[f"{name} string" for name in slot_cols]]),
        "records array<struct<key: bigint, versions: array<bigint>, contents: array<string>>>",
        "append",
        GroupStateTimeout.NoTimeout,
    )
    return changes.select(
        col("key").cast("long"), "sign", array(*slot_cols).alias("contents")
    )


def _read_state(
    spark: SparkSession, checkpoint: str, operator_id: int, batch_id: int | None
) -> DataFrame:
    """Read an operator's state from a checkpoint. Operator IDs start at 0 with the one closest to the sink."""
    return stateful_session(spark).read.load(
        checkpoint, "statestore", batchId=batch_id, operatorId=operator_id
    )


def _keep_latest_versions(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Keep the latest row per key and slot in each Arrow batch, so a hot key shuffles few rows to its task."""
    for batch in batches:
        sorted_batch = batch.sort_by(
            [("key", "ascending"), ("slot", "ascending"), ("version", "descending")]
        )
        keys = sorted_batch["key"].to_numpy()
        slots = sorted_batch["slot"].to_numpy()
        is_latest = np.ones(len(sorted_batch), bool)
        is_latest[1:] = (keys[1:] != keys[:-1]) | (slots[1:] != slots[:-1])
        yield sorted_batch.filter(is_latest | (slots == NO_SLOT))
