"""Streaming audit of how many documents each filter removes, for every ordering of the filters.

Each document is reduced to a bitmask of failed filters, and counts are aggregated by part and mask. Only the duplicate
filter depends on other documents, so the stream's keyed state tracks the minimum id for each text. When a smaller id
arrives, the previous canonical document is retracted from the counters and recounted as a duplicate.
Texts are read once and never shuffled, and the results for all orderings are derived from the counters.
"""

from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass
from functools import partial
from itertools import permutations

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    bool_or,
    col,
    expr,
    inline,
    length,
    lit,
    octet_length,
    pmod,
    regexp_replace,
    sha2,
    size,
    substring,
    unhex,
    when,
    xxhash64,
)
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from corpusmill.core.joins import broadcast_if_small
from corpusmill.core.scratch import materialize, scratch_path
from corpusmill.core.storage import Location
from corpusmill.functions.arrays import constant_array, evaluate_once
from corpusmill.functions.text import null_to_empty_string
from corpusmill.functions.tokens import find_all
from corpusmill.streaming.arrivals import FileStreamSource, append_batch
from corpusmill.streaming.state import stateful_session

# A predicate on (text, words) that is true when a document fails the filter.
Filter = Callable[[Column, Column], Column]

MAX_FILTERS = 7
# Approximate input size per state key.
BYTES_PER_KEY = 1 << 20

_DIGEST_BYTES = 16
_COUNTER_KEYS = ["part", "mask", "good", "toxic"]
_COUNTERS_SCHEMA = "part string, mask int, good boolean, toxic boolean, n bigint"
_STEP_SCHEMA = "struct<filter_order:string,step:int,bit:int,done:int>"


def is_short(text: Column, words: Column) -> Column:
    """Flag documents with fewer than 100 words."""
    return size(words) < 100


def is_repetitive(text: Column, words: Column) -> Column:
    """Flag documents whose distinct-word ratio is below 80%."""
    return 100 * size(array_distinct(words)).cast("long") < 80 * size(words).cast(
        "long"
    )


def is_shouting(text: Column, words: Column) -> Column:
    """Flag documents in which more than 10% of the characters are uppercase ASCII letters."""
    return 10 * octet_length(regexp_replace(text, "[^A-Z]+", "")).cast("long") > length(
        text
    )


def has_symbols(text: Column, words: Column) -> Column:
    """Flag documents containing any character typical of markup or spam."""
    return text.rlike("[#$%&*|]")


STANDARD_FILTERS = {
    "A": is_short,
    "B": is_repetitive,
    "C": is_shouting,
    "D": has_symbols,
}


@dataclass(frozen=True)
class FilterAudit:
    """Audit ``filters``, keyed by letter, plus an exact-duplicate filter identified by the letter ``duplicate``.

    Words are split on ASCII whitespace. Null texts and parts are treated as empty strings, and a null filter result
    counts as a pass. A row is a duplicate if another row has the same text and a smaller id. Every row is counted, so
    rows that share a text's minimum id are not duplicates. Rows with a null id are excluded from deduplication. Texts
    are compared by their SHA-256 digest, truncated to 128 bits.
    """

    filters: Mapping[str, Filter]
    duplicate: str = "E"

    def __post_init__(self) -> None:
        letters = self._letters()
        if (
            any(len(letter) != 1 for letter in letters)
            or not len(set(letters)) == len(letters) <= MAX_FILTERS
        ):
            raise ValueError(
                f"name at most {MAX_FILTERS} filters, each by a letter of its own"
            )

    def start(
        self,
        documents: FileStreamSource,
        labels: DataFrame,
        output: str,
        part: str = "lang",
        expected_bytes: int = 0,
    ) -> StreamingQuery:
        """Start the audit query, reading only ``doc_id``, ``text`` and the string column named by ``part``.

        ``labels`` has columns ``(doc_id, quality, toxic)``. A document is good or toxic if any of its label rows has a
        1 in the corresponding column. Restarting with the same ``output`` processes only new files. The first run
        sizes the state for the existing input or ``expected_bytes``, whichever is larger.
        """
        spark = stateful_session(labels.sparkSession)
        n_keys = self._settle_layout(
            spark, documents.folder, output, part, expected_bytes
        )
        docs = documents.read(
            spark, f"doc_id bigint, text string, `{part}` string"
        ).toDF("doc_id", "text", "part")
        labeled = (
            self._marked(docs)
            .join(_flags(spark, labels), "doc_id", "left")
            .fillna(False)
        )
        keyed = labeled.select(
            pmod(xxhash64("digest"), lit(n_keys)).alias("key"),
            "digest",
            "doc_id",
            *_COUNTER_KEYS,
            expr("1L AS n"),
        )
        duplicate_bit = 1 << len(self.filters)
        deltas = (
            keyed.mapInArrow(partial(_combine, duplicate_bit), keyed.schema)
            .groupBy("key")
            .applyInPandasWithState(
                partial(_update_dedup_state, duplicate_bit),
                _COUNTERS_SCHEMA,
                "holders binary",
                "append",
                GroupStateTimeout.NoTimeout,
            )
        )

        def write_batch(batch: DataFrame, batch_id: int) -> None:
            # Replayed batches must also be evaluated, because evaluation is what commits their state.
            aggregated = materialize(
                batch.groupBy(_COUNTER_KEYS).agg(F.sum("n").alias("n")), "changes"
            )
            append_batch(aggregated, f"{output}/changes", batch_id)

        return documents.write(deltas, output, write_batch)

    def counters(self, spark: SparkSession, output: str) -> DataFrame:
        """Return the current counts as ``(part, mask, good, toxic, n)``.

        Bit ``i`` of ``mask`` corresponds to filter ``i``, with the duplicate filter last.
        """
        deltas = spark.read.schema(_COUNTERS_SCHEMA).parquet(f"{output}/changes")
        return deltas.groupBy(_COUNTER_KEYS).agg(F.sum("n").alias("n")).where("n != 0")

    def report(self, counters: DataFrame) -> DataFrame:
        """Return document counts by ``part``, ``filter_order`` and 1-based ``step``. Empty input yields no rows.

        ``kept`` counts documents remaining after the step and ``removed`` those it drops; ``good_lost`` and
        ``toxic_lost`` are subsets of ``removed``. ``redundant`` counts documents that fail the step's filter but were
        already removed, and ``unique_fails`` those that fail only this filter. ``shapley`` sums the filter's removals
        over all orderings; divide it by the number of orderings to get the Shapley value.
        """
        bits = {letter: 1 << index for index, letter in enumerate(self._letters())}
        steps = [
            {
                "filter_order": "".join(order),
                "step": i + 1,
                "bit": bits[letter],
                "done": sum(map(bits.get, order[:i])),
            }
            for order in permutations(bits)
            for i, letter in enumerate(order)
        ]
        mask = col("mask")
        fails = mask.bitwiseAND(col("bit")) != 0
        already_removed = mask.bitwiseAND(col("done")) != 0
        metrics = {
            "kept": ~fails & ~already_removed,
            "removed": fails & ~already_removed,
            "redundant": fails & already_removed,
            "unique_fails": mask == col("bit"),
            "good_lost": fails & ~already_removed & col("good"),
            "toxic_lost": fails & ~already_removed & col("toxic"),
        }
        exploded = counters.select("*", inline(constant_array(steps, _STEP_SCHEMA)))
        step_counts = exploded.groupBy("part", "filter_order", "step", "bit").agg(
            *[
                F.sum(when(condition, col("n")).otherwise(0)).alias(name)
                for name, condition in metrics.items()
            ]
        )
        return step_counts.withColumn(
            "shapley", F.sum("removed").over(Window.partitionBy("part", "bit"))
        ).drop("bit")

    def _letters(self) -> list[str]:
        return [*self.filters, self.duplicate]

    def _marked(self, rows: DataFrame) -> DataFrame:
        text, words = col("text"), col("words")
        tokenized = rows.withColumn("text", null_to_empty_string(text)).withColumn(
            "words", evaluate_once(find_all(text, r"\S+"))
        )
        bits = [
            when(predicate(text, words), 1 << i).otherwise(0)
            for i, predicate in enumerate(self.filters.values())
        ]
        digest = unhex(substring(sha2(text, 256), 1, 2 * _DIGEST_BYTES))
        return tokenized.select(
            "doc_id",
            digest.alias("digest"),
            null_to_empty_string("part").alias("part"),
            sum(bits, lit(0)).alias("mask"),
        )

    def _settle_layout(
        self,
        spark: SparkSession,
        source: str,
        output: str,
        part: str,
        expected_bytes: int,
    ) -> int:
        """Return the number of state keys. The first run fixes this number, the part column and the mask layout."""
        layout_file = Location(spark, f"{output}/layout.json")
        signature = [part, *self._letters()]
        if not layout_file.exists():
            Location(spark, f"{output}/changes").make_folder()
            input_bytes = max(Location(spark, source).size(), expected_bytes)
            layout_file.write_json(
                {"meaning": signature, "n_keys": input_bytes // BYTES_PER_KEY + 1}
            )
        layout = layout_file.read_json()
        if layout["meaning"] != signature:
            raise ValueError(f"{output} was counted by {layout['meaning']}")
        return layout["n_keys"]


def _flags(spark: SparkSession, labels: DataFrame) -> DataFrame:
    """Return ``(doc_id, good, toxic)`` in the streaming session, materialized once for all micro-batches."""
    flags = labels.groupBy("doc_id").agg(
        bool_or(col("quality") == 1).alias("good"),
        bool_or(col("toxic") == 1).alias("toxic"),
    )
    path = scratch_path(labels.sparkSession, "labels")
    flags.where("good OR toxic").write.parquet(path)
    return broadcast_if_small(spark.read.schema(flags.schema).parquet(path))


def _is_duplicate(rows: pa.Table) -> np.ndarray:
    """Return a boolean mask of rows for which another row has the same digest and a smaller id."""
    digest_idx = rows["digest"].combine_chunks().dictionary_encode().indices.to_numpy()
    int64_max = np.iinfo(np.int64).max
    ids = rows["doc_id"].fill_null(int64_max).to_numpy()
    min_ids = np.full(len(rows), int64_max)
    np.minimum.at(min_ids, digest_idx, ids)
    return (ids > min_ids[digest_idx]) & rows["doc_id"].is_valid().to_numpy()


def _replace_columns(rows: pa.Table, **columns: pa.Array | np.ndarray) -> pa.Table:
    return pa.table({name: columns.get(name, rows[name]) for name in rows.column_names})


def _aggregate_counts(rows: pa.Table) -> pa.Table:
    """Sum ``n``, which must be the last column, grouping by all other columns."""
    aggregated = rows.group_by(rows.column_names[:-1], use_threads=False).aggregate(
        [("n", "sum")]
    )
    return aggregated.rename_columns(rows.column_names)


def _combine(bit: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Flag and pre-aggregate duplicates in each Arrow batch so that heavily duplicated texts shuffle only a few rows.

    Resolved rows have their digest and id cleared, and pass through the stateful operator only to be counted.
    """
    for batch in batches:
        rows = pa.table(batch)
        is_duplicate = _is_duplicate(rows)
        is_resolved = is_duplicate | rows["doc_id"].is_null().to_numpy()
        yield from _aggregate_counts(
            _replace_columns(
                rows,
                digest=pc.if_else(is_resolved, b"", rows["digest"]),
                doc_id=pc.if_else(is_resolved, 0, rows["doc_id"]),
                mask=rows["mask"].to_numpy() | (is_duplicate * np.int32(bit)),
            )
        ).to_batches()


def _update_dedup_state(
    bit: int, _: tuple, arrived: Iterator[pd.DataFrame], state: GroupState
) -> Iterator[pd.DataFrame]:
    """Yield counter deltas for one state key. The state stores the canonical (minimum-id) rows for each text."""
    canonical = [pa.ipc.open_stream(state.get[0]).read_all()] if state.exists else []
    for chunk in arrived:
        rows = pa.concat_tables(
            [*canonical, pa.table({name: chunk[name] for name in chunk.columns[1:]})]
        )
        is_new = np.arange(len(rows)) >= len(rows) - len(chunk)
        has_digest = pc.not_equal(rows["digest"], b"").to_numpy()
        is_duplicate = _is_duplicate(rows)
        counts = rows.select([*_COUNTER_KEYS, "n"])
        retractions = _replace_columns(counts, n=pc.negate(counts["n"])).filter(
            is_duplicate & ~is_new
        )
        additions = _replace_columns(
            counts, mask=counts["mask"].to_numpy() | (is_duplicate * np.int32(bit))
        ).filter(is_duplicate | is_new)
        yield _aggregate_counts(pa.concat_tables([retractions, additions])).to_pandas()
        canonical = [_aggregate_counts(rows.filter(has_digest & ~is_duplicate))]
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, canonical[0].schema) as writer:
        writer.write_table(canonical[0])
    state.update((sink.getvalue().to_pybytes(),))
