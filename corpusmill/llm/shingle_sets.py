"""Build the distinct shingle sets of a corpus, each sorted by ascending document frequency for a similarity join.

Shingles are counted across the whole corpus. A shingle that occurs in only one document cannot be in any
intersection, so it is pruned, as is every set with too few remaining shingles to reach the similarity threshold.

Shingles are shuffled to their counting bucket as 32-bit keys. A key collision only inflates their frequency,
which affects their sort order but not the result.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, coalesce, col, desc, lit, struct

from corpusmill.core.joins import broadcast_if_small, salted_join
from corpusmill.core.ragged import (
    lengths_to_offsets,
    to_list_array,
    offsets_to_row_indices,
    pack_binary,
    concat_ranges,
    row_sums,
    find_run_offsets,
    unpack_binary,
)
from corpusmill.core.scratch import materialize
from corpusmill.llm.words import Words, mix64, text_slices

SHINGLES_PER_BUCKET = 1_000_000
# Shingles frequent enough to skew the buckets are counted map-side, and the list of them is broadcast.
MIN_HOT_COUNT = 500
MAX_HOT_SHINGLES = 250_000

_HOT_KEY = 0
_KEY_LEVEL_DTYPE = np.dtype([("key", "<u4"), ("level", "u1")])
_SHINGLE_STATS_SCHEMA = "doc_id long, fingerprint binary, shingle long, count long"
_BUCKET_COUNTS_SCHEMA = "home int, bucket long, owners binary, counted binary"
_CANDIDATE_SETS_SCHEMA = (
    "doc_id long, copies long, fingerprint binary, keys binary, levels binary"
)
_SETS_SCHEMA = (
    "set_id long, copies long, size long, shared array<long>, centrality double"
)

Batches = Iterator[pa.RecordBatch]


@dataclass(frozen=True)
class ShingleSets:
    """``members`` is ``(doc_id, size, set_id, copies)``; ``set_id`` is the lowest id of the set's ``copies`` documents.

    ``joinable`` is ``(set_id, copies, size, shared, centrality)`` for the join candidates. ``shared`` holds the
    shingles that also occur in other documents, rarest first, and ``centrality`` measures how frequent they are.
    """

    members: DataFrame
    joinable: DataFrame


def shingle_sets(texts: DataFrame, width: int, threshold: Fraction) -> ShingleSets:
    """Build shingle sets from non-null ``(doc_id, text)`` rows, keeping the largest set for a duplicate id."""
    stats = materialize(
        texts.mapInArrow(partial(_compute_shingle_stats, width), _SHINGLE_STATS_SCHEMA),
        "census",
    )
    members = materialize(
        _assign_set_ids(stats.filter(col("doc_id").isNotNull())), "members"
    )
    counter = _ShingleCounter.for_census(stats, width)

    postings = texts.mapInArrow(counter.post, "bucket int, keys binary, owners binary")
    bucket_counts = postings.repartitionById(counter.n_buckets, "bucket").mapInArrow(
        counter.count, _BUCKET_COUNTS_SCHEMA
    )
    representatives = members.filter(col("doc_id") == col("set_id")).withColumn(
        "home", counter.home_of("doc_id")
    )
    grouped = [
        df.repartitionById(counter.n_buckets, "home").groupBy("home")
        for df in (representatives, bucket_counts)
    ]
    selected_sets = (
        grouped[0]
        .cogroup(grouped[1])
        .applyInArrow(
            lambda sets, counts: _select_candidate_sets(sets, counts, threshold),
            _CANDIDATE_SETS_SCHEMA,
        )
    )
    candidates = materialize(selected_sets, "wanted")

    candidate_texts = texts.join(
        broadcast_if_small(candidates.select("doc_id")), "doc_id", "left_semi"
    )
    sorted_sets = candidate_texts.join(candidates.hint("merge"), "doc_id").mapInArrow(
        counter.order, _SETS_SCHEMA
    )
    return ShingleSets(
        members.drop("fingerprint"),
        materialize(sorted_sets.dropDuplicates(["set_id"]), "sets"),
    )


def _compute_shingle_stats(width: int, batches: Batches) -> Batches:
    """Yield each set's size and fingerprint, plus a count for each shingle found in at least three sets of a slice."""
    for batch in batches:
        for rows in text_slices(batch["text"]):
            shingles, offsets = Words.of(batch["text"][rows]).shingle_sets(width)
            unique_shingles, counts = np.unique(
                shingles.view(np.int64), return_counts=True
            )
            set_columns = {
                "doc_id": batch["doc_id"][rows],
                "fingerprint": _compute_fingerprints(shingles, offsets),
            }
            tables = [
                pa.table({**set_columns, "count": np.diff(offsets)}),
                pa.table(
                    {
                        "shingle": unique_shingles[counts > 2],
                        "count": counts[counts > 2],
                    }
                ),
            ]
            stats = pa.concat_tables(tables, promote_options="default")
            yield from stats.select(
                ["doc_id", "fingerprint", "shingle", "count"]
            ).to_batches()


def _compute_fingerprints(shingles: np.ndarray, offsets: np.ndarray) -> pa.Array:
    hash_pairs = np.column_stack(
        [row_sums(shingles, offsets), row_sums(mix64(shingles), offsets)]
    )
    return pack_binary(hash_pairs.ravel(), np.arange(len(offsets)) * 2)


def _assign_set_ids(doc_stats: DataFrame) -> DataFrame:
    largest_set = F.max(struct(col("count").alias("size"), "fingerprint")).alias("set")
    documents = doc_stats.groupBy("doc_id").agg(largest_set).select("doc_id", "set.*")
    duplicate_sets = (
        documents.filter("size > 0")
        .groupBy("fingerprint")
        .agg(F.min("doc_id").alias("set_id"), F.count("*").alias("copies"))
        .filter("copies > 1")
    )
    members = salted_join(
        documents, duplicate_sets, "fingerprint", ["doc_id"], "left", keys=doc_stats
    )
    return members.withColumns(
        {"set_id": coalesce("set_id", "doc_id"), "copies": coalesce("copies", lit(1))}
    )


@dataclass(frozen=True)
class _ShingleCounter:
    """Counts shingles in hash buckets and uses the counts to sort each set by ascending frequency."""

    width: int
    n_buckets: int
    hot: Broadcast

    @classmethod
    def for_census(cls, stats: DataFrame, width: int) -> "_ShingleCounter":
        sc = stats.sparkSession.sparkContext
        total_shingles = (
            stats.filter(col("doc_id").isNotNull()).agg(F.sum("count")).first()[0] or 0
        )
        counts = (
            stats.filter(col("shingle").isNotNull())
            .groupBy("shingle")
            .agg(F.sum("count").alias("count"))
        )
        hot = (
            counts.filter(col("count") >= MIN_HOT_COUNT)
            .orderBy(desc("count"))
            .limit(MAX_HOT_SHINGLES)
            .toArrow()
        )
        hot = hot.sort_by("shingle")
        n_buckets = max(
            math.ceil(total_shingles / SHINGLES_PER_BUCKET), sc.defaultParallelism
        )
        return cls(
            width,
            n_buckets,
            sc.broadcast(
                (hot["shingle"].to_numpy(), _quantize_counts(hot["count"].to_numpy()))
            ),
        )

    def post(self, batches: Batches) -> Batches:
        """Yield one postings row per slice and bucket. Hot shingles are bucketed by document id under a sentinel key."""
        for batch in batches:
            for rows in text_slices(batch["text"]):
                shingles, offsets = Words.of(batch["text"][rows]).shingle_sets(
                    self.width
                )
                doc_ids = np.repeat(batch["doc_id"][rows].to_numpy(), np.diff(offsets))
                is_hot = _lookup_sorted(*self.hot.value, shingles.view(np.int64)) > 0
                buckets = np.where(is_hot, self._home(doc_ids), self._bucket(shingles))
                keys = np.where(is_hot, np.uint32(_HOT_KEY), shingles.astype(np.uint32))
                order, run_offsets = self._grouped(buckets)
                yield pa.record_batch(
                    {
                        "bucket": buckets[order[run_offsets[:-1]]].astype(np.int32),
                        "keys": pack_binary(keys[order], run_offsets),
                        "owners": pack_binary(doc_ids[order], run_offsets),
                    }
                )

    def count(self, batches: Batches) -> Batches:
        """Count the keys in this partition's bucket and yield the repeated or hot ones, one row per document bucket."""
        all_batches = list(batches)
        if not all_batches:
            return
        postings = pa.Table.from_batches(all_batches)
        keys = unpack_binary(postings["keys"], np.uint32)[0]
        doc_ids = unpack_binary(postings["owners"], np.int64)[0]
        _, inverse, counts = np.unique(keys, return_inverse=True, return_counts=True)
        shared_indices = np.flatnonzero((counts[inverse] > 1) | (keys == _HOT_KEY))
        doc_buckets = self._home(doc_ids[shared_indices])
        order, run_offsets = self._grouped(doc_buckets)
        shared_indices, key_levels = shared_indices[order], np.empty(
            len(shared_indices), _KEY_LEVEL_DTYPE
        )
        key_levels["key"], key_levels["level"] = keys[shared_indices], _quantize_counts(
            counts[inverse[shared_indices]]
        )
        yield pa.record_batch(
            {
                "home": doc_buckets[order[run_offsets[:-1]]].astype(np.int32),
                "bucket": np.full(len(run_offsets) - 1, postings["bucket"][0].as_py()),
                "owners": pack_binary(doc_ids[shared_indices], run_offsets),
                "counted": pack_binary(key_levels, run_offsets),
            }
        )

    def home_of(self, doc_id_col: str) -> Column:
        """Return the document bucket (``home``), where all shingle counts for a document are collected."""
        return arrow_udf(
            lambda ids: pa.array(self._home(ids.to_numpy()), pa.int32()), "int"
        )(doc_id_col)

    def order(self, batches: Batches) -> Batches:
        """Yield frequency-sorted shingle sets from texts joined with their shingle counts."""
        for batch in batches:
            for rows in text_slices(batch["text"]):
                chunk = batch[rows]
                shingles, offsets = Words.of(chunk["text"]).shingle_sets(self.width)
                levels = self._levels(shingles, chunk)
                order = np.lexsort((levels, offsets_to_row_indices(offsets)))
                shared_shingles = shingles[order[levels[order] > 0]].view(np.int64)
                sets = pa.record_batch(
                    {
                        "set_id": chunk["doc_id"],
                        "copies": chunk["copies"],
                        "size": np.diff(offsets),
                        "shared": to_list_array(
                            shared_shingles,
                            lengths_to_offsets(row_sums(levels > 0, offsets, np.int64)),
                        ),
                        "centrality": row_sums(levels, offsets, np.int64)
                        / np.maximum(np.diff(offsets), 1),
                    }
                )
                yield sets.filter(
                    pc.equal(
                        _compute_fingerprints(shingles, offsets), chunk["fingerprint"]
                    )
                )

    def _levels(self, shingles: np.ndarray, candidates: pa.RecordBatch) -> np.ndarray:
        unique_keys, first_indices = np.unique(
            unpack_binary(candidates["keys"], np.int64)[0], return_index=True
        )
        keys = self._bucket(shingles) << 32 | shingles.astype(np.uint32)
        levels = _lookup_sorted(
            unique_keys, unpack_binary(candidates["levels"])[0][first_indices], keys
        )
        hot_levels = _lookup_sorted(*self.hot.value, shingles.view(np.int64))
        return np.where(hot_levels > 0, hot_levels, levels)

    def _bucket(self, hashes: np.ndarray) -> np.ndarray:
        return (hashes >> np.uint64(32)).view(np.int64) * self.n_buckets >> 32

    def _home(self, doc_ids: np.ndarray) -> np.ndarray:
        return self._bucket(mix64(doc_ids.view(np.uint64)))

    def _grouped(self, buckets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        order = np.argsort(
            buckets.astype(np.min_scalar_type(self.n_buckets)), kind="stable"
        )
        return order, find_run_offsets(buckets[order])


def _select_candidate_sets(
    sets: pa.Table, bucket_counts: pa.Table, threshold: Fraction
) -> pa.Table:
    """Return a document bucket's sets that share enough shingles, with the keys and frequency levels of those shingles."""
    doc_ids, (key_levels, offsets) = unpack_binary(bucket_counts["owners"], np.int64)[
        0
    ], unpack_binary(bucket_counts["counted"], _KEY_LEVEL_DTYPE)
    keys = (
        np.repeat(bucket_counts["bucket"].to_numpy(), np.diff(offsets)) << 32
        | key_levels["key"]
    )
    order = np.argsort(doc_ids, kind="stable")
    starts, ends = (
        np.searchsorted(doc_ids[order], sets["doc_id"].to_numpy(), side)
        for side in ("left", "right")
    )
    n_shared = ends - starts
    is_candidate = (n_shared > 0) & (
        n_shared * threshold.denominator
        >= sets["size"].to_numpy() * threshold.numerator
    )
    indices = order[concat_ranges(starts[is_candidate], n_shared[is_candidate])]
    offsets = lengths_to_offsets(n_shared[is_candidate])
    candidates = sets.select(["doc_id", "copies", "fingerprint"]).filter(is_candidate)
    levels = pack_binary(key_levels["level"][indices], offsets)
    return candidates.append_column(
        "keys", pack_binary(keys[indices], offsets)
    ).append_column("levels", levels)


def _quantize_counts(counts: np.ndarray) -> np.ndarray:
    """Quantize counts to one-byte, log-scale frequency levels. Only a count of one maps to level 0."""
    return (4 * np.log2(counts)).astype(np.uint8)


def _lookup_sorted(
    keys: np.ndarray, values: np.ndarray, query_keys: np.ndarray
) -> np.ndarray:
    """Look up the values of ``query_keys`` in the ascending ``keys``, returning 0 for missing keys."""
    if not len(keys):
        return np.zeros(len(query_keys), values.dtype)
    indices = np.minimum(np.searchsorted(keys, query_keys), len(keys) - 1)
    return values[indices] * (keys[indices] == query_keys)
