"""Detect benchmark contamination in documents: exact, partial and near-duplicate matches of benchmark items.

Each item is indexed by its anchors: its highest-weight shingles, chosen so that the total weight of the remaining ones
is below the threshold (prefix filtering, Chaudhuri et al. 2006). Any passage that meets the threshold must contain an
anchor, so there are no false negatives. Candidate passages are then verified by exact weighted shingle overlap.

A single-shard benchmark is broadcast, which avoids shuffling documents. For larger benchmarks only the anchors are
broadcast (eight bytes each). Documents are still scanned once, and those containing an anchor are routed to its shards.
"""

import math
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass, replace
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    collect_list,
    count,
    explode,
    lit,
    monotonically_increasing_id,
    octet_length,
    pmod,
    sequence,
    size,
    struct,
    xxhash64,
)

from corpusmill.core.joins import broadcast_if_small, salted_join
from corpusmill.core.ragged import (
    lengths_to_offsets,
    flatten,
    to_list_array,
    offsets_to_row_indices,
    concat_ranges,
    row_sums,
    find_run_offsets,
    iter_batch_slices,
)
from corpusmill.core.rows import explode_array
from corpusmill.core.scratch import IterationCheckpointer, materialize
from corpusmill.functions.arrays import constant_array
from corpusmill.llm.words import (
    NOT_ALPHANUMERIC,
    Words,
    mix64,
    sanitize_text,
    text_slices,
)

MAX_SHARD_WORDS = 250_000
# Maximum anchors per document scan; covers 32 million benchmark words at the default threshold.
MAX_SCANNED_ANCHORS = 8_000_000
ROUTED_BYTES_PER_TASK = 16 << 20
VERIFY_BATCH_WORDS = 500_000

# An item's total weight in fixed point. Integer weights avoid floating-point drift in cumulative sums.
_FIXED_POINT_SCALE = 1 << 60
_SLOT_BITS = 20
_SHARD_MASK = np.uint64(0xFFFF)
_LEAKS_SCHEMA = (
    "array<struct<item_id:long,similarity:double,first_word:long,end_word:long>>"
)
# Non-ASCII whitespace and punctuation: the Latin-1, general, CJK and full-width ranges.
_UNICODE_PUNCTUATION = r"[\x{80}-\x{bf}\x{2000}-\x{206f}\x{3000}-\x{303f}\x{ff01}-\x{ff0f}\x{ff1a}-\x{ff20}]"
# Scripts that do not separate words with spaces.
_UNSPACED_SCRIPTS = (
    r"[\p{Han}\p{Hiragana}\p{Katakana}\p{Khmer}\p{Lao}\p{Myanmar}\p{Thai}]"
)


@dataclass(frozen=True)
class ContaminationDetector:
    """Detect leaked benchmark items using shingles of ``width`` words and a similarity ``threshold``.

    Similarity is the fraction of an item's shingle weight contained in a passage. Passage length is limited to the
    item's length plus an eighth on each side to allow for insertions. Shingles are weighted by inverse item frequency,
    so an instruction shared by many items does not trigger a match on its own. Case and punctuation are ignored. An
    item is reported whenever a passage meets the threshold, even if the document is shorter than the item.

    In scripts without spaces, each character counts as a word. Items shorter than a shingle must appear in full. Items
    with fewer than ``min_words`` words would often match by chance, so they only match texts of exactly those words.
    """

    width: int = 5
    threshold: float = 0.75
    min_words: int = 3

    def find(
        self,
        docs: DataFrame,
        benchmark: DataFrame,
        key: str = "doc_id",
        text: str = "text",
    ) -> DataFrame:
        """Return ``(key, item_id, similarity, first_word, end_word)`` for each matching document-item pair.

        ``benchmark`` has columns ``(item_id, text)``. The highest-scoring passage is reported (the first on ties), and
        ``end_word`` is exclusive. Rows are evaluated independently even if keys repeat; other columns are ignored.

        Null or empty documents and items never match, nor do items with a null id. Items are deduplicated, and the
        result is empty if either input is empty.
        """
        texts = docs.select(col(key).alias("key"), sanitize_text(text).alias("text"))
        leaks_df = reduce(
            DataFrame.union,
            [scanner.leaks(texts) for scanner in self._scans(benchmark)],
        )
        return leaks_df.select(col("key").alias(key), "leak.*")

    def drop_contaminated(
        self, docs: DataFrame, benchmark: DataFrame, text: str = "text"
    ) -> DataFrame:
        """Return the rows of ``docs`` for which :meth:`find` reports no match."""
        checkpointer = IterationCheckpointer("clean")
        for i, scanner in enumerate(self._scans(benchmark)):
            # Checkpoint between scans so Spark does not load the anchors of several scans into one task.
            docs = scanner.clean(
                checkpointer.advance(docs) if i else docs, sanitize_text(text)
            )
        return docs

    def _scans(self, benchmark: DataFrame) -> Iterator["_DirectScan | _RoutedScan"]:
        config = _Matching(self.width, self.threshold, self.min_words)
        items = materialize(self._weigh(benchmark, config), "items")
        n_shards = math.ceil(
            (items.agg(F.sum(size("weights") + self.width)).first()[0] or 1)
            / MAX_SHARD_WORDS
        )
        if n_shards == 1:
            yield _DirectScan(config, items)
            return
        # An item's anchor count is at most this fraction of its shingles, plus one.
        anchor_ratio = max(1 - self.threshold, 1 / self.width)
        shards_per_scan = min(
            math.ceil(MAX_SCANNED_ANCHORS / (anchor_ratio * MAX_SHARD_WORDS)),
            int(_SHARD_MASK),
            n_shards,
        )
        for first_shard in range(0, n_shards, shards_per_scan):
            sharded = items.withColumn(
                "shard", pmod(xxhash64("item_id", "text"), lit(n_shards)) - first_shard
            )
            yield _ShardedScanner(
                config,
                sharded.filter(col("shard").between(0, shards_per_scan - 1)),
                shards_per_scan,
            )

    @staticmethod
    def _weigh(benchmark: DataFrame, config: "_Matching") -> DataFrame:
        """Return ``(item_id, text, shingles, weights)``, weighting each shingle by 1 / the number of texts with it."""

        @arrow_udf("array<long>")
        def compute_shingle_set(texts: pa.Array) -> pa.Array:
            words = _tokenize_normalized(texts)
            (shingles, offsets), widths = words.shingle_sets(
                config.width
            ), config.width_for(np.diff(words.bounds))
            for width in range(config.min_words, config.width):
                short_shingles, short_offsets = words.shingles(width)
                shingles[offsets[:-1][widths == width]] = short_shingles[
                    short_offsets[:-1][widths == width]
                ]
            return to_list_array(shingles.view(np.int64), offsets)

        items = (
            benchmark.select(
                col("item_id").cast("long"), sanitize_text("text").alias("text")
            )
            .dropna()
            .distinct()
        )
        items = materialize(
            items.withColumn("set", compute_shingle_set("text")).withColumn(
                "key", xxhash64("set")
            ),
            "items",
        )
        postings = items.dropDuplicates(["key"]).select(
            "key", explode("set").alias("shingle")
        )
        weights = postings.groupBy("shingle").agg((1 / count("*")).alias("weight"))
        weighted = (
            salted_join(postings, weights, "shingle", ["key"])
            .groupBy("key")
            .agg(collect_list(struct("shingle", "weight")).alias("entries"))
        )
        return salted_join(items, weighted, "key", ["item_id"]).select(
            "item_id",
            "text",
            col("entries.shingle").alias("shingles"),
            col("entries.weight").alias("weights"),
        )


@dataclass(frozen=True)
class _Matching:
    """Matching configuration that can be serialized to executors without the driver-side planning code."""

    width: int
    threshold: float
    min_words: int

    def width_for(self, n_words: np.ndarray) -> np.ndarray:
        """Return the shingle width to use for items with the given word counts."""
        return np.where(
            n_words < self.min_words, self.width, np.minimum(n_words, self.width)
        )


class _DirectScan:
    """Match documents map-side against a single broadcast shard."""

    def __init__(self, config: _Matching, items: DataFrame):
        shard = items.sparkSession.sparkContext.broadcast(items.toArrow())

        @arrow_udf(_LEAKS_SCHEMA)
        def find_leaks(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            yield from map(_Shard(shard.value, config).search, batches)

        self._find_leaks = find_leaks

    def leaks(self, texts: DataFrame) -> DataFrame:
        """Return a ``(key, leak)`` row for each match in the ``(key, text)`` input."""
        return explode_array(texts, ["key"], self._find_leaks("text"), "leak")

    def clean(self, docs: DataFrame, text: Column) -> DataFrame:
        """Drop contaminated rows."""
        return docs.filter(size(self._find_leaks(text)) == 0)


class _ShardedScanner:
    """Scan for the anchors of many shards in one pass, then verify each document against only its candidate shards."""

    def __init__(self, config: _Matching, items: DataFrame, n_shards: int):
        def build_routes(shard_key: tuple, shard_items: pa.Table) -> pa.Table:
            anchors = np.concatenate(
                [index.anchors for index in _Shard(shard_items, config).indexes]
            )
            return pa.table(
                {
                    "route": np.unique(
                        anchors & ~_SHARD_MASK | np.uint64(shard_key[0].as_py())
                    ).view(np.int64)
                }
            )

        routes = (
            items.groupBy("shard")
            .applyInArrow(build_routes, "route long")
            .toArrow()["route"]
            .to_numpy()
        )
        broadcast_routes = items.sparkSession.sparkContext.broadcast(
            np.sort(routes.view(np.uint64))
        )
        self._settings = config
        self._items = items
        self._n_shards = n_shards
        self._touched = _make_shard_router(
            broadcast_routes,
            range(min(config.min_words, config.width), config.width + 1),
        )

    def leaks(self, texts: DataFrame) -> DataFrame:
        """Return ``(key, leak)`` rows for the ``(key, text)`` input, replicating hot shards to mitigate skew."""
        routed = explode_array(texts, ["key", "text"], self._touched("text"), "shard")
        routed = materialize(
            routed.withColumn("serial", monotonically_increasing_id()), "routed"
        )
        bytes_by_shard = dict(
            routed.groupBy("shard").agg(F.sum(octet_length("text"))).collect()
        )
        tasks_per_shard = [
            bytes_by_shard.get(shard, 0) // ROUTED_BYTES_PER_TASK + 1
            for shard in range(self._n_shards)
        ]
        n_tasks = constant_array(tasks_per_shard, "long")[col("shard").cast("int")]
        salted_texts = routed.withColumn("task", pmod(xxhash64("serial"), n_tasks))
        replicated_items = self._items.withColumn(
            "task", explode(sequence(lit(0), n_tasks - 1))
        )
        groups = salted_texts.groupBy("shard", "task").cogroup(
            replicated_items.groupBy("shard", "task")
        )
        schema = (
            f"key {texts.schema['key'].dataType.simpleString()}, leaks {_LEAKS_SCHEMA}"
        )
        return explode_array(
            groups.applyInArrow(_make_verifier(self._settings), schema),
            ["key"],
            "leaks",
            "leak",
        )

    def clean(self, docs: DataFrame, text: Column) -> DataFrame:
        """Drop contaminated rows. Documents are read twice so that only those containing an anchor are shuffled."""
        is_candidate = size(self._touched(text)) > 0
        row_id = monotonically_increasing_id()
        candidates = docs.filter(is_candidate).select(
            row_id.alias("key"), text.alias("text"), struct("*").alias("row")
        )
        candidates = materialize(candidates, "suspects")
        contaminated_keys = materialize(
            self.leaks(candidates.drop("row")).select("key").distinct(), "leaking"
        )
        return docs.filter(~is_candidate).union(
            candidates.join(
                broadcast_if_small(contaminated_keys), "key", "anti"
            ).select("row.*")
        )


def _make_shard_router(
    routes: Broadcast, widths: Iterable[int]
) -> Callable[[Column | str], Column]:
    """Build a UDF mapping a text to its candidate shards. A route is an anchor hash with a shard id in the low bits."""

    def lookup_shards(words: Words) -> pa.ListArray:
        pairs = []
        for shingles, offsets in map(words.shingles, widths):
            starts = np.searchsorted(routes.value, shingles & ~_SHARD_MASK)
            hits = np.flatnonzero(starts < len(routes.value))
            hits = hits[routes.value[starts[hits]] ^ shingles[hits] <= _SHARD_MASK]
            counts = (
                np.searchsorted(routes.value, shingles[hits] | _SHARD_MASK, "right")
                - starts[hits]
            )
            shards = (
                routes.value[concat_ranges(starts[hits], counts)] & _SHARD_MASK
            ).view(np.int64)
            pairs.append(
                np.stack(
                    [
                        np.repeat(np.searchsorted(offsets, hits, "right") - 1, counts),
                        shards,
                    ]
                )
            )
        text_idx, shards = np.unique(np.concatenate(pairs, axis=1), axis=1)
        return to_list_array(
            shards, np.searchsorted(text_idx, np.arange(len(words.bounds)))
        )

    @arrow_udf("array<long>")
    def find_candidate_shards(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                lookup_shards(_tokenize_normalized(texts[batch]))
                for batch in text_slices(texts)
            ]
        )

    return find_candidate_shards


def _make_verifier(config: _Matching) -> Callable[[pa.Table, pa.Table], pa.Table]:
    def verify(texts: pa.Table, items: pa.Table) -> pa.Table:
        if not len(texts):
            return pa.table({})
        return pa.table(
            {
                "key": texts["key"],
                "leaks": _Shard(items, config).search(texts["text"].combine_chunks()),
            }
        )

    return verify


class _Shard:
    """A benchmark shard of about ``MAX_SHARD_WORDS`` words, with one index per shingle width."""

    def __init__(self, items: pa.Table, config: _Matching):
        word_counts = np.diff(
            _tokenize_normalized(items["text"].combine_chunks()).bounds
        )
        widths = config.width_for(word_counts)
        self.indexes = [
            _ItemIndex(
                items.filter(widths == width),
                word_counts[widths == width],
                replace(config, width=width),
            )
            for width in sorted({config.width, *widths.tolist()})
        ]

    def search(self, texts: pa.Array) -> pa.ListArray:
        """Return the verified leaks for each text."""
        return pa.concat_arrays(
            [
                self._search(_tokenize_normalized(texts[batch]))
                for batch in text_slices(texts)
            ]
        )

    def _search(self, words: Words) -> pa.ListArray:
        text_idx_chunks, leaks = zip(*(index.search(words) for index in self.indexes))
        text_idx = np.concatenate(text_idx_chunks)
        offsets = lengths_to_offsets(
            np.bincount(text_idx, minlength=len(words.bounds) - 1)
        )
        return to_list_array(
            pa.concat_arrays(leaks).take(np.argsort(text_idx, kind="stable")), offsets
        )


class _ItemIndex:
    """Index of the weighted shingles and anchors of items that share a shingle width."""

    def __init__(self, items: pa.Table, word_counts: np.ndarray, config: _Matching):
        self._settings = config
        self._ids = items["item_id"].to_numpy()
        # Maximum distance between the first and last shingle of a passage.
        self._reach = np.maximum(word_counts + 2 * (word_counts // 8) - config.width, 0)

        (shingles, offsets), weights = (
            flatten(items["shingles"]),
            flatten(items["weights"])[0],
        )
        shingles = shingles.view(np.uint64)
        item_idx = offsets_to_row_indices(offsets)
        scaled_weights = np.rint(
            weights / row_sums(weights, offsets)[item_idx] * _FIXED_POINT_SCALE
        ).astype(np.int64)
        keys = _hash_item_shingles(item_idx, shingles)
        order = np.argsort(keys)
        self._keys = keys[order]
        self._shares = scaled_weights[order]

        weight_order = np.lexsort((scaled_weights, item_idx))
        # Integer overflow is safe here: it cancels out when two prefix sums are subtracted.
        prefix_sums = lengths_to_offsets(scaled_weights[weight_order])
        anchors = weight_order[
            _weights_to_similarity(prefix_sums[1:] - prefix_sums[offsets[item_idx]])
            >= config.threshold
        ]
        anchors = anchors[np.argsort(shingles[anchors])]
        self.anchors = shingles[anchors]
        self._anchor_items = item_idx[anchors]
        self._occupied = np.zeros(1 << _SLOT_BITS, bool)
        self._occupied[_compute_prefilter_slots(self.anchors)] = True

    def search(self, words: Words) -> tuple[np.ndarray, pa.StructArray]:
        """Return parallel arrays of text indices and verified leaks."""
        shingles, offsets = words.shingles(self._settings.width)
        verified = [
            self._verify(shingles, *spans)
            for spans in self._candidates(shingles, offsets)
        ]
        item_idx, overlaps, first, last = np.concatenate(
            [np.empty((4, 0), np.int64), *verified], axis=1
        )
        text_idx = np.searchsorted(offsets, first, "right") - 1
        similarity = _weights_to_similarity(overlaps)
        end = np.minimum(
            last - offsets[text_idx] + self._settings.width,
            np.diff(words.bounds)[text_idx],
        )
        order = np.lexsort((first, -similarity, item_idx, text_idx))
        best = order[
            find_run_offsets((text_idx * len(self._ids) + item_idx)[order])[:-1]
        ]
        leaks = pa.StructArray.from_arrays(
            [
                self._ids[item_idx[best]],
                similarity[best],
                (first - offsets[text_idx])[best],
                end[best],
            ],
            ["item_id", "similarity", "first_word", "end_word"],
        )
        return text_idx[best], leaks

    def _candidates(
        self, shingles: np.ndarray, offsets: np.ndarray
    ) -> Iterator[np.ndarray]:
        """Yield batches of spans covering every passage with an anchor, as stacked ``(item, start, end)`` arrays."""
        hits = np.flatnonzero(self._occupied[_compute_prefilter_slots(shingles)])
        entries = np.searchsorted(self.anchors, shingles[hits])
        counts = np.searchsorted(self.anchors, shingles[hits], "right") - entries
        for hit_batch in iter_batch_slices(counts, VERIFY_BATCH_WORDS):
            item_idx = self._anchor_items[
                concat_ranges(entries[hit_batch], counts[hit_batch])
            ]
            spans = self._around(
                np.repeat(hits[hit_batch], counts[hit_batch]), item_idx, offsets
            )
            for span_batch in iter_batch_slices(
                spans[2] - spans[1], VERIFY_BATCH_WORDS
            ):
                yield spans[:, span_batch]

    def _around(
        self, positions: np.ndarray, item_idx: np.ndarray, offsets: np.ndarray
    ) -> np.ndarray:
        """Expand ascending positions into spans, merge overlaps and return stacked ``(item, start, end)`` arrays."""
        order = np.argsort(item_idx, kind="stable")
        positions = positions[order]
        item_idx = item_idx[order]
        text_idx = np.searchsorted(offsets, positions, "right") - 1
        starts = np.maximum(positions - self._reach[item_idx], offsets[text_idx])
        ends = np.minimum(positions + self._reach[item_idx] + 1, offsets[text_idx + 1])
        is_boundary = np.ones(len(item_idx) + 1, bool)
        is_boundary[1:-1] = (item_idx[1:] != item_idx[:-1]) | (starts[1:] >= ends[:-1])
        return np.stack(
            [
                item_idx[is_boundary[:-1]],
                starts[is_boundary[:-1]],
                ends[is_boundary[1:]],
            ]
        )

    def _verify(
        self,
        shingles: np.ndarray,
        item_idx: np.ndarray,
        starts: np.ndarray,
        ends: np.ndarray,
    ) -> np.ndarray:
        """Return stacked ``(item, overlap, first, last)`` arrays for each span's best passage that meets the threshold.

        ``first`` and ``last`` are the positions of the passage's first and last matching shingles.
        """
        positions = concat_ranges(starts, ends - starts)
        span_idx = offsets_to_row_indices(lengths_to_offsets(ends - starts))
        keys = _hash_item_shingles(item_idx[span_idx], shingles[positions])
        entries = np.minimum(np.searchsorted(self._keys, keys), len(self._keys) - 1)
        is_match = self._keys[entries] == keys
        positions = positions[is_match]
        span_idx = span_idx[is_match]
        entries = entries[is_match]

        # Each matching shingle starts a passage. A shingle adds its weight to a range of passages: from the earliest
        # that covers it without covering a previous occurrence, through the one it starts.
        global_positions = span_idx * (len(shingles) + self._reach.max()) + positions
        earliest = np.searchsorted(
            global_positions, global_positions - self._reach[item_idx[span_idx]]
        )
        order = np.argsort(entries, kind="stable")
        repeats = np.flatnonzero(np.diff(entries[order]) == 0)
        np.maximum.at(earliest, order[repeats + 1], order[repeats] + 1)
        deltas = np.concatenate([[0], -self._shares[entries]])
        last = np.zeros(len(positions), np.int64)
        np.add.at(deltas, earliest, self._shares[entries])
        np.maximum.at(last, earliest, np.arange(len(positions)))
        overlaps = np.cumsum(deltas[:-1])
        last = np.maximum.accumulate(last)

        similarity = _weights_to_similarity(overlaps)
        best = np.lexsort((-similarity, span_idx))[find_run_offsets(span_idx)[:-1]]
        best = best[similarity[best] >= self._settings.threshold]
        return np.stack(
            [
                item_idx[span_idx[best]],
                overlaps[best],
                positions[best],
                positions[last[best]],
            ]
        )


def _tokenize_normalized(texts: pa.Array) -> Words:
    normalized = pc.replace_substring_regex(
        pc.utf8_lower(texts), f"({_UNSPACED_SCRIPTS})|{_UNICODE_PUNCTUATION}", r" \1 "
    )
    return Words.of(normalized, NOT_ALPHANUMERIC)


def _weights_to_similarity(scaled_weights: np.ndarray) -> np.ndarray:
    return (scaled_weights / _FIXED_POINT_SCALE).round(12)


def _compute_prefilter_slots(shingles: np.ndarray) -> np.ndarray:
    """Return each shingle's slot in the small prefilter table that lets most shingles skip the anchor lookup."""
    return (shingles >> np.uint64(64 - _SLOT_BITS)).view(np.int64)


def _hash_item_shingles(item_idx: np.ndarray, shingles: np.ndarray) -> np.ndarray:
    return mix64(item_idx.view(np.uint64)) + shingles
