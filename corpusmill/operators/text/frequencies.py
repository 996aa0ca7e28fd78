"""Token and n-gram frequencies for a corpus."""

from collections import defaultdict
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, desc, first, inline, lit, struct

from corpusmill.core.ranking import top_k, top_k_per_group
from corpusmill.core.rows import explode_array
from corpusmill.functions.tokens import ngrams

# Counting needs on the order of 100 bytes per occurrence, so each batch is split into shards of about this size.
NGRAMS_PER_PASS = 1 << 17


def token_counts(
    documents: DataFrame, tokens: Column, output_col: str = "token"
) -> DataFrame:
    """Count each distinct token, returning ``(output_col, occurrences)``."""
    return (
        explode_array(documents, [], tokens, output_col)
        .groupBy(output_col)
        .agg(count("*").alias("occurrences"))
    )


def top_tokens(
    documents: DataFrame, tokens: Column, k: int, output_col: str = "token"
) -> DataFrame:
    """Return the ``k`` most frequent tokens as ``(rank, output_col, occurrences)``, with ties in code point order."""
    counts = token_counts(documents, tokens, output_col)
    return top_k(counts, [desc("occurrences"), output_col], k).select(
        "rank", output_col, "occurrences"
    )


def cloud_weights(documents: DataFrame, words: Column, k: int = 100) -> DataFrame:
    """Return the top ``k`` words for a word cloud, each with a ``weight`` relative to the most frequent word."""
    max_count = first("occurrences").over(Window.orderBy("rank"))
    return top_tokens(documents, words, k, "word").withColumn(
        "weight", col("occurrences") / max_count
    )


def top_ngrams(
    documents: DataFrame, tokens: Column, sizes: Sequence[int], k: int
) -> DataFrame:
    """Compute the ``k`` most frequent n-grams of each size in one pass, as ``(size, rank, ngram, occurrences)``."""
    by_size = array(
        *[
            struct(lit(n).alias("size"), ngrams(col("tokens"), [n]).alias("grams"))
            for n in sizes
        ]
    )
    ngram_arrays = documents.select(tokens.alias("tokens")).select(inline(by_size))
    counts = (
        explode_array(ngram_arrays, ["size"], "grams", "ngram")
        .groupBy("size", "ngram")
        .agg(count("*").alias("occurrences"))
    )
    return _rank_ngrams(counts, "occurrences", k)


def approximate_top_ngrams(
    documents: DataFrame, tokens: Column, max_size: int, k: int, epsilon: float = 0.0001
) -> DataFrame:
    """Approximate :func:`top_ngrams` for sizes 1 to ``max_size``, without shuffling the long tail.

    For each size, a batch emits its local top ``k`` plus any n-gram whose count exceeds ``epsilon`` times the batch
    total, giving at most ``k + 1 / epsilon`` rows. An n-gram's omitted counts sum to at most ``epsilon`` times
    the corpus total for that size, which bounds how far an ``estimate`` can fall below the true count.
    """

    def summarize_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from _heavy_hitter_ngrams(batch["tokens"], max_size, k, epsilon)

    partial_counts = documents.select(tokens.alias("tokens")).mapInArrow(
        summarize_batches, "size int, ngram string, count bigint"
    )
    return _rank_ngrams(
        partial_counts.groupBy("size", "ngram").agg(F.sum("count").alias("estimate")),
        "estimate",
        k,
    )


def _rank_ngrams(counts: DataFrame, count_col: str, k: int) -> DataFrame:
    return top_k_per_group(counts, ["size"], [desc(count_col), "ngram"], k).select(
        "size", "rank", "ngram", count_col
    )


def _heavy_hitter_ngrams(
    token_lists: pa.ListArray, max_size: int, k: int, epsilon: float
) -> Iterator[pa.RecordBatch]:
    """Count a batch's n-grams as dictionary-encoded integers, building strings only for the heavy hitters.

    N-grams are sharded by their first token, so an n-gram's count in its shard is its count for the whole batch.
    """
    tokens = token_lists.flatten()
    token_ids = tokens.dictionary_encode().indices.to_numpy()
    lengths = token_lists.value_lengths().to_numpy()
    has_next = np.ones(len(token_ids), bool)
    has_next[np.cumsum(lengths[lengths > 0]) - 1] = False
    thresholds = {
        size: epsilon * np.maximum(lengths - size + 1, 0).sum()
        for size in range(1, max_size + 1)
    }
    n_shards = len(token_ids) // NGRAMS_PER_PASS + 1
    shard_ids = (token_ids % n_shards).astype(np.min_scalar_type(n_shards))

    candidates = defaultdict(list)
    for shard in range(n_shards):
        for size, starts, counts in _count_ngrams(
            token_ids, has_next, np.flatnonzero(shard_ids == shard), max_size
        ):
            top_indices = _heavy_hitter_indices(counts, thresholds[size], k)
            candidates[size].append((starts[top_indices], counts[top_indices]))
    for size, shard_results in candidates.items():
        starts, counts = map(np.concatenate, zip(*shard_results))
        top_indices = _heavy_hitter_indices(counts, thresholds[size], k)
        words = [tokens.take(starts[top_indices] + offset) for offset in range(size)]
        yield pa.record_batch(
            {
                "size": np.full(len(top_indices), size, np.int32),
                "ngram": pc.binary_join_element_wise(*words, " "),
                "count": counts[top_indices],
            }
        )


def _count_ngrams(
    token_ids: np.ndarray, has_next: np.ndarray, starts: np.ndarray, max_size: int
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For each size, yield a sample start offset and the count of each distinct n-gram beginning at ``starts``."""
    ngram_ids = np.zeros_like(starts)
    for size in range(1, max_size + 1):
        if not len(starts):
            return
        ends = starts + size - 1
        ngram_ids = (
            pa.array(ngram_ids * len(token_ids) + token_ids[ends])
            .dictionary_encode()
            .indices.to_numpy()
            .astype(np.int64)
        )
        counts = np.bincount(ngram_ids)
        sample_starts = np.empty_like(counts)
        sample_starts[ngram_ids] = starts
        yield size, sample_starts, counts
        starts = starts[has_next[ends]]
        ngram_ids = ngram_ids[has_next[ends]]


def _heavy_hitter_indices(counts: np.ndarray, threshold: float, k: int) -> np.ndarray:
    """Return the indices of the ``k`` largest counts and of all counts above ``threshold``."""
    top_indices = pc.top_k_unstable(pa.array(counts), k).to_numpy().astype(np.int64)
    return np.union1d(np.flatnonzero(counts > threshold), top_indices)
