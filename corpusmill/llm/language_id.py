"""Language identification using multinomial naive Bayes over hashed character n-grams."""

import sys
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import cached_property
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, collect_list, struct

from corpusmill.core.ragged import lengths_to_offsets, flatten, row_sums, unpack_binary
from corpusmill.llm.words import sanitize_text, text_slices

UNDETERMINED = "und"
MAX_MODEL_CELLS = 32_000_000
BATCH_CHARACTERS = 1 << 16

_SPACE = ord(" ")


@dataclass(frozen=True)
class CharacterNgramHasher:
    """Hash lowercased n-grams of 1 to ``longest`` characters to ``bits`` bits. Non-letter runs become one space."""

    longest: int = 4
    bits: int = 17

    def count(
        self, texts: pa.Array, letter_table: np.ndarray
    ) -> Iterator[tuple[slice, np.ndarray, np.ndarray, np.ndarray]]:
        """Yield partial sparse matrices ``(rows, offsets, buckets, counts)`` that sum to the full count matrix.

        ``letter_table`` marks which code points are letters. Texts without letters produce no counts.
        """
        for text_slice in text_slices(texts):
            code_points, row_indices = _extract_word_code_points(
                texts[text_slice], letter_table
            )
            for start in range(0, len(code_points), BATCH_CHARACTERS):
                chunk = slice(start, start + BATCH_CHARACTERS + self.longest - 1)
                first_row, last_row = row_indices[chunk][[0, -1]].tolist()
                cells, counts = np.unique(
                    self._cells(code_points[chunk], row_indices[chunk] - first_row),
                    return_counts=True,
                )
                offsets = np.searchsorted(
                    cells >> self.bits,
                    np.arange(last_row - first_row + 2, dtype=cells.dtype),
                )
                buckets = (cells & ((1 << self.bits) - 1)).astype(np.intp)
                yield slice(
                    text_slice.start + first_row, text_slice.start + last_row + 1
                ), offsets, buckets, counts

    def _cells(self, code_points: np.ndarray, rows: np.ndarray) -> np.ndarray:
        """Return the bit-packed row and bucket of each n-gram that starts in this chunk and lies within one text."""
        row_bits = (
            rows.astype(np.uint32 if rows[-1] < 1 << (32 - self.bits) else np.uint64)
            << self.bits
        )
        hashes = np.zeros(len(code_points), np.uint32)
        cells = []
        for offset in range(min(self.longest, len(code_points))):
            hashes = (
                hashes[: len(code_points) - offset] + code_points[offset:]
            ) * np.uint32(0x9E3779B1)
            hashes ^= hashes >> 15
            n = min(len(hashes), BATCH_CHARACTERS)
            cells.append(
                (row_bits[:n] | hashes[:n] >> (32 - self.bits))[
                    rows[:n] == rows[offset : offset + n]
                ]
            )
        return np.concatenate(cells)


@dataclass(frozen=True)
class LanguageModel:
    """Naive Bayes model with log priors and a language-by-bucket matrix of log probabilities.

    ``log_unseen`` holds each language's log probability for an unseen n-gram. The matrix holds 0 for n-grams not
    seen in any language, so they do not affect the posterior.
    """

    languages: list[str]
    log_priors: np.ndarray
    log_probabilities: np.ndarray
    log_unseen: np.ndarray
    grams: CharacterNgramHasher

    def predict(
        self,
        spark: SparkSession,
        text: Column | str,
        min_typicality: float | None = None,
    ) -> Column:
        """Return a struct of the most likely ``lang`` for the full text and its posterior probability as ``score``.

        Ties are broken alphabetically. Returns ``und`` with a score of 0 if the text is null or has no letters, or
        if the model has no languages.

        The posterior only compares known languages, so it is near 1 even for gibberish or an unknown language.
        Set ``min_typicality`` to label those ``und`` too. Typicality is the mean log probability of a text's n-grams,
        scaled so that 1 matches the language's training data and 0 matches a uniform distribution.
        """
        broadcast_log_probs = spark.sparkContext.broadcast(self.log_probabilities)
        labels = pa.array([*self.languages, UNDETERMINED])
        model = replace(self, log_probabilities=None)

        @arrow_udf("lang string, score double")
        def identify_language(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            full_model = replace(model, log_probabilities=broadcast_log_probs.value)
            letter_table = _letters()
            for texts in batches:
                label_indices, posterior = full_model._identify(
                    texts, letter_table, min_typicality
                )
                yield pa.StructArray.from_arrays(
                    [labels.take(label_indices), pa.array(posterior)], ["lang", "score"]
                )

        return identify_language(sanitize_text(text))

    def _identify(
        self, texts: pa.Array, letter_table: np.ndarray, min_typicality: float | None
    ) -> tuple[np.ndarray, ...]:
        sums = np.zeros((len(texts), len(self.languages) + 2))
        for rows, offsets, buckets, counts in self.grams.count(texts, letter_table):
            bucket_values, weights = self._by_bucket.take(
                buckets, axis=0
            ), counts.astype(np.float64)
            sums[rows] += [
                weights[start:end] @ bucket_values[start:end]
                for start, end in pairwise(offsets.tolist())
            ]
        log_likelihoods = sums[:, :-2]
        n_unseen = sums[:, -2]
        ngram_counts = sums[:, -1]
        if not self.languages:
            return np.zeros(len(texts), int), np.zeros(len(texts))
        scores = log_likelihoods + self.log_priors
        label_indices = scores.argmax(axis=1)
        is_known = ngram_counts > 0
        if min_typicality is not None:
            best_log_likelihood = (
                log_likelihoods[np.arange(len(texts)), label_indices]
                + n_unseen * self.log_unseen[label_indices]
            )
            log_uniform = -self.grams.bits * np.log(2)
            is_known &= best_log_likelihood >= ngram_counts * (
                log_uniform
                + min_typicality * (self._typical[label_indices] - log_uniform)
            )
        posterior = 1 / np.exp(scores - scores.max(axis=1, keepdims=True)).sum(axis=1)
        return (
            np.where(is_known, label_indices, len(self.languages)),
            posterior * is_known,
        )

    @cached_property
    def _by_bucket(self) -> np.ndarray:
        """Lookup table with one row per bucket: log probabilities, an unseen flag, and a 1 for counting n-grams."""
        is_unseen = ~self.log_probabilities.any(axis=0)
        return np.vstack(
            [self.log_probabilities, is_unseen, np.ones_like(is_unseen)]
        ).T.copy()

    @cached_property
    def _typical(self) -> np.ndarray:
        """Expected n-gram log probability under each language's own distribution."""
        return np.array(
            [np.exp(log_probs) @ log_probs for log_probs in self.log_probabilities]
        )


def fit_language_model(
    docs: DataFrame,
    text: str = "text",
    label: str = "lang",
    grams: CharacterNgramHasher = CharacterNgramHasher(),
    smoothing: float = 0.1,
) -> LanguageModel:
    """Fit a model on the n-gram counts of labeled rows that contain a letter. Rows are not deduplicated.

    Counts are pre-aggregated per partition before the shuffle. Model size grows with the number of languages, not
    rows, and exceeding ``MAX_MODEL_CELLS`` raises ``ValueError``. N-grams not seen in any language do not affect
    the posterior.
    """
    labeled_docs = docs.select(
        col(label).cast("string").alias("lang"), sanitize_text(text).alias("text")
    )
    labeled_docs = labeled_docs.filter(col("lang").isNotNull())
    n_buckets = 1 << grams.bits
    max_languages = MAX_MODEL_CELLS >> grams.bits
    doc_counts = dict(labeled_docs.groupBy("lang").count().take(max_languages + 1))
    if len(doc_counts) > max_languages:
        raise ValueError(
            f"{label} holds more than {max_languages} languages; hash the n-grams to fewer bits"
        )

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = defaultdict(lambda: np.zeros(n_buckets, np.int64))
        letter_table = _letters()
        for batch in batches:
            for lang in batch["lang"].unique():
                for _, _, buckets, counts in grams.count(
                    batch["text"].filter(pc.equal(batch["lang"], lang)), letter_table
                ):
                    np.add.at(totals[lang.as_py()], buckets, counts)
        for lang, counts in totals.items():
            seen_buckets = np.flatnonzero(counts)
            yield pa.record_batch(
                {
                    "lang": pa.repeat(lang, len(seen_buckets)),
                    "bucket": seen_buckets,
                    "count": counts[seen_buckets],
                }
            )

    partial_counts = labeled_docs.mapInArrow(
        count_partition, "lang string, bucket long, count long"
    )
    bucket_counts = partial_counts.groupBy("lang", "bucket").agg(
        F.sum("count").alias("count")
    )
    table = bucket_counts.groupBy("lang").agg(
        collect_list(struct("bucket", "count")).alias("cells")
    )
    table = (
        table.select("lang", "cells.bucket", "cells.count").toArrow().sort_by("lang")
    )
    languages = table["lang"].to_pylist()
    counts = np.zeros((len(languages), n_buckets), np.float32)
    for row in range(len(languages)):
        counts[row, flatten(table["bucket"][row : row + 1])[0]] = flatten(
            table["count"][row : row + 1]
        )[0]
    is_seen = counts.any(axis=0)
    counts += smoothing
    totals = counts.sum(axis=1, where=is_seen)
    log_probabilities = np.log(counts / totals[:, None]) * is_seen
    log_priors = np.log(
        [doc_counts[language] / sum(doc_counts.values()) for language in languages]
    )
    return LanguageModel(
        languages, log_priors, log_probabilities, np.log(smoothing / totals), grams
    )


def _letters() -> np.ndarray:
    return np.char.isalpha(np.arange(sys.maxunicode + 1, dtype="<u4").view("<U1"))


def _extract_word_code_points(
    texts: pa.Array, letter_table: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the code points of all lowercased words, surrounded by single spaces, and each one's row index."""
    padded = pc.binary_join_element_wise(
        "", pc.utf8_lower(texts).cast(pa.string()), "", " "
    )
    code_points = np.frombuffer(
        str(unpack_binary(padded)[0], "utf-8").encode("utf-32-le"), "<u4"
    )
    offsets = lengths_to_offsets(pc.utf8_length(padded).to_numpy())
    is_letter = letter_table.take(code_points)
    keep_mask = is_letter.copy()
    keep_mask[1:] |= is_letter[:-1]
    keep_mask[offsets[:-1]] = np.logical_or.reduceat(is_letter, offsets[:-1])
    row_indices = np.repeat(
        np.arange(len(texts), dtype=np.int32), row_sums(keep_mask, offsets, np.int32)
    )
    return np.where(is_letter, code_points, np.uint32(_SPACE))[keep_mask], row_indices
