"""Document quality scoring with a linear-chain conditional random field (CRF) that labels every line good or bad."""

import string
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, broadcast, col, xxhash64

from corpusmill.core.ragged import (
    list_array_to_matrix,
    matrix_to_list_array,
    to_list_array,
    offsets_to_row_indices,
    pack_binary,
    concat_ranges,
    row_sums,
    find_run_offsets,
    iter_batch_slices,
    unpack_binary,
)
from corpusmill.core.scratch import materialize
from corpusmill.llm.random_field import Forest, chain_marginals, fit_weights
from corpusmill.llm.words import WHITE_SPACE, Words, mix64, sanitize_text, text_slices

_SENTENCE_TERMINATORS = b".!?"
_PROSE_PUNCTUATION = b",;:'\"()-"
_SYMBOLS = string.punctuation.encode().translate(
    None, _SENTENCE_TERMINATORS + _PROSE_PUNCTUATION
)
_BYTE_CLASSES = (
    string.ascii_uppercase.encode(),
    string.digits.encode(),
    _SENTENCE_TERMINATORS,
    _PROSE_PUNCTUATION,
    _SYMBOLS,
)
N_LINE_FEATURES = len(_BYTE_CLASSES) + 9
_N_FEATURES = 4 * N_LINE_FEATURES + 1
# Features are held in memory for one window of lines at a time; each line adds a fixed overhead to the window size.
WINDOW_BYTES, _LINE_BYTES = 2 << 20, 32


@dataclass(frozen=True)
class QualityModel:
    """CRF weights for the shape and repetition features of a line and its two neighbours."""

    weights: np.ndarray

    def assess(self, text: Column | str) -> Column:
        """Return a struct of a document-level ``score`` and ``line_scores``, each line's probability of being good.

        ``score`` is the length-weighted mean of the line scores, and is 0 for a null or blank text. Lines end at a
        line feed. A text of any length is scored as one chain, and only a few values per line are held in memory for
        the whole text.
        """

        @arrow_udf("score double, line_scores array<float>")
        def assess_quality(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for texts in batches:
                yield pa.concat_arrays(
                    [self._assess(Lines.of(texts[rows])) for rows in text_slices(texts)]
                )

        return assess_quality(sanitize_text(text))

    def _assess(self, lines: "Lines") -> pa.StructArray:
        potentials = np.empty((len(lines.is_first), 3), np.float32)
        lengths = np.empty(len(lines.is_first), np.int32)
        for window in lines.windows():
            potentials[window.lines], lengths[window.lines] = (
                window.features @ self.weights,
                window.lengths,
            )
        line_scores = chain_marginals(potentials, lines.is_first)
        doc_scores = row_sums(line_scores * lengths, lines.bounds) / np.maximum(
            row_sums(lengths, lines.bounds), 1
        )
        columns = [
            pa.array(doc_scores.clip(0, 1)),
            to_list_array(line_scores.astype(np.float32), lines.bounds),
        ]
        return pa.StructArray.from_arrays(columns, ["score", "line_scores"])


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    label: str = "quality",
    max_documents: int = 8_000,
    max_lines: int = 150_000,
    precision: float = 0.3,
) -> QualityModel:
    """Fit the model on at most ``max_documents`` labelled documents, sampled by hash, and ``max_lines`` of their lines.

    Lines inherit their document's label, where 1 means good. Each training chain concatenates two documents, and
    every second chain randomly permutes their lines, so that the model sees quality change within a text. Null labels
    and keys are ignored, and the lowest label is used if a key has several. Each distinct text of a duplicate key is
    one example. With no labelled lines, the model scores every line 0.5.
    """
    doc_labels = labels.select(
        col(key).alias("key"), (col(label).cast("int") == 1).alias("good")
    ).dropna()
    doc_labels = (
        doc_labels.groupBy("key")
        .agg(F.min("good").alias("good"))
        .withColumn("lot", xxhash64("key"))
    )
    sampled_labels = broadcast(doc_labels.orderBy("lot", "key").limit(max_documents))
    examples = docs.select(
        col(key).alias("key"), sanitize_text(text).alias("text")
    ).join(sampled_labels, "key")
    lines = examples.withColumn("version", xxhash64("key", "text")).mapInArrow(
        _extract_labelled_lines,
        "lot long, version long, line long, good boolean, features array<float>",
    )
    distinct_lines = materialize(lines, "lines").dropDuplicates(
        ["lot", "version", "line"]
    )
    table = distinct_lines.orderBy("lot", "version", "line").limit(max_lines).toArrow()
    weights = np.zeros((_N_FEATURES, 3))
    if len(table):
        chain_ids = (
            offsets_to_row_indices(find_run_offsets(table["version"].to_numpy())) // 2
        )
        order = np.lexsort(
            (np.random.default_rng(0).random(len(table)) * (chain_ids % 2), chain_ids)
        )
        positions = concat_ranges(0, np.diff(find_run_offsets(chain_ids)))
        features = _add_context_features(
            list_array_to_matrix(table["features"])[order], positions == 0
        )
        weights = fit_weights(
            Forest.of_chains(positions),
            features,
            table["good"].to_numpy()[order],
            precision,
        )
    return QualityModel(weights.astype(np.float32))


@dataclass(frozen=True)
class LineWindow:
    """A slice of ``lines``, their ``features`` including their neighbours', and their non-whitespace byte counts."""

    lines: slice
    features: np.ndarray
    lengths: np.ndarray


@dataclass(frozen=True)
class Lines:
    """A batch of texts as bytes, with the byte offsets of lines (``cuts``) and line offsets of texts (``bounds``)."""

    data: np.ndarray
    cuts: np.ndarray
    bounds: np.ndarray
    is_first: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Lines":
        """Split texts after every line feed."""
        data, text_byte_offsets = unpack_binary(texts)
        is_line_start = np.append(True, data == ord("\n"))
        is_line_start[text_byte_offsets] = True
        line_offsets = np.flatnonzero(is_line_start)
        text_line_offsets = np.searchsorted(line_offsets, text_byte_offsets)
        is_first = np.zeros(len(line_offsets), bool)
        is_first[text_line_offsets] = True
        return cls(data, line_offsets, text_line_offsets, is_first[:-1])

    def windows(self) -> Iterator[LineWindow]:
        """Yield language-independent line features one window at a time; window boundaries do not affect them."""

        @lru_cache(maxsize=1)
        def read_window(start: int, stop: int) -> tuple[slice, slice, pa.Array, Words]:
            padded = slice(max(start - 1, 0), stop + 1)
            line_offsets = self.cuts[padded.start : padded.stop + 1]
            lines = pack_binary(
                self.data[line_offsets[0] : line_offsets[-1]],
                line_offsets - line_offsets[0],
            )
            return (
                padded,
                slice(start - padded.start, stop - padded.start),
                lines,
                Words.of(lines),
            )

        window_slices = [
            *iter_batch_slices(np.diff(self.cuts) + _LINE_BYTES, WINDOW_BYTES)
        ]
        line_hashes = np.empty(len(self.is_first), "u8")
        for window in window_slices:
            _, unpadded, _, words = read_window(window.start, window.stop)
            line_hashes[window] = row_sums(words.hashes, words.bounds)[unpadded]
        is_duplicate = _mark_duplicates(line_hashes, self.bounds)
        for window in window_slices:
            padded, unpadded, lines, words = read_window(window.start, window.stop)
            features = _add_context_features(
                _compute_line_features(lines, words, is_duplicate[padded]),
                self.is_first[padded],
            )
            yield LineWindow(
                window,
                features[unpadded],
                row_sums(words.lengths, words.bounds)[unpadded],
            )


def _compute_line_features(
    lines: pa.Array, words: Words, is_duplicate: np.ndarray
) -> np.ndarray:
    data, line_offsets = unpack_binary(lines)
    n_words = np.diff(words.bounds)
    lengths = row_sums(words.lengths, words.bounds)

    def mean_over_words(values: np.ndarray) -> np.ndarray:
        return row_sums(values, words.bounds, np.int64) / np.maximum(n_words, 1)

    def build_byte_mask(characters: bytes) -> np.ndarray:
        return np.frombuffer(
            data.tobytes().translate(bytes(code in characters for code in range(256))),
            bool,
        )

    class_fractions = [
        row_sums(build_byte_mask(byte_class), line_offsets, np.int32)
        / np.maximum(lengths, 1)
        for byte_class in _BYTE_CLASSES
    ]
    non_whitespace = np.append(data[~build_byte_mask(WHITE_SPACE)], 0)
    last_bytes = np.where(lengths > 0, non_whitespace[np.cumsum(lengths) - 1], 0)
    trigrams, trigram_offsets = words.shingles(3)
    features = [
        np.log1p(n_words) / 4,
        *np.sqrt(class_fractions),
        n_words == 0,
        np.isin(last_bytes, list(_SENTENCE_TERMINATORS)),
        np.log1p(mean_over_words(words.lengths)) - 2,
        mean_over_words(words.lengths <= 3),
        mean_over_words(_mark_duplicates(words.hashes, words.bounds)),
        mean_over_words(
            (words.hashes == np.roll(words.hashes, 1)) & (concat_ranges(0, n_words) > 0)
        ),
        row_sums(_mark_duplicates(trigrams, trigram_offsets), trigram_offsets, np.int64)
        / np.maximum(n_words, 1),
        is_duplicate & (n_words > 0),
    ]
    return np.column_stack(features).astype(np.float32)


def _mark_duplicates(hashes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Flag all but the first occurrence of each hash within its row."""
    keys = hashes + mix64(offsets_to_row_indices(offsets).view(np.uint64))
    order = np.argsort(keys)
    is_duplicate = np.ones(len(keys), bool)
    is_duplicate[np.minimum.reduceat(order, find_run_offsets(keys[order])[:-1])] = False
    return is_duplicate


def _add_context_features(features: np.ndarray, is_first: np.ndarray) -> np.ndarray:
    """Extend each line's features with a length-scaled copy, the previous and next lines' features, and a bias term."""
    has_previous = np.append(False, ~is_first[1:])[:, None]
    previous_features = np.roll(features, 1, axis=0) * has_previous
    next_features = np.roll(features * has_previous, -1, axis=0)
    return np.hstack(
        [
            features,
            features * features[:, :1],
            previous_features,
            next_features,
            np.ones((len(features), 1), np.float32),
        ]
    )


def _extract_labelled_lines(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for rows in text_slices(batch["text"]):
            lines = Lines.of(batch["text"][rows])
            for window in lines.windows():
                line_indices = np.arange(window.lines.start, window.lines.stop)
                doc_indices = (
                    np.searchsorted(lines.bounds, line_indices, side="right") - 1
                )
                yield pa.record_batch(
                    {
                        "lot": batch["lot"][rows].take(doc_indices),
                        "version": batch["version"][rows].take(doc_indices),
                        "line": line_indices - lines.bounds[doc_indices],
                        "good": batch["good"][rows].take(doc_indices),
                        "features": matrix_to_list_array(
                            window.features[:, :N_LINE_FEATURES]
                        ),
                    }
                )
