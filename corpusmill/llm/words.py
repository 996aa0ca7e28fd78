"""Vectorized tokenization and shingling of text batches, with words and shingles represented as 64-bit hashes."""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, make_valid_utf8

from corpusmill.core.ragged import (
    lengths_to_offsets,
    concat_ranges,
    row_sums,
    iter_batch_slices,
    unpack_binary,
)

SLICE_BYTES = 1 << 20
WHITE_SPACE = b" \t\n\v\f\r"
NOT_ALPHANUMERIC = bytes(code for code in range(128) if not chr(code).isalnum())


def sanitize_text(text: Column | str) -> Column:
    """Replace invalid UTF-8 sequences and convert nulls to empty strings."""
    return coalesce(make_valid_utf8(text), lit(""))


def text_slices(texts: pa.Array, target_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Split a batch into slices of about ``target_bytes`` to bound memory use, keeping each text whole."""
    return iter_batch_slices(pc.binary_length(texts).to_numpy() + 1, target_bytes)


def mix64(values: np.ndarray) -> np.ndarray:
    """Mix 64-bit integers with the bijective SplitMix64 finalizer."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def rolling_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Return a combined hash for each sliding window of ``width`` hashes."""
    n_windows = max(len(hashes) - width + 1, 0)
    combined = np.zeros(n_windows, np.uint64)
    for offset in range(width):
        combined *= np.uint64(0x9E3779B97F4A7C15)
        combined += hashes[offset : offset + n_windows]
    return mix64(combined)


@dataclass(frozen=True)
class Words:
    """The hash and byte length of every word in a batch, with per-text offsets in ``bounds``."""

    hashes: np.ndarray
    lengths: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, separators: bytes = WHITE_SPACE) -> "Words":
        """Tokenize on the ASCII ``separators``, lowercasing A to Z before hashing."""
        data, text_offsets = unpack_binary(texts)
        is_word_byte = np.isin(np.arange(256), list(separators), invert=True).take(data)
        continues_word = np.zeros(len(data) + 1, bool)
        continues_word[1:-1] = is_word_byte[1:] & is_word_byte[:-1]
        continues_word[text_offsets] = False
        starts = np.flatnonzero(is_word_byte & ~continues_word[:-1])
        lengths = np.flatnonzero(is_word_byte & ~continues_word[1:]) + 1 - starts
        return cls(
            _hash_spans(data.tobytes().lower(), starts, lengths),
            lengths,
            np.searchsorted(starts, text_offsets),
        )

    def shingles(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the hashes of each text's ``width``-word shingles in order, with per-text offsets.

        A text with fewer than ``width`` words produces one shingle; a text with no words produces none.
        """
        counts = np.diff(self.bounds)
        padded_offsets = lengths_to_offsets(counts + width - 1)
        padded = np.zeros(padded_offsets[-1], np.uint64)
        padded[concat_ranges(padded_offsets[:-1], counts)] = self.hashes
        n_shingles = np.maximum(counts - width + 1, counts > 0)
        return rolling_hashes(padded, width)[
            concat_ranges(padded_offsets[:-1], n_shingles)
        ], lengths_to_offsets(n_shingles)

    def shingle_sets(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's distinct shingle hashes in ascending order, with per-text offsets."""
        shingles, offsets = self.shingles(width)
        for start, end in pairwise(offsets.tolist()):
            shingles[start:end].sort()
        is_first = np.ones(len(shingles) + 1, bool)
        is_first[1:-1] = shingles[1:] != shingles[:-1]
        is_first[offsets] = True
        unique_indices = np.flatnonzero(is_first[:-1])
        return shingles[unique_indices], np.searchsorted(unique_indices, offsets)


def _hash_spans(data: bytes, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Hash byte spans in 8-byte chunks, mixing each chunk with its distance from the end of the span."""
    uint64_view = np.ndarray(len(data) + 1, "<u8", data + bytes(8), strides=(1,))
    n_chunks = (lengths + 7) >> 3
    offsets = concat_ranges(0, n_chunks) << 3
    remaining_bytes = np.repeat(lengths, n_chunks) - offsets
    excess_bits = (np.maximum(8 - remaining_bytes, 0) << 3).view(np.uint64)
    chunks = uint64_view[np.repeat(starts, n_chunks) + offsets] << excess_bits
    return row_sums(
        mix64(mix64(chunks) + remaining_bytes.view(np.uint64)),
        lengths_to_offsets(n_chunks),
    )
