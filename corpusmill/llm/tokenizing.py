"""Tokenize documents and split the token ids into pieces that fit a training sequence."""

import re
from array import array
from collections.abc import Callable, Iterable, Iterator
from pathlib import Path
from typing import TYPE_CHECKING

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from corpusmill.core.ragged import (
    lengths_to_offsets,
    flatten,
    to_list_array,
    pack_binary,
    concat_ranges,
    unpack_binary,
)
from corpusmill.llm.words import sanitize_text, text_slices

# ``tokenizers`` is imported lazily so that the other operators work without it.
if TYPE_CHECKING:
    from tokenizers import Tokenizer

SLICE_BYTES = 2 << 20
MAX_REMEMBERED_BYTES = 8 << 20

_LATIN_WORD = re.compile(" ?[A-Za-zÀ-ÖØ-öø-ɏ]+")


def tokenize_into_pieces(
    docs: DataFrame,
    tokenizer_file: str,
    eod_token_id: int,
    max_length: int,
    key_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Tokenize documents into ``(key, piece, start, length, ids)``, where ``ids`` holds little-endian uint32 token ids.

    ``tokenizer_file`` is the JSON file of a ``tokenizers`` model; it is read on the driver and broadcast. Each text
    is encoded without adding special tokens, then ``eod_token_id`` is appended. Only documents longer than
    ``max_length`` are split: the first piece holds the remainder and the others are full length.

    Null text is treated as empty. Each row is a document, even with a null or duplicate key. Other columns are ignored.
    """
    # Workers keep broadcast values between tasks, so later tasks reuse the encoder cached here by the first one.
    tokenizer_broadcast = docs.sparkSession.sparkContext.broadcast(
        {"description": Path(tokenizer_file).read_bytes()}
    )

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if "encoder" not in tokenizer_broadcast.value:
            tokenizer_broadcast.value["encoder"] = _load_encoder(
                tokenizer_broadcast.value["description"]
            )
        encode = tokenizer_broadcast.value["encoder"]
        for batch in batches:
            for rows in text_slices(batch["text"], SLICE_BYTES):
                ids, offsets = flatten(encode(batch["text"][rows]))
                yield _split_into_pieces(
                    batch["key"][rows],
                    np.insert(ids, offsets[1:], eod_token_id),
                    np.diff(offsets) + 1,
                    max_length,
                )
        pa.default_memory_pool().release_unused()

    texts = docs.select(
        col(key_col).alias("key"), sanitize_text(text_col).alias("text")
    )
    schema = f"key {texts.dtypes[0][1]}, piece int, start long, length long, ids binary"
    return texts.mapInArrow(tokenize, schema).withColumnRenamed("key", key_col)


def _split_into_pieces(
    keys: pa.Array, ids: np.ndarray, doc_lengths: np.ndarray, max_length: int
) -> pa.RecordBatch:
    n_pieces = -(-doc_lengths // max_length)
    doc_indices = np.repeat(np.arange(len(doc_lengths)), n_pieces)
    piece_indices = concat_ranges(0, n_pieces)
    ends = (
        doc_lengths[doc_indices]
        - (n_pieces[doc_indices] - 1 - piece_indices) * max_length
    )
    starts = np.maximum(ends - max_length, 0)
    return pa.record_batch(
        {
            "key": keys.take(doc_indices),
            "piece": piece_indices.astype(np.int32),
            "start": starts,
            "length": ends - starts,
            "ids": pack_binary(
                ids.astype("<u4", copy=False), lengths_to_offsets(ends - starts)
            ),
        }
    )


def _load_encoder(tokenizer_json: bytes) -> Callable[[pa.Array], pa.ListArray]:
    """Load a tokenizer and return a function that encodes texts as token ids."""
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_buffer(tokenizer_json)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    if _is_plain_byte_level(tokenizer):
        return _CachingWordEncoder(tokenizer).encode
    return lambda texts: _to_list_array(
        tokenizer.encode(text.as_py(), add_special_tokens=False).ids for text in texts
    )


def _is_plain_byte_level(tokenizer: "Tokenizer") -> bool:
    """Return whether pre-tokenization uses the standard byte-level regex, so no token crosses a word boundary."""
    from tokenizers.pre_tokenizers import ByteLevel

    pre_tokenizer = tokenizer.pre_tokenizer
    added_tokens = tokenizer.get_added_tokens_decoder().values()
    return (
        tokenizer.normalizer is None
        and isinstance(pre_tokenizer, ByteLevel)
        and pre_tokenizer.use_regex
        and not pre_tokenizer.add_prefix_space
        and all(
            re.fullmatch(r"<[\w|/]+>", token.content) and not token.rstrip
            for token in added_tokens
        )
    )


def _to_list_array(id_lists: Iterable[list[int]]) -> pa.ListArray:
    ids, offsets = array("I"), array("i", [0])
    for id_list in id_lists:
        ids.extend(id_list)
        offsets.append(len(ids))
    return to_list_array(np.asarray(ids), np.asarray(offsets))


class _CachingWordEncoder:
    """Encodes each distinct word once and caches the results, up to a fixed size in bytes."""

    def __init__(self, tokenizer: "Tokenizer"):
        self._tokenizer = tokenizer
        self._model = tokenizer.model
        characters = [" ", *filter(_LATIN_WORD.fullmatch, map(chr, range(0x250)))]
        self._spelling = {
            ord(char): tokenizer.pre_tokenizer.pre_tokenize_str(char)[0][0]
            for char in characters
        }
        self._words = pa.array([], pa.binary())
        self._ids = _to_list_array([])

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids of each text."""
        data, text_offsets = unpack_binary(texts)
        word_boundaries = _find_word_boundaries(data, text_offsets)
        if self._words.nbytes + self._ids.nbytes > MAX_REMEMBERED_BYTES:
            oldest_half = slice(len(self._words) // 2)
            self._words, self._ids = self._words[oldest_half], self._ids[oldest_half]
        n_cached = len(self._words)
        dict_encoded = pa.concat_arrays(
            [self._words, pack_binary(data, word_boundaries)]
        ).dictionary_encode()
        new_words = (
            dict_encoded.dictionary[n_cached:]
            .cast(pa.string())
            .to_numpy(zero_copy_only=False)
        )
        self._words = dict_encoded.dictionary
        self._ids = pa.concat_arrays(
            [self._ids, _to_list_array(map(self._encode_word, new_words))]
        )
        ids, word_offsets = flatten(self._ids.take(dict_encoded.indices[n_cached:]))
        return to_list_array(
            ids, word_offsets[np.searchsorted(word_boundaries, text_offsets)]
        )

    def _encode_word(self, word: str) -> list[int]:
        # A run of letters can skip pre-tokenization, which would cost more than the token merges.
        if _LATIN_WORD.fullmatch(word):
            return [
                token.id
                for token in self._model.tokenize(word.translate(self._spelling))
            ]
        return self._tokenizer.encode(word, add_special_tokens=False).ids


def _find_word_boundaries(data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
    """Return UTF-8 byte offsets where the byte-level regex always splits and resumes as if at the start of a text."""
    is_letter = (data | 0x20) - np.uint8(ord("a")) < 26
    # Printable ASCII characters and two-byte characters from U+00C0 onward are guaranteed not to be whitespace.
    ends_non_whitespace = (data > 0x20) & (data < 0x7F)
    ends_non_whitespace[1:] |= (data[:-1] >= 0xC3) & (data[:-1] <= 0xDF)
    next_bytes = data[1:]
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = ends_non_whitespace[:-1] & (
        (next_bytes == ord(" ")) | (next_bytes == ord("\n"))
    )
    is_boundary[1:-1] |= is_boundary[:-2] & (data[:-1] == ord("\n")) & is_letter[1:]
    is_boundary[1:-1] |= is_letter[:-1] & (
        (next_bytes == ord(",")) | (next_bytes == ord("."))
    )
    is_boundary[text_offsets] = True
    return np.flatnonzero(is_boundary)
