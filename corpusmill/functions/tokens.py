"""Tokenizers and token-array expressions. Null text produces an empty token array.

Repeated groups use possessive quantifiers to keep Java's regex engine from recursing on long matches.
"""

from collections.abc import Callable, Iterable

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    arrow_udf,
    concat,
    concat_ws,
    length,
    lit,
    lower,
    regexp_extract_all,
    sort_array,
    struct,
    transform,
)

from corpusmill.core.ragged import lengths_to_offsets, to_list_array
from corpusmill.functions.arrays import bind, map_runs
from corpusmill.functions.text import NON_WHITESPACE, null_to_empty_string

ALNUM = r"[\p{L}\p{N}]"
NOT_ALNUM = r"[^\p{L}\p{N}]"
WORD_CHARACTER = r"[\p{L}\p{N}_]"

# English contraction suffixes that are treated as separate tokens.
CONTRACTIONS = ("n't", "'s", "'m", "'d", "'re", "'ve", "'ll")

_CONTRACTION = rf"(?:{'|'.join(CONTRACTIONS)})(?!['-]?{WORD_CHARACTER})"
# Java measures lookbehinds in UTF-16 code units, so {1,2} is needed to match one supplementary character.
_WORD = (
    rf"{WORD_CHARACTER}(?:[{WORD_CHARACTER}&&[^n]]++|(?!{_CONTRACTION})(?:n|['-](?={WORD_CHARACTER})))*+"
    rf"|(?=')(?<={WORD_CHARACTER}{{1,2}}){_CONTRACTION}"
)


def find_all(text: Column | str, pattern: str) -> Column:
    """Return all matches of a Java regular expression, in order."""
    return regexp_extract_all(null_to_empty_string(text), lit(pattern), 0)


def tokenize_on_whitespace(text: Column | str) -> Column:
    """Split text on whitespace into non-empty tokens, without normalizing them."""
    return find_all(text, f"{NON_WHITESPACE}+")


def tokenize_words(text: Column | str, punctuation: bool = False) -> Column:
    """Tokenize lowercase text, keeping internal hyphens and apostrophes but splitting off contraction suffixes.

    If ``punctuation`` is set, each remaining non-whitespace character is also a token.
    """
    return find_all(text, f"{_WORD}|{NON_WHITESPACE}" if punctuation else _WORD)


def terms(text: Column | str) -> Column:
    """Extract lowercased terms for vectorization: sequences of two or more alphanumerics or underscores."""
    return find_all(lower(text), f"{WORD_CHARACTER}{{2,}}")


def drop_short_tokens(tokens: Column | str, min_length: int) -> Column:
    """Drop tokens shorter than ``min_length`` code points."""
    return F.filter(tokens, lambda token: length(token) >= min_length)


def drop_numeric_tokens(tokens: Column | str) -> Column:
    """Keep only tokens that contain a non-numeric character."""
    return F.filter(tokens, lambda token: token.rlike(r"\P{N}"))


def ngrams(tokens: Column, sizes: Iterable[int]) -> Column:
    """Return all token n-grams of the given sizes as space-separated strings."""

    def build_ngrams(words: Column, size: int) -> Column:
        if size == 1:
            return words
        last_words = F.slice(words, size, F.size(words))
        return transform(
            last_words,
            lambda last_word, i: concat_ws(
                " ", *[words[i + k] for k in range(size - 1)], last_word
            ),
        )

    return bind(
        tokens, lambda words: concat(*[build_ngrams(words, size) for size in sizes])
    )


def character_ngrams(word: Column, sizes: Iterable[int]) -> Column:
    """Return the distinct character n-grams of the given sizes, after padding the word with ``<`` and ``>``."""
    padded_word = concat(lit("<"), word, lit(">"))
    ngrams_by_size = [
        regexp_extract_all(padded_word, lit(f"(?s)(?=(.{{{size}}}))."))
        for size in sizes
    ]
    return array_distinct(concat(*ngrams_by_size))


def count_terms(tokens: Column) -> Column:
    """Return a ``(term, term_count)`` struct for each distinct token, in code point order."""

    def count_runs(sorted_tokens: Column) -> Column:
        return map_runs(
            sorted_tokens,
            lambda start, n: struct(
                sorted_tokens[start].alias("term"), n.cast("long").alias("term_count")
            ),
        )

    return bind(sort_array(tokens), count_runs)


def map_distinct(
    tokens: Column | str, convert: Callable[[str], str | None], drop_nulls: bool = False
) -> Column:
    """Convert every token, calling ``convert`` only once per distinct token in each Arrow batch.

    Tokens converted to None remain as null elements unless ``drop_nulls`` is set.
    """

    def convert_batch(token_lists: pa.Array) -> pa.Array:
        encoded = token_lists.flatten().dictionary_encode()
        converted = pa.array(
            map(convert, encoded.dictionary.to_pylist()), token_lists.type.value_type
        )
        offsets = pc.subtract(token_lists.offsets, token_lists.offsets[0])
        values = converted.take(encoded.indices)
        if drop_nulls:
            non_null_offsets = lengths_to_offsets(
                values.is_valid().to_numpy(zero_copy_only=False)
            )
            return to_list_array(
                values.drop_null(), non_null_offsets[offsets.to_numpy()]
            )
        return pa.ListArray.from_arrays(offsets, values)

    return arrow_udf(convert_batch, "array<string>")(tokens)
