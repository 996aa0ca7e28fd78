"""String cleaning functions. Whitespace is defined by the Unicode ``White_Space`` property."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    btrim,
    coalesce,
    decode,
    lit,
    lower,
    octet_length,
    regexp_replace,
    replace,
    size,
    split,
    when,
)

WHITESPACE = r"\p{IsWhite_Space}"
NON_WHITESPACE = r"\P{IsWhite_Space}"

# The code points that have the White_Space property.
WHITESPACE_CODE_POINTS = (
    *range(0x09, 0x0E),
    0x20,
    0x85,
    0xA0,
    0x1680,
    *range(0x2000, 0x200B),
    0x2028,
    0x2029,
    0x202F,
    0x205F,
    0x3000,
)
WHITESPACE_CHARACTERS = "".join(map(chr, WHITESPACE_CODE_POINTS))


def null_to_empty_string(text: Column | str) -> Column:
    """Replace null with an empty string."""
    return coalesce(text, lit(""))


def decode_latin1(content: Column | str) -> Column:
    """Decode binary content as Latin-1, mapping each byte to the code point with the same value."""
    return decode(content, "ISO-8859-1")


def strip(text: Column | str) -> Column:
    """Remove leading and trailing whitespace."""
    return btrim(text, lit(WHITESPACE_CHARACTERS))


def collapse_whitespace(text: Column | str) -> Column:
    """Replace each run of whitespace with a single space."""
    return regexp_replace(text, f"{WHITESPACE}{{2,}}|[^ {NON_WHITESPACE}]", " ")


def replace_line_breaks(text: Column | str) -> Column:
    """Replace each CR and each LF with a space."""
    return replace(replace(text, lit("\r"), lit(" ")), lit("\n"), lit(" "))


def remove_urls(text: Column | str) -> Column:
    """Remove URLs, matched from a lowercase ``http`` up to the next whitespace."""
    return regexp_replace(text, f"http{NON_WHITESPACE}+", "")


def remove_tags(text: Column | str) -> Column:
    """Remove markup tags, matched from a ``<`` through the next ``>``."""
    # Capture and restore an unclosed tag in one match; otherwise every "<" in it would scan to the end of the text.
    return regexp_replace(text, "<[^>]*+>|(<[^>]*+)", "$1")


def normalize(text: Column | str, keep_case: bool = False) -> Column:
    """Remove URLs, lowercase, trim and collapse whitespace, then remove tags. Null becomes an empty string."""
    without_urls = remove_urls(null_to_empty_string(text))
    return remove_tags(
        collapse_whitespace(strip(without_urls if keep_case else lower(without_urls)))
    )


def to_char_array(text: Column | str) -> Column:
    """Split text into an array of code points for :func:`substring_from_chars`."""
    return split(text, "")


def substring_from_chars(chars: Column | str, begin: Column, end: Column) -> Column:
    """Extract ``[begin, end)`` from a :func:`to_char_array` column; return null for an empty or invalid range.

    ``substring`` scans from the start of the text on each call, which is slow for many spans of a long text.
    """
    is_valid_range = (begin >= 0) & (begin < end) & (end <= size(chars))
    return when(is_valid_range, array_join(F.slice(chars, begin + 1, end - begin), ""))


def word_count(text: Column | str) -> Column:
    """Count words as the number of ASCII spaces plus one, so empty or null text returns 1."""
    non_null_text = null_to_empty_string(text)
    return (
        octet_length(non_null_text) - octet_length(replace(non_null_text, lit(" "))) + 1
    )
