"""Column functions that strip headers, quotes and signatures from forum messages."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import array_join, coalesce, get, lit, regexp_substr, split

from corpusmill.functions.arrays import bind
from corpusmill.functions.text import NON_WHITESPACE, null_to_empty_string, strip

# Markers for quoted lines and quote attributions. Phrases match anywhere in a line; prefixes match at its start.
QUOTE_PHRASES = ("writes in", "writes:", "wrote:", "says:", "said:")
QUOTE_PREFIXES = ("In article", "Quoted from", "|", ">")

_INLINE_WHITESPACE = rf"[^\n{NON_WHITESPACE}]*+"
_BEFORE_SIGNATURE_PATTERN = (
    rf"(?s)\A.*(?=\n{_INLINE_WHITESPACE}-*+{_INLINE_WHITESPACE}(?:\n|\z))"
)


def strip_header(message: Column) -> Column:
    """Return the text after the first empty line, or an empty string if there is no empty line."""
    return null_to_empty_string(get(split(message, "\n\n", 2), 1))


def strip_quotes(message: Column) -> Column:
    """Remove quoted lines and quote attribution lines."""
    return array_join(
        F.filter(split(message, "\n"), lambda line: ~_is_quote(line)), "\n"
    )


def strip_footer(message: Column) -> Column:
    """Truncate the message at its last blank or all-hyphen line, or return it unchanged if there is none."""
    return bind(
        message,
        lambda text: coalesce(
            regexp_substr(strip(text), lit(_BEFORE_SIGNATURE_PATTERN)), text
        ),
    )


def extract_message_body(message: Column) -> Column:
    """Return the message without its header, quotes and signature."""
    return strip_footer(strip_quotes(strip_header(message)))


def _is_quote(line: Column) -> Column:
    has_marker = lit(False)
    for prefix in QUOTE_PREFIXES:
        has_marker |= line.startswith(prefix)
    for phrase in QUOTE_PHRASES:
        has_marker |= line.contains(phrase)
    return has_marker
