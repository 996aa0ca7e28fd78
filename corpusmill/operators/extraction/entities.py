"""Detect entity mentions with lexicon lookups and regex patterns, and group them into entities.

Scores are the weights of the rules that matched, not calibrated probabilities.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    count_if,
    dense_rank,
    greatest,
    least,
    length,
    lit,
    lower,
    row_number,
    when,
)

from corpusmill.functions.text import WHITESPACE, null_to_empty_string
from corpusmill.functions.tokens import ALNUM
from corpusmill.operators.extraction.spans import (
    find_listed,
    find_pattern,
    leftmost_longest,
)
from corpusmill.operators.text.lexicon import Lexicon

# Span kinds. The first two are also the names of the corresponding lexicon lists.
MENTION = "name"
TRIGGER = "trigger"
SENTENCE_END = "sentence_end"
MIN_GROUP_SCORE = 0.01

MONTHS = (
    "january",
    "february",
    "march",
    "april",
    "may",
    "june",
    "july",
    "august",
    "september",
    "october",
    "november",
    "december",
)
_WORD_END = f"(?!{ALNUM})"
_DATE = rf"(?:{'|'.join(MONTHS)}) [0-9]{{1,2}}, [0-9]{{4}}{_WORD_END}"
_AMOUNT = rf"\$[0-9]++{_WORD_END}(?:[,.][0-9]++{_WORD_END})*+(?: (?:million|billion){_WORD_END})?"
# The look-ahead rejects most positions on one character, before the costlier look-behind runs.
_INITIALS = "".join(sorted({month[0] for month in MONTHS}))
_PATTERNS = rf"(?i)(?=[${_INITIALS}])(?<!{ALNUM}{{1,2}})(?:{_DATE}|{_AMOUNT})|[.!?](?={WHITESPACE})"


def detect_entities(
    documents: DataFrame, keys: Sequence[str], text: str, lexicon: Lexicon
) -> DataFrame:
    """Detect non-overlapping mentions of lexicon names, dates and monetary amounts.

    Returns ``(keys, kind, begin_offset, end_offset, text, type, canonical, score)``. Overlaps are resolved by
    preferring the leftmost candidate, then the longest, then a lexicon name over a date or amount.
    """
    candidates = _candidates(documents, keys, text, lexicon.entries(MENTION))
    return _resolve_overlaps(candidates.filter(col("kind") == MENTION), keys)


def spans_by_sentence(
    documents: DataFrame, keys: Sequence[str], text: str, entries: DataFrame
) -> DataFrame:
    """Detect spans like :func:`detect_entities` for lexicon ``entries`` of any kind, adding a 0-based ``sentence``.

    Overlaps are resolved only between spans of the same kind. The end of the first sentence is also returned,
    so that every document has at least one row.
    """
    is_sentence_end = col("kind") == SENTENCE_END
    preceding_window = (
        Window.partitionBy(*keys)
        .orderBy("begin_offset")
        .rangeBetween(Window.unboundedPreceding, -1)
    )
    candidates = _candidates(documents, keys, text, entries).withColumn(
        "sentence", count_if(is_sentence_end).over(preceding_window)
    )
    return _resolve_overlaps(
        candidates.filter(~is_sentence_end | (col("sentence") == 0)), keys
    )


def with_entities(spans: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Group each document's mentions into entities by type and canonical name.

    Adds ``entity_index``, ordered by the entity's first appearance, and ``mention_index`` within the entity.
    ``group_score`` is 1 for a full name. For an alias it is the alias's weight, averaged with 1 if the
    document also uses the full name.
    """
    mention_window = entity_mention_window(keys)
    entity_window = mention_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    is_full_name = lower("text") == lower("canonical")
    weight = least(greatest("score", lit(MIN_GROUP_SCORE)), lit(1.0))
    alias_score = when(
        F.max(is_full_name).over(entity_window), (1 + weight) / 2
    ).otherwise(weight)
    grouped = spans.withColumns(
        {
            "first_offset": F.min("begin_offset").over(entity_window),
            "mention_index": row_number().over(mention_window) - 1,
            "group_score": when(is_full_name, 1.0).otherwise(alias_score),
        }
    )
    entity_rank = dense_rank().over(
        Window.partitionBy(*keys, "kind").orderBy("first_offset")
    )
    return grouped.withColumn(
        "entity_index", when(col("kind") == MENTION, entity_rank - 1)
    ).drop("first_offset")


def entity_mention_window(keys: Sequence[str]) -> WindowSpec:
    """Return a window over each entity's mentions, ordered by offset."""
    return Window.partitionBy(*keys, "kind", "type", "canonical").orderBy(
        "begin_offset"
    )


def _candidates(
    documents: DataFrame, keys: Sequence[str], text: str, entries: DataFrame
) -> DataFrame:
    """Return all lexicon and pattern matches, shuffled once by document key. Document text is never shuffled."""
    lexicon_candidates = find_listed(documents, keys, col(text), entries).select(
        *keys,
        "kind",
        "begin_offset",
        "text",
        col("tag").alias("type"),
        col("base").alias("canonical"),
        col("weight").alias("score"),
        lit(False).alias("by_pattern"),
    )
    pattern_matches = find_pattern(
        documents, keys, concat(null_to_empty_string(text), lit(". ")), _PATTERNS
    )
    is_mention = length("text") > 1
    pattern_candidates = pattern_matches.withColumns(
        {
            "kind": when(is_mention, MENTION).otherwise(SENTENCE_END),
            "type": when(col("text").startswith("$"), "MONETARY_VALUE").when(
                is_mention, "DATE"
            ),
            "canonical": lower("text"),
            "score": lit(1.0),
            "by_pattern": lit(True),
        }
    )
    end_offset = col("begin_offset") + length("text")
    return (
        lexicon_candidates.unionByName(pattern_candidates)
        .withColumn("end_offset", end_offset)
        .repartition(*keys)
    )


def _resolve_overlaps(candidates: DataFrame, keys: Sequence[str]) -> DataFrame:
    return leftmost_longest(candidates, [*keys, "kind"], col("by_pattern")).drop(
        "by_pattern"
    )
