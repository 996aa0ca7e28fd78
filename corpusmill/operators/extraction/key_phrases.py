"""Key phrase extraction with the RAKE algorithm (Rose et al. 2010)."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    avg,
    coalesce,
    col,
    length,
    lit,
    regexp_replace,
    repeat,
    size,
    split,
    when,
    zip_with,
)

from corpusmill.core.rows import explode_array
from corpusmill.functions.tokens import ALNUM, NOT_ALNUM, find_all
from corpusmill.operators.text.lexicon import Lexicon

_WORD = f"{ALNUM}++(?:['-]{ALNUM}++)*+"
_PHRASE = f"{ALNUM}++(?:(?:['-]| ++){ALNUM}++)*+"


def detect_key_phrases(
    documents: DataFrame, key: str, text: str, lexicon: Lexicon
) -> DataFrame:
    """Return ``(key, begin_offset, end_offset, text, score)`` for each phrase in a lowercase text column.

    A phrase is a sequence of words delimited by stop words or punctuation. Within a document, a word's score is
    the mean word count of the phrases it occurs in. A phrase's score is the sum of its word scores, normalized
    so that the document's top phrase scores 1.
    """
    scored_phrases = _with_phrase_values(
        _extract_phrases(documents, key, text, lexicon), key
    )
    end_offset = (
        F.sum("advance")
        .over(Window.partitionBy(key).orderBy("phrase_index"))
        .cast("int")
    )
    return scored_phrases.withColumn("end_offset", end_offset).select(
        key,
        (col("end_offset") - length("text")).alias("begin_offset"),
        "end_offset",
        "text",
        (col("value") / F.max("value").over(Window.partitionBy(key))).alias("score"),
    )


def _extract_phrases(
    documents: DataFrame, key: str, text: str, lexicon: Lexicon
) -> DataFrame:
    """Return one row per phrase, where ``advance`` is its end offset relative to the end of the previous phrase."""
    # Mask stop words with equal-length runs of "|" to preserve offsets and let a single regex match phrases.
    tokenized = documents.select(
        key, find_all(text, f"{_WORD}|{NOT_ALNUM}++").alias("pieces")
    )
    filtered = lexicon.stop_filter.apply_keeping_places(
        tokenized.withColumn("kept", col("pieces")), key, "kept"
    )
    masked = zip_with(
        "kept",
        "pieces",
        lambda filtered_token, token: coalesce(
            filtered_token, repeat(lit("|"), length(token))
        ),
    )
    phrases_with_gaps = find_all(array_join(masked, ""), rf"\G{NOT_ALNUM}*+{_PHRASE}")
    # This is the only shuffle: all later windows are partitioned within a document.
    segments = filtered.select(key, phrases_with_gaps.alias("stretches")).repartition(
        key
    )
    return explode_array(
        segments, [key], "stretches", "stretch", "phrase_index"
    ).select(
        key,
        "phrase_index",
        length("stretch").alias("advance"),
        regexp_replace("stretch", f"^{NOT_ALNUM}++", "").alias("text"),
    )


def _with_phrase_values(phrases: DataFrame, key: str) -> DataFrame:
    """Add each phrase's raw score as ``value``, summed in word order so identical phrases get exactly equal values."""
    # Keep the phrase text only on the first word's row to avoid duplicating it through the sorts.
    words = explode_array(
        phrases.withColumn("words", split("text", " +")),
        ["*"],
        "words",
        "word",
        "word_index",
    )
    words = words.withColumns(
        {"n_words": size("words"), "text": when(col("word_index") == 0, col("text"))}
    )
    phrase_window = (
        Window.partitionBy(key, "phrase_index")
        .orderBy("word_index")
        .rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    return (
        words.withColumn(
            "word_value", avg("n_words").over(Window.partitionBy(key, "word"))
        )
        .withColumn("value", F.sum("word_value").over(phrase_window))
        .filter(col("word_index") == 0)
    )
