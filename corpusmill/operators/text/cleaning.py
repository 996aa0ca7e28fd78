"""Text cleaning pipelines for sentiment models, phrase reports and topic models.

Each pipeline takes documents with a unique ``key`` column and preserves every document, including empty ones.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_remove,
    col,
    count,
    create_map,
    explode,
    length,
    lit,
    lower,
    size,
    transform,
)

from corpusmill.core.rows import explode_array
from corpusmill.functions.messages import (
    extract_message_body,
    strip_footer,
    strip_header,
    strip_quotes,
)
from corpusmill.functions.stemming import stem_tokens
from corpusmill.functions.text import decode_latin1, remove_tags, remove_urls
from corpusmill.functions.tokens import (
    drop_numeric_tokens,
    drop_short_tokens,
    find_all,
    terms,
    tokenize_on_whitespace,
    tokenize_words,
)
from corpusmill.operators.text.frequencies import token_counts
from corpusmill.operators.text.lexicon import Lexicon

MIN_WORD_LENGTH = 3


def extract_message_bodies(messages: DataFrame) -> DataFrame:
    """Add ``body`` by decoding ``content`` as Latin-1 and stripping the header, quoted lines and signature."""
    return messages.withColumn("body", extract_message_body(decode_latin1("content")))


def count_stripped_characters(messages: DataFrame, key: str) -> DataFrame:
    """Count the characters removed per step and those remaining, as ``(key, n_header, n_quoted, n_footer, n_body)``."""
    stages = (
        messages.select(key, decode_latin1("content").alias("whole"))
        .withColumn("headless", strip_header(col("whole")))
        .withColumn("unquoted", strip_quotes(col("headless")))
        .withColumn("body", strip_footer(col("unquoted")))
    )
    return stages.select(
        key,
        (length("whole") - length("headless")).alias("n_header"),
        (length("headless") - length("unquoted")).alias("n_quoted"),
        (length("unquoted") - length("body")).alias("n_footer"),
        length("body").alias("n_body"),
    )


def tokenize(documents: DataFrame, key: str, text_col: str) -> DataFrame:
    """Return ``(key, mode, pos, token)`` for every token from the whitespace, word and vectorizer tokenizers."""
    tokens_by_mode = create_map(
        lit("whitespace"),
        tokenize_on_whitespace(text_col),
        lit("word"),
        tokenize_words(lower(text_col), punctuation=True),
        lit("vectorizer"),
        terms(text_col),
    )
    tokenized = documents.select(key, explode(tokens_by_mode).alias("mode", "tokens"))
    return explode_array(tokenized, [key, "mode"], "tokens", "token", "pos")


def review_words(text: Column | str) -> Column:
    """Tokenize text into lowercase words, removing tags, numbers and short tokens."""
    return drop_numeric_tokens(
        drop_short_tokens(tokenize_words(remove_tags(lower(text))), MIN_WORD_LENGTH)
    )


def sentiment_tokens(
    documents: DataFrame, key: str, columns: Mapping[str, str], lexicon: Lexicon
) -> DataFrame:
    """Add tokens for sentiment analysis for each ``text column: output column`` pair in ``columns``.

    Removes tags, numbers, short tokens and stop words, except for the negations and auxiliaries on the keep list.
    """
    token_cols = {target: review_words(source) for source, target in columns.items()}
    return lexicon.sentiment_stop_filter.apply(
        documents.withColumns(token_cols), key, *token_cols
    )


def clean_for_sentiment(
    documents: DataFrame, key: str, columns: Mapping[str, str], lexicon: Lexicon
) -> DataFrame:
    """Add stemmed, space-separated sentiment tokens for each ``text column: output column`` pair in ``columns``."""
    tokenized = sentiment_tokens(documents, key, columns, lexicon)
    return tokenized.withColumns(
        {name: array_join(stem_tokens(name), " ") for name in columns.values()}
    )


def stem_table(documents: DataFrame, tokens: Column) -> DataFrame:
    """Return each distinct token with its ``stem``, its ``occurrences`` and the number of forms sharing the stem."""
    stemmed = token_counts(documents, tokens).withColumn(
        "stem", stem_tokens(array("token"))[0]
    )
    # The suffix rules limit the number of forms per stem, so the window partitions are bounded in size.
    n_forms = count("*").over(Window.partitionBy("stem"))
    return stemmed.select("token", "stem", "occurrences", n_forms.alias("stem_forms"))


def lemmatize_lines(
    documents: DataFrame, key: str, text_col: str, lexicon: Lexicon
) -> DataFrame:
    """Lemmatize whitespace-separated tokens and count those that changed, returning ``(key, lemmas, n_changed)``."""
    tokenized = documents.select(
        key, tokenize_on_whitespace(text_col).alias("tokens")
    ).withColumn("lemmas", col("tokens"))
    changed = F.filter("lemmas", lambda lemma, i: lemma != col("tokens")[i])
    return lexicon.lemmatizer.apply_keeping_places(tokenized, key, "lemmas").select(
        key, array_join("lemmas", " ").alias("lemmas"), size(changed).alias("n_changed")
    )


def letter_words(
    documents: DataFrame, key: str, text_col: str, lexicon: Lexicon
) -> DataFrame:
    """Add ``words``: lowercased, lemmatized runs of ASCII letters, excluding URLs and stop words."""
    # Lowercase after matching, because lowercasing maps a few non-ASCII letters to ASCII.
    words = transform(
        find_all(remove_urls(text_col), "[A-Za-z]+"), lambda word: lower(word)
    )
    return _content_lemmas(documents, key, array_remove(words, "br"), lexicon)


def topic_tokens(text: Column | str) -> Column:
    """Tokenize text into lowercase words, removing tags, digits and short words."""
    return drop_numeric_tokens(
        find_all(
            remove_tags(lower(text)),
            rf"[\p{{L}}_\p{{Nl}}\p{{No}}]{{{MIN_WORD_LENGTH},}}",
        )
    )


def topic_words(
    documents: DataFrame, key: str, text_col: str, lexicon: Lexicon
) -> DataFrame:
    """Add ``words``: lowercased, lemmatized tokens, excluding tags, digits, short words and stop words."""
    return _content_lemmas(documents, key, topic_tokens(text_col), lexicon)


def filter_report_words(documents: DataFrame, key: str, lexicon: Lexicon) -> DataFrame:
    """Filter cleaned ``words`` for reports, removing single letters and lemmas that are themselves stop words."""
    return lexicon.stop_filter.apply(
        documents.withColumn("words", drop_short_tokens("words", 2)), key, "words"
    )


def _content_lemmas(
    documents: DataFrame, key: str, words: Column, lexicon: Lexicon
) -> DataFrame:
    filtered = lexicon.stop_filter.apply(
        documents.withColumn("words", words), key, "words"
    )
    return lexicon.lemmatizer.apply_keeping_places(filtered, key, "words")
