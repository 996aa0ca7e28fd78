"""Read and write vocabularies and word vectors in plain-text interchange formats."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    count,
    exists,
    format_string,
    rtrim,
    size,
    split,
    when,
)

from corpusmill.functions.text import NON_WHITESPACE
from corpusmill.sources.lines import read_lines, write_file


def write_vocabulary(vocabulary_df: DataFrame, path: str) -> None:
    """Write ``(term, term_id)`` rows to a single text file in which the 0-based line number is the term id."""
    write_file(vocabulary_df, path, order_by="term_id", text="term")


def read_vocabulary(spark: SparkSession, path: str) -> DataFrame:
    """Read a vocabulary file as ``(term, term_id)``."""
    return read_lines(spark, path).select(
        col("text").alias("term"), col("line").alias("term_id")
    )


def write_word_vectors(vectors_df: DataFrame, path: str, dimension: int) -> None:
    """Write ``(word, freq_rank, vector)`` rows in word2vec text format.

    A header with the word count and dimension is followed by one line per word, most frequent first.
    Words that are empty or contain whitespace are dropped because the format cannot represent them.
    """
    valid_df = vectors_df.filter(col("word").rlike(rf"\A{NON_WHITESPACE}+\z"))
    header_df = valid_df.agg(format_string(f"%d {dimension}", count("*")).alias("text"))
    body_df = valid_df.select(
        "freq_rank",
        concat_ws(" ", "word", col("vector").cast("array<string>")).alias("text"),
    )
    # The header has a null rank, so it sorts first.
    write_file(
        body_df.unionByName(header_df, allowMissingColumns=True),
        path,
        order_by="freq_rank",
    )


def read_word_vectors(spark: SparkSession, path: str) -> DataFrame:
    """Read a word2vec text file as ``(position, word, vector)``, validating every line against the header."""
    lines_df = read_lines(spark, path).withColumn("fields", split(rtrim("text"), " "))
    header = lines_df.filter("line = 0").first()
    if (
        header is None
        or len(header.fields) != 2
        or not all(field.isdecimal() for field in header.fields)
    ):
        raise ValueError(f"{path} does not start with a word count and a dimension")
    n_words, dimension = map(int, header.fields)

    vectors_df = lines_df.filter("line > 0").select(
        (col("line") - 1).alias("position"),
        col("fields")[0].alias("word"),
        F.slice("fields", 2, size("fields")).try_cast("array<float>").alias("vector"),
    )
    is_invalid = (size("vector") != dimension) | exists("vector", lambda x: x.isNull())
    n_rows, first_invalid_position = vectors_df.agg(
        count("*"), F.min(when(is_invalid, col("position")))
    ).first()
    if first_invalid_position is not None:
        raise ValueError(
            f"line {first_invalid_position + 2} of {path} does not hold a word and {dimension} numbers"
        )
    if n_rows != n_words:
        raise ValueError(f"{path} announces {n_words} words but holds {n_rows}")
    return vectors_df
