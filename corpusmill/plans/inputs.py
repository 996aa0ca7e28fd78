"""Input helpers shared by the query modules."""

from pyspark.sql import DataFrame, SparkSession

from corpusmill.core.scratch import scratch_path
from corpusmill.operators.embeddings.word_vectors import WordVectors
from corpusmill.operators.text.lexicon import Lexicon
from corpusmill.sources.delimited import write_tsv
from corpusmill.sources.tables import read_table

WORD_VECTOR_DIMENSION = 50


def load_lexicon(spark: SparkSession, sf_dir: str) -> Lexicon:
    """Load the lexicon from ``sf_dir``."""
    return Lexicon(read_table(spark, sf_dir, "lexicon"))


def load_word_vectors(
    spark: SparkSession, sf_dir: str, spread: bool = False
) -> WordVectors:
    """Load the complete word vectors from ``sf_dir``."""
    return WordVectors(
        read_table(spark, sf_dir, "word_vectors", spread), WORD_VECTOR_DIMENSION
    )


def load_messages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load the forum messages, partitioned for parallel text processing."""
    return read_table(spark, sf_dir, "messages", spread=True)


def load_plots(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load the movie plots, partitioned for parallel text processing."""
    return read_table(spark, sf_dir, "plots", spread=True)


def load_reviews(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load the product reviews, partitioned for parallel text processing."""
    return read_table(spark, sf_dir, "reviews", spread=True)


def load_deliveries(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load the raw phrase and entity annotations, partitioned for parallel text processing."""
    return read_table(spark, sf_dir, "plot_annotations", spread=True)


def export_tsv(df: DataFrame) -> str:
    """Write a DataFrame to the scratch directory as headerless TSV and return the path."""
    path = scratch_path(df.sparkSession, "tsv")
    write_tsv(df, path)
    return path
