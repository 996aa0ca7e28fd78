"""Encode a corpus as binary, count, TF and TF-IDF vectors over its full vocabulary.

Outputs: ``vocabulary``, which can be reused to encode new text, and ``vectors``, one row per non-zero entry.
"""

from pyspark.sql import SparkSession
from pyspark.sql.functions import col

from corpusmill.core.scratch import materialize, write_and_reload
from corpusmill.functions.tokens import count_terms, terms
from corpusmill.operators.text.vocabulary import fit_vocabulary, compute_term_weights
from corpusmill.sources.tables import read_parquet
from corpusmill.sources.versions import publish, current_version_path


def run(spark: SparkSession, documents: str, output: str) -> str:
    """Fit the vocabulary on a Parquet table of ``(doc_id, text)`` and encode every document with it."""
    corpus_df = read_parquet(spark, documents, "documents", spread=True)
    counts_df = materialize(
        corpus_df.select("doc_id", count_terms(terms("text")).alias("entries")),
        "term-counts",
    )
    with publish(spark, output) as version_dir:
        vocabulary_df = write_and_reload(
            fit_vocabulary(counts_df, col("entries")), f"{version_dir}/vocabulary"
        )
        vectors_df = compute_term_weights(
            counts_df, "doc_id", col("entries"), vocabulary_df
        )
        vectors_df.write.parquet(f"{version_dir}/vectors", compression="zstd")
    return version_dir


def encode(spark: SparkSession, documents: str, fitted: str, output: str) -> str:
    """Encode new documents with the vocabulary of an earlier run, whose output location is ``fitted``."""
    vocabulary_df = spark.read.parquet(
        f"{current_version_path(spark, fitted)}/vocabulary"
    )
    corpus_df = read_parquet(spark, documents, "documents", spread=True)
    with publish(spark, output) as version_dir:
        compute_term_weights(
            corpus_df, "doc_id", terms("text"), vocabulary_df
        ).write.parquet(f"{version_dir}/vectors")
    return version_dir
