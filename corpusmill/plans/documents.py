"""Queries over documents and web pages: normalization, tokenization, n-gram counts and bag-of-words vectors."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from corpusmill.core.scratch import materialize, scratch_path
from corpusmill.functions.numbers import TRAIN, assign_split
from corpusmill.functions.text import normalize
from corpusmill.functions.tokens import ngrams, terms
from corpusmill.jobs import text_vectorizing
from corpusmill.operators.text import vocabulary
from corpusmill.operators.text.cleaning import tokenize
from corpusmill.operators.text.frequencies import approximate_top_ngrams, top_tokens
from corpusmill.plans.inputs import load_lexicon
from corpusmill.sources.model_files import write_vocabulary
from corpusmill.sources.tables import read_table, table_path


def normalize_text(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each web page's text in lowercase, with URLs and tags removed and whitespace collapsed."""
    return read_table(spark, sf_dir, "pages", spread=True).select(
        "page_id", normalize("html").alias("text")
    )


def token_table(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return every document's tokens and their positions for each of the three tokenizers."""
    return tokenize(_read_documents(spark, sf_dir), "doc_id", "text")


def top_english_bigrams(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the 20 most frequent bigrams in the English documents after stop word removal."""
    english_docs = (
        _read_documents(spark, sf_dir)
        .filter(col("lang") == "en")
        .select("doc_id", terms("text").alias("terms"))
    )
    filtered = load_lexicon(spark, sf_dir).stop_filter.apply(
        english_docs, "doc_id", "terms"
    )
    return top_tokens(filtered, ngrams(col("terms"), [2]), 20, "bigram")


def approx_top_ngrams(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate the top 20 n-grams of each size from 1 to 4, with count error at most 0.01% of that size's total."""
    return approximate_top_ngrams(
        _read_documents(spark, sf_dir), terms("text"), max_size=4, k=20
    )


def fit_vocabulary(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the 2,000 most frequent terms found in at least 2 and at most 95% of documents, and write them as text."""
    fitted = vocabulary.fit_vocabulary(
        _read_documents(spark, sf_dir),
        terms("text"),
        max_terms=2_000,
        min_documents=2,
        max_document_share=0.95,
    )
    materialized = materialize(fitted, "vocabulary")
    write_vocabulary(
        materialized, f"{scratch_path(spark, 'vocabulary')}/vocabulary.txt"
    )
    return materialized


def text_vectorizing_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the vectorization job on the documents and return the stored vectors."""
    output_dir = text_vectorizing.run(
        spark, table_path(sf_dir, "documents"), scratch_path(spark, "vectorizing")
    )
    return spark.read.parquet(f"{output_dir}/vectors")


def vectorize_unseen(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Encode the held-out documents using the vocabulary and IDF fitted on the training split."""
    documents = _read_documents(spark, sf_dir)
    is_train = assign_split(col("doc_id")) == TRAIN
    train_vocab = materialize(
        vocabulary.fit_vocabulary(documents.filter(is_train), terms("text")),
        "vocabulary",
    )
    return vocabulary.compute_term_weights(
        documents.filter(~is_train), "doc_id", terms("text"), train_vocab
    ).drop("idf")


def _read_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    return read_table(spark, sf_dir, "documents", spread=True)
