"""Word vector queries: corpus preprocessing, training, and lookup and evaluation of pretrained vectors."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from corpusmill.core.scratch import scratch_path
from corpusmill.core.storage import Location
from corpusmill.functions.tokens import terms, tokenize_on_whitespace
from corpusmill.functions.vectors import norm, unit
from corpusmill.jobs import word_vectors
from corpusmill.operators.embeddings.neighbours import nearest_neighbours
from corpusmill.operators.embeddings.skipgram import SkipGram, subsampled_sentences
from corpusmill.operators.text.cleaning import lemmatize_lines
from corpusmill.operators.text.frequencies import token_counts
from corpusmill.plans.inputs import load_lexicon, load_plots, load_word_vectors
from corpusmill.sources.lines import write_lines
from corpusmill.sources.model_files import read_word_vectors, write_word_vectors
from corpusmill.sources.tables import read_table, table_path

MAPPED_WORDS = 400


def lemmatize_corpus(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Lemmatize the nouns in each corpus line."""
    return lemmatize_lines(
        _read_corpus_lines(spark, sf_dir),
        "line_id",
        "text",
        load_lexicon(spark, sf_dir),
    )


def subsample_tokens(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Subsample frequent words, write the resulting lines and return whether each occurrence was kept."""
    skipgram = SkipGram()
    lines = _read_corpus_lines(spark, sf_dir)
    tokens = tokenize_on_whitespace("text")
    draws = skipgram.draw_tokens(
        lines, "line_id", tokens, skipgram.frequent_words(lines, tokens)
    )
    subsampled_sentences(draws, "line_id").write.parquet(scratch_path(spark, "thinned"))
    return draws


def word_vector_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Export the corpus as text, run the word vector job and return the vectors with their Spearman correlation."""
    sentences_path = scratch_path(spark, "sentences")
    write_lines(_read_corpus_lines(spark, sf_dir), sentences_path)
    run_dir = word_vectors.run(
        spark,
        sentences_path,
        table_path(sf_dir, "word_pairs"),
        scratch_path(spark, "vectors"),
    )
    spearman = Location(spark, f"{run_dir}/evaluation.json").read_json()["spearman"]
    return word_vectors.load_vectors(spark, run_dir).table.withColumn(
        "spearman", lit(spearman).cast("double")
    )


def word_vector_file_scan(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Round-trip the vectors through the text format and return raw and unit vectors of the 400 most frequent words."""
    vectors = load_word_vectors(spark, sf_dir)
    path = f"{scratch_path(spark, 'vectors')}/vectors.txt"
    write_word_vectors(vectors.table, path, vectors.dimension)
    return (
        read_word_vectors(spark, path)
        .filter(col("position") < MAPPED_WORDS)
        .select(
            col("position").cast("int"),
            "word",
            "vector",
            unit("vector").alias("unit_vector"),
        )
    )


def l2_normalize(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the L2 norm and unit vector of each embedding."""
    embeddings = read_table(spark, sf_dir, "embeddings")
    return embeddings.select(
        "vec_id",
        norm("embedding").alias("norm"),
        unit("embedding").alias("unit_vector"),
    )


def lookup_word_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the count and vector of each word in the plots, using a zero vector for out-of-vocabulary words."""
    return load_word_vectors(spark, sf_dir).look_up(_count_plot_words(spark, sf_dir))


def subword_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate vectors for out-of-vocabulary plot words from character n-grams shared with in-vocabulary words."""
    return load_word_vectors(spark, sf_dir, spread=True).estimate_unknown(
        _count_plot_words(spark, sf_dir)
    )


def word_pair_cosine(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the cosine similarity of each human-rated word pair."""
    return load_word_vectors(spark, sf_dir).pair_cosines(
        read_table(spark, sf_dir, "word_pairs")
    )


def similarity_spearman(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the Spearman correlation between word pair cosine similarities and human ratings."""
    return load_word_vectors(spark, sf_dir).evaluate(
        read_table(spark, sf_dir, "word_pairs")
    )


def project_vectors_2d(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Project each word vector onto the first two principal components."""
    return (
        load_word_vectors(spark, sf_dir).project().select("word", "freq_rank", "x", "y")
    )


def nearest_words(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find each word's ten approximate nearest neighbours, with about 95% recall."""
    return nearest_neighbours(
        load_word_vectors(spark, sf_dir, spread=True).directions()
    )


def _read_corpus_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    return read_table(spark, sf_dir, "corpus_lines", spread=True)


def _count_plot_words(spark: SparkSession, sf_dir: str) -> DataFrame:
    return token_counts(load_plots(spark, sf_dir), terms("plot"), "word")
