"""Movie plot and metadata queries: file I/O, summary statistics, text cleaning and phrase reports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_join, col, percentile_approx

from corpusmill.core.joins import broadcast_if_small
from corpusmill.core.ranking import select_row_range
from corpusmill.core.scratch import materialize, scratch_path
from corpusmill.functions.text import word_count
from corpusmill.functions.tokens import ngrams, tokenize_on_whitespace
from corpusmill.jobs import plot_phrases, plot_store
from corpusmill.operators.extraction import key_phrases
from corpusmill.operators.search.documents import export_texts
from corpusmill.operators.text.cleaning import letter_words, filter_report_words
from corpusmill.operators.text.frequencies import cloud_weights, top_tokens
from corpusmill.operators.text.profiling import describe_lengths
from corpusmill.operators.text.vocabulary import count_known_terms, fit_vocabulary
from corpusmill.plans.inputs import export_tsv, load_lexicon, load_plots
from corpusmill.sources.delimited import read_csv, read_tsv, write_csv
from corpusmill.sources.tables import SCHEMAS, read_table, table_path


def movie_tsv_roundtrip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Round-trip the movie metadata through headerless TSV."""
    return read_tsv(
        spark, export_tsv(read_table(spark, sf_dir, "movies")), SCHEMAS["movies"]
    )


def plot_export_csv(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Export the plots as CSV for annotation, read them back and flag those that were truncated."""
    exported = materialize(export_texts(load_plots(spark, sf_dir)), "exported")
    path = scratch_path(spark, "plots")
    write_csv(exported.select("line_no", "text"), path, header=False)
    reloaded = read_csv(
        spark, path, "line_no bigint, text string", header=False, multiline=False
    )
    truncated = broadcast_if_small(exported.filter("truncated").drop("text"))
    return reloaded.join(truncated, "line_no", "left").fillna(
        {"text": "", "truncated": False}
    )


def document_upsert(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Upsert the first plot, then the rest in two batches, and return the resulting table of one plot per movie."""
    plots = read_table(spark, sf_dir, "plots")
    line_no = col("line_no")
    output_dir = scratch_path(spark, "plot-store")
    first, median = plots.agg(F.min(line_no), percentile_approx(line_no, 0.5)).first()
    for in_batch in (
        line_no <= first,
        (line_no > first) & (line_no <= median),
        (line_no > first) & (line_no > median),
    ):
        plot_store.load(plots.filter(in_batch), output_dir)
    return plot_store.get_plot_table(spark, output_dir).read()


def first_plots(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the first 4,000 plots in file order, with their positions and word counts."""
    plots = select_row_range(read_table(spark, sf_dir, "plots"), "line_no", 0, 4_000)
    return plots.select(
        "position",
        "line_no",
        "movie_id",
        "plot",
        word_count("plot").alias("word_count"),
    )


def plot_length_stats(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute summary statistics for plot length in words."""
    stats = describe_lengths(read_table(spark, sf_dir, "plots"), word_count("plot"))
    return stats.toDF(
        "n_plots", "mean_words", "std_words", "min_words", "q1", "q2", "q3", "max_words"
    )


def top_raw_words(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the 20 most frequent words in the raw plots."""
    return top_tokens(load_plots(spark, sf_dir), tokenize_on_whitespace("plot"), 20)


def clean_letters_only(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Normalize each plot to lemmas containing only ASCII letters, with stop words removed."""
    cleaned = letter_words(
        load_plots(spark, sf_dir), "line_no", "plot", load_lexicon(spark, sf_dir)
    )
    return cleaned.select("line_no", array_join("words", " ").alias("text_clean"))


def word_cloud_weights(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute word cloud weights for the top 100 words in the plots."""
    return cloud_weights(_report_words(spark, sf_dir), col("words"))


def ngram_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build count vectors over the 10,000 most frequent 1- to 3-grams with a document frequency of at most 80%."""
    cleaned = materialize(_report_words(spark, sf_dir), "cleaned")
    ngram_col = ngrams(col("words"), (1, 2, 3))
    vocabulary = materialize(
        fit_vocabulary(cleaned, ngram_col, max_terms=10_000, max_document_share=0.8),
        "vocabulary",
    )
    return count_known_terms(cleaned, "line_no", ngram_col, vocabulary).select(
        "line_no",
        col("term").alias("ngram"),
        "term_id",
        col("term_count").alias("occurrences"),
    )


def plot_phrase_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Export the plots as TSV, run the phrase job on the files and return its frequency tables."""
    run_dir = plot_phrases.run(
        spark,
        export_tsv(load_plots(spark, sf_dir)),
        table_path(sf_dir, "lexicon"),
        scratch_path(spark, "phrases"),
    )
    counts = spark.read.schema(
        "rank int, ngram string, occurrences bigint, size int"
    ).parquet(f"{run_dir}/ngrams")
    return counts.select("size", "rank", "ngram", "occurrences")


def detect_key_phrases(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Extract and score the key phrases in each plot's exported text."""
    texts = export_texts(load_plots(spark, sf_dir))
    phrases = key_phrases.detect_key_phrases(
        texts, "line_no", "text", load_lexicon(spark, sf_dir)
    )
    return phrases.withColumnRenamed("text", "phrase")


def _report_words(spark: SparkSession, sf_dir: str) -> DataFrame:
    lexicon = load_lexicon(spark, sf_dir)
    cleaned = letter_words(load_plots(spark, sf_dir), "line_no", "plot", lexicon)
    return filter_report_words(cleaned.select("line_no", "words"), "line_no", lexicon)
