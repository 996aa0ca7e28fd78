"""Topic model queries: training on messages, plus reporting and inference with a pretrained model."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    col,
    concat_ws,
    count,
    format_string,
    inline,
    posexplode_outer,
    substring_index,
)

from corpusmill.core.joins import LookupTable
from corpusmill.core.ranking import add_row_numbers
from corpusmill.core.runtime import run_concurrently
from corpusmill.core.scratch import materialize, scratch_path
from corpusmill.functions.arrays import constant_array
from corpusmill.functions.numbers import TRAIN, assign_split
from corpusmill.functions.tokens import terms
from corpusmill.jobs import (
    folder_topics,
    message_topics,
    online_topics,
    topic_corpus,
    topic_inference,
    topic_model,
    topic_pipeline,
)
from corpusmill.operators.embeddings.skipgram import SkipGram
from corpusmill.operators.embeddings.word_vectors import WordVectors
from corpusmill.operators.text.cleaning import extract_message_bodies, topic_words
from corpusmill.operators.topics import reports
from corpusmill.operators.topics.corpus import TopicCorpus
from corpusmill.operators.topics.inference import TopicTable
from corpusmill.operators.topics.training import (
    SHORT_PATIENCE,
    TopicTrainer,
    compare_topic_counts,
)
from corpusmill.plans.inputs import (
    load_lexicon,
    load_messages,
    load_plots,
    load_word_vectors,
)
from corpusmill.sources.folders import write_category_folders
from corpusmill.sources.messages import write_message_archives
from corpusmill.sources.shards import read_shards, write_shards
from corpusmill.sources.tables import read_table, table_path
from corpusmill.sources.task_files import unescape_name
from corpusmill.sources.versions import publish

CHARTED_TOPICS = range(20)
LISTING_THRESHOLD = 0.1


def message_topic_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Archive the messages, run the topic job on the archives and return each message's topics."""
    run_dir = message_topics.run(
        spark,
        _export_archives(spark, sf_dir),
        table_path(sf_dir, "lexicon"),
        scratch_path(spark, "topics"),
    )
    return message_topics.report(spark, run_dir)


def folder_topic_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Export the messages as ``<category>/post-<n>.txt``, run the topic job on them and return each file's topics."""
    run_dir = folder_topics.run(
        spark,
        _export_tree(spark, sf_dir),
        table_path(sf_dir, "lexicon"),
        scratch_path(spark, "topics"),
    )
    category = unescape_name(substring_index("docname", "/", 1))
    file_name = substring_index("docname", "/", -1)
    report = folder_topics.report(spark, run_dir)
    path = concat_ws("/", category, file_name)
    return report.select(
        path.alias("path"), category.alias("folder"), *report.columns[1:]
    )


def topic_corpus_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Archive the messages, run the corpus job on the archives and return the saved term counts in long format."""
    output_dir = scratch_path(spark, "corpus")
    topic_corpus.run(
        spark,
        _export_archives(spark, sf_dir),
        table_path(sf_dir, "lexicon"),
        output_dir,
    )
    corpus = topic_corpus.read_corpus(spark, output_dir)
    entry = inline(arrays_zip("term_ids", "term_counts")).alias("term_id", "term_count")
    term = constant_array(corpus.terms, "string")[col("term_id")].alias("term")
    entries = corpus.vectors.select("message_id", "split", entry)
    return entries.select("message_id", term, "term_id", "term_count", "split")


def sharded_vector_sink(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the count vectors by split and shard, then read them back."""
    with publish(spark, scratch_path(spark, "shards")) as shards_dir:
        write_shards(
            _build_corpus(spark, sf_dir).long_documents(), shards_dir, "message_id"
        )
    return read_shards(spark, shards_dir, "message_id")


def topic_model_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Publish the training corpus, run the model job on it and return the topic mixtures of the test messages."""
    return _train_and_store(spark, sf_dir, scratch_path(spark, "topic-model"))


def topic_pipeline_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fit and save a cleaning, vocabulary and topic model pipeline, and return each raw message's topic mixture."""
    input_paths = [table_path(sf_dir, name) for name in ("messages", "lexicon")]
    return spark.read.parquet(
        f"{topic_pipeline.run(spark, *input_paths, scratch_path(spark, 'topics'))}/mixtures"
    )


def online_topic_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Publish the training corpus, train in mini-batches and return the topics with the validation loss."""
    corpus_path = scratch_path(spark, "corpus")
    topic_corpus.publish_corpus(spark, _build_corpus(spark, sf_dir), corpus_path)
    return spark.read.parquet(
        f"{online_topics.run(spark, corpus_path, scratch_path(spark, 'topic-model'))}/topics"
    )


def message_inference_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Infer each message's topic mixture with a saved model and left-join the training run's test mixtures."""
    model_path = scratch_path(spark, "topic-model")
    lexicon_path = table_path(sf_dir, "lexicon")
    test_mixtures, archives_dir = run_concurrently(
        spark,
        lambda: _train_and_store(spark, sf_dir, model_path),
        lambda: _export_archives(spark, sf_dir),
    )
    run_dir = topic_inference.run(
        spark, model_path, archives_dir, lexicon_path, scratch_path(spark, "mixtures")
    )
    baseline = test_mixtures.select(
        "message_id", col("proportions").alias("first_proportions")
    )
    return (
        spark.read.parquet(f"{run_dir}/mixtures")
        .drop("path")
        .join(baseline, "message_id", "left")
    )


def topic_validation(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the validation loss per epoch and save the model from the last epoch that improved it."""
    corpus = _build_corpus(spark, sf_dir)
    model, history = TopicTrainer().fit_with_validation(
        corpus.long_documents(), corpus.terms
    )
    model.save(spark, scratch_path(spark, "topic-model"))
    return history


def topic_count_sweep(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Train models with 10, 20 and 30 topics and return their topics, to help choose a topic count."""
    corpus = _build_corpus(spark, sf_dir)
    return compare_topic_counts(
        corpus.long_documents().filter(col("split") == TRAIN),
        corpus.terms,
        (10, 20, 30),
    )


def message_topic_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fit 20 topics and word vectors on the training split; return each topic's top terms, uniqueness and coherence.

    ``n_scored_topics`` counts the topics included in ``model_coherence``: those with vectors for at least two terms.
    """
    cleaned = topic_words(
        extract_message_bodies(load_messages(spark, sf_dir)),
        "message_id",
        "body",
        load_lexicon(spark, sf_dir),
    )
    words = materialize(
        cleaned.select("message_id", "words").filter(
            assign_split(col("message_id")) == TRAIN
        ),
        "words",
    )
    corpus = TopicCorpus.fit(words, "message_id")
    skipgram = SkipGram()
    (model, _), vectors = run_concurrently(
        spark,
        lambda: TopicTrainer(patience=SHORT_PATIENCE).fit(
            corpus.long_documents(), corpus.terms
        ),
        lambda: skipgram.fit(words, "message_id", col("words")),
    )
    top_terms = reports.top_terms(model.table(spark), reports.QUALITY_TERMS)
    quality = materialize(
        reports.topic_quality(
            top_terms, WordVectors(vectors, skipgram.dimension).centred()
        ),
        "quality",
    )
    report = (
        reports.term_lists(top_terms).select("topic", "terms").join(quality, "topic")
    )
    return report.withColumn(
        "n_scored_topics", quality.agg(count("coherence")).scalar()
    )


def topic_word_softmax(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply softmax to the pretrained model's weights to get each topic's probability distribution over terms."""
    indexed_weights = add_row_numbers(
        read_table(spark, sf_dir, "topic_weights"), ["term"], "term_id"
    )
    return reports.explode_weights(reports.softmax(indexed_weights)).select(
        "topic", "term", col("term_id").cast("int"), col("weight").alias("probability")
    )


def topic_term_lists(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the name and ten highest-weighted terms of each topic in the pretrained model."""
    term_lists = reports.term_lists(
        reports.top_terms(read_table(spark, sf_dir, "topic_weights"), 10)
    )
    named_topics = reports.with_topic_names(
        term_lists, "topic", load_lexicon(spark, sf_dir)
    )
    return named_topics.select("topic", "name", "terms", "weights")


def topic_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute per-topic and overall uniqueness and coherence for the pretrained model."""
    top_terms = reports.top_terms(
        read_table(spark, sf_dir, "topic_weights"), reports.QUALITY_TERMS
    )
    return reports.topic_quality(top_terms, load_word_vectors(spark, sf_dir))


def infer_topics(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Infer each plot's topic proportions with the pretrained model."""
    return (
        _plot_topics(spark, sf_dir)
        .select("line_no", "topic", "n_tokens", "proportion")
        .dropna(subset="topic")
    )


def doc_topic_pivot(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build a movie-by-topic matrix of the mean proportions above 0.1."""
    movie_topics = _plot_topics(spark, sf_dir).filter(col("movie_id").isNotNull())
    return reports.topic_matrix(
        movie_topics, "movie_id", CHARTED_TOPICS, LISTING_THRESHOLD
    )


def _plot_topics(spark: SparkSession, sf_dir: str) -> DataFrame:
    model = TopicTable(reports.softmax(read_table(spark, sf_dir, "topic_weights")))
    mixtures = model.infer(
        load_plots(spark, sf_dir), ["line_no", "movie_id"], terms("plot")
    )
    exploded = mixtures.select(
        "*", posexplode_outer("proportions").alias("position", "proportion")
    )
    return exploded.withColumn(
        "topic", constant_array(model.topics, "int")[col("position")]
    )


def _build_corpus(spark: SparkSession, sf_dir: str) -> TopicCorpus:
    return topic_corpus.build_message_corpus(
        load_messages(spark, sf_dir), load_lexicon(spark, sf_dir)
    )


def _train_and_store(spark: SparkSession, sf_dir: str, output: str) -> DataFrame:
    corpus_path = scratch_path(spark, "corpus")
    topic_corpus.publish_corpus(spark, _build_corpus(spark, sf_dir), corpus_path)
    return spark.read.parquet(
        f"{topic_model.run(spark, corpus_path, output)}/test_mixtures"
    )


def _export_tree(spark: SparkSession, sf_dir: str) -> str:
    """Write one file per message, numbered from 0 within each category without shuffling a category to one task."""
    ordered = add_row_numbers(
        read_table(spark, sf_dir, "messages"), ["category", "message_id"], "place"
    )
    with_offsets = LookupTable(
        ordered.groupBy("category").agg(F.min("place").alias("first")), "category"
    ).join(ordered)
    root = scratch_path(spark, "tree")
    file_name = format_string("post-%d.txt", col("place") - col("first"))
    write_category_folders(with_offsets.withColumn("file_name", file_name), root)
    return root


def _export_archives(spark: SparkSession, sf_dir: str) -> str:
    archives_dir = scratch_path(spark, "archives")
    write_message_archives(load_messages(spark, sf_dir), archives_dir)
    return archives_dir
