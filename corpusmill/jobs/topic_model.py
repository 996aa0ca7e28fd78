"""Train a topic model with early stopping on a prepared corpus, and apply it to the test messages.

Outputs: ``model.json`` with the vocabulary, ``epochs`` (training history), per-topic word ``distributions``,
topic ``quality`` (top terms and uniqueness) and ``test_mixtures``.
"""

from pyspark.sql import SparkSession
from pyspark.sql.functions import col

from corpusmill.core.runtime import run_concurrently
from corpusmill.functions.numbers import TEST
from corpusmill.jobs.topic_corpus import read_corpus
from corpusmill.operators.topics.inference import TopicModel
from corpusmill.operators.topics.reports import (
    QUALITY_TERMS,
    top_terms,
    topic_uniqueness,
    explode_weights,
    with_main_topic,
)
from corpusmill.operators.topics.training import TopicTrainer
from corpusmill.sources.versions import publish


def run(spark: SparkSession, corpus: str, output: str, n_topics: int = 20) -> str:
    """Train on the current version of ``corpus``, the output location of :mod:`.topic_corpus`."""
    topic_corpus = read_corpus(spark, corpus)
    trained_model, epochs_df = TopicTrainer(n_topics).fit_with_validation(
        topic_corpus.vectors, topic_corpus.terms
    )
    test_df = topic_corpus.vectors.filter(col("split") == TEST).drop("split", "shard")
    with publish(spark, output) as version_dir:
        trained_model.save(spark, f"{version_dir}/model.json")
        model = TopicModel.load(spark, f"{version_dir}/model.json")
        weights_df = model.table(spark)
        top_terms_df = top_terms(weights_df, QUALITY_TERMS)
        mixtures_df = with_main_topic(model.infer(test_df), top_terms_df)
        run_concurrently(
            spark,
            lambda: epochs_df.write.json(f"{version_dir}/epochs"),
            lambda: explode_weights(weights_df).write.parquet(
                f"{version_dir}/distributions"
            ),
            lambda: topic_uniqueness(top_terms_df).write.parquet(
                f"{version_dir}/quality"
            ),
            lambda: mixtures_df.write.parquet(f"{version_dir}/test_mixtures"),
        )
    return version_dir
