"""Train a topic model on mini-batches of a prepared corpus, in a few passes instead of dozens.

Outputs: ``model.json``, in the format used by :mod:`.topic_model`, and a ``topics`` table with each topic's top terms
and uniqueness, plus the model's validation loss.
"""

from pyspark.sql import SparkSession
from pyspark.sql.functions import col, lit

from corpusmill.functions.numbers import TRAIN, VALIDATION
from corpusmill.jobs.topic_corpus import read_corpus
from corpusmill.operators.topics.online import (
    PASSES,
    fit_by_mini_batches,
    held_out_loss,
)
from corpusmill.operators.topics.reports import (
    QUALITY_TERMS,
    top_terms,
    topic_uniqueness,
)
from corpusmill.operators.topics.training import TopicTrainer
from corpusmill.sources.versions import publish


def run(
    spark: SparkSession,
    corpus: str,
    output: str,
    n_topics: int = 20,
    batch_size: int = 0,
    passes: int = PASSES,
) -> str:
    """Train on mini-batches of the :mod:`.topic_corpus` output. If ``batch_size`` is 0, it scales with corpus size."""
    topic_corpus = read_corpus(spark, corpus)
    train_df, validation_df = (
        topic_corpus.vectors.filter(col("split") == split)
        for split in (TRAIN, VALIDATION)
    )
    model = fit_by_mini_batches(
        train_df, topic_corpus.terms, TopicTrainer(n_topics), batch_size, passes
    )
    topics_df = topic_uniqueness(top_terms(model.table(spark), QUALITY_TERMS)).filter(
        lit(model.trained)
    )
    validation_loss = lit(held_out_loss(model, validation_df)).cast("double")
    with publish(spark, output) as version_dir:
        model.save(spark, f"{version_dir}/model.json")
        topics_df.withColumn("validation_loss", validation_loss).write.parquet(
            f"{version_dir}/topics"
        )
    return version_dir
