"""Apply a saved topic model to new raw messages without retraining.

Output: ``mixtures``, with each message's path, in- and out-of-vocabulary word counts, topic proportions, main topic
and that topic's terms. The last three are null for messages with no in-vocabulary words. The output is empty if
the model had no training messages.
"""

from pyspark.sql import SparkSession
from pyspark.sql.functions import col, lit, when

from corpusmill.operators.text.cleaning import extract_message_bodies, topic_words
from corpusmill.operators.text.lexicon import Lexicon
from corpusmill.operators.topics.inference import TopicModel
from corpusmill.operators.topics.reports import (
    QUALITY_TERMS,
    top_terms,
    with_main_topic,
)
from corpusmill.sources.messages import read_messages
from corpusmill.sources.versions import publish, current_version_path


def run(
    spark: SparkSession,
    model: str,
    messages: str,
    lexicon: str,
    output: str,
    inventory: str | None = None,
    prefix: str | None = None,
) -> str:
    """Infer topics for messages in archives or a directory tree; ``model`` is the :mod:`.topic_model` output location.

    Pass a storage ``inventory`` report and the messages' ``prefix`` within it to avoid directory listing.
    """
    topic_model = TopicModel.load(
        spark, f"{current_version_path(spark, model)}/model.json"
    )
    bodies_df = extract_message_bodies(
        read_messages(spark, messages, inventory, prefix)
    )
    words_df = topic_words(
        bodies_df, "message_id", "body", Lexicon.read(spark, lexicon)
    )
    inferred_df = words_df.filter(lit(topic_model.trained)).withColumn(
        "inferred", topic_model.infer_words("words")
    )
    mixtures_df = inferred_df.select("message_id", "path", "inferred.*").select(
        "message_id",
        "path",
        "n_tokens",
        (col("n_words") - col("n_tokens")).alias("n_unknown"),
        when(col("n_tokens") > 0, col("proportions")).alias("proportions"),
    )
    with publish(spark, output) as version_dir:
        with_main_topic(
            mixtures_df, top_terms(topic_model.table(spark), QUALITY_TERMS)
        ).write.parquet(f"{version_dir}/mixtures")
    return version_dir
