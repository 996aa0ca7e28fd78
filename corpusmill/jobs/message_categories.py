"""Train a classifier that predicts a forum message's category from its body text.

Outputs: the ``model``, including its vocabulary and category names, and ``predictions`` for the
validation and test splits. If the training split is empty, no model is saved and ``predictions`` is empty.
"""

from pyspark.sql import SparkSession
from pyspark.sql.functions import col

from corpusmill.core.rows import create_local_dataframe
from corpusmill.core.runtime import run_concurrently
from corpusmill.core.scratch import materialize
from corpusmill.functions.numbers import TRAIN, assign_split
from corpusmill.operators.models.text_classifier import (
    classify_text,
    fit_text_classifier,
)
from corpusmill.operators.text.cleaning import extract_message_bodies, topic_words
from corpusmill.operators.text.lexicon import Lexicon
from corpusmill.sources.tables import read_parquet
from corpusmill.sources.versions import publish

PREDICTION_SCHEMA = "message_id bigint, split string, category string, predicted string, probability double"


def run(spark: SparkSession, messages: str, lexicon: str, output: str) -> str:
    """Train a category classifier on a Parquet table of messages, excluding headers to prevent label leakage."""
    bodies_df = extract_message_bodies(
        read_parquet(spark, messages, "messages", spread=True)
    )
    cleaned_df = topic_words(
        bodies_df, "message_id", "body", Lexicon.read(spark, lexicon)
    )
    split_col = assign_split(col("message_id")).alias("split")
    examples_df = materialize(
        cleaned_df.select("message_id", split_col, "category", "words"), "words"
    )
    train_df = examples_df.filter(col("split") == TRAIN)
    held_out_df = examples_df.filter(col("split") != TRAIN)
    with publish(spark, output) as version_dir:
        if train_df.isEmpty():
            create_local_dataframe(spark, [], PREDICTION_SCHEMA).write.parquet(
                f"{version_dir}/predictions"
            )
        else:
            model = fit_text_classifier(train_df, "words", "category")
            classified_df = classify_text(held_out_df, "message_id", "words", model)
            predictions_df = held_out_df.drop("words").join(classified_df, "message_id")
            run_concurrently(
                spark,
                lambda: model.save(f"{version_dir}/model"),
                lambda: predictions_df.write.parquet(f"{version_dir}/predictions"),
            )
    return version_dir
