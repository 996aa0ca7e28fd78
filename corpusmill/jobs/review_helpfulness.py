"""Train a regression model that predicts a review's helpfulness votes from its timestamp and text.

Outputs: ``model.json``, the ``predictions`` for all reviews, and the validation and test ``errors``.
"""

from pyspark.sql import SparkSession
from pyspark.sql.functions import col

from corpusmill.core.scratch import write_and_reload
from corpusmill.functions.numbers import TRAIN, finite_or_null
from corpusmill.operators.models.metrics import regression_metrics
from corpusmill.operators.models.sentiment import ReviewModel, prepare_reviews
from corpusmill.operators.text.lexicon import Lexicon
from corpusmill.sources.tables import read_parquet
from corpusmill.sources.versions import publish


def run(spark: SparkSession, reviews: str, lexicon: str, output: str) -> str:
    """Fit a linear model of log vote counts on the training split of a Parquet table of reviews."""
    prepared_df = prepare_reviews(
        read_parquet(spark, reviews, "reviews", spread=True),
        Lexicon.read(spark, lexicon),
    )
    examples_df = prepared_df.withColumn("target", finite_or_null(col("log_votes")))
    model = ReviewModel.fit_helpfulness(examples_df, "target")
    predictions_df = model.with_margin(examples_df).select(
        "review_id", "split", "target", col("margin").alias("predicted")
    )
    with publish(spark, output) as version_dir:
        model.save(spark, f"{version_dir}/model.json")
        held_out_df = write_and_reload(
            predictions_df, f"{version_dir}/predictions"
        ).filter(col("split") != TRAIN)
        regression_metrics(held_out_df, ["split"], "target").write.json(
            f"{version_dir}/errors"
        )
    return version_dir
