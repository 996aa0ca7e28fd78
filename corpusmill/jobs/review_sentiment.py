"""Train and evaluate a negative-review classifier on review CSV files, and score every review.

Outputs: ``profile``, ``label_counts``, ``features`` (partitioned by split), ``model.json``, ``scores`` and ``metrics``.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from corpusmill.core.runtime import run_concurrently
from corpusmill.core.scratch import write_and_reload
from corpusmill.functions.numbers import TRAIN
from corpusmill.operators.models.features import with_dense_features
from corpusmill.operators.models.linear_models import with_decision
from corpusmill.operators.models.metrics import classification_metrics
from corpusmill.operators.models.sentiment import (
    LABEL,
    ReviewModel,
    label_counts,
    prepare_reviews,
)
from corpusmill.operators.text.lexicon import Lexicon
from corpusmill.operators.text.profiling import profile_columns
from corpusmill.sources.tables import read_delimited
from corpusmill.sources.versions import publish


def run(spark: SparkSession, reviews: str, lexicon: str, output: str) -> str:
    """Fit and save a model on the labelled training reviews, then reload it and score all reviews."""
    raw_df = read_delimited(spark, reviews, "reviews")
    with publish(spark, output) as version_dir:
        prepared_df, *_ = run_concurrently(
            spark,
            lambda: prepare_reviews(raw_df, Lexicon.read(spark, lexicon)),
            lambda: profile_columns(raw_df).write.json(f"{version_dir}/profile"),
            lambda: label_counts(raw_df).write.json(f"{version_dir}/label_counts"),
        )
        ReviewModel.fit_sentiment(prepared_df).save(spark, f"{version_dir}/model.json")
        model = ReviewModel.load(spark, f"{version_dir}/model.json")
        run_concurrently(
            spark,
            lambda: _write_features(prepared_df, model, version_dir),
            lambda: _write_scores(prepared_df, model, version_dir),
        )
    return version_dir


def _write_features(
    prepared_df: DataFrame, model: ReviewModel, version_dir: str
) -> None:
    labelled_df = with_dense_features(
        model.features.transform(prepared_df.filter(col(LABEL).isNotNull()))
    )
    examples_df = labelled_df.select(
        "review_id", "features", col(LABEL).cast("float").alias("label"), "split"
    )
    examples_df.write.partitionBy("split").parquet(f"{version_dir}/features")


def _write_scores(prepared_df: DataFrame, model: ReviewModel, version_dir: str) -> None:
    predictions_df = with_decision(model.with_margin(prepared_df))
    scores_df = write_and_reload(
        predictions_df.select(
            "review_id", "split", LABEL, "margin", "score", "predicted"
        ),
        f"{version_dir}/scores",
    )
    classification_metrics(
        scores_df.filter(col("split") != TRAIN), ["split"], LABEL
    ).write.json(f"{version_dir}/metrics")
