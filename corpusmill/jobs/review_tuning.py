"""Tune the sentiment classifier's regularization strength by validation accuracy.

Outputs: ``model.json``, the best model in the sentiment job's format, and ``candidates``, a report of all candidates.
"""

from collections.abc import Sequence

from pyspark.sql import SparkSession

from corpusmill.core.runtime import cached
from corpusmill.operators.models.linear_models import tune_logistic
from corpusmill.operators.models.sentiment import (
    LABEL,
    ReviewModel,
    fit_review_features,
    prepare_reviews,
)
from corpusmill.operators.text.lexicon import Lexicon
from corpusmill.sources.tables import read_parquet
from corpusmill.sources.versions import publish

REG_PARAMS = (0.0001, 0.001, 0.01, 0.1, 1.0)


def run(
    spark: SparkSession,
    reviews: str,
    lexicon: str,
    output: str,
    penalties: Sequence[float] = REG_PARAMS,
) -> str:
    """Fit one sentiment classifier per penalty on a Parquet table of reviews and publish the best model."""
    reviews_df = prepare_reviews(
        read_parquet(spark, reviews, "reviews", spread=True),
        Lexicon.read(spark, lexicon),
    )
    featurizer = fit_review_features(reviews_df)
    with cached(
        featurizer.transform(reviews_df).select("split", LABEL, "features")
    ) as examples_df:
        best_model, report_df = tune_logistic(examples_df, LABEL, penalties)
    with publish(spark, output) as version_dir:
        ReviewModel(featurizer, best_model).save(spark, f"{version_dir}/model.json")
        report_df.write.parquet(f"{version_dir}/candidates")
    return version_dir
