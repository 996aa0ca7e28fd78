"""Product review queries: profiling, cleaning, feature engineering, and sentiment and helpfulness models."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat

from corpusmill.core.scratch import scratch_path
from corpusmill.functions.numbers import TRAIN
from corpusmill.jobs import (
    review_cross_validation,
    review_helpfulness,
    review_sentiment,
    review_tuning,
)
from corpusmill.operators.models import sentiment
from corpusmill.operators.models.features import (
    FeatureModel,
    fit_numeric_features,
    with_dense_features,
)
from corpusmill.operators.models.metrics import classification_metrics
from corpusmill.operators.models.sentiment import LABEL, NUMERIC_FEATURES, TEXT_COLUMNS
from corpusmill.operators.text import cleaning
from corpusmill.operators.text.profiling import profile_columns
from corpusmill.plans.inputs import load_lexicon, load_reviews
from corpusmill.sources.csv_ranges import read_csv_in_ranges, write_csv_file
from corpusmill.sources.delimited import read_csv, write_csv
from corpusmill.sources.tables import SCHEMAS, read_table, table_path


def review_sentiment_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Export the reviews as CSV, run the sentiment job on the files and return every review's score."""
    run_dir = review_sentiment.run(
        spark,
        _export_csv(spark, sf_dir),
        table_path(sf_dir, "lexicon"),
        scratch_path(spark, "sentiment"),
    )
    return spark.read.parquet(f"{run_dir}/scores").drop("margin")


def review_csv_roundtrip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Round-trip the reviews through CSV with a header; only empty strings and NaN become null."""
    return read_csv(spark, _export_csv(spark, sf_dir), SCHEMAS["reviews"])


def review_csv_file_scan(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Export the reviews as a single CSV file with quoted newlines and read it back in parallel."""
    return read_csv_in_ranges(
        spark, _export_csv_file(spark, sf_dir), SCHEMAS["reviews"]
    )


def review_profile(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Profile the reviews: row count, plus each column's type and missing values."""
    return profile_columns(read_table(spark, sf_dir, "reviews"))


def review_label_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the class distribution, with negative reviews as the target class."""
    return sentiment.label_counts(read_table(spark, sf_dir, "reviews"))


def split_dataset(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Assign a dataset split and label to each review."""
    return sentiment.label_reviews(read_table(spark, sf_dir, "reviews")).select(
        "review_id", "split", LABEL
    )


def filter_tokens(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Tokenize the summary and review text, keeping the tokens that may carry sentiment."""
    columns = {"summary": "summary_tokens", "review_text": "text_tokens"}
    tokenized = cleaning.sentiment_tokens(
        load_reviews(spark, sf_dir), "review_id", columns, load_lexicon(spark, sf_dir)
    )
    return tokenized.select("review_id", *columns.values())


def stem_table(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Map each review token to its stem, showing which word forms the model treats as the same term."""
    return cleaning.stem_table(
        filter_tokens(spark, sf_dir), concat("summary_tokens", "text_tokens")
    )


def clean_reviews(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Filter and stem the tokens of the summary and review text."""
    cleaned = sentiment.clean_reviews(
        load_reviews(spark, sf_dir), load_lexicon(spark, sf_dir)
    )
    return cleaned.select("review_id", *TEXT_COLUMNS.values())


def impute_and_scale(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Impute and scale review times and votes using statistics from the training split."""
    reviews = sentiment.label_reviews(read_table(spark, sf_dir, "reviews"))
    time_feature, votes_feature = fit_numeric_features(
        reviews.filter(col("split") == TRAIN), NUMERIC_FEATURES
    )
    return reviews.select(
        "review_id",
        "split",
        time_feature.filled().alias("time_filled"),
        votes_feature.filled().alias("votes_filled"),
        time_feature.scaled().alias("time_scaled"),
        votes_feature.scaled().alias("votes_scaled"),
    )


def review_features(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Encode each review as 202 features, saving the fitted statistics and vocabularies for use on new data."""
    prepared = sentiment.prepare_reviews(
        load_reviews(spark, sf_dir), load_lexicon(spark, sf_dir)
    )
    model_path = scratch_path(spark, "features")
    sentiment.fit_review_features(prepared).save(spark, model_path)
    encoded = FeatureModel.load(spark, model_path).transform(prepared)
    return with_dense_features(encoded).select("review_id", "split", "features")


def score_reviews(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict the probability that each review is negative, using the lexicon's fixed-weight polarity model."""
    model = sentiment.polarity_model(load_lexicon(spark, sf_dir))
    return model.score(load_reviews(spark, sf_dir), ["review_id"], TEXT_COLUMNS)


def classifier_metrics(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the polarity model's classification metrics per split, with negative reviews as the target class."""
    model = sentiment.polarity_model(load_lexicon(spark, sf_dir))
    scored = model.score(
        load_reviews(spark, sf_dir), ["review_id", "is_positive"], TEXT_COLUMNS
    )
    return classification_metrics(sentiment.label_reviews(scored), ["split"], LABEL)


def tune_classifier(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the tuning job and return the metrics for each of its five regularization strengths."""
    run_dir = review_tuning.run(
        spark,
        table_path(sf_dir, "reviews"),
        table_path(sf_dir, "lexicon"),
        scratch_path(spark, "tuning"),
    )
    return spark.read.parquet(f"{run_dir}/candidates")


def review_tuning_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Export the reviews as a single CSV file, cross-validate on it and return the metrics per candidate and fold."""
    csv_path = _export_csv_file(spark, sf_dir)
    run_dir = review_cross_validation.run(
        spark, csv_path, table_path(sf_dir, "lexicon"), scratch_path(spark, "tuning")
    )
    return review_cross_validation.report(spark, run_dir).select(
        "candidate",
        "fold",
        col("classifier_regParam").alias("penalty"),
        col("text_size").cast("int"),
        "n_fit",
        "n_held",
        "votes_mean",
        "text_terms",
        "accuracy",
        "log_loss",
        "mean_accuracy",
        "sd_accuracy",
        "chosen",
        "test_accuracy",
    )


def train_regressor(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the helpfulness job and return every review's predicted log votes."""
    run_dir = review_helpfulness.run(
        spark,
        table_path(sf_dir, "reviews"),
        table_path(sf_dir, "lexicon"),
        scratch_path(spark, "helpfulness"),
    )
    return spark.read.parquet(f"{run_dir}/predictions")


def _export_csv_file(spark: SparkSession, sf_dir: str) -> str:
    path = scratch_path(spark, "reviews") + ".csv"
    write_csv_file(load_reviews(spark, sf_dir), path)
    return path


def _export_csv(spark: SparkSession, sf_dir: str) -> str:
    path = scratch_path(spark, "reviews")
    write_csv(load_reviews(spark, sf_dir), path)
    return path
