"""Labelling, cleaning, feature encoding and scoring for the review model."""

from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from corpusmill.core.scratch import materialize
from corpusmill.core.storage import Location
from corpusmill.functions.numbers import TRAIN, assign_split
from corpusmill.operators.models.features import FeatureModel
from corpusmill.operators.models.linear_models import (
    LinearModel,
    TermWeights,
    fit_least_squares,
    fit_logistic,
)
from corpusmill.operators.text.cleaning import clean_for_sentiment
from corpusmill.operators.text.lexicon import Lexicon
from corpusmill.operators.text.profiling import swap_labels, value_counts

LABEL = "is_negative"
TEXT_COLUMNS = {"summary": "summary_clean", "review_text": "text_clean"}
NUMERIC_FEATURES = ("review_time", "log_votes")
TEXT_FEATURE_WIDTHS = {"summary_clean": 50, "text_clean": 150}


def label_reviews(reviews: DataFrame) -> DataFrame:
    """Add ``split`` and the target ``is_negative``, which is null unless ``is_positive`` is 0 or 1."""
    is_positive = col("is_positive")
    target = when(is_positive.isin(0, 1), 1 - is_positive)
    return reviews.withColumns({"split": assign_split(col("review_id")), LABEL: target})


def label_counts(reviews: DataFrame) -> DataFrame:
    """Count reviews per class, where label 1 means negative."""
    labels = swap_labels(reviews.select(col("is_positive").alias("label")), ["label"])
    return value_counts(labels, "label", "n_reviews")


def clean_reviews(reviews: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Add ``summary_clean`` and ``text_clean``."""
    return clean_for_sentiment(reviews, "review_id", TEXT_COLUMNS, lexicon)


def prepare_reviews(reviews: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Label and clean the reviews, materializing the result because model fitting takes several passes."""
    return materialize(
        clean_reviews(label_reviews(reviews), lexicon).drop(*TEXT_COLUMNS), "reviews"
    )


def fit_review_features(
    prepared_reviews: DataFrame, numeric: tuple[str, ...] = NUMERIC_FEATURES
) -> FeatureModel:
    """Fit statistics and vocabularies on the train split of prepared reviews."""
    return FeatureModel.fit(
        _train_split(prepared_reviews), numeric, TEXT_FEATURE_WIDTHS
    )


def polarity_model(lexicon: Lexicon) -> TermWeights:
    """Build a linear model from the lexicon's manually assigned polarity weights."""
    return TermWeights(lexicon.entries("polarity").select("entry", "weight"))


@dataclass(frozen=True)
class ReviewModel:
    """A fitted feature encoder and the linear model trained on its output."""

    features: FeatureModel
    linear: LinearModel

    @classmethod
    def fit_sentiment(cls, prepared_reviews: DataFrame) -> "ReviewModel":
        """Fit the features and a negative-review classifier on the train split."""
        features = fit_review_features(prepared_reviews)
        return cls(
            features,
            fit_logistic(features.transform(_train_split(prepared_reviews)), LABEL),
        )

    @classmethod
    def fit_helpfulness(
        cls, prepared_reviews: DataFrame, target_col: str
    ) -> "ReviewModel":
        """Fit a regressor on a vote-derived target, excluding votes from the features to avoid target leakage."""
        features = fit_review_features(prepared_reviews, numeric=("review_time",))
        return cls(
            features,
            fit_least_squares(
                features.transform(_train_split(prepared_reviews)), target_col
            ),
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "ReviewModel":
        """Load a model written by :meth:`save`."""
        data = Location(spark, path).read_json()
        return cls(
            FeatureModel.from_dict(data["features"]), LinearModel(**data["linear"])
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the statistics, vocabularies and weights to a new JSON file."""
        Location(spark, path).write_json(asdict(self))

    def with_margin(self, cleaned_reviews: DataFrame) -> DataFrame:
        """Add ``margin``, the linear model's raw prediction for each cleaned review."""
        return (
            self.features.transform(cleaned_reviews)
            .withColumn("margin", self.linear.margin())
            .drop("features")
        )


def _train_split(prepared_reviews: DataFrame) -> DataFrame:
    return prepared_reviews.filter(col("split") == TRAIN)
