"""Numeric and text feature encoders, fitted on training data and applied unchanged to all other data."""

from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass
from functools import partial

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_distinct, avg, coalesce, col, lit

from corpusmill.core.runtime import run_concurrently
from corpusmill.core.storage import Location
from corpusmill.functions.numbers import finite_or_null
from corpusmill.functions.tokens import terms
from corpusmill.operators.text.vocabulary import most_frequent_terms, with_term_vector


@dataclass(frozen=True)
class NumericFeature:
    """A numeric feature with mean imputation and min-max scaling based on training statistics."""

    column: str
    mean: float
    minimum: float
    maximum: float

    def filled(self) -> Column:
        """Impute null, NaN and infinite values with the training mean."""
        return coalesce(finite_or_null(col(self.column)), lit(self.mean))

    def scaled(self) -> Column:
        """Scale the training range to [0, 1]; out-of-range values are not clipped."""
        return (self.filled() - self.minimum) / (self.maximum - self.minimum or 1.0)


@dataclass(frozen=True)
class TextFeature:
    """A binary bag-of-words feature over ``terms``, zero-padded to ``width`` dimensions."""

    column: str
    terms: list[str]
    width: int

    def padded_terms(self) -> list[str]:
        """Pad the vocabulary to ``width`` with placeholders, which never match because terms contain no spaces."""
        return [
            *self.terms,
            *[f"spare {i}" for i in range(len(self.terms), self.width)],
        ]


def fit_numeric_features(
    train: DataFrame, columns: Sequence[str]
) -> list[NumericFeature]:
    """Fit all columns in one pass; a column with no finite values gets 0 for each statistic."""

    def build_stats_expr(column: str) -> Column:
        value = finite_or_null(col(column))
        return array(
            *[coalesce(agg_func(value), lit(0.0)) for agg_func in (avg, F.min, F.max)]
        )

    stats = train.agg(*map(build_stats_expr, columns)).first() if columns else []
    return [NumericFeature(column, *values) for column, values in zip(columns, stats)]


def fit_text_feature(train: DataFrame, column: str, width: int) -> TextFeature:
    """Select the ``width`` terms with the highest document frequency in the training data."""
    return TextFeature(
        column, most_frequent_terms(train, array_distinct(terms(column)), width), width
    )


@dataclass(frozen=True)
class FeatureModel:
    """A fitted encoder that outputs the numeric features followed by each text feature's binary term vector."""

    numeric: list[NumericFeature]
    text: list[TextFeature]

    @classmethod
    def fit(
        cls,
        train: DataFrame,
        numeric_cols: Sequence[str],
        text_widths: Mapping[str, int],
    ) -> "FeatureModel":
        """Fit statistics for ``numeric_cols`` and a vocabulary of the given size for each text column."""
        numeric_features, *text_features = run_concurrently(
            train.sparkSession,
            partial(fit_numeric_features, train, numeric_cols),
            *[
                partial(fit_text_feature, train, column, width)
                for column, width in text_widths.items()
            ],
        )
        return cls(numeric_features, text_features)

    @classmethod
    def from_dict(cls, data: dict) -> "FeatureModel":
        """Deserialize a model from the output of ``dataclasses.asdict``."""
        return cls(
            [NumericFeature(**feature) for feature in data["numeric"]],
            [TextFeature(**feature) for feature in data["text"]],
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "FeatureModel":
        """Load a model written by :meth:`save`."""
        return cls.from_dict(Location(spark, path).read_json())

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the statistics and vocabularies to a new JSON file."""
        Location(spark, path).write_json(asdict(self))

    def transform(self, df: DataFrame) -> DataFrame:
        """Add ``features``, an MLlib vector of float32-precision values that is sparse when that is more compact."""
        numeric_exprs = {
            f"_{feature.column}_scaled": feature.scaled().cast("float")
            for feature in self.numeric
        }
        text_features = {f"_{feature.column}_flags": feature for feature in self.text}
        encoded = df.withColumns(numeric_exprs)
        for name, feature in text_features.items():
            encoded = with_term_vector(
                encoded,
                name,
                terms(feature.column),
                feature.padded_terms(),
                binary=True,
            )
        assembler = VectorAssembler(
            inputCols=[*numeric_exprs, *text_features], outputCol="features"
        )
        return assembler.transform(encoded).select(*df.columns, "features")


def with_dense_features(df: DataFrame) -> DataFrame:
    """Convert ``features`` to a dense float32 array so that tools other than MLlib can read it."""
    return df.withColumn("features", vector_to_array(col("features"), "float32"))
