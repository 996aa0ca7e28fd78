"""An end-to-end MLlib sentiment pipeline that predicts the probability that a raw review is negative."""

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame

from corpusmill.core.joins import collect_if_small
from corpusmill.operators.models.cross_validation import Stages
from corpusmill.operators.models.linear_models import with_mllib_decision
from corpusmill.operators.models.sentiment import (
    LABEL,
    NUMERIC_FEATURES,
    TEXT_COLUMNS,
    TEXT_FEATURE_WIDTHS,
)
from corpusmill.operators.models.stages import NumberScaler, TermFlags, TextCleaner
from corpusmill.operators.text.lexicon import Lexicon


def build_sentiment_stages(lexicon: Lexicon) -> Stages:
    """Build the named pipeline stages. Stop words are stored in the stages, so scoring does not need the lexicon."""
    stop_words = collect_if_small(lexicon.neutral_stop_words())
    if stop_words is None:
        raise ValueError("the lexicon has too many stop words to store them in a model")
    scaled_cols = [f"{column}_scaled" for column in NUMERIC_FEATURES]
    return {
        "cleaner": TextCleaner(
            inputCols=list(TEXT_COLUMNS),
            outputCols=list(TEXT_COLUMNS.values()),
            stopWords=sorted(row.entry for row in stop_words),
        ),
        "scaler": NumberScaler(inputCols=NUMERIC_FEATURES, outputCols=scaled_cols),
        "summary": _build_term_flags("summary"),
        "text": _build_term_flags("text"),
        "assembler": VectorAssembler(
            inputCols=[*scaled_cols, "summary_flags", "text_flags"],
            outputCol="features",
        ),
        "classifier": LogisticRegression(
            labelCol=LABEL, regParam=0.001, standardization=False, tol=1e-4
        ),
    }


def review_scores(predictions: DataFrame) -> DataFrame:
    """Return ``(review_id, score, predicted)`` from the output of a fitted pipeline."""
    return with_mllib_decision(predictions).select("review_id", "score", "predicted")


def _build_term_flags(field: str) -> TermFlags:
    return TermFlags(
        inputCol=f"{field}_clean",
        outputCol=f"{field}_flags",
        size=TEXT_FEATURE_WIDTHS[f"{field}_clean"],
    )
