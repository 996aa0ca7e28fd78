"""Multiclass bag-of-words document classification.

The classifier is multinomial naive Bayes, a linear model whose weights are computed directly from counts. Training is
therefore non-iterative, and the weights stay in a DataFrame with one row per word in the training vocabulary.
"""

import math
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_distinct,
    array_max,
    coalesce,
    col,
    collect_list,
    exp,
    explode_outer,
    lit,
    log,
    map_from_entries,
    struct,
    transform,
    try_element_at,
    zip_with,
)

from corpusmill.core.joins import LookupTable
from corpusmill.core.rows import explode_array
from corpusmill.core.scratch import materialize
from corpusmill.core.storage import Location
from corpusmill.functions.arrays import bind, constant_array
from corpusmill.functions.vectors import argmax, sum_vectors, total

MAX_CATEGORIES = 10_000


@dataclass(frozen=True)
class TextClassifier:
    """A naive Bayes model: ``categories``, their ``intercepts``, and a ``(word, weights)`` table of per-category weights."""

    categories: list[str]
    intercepts: list[float]
    vocabulary: DataFrame

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "TextClassifier":
        """Load a model written by :meth:`save`."""
        intercepts = Location(spark, f"{path}/categories.json").read_json()
        return cls(
            list(intercepts),
            list(intercepts.values()),
            spark.read.parquet(f"{path}/vocabulary"),
        )

    def save(self, path: str) -> None:
        """Write the vocabulary weights, category names and intercepts to a new directory."""
        self.vocabulary.write.parquet(f"{path}/vocabulary")
        intercepts = dict(zip(self.categories, self.intercepts))
        Location(self.vocabulary.sparkSession, f"{path}/categories.json").write_json(
            intercepts
        )


def fit_text_classifier(
    train: DataFrame, words_col: str, category_col: str, smoothing: float = 0.3
) -> TextClassifier:
    """Fit on the full vocabulary of ``train``, counting each word once per document so long documents do not dominate."""
    doc_counts = dict(
        sorted(train.groupBy(category_col).count().take(MAX_CATEGORIES + 1))
    )
    if len(doc_counts) > MAX_CATEGORIES:
        raise ValueError(f"{category_col} has more than {MAX_CATEGORIES} values")
    doc_words = explode_array(
        train, [col(category_col).alias("category")], array_distinct(words_col), "word"
    )
    word_counts = materialize(
        doc_words.groupBy("word", "category").count(), "word-counts"
    )
    category_totals = dict(word_counts.groupBy("category").sum("count").collect())
    vocab_size = word_counts.select("word").distinct().count()

    counts_by_category = map_from_entries(collect_list(struct("category", "count")))
    counts_by_word = word_counts.groupBy("word").agg(counts_by_category.alias("counts"))
    weights = zip_with(
        constant_array(list(doc_counts), "string"),
        constant_array(
            [
                category_totals.get(category, 0) + smoothing * vocab_size
                for category in doc_counts
            ],
            "double",
        ),
        lambda category, denominator: log(
            (coalesce(try_element_at("counts", category), lit(0)) + smoothing)
            / denominator
        ),
    )
    vocabulary = materialize(
        counts_by_word.select("word", weights.alias("weights")), "word-weights"
    )
    return TextClassifier(
        list(doc_counts), [math.log(count) for count in doc_counts.values()], vocabulary
    )


def classify_text(
    documents: DataFrame, key: str, words_col: str, model: TextClassifier
) -> DataFrame:
    """Return each document's most probable category as ``(key, predicted, probability)``, ignoring out-of-vocabulary words."""
    doc_words = documents.select(
        key, explode_outer(array_distinct(words_col)).alias("word")
    )
    weighted_words = LookupTable(model.vocabulary, "word").join(doc_words, "left")
    weight_sums = weighted_words.groupBy(key).agg(
        sum_vectors("weights", len(model.categories)).alias("sums")
    )
    margins = zip_with(
        "sums",
        constant_array(model.intercepts, "double"),
        lambda left, right: left + right,
    )
    scored = weight_sums.select(key, margins.alias("margins"))
    softmax_denominator = bind(
        array_max("margins"),
        lambda max_margin: total(
            transform("margins", lambda margin: exp(margin - max_margin))
        ),
    )
    predicted = constant_array(model.categories, "string")[argmax("margins")]
    return scored.select(
        key,
        predicted.alias("predicted"),
        (1 / softmax_denominator).alias("probability"),
    )
