"""Operations on a ``(word, vector)`` table: lookups, document mean pooling, similarity and 2-D projection."""

from functools import cached_property

import numpy as np
from pyspark.ml.feature import PCA
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode_outer,
    lower,
    monotonically_increasing_id,
    zip_with,
)

from corpusmill.core.joins import LookupTable
from corpusmill.core.rows import explode_array
from corpusmill.core.runtime import cached
from corpusmill.core.scratch import materialize
from corpusmill.functions.arrays import constant_array
from corpusmill.functions.tokens import character_ngrams
from corpusmill.functions.vectors import (
    cosine,
    divide,
    dot,
    is_valid_vector,
    norm,
    sum_vectors,
    unit,
    zeros,
)
from corpusmill.operators.models.metrics import rank_correlation

SUBWORD_SIZES = range(3, 7)
# Cosines are rounded before ranking so that floating-point error does not break ties.
COSINE_DECIMALS = 9


class WordVectors:
    """An embedding table filtered to vectors with exactly ``dimension`` finite components. Words must be unique."""

    def __init__(self, table: DataFrame, dimension: int):
        self.table = table.filter(is_valid_vector(col("vector"), dimension))
        self.dimension = dimension

    @cached_property
    def _by_word(self) -> LookupTable:
        return LookupTable(self.table.select("word", "vector"), "word")

    def directions(self) -> DataFrame:
        """Return ``(word, vector)`` normalized to unit length, dropping zero vectors, which cannot be normalized."""
        return self.table.filter(norm("vector") > 0).select(
            "word", unit("vector").alias("vector")
        )

    def centred(self) -> "WordVectors":
        """Subtract the mean vector. Newly trained vectors share a common direction that inflates cosine similarities."""
        mean_vector = constant_array(self.table.agg(self._mean()).first()[0], "double")
        centred_df = self.table.withColumn(
            "vector", zip_with("vector", mean_vector, lambda x, mean: x - mean)
        )
        return WordVectors(centred_df, self.dimension)

    def look_up(self, words: DataFrame) -> DataFrame:
        """Add ``known`` and ``vector`` columns by joining on ``word``; out-of-vocabulary words get a zero vector."""
        joined = self._by_word.join(words, "left")
        vector = coalesce("vector", zeros(self.dimension, "float"))
        return joined.select(
            *words.columns,
            col("vector").isNotNull().alias("known"),
            vector.alias("vector"),
        )

    def document_means(
        self, documents: DataFrame, key: str, tokens: Column
    ) -> DataFrame:
        """Return ``(key, n_words, n_known, vector)`` with the mean token vector, counting unknown tokens as zeros."""
        occurrences = self._by_word.join(
            documents.select(key, explode_outer(tokens).alias("word")), "left"
        )
        sums = occurrences.groupBy(key).agg(
            F.count("word").alias("n_words"),
            F.count("vector").alias("n_known"),
            sum_vectors("vector", self.dimension).alias("vector"),
        )
        return sums.withColumn("vector", divide("vector", col("n_words")))

    def estimate_unknown(self, words: DataFrame) -> DataFrame:
        """Return ``(word, n_grams, n_known_grams, vector)`` with an estimated vector for each out-of-vocabulary word.

        ``words`` must be distinct. Each character n-gram is embedded as the mean of the known words that contain it,
        and each out-of-vocabulary word as the mean of its known n-grams.
        """
        ngrams = character_ngrams(col("word"), SUBWORD_SIZES)
        oov_words = words.join(self.table, "word", "left_anti")
        # Key n-grams by a materialized id to avoid repeating a very long word for each of its many n-grams.
        oov_with_ids = materialize(
            oov_words.select("word", monotonically_increasing_id().alias("id")),
            "unknown-words",
        )
        oov_ngrams = explode_array(oov_with_ids, ["id"], ngrams, "gram")
        matched_ngrams = LookupTable(oov_ngrams.select("gram").distinct(), "gram").join(
            explode_array(self.table, ["vector"], ngrams, "gram"), "left_semi"
        )
        ngram_means = materialize(
            matched_ngrams.groupBy("gram").agg(self._mean().alias("vector")),
            "gram-vectors",
        )
        estimates = (
            LookupTable(ngram_means, "gram")
            .join(oov_ngrams, "left")
            .groupBy("id")
            .agg(
                F.count("*").cast("int").alias("n_grams"),
                F.count("vector").cast("int").alias("n_known_grams"),
                self._mean().alias("vector"),
            )
        )
        return oov_with_ids.join(estimates, "id").drop("id")

    def pair_cosines(self, pairs: DataFrame) -> DataFrame:
        """Add the ``cosine`` of the lowercased ``word1`` and ``word2``; null if either vector is missing or zero."""
        joined = pairs
        for side in ("1", "2"):
            keyed = joined.withColumn("word", lower(f"word{side}"))
            joined = self._by_word.join(keyed, "left").withColumnRenamed(
                "vector", f"vector{side}"
            )
        return joined.select(
            *pairs.columns, cosine("vector1", "vector2").alias("cosine")
        )

    def evaluate(self, pairs: DataFrame) -> DataFrame:
        """Return ``(n_pairs, n_used, spearman)``: the rank correlation of cosine similarity with ``human_score``."""
        scored = self.pair_cosines(pairs).withColumn(
            "cosine", F.round("cosine", COSINE_DECIMALS)
        )
        correlation = rank_correlation(
            materialize(scored, "cosines"), "pair_id", "cosine", "human_score"
        )
        return correlation.select(
            pairs.agg(F.count("*")).scalar().alias("n_pairs"), "n_used", "spearman"
        )

    def project(self) -> DataFrame:
        """Add ``x`` and ``y`` by projecting the unit-normalized vectors onto their first two principal components.

        Each axis is oriented so that its largest-magnitude loading is positive, making the projection deterministic.
        """
        normalized = self.table.withColumn("vector", unit("vector"))
        with cached(normalized.select("vector")) as vectors:
            count, mean_vector = vectors.agg(F.count("*"), self._mean()).first()
            if count < 2:
                axes = np.zeros((2, self.dimension))
            else:
                features = vectors.select(
                    array_to_vector(col("vector")).alias("features")
                )
                axes = PCA(k=2, inputCol="features").fit(features).pc.toArray().T

        def project_onto_axis(axis: np.ndarray) -> Column:
            oriented_axis = axis * np.sign(axis[np.abs(axis).argmax()])
            return dot(
                "vector", constant_array(oriented_axis.tolist(), "double")
            ) - float(oriented_axis @ mean_vector)

        return normalized.withColumns(dict(zip("xy", map(project_onto_axis, axes))))

    def _mean(self) -> Column:
        return divide(sum_vectors("vector", self.dimension), F.count("vector"))
