"""Reports for topic models represented as ``(term, weights)``, where ``weights[t]`` is the weight in topic ``t``."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    coalesce,
    col,
    concat,
    count,
    desc,
    exp,
    get,
    lit,
    struct,
    transform,
    try_divide,
    when,
)

from corpusmill.core.ranking import top_k_per_group
from corpusmill.core.rows import explode_array
from corpusmill.functions.arrays import collect_in_order, constant_array
from corpusmill.functions.numbers import finite_or_null, is_finite
from corpusmill.functions.vectors import argmax, dot, sum_vectors
from corpusmill.operators.embeddings.word_vectors import WordVectors
from corpusmill.operators.text.lexicon import Lexicon

QUALITY_TERMS = 20


def explode_weights(model: DataFrame) -> DataFrame:
    """Explode the model to ``(topic, term, weight)`` rows, keeping other columns and dropping non-finite weights."""
    other_cols = [name for name in model.columns if name != "weights"]
    return explode_array(model, other_cols, "weights", "weight", "topic").filter(
        is_finite(col("weight"))
    )


def softmax(model: DataFrame) -> DataFrame:
    """Convert each topic's log weights to probabilities; non-finite weights become null.

    Only two values per topic are collected to the driver: the maximum weight and the sum of ``exp(weight - max)``.
    """
    exploded = explode_weights(model)

    def aggregate_by_topic(agg_expr: Column) -> Column:
        values = dict(exploded.groupBy("topic").agg(agg_expr).collect())
        return constant_array(
            [values.get(topic) for topic in range(max(values, default=-1) + 1)],
            "double",
        )

    max_weights = aggregate_by_topic(F.max("weight"))
    exp_sums = aggregate_by_topic(F.sum(exp(col("weight") - max_weights[col("topic")])))
    return model.withColumn(
        "weights",
        transform(
            "weights",
            lambda w, t: exp(finite_or_null(w) - get(max_weights, t))
            / get(exp_sums, t),
        ),
    )


def top_terms(model: DataFrame, k: int) -> DataFrame:
    """Return ``(topic, rank, term, weight)`` for each topic's top ``k`` terms, with ties in code point order."""
    ranked = top_k_per_group(
        explode_weights(model), ["topic"], [desc("weight"), "term"], k
    )
    return ranked.select("topic", "rank", "term", "weight")


def term_lists(topic_terms: DataFrame) -> DataFrame:
    """Aggregate ``(topic, term, weight)`` rows into ``(topic, terms, weights)``, in descending weight order."""
    ordered = collect_in_order(-col("weight"), struct("term", "weight"))
    return topic_terms.groupBy("topic").agg(
        ordered["term"].alias("terms"), ordered["weight"].alias("weights")
    )


def with_main_topic(mixtures: DataFrame, topic_terms: DataFrame) -> DataFrame:
    """Add ``main_topic``, the argmax of ``proportions``, and ``main_terms``, that topic's top terms."""
    # Small enough to broadcast: one short list per topic.
    lookup = broadcast(
        term_lists(topic_terms).select(
            col("topic").alias("main_topic"), col("terms").alias("main_terms")
        )
    )
    labelled = mixtures.withColumn("main_topic", argmax("proportions")).join(
        lookup, "main_topic", "left"
    )
    return labelled.select(*mixtures.columns, "main_topic", "main_terms")


def with_topic_names(
    df: DataFrame, topic_col: str, lexicon: Lexicon, output_col: str = "name"
) -> DataFrame:
    """Add each topic's name from the lexicon, defaulting to ``topic <number>``; a null topic gets a null name."""
    names = lexicon.entries("topic").select(
        col("entry").alias("_number"), col("base").alias(output_col)
    )
    topic_id = col(topic_col).cast("string")
    joined = df.join(names, topic_id == col("_number"), "left").drop("_number")
    return joined.withColumn(
        output_col, coalesce(output_col, concat(lit("topic "), topic_id))
    )


def topic_uniqueness(topic_terms: DataFrame) -> DataFrame:
    """Return ``(topic, top_terms, uniqueness)``, averaging 1 / topic count over the top terms (Nan et al. 2019)."""
    return (
        _with_exclusivity(topic_terms)
        .groupBy("topic")
        .agg(
            collect_in_order(col("rank"), col("term")).alias("top_terms"),
            avg("exclusivity").alias("uniqueness"),
        )
    )


def topic_quality(topic_terms: DataFrame, vectors: WordVectors) -> DataFrame:
    """Compute uniqueness and embedding coherence (Ding et al. 2018) per topic, and their model-wide means.

    Coherence is the mean pairwise cosine similarity of the top terms. For ``n`` unit vectors with sum ``s``, this is
    ``(s.s - n) / (n (n - 1))``, which avoids a self-join.
    """
    n = col("n_known")
    terms = _with_exclusivity(topic_terms).join(
        vectors.directions(), col("term") == col("word"), "left"
    )
    topics = terms.groupBy("topic").agg(
        avg("exclusivity").alias("uniqueness"),
        count("vector").cast("int").alias("n_known"),
        sum_vectors("vector", vectors.dimension).alias("sum"),
    )
    scored = topics.withColumn(
        "coherence", try_divide(dot("sum", "sum") - n, n * (n - 1))
    ).drop("sum")
    # An unpartitioned window is safe here because there is only one row per topic.
    global_window = Window.partitionBy()
    return scored.withColumns(
        {
            f"model_{name}": avg(name).over(global_window)
            for name in ("uniqueness", "coherence")
        }
    )


def topic_matrix(
    proportions: DataFrame,
    index_col: str,
    topics: Sequence[int],
    threshold: float = 0.0,
) -> DataFrame:
    """Pivot ``(index_col, topic, proportion)`` to one ``topic_<n>`` column per topic.

    Each cell is the mean of its proportions above ``threshold``, or null if there are none.
    """
    thresholded = when(col("proportion") > threshold, col("proportion"))
    matrix = (
        proportions.groupBy(index_col)
        .pivot("topic", list(topics))
        .agg(avg(thresholded))
    )
    return matrix.toDF(index_col, *[f"topic_{topic}" for topic in topics])


def _with_exclusivity(topic_terms: DataFrame) -> DataFrame:
    return topic_terms.withColumn(
        "exclusivity", 1 / count("*").over(Window.partitionBy("term"))
    )
