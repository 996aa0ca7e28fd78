"""Metrics for evaluating predictions against ground truth."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    covar_pop,
    signum,
    sqrt,
    struct,
    try_divide,
    var_pop,
    when,
    zeroifnull,
)

from corpusmill.core.joins import LookupTable
from corpusmill.core.ranking import add_row_numbers
from corpusmill.core.rows import explode_array
from corpusmill.core.scratch import materialize
from corpusmill.functions.numbers import softplus


def classification_metrics(
    predictions: DataFrame, group_cols: Sequence[str], label_col: str, beta: float = 1
) -> DataFrame:
    """Compute confusion matrix counts, accuracy, precision, recall, F-beta and log loss per group.

    ``predictions`` must have a log-odds ``margin`` column and a 0/1 ``predicted`` column. Unlabelled rows are excluded,
    and ratios with a zero denominator are null. The F-score column is named after its beta, e.g. ``f1``.
    """
    actual_positive = col(label_col) == 1
    predicted_positive = col("predicted") == 1
    counts = (
        predictions.filter(col(label_col).isNotNull())
        .groupBy(*group_cols)
        .agg(
            count("*").alias("n"),
            count_if(actual_positive & predicted_positive).alias("tp"),
            count_if(~actual_positive & predicted_positive).alias("fp"),
            count_if(actual_positive & ~predicted_positive).alias("fn"),
            count_if(~actual_positive & ~predicted_positive).alias("tn"),
            avg(
                softplus(when(actual_positive, -col("margin")).otherwise(col("margin")))
            ).alias("log_loss"),
        )
    )
    n, tp, fp, fn, tn = map(col, ("n", "tp", "fp", "fn", "tn"))
    weighted_tp = (1 + beta**2) * tp
    return counts.select(
        *group_cols,
        n,
        tp,
        fp,
        fn,
        tn,
        try_divide(tp + tn, n).alias("accuracy"),
        try_divide(tp, tp + fp).alias("precision_score"),
        try_divide(tp, tp + fn).alias("recall_score"),
        try_divide(weighted_tp, weighted_tp + beta**2 * fn + fp).alias(
            f"f{beta:g}".replace(".", "_")
        ),
        "log_loss",
    )


def regression_metrics(
    predictions: DataFrame, group_cols: Sequence[str], target_col: str
) -> DataFrame:
    """Compute the root mean squared error and mean absolute error of ``predicted`` per group."""
    error = col("predicted") - col(target_col)
    return (
        predictions.filter(col(target_col).isNotNull())
        .groupBy(*group_cols)
        .agg(
            count("*").alias("n"),
            sqrt(avg(error * error)).alias("rmse"),
            avg(F.abs(error)).alias("mae"),
        )
    )


def grouping_metrics(
    predictions: DataFrame,
    ground_truth: DataFrame,
    item_cols: Sequence[str],
    group_cols: Sequence[str],
) -> DataFrame:
    """Return one row with item-level precision and recall, plus pairwise clustering metrics for items in both inputs.

    Both DataFrames must be unique on ``item_cols`` and contain ``group_cols``. Pair counts are derived from group sizes
    without generating the pairs.
    """
    left, right = (
        df.select(*item_cols, struct(*group_cols).alias(name))
        for df, name in ((predictions, "a"), (ground_truth, "b"))
    )
    contingency_table = materialize(
        left.join(right, list(item_cols), "full").groupBy("a", "b").count(), "cells"
    )

    def count_items(*columns: str) -> Column:
        return (
            contingency_table.dropna(subset=list(columns))
            .agg(zeroifnull(F.sum("count")))
            .scalar()
        )

    def count_pairs(*columns: str) -> Column:
        group_sizes = (
            contingency_table.dropna()
            .groupBy(*columns)
            .agg(F.sum("count").cast("double").alias("n"))
        )
        return group_sizes.agg(F.sum(col("n") * (col("n") - 1) / 2)).scalar()

    return predictions.sparkSession.range(1).select(
        count_items("a").alias("n_found"),
        count_items("b").alias("n_true"),
        try_divide(count_items("a", "b"), count_items("a")).alias("precision_score"),
        try_divide(count_items("a", "b"), count_items("b")).alias("recall_score"),
        try_divide(count_pairs("a", "b"), count_pairs("a")).alias("pair_precision"),
        try_divide(count_pairs("a", "b"), count_pairs("b")).alias("pair_recall"),
        try_divide(
            2 * count_pairs("a", "b"), count_pairs("a") + count_pairs("b")
        ).alias("pair_f1"),
    )


def rank_correlation(
    df: DataFrame, key: str, left_col: str, right_col: str
) -> DataFrame:
    """Compute Spearman's rank correlation over rows that have both values, returning one ``(n_used, spearman)`` row.

    Ties get their average rank. Both columns are ranked in a single distributed sort, which offsets
    the second column's ranks by a constant but does not affect the correlation.
    """
    unpivoted = explode_array(
        df.dropna(subset=[left_col, right_col]),
        [key],
        array(left_col, right_col),
        "value",
        "side",
    )
    numbered = add_row_numbers(
        unpivoted, ["side", "value", key], "position"
    ).withColumn("tie", struct("side", "value"))
    average_ranks = LookupTable(
        numbered.groupBy("tie").agg(avg("position").alias("rank")), "tie"
    )
    rank_pairs = (
        average_ranks.join(numbered)
        .groupBy(key)
        .agg(
            *[
                F.max(when(col("side") == side, col("rank"))).alias(name)
                for side, name in enumerate("xy")
            ]
        )
    )
    correlation = try_divide(covar_pop("x", "y"), sqrt(var_pop("x") * var_pop("y")))
    clamped = when(F.abs(correlation) > 1, signum(correlation)).otherwise(correlation)
    return rank_pairs.agg(count("*").alias("n_used"), clamped.alias("spearman"))
