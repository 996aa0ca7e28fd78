"""Data profiling for tables and corpora: shape, missing values, class balance and length distributions."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    desc,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    isnan,
    isnull,
    kll_merge_agg_bigint,
    kll_sketch_agg_bigint,
    kll_sketch_get_quantile_bigint,
    lit,
    percentile,
    posexplode_outer,
    size,
    spark_partition_id,
    sqrt,
    struct,
    try_divide,
    when,
)

from corpusmill.core.ranking import add_row_numbers, top_k_per_group
from corpusmill.core.rows import explode_array
from corpusmill.core.scratch import materialize
from corpusmill.functions.arrays import collect_in_order

QUARTILES = (0.25, 0.5, 0.75)
# These sizes give a standard error of 0.8% for distinct counts and a rank error below 0.2% for quantiles.
DISTINCT_SKETCH_BITS = 14
QUANTILE_SKETCH_SIZE = 2_000
MERGE_BRANCHES = 512


def profile_columns(df: DataFrame) -> DataFrame:
    """Return one row per column with its position, type, row count and null or NaN count, computed in one pass."""

    def profile_column(position: int, name: str, dtype: str) -> Column:
        is_missing = (
            isnull(name) | isnan(name) if dtype in ("float", "double") else isnull(name)
        )
        return struct(
            lit(name).alias("column_name"),
            lit(position).alias("position"),
            lit(dtype).alias("data_type"),
            F.count("*").alias("n_rows"),
            count_if(is_missing).alias("n_missing"),
        )

    profiles = [
        profile_column(position, name, dtype)
        for position, (name, dtype) in enumerate(df.dtypes)
    ]
    return df.agg(array(*profiles).alias("columns")).select(inline("columns"))


def swap_labels(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Swap 0 and 1 in the given columns, making the other class the positive class."""
    return df.replace({0: 1, 1: 0}, subset=list(columns))


def value_counts(df: DataFrame, column: str, count_col: str = "n_rows") -> DataFrame:
    """Return each non-null value with its row count, its ``share`` of non-null rows and its 1-based ``rank``."""
    counts = (
        df.filter(col(column).isNotNull())
        .groupBy(column)
        .agg(F.count("*").alias(count_col))
    )
    ranked = add_row_numbers(counts, [desc(count_col), column], "rank", start=1)
    share = col(count_col) / ranked.agg(F.sum(count_col)).scalar()
    return ranked.select(
        column, count_col, share.alias("share"), col("rank").cast("int")
    )


def describe_lengths(df: DataFrame, length: Column) -> DataFrame:
    """Compute count, mean, sample standard deviation, min, max and exact interpolated quartiles of an integer length.

    All statistics are derived from a histogram, which stays small regardless of corpus size. Sums are exact.
    """
    histogram = (
        df.groupBy(length.cast("long").alias("length"))
        .agg(F.count("*").alias("n"))
        .dropna()
    )
    value, n = col("length"), col("n")
    decimal_value = value.cast("decimal(38, 0)")
    count = F.sum(n)
    total = F.sum(decimal_value * n)
    sum_of_squares = F.sum(decimal_value * decimal_value * n)
    variance = try_divide(
        (sum_of_squares * count - total * total).cast("double"), count * (count - 1.0)
    )
    quartiles = percentile(value, QUARTILES, n)
    return histogram.agg(
        coalesce(count, lit(0)).alias("count"),
        (total.cast("double") / count).alias("mean"),
        sqrt(variance).alias("std"),
        F.min(value).alias("min"),
        *[quartiles[i].alias(f"q{i + 1}") for i in range(len(QUARTILES))],
        F.max(value).alias("max"),
    )


def sketch_corpus(documents: DataFrame, group_col: str, tokens: Column) -> DataFrame:
    """Compute ``n_documents``, approximate ``distinct_terms`` and approximate length quartiles per group.

    Builds fixed-size HLL and KLL sketches in one pass. Only the sketches are shuffled, then merged in two stages.
    """
    occurrences = documents.select(group_col, tokens.alias("tokens")).select(
        group_col,
        size("tokens").cast("long").alias("length"),
        posexplode_outer("tokens").alias("pos", "term"),
    )
    length_on_first_row = when(coalesce("pos", lit(0)) == 0, col("length"))
    sketches = occurrences.groupBy(
        group_col, (spark_partition_id() % MERGE_BRANCHES).alias("branch")
    ).agg(
        F.count(length_on_first_row).alias("n_documents"),
        hll_sketch_agg("term", DISTINCT_SKETCH_BITS).alias("terms"),
        kll_sketch_agg_bigint(length_on_first_row, QUANTILE_SKETCH_SIZE).alias(
            "lengths"
        ),
    )
    length_sketch = kll_merge_agg_bigint("lengths", QUANTILE_SKETCH_SIZE)
    return sketches.groupBy(group_col).agg(
        F.sum("n_documents").alias("n_documents"),
        hll_sketch_estimate(hll_union_agg("terms")).alias("distinct_terms"),
        *[
            kll_sketch_get_quantile_bigint(length_sketch, lit(p)).alias(f"q{i}")
            for i, p in enumerate(QUARTILES, 1)
        ],
    )


def profile_words(
    documents: DataFrame, group_col: str, words_col: str, n_top: int = 10
) -> DataFrame:
    """Compute ``n_words``, exact ``n_distinct_words`` and ``top_words`` for each group with at least one word."""
    counts = materialize(
        explode_array(documents, [group_col], words_col, "word")
        .groupBy(group_col, "word")
        .count(),
        "word-counts",
    )
    totals = counts.groupBy(group_col).agg(
        F.sum("count").alias("n_words"), F.count("*").alias("n_distinct_words")
    )
    top_words = (
        top_k_per_group(counts, [group_col], [desc("count"), "word"], n_top)
        .groupBy(group_col)
        .agg(collect_in_order(col("rank"), col("word")).alias("top_words"))
    )
    return totals.join(top_words, group_col)
