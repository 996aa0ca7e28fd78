"""Top-k selection, row numbering and latest-record selection without shuffling an entire group to one task."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    lit,
    monotonically_increasing_id,
    row_number,
    shiftright,
    spark_partition_id,
)

from corpusmill.core.scratch import materialize
from corpusmill.functions.arrays import constant_array

SortOrder = Sequence[Column | str]

# Number of low bits in which monotonically_increasing_id stores the row index within a partition.
_ROW_BITS = 33


def top_k(
    df: DataFrame, order_by: SortOrder, k: int, output_col: str = "rank", start: int = 1
) -> DataFrame:
    """Return the top ``k`` rows, numbered from ``start``; at most ``k`` rows per partition are shuffled."""
    return (
        df.orderBy(*order_by)
        .limit(k)
        .withColumn(
            output_col, row_number().over(Window.orderBy(*order_by)) + (start - 1)
        )
    )


def top_k_per_group(
    df: DataFrame, group_cols: Sequence[str], order_by: SortOrder, k: int
) -> DataFrame:
    """Return the top ``k`` rows per group with a 1-based ``rank``; Spark applies the group limit before the shuffle."""
    rank = row_number().over(Window.partitionBy(*group_cols).orderBy(*order_by))
    return df.withColumn("rank", rank).filter(col("rank") <= k)


def select_row_range(df: DataFrame, key: str, start: int, stop: int) -> DataFrame:
    """Return the rows whose 0-based ``position``, ordered by a unique key, is in ``[start, stop)``.

    The upper bound is computed from the key column alone, so full rows are read only where needed.
    """
    keys_df = df.select(key).coalesce(df.sparkSession.sparkContext.defaultParallelism)
    last_key = keys_df.orderBy(key).limit(stop).agg(F.max(key)).first()[0]
    return top_k(
        df.filter(col(key) <= last_key), [key], stop, "position", start=0
    ).filter(col("position") >= start)


def add_row_numbers(
    df: DataFrame, order_by: SortOrder, output_col: str, start: int = 0
) -> DataFrame:
    """Add consecutive row numbers to a DataFrame of any size; ``order_by`` must not produce ties.

    Rows are range-partitioned, sorted and materialized with their index within the partition. Adding a per-partition
    offset, the row count of all preceding partitions, gives the global row number.
    """
    sorted_df = materialize(
        df.orderBy(*order_by).withColumn(output_col, monotonically_increasing_id()),
        "numbered",
    )
    partition_id = shiftright(output_col, _ROW_BITS).cast("int")
    row_counts = dict(sorted_df.groupBy(partition_id).count().collect())
    offsets = accumulate(
        (row_counts.get(i, 0) for i in range(max(row_counts, default=0))), initial=start
    )
    local_index = col(output_col).bitwiseAND((1 << _ROW_BITS) - 1)
    return sorted_df.withColumn(
        output_col, constant_array(list(offsets), "bigint")[partition_id] + local_index
    )


def add_running_total(
    df: DataFrame, order_by: SortOrder, value_col: str, output_col: str
) -> DataFrame:
    """Add the sum of integer ``value_col`` over preceding rows, using partition offsets like :func:`add_row_numbers`."""
    sorted_df = materialize(
        df.orderBy(*order_by).withColumn(output_col, spark_partition_id()), "ranges"
    )
    partition_sums = dict(sorted_df.groupBy(output_col).agg(F.sum(value_col)).collect())
    offsets = accumulate(
        (partition_sums.get(i) or 0 for i in range(max(partition_sums, default=0))),
        initial=0,
    )
    preceding_window = (
        Window.partitionBy(output_col)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    local_total = coalesce(F.sum(value_col).over(preceding_window), lit(0))
    return sorted_df.withColumn(
        output_col,
        constant_array(list(offsets), "bigint")[col(output_col)] + local_total,
    )


def latest_per_key(df: DataFrame, keys: Sequence[str], version_col: str) -> DataFrame:
    """Return the row with the highest ``version_col`` for each key."""
    version_rank = row_number().over(
        Window.partitionBy(*keys).orderBy(desc(version_col))
    )
    return df.withColumn("_age", version_rank).filter(col("_age") == 1).drop("_age")
