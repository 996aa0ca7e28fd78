"""Store count vectors partitioned by split and shard, so each training worker can read its own shard."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

from corpusmill.core.ranking import add_row_numbers
from corpusmill.functions.numbers import TRAIN

TRAIN_SHARDS = 8


def write_shards(
    vectors_df: DataFrame, path: str, key_col: str, n_shards: int = TRAIN_SHARDS
) -> None:
    """Write vectors with a ``split`` column to a new Parquet dataset partitioned as ``split=.../shard=...``.

    Training rows are range-partitioned by key into ``n_shards`` equal shards, with the remainder in the last one.
    Other splits go to shard 0. Only the keys are sorted to find the boundaries, and each shard is written in parallel.
    """
    positions_df = add_row_numbers(
        vectors_df.filter(col("split") == TRAIN).select(key_col), [key_col], "position"
    )
    shard_size = positions_df.count() // n_shards
    offsets = [shard_size * shard for shard in range(1, n_shards)]
    boundaries = dict(
        positions_df.filter(col("position").isin(offsets))
        .select("position", key_col)
        .collect()
    )
    boundary_flags = [
        (col(key_col) >= boundaries[offset]).cast("int")
        for offset in offsets
        if offset in boundaries
    ]
    shard = when(col("split") == TRAIN, sum(boundary_flags, lit(0))).otherwise(0)
    vectors_df.withColumn("shard", shard).write.partitionBy("split", "shard").parquet(
        path
    )


def read_shards(spark: SparkSession, path: str, key_col: str) -> DataFrame:
    """Read ``(key_col, split, shard, term_ids, term_counts)``. Filters on split or shard prune partitions."""
    schema = f"{key_col} bigint, term_ids array<int>, term_counts array<float>, split string, shard int"
    return (
        spark.read.schema(schema)
        .parquet(path)
        .select(key_col, "split", "shard", "term_ids", "term_counts")
    )
