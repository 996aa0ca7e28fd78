"""Increase parallelism for inputs that are too small, or have too few files, to use every core."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from corpusmill.core.storage import Location

MIN_PARTITIONS = 4
MIN_RANGE_BYTES = 16 << 10


def repartition_for_parallelism(
    df: DataFrame, path: str, keys: Sequence[str] = (), splittable: bool = True
) -> DataFrame:
    """Repartition ``df`` if its source ``path`` has fewer full splits (or unsplittable files) than there are cores.

    Text processing costs far more per byte than reading, so the shuffle is worthwhile. If ``keys`` form a unique
    key, downstream per-document steps need no further shuffle. Large inputs and glob patterns are not repartitioned.
    """
    location = Location(df.sparkSession, path)
    if not location.exists():
        return df
    n_partitions = max(df.sparkSession.sparkContext.defaultParallelism, MIN_PARTITIONS)
    split_bytes = df.sparkSession._jconf.filesMaxPartitionBytes()
    n_splits = location.size() // split_bytes if splittable else location.file_count()
    return df if n_splits >= n_partitions else df.repartition(n_partitions, *keys)


def plan_ranges(files_df: DataFrame) -> tuple[int, int]:
    """Return the bytes to read per task and the approximate task count, based on each file's ``length``.

    The range size is Spark's maximum split size, reduced if cores would otherwise be idle.
    """
    spark = files_df.sparkSession
    total_bytes = files_df.agg(F.sum("length")).first()[0] or 0
    bytes_per_core = (
        total_bytes // max(spark.sparkContext.defaultParallelism, MIN_PARTITIONS) + 1
    )
    range_bytes = min(
        spark._jconf.filesMaxPartitionBytes(), max(bytes_per_core, MIN_RANGE_BYTES)
    )
    return range_bytes, total_bytes // range_bytes + 1
