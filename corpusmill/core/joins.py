"""Lookup joins that handle large tables and skewed join keys."""

import logging
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    lit,
    octet_length,
    pmod,
    sequence,
    size,
    struct,
    to_json,
    when,
    xxhash64,
)
from pyspark.sql.types import (
    ArrayType,
    AtomicType,
    BinaryType,
    DataType,
    NumericType,
    StringType,
)

from corpusmill.core.scratch import materialize

MAX_BYTES_CONF_KEY = "spark.corpusmill.broadcast.maxBytes"
MAX_ROWS_CONF_KEY = "spark.corpusmill.broadcast.maxRows"
DEFAULT_MAX_BYTES = 64 << 20
DEFAULT_MAX_ROWS = 200_000
# Per-row hash table overhead, excluding the column values.
ROW_OVERHEAD_BYTES = 64
HOT_KEYS = 10_000
FACTS_PER_SALT = 100

log = logging.getLogger(__name__)


def fits_broadcast(table: DataFrame) -> bool:
    """Scan the table and return whether its estimated size is within the broadcast limit."""
    return _estimate_table_size(table)[0] <= _get_max_broadcast_bytes(table)


def broadcast_if_small(table: DataFrame) -> DataFrame:
    """Measure the table and apply a broadcast or sort-merge hint; intended for joins without key skew."""
    return broadcast(table) if fits_broadcast(table) else hint_sort_merge(table)


def hint_sort_merge(table: DataFrame) -> DataFrame:
    """Apply a sort-merge join hint to a table that grows with the corpus.

    Spark estimates sizes from compressed files and column types, so it can underestimate a large table of parsed
    arrays and collect it on the driver for a broadcast.
    """
    return table.hint("merge")


def collect_if_small(table: DataFrame) -> list[Row] | None:
    """Collect a vocabulary or model table, or return None if it exceeds the broadcast row or byte limit.

    If all rows are within the per-row size limit, one action collects them; otherwise the table is measured first.
    """
    max_rows = _get_max_broadcast_rows(table)
    rows = [
        row
        for (row,) in table.select(
            when(_is_within_row_size_limit(table), struct("*"))
        ).take(max_rows + 1)
    ]
    if len(rows) > max_rows:
        return None
    if all(rows):
        return rows
    return table.collect() if fits_broadcast(table) else None


def broadcast_most_frequent(table: DataFrame, frequency: str) -> DataFrame:
    """Broadcast the top rows by ``frequency`` up to the row limit, excluding oversized rows and ties at the cutoff."""
    max_rows = _get_max_broadcast_rows(table)
    narrow_df = table.filter(_is_within_row_size_limit(table))
    top_df = narrow_df.select(frequency).orderBy(desc(frequency)).limit(max_rows + 1)
    n_rows, cutoff = top_df.agg(count("*"), F.min(frequency)).first()
    return broadcast(
        narrow_df.filter(col(frequency) > cutoff) if n_rows > max_rows else narrow_df
    )


class LookupTable:
    """A lookup table with one or a few rows per join ``key``; its size is estimated once and reused across joins.

    ``frequency`` names a column holding each key's frequency in the fact table, which avoids counting the keys.
    """

    def __init__(self, table: DataFrame, key: str, frequency: str | None = None):
        self._table = table
        self._key = key
        self._frequency = frequency
        total_bytes, max_row_bytes = _estimate_table_size(table)
        self.is_broadcast = total_bytes <= _get_max_broadcast_bytes(table)
        self._n_hot_keys = min(HOT_KEYS, DEFAULT_MAX_BYTES // max_row_bytes)

    def join(self, facts_df: DataFrame, how: str = "inner") -> DataFrame:
        """Join ``facts_df`` to the lookup table; ``how`` is ``inner``, ``left``, ``left_semi`` or ``left_anti``.

        A small table is broadcast in full. For a large table, only rows for the ``HOT_KEYS`` most frequent keys (fewer
        if rows are wide) are broadcast and the rest are shuffled; ``facts_df`` is materialized to avoid recomputation.
        """
        if self.is_broadcast:
            return facts_df.join(broadcast(self._table), self._key, how)
        log.info(
            "the lookup table for %s is too large to broadcast; joining by shuffle",
            self._key,
        )
        facts_df = materialize(facts_df, "facts")
        hot_keys_df = broadcast(self._hot_keys(facts_df))
        is_hot = col(self._key).eqNullSafe(col("_hot"))
        hot_lookup_df = broadcast(self._table.join(hot_keys_df, is_hot, "left_semi"))
        hot_df = facts_df.join(hot_keys_df, is_hot, "left_semi").join(
            hot_lookup_df, self._key, how
        )
        non_hot_df = facts_df.join(hot_keys_df, is_hot, "left_anti").join(
            self._table.hint("merge"), self._key, how
        )
        return hot_df.unionByName(non_hot_df)

    def _hot_keys(self, facts_df: DataFrame) -> DataFrame:
        """Collect the most frequent keys once, so both join branches use the same set regardless of ties."""
        counts_df = (
            self._table.select(self._key, self._frequency)
            if self._frequency
            else facts_df.groupBy(self._key).count()
        )
        top_keys_df = (
            counts_df.toDF("_hot", "count")
            .orderBy(desc("count"))
            .limit(self._n_hot_keys)
        )
        return facts_df.sparkSession.createDataFrame(
            top_keys_df.select("_hot").toArrow()
        )


def salted_join(
    facts_df: DataFrame,
    table: DataFrame,
    key: str,
    salt_cols: Sequence[str],
    how: str = "inner",
    keys: DataFrame | None = None,
) -> DataFrame:
    """Join ``facts_df`` on salted keys to a table whose rows may be too wide for even a partial broadcast.

    Fact rows for each of the ``HOT_KEYS`` most frequent keys are hashed on ``salt_cols`` into buckets of about
    ``FACTS_PER_SALT`` rows, and the matching lookup rows are replicated per bucket. Key counts come from
    ``facts_df``, or from ``keys`` if given, which should hold the same keys and be cheaper to read.
    """
    counts_df = (
        (facts_df if keys is None else keys)
        .groupBy(key)
        .count()
        .filter(col("count") > FACTS_PER_SALT)
    )
    top_keys_df = counts_df.orderBy(desc("count"), key).limit(HOT_KEYS)
    hot_keys_df = broadcast(
        top_keys_df.select(key, ceil(col("count") / FACTS_PER_SALT).alias("_salts"))
    )
    n_salts = coalesce("_salts", lit(1))
    salted_df = facts_df.join(hot_keys_df, key, "left").withColumn(
        "_salt", pmod(xxhash64(*salt_cols), n_salts)
    )
    replicated_df = table.join(hot_keys_df, key, "left").withColumn(
        "_salt", explode(sequence(lit(0), n_salts - 1))
    )
    return (
        salted_df.drop("_salts")
        .join(replicated_df.drop("_salts").hint("merge"), [key, "_salt"], how)
        .drop("_salt")
    )


def _get_max_broadcast_bytes(table: DataFrame) -> int:
    return int(table.sparkSession.conf.get(MAX_BYTES_CONF_KEY, str(DEFAULT_MAX_BYTES)))


def _get_max_broadcast_rows(table: DataFrame) -> int:
    return int(table.sparkSession.conf.get(MAX_ROWS_CONF_KEY, str(DEFAULT_MAX_ROWS)))


def _is_within_row_size_limit(table: DataFrame) -> Column:
    return _estimate_row_bytes(table) <= _get_max_broadcast_bytes(table) // (
        _get_max_broadcast_rows(table) + 1
    )


def _estimate_table_size(table: DataFrame) -> tuple[int, int]:
    """Return the estimated total size and maximum row size, in bytes."""
    total_bytes, max_row_bytes = (
        table.select(_estimate_row_bytes(table).alias("bytes"))
        .agg(F.sum("bytes"), F.max("bytes"))
        .first()
    )
    return total_bytes or 0, max_row_bytes or 1


def _estimate_row_bytes(table: DataFrame) -> Column:
    return ROW_OVERHEAD_BYTES + sum(
        _estimate_value_bytes(col(field.name), field.dataType) for field in table.schema
    )


def _estimate_value_bytes(value: Column, data_type: DataType) -> Column:
    if isinstance(data_type, (StringType, BinaryType)):
        payload_bytes = octet_length(value)
    elif isinstance(data_type, AtomicType):
        return lit(8)
    elif isinstance(data_type, ArrayType) and isinstance(
        data_type.elementType, NumericType
    ):
        payload_bytes = size(value) * 8
    else:
        payload_bytes = octet_length(to_json(value))
    return coalesce(payload_bytes.cast("long"), lit(0)) + 8
