"""Pack pieces into as few fixed-size sequences as possible, using hierarchical best-fit bin packing.

Pieces are hash-partitioned into pools of bounded size, and each pool is packed by best-fit decreasing. Bins that are
nearly full are final. The others become the items of the next level, which packs fewer pools in the same way.
Packing uses only ids and lengths, so it does not shuffle the tokens.
"""

import math
from bisect import bisect_left, insort
from collections import defaultdict
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    lit,
    monotonically_increasing_id,
    pmod,
    sort_array,
    struct,
    xxhash64,
    zeroifnull,
)

from corpusmill.core.joins import broadcast_if_small
from corpusmill.core.scratch import materialize


def pack_pieces(
    pieces: DataFrame,
    capacity: int,
    length: str = "length",
    pool_size: int = 50_000,
    nearly_full: float = 0.99,
) -> DataFrame:
    """Assign each row of ``pieces`` a ``sequence_id`` and an ``offset`` in that sequence, contiguous from 0.

    Every row is placed, with duplicates placed separately; existing columns with those two names are replaced. A row
    whose length is null, below 1 or above ``capacity`` cannot be packed and gets nulls. Ties in length are broken by
    stored order.
    """
    payload = struct("*").alias("row")
    rows = pieces.drop("sequence_id", "offset").select(
        payload, monotonically_increasing_id().alias("item")
    )
    rows = materialize(rows, "pieces")
    size = col("row")[length].cast("long")
    items = rows.filter(size.between(1, capacity)).select("item", size.alias("size"))
    levels = _pack_levels(items, capacity, pool_size, math.ceil(nearly_full * capacity))
    placements = materialize(reduce(_compose_placements, reversed(levels)), "places")
    placed_rows = rows.join(broadcast_if_small(placements), "item", "left")
    return placed_rows.select("row.*", col("bin").alias("sequence_id"), "offset")


def assemble_sequences(packed_pieces: DataFrame) -> DataFrame:
    """Concatenate each sequence's pieces in offset order and return ``(sequence_id, lengths, ids)``.

    ``lengths`` holds the piece lengths, for masking.
    """
    pieces = sort_array(collect_list(struct("offset", "length", "ids")))
    sequences = (
        packed_pieces.filter(col("sequence_id").isNotNull())
        .groupBy("sequence_id")
        .agg(pieces.alias("pieces"))
    )
    ids = aggregate(
        "pieces.ids", lit(b""), lambda acc, piece_ids: concat(acc, piece_ids)
    )
    return sequences.select(
        "sequence_id", col("pieces.length").alias("lengths"), ids.alias("ids")
    )


def _pack_levels(
    items: DataFrame, capacity: int, pool_size: int, fill_threshold: int
) -> list[DataFrame]:
    """Return the ``(item, bin, offset)`` placements for each level.

    Stops when the items fit in one pool or when merging no longer meaningfully reduces the bin count.
    """
    levels, n_items = [], items.count()
    while True:
        n_pools = max(math.ceil(n_items / pool_size), 1)
        pooled_items = items.withColumn(
            "pool", pmod(xxhash64("item", lit(len(levels))), lit(n_pools)).cast("int")
        )
        packed = (
            pooled_items.repartitionById(n_pools, "pool")
            .groupBy("pool")
            .applyInArrow(
                lambda pool: _pack_best_fit_decreasing(pool, capacity),
                "item long, bin long, offset long, fill long",
            )
        )
        packed = materialize(packed, "bins")
        levels.append(packed.drop("fill"))
        bins = packed.filter(col("item") == col("bin")).select(
            "item", col("fill").alias("size")
        )
        n_bins, min_size = bins.agg(count("*"), F.min("size")).first()
        if n_pools == 1 or (len(levels) > 1 and n_bins > 0.999 * n_items):
            return levels
        items = bins.filter(
            (col("size") < fill_threshold) & (col("size") + min_size <= capacity)
        )
        n_items = items.count()
        if n_items < 2:
            return levels


def _compose_placements(outer: DataFrame, inner: DataFrame) -> DataFrame:
    """Remap the bin and offset of each ``inner`` item whose bin was itself packed at the ``outer`` level."""
    bin_placements = outer.toDF("bin", "outer_bin", "shift")
    return inner.join(bin_placements, "bin", "left").select(
        "item",
        coalesce("outer_bin", "bin").alias("bin"),
        (col("offset") + zeroifnull("shift")).alias("offset"),
    )


def _pack_best_fit_decreasing(pool: pa.Table, capacity: int) -> pa.Table:
    """Assign each item, largest first, to the fullest bin it fits in. A bin's id is the id of its first item."""
    pool = pool.sort_by([("size", "descending"), ("item", "ascending")])
    sizes = pool["size"].to_numpy()
    free_capacities = []
    bins_by_free_capacity = defaultdict(list)
    bins, offsets = np.empty((2, len(sizes)), np.int64)
    for index, size in enumerate(sizes.tolist()):
        position = bisect_left(free_capacities, size)
        if position == len(free_capacities):
            free_capacity, best_bin = capacity, index
        else:
            free_capacity = free_capacities[position]
            best_bin = bins_by_free_capacity[free_capacity].pop()
            if not bins_by_free_capacity[free_capacity]:
                del free_capacities[position]
        bins[index], offsets[index] = best_bin, capacity - free_capacity
        if not bins_by_free_capacity[free_capacity - size]:
            insort(free_capacities, free_capacity - size)
        bins_by_free_capacity[free_capacity - size].append(best_bin)
    bin_fills = np.bincount(bins, sizes).astype(np.int64)
    return pa.table(
        {
            "item": pool["item"],
            "bin": pool["item"].take(bins),
            "offset": offsets,
            "fill": bin_fills[bins],
        }
    )
