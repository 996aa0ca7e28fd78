"""A nearest-neighbour graph over vectors, built by NN-descent (Dong, Charikar and Li 2011).

A neighbour of a neighbour is likely to be a neighbour. Starting from random links, each iteration joins every
node's *neighbourhood* (its nearest and reverse nearest neighbours) with their vectors and compares the members
pairwise. A link is *fresh* until it has taken part in one such local join. Only pairs with a fresh member are
compared, and no vectors are fetched for a neighbourhood without one. Nodes are partitioned into blocks of bounded
size, and a vector is shuffled once to each block that needs it.
"""

import logging
import math
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_except,
    array_max,
    array_prepend,
    array_remove,
    array_repeat,
    avg,
    coalesce,
    col,
    desc,
    exists,
    explode,
    first,
    forall,
    get,
    lit,
    pmod,
    size,
    struct,
    xxhash64,
)

from corpusmill.core.ragged import (
    flatten,
    to_list_array,
    offsets_to_row_indices,
    pack_binary,
    concat_ranges,
    find_run_offsets,
    unpack_binary,
)
from corpusmill.core.ranking import add_row_numbers
from corpusmill.core.scratch import (
    IterationCheckpointer,
    materialize,
    releasing_shuffles,
)

MAX_BLOCK_NODES = 8_192
MAX_BLOCK_ELEMENTS = 1 << 19
# If members average more candidate links than this from one neighbourhood, keep only this many nearest for each.
MAX_NEW_CANDIDATES = 4
_NEIGHBOURHOOD_BATCH_SIZE = 32
_NEIGHBOURHOODS_SCHEMA = (
    "node long, others array<long>, distances array<float>, fresh array<boolean>"
)
# A node's links are packed into one binary value so that Spark can shuffle them without per-link overhead.
_LINK_DTYPE = np.dtype([("other", "<i8"), ("distance", "<f4"), ("fresh", "?")])
_LINKS_SCHEMA = "node long, links binary"

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class NeighbourGraph:
    """A nearest-neighbour graph with one node per distinct vector, numbered from 0 in order of smallest id.

    ``rows`` is ``(id, vector, digest)`` and ``nodes`` is ``(node, vector, digest)``. ``circles`` holds the
    neighbourhoods as ``(node, others, distances)``, nearest first. ``fresh_links`` counts the links that each
    iteration added.
    """

    rows: DataFrame
    nodes: DataFrame
    circles: DataFrame
    n_nodes: int
    n_blocks: int
    dimension: int
    fresh_links: tuple[int, ...]


def build_graph(
    vectors: DataFrame,
    key: str = "vec_id",
    vector: str = "embedding",
    degree: int = 32,
    tolerance: float = 0.005,
) -> NeighbourGraph:
    """Link every vector to approximately its ``degree`` nearest neighbours.

    Iteration stops when link distances improve by less than ``tolerance``. Rows are excluded if their integer ``key``
    is null, or their vector is null, is zero, contains a null or non-finite value, or does not have the most common
    dimension. Other columns are ignored.
    """
    spark = vectors.sparkSession
    valid_vectors = materialize(filter_valid_vectors(vectors, key, vector), "vectors")
    dimension_counts = valid_vectors.groupBy(size("vector").alias("size")).count()
    dimension = (dimension_counts.orderBy(desc("count"), "size").first() or [1])[0]
    rows = valid_vectors.filter(size("vector") == dimension)
    distinct_vectors = rows.groupBy("digest").agg(
        F.min("id").alias("id"), first("vector").alias("vector")
    )
    with releasing_shuffles(spark):
        nodes = add_row_numbers(distinct_vectors, ["id", "digest"], "node").drop("id")
        n_nodes = nodes.count()
        nodes_per_block = max(min(MAX_BLOCK_NODES, MAX_BLOCK_ELEMENTS // dimension), 1)
        n_blocks = max(
            math.ceil(n_nodes / nodes_per_block),
            min(spark.sparkContext.defaultParallelism, n_nodes // 256),
            1,
        )
        points = materialize(
            nodes.drop("digest").mapInArrow(_pack_points, "node long, point binary"),
            "points",
        )
        neighbourhoods, fresh_link_counts = _NNDescent(
            points, n_nodes, n_blocks, degree
        ).run(tolerance)
    return NeighbourGraph(
        rows,
        nodes,
        neighbourhoods.drop("fresh"),
        n_nodes,
        n_blocks,
        dimension,
        fresh_link_counts,
    )


def filter_valid_vectors(vectors: DataFrame, key: str, vector: str) -> DataFrame:
    """Return ``(id, vector, digest)`` for rows with a non-null id and a finite, non-zero vector."""
    rows = vectors.select(
        col(key).cast("long").alias("id"), col(vector).alias("vector")
    )
    is_finite = forall("vector", lambda x: F.abs(x) < math.inf)
    valid_rows = rows.filter(
        col("id").isNotNull() & is_finite & exists("vector", lambda x: x != 0)
    )
    return valid_rows.withColumn(
        "digest", struct(xxhash64("vector"), xxhash64(lit(1), "vector"))
    )


def group_by_block(rows: DataFrame, node_id: Column, n_blocks: int) -> GroupedData:
    """Group rows by block (``node_id % n_blocks``), with one block per partition.

    A node's index within its block is ``node_id // n_blocks``.
    """
    with_block = rows.withColumn("block", pmod(node_id, lit(n_blocks)).cast("int"))
    return (
        with_block.toDF(*with_block.columns)
        .repartitionById(n_blocks, "block")
        .groupBy("block")
    )


@dataclass(frozen=True)
class _NNDescent:
    points: DataFrame
    n_nodes: int
    n_blocks: int
    degree: int

    def run(self, tolerance: float) -> tuple[DataFrame, tuple[int, ...]]:
        checkpointer = IterationCheckpointer("circles")
        neighbourhoods = self._random_circles()
        mean_log_radius = math.inf
        fresh_link_counts = ()
        radius = array_max(F.slice("distances", 1, self.degree))
        metrics = avg(F.log(radius)), F.sum(size(array_remove("fresh", False)))
        while True:
            neighbourhoods = checkpointer.advance(self._improve(neighbourhoods))
            previous, (mean_log_radius, n_fresh) = (
                mean_log_radius,
                neighbourhoods.agg(*metrics).first(),
            )
            fresh_link_counts += (n_fresh or 0,)
            log.info(
                "%s links are fresh; the mean log distance to neighbour %d is %s",
                n_fresh,
                self.degree,
                mean_log_radius,
            )
            if (
                not n_fresh
                or self.n_nodes <= self.degree
                or mean_log_radius is None
                or not previous - mean_log_radius >= tolerance
            ):
                return neighbourhoods, fresh_link_counts

    def _random_circles(self) -> DataFrame:
        random_nodes = (
            pmod(xxhash64("node", lit(i)), lit(max(self.n_nodes, 1)))
            for i in range(2 * self.degree)
        )
        neighbours = array_except(array(*random_nodes), array("node")).alias("others")
        return self.points.select("node", neighbours).withColumns(
            {
                "distances": array().cast("array<float>"),
                "fresh": array_repeat(lit(True), size("others")),
            }
        )

    def _improve(self, neighbourhoods: DataFrame) -> DataFrame:
        node = col("node")
        degree = self.degree
        n_blocks = self.n_blocks
        member = explode(array_prepend("others", node)).alias("member")
        active_neighbourhoods = neighbourhoods.filter(array_contains("fresh", True))
        vector_requests = active_neighbourhoods.select(
            pmod(node, lit(n_blocks)).alias("host"), member
        ).distinct()
        radii = neighbourhoods.select(
            "node",
            coalesce(get("distances", degree - 1), lit(math.inf)).alias("radius"),
        )
        members = vector_requests.join(
            self.points.join(radii, "node").withColumnRenamed("node", "member"),
            "member",
        )
        candidate_links = (
            group_by_block(neighbourhoods, node, n_blocks)
            .cogroup(group_by_block(members, col("host"), n_blocks))
            .applyInArrow(
                lambda block_neighbourhoods, block_members: _local_join(
                    block_neighbourhoods, block_members
                )
                .nearest(degree)
                .packed(),
                _LINKS_SCHEMA,
            )
        )
        # Prune reverse links before the shuffle, so a hub node receives only one short row from each block.
        bidirectional_links = group_by_block(
            candidate_links, node, n_blocks
        ).applyInArrow(
            lambda rows: _Links.unpacked(rows)
            .nearest(degree)
            .both_ways()
            .nearest(2 * degree)
            .packed(),
            _LINKS_SCHEMA,
        )
        return group_by_block(bidirectional_links, node, n_blocks).applyInArrow(
            lambda rows: _Links.unpacked(rows).nearest(2 * degree).as_circles(),
            _NEIGHBOURHOODS_SCHEMA,
        )


class _Links(NamedTuple):
    nodes: np.ndarray
    others: np.ndarray
    distances: np.ndarray
    fresh: np.ndarray

    @classmethod
    def of_circles(cls, neighbourhoods: pa.Table) -> "_Links":
        (neighbours, offsets), (distances, _), (is_fresh, _) = (
            flatten(neighbourhoods[name]) for name in cls._fields[1:]
        )
        return cls(
            np.repeat(neighbourhoods["node"].to_numpy(), np.diff(offsets)),
            neighbours,
            distances,
            is_fresh,
        )

    @classmethod
    def unpacked(cls, rows: pa.Table) -> "_Links":
        links, offsets = unpack_binary(rows["links"], _LINK_DTYPE)
        return cls(
            np.repeat(rows["node"].to_numpy(), np.diff(offsets)),
            *(links[name].copy() for name in _LINK_DTYPE.names),
        )

    def nearest(self, k: int) -> "_Links":
        """Deduplicate links and keep each node's ``k`` nearest, grouped by node and sorted by distance.

        A link stays fresh only if all its duplicates are fresh.
        """
        node_indices = (
            pa.array(self.nodes).dictionary_encode().indices.to_numpy().astype(np.int64)
        )
        pair_keys = node_indices * (self.others.max(initial=0) + 1) + self.others
        order = np.argsort(2 * pair_keys + self.fresh)
        distinct = order[find_run_offsets(pair_keys[order])[:-1]]
        # Non-negative floats sort in the same order as their bit patterns.
        ranked = distinct[
            np.argsort(
                node_indices[distinct] << 32 | self.distances[distinct].view(np.uint32)
            )
        ]
        offsets = find_run_offsets(node_indices[ranked])
        top_k = ranked[concat_ranges(offsets[:-1], np.minimum(np.diff(offsets), k))]
        return _Links(*(column[top_k] for column in self))

    def both_ways(self) -> "_Links":
        return _Links(
            *map(np.append, self, self._replace(nodes=self.others, others=self.nodes))
        )

    def packed(self) -> pa.Table:
        offsets = find_run_offsets(self.nodes)
        links = np.asarray(np.rec.fromarrays(self[1:], _LINK_DTYPE))
        return pa.table(
            {"node": self.nodes[offsets[:-1]], "links": pack_binary(links, offsets)}
        )

    def as_circles(self) -> pa.Table:
        offsets = find_run_offsets(self.nodes)
        list_columns = [to_list_array(column, offsets) for column in self[1:]]
        return pa.table(
            [self.nodes[offsets[:-1]], *list_columns], ["node", *self._fields[1:]]
        )


def _pack_points(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pack vectors as binary float32, which is precise enough to select neighbours.

    Components are clipped so that their squares stay finite.
    """
    for batch in batches:
        values, offsets = flatten(batch["vector"])
        points = pack_binary(values.clip(-1e15, 1e15).astype(np.float32), offsets)
        yield pa.record_batch({"node": batch["node"], "point": points})


def _local_join(neighbourhoods: pa.Table, members: pa.Table) -> _Links:
    """Return the existing links, no longer fresh, plus fresh links between members that improve on a member's radius."""
    is_fresh, offsets = flatten(neighbourhoods["fresh"])
    n_fresh = np.bincount(
        offsets_to_row_indices(offsets)[is_fresh], minlength=len(neighbourhoods)
    )
    links = [_Links.of_circles(neighbourhoods.filter(n_fresh == 0))]
    if n_fresh.any():
        # Batch together neighbourhoods with similar numbers of fresh members.
        order = np.lexsort((neighbourhoods["node"].to_numpy(), -n_fresh))[
            : np.count_nonzero(n_fresh)
        ]
        links += _generate_candidate_links(
            neighbourhoods.take(order), n_fresh[order], members
        )
    return _Links(*map(np.concatenate, zip(*links)))


def _generate_candidate_links(
    neighbourhoods: pa.Table, n_fresh: np.ndarray, members: pa.Table
) -> Iterator[_Links]:
    ids = members["member"].to_numpy()
    vectors = unpack_binary(members["point"], np.float32)[0].reshape(len(members), -1)
    thresholds = (0.9999 * members["radius"].to_numpy() ** 2).astype(np.float32)
    node_indices, neighbour_indices = _build_neighbour_indices(
        neighbourhoods, members["member"]
    )

    def make_links(
        sources: np.ndarray, targets: np.ndarray, sq_distances: np.ndarray, fresh: bool
    ) -> _Links:
        return _Links(
            ids[sources],
            ids[targets],
            np.sqrt(np.abs(sq_distances)),
            np.full(len(sources), fresh),
        )

    for start in range(0, len(neighbour_indices), _NEIGHBOURHOOD_BATCH_SIZE):
        rows = slice(start, start + _NEIGHBOURHOOD_BATCH_SIZE)
        max_fresh = n_fresh[start]
        neighbours = neighbour_indices[rows]
        is_valid = neighbour_indices[rows] != node_indices[rows, None]
        centred = vectors[neighbours] - vectors[node_indices[rows], None]
        sq_norms = np.where(
            is_valid, np.einsum("ijk,ijk->ij", centred, centred), np.inf
        )
        yield make_links(
            node_indices[rows].repeat(is_valid.sum(axis=1)),
            neighbours[is_valid],
            sq_norms[is_valid],
            fresh=False,
        )

        sq_distances = (-2 * centred[:, :max_fresh]) @ centred.transpose(0, 2, 1)
        sq_distances += sq_norms[:, :max_fresh, None]
        sq_distances += sq_norms[:, None, :]
        sq_distances[:, np.arange(max_fresh), np.arange(max_fresh)] = np.inf
        for sources, source_sq_distances in (
            (neighbours[:, :max_fresh], sq_distances),
            (neighbours[:, max_fresh:], sq_distances[:, :, max_fresh:].mT),
        ):
            row, source, target = _find_closer_candidates(
                source_sq_distances, thresholds[sources]
            )
            yield make_links(
                sources[row, source],
                neighbours[row, target],
                source_sq_distances[row, source, target],
                fresh=True,
            )


def _build_neighbour_indices(
    neighbourhoods: pa.Table, members: pa.ChunkedArray
) -> tuple[np.ndarray, np.ndarray]:
    """Return indices into ``members`` for each node and for its neighbours.

    Each row of the neighbour matrix lists fresh neighbours first and is padded with the node's own index.
    """
    (neighbours, offsets), (is_fresh, _) = flatten(neighbourhoods["others"]), flatten(
        neighbourhoods["fresh"]
    )
    node_indices = pc.index_in(neighbourhoods["node"], members).to_numpy()
    row_indices = offsets_to_row_indices(offsets)
    sizes = np.diff(offsets)
    neighbour_indices = np.repeat(node_indices[:, None], sizes.max(), axis=1)
    neighbour_indices[row_indices, concat_ranges(0, sizes)] = pc.index_in(
        neighbours[np.argsort(2 * row_indices - is_fresh, kind="stable")], members
    )
    return node_indices, neighbour_indices


def _find_closer_candidates(
    sq_distances: np.ndarray, thresholds: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return the indices of squared distances below their row's threshold; see ``MAX_NEW_CANDIDATES`` for the cap."""
    is_closer = sq_distances < thresholds[:, :, None]
    if np.count_nonzero(is_closer) > MAX_NEW_CANDIDATES * thresholds.size:
        is_closer &= (
            sq_distances <= np.sort(sq_distances)[:, :, MAX_NEW_CANDIDATES - 1, None]
        )
    return np.unravel_index(np.flatnonzero(is_closer), is_closer.shape)
