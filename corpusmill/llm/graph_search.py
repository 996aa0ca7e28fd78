"""Approximate nearest neighbour search using greedy beam search over a neighbour graph.

Each query keeps a *beam* of its nearest candidates so far. Each iteration looks up the adjacency lists of unvisited
beam nodes, then scores those neighbours in the blocks that store them. All queries iterate together until the beams
converge, so neither the graph nor the queries need to fit on one machine. Hot blocks are replicated across tasks.
"""

import logging
import math
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, PandasCogroupedOps
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_compact,
    array_contains,
    array_repeat,
    arrays_zip,
    ceil,
    coalesce,
    col,
    explode,
    get,
    inline,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    size,
    transform,
    xxhash64,
)

from corpusmill.core.joins import LookupTable, salted_join
from corpusmill.core.ragged import (
    list_array_to_matrix,
    lengths_to_offsets,
    flatten,
    to_list_array,
    offsets_to_row_indices,
    row_sums,
    find_run_offsets,
    iter_batch_slices,
)
from corpusmill.core.ranking import add_running_total, top_k_per_group
from corpusmill.core.scratch import (
    IterationCheckpointer,
    materialize,
    releasing_shuffles,
)
from corpusmill.llm.neighbour_graph import (
    NeighbourGraph,
    build_graph,
    group_by_block,
    filter_valid_vectors,
)

BEAM_NODES_PER_TASK = 50_000
# Target number of vector components per task, since each request includes its query vector.
REQUEST_NUMBERS_PER_TASK = 1 << 22
_MAX_BATCH_ELEMENTS = 1 << 20
_BEAMS_SCHEMA = (
    "query long, nodes array<long>, distances array<double>, fresh array<boolean>"
)

log = logging.getLogger(__name__)


def find_nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 10,
    key: str = "vec_id",
    vector: str = "embedding",
) -> DataFrame:
    """Run :func:`search_graph` on one graph per query dimension, since different dimensions are not comparable."""
    dimensions = (
        filter_valid_vectors(queries, key, vector)
        .select(size("vector"))
        .distinct()
        .collect()
    )
    dimension_filters = [size(vector) == dimension for (dimension,) in dimensions] or [
        lit(False)
    ]
    results = [
        search_graph(
            build_graph(vectors.where(predicate), key, vector),
            queries.where(predicate),
            k,
            key,
            vector,
        )
        for predicate in dimension_filters
    ]
    return reduce(DataFrame.union, results)


def search_graph(
    graph: NeighbourGraph,
    queries: DataFrame,
    k: int = 10,
    key: str = "vec_id",
    vector: str = "embedding",
    beam: int = 256,
    recall: float = 0.95,
    recall_sample: int = 200,
) -> DataFrame:
    """Return up to ``k`` approximate nearest neighbours per query as ``(query_id, rank, neighbour_id, distance)``.

    Distances are Euclidean and in double precision. Ties are broken by the smaller id, and the query's own id is
    excluded. Recall is estimated against brute force on ``recall_sample`` queries; while it is below ``recall``,
    the search continues for all queries with a wider ``beam`` and new entry points.

    Queries that would not be valid graph rows produce no results. Rows with the same id are deduplicated, keeping
    the smallest distance. Other columns are ignored.
    """
    spark = queries.sparkSession
    valid_queries = materialize(
        filter_valid_vectors(queries, key, vector).where(
            size("vector") == graph.dimension
        ),
        "queries",
    )
    with releasing_shuffles(spark):
        distinct_queries = (
            valid_queries.drop("id")
            .dropDuplicates(["digest"])
            .join(graph.nodes.drop("vector"), "digest", "left")
        )
        points = materialize(
            distinct_queries.withColumn("query", monotonically_increasing_id()),
            "points",
        )
        n_points, width = points.count(), max(beam, k + 1)
        exact_radii = materialize(
            _compute_exact_radii(
                graph, points.orderBy("digest").limit(recall_sample), k + 1
            ),
            "exact",
        )
        checkpointer, beams = IterationCheckpointer("beams"), None
        while True:
            beams = _BeamSearch(graph, points, n_points, width, checkpointer).run(beams)
            estimated_recall = _compute_recall(beams, exact_radii)
            log.info("a beam of %d nodes has a recall of %.3f", width, estimated_recall)
            if estimated_recall >= recall or width >= graph.n_nodes:
                return _build_search_results(
                    graph,
                    valid_queries,
                    points.select("query", "digest").join(beams, "query"),
                    k,
                )
            width *= 2


@dataclass(frozen=True)
class _BeamSearch:
    graph: NeighbourGraph
    points: DataFrame
    n_points: int
    width: int
    states: IterationCheckpointer
    stored_requests: IterationCheckpointer = field(
        default_factory=lambda: IterationCheckpointer("requests")
    )

    def run(self, previous_beams: DataFrame | None) -> DataFrame:
        """Iterate until no beam has an unvisited (``fresh``) node, and return the beams as ``_BEAMS_SCHEMA`` rows."""
        beams = self._advance(self._entry_points(), previous_beams)
        while not beams.where(array_contains("fresh", True)).isEmpty():
            beams = self._advance(self._next_nodes(beams), beams)
        return beams

    def _entry_points(self) -> DataFrame:
        """Seed each query with evenly spaced nodes from a hashed offset, plus its own node if it has one."""
        n_nodes = max(self.graph.n_nodes, 1)
        count = min(self.width, self.graph.n_nodes)
        start = pmod(xxhash64("digest", lit(self.width)), lit(n_nodes))
        stride = lit(n_nodes // max(count, 1)).cast("long")
        seed_nodes = transform(
            array_repeat(start, count),
            lambda offset, i: (offset + i * stride) % n_nodes,
        )
        nodes = array_compact(array_append(seed_nodes, col("node")))
        return self._route(
            self.points.select(
                "query", "vector", lit(math.inf).alias("bound"), nodes.alias("nodes")
            )
        )

    def _next_nodes(self, beams: DataFrame) -> DataFrame:
        unvisited = F.filter("nodes", lambda _, i: col("fresh")[i])
        max_distance = coalesce(get("distances", self.width - 1), lit(math.inf))
        active_beams = beams.where(array_contains("fresh", True)).join(
            self.points, "query"
        )
        frontier = self._route(
            active_beams.select(
                "query", "vector", max_distance.alias("bound"), unvisited.alias("nodes")
            )
        )
        n_blocks = self.graph.n_blocks
        return self._deliver(
            frontier, self.graph.circles.drop("distances")
        ).applyInArrow(
            lambda requests, adjacency: _expand_neighbour_requests(
                requests, adjacency, n_blocks
            ),
            frontier.schema,
        )

    def _route(self, requests: DataFrame) -> DataFrame:
        n_blocks = self.graph.n_blocks

        def split_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for rows in iter_batch_slices(
                    np.diff(flatten(batch["nodes"])[1]), BEAM_NODES_PER_TASK
                ):
                    nodes, offsets = flatten(batch["nodes"][rows])
                    yield from _split_requests_by_block(
                        pa.table(batch[rows]),
                        offsets_to_row_indices(offsets),
                        nodes,
                        n_blocks,
                    ).to_batches()

        vector_type = requests.schema["vector"].dataType.simpleString()
        typed_requests = requests.withColumn("vector", col("vector").cast(vector_type))
        return typed_requests.mapInArrow(
            split_batches,
            f"query long, vector {vector_type}, bound double, nodes array<long>",
        )

    def _advance(self, requests: DataFrame, beams: DataFrame | None) -> DataFrame:
        width = self.width
        scored = self._deliver(requests, self.graph.nodes.drop("digest")).applyInArrow(
            _score_candidates, _BEAMS_SCHEMA
        )
        cleared_flags = array_repeat(lit(False), size("nodes"))
        candidates = (
            scored
            if beams is None
            else scored.unionByName(beams.withColumn("fresh", cleared_flags))
        )
        n_tasks = max(math.ceil(self.n_points * width / BEAM_NODES_PER_TASK), 1)
        merged = group_by_block(candidates, xxhash64("query"), n_tasks).applyInArrow(
            lambda table: _merge_beams(table, width), _BEAMS_SCHEMA
        )
        return self.states.advance(merged)

    def _deliver(self, requests: DataFrame, node_data: DataFrame) -> PandasCogroupedOps:
        """Cogroup requests with ``node_data`` by block, counting and salting them if they could overload a task."""
        n_blocks = self.graph.n_blocks
        limit = max(REQUEST_NUMBERS_PER_TASK // self.graph.dimension, 1)
        if self.n_points * min(n_blocks, self.width) <= limit:
            return group_by_block(requests, col("nodes")[0], n_blocks).cogroup(
                group_by_block(node_data, col("node"), n_blocks)
            )
        return salted_cogroup_by_block(
            self.stored_requests.advance(requests), node_data, n_blocks, limit
        )


def salted_cogroup_by_block(
    requests: DataFrame, node_data: DataFrame, n_blocks: int, limit: int
) -> PandasCogroupedOps:
    """Cogroup requests with ``node_data`` by block, salting by query so each task gets about ``limit`` requests.

    Each block's rows are replicated to all of its tasks. Blocks without requests are skipped.
    """
    keyed_requests = requests.withColumn("home", col("nodes")[0] % n_blocks)
    replica_counts = keyed_requests.groupBy("home").agg(
        ceil(F.count("*") / limit).alias("copies")
    )
    tasks = materialize(
        add_running_total(replica_counts, ["home"], "copies", "first"), "tasks"
    )
    n_tasks = tasks.agg(F.sum("copies")).first()[0] or 1
    task_lookup = LookupTable(tasks, "home")
    first_task = col("first")
    salted_task = first_task + pmod(xxhash64("query"), col("copies"))
    replica_tasks = explode(sequence(first_task, first_task + col("copies") - 1))
    salted_requests = task_lookup.join(keyed_requests).select(
        *requests.columns, salted_task.alias("task")
    )
    blocks = task_lookup.join(node_data.withColumn("home", col("node") % n_blocks))
    replicated = blocks.select(*node_data.columns, replica_tasks.alias("task"))
    return group_by_block(salted_requests, col("task"), n_tasks).cogroup(
        group_by_block(replicated, col("task"), n_tasks)
    )


def _split_requests_by_block(
    requests: pa.Table, request_indices: np.ndarray, nodes: np.ndarray, n_blocks: int
) -> pa.Table:
    """Split each request into one row per target block, deduplicating its nodes."""
    local_indices, block_ids = np.divmod(nodes, n_blocks)
    stride = local_indices.max(initial=0) + 1
    group_keys, local_indices = np.divmod(
        np.unique_counts(
            (request_indices * n_blocks + block_ids) * stride + local_indices
        ).values,
        stride,
    )
    offsets = find_run_offsets(group_keys)
    block_requests = requests.select(["query", "vector", "bound"]).take(
        group_keys[offsets[:-1]] // n_blocks
    )
    return block_requests.append_column(
        "nodes",
        to_list_array(local_indices * n_blocks + group_keys % n_blocks, offsets),
    )


def _expand_neighbour_requests(
    requests: pa.Table, adjacency: pa.Table, n_blocks: int
) -> pa.Table:
    nodes, offsets = flatten(requests["nodes"])
    neighbours, neighbour_offsets = flatten(
        adjacency["others"].take(pc.index_in(nodes, adjacency["node"]))
    )
    return _split_requests_by_block(
        requests,
        np.repeat(offsets_to_row_indices(offsets), np.diff(neighbour_offsets)),
        neighbours,
        n_blocks,
    )


def _score_candidates(requests: pa.Table, block: pa.Table) -> pa.Table:
    """Compute distances to one block's requested nodes and keep those close enough to enter the query's beam."""
    nodes, offsets = flatten(requests["nodes"])
    request_indices = offsets_to_row_indices(offsets)
    distances = np.empty(len(nodes))
    if len(nodes):
        query_vectors = list_array_to_matrix(requests["vector"]).astype(np.float64)
        node_vectors = list_array_to_matrix(block["vector"])
        node_indices = pc.index_in(nodes, block["node"]).to_numpy()
        for chunk in iter_batch_slices(
            np.full(len(nodes), node_vectors.shape[1]), _MAX_BATCH_ELEMENTS
        ):
            distances[chunk] = np.linalg.norm(
                query_vectors[request_indices[chunk]]
                - node_vectors[node_indices[chunk]],
                axis=1,
            )
    within_bound = distances <= requests["bound"].to_numpy()[request_indices]
    filtered_offsets = lengths_to_offsets(row_sums(within_bound, offsets, np.int64))
    candidates = _build_beam_table(
        requests["query"].to_numpy(),
        filtered_offsets,
        nodes[within_bound],
        distances[within_bound],
        np.ones(filtered_offsets[-1], bool),
    )
    return candidates.filter(np.diff(filtered_offsets) > 0)


def _merge_beams(table: pa.Table, width: int) -> pa.Table:
    (nodes, offsets), distances, unvisited = (
        flatten(table["nodes"]),
        flatten(table["distances"])[0],
        flatten(table["fresh"])[0],
    )
    query_ids = np.repeat(table["query"].to_numpy(), np.diff(offsets))
    visited_first = np.argsort(unvisited, kind="stable")
    query_ids, nodes, distances, unvisited = (
        column[visited_first] for column in (query_ids, nodes, distances, unvisited)
    )
    top_indices = _top_k_distinct_indices(query_ids, nodes, distances, width)
    query_offsets = find_run_offsets(query_ids[top_indices])
    return _build_beam_table(
        query_ids[top_indices[query_offsets[:-1]]],
        query_offsets,
        nodes[top_indices],
        distances[top_indices],
        unvisited[top_indices],
    )


def _top_k_distinct_indices(
    query_ids: np.ndarray, nodes: np.ndarray, distances: np.ndarray, k: int
) -> np.ndarray:
    """Return indices of each query's ``k`` nearest nodes, ordered by query, distance and node.

    Duplicate (query, node) pairs keep their first occurrence.
    """
    if not len(query_ids):
        return np.empty(0, np.int64)
    dense_ids = np.unique(query_ids, return_inverse=True)[1]
    pair_keys = dense_ids * (nodes.max() + 1) + nodes
    order = np.argsort(pair_keys)
    distinct_indices = np.minimum.reduceat(
        order, find_run_offsets(pair_keys[order])[:-1]
    )
    offsets = find_run_offsets(dense_ids[distinct_indices]).tolist()
    groups = (distinct_indices[start:end] for start, end in zip(offsets, offsets[1:]))
    return np.concatenate(
        [group[np.argsort(distances[group], kind="stable")[:k]] for group in groups]
    )


def _build_beam_table(
    query_ids: np.ndarray, offsets: np.ndarray, *columns: np.ndarray
) -> pa.Table:
    return pa.table(
        [query_ids, *(to_list_array(column, offsets) for column in columns)],
        ["query", "nodes", "distances", "fresh"],
    )


def _compute_exact_radii(graph: NeighbourGraph, sample: DataFrame, k: int) -> DataFrame:
    """Compute ``(query, radius, n)`` by brute force, where ``radius`` covers the query's ``n`` nearest nodes.

    The sample is collected and broadcast, so its size must be bounded.
    """
    broadcast_queries = sample.sparkSession.sparkContext.broadcast(
        sample.select("query", "vector").toArrow()
    )

    def scan_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = list_array_to_matrix(batch["vector"]).astype(np.float64)
            centre = vectors.mean(axis=0)
            centred = vectors - centre
            squared_norms = np.einsum("ij,ij->i", centred, centred)
            for query, vector in zip(*broadcast_queries.value.to_pydict().values()):
                nearest = np.argsort(squared_norms - 2 * (centred @ (vector - centre)))[
                    : 2 * k
                ]
                distances = np.linalg.norm(vector - vectors[nearest], axis=1)
                yield pa.record_batch(
                    {"query": np.full(len(nearest), query), "distance": distances}
                )

    exact_neighbours = top_k_per_group(
        graph.nodes.mapInArrow(scan_batches, "query long, distance double"),
        ["query"],
        ["distance"],
        k,
    )
    return (
        exact_neighbours.where("distance > 0")
        .groupBy("query")
        .agg(F.max("distance").alias("radius"), F.count("*").alias("n"))
    )


def _compute_recall(beams: DataFrame, exact_radii: DataFrame) -> float:
    hit_count = size(
        F.filter("distances", lambda d: (d > 0) & (d <= col("radius") * (1 + 1e-12)))
    )
    n_found, n_expected = (
        beams.join(exact_radii, "query")
        .agg(F.sum(least(hit_count, "n")), F.sum("n"))
        .first()
    )
    return n_found / n_expected if n_expected else 1.0


def _build_search_results(
    graph: NeighbourGraph, queries: DataFrame, beams: DataFrame, k: int
) -> DataFrame:
    """Map nodes back to row ids and rank them; only the ``k + 1`` smallest ids per vector can reach the top ``k``."""
    first_rows = top_k_per_group(
        graph.rows.select("digest", "id").distinct(), ["digest"], ["id"], k + 1
    )
    neighbour_ids = graph.nodes.join(first_rows, "digest").select(
        "node", col("id").alias("neighbour_id")
    )
    top_entries = F.slice(
        arrays_zip(col("nodes").alias("node"), col("distances").alias("distance")),
        1,
        k + 1,
    )
    neighbours = salted_join(
        beams.select("digest", inline(top_entries)), neighbour_ids, "node", ["digest"]
    )
    pairs = salted_join(
        queries.select(col("id").alias("query_id"), "digest"),
        neighbours,
        "digest",
        ["query_id"],
    )
    distinct_pairs = (
        pairs.where(col("query_id") != col("neighbour_id"))
        .groupBy("query_id", "neighbour_id")
        .agg(F.min("distance").alias("distance"))
    )
    ranked = top_k_per_group(
        distinct_pairs, ["query_id"], ["distance", "neighbour_id"], k
    )
    return ranked.select("query_id", "rank", "neighbour_id", "distance")
