"""Connected components of an undirected graph."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, count, explode

from corpusmill.core.joins import LookupTable
from corpusmill.core.scratch import IterationCheckpointer, materialize

MERGED_EDGES = 1_000_000


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``(node, component)`` for each node in the two-column ``edges``; a component's ID is its smallest node.

    Each iteration (based on Kiveris et al. 2014) shortcuts every edge by one hop towards smaller nodes, then
    merges edges that share a node. Components converge to stars in a number of iterations that grows with the
    logarithm of their size, not with their diameter. A map-side merge before the shuffle reduces a high-degree node
    to one edge per task. Each iteration is checkpointed, so losing an executor recomputes at most one iteration.
    """
    checkpointer = IterationCheckpointer("edges")
    current_edges = checkpointer.advance(_merge_edges(edges.toDF("node", "parent")))
    while not _is_star_forest(current_edges):
        current_edges = checkpointer.advance(
            _merge_edges(_shortcut_edges(current_edges))
        )
    roots = current_edges.select(col("parent").alias("node"), "parent")
    return (
        current_edges.unionByName(roots)
        .distinct()
        .withColumnRenamed("parent", "component")
    )


def describe_components(edges: DataFrame) -> DataFrame:
    """Return ``(node, component, component_size, degree)`` for a graph that lists each edge once."""
    materialized_edges = materialize(edges, "edges")
    degrees = (
        materialized_edges.select(
            explode(array(*materialized_edges.columns)).alias("node")
        )
        .groupBy("node")
        .agg(count("*").alias("degree"))
    )
    members = materialize(
        connected_components(materialized_edges).join(degrees, "node"), "members"
    )
    sizes = members.groupBy("component").agg(count("*").alias("component_size"))
    with_sizes = LookupTable(sizes, "component", frequency="component_size").join(
        members
    )
    return with_sizes.select("node", "component", "component_size", "degree")


def _shortcut_edges(edges: DataFrame) -> DataFrame:
    """Replace each edge's parent with that parent's smallest parent, if it has one (pointer jumping)."""
    min_parents = edges.groupBy(col("node").alias("via")).agg(
        F.min("parent").alias("lowest")
    )
    joined = LookupTable(min_parents, "via").join(
        edges.withColumnRenamed("parent", "via"), "left"
    )
    return joined.select("node", coalesce("lowest", "via").alias("parent"))


def _merge_edges(edges: DataFrame) -> DataFrame:
    """Merge edges so that each points from a node to a smaller ``parent``, preserving connectivity."""
    partitioned = (
        edges.mapInArrow(_merge_edge_batches, edges.schema)
        .repartition("node")
        .sortWithinPartitions("node")
    )
    return partitioned.mapInArrow(_merge_edge_batches, edges.schema)


def _is_star_forest(edges: DataFrame) -> bool:
    """Check whether every node has a single parent, treating each parent as its own parent."""
    node_parents = edges.select(
        explode(array("node", "parent")).alias("node"), "parent"
    )
    return (
        node_parents.groupBy("node")
        .agg((F.min("parent") != F.max("parent")).alias("torn"))
        .filter("torn")
        .isEmpty()
    )


def _merge_edge_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Merge edges into stars in chunks of bounded size.

    The last node's edge is carried over to the next chunk, which may contain more edges for that node.
    """
    buffer = []
    for batch in batches:
        buffer.append(batch)
        if sum(map(len, buffer)) >= MERGED_EDGES:
            star_edges = _to_star_edges(pa.Table.from_batches(buffer))
            is_last_node = pc.equal(star_edges["node"], batch["node"][-1])
            yield from star_edges.filter(pc.invert(is_last_node)).to_batches()
            buffer = star_edges.filter(is_last_node).to_batches()
    if buffer:
        yield from _to_star_edges(pa.Table.from_batches(buffer)).to_batches()


def _to_star_edges(edges: pa.Table) -> pa.Table:
    """Link every node to the smallest node of its component within ``edges``, using union-find."""
    nodes = (
        pa.chunked_array(
            edges["node"].chunks + edges["parent"].chunks, edges["node"].type
        )
        .unique()
        .sort()
    )
    left, right = (pc.index_in(column, nodes).to_numpy() for column in edges.columns)
    root = np.arange(len(nodes))
    while (root[left] != root[right]).any():
        np.minimum.at(
            root,
            np.maximum(root[left], root[right]),
            np.minimum(root[left], root[right]),
        )
        while (root != root[root]).any():
            root = root[root]
    # Keep a self-loop when it is the node's only edge, so that the node is not dropped.
    keep_mask = (root != np.arange(len(nodes))) | (
        np.bincount(root, minlength=len(nodes)) == 1
    )
    return pa.table(
        [nodes.filter(keep_mask), nodes.take(root[keep_mask])], schema=edges.schema
    )
