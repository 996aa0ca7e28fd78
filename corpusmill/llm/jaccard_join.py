"""Exact Jaccard similarity self-join on word shingles, pruned using set relations (based on Wang et al. 2017).

*Incremental overlap computation.* Each set is assigned to a highly similar *leader* and stored as a delta from it;
sets with the same leader form a *cluster*. Candidates are generated once per cluster, and a member's overlap with
another set is the leader's overlap adjusted by the delta. Members are also bucketed into *rings* by their distance
from the leader. Jaccard distance satisfies the triangle inequality, so inner rings are linked without any
comparison, and the cost of a large group of near-duplicates is linear in its size.

*Index block skipping.* Similar sets share one of their rarest shingles (prefix filtering). Each such shingle's
posting list is split into blocks by set size and by the shingle's position in the set, and a probe skips every
block whose positions leave too few shingles to reach the threshold.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_except,
    ceil,
    coalesce,
    col,
    collect_list,
    desc,
    explode,
    floor,
    greatest,
    length,
    lit,
    log,
    pmod,
    posexplode,
    sequence,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)

from corpusmill.core.joins import broadcast_if_small, salted_join
from corpusmill.core.ragged import flatten, offsets_to_row_indices
from corpusmill.core.ranking import top_k_per_group
from corpusmill.core.scratch import materialize, releasing_shuffles
from corpusmill.llm.shingle_sets import shingle_sets
from corpusmill.llm.words import sanitize_text
from corpusmill.operators.events.components import connected_components

# Number of rings spanning the maximum distance between linked sets; a cluster's radius is twice that distance.
N_RINGS = 10
N_ANCHORS = 4
ENTRIES_PER_INDEX_PART = 256
SETS_PER_TILE = 512
DELTAS_PER_TILE = 100_000
_MATRIX_COLUMNS = 4096


def jaccard_join(
    docs: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    width: int = 5,
    threshold: float = 0.75,
    count_links: bool = True,
) -> DataFrame:
    """Return ``(key, n_shingles, component_id, n_links)`` for each value of the integer column ``key``.

    Each document is represented by its distinct shingles of ``width`` words, compared as 64-bit hashes. Words are
    split on ASCII whitespace, and only A to Z are lowercased. A shorter text yields a single shingle. Two documents
    are linked if their Jaccard similarity is at least ``threshold``. ``n_links`` is the number of linked documents,
    and ``component_id`` is the smallest key in the connected component. If ``count_links`` is false, ``n_links`` is
    omitted and sets already connected through their leader are not compared.

    Text that is null or has no words has no shingles or links. Rows with a null key are dropped. Rows with the same
    key are treated as one document, using their largest shingle set. Other columns are ignored.
    """
    if not 0 < threshold < 1:
        raise ValueError("the threshold must lie between 0 and 1")
    ratio = Fraction(threshold).limit_denominator(10_000)
    texts = docs.select(
        col(key).cast("long").alias("doc_id"), sanitize_text(text).alias("text")
    ).dropna(subset="doc_id")
    with releasing_shuffles(docs.sparkSession):
        sets = shingle_sets(texts, width, ratio)
        clusters = materialize(_assign_clusters(sets.joinable, ratio), "families")
        rings = materialize(_summarize_rings(clusters, ratio), "rings")
        tile_pairs = materialize(
            _find_candidate_tile_pairs(
                _find_candidate_cluster_pairs(clusters, ratio), rings, count_links
            ),
            "tiles",
        )
        sets_with_rings = salted_join(clusters, rings, "leader", ["set_id"])
        verified_links = _compared_links(
            tile_pairs, sets_with_rings, sets.joinable, ratio
        )
        links = materialize(
            _infer_implied_links(sets_with_rings).unionByName(verified_links), "links"
        )
        components = connected_components(links.select("set_id", "partner")).toDF(
            "set_id", "component_id"
        )
        link_counts = links.groupBy("set_id").agg(F.sum("n_links").alias("n_links"))
        linked_sets = materialize(components.join(link_counts, "set_id"), "linked")
    result = salted_join(
        sets.members, linked_sets, "set_id", ["doc_id"], "left"
    ).select(
        col("doc_id").alias(key),
        col("size").alias("n_shingles"),
        coalesce("component_id", "set_id").alias("component_id"),
        (coalesce("n_links", lit(0)) + col("copies") - 1).alias("n_links"),
    )
    return result if count_links else result.drop("n_links")


def drop_near_duplicates(
    docs: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    width: int = 5,
    threshold: float = 0.75,
) -> DataFrame:
    """Deduplicate ``docs``, keeping the row with the smallest key in each :func:`jaccard_join` component.

    For duplicate keys, the row with the longest text is kept. Rows with a null key are kept without being compared.
    """
    components = jaccard_join(
        docs, key, text, width, threshold, count_links=False
    ).toDF("id", "size", "component_id")
    rows = docs.select(col(key).cast("long").alias("id"), struct("*").alias("row"))
    near_duplicates = components.filter(col("id") != col("component_id")).select(
        "id", lit(False).alias("stays")
    )
    key_counts = rows.dropna(subset="id").groupBy("id").count()
    duplicate_keys = key_counts.filter("count > 1").select(
        "id", lit(True).alias("stays")
    )
    flagged_keys = materialize(
        near_duplicates.unionByName(duplicate_keys)
        .groupBy("id")
        .agg(F.min("stays").alias("stays")),
        "copies",
    )
    deduplicated = rows.join(
        broadcast_if_small(flagged_keys.select("id")), "id", "left_anti"
    )
    if not flagged_keys.filter("stays").isEmpty():
        duplicate_key_rows = rows.join(
            broadcast_if_small(flagged_keys.filter("stays")), "id", "left_semi"
        )
        longest_first = [length(col("row")[text]).desc(), col("row")[text]]
        deduplicated = deduplicated.unionByName(
            top_k_per_group(duplicate_key_rows, ["id"], longest_first, 1).drop("rank")
        )
    return deduplicated.select("row.*")


def _assign_clusters(sets: DataFrame, ratio: Fraction) -> DataFrame:
    """Assign each set a ``leader``, and compute its ``ring`` and delta relative to the leader's shared shingles.

    Similar sets tend to have the same smallest hashes, which are used as anchors. The most central set per anchor
    is a candidate leader for the others. A set that is too far from every candidate becomes its own leader.
    """
    anchors = explode(F.slice(sort_array("shared"), 1, N_ANCHORS)).alias("anchor")
    set_anchors = materialize(sets.select("set_id", "centrality", anchors), "anchors")
    most_central = F.max(struct("centrality", col("set_id").alias("leader"))).alias(
        "best"
    )
    leaders = set_anchors.groupBy("anchor").agg(most_central)
    candidates = salted_join(set_anchors, leaders, "anchor", ["set_id"]).select(
        "set_id", "best.*"
    )
    self_candidates = sets.select(
        "set_id", lit(0.0).alias("centrality"), col("set_id").alias("leader")
    )
    candidates = (
        candidates.unionByName(self_candidates)
        .groupBy("set_id", "leader")
        .agg(F.max("centrality").alias("merit"))
    )
    candidates = materialize(candidates, "offers")

    is_self = col("leader") == col("set_id")
    other_candidates = salted_join(
        candidates.filter(~is_self), _select_leader_shingles(sets), "leader", ["set_id"]
    )
    pairs = other_candidates.unionByName(
        candidates.filter(is_self), allowMissingColumns=True
    ).join(sets.hint("merge"), "set_id")
    base = coalesce("base", "shared")
    added = array_except("shared", base)
    removed = array_except(base, "shared")
    deltas = pairs.withColumns({"added": added, "removed": removed})
    union_size = col("size") + size("removed")
    scaled_difference = (
        (union_size - size("shared") + size("added")) * N_RINGS * ratio.denominator
    )
    ring = ceil(
        scaled_difference / (union_size * (ratio.denominator - ratio.numerator))
    )
    within_radius = deltas.withColumn("ring", ring).filter(col("ring") <= 2 * N_RINGS)
    min_overlap = ceil(col("size") * ratio.numerator / ratio.denominator)
    prefix = F.slice(
        "shared", 1, greatest(size("shared") - min_overlap + 1, lit(0)).cast("int")
    )
    return top_k_per_group(
        within_radius, ["set_id"], [desc("merit"), desc("leader")], 1
    ).select(
        "set_id",
        "copies",
        "size",
        "leader",
        "ring",
        "added",
        "removed",
        size("shared").alias("n_shared"),
        prefix.alias("prefix"),
    )


def _select_leader_shingles(sets: DataFrame) -> DataFrame:
    return sets.select(col("set_id").alias("leader"), col("shared").alias("base"))


def _reach(max_overlap: Column, ratio: Fraction) -> Column:
    """Return the maximum size of a matching set, given an overlap of at most ``max_overlap`` shingles."""
    return floor(
        max_overlap.cast("long")
        * (ratio.numerator + ratio.denominator)
        / ratio.numerator
    ) - col("size")


def _passes_length_filter(left: Column, right: Column) -> Column:
    return (left["size"] <= right["reach"]) & (right["size"] <= left["reach"])


def _find_candidate_cluster_pairs(clusters: DataFrame, ratio: Fraction) -> DataFrame:
    """Return ``(leader, other)`` for cluster pairs that share a prefix shingle and pass the positional filter."""
    postings = clusters.select(
        "leader", "size", "n_shared", posexplode("prefix").alias("position", "shingle")
    )
    entries = postings.groupBy("shingle", "leader").agg(
        F.min("size").alias("size"),
        F.max(_reach(col("n_shared") - col("position"), ratio)).alias("reach"),
    )
    entries = materialize(entries, "entries")
    entry_counts = entries.groupBy("shingle").count().filter("count > 1")
    part_counts = entry_counts.select(
        "shingle", ceil(col("count") / ENTRIES_PER_INDEX_PART).alias("n_parts")
    )
    index = salted_join(entries, part_counts, "shingle", ["leader"]).withColumn(
        "entry", struct("leader", "size", "reach")
    )

    part = pmod(xxhash64("leader"), "n_parts").alias("part")
    blocks = index.groupBy(
        "shingle", part, floor(log(1.1, "size")), floor(log(1.1, "reach"))
    ).agg(
        struct(F.min("size").alias("size"), F.max("reach").alias("reach")).alias(
            "header"
        ),
        collect_list("entry").alias("entries"),
    )
    probes = index.select(
        "shingle", "entry", _explode_range(col("n_parts")).alias("part")
    )
    probe = col("entry")
    matched_blocks = probes.join(blocks, ["shingle", "part"]).filter(
        _passes_length_filter(probe, col("header"))
    )
    matches = F.filter(
        "entries",
        lambda entry: (entry["leader"] > probe["leader"])
        & _passes_length_filter(probe, entry),
    )
    return materialize(
        matched_blocks.select(
            "entry.leader", explode(matches["leader"]).alias("other")
        ).distinct(),
        "candidates",
    )


def _summarize_rings(clusters: DataFrame, ratio: Fraction) -> DataFrame:
    """Return ``(leader, rings)`` with statistics and a tile count for each non-empty ring, innermost first."""
    n_tiles = greatest(
        F.count("*") / SETS_PER_TILE,
        F.sum(size("added") + size("removed")) / DELTAS_PER_TILE,
    )
    rings = clusters.groupBy("leader", "ring").agg(
        F.min("set_id").alias("first"),
        F.count("*").alias("n_sets"),
        F.sum("copies").alias("copies"),
        F.min("size").alias("size"),
        F.max(_reach(col("n_shared"), ratio)).alias("reach"),
        ceil(n_tiles).alias("n_tiles"),
    )
    return rings.groupBy("leader").agg(
        sort_array(collect_list(struct(*rings.columns[1:]))).alias("rings")
    )


def _infer_implied_links(placed: DataFrame) -> DataFrame:
    """Return ``(set_id, partner, n_links)`` for intra-cluster links implied by the triangle inequality."""
    linked_rings = F.filter(
        "rings", lambda other: other["ring"] + col("ring") <= N_RINGS
    )
    own_copies = when(2 * col("ring") <= N_RINGS, col("copies")).otherwise(0)
    n_links = aggregate(
        linked_rings["copies"], -own_copies, lambda acc, copies: acc + copies
    )
    links = placed.select(
        "set_id", col("rings")[0]["first"].alias("partner"), n_links.alias("n_links")
    )
    return links.filter("n_links > 0")


def _find_candidate_tile_pairs(
    candidates: DataFrame, rings: DataFrame, count_links: bool
) -> DataFrame:
    """Return the ``(left, right)`` tile pairs that need comparing: their links are neither implied nor pruned."""
    other_rings = rings.toDF("other", "other_rings")
    inter_cluster = salted_join(candidates, rings, "leader", ["other"])
    inter_cluster = salted_join(
        inter_cluster, other_rings, "other", ["leader"], keys=candidates
    )
    intra_cluster = rings.withColumns(
        {"other": col("leader"), "other_rings": col("rings")}
    )
    pairs = (
        inter_cluster.unionByName(intra_cluster)
        .withColumn("a", explode("rings"))
        .withColumn("b", explode("other_rings"))
    )

    a, b = col("a"), col("b")
    same_cluster = col("leader") == col("other")
    same_ring = same_cluster & (a["ring"] == b["ring"])
    needs_comparison = (a["ring"] + b["ring"] > N_RINGS) & (
        (a["ring"] < b["ring"]) | (same_ring & (a["n_sets"] > 1))
    )
    if not count_links:
        needs_comparison &= col("rings")[0]["ring"] + b["ring"] > N_RINGS
    left_tiles = pairs.filter(
        _passes_length_filter(a, b) & (~same_cluster | needs_comparison)
    ).withColumn("i", _explode_range(a["n_tiles"]))
    tile_pairs = left_tiles.repartition("leader", "other", "a", "b", "i").withColumn(
        "j", _explode_range(b["n_tiles"])
    )
    return tile_pairs.filter(~same_ring | (col("i") <= col("j"))).select(
        _make_tile_key("leader", a["ring"], col("i")).alias("left"),
        _make_tile_key("other", b["ring"], col("j")).alias("right"),
    )


def _explode_range(count: Column) -> Column:
    return explode(sequence(lit(0), count - 1))


def _make_tile_key(leader_col: str, ring: Column, tile_index: Column) -> Column:
    return struct(
        col(leader_col).alias("leader"), ring.alias("ring"), tile_index.alias("number")
    )


def _compared_links(
    pairs: DataFrame, placed: DataFrame, sets: DataFrame, ratio: Fraction
) -> DataFrame:
    """Compare each tile pair and return one ``(set_id, partner, n_links)`` row per linked set, not per link."""
    n_tiles = F.filter("rings", lambda ring: ring["ring"] == col("ring"))[0]["n_tiles"]
    tile_key = _make_tile_key(
        "leader", col("ring"), pmod(xxhash64("set_id"), n_tiles)
    ).alias("tile")
    members = collect_list(
        struct("set_id", "copies", "size", "added", "removed")
    ).alias("members")
    required_tiles = pairs.select(
        explode(array("left", "right")).alias("tile")
    ).distinct()
    tile_members = materialize(
        placed.groupBy("leader", tile_key)
        .agg(members)
        .join(required_tiles, "tile", "left_semi"),
        "members",
    )
    tiles = salted_join(
        tile_members, _select_leader_shingles(sets), "leader", ["tile"]
    ).select("tile", struct("base", "members"))
    tiles = materialize(tiles.toDF("tile", "content"), "contents")
    joined_pairs = salted_join(
        pairs, tiles.toDF("left", "left_tile"), "left", ["right"]
    )
    joined_pairs = salted_join(
        joined_pairs, tiles.toDF("right", "right_tile"), "right", ["left"], keys=pairs
    )
    return joined_pairs.select("left_tile", "right_tile").mapInArrow(
        partial(_compare_tiles, ratio), "set_id long, partner long, n_links long"
    )


@dataclass(frozen=True)
class _Tile:
    """Sets delta-encoded against their leader's shingles: set ``owners[i]`` adds or removes ``changed[i]``."""

    base: np.ndarray
    ids: np.ndarray
    copies: np.ndarray
    sizes: np.ndarray
    changed: np.ndarray
    owners: np.ndarray
    signs: np.ndarray

    @classmethod
    def read(cls, tile: pa.StructScalar) -> "_Tile":
        members = tile["members"].values
        (added, added_offsets), (removed, removed_offsets) = (
            flatten(members.field(n)) for n in ("added", "removed")
        )
        return cls(
            tile["base"].values.to_numpy(),
            *(members.field(name).to_numpy() for name in ("set_id", "copies", "size")),
            np.concatenate([added, removed]),
            np.concatenate(
                [
                    offsets_to_row_indices(added_offsets),
                    offsets_to_row_indices(removed_offsets),
                ]
            ),
            np.repeat([1, -1], [len(added), len(removed)]),
        )

    def overlaps(self, other: "_Tile") -> np.ndarray:
        """Compute pairwise intersection sizes between two tiles by applying deltas to their leaders' overlap."""
        leader_overlap = len(np.intersect1d(self.base, other.base, assume_unique=True))
        overlaps = (
            leader_overlap + self._gain(other.base)[:, None] + other._gain(self.base)
        )
        common_changes = np.intersect1d(self.changed, other.changed)
        for start in range(0, len(common_changes), _MATRIX_COLUMNS):
            columns = common_changes[start : start + _MATRIX_COLUMNS]
            overlaps = overlaps + self._changes(columns) @ other._changes(columns).T
        return overlaps.astype(np.int64)

    def _gain(self, shingles: np.ndarray) -> np.ndarray:
        return np.bincount(
            self.owners, self.signs * np.isin(self.changed, shingles), len(self.ids)
        )

    def _changes(self, shingles: np.ndarray) -> np.ndarray:
        matrix = np.zeros((len(self.ids), len(shingles)), np.float32)
        mask = np.isin(self.changed, shingles)
        matrix[self.owners[mask], np.searchsorted(shingles, self.changed[mask])] = (
            self.signs[mask]
        )
        return matrix


def _compare_tiles(
    ratio: Fraction, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for left, right in zip(
            map(_Tile.read, batch["left_tile"]), map(_Tile.read, batch["right_tile"])
        ):
            overlaps = left.overlaps(right)
            union_sizes = left.sizes[:, None] + right.sizes - overlaps
            adjacency = (
                overlaps * ratio.denominator >= union_sizes * ratio.numerator
            ) & (left.ids[:, None] != right.ids)
            left_roots, right_roots = _find_component_ids(
                adjacency, left.ids, right.ids
            )
            yield _build_link_batch(left.ids, left_roots, adjacency @ right.copies)
            # Avoid double counting: when a tile is compared with itself, the left side already counted its links.
            tiles_differ = left.ids[0] != right.ids[0]
            right_link_counts = left.copies @ adjacency
            yield _build_link_batch(
                right.ids, right_roots, right_link_counts, tiles_differ
            )


def _build_link_batch(
    ids: np.ndarray, partners: np.ndarray, n_links: np.ndarray, counted: bool = True
) -> pa.RecordBatch:
    return pa.record_batch(
        {"set_id": ids, "partner": partners, "n_links": n_links * counted}
    ).filter(n_links > 0)


def _find_component_ids(
    adjacency: np.ndarray, left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Label each row and column of a bipartite adjacency matrix with the smallest ID in its connected component."""
    while True:
        next_left = np.minimum(
            left, np.where(adjacency, right, left[:, None]).min(axis=1)
        )
        next_right = np.minimum(
            right, np.where(adjacency, next_left[:, None], right).min(axis=0)
        )
        if (next_right == right).all():
            return next_left, right
        left, right = next_left, next_right
