"""Approximate nearest-neighbour search by cosine similarity, at a near-constant cost per word.

Words are compared only within *cells*, candidate buckets of bounded size. Random-hyperplane locality-sensitive
hashing (LSH) first assigns each word to a fixed number of cells. Refinement steps then build a cell from each word's
top matches to compare neighbours of neighbours, until recall against the exact neighbours of a sample meets the target.
"""

import logging
import math
from collections.abc import Iterator
from itertools import count, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    arrow_udf,
    avg,
    broadcast,
    col,
    collect_list,
    count_if,
    desc,
    explode,
    expr,
    floor,
    least,
    lit,
    pmod,
    posexplode,
    sort_array,
    xxhash64,
)

from corpusmill.core.joins import LookupTable, salted_join
from corpusmill.core.ragged import (
    list_array_to_matrix,
    flatten,
    matrix_to_list_array,
    concat_ranges,
    find_run_offsets,
)
from corpusmill.core.ranking import add_row_numbers, top_k_per_group
from corpusmill.core.rows import create_local_dataframe
from corpusmill.core.scratch import IterationCheckpointer, materialize

PROBES = 6
WORDS_PER_CELL = 128
RECALL_SAMPLE_SIZE = 500
TILE_ROWS = 2_000
CELL_MEMBERS_PER_TASK = 100_000
# If a refinement step improves recall by less than this, the search continues with longer candidate lists.
MIN_GAIN = 0.01
_MATCHES_SCHEMA = "id long, other long, cosine double"

log = logging.getLogger(__name__)


def nearest_neighbours(
    unit_vectors: DataFrame, k: int = 10, target_recall: float = 0.95
) -> DataFrame:
    """Return ``(word, rank, neighbour, cosine)`` for each word's approximate ``k`` nearest neighbours.

    Expects ``(word, vector)`` rows of unit length. Reported cosines are exact, and ties are broken by neighbour.
    """
    words = add_row_numbers(unit_vectors, ["word"], "id")
    n_words = words.count()
    matches = create_local_dataframe(unit_vectors.sparkSession, [], _MATCHES_SCHEMA)
    if n_words > 1:
        matches = _search(words, n_words, min(k, n_words - 1), target_recall)
    vocabulary = words.select("id", "word")
    neighbours = LookupTable(vocabulary.toDF("other", "neighbour"), "other").join(
        _top_k_matches(matches, k).join(vocabulary, "id")
    )
    return neighbours.select("word", "rank", "neighbour", "cosine")


def _search(words: DataFrame, n_words: int, k: int, target_recall: float) -> DataFrame:
    thresholds = materialize(_exact_kth_cosines(words, k), "bars")
    checkpointer = IterationCheckpointer("matches")
    matches = create_local_dataframe(words.sparkSession, [], _MATCHES_SCHEMA)
    n_candidates = k
    recall = 0.0
    stalled = True
    for step in count():
        if stalled:
            n_candidates, cell_size = 2 * n_candidates, max(
                WORDS_PER_CELL, 4 * n_candidates
            )
            cells = _build_lsh_cells(words, n_words, cell_size, seed=step)
            n_memberships = PROBES * n_words
        else:
            cells = _build_neighbour_cells(matches, 2 * n_candidates)
            n_memberships = 2 * n_candidates * n_words
        candidates = _compare_within(cells, words, n_memberships, n_candidates).union(
            matches
        )
        deduplicated = candidates.repartition("id").dropDuplicates(["id", "other"])
        matches = checkpointer.advance(
            _top_k_matches(deduplicated, n_candidates).drop("rank")
        )
        hit_counts = (
            matches.join(broadcast(thresholds), "id")
            .groupBy("id")
            .agg(count_if(expr("cosine >= bar")).alias("n"))
        )
        previous_recall = recall
        recall = hit_counts.agg(avg(least("n", lit(k))) / k).first()[0]
        log.info("lists of %d words have a recall of %.3f", n_candidates, recall)
        if recall >= target_recall:
            return matches
        stalled = not stalled and recall - previous_recall < MIN_GAIN


def _build_lsh_cells(words: DataFrame, n_words: int, size: int, seed: int) -> DataFrame:
    """For each probe, sort words by random-hyperplane signature and split them into evenly sized ``members`` lists."""

    @arrow_udf("array<long>")
    def compute_signatures(vectors: pa.Array) -> pa.Array:
        matrix = list_array_to_matrix(vectors)
        hyperplanes = np.random.default_rng(seed).normal(
            size=(matrix.shape[1], PROBES * 64)
        )
        return matrix_to_list_array(
            np.packbits(matrix @ hyperplanes > 0, axis=1).view(np.int64)
        )

    signatures = words.select(
        "id", posexplode(compute_signatures("vector")).alias("probe", "signature")
    )
    ranked = add_row_numbers(
        materialize(signatures, "signatures"), ["probe", "signature", "id"], "place"
    )
    cell_id = floor(col("place") % n_words / n_words * math.ceil(n_words / size))
    return (
        ranked.groupBy("probe", cell_id)
        .agg(collect_list("id").alias("members"))
        .select("members")
    )


def _build_neighbour_cells(matches: DataFrame, size: int) -> DataFrame:
    """Build one cell per word, containing the word and its top ``size`` forward or reverse neighbours."""
    symmetric_pairs = matches.union(matches.select("other", "id", "cosine")).groupBy(
        "id", "other"
    )
    nearest = _top_k_matches(symmetric_pairs.agg(F.max("cosine").alias("cosine")), size)
    return (
        nearest.groupBy("id")
        .agg(array_append(collect_list("other"), col("id")).alias("members"))
        .drop("id")
    )


def _compare_within(
    cells: DataFrame, words: DataFrame, n_seats: int, k: int
) -> DataFrame:
    """Compare words within each cell and return each word's top ``k`` matches per task.

    ``n_seats`` is the estimated total number of cell memberships. A vector is sent once to each task that needs it.
    """
    n_tasks = max(
        math.ceil(n_seats / CELL_MEMBERS_PER_TASK),
        words.sparkSession.sparkContext.defaultParallelism,
    )
    task_id = pmod(xxhash64(sort_array("members")), lit(n_tasks)).cast("int")
    task_cells = materialize(cells.withColumn("task", task_id), "cells")
    required_ids = task_cells.select(
        col("task").alias("task"), explode("members").alias("id")
    ).distinct()
    vectors = salted_join(required_ids, words.drop("word"), "id", ["task"])
    task_cells, vectors = (
        df.repartitionById(n_tasks, col("task")).groupBy("task")
        for df in (task_cells, vectors)
    )
    return task_cells.cogroup(vectors).applyInArrow(
        lambda left, right: _match_cells(left, right, k), _MATCHES_SCHEMA
    )


def _match_cells(cells: pa.Table, words: pa.Table, k: int) -> pa.Table:
    words = words.sort_by("id")
    ids = words["id"].to_numpy()
    vectors = list_array_to_matrix(words["vector"])
    members, offsets = flatten(cells["members"])
    members = np.searchsorted(ids, members)
    candidates = []
    # Pruning threshold per word: the highest k-th best cosine of any cell processed so far.
    thresholds = np.full(len(ids), -np.inf)
    for start, end in pairwise(offsets):
        cell = np.sort(members[start:end])
        cosines = _cosines(vectors[cell], vectors[cell], cell[:, None] == cell)
        top_k = np.argsort(-cosines, axis=1, kind="stable")[:, :k]
        cosines = np.take_along_axis(cosines, top_k, axis=1)
        rows, cols = np.nonzero(cosines > thresholds[cell, None])
        candidates.append(
            (cell[rows] * len(ids) + cell[top_k[rows, cols]], cosines[rows, cols])
        )
        thresholds[cell] = np.maximum(thresholds[cell], cosines[:, -1])
    pairs, cosines = map(np.concatenate, zip(*candidates))
    pairs, first_indices = np.unique(pairs, return_index=True)
    (left, right), cosines = np.divmod(pairs, len(ids)), cosines[first_indices]
    selected = np.lexsort((-cosines, left))[
        concat_ranges(0, np.diff(find_run_offsets(left))) < k
    ]
    return pa.table(
        {
            "id": ids[left[selected]],
            "other": ids[right[selected]],
            "cosine": cosines[selected],
        }
    )


def _exact_kth_cosines(words: DataFrame, k: int) -> DataFrame:
    """Return ``(id, bar)``: the cosine of each sampled word's exact ``k``-th neighbour, from one brute-force pass."""
    sample = words.orderBy(xxhash64("word"), "id").limit(RECALL_SAMPLE_SIZE).toArrow()
    ids = sample["id"].to_numpy()
    vectors = list_array_to_matrix(sample["vector"])

    def find_top_k_per_tile(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for tile in (
            batch.slice(start, TILE_ROWS)
            for batch in batches
            for start in range(0, len(batch), TILE_ROWS)
        ):
            candidate_ids = tile["id"].to_numpy()
            cosines = _cosines(
                vectors,
                list_array_to_matrix(tile["vector"]),
                ids[:, None] == candidate_ids,
            )
            top_k = np.argsort(-cosines, axis=1)[:, :k]
            yield pa.record_batch(
                {
                    "id": ids.repeat(top_k.shape[1]),
                    "other": candidate_ids[top_k].ravel(),
                    "cosine": np.take_along_axis(cosines, top_k, axis=1).ravel(),
                }
            )

    return (
        _top_k_matches(words.mapInArrow(find_top_k_per_tile, _MATCHES_SCHEMA), k)
        .groupBy("id")
        .agg((F.min("cosine") - 1e-9).alias("bar"))
    )


def _cosines(
    left: np.ndarray, right: np.ndarray, is_same_word: np.ndarray
) -> np.ndarray:
    # Round so that identical vectors tie exactly, regardless of their position in the matrix product.
    return np.where(is_same_word, -np.inf, (left @ right.T).round(12))


def _top_k_matches(matches: DataFrame, k: int) -> DataFrame:
    return top_k_per_group(matches, ["id"], [desc("cosine"), "other"], k)
