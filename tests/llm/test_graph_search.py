"""Tests for nearest-neighbour graph construction and search against a brute-force baseline."""

import math
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest

from corpusmill.core.rows import create_local_dataframe
from corpusmill.llm.graph_search import search_graph, salted_cogroup_by_block
from corpusmill.llm.neighbour_graph import build_graph
from corpusmill.llm.queries import nearest_vectors
from tests.support import collect_sorted_rows, write_table


def make_embeddings_df(spark, points):
    return create_local_dataframe(
        spark, [*enumerate(points.tolist())], "vec_id long, embedding array<double>"
    )


def test_nn_descent_and_graph_search_meet_recall_targets(spark):
    rng = np.random.default_rng(0)
    scattered_points = rng.normal(size=(1_400, 12))
    centre = rng.normal(size=12)
    points = np.vstack(
        [
            scattered_points,
            centre + 0.01 * rng.normal(size=(600, 12)),
            np.tile(scattered_points[0], (1_000, 1)),
        ]
    ).astype(np.float32)
    rows = [(7 * i, point.tolist(), "extra") for i, point in enumerate(points)]
    vectors = create_local_dataframe(
        spark, rows, "vec_id long, embedding array<float>, node string"
    )
    graph = build_graph(vectors, degree=12)
    assert graph.n_nodes == 2_000
    assert graph.fresh_links[-1] < graph.fresh_links[0] / 10

    def compute_distances(i):
        return np.linalg.norm(points.astype(float) - points[i], axis=1)

    adjacency_rows = graph.circles.where("node % 10 = 0").collect()
    assert (
        np.mean(
            [
                np.isin(
                    np.argsort(compute_distances(row.node)[:2_000])[1:11], row.others
                )
                for row in adjacency_rows
            ]
        )
        >= 0.9
    )

    results = defaultdict(list)
    for query, rank, neighbour, distance in sorted(
        collect_sorted_rows(
            search_graph(graph, vectors.where("vec_id % 20 = 0"), beam=24)
        )
    ):
        assert distance == pytest.approx(
            compute_distances(query // 7)[neighbour // 7], rel=1e-12
        )
        results[query // 7].append(neighbour // 7)
        assert rank == len(results[query // 7])
    exact = {
        i: [j for j in np.argsort(compute_distances(i), kind="stable") if j != i][:10]
        for i in range(0, 3_000, 20)
    }
    assert np.mean([np.isin(exact[i], results[i]) for i in exact if i < 2_000]) >= 0.95
    assert results[2_500] == exact[2_500] and {
        len(neighbours) for neighbours in results.values()
    } == {10}


def test_converged_nodes_retain_edges_until_graph_converges(spark):
    points = np.random.default_rng(1).random((400, 2))
    graph = build_graph(make_embeddings_df(spark, points), degree=10, tolerance=0)
    assert graph.fresh_links[-1] == 0
    adjacency_rows = sorted(graph.circles.collect())
    exact = np.sort(np.linalg.norm(points[:, None] - points, axis=2))[:, 1:6]
    np.testing.assert_allclose(
        [row.distances[:5] for row in adjacency_rows], exact, atol=1e-5
    )


def test_salting_splits_skewed_block_across_tasks(spark, as_if_huge):
    def summarize_group(group_requests, block_nodes):
        is_served = np.isin(
            np.concatenate(group_requests["nodes"].to_pylist()), block_nodes["node"]
        ).all()
        return pa.table(
            {
                "n_requests": [len(group_requests)],
                "n_held": [len(block_nodes)],
                "is_served": [is_served],
            }
        )

    requests = spark.range(3_000).selectExpr(
        "id AS query", "array(IF(id < 2900, 7, id % 5)) AS nodes"
    )
    cogrouped = salted_cogroup_by_block(
        requests, spark.range(100).toDF("node"), n_blocks=10, limit=500
    )
    tasks = cogrouped.applyInArrow(
        summarize_group, "n_requests long, n_held long, is_served boolean"
    ).toPandas()
    assert (
        len(tasks) == 6 + 5
        and tasks.n_requests.sum() == 3_000
        and tasks.n_requests.max() < 600
    )
    assert tasks.is_served.all() and set(tasks.n_held) == {10}


def test_salting_does_not_affect_search_results(spark, monkeypatch):
    vectors = make_embeddings_df(spark, np.random.default_rng(2).normal(size=(150, 4)))
    graph = build_graph(vectors)
    unsalted_rows = collect_sorted_rows(search_graph(graph, vectors, beam=16))
    monkeypatch.setattr("corpusmill.llm.graph_search.REQUEST_NUMBERS_PER_TASK", 4 * 40)
    assert (
        collect_sorted_rows(search_graph(graph, vectors, beam=16)) == unsalted_rows
        and len(unsalted_rows) == 1_500
    )


def test_handles_invalid_vectors_ties_duplicates_and_fewer_than_k_candidates(
    spark, tmp_path
):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [math.nan, 1.0],
        [math.inf, 1.0],
        [1.0, 2.0, 3.0],
    ]
    rows = [
        (0, [1.0, 1.0]),
        (5, [1.0, 2.0]),
        (5, [1.0, 2.0]),
        (3, [2.0, 1.0]),
        (100, [1.0, 1.0]),
        (9, [4.0, 5.0]),
        (None, [1.0, 1.5]),
    ]
    rows += [(200 + 100 * i, vector) for i, vector in enumerate(invalid_vectors)]
    write_table(tmp_path, "embeddings", [(*row, None) for row in rows])
    assert sorted(collect_sorted_rows(nearest_vectors(spark, str(tmp_path)))) == [
        (0, 1, 100, 0.0),
        (0, 2, 3, 1.0),
        (0, 3, 5, 1.0),
        (0, 4, 9, 5.0),
        (100, 1, 0, 0.0),
        (100, 2, 3, 1.0),
        (100, 3, 5, 1.0),
        (100, 4, 9, 5.0),
    ]


def test_vectors_of_different_dimensions_are_searched_separately(spark, tmp_path):
    rows = [(0, [1.0]), (1, [3.0]), (2, [4.0]), (100, [1.0, 1.0]), (101, [4.0, 5.0])]
    write_table(tmp_path, "embeddings", [(*row, None) for row in rows])
    assert sorted(collect_sorted_rows(nearest_vectors(spark, str(tmp_path)))) == [
        (0, 1, 1, 2.0),
        (0, 2, 2, 3.0),
        (100, 1, 101, 5.0),
    ]


@pytest.mark.parametrize("rows", [[], [(0, [1.0], None)]])
def test_empty_or_single_vector_input_returns_no_rows(spark, tmp_path, rows):
    write_table(tmp_path, "embeddings", rows)
    assert nearest_vectors(spark, str(tmp_path)).isEmpty()
