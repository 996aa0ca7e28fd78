"""Test product quantization against brute-force k-means, which compares every subvector with every centroid."""

import hashlib
import math
import random
from collections import Counter
from itertools import product

import numpy as np
import pytest

from corpusmill.core.rows import create_local_dataframe
from corpusmill.llm.hilbert_blocks import (
    Blocks,
    compute_hilbert_indices,
    compute_hilbert_keys,
)
from corpusmill.llm.queries import quantize_embeddings
from corpusmill.llm.vector_codes import Codebooks, fit_codebooks
from corpusmill.sources.tables import SCHEMAS, read_table
from tests.llm.samples import CONFLICTING_COLUMNS
from tests.support import assert_same_rows, evaluate, collect_sorted_rows, write_table


def reference_codes(rows):
    """Compute the expected query output for embedding rows using Python's arbitrary-precision integers."""
    valid_rows = [
        row
        for row in rows
        if row[1] is not None
        and all(x is not None and math.isfinite(x) for x in row[1])
    ]
    valid_rows.sort(key=lambda row: (row[0] is None, row[0] or 0, row[1]))
    subspace_dim = math.ceil(max(len(row[1]) for row in valid_rows) / 8)
    int_vectors = [
        [math.floor(4096 * x) for x in row[1]] + [0] * 8 * subspace_dim
        for row in valid_rows
    ]

    def find_nearest_centroid(point, codebook):
        return min(
            (sum((x - y) ** 2 for x, y in zip(point, centroid)), i)
            for i, centroid in enumerate(codebook)
        )

    codebook_values, assignments = [], []
    for subspace in range(8):
        points = [
            vector[subspace * subspace_dim : (subspace + 1) * subspace_dim]
            for vector in int_vectors
        ]
        codebook = points[:16]
        for _ in range(6):
            clusters = [[] for _ in codebook]
            for point in points:
                clusters[find_nearest_centroid(point, codebook)[1]].append(point)
            codebook = [
                [sum(xs) // len(xs) for xs in zip(*cluster)] or old
                for cluster, old in zip(clusters, codebook)
            ]
        codebook_values += [str(x) for centroid in codebook for x in centroid]
        assignments.append([find_nearest_centroid(point, codebook) for point in points])

    digest = hashlib.sha256(",".join(codebook_values).encode()).hexdigest()
    error_by_label = Counter()
    encoded_rows = []
    for row, matches in zip(valid_rows, zip(*assignments)):
        encoded_rows.append(
            (
                row,
                bytes(index for _, index in matches).hex(),
                sum(error for error, _ in matches),
            )
        )
        error_by_label[row[2]] += encoded_rows[-1][2]
    return [
        (row[0], code, error, error_by_label[row[2]], digest)
        for row, code, error in encoded_rows
    ]


def assert_query_matches_reference(spark, data_dir):
    expected = reference_codes(read_table(spark, str(data_dir), "embeddings").collect())
    assert_same_rows(
        collect_sorted_rows(quantize_embeddings(spark, str(data_dir))), expected
    )


def test_query_matches_brute_force_k_means(spark, small_tables):
    assert_query_matches_reference(spark, small_tables)


@pytest.mark.usefixtures("as_if_huge")
def test_handles_ties_duplicates_nulls_and_variable_lengths(spark, tmp_path):
    rng = random.Random(0)
    grid = [[rng.randint(-3, 3) / 4096 for _ in range(14)] for _ in range(600)]
    edge_cases = [
        None,
        [],
        [0.5],
        [None] * 14,
        [math.nan] * 14,
        [1.0, -math.inf],
        [-1e-9] * 14,
        [20_000.0] * 14,
    ]
    vectors = [grid[0], *grid, *[grid[5]] * 300, *edge_cases]
    rows = [(i, vector, rng.choice([1, 2, None])) for i, vector in enumerate(vectors)]
    write_table(
        tmp_path,
        "embeddings",
        [*rows, rows[3], (4, grid[77], 1), (None, grid[9], None)][::-1],
    )
    assert_query_matches_reference(spark, tmp_path)


def test_fewer_vectors_than_centroids(spark, tmp_path):
    write_table(tmp_path, "embeddings", [(2, [0.25] * 8, 0), (1, [-0.25] * 8, 0)])
    assert_query_matches_reference(spark, tmp_path)


@pytest.mark.parametrize("rows", [[], [(0, None, 0), (1, [math.nan], 0)]])
def test_returns_no_rows_without_valid_vectors(spark, tmp_path, rows):
    write_table(tmp_path, "embeddings", rows)
    assert quantize_embeddings(spark, str(tmp_path)).collect() == []


def test_saved_codebooks_encode_and_decode_new_vectors(spark, tmp_path):
    extra_columns = [
        f"'extra' AS {name}"
        for name in (*CONFLICTING_COLUMNS, "vector", "salt", "part", "code")
    ]
    rows = [
        (i, [float(i % 4), float(i % 4), float(i // 4 % 4), -1.0], 0) for i in range(64)
    ]
    vectors_df = create_local_dataframe(spark, rows, SCHEMAS["embeddings"]).selectExpr(
        "*", *extra_columns
    )
    fit_codebooks(vectors_df, n_parts=2, iterations=1, scale=8).save(
        spark, f"{tmp_path}/codebooks.json"
    )
    codebooks = Codebooks.load(spark, f"{tmp_path}/codebooks.json")
    new_vectors = [[2.125, 1.875, 3.0, -1.0], None, [math.inf] * 4]
    assert evaluate(spark, codebooks.encode, new_vectors, "array<double>") == [
        (b"\x02\x0c", 2),
        None,
        None,
    ]
    decoded = evaluate(
        spark,
        lambda vector: codebooks.decode(codebooks.encode(vector)["code"]),
        new_vectors,
        "array<double>",
    )
    assert decoded == [[2.0625, 2.0625, 3.0625, -0.9375], None, None]


def test_rejects_components_that_would_overflow(spark):
    with pytest.raises(ValueError, match="overflow"):
        fit_codebooks(
            create_local_dataframe(spark, [(0, [1e30] * 8, 0)], SCHEMAS["embeddings"])
        )


@pytest.mark.parametrize(("n_axes", "bits"), [(1, 5), (2, 5), (3, 3), (8, 2)])
def test_hilbert_curve_visits_every_cell_in_unit_steps(n_axes, bits):
    cells = np.array(list(product(range(1 << bits), repeat=n_axes)), np.uint16)
    indices = compute_hilbert_indices(cells.T, bits)
    assert sorted(indices) == list(range(len(cells)))
    assert (
        np.abs(np.diff(cells[np.argsort(indices)].astype(int), axis=0)).sum(axis=1) == 1
    ).all()


def test_bounding_box_pruning_leaves_one_centroid_for_most_sorted_blocks():
    points = np.random.default_rng(0).integers(-1_000, 1_000, (100_000, 2))
    codebook = points[:16]
    blocks = Blocks.of(
        points[np.argsort(compute_hilbert_keys(points, -1_000, 1_000))], 64
    )
    assert (blocks.shortlists(codebook).sum(axis=1) == 1).mean() > 0.7
    assert Blocks.of(points, 64).shortlists(codebook).all()
    assignments = ((points[:, None] - codebook) ** 2).sum(axis=2).argmin(axis=1)
    expected = [
        [*points[assignments == cluster].sum(axis=0), (assignments == cluster).sum()]
        for cluster in range(16)
    ]
    assert blocks.totals(codebook).tolist() == expected
