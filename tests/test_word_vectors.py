"""Tests for token subsampling and for word vector training, projection and nearest-neighbour search."""

import json
import math
import random
from collections import Counter
from itertools import product
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from corpusmill.core.rows import create_local_dataframe
from corpusmill.functions.tokens import tokenize_on_whitespace
from corpusmill.jobs import word_vectors
from corpusmill.operators.embeddings import neighbours
from corpusmill.operators.embeddings.skipgram import (
    MAX_WAVE_BLOCKS,
    SkipGram,
    plan_waves,
)
from corpusmill.plans import embeddings
from corpusmill.plans.inputs import load_word_vectors
from tests.support import collect_sorted_rows, write_table


def test_subsampling_matches_keep_probabilities_and_ignores_row_order(spark):
    counts = {"common": 6_000, "middling": 600, "scarce": 5, "rare": 4}
    tokens = list(Counter(counts).elements())
    lines = [(i, " ".join(tokens[i::50])) for i in range(50)]
    skipgram = SkipGram(sampling_threshold=0.001)

    def subsample(rows):
        sentences_df = create_local_dataframe(spark, rows, "id bigint, text string")
        words = tokenize_on_whitespace("text")
        return collect_sorted_rows(
            skipgram.draw_tokens(
                sentences_df, "id", words, skipgram.frequent_words(sentences_df, words)
            )
        )

    token_rows = subsample(lines)
    assert token_rows == subsample(lines[::-1])
    assert Counter(word for _, _, word, _, _ in token_rows) == {
        "common": 6_000,
        "middling": 600,
        "scarce": 5,
    }
    sampled_counts = Counter(word for _, _, word, _, is_kept in token_rows if is_kept)
    for word, p in {(word, p) for _, _, word, p, _ in token_rows}:
        assert p == pytest.approx(min(1, math.sqrt(0.001 * len(tokens) / counts[word])))
        assert abs(sampled_counts[word] - counts[word] * p) <= 4 * math.sqrt(
            counts[word] * p * (1 - p)
        )


def test_learned_vectors_correlate_with_human_judgments(spark, large_tables):
    results = (
        embeddings.word_vector_job(spark, large_tables)
        .toPandas()
        .sort_values("freq_rank")
    )
    assert results.freq_rank.tolist() == list(range(1, len(results) + 1))
    assert (
        results.occurrences.is_monotonic_decreasing and results.occurrences.min() == 5
    )
    assert (
        np.stack(results.vector).shape[1] == 100
        and np.isfinite(np.stack(results.vector)).all()
    )
    assert results.spearman.nunique() == 1 and results.spearman.iloc[0] >= 0.65


def test_subsampled_lines_are_written_in_token_order(
    spark, small_tables, tmp_path, monkeypatch
):
    monkeypatch.setattr(
        embeddings, "scratch_path", lambda _, label: str(tmp_path / label)
    )
    sampled_pdf = (
        embeddings.subsample_tokens(spark, small_tables)
        .where("kept")
        .toPandas()
        .sort_values("pos")
    )
    assert (
        dict(spark.read.parquet(str(tmp_path / "thinned")).collect())
        == sampled_pdf.groupby("line_id").word.agg(list).to_dict()
    )


def test_isolated_rare_word_clusters_are_learned_across_blocks(spark):
    sample_words = random.Random(0).choices
    groups = [
        [f"{name}{i}" for i in range(size)]
        for name, size in (("common", 20), ("elm", 4), ("gnu", 4))
    ]
    lines = [
        sample_words(group, k=8)
        for group, n_lines in zip(groups, (600, 24, 24))
        for _ in range(n_lines)
    ]
    skipgram = SkipGram(dimension=10, sampling_threshold=1.0, block_tokens=1_500)
    vectors_df = skipgram.fit(
        create_local_dataframe(
            spark, list(enumerate(lines)), "id int, words array<string>"
        ),
        "id",
        col("words"),
    )
    vectors = np.array(
        [row.vector for row in sorted(vectors_df.where("freq_rank > 20").collect())]
    )
    norms = np.linalg.norm(vectors, axis=1, keepdims=True)
    cosines = (vectors / norms) @ (vectors / norms).T
    assert norms.min() > 0.5
    assert min(cosines[:4, :4].min(), cosines[4:, 4:].min()) > max(
        0.9, cosines[:4, 4:].max()
    )


@pytest.mark.parametrize("n_blocks", [1, 7, 100_000])
def test_plan_waves_starts_with_one_block_and_schedules_each_block_once_per_epoch(
    n_blocks,
):
    waves = list(plan_waves(n_blocks, epochs=3))
    assert [(epoch, block) for epoch, wave in waves for block in wave] == list(
        product(range(3), range(n_blocks))
    )
    assert (
        len(waves[0][1]) == 1 and max(len(wave) for _, wave in waves) <= MAX_WAVE_BLOCKS
    )
    assert len(waves) <= 3 * math.ceil(n_blocks / MAX_WAVE_BLOCKS) + 45


def test_job_writes_vectors_and_evaluation_metrics(spark, tmp_path):
    sample_words = random.Random(0).choices
    pets = "cat dog hen owl".split()
    cars = "van bus cab jeep".split()
    lines = (
        [" ".join(sample_words(group, k=8)) for group in (pets, cars) * 150]
        + ["cat dog ferret hen owl"] * 5
        + ["", "once"]
    )
    (tmp_path / "corpus.txt").write_text("\n".join(lines))
    judgments = [
        (1, "Ferret", "cat", 9.0),
        (2, "ferret", "bus", 1.0),
        (3, "once", "x", 5.0),
    ]
    pairs_path = write_table(tmp_path, "word_pairs", judgments)
    skipgram = SkipGram(dimension=10, sampling_threshold=1.0)
    version_dir = word_vectors.run(
        spark,
        str(tmp_path / "corpus.txt"),
        pairs_path,
        str(tmp_path / "output"),
        skipgram,
    )

    local_dir = Path(version_dir.removeprefix("file:"))
    evaluation = json.loads((local_dir / "evaluation.json").read_text())
    assert evaluation == pytest.approx({"n_pairs": 3, "n_used": 2, "spearman": 1})
    header, *entries = (local_dir / "vectors.txt").read_text().splitlines()
    assert header == "9 10" and entries[-1].startswith("ferret ")
    oov_df = word_vectors.load_vectors(spark, version_dir, 10).look_up(
        create_local_dataframe(spark, [("once",)], "word string")
    )
    assert collect_sorted_rows(oov_df) == [("once", False, [0.0] * 10)]


@pytest.mark.parametrize("tables", ["small_tables", "awkward_tables"])
def test_projection_matches_local_pca(spark, request, tables):
    tables_dir = request.getfixturevalue(tables)
    vectors_pdf = (
        load_word_vectors(spark, tables_dir).table.toPandas().sort_values("word")
    )
    vectors = np.stack(vectors_pdf.vector).astype(np.float64)
    norms = np.linalg.norm(vectors, axis=1, keepdims=True)
    unit_vectors = vectors / np.where(norms == 0, 1, norms)
    centred = unit_vectors - unit_vectors.mean(axis=0)
    axes = [
        axis * np.sign(axis[np.abs(axis).argmax()])
        for axis in np.linalg.svd(centred, full_matrices=False)[2][:2]
    ]
    projected_pdf = (
        embeddings.project_vectors_2d(spark, tables_dir).toPandas().sort_values("word")
    )
    np.testing.assert_allclose(
        projected_pdf[["x", "y"]], centred @ np.transpose(axes), atol=1e-8
    )


def assert_neighbour_recall(neighbours_df, unit_vectors_df, k):
    vectors_pdf = unit_vectors_df.toPandas()
    vectors = np.stack(vectors_pdf.vector)
    word_to_index = {word: i for i, word in enumerate(vectors_pdf.word)}
    cosines = vectors @ vectors.T
    np.fill_diagonal(cosines, -2)
    k = min(k, len(vectors) - 1)
    kth_best = np.partition(cosines, -k, axis=1)[:, -k]

    results = neighbours_df.toPandas().sort_values(
        ["word", "cosine", "neighbour"], ascending=[True, False, True]
    )
    word_indices = results.word.map(word_to_index).to_numpy()
    neighbour_indices = results.neighbour.map(word_to_index).to_numpy()
    assert results["rank"].tolist() == list(range(1, k + 1)) * len(vectors)
    assert not results.duplicated(["word", "neighbour"]).any()
    np.testing.assert_allclose(
        results.cosine, cosines[word_indices, neighbour_indices], atol=1e-9
    )
    assert (results.cosine >= kth_best[word_indices] - 1e-9).mean() >= 0.92


@pytest.mark.parametrize("tables", ["small_tables", "awkward_tables"])
def test_nearest_words_recall_against_brute_force(spark, request, tables):
    tables_dir = request.getfixturevalue(tables)
    unit_vectors_df = load_word_vectors(spark, tables_dir).directions()
    assert_neighbour_recall(
        embeddings.nearest_words(spark, tables_dir), unit_vectors_df, 10
    )


@pytest.mark.parametrize("count", [2, 7, 1_500])
def test_neighbour_recall_on_unclustered_vectors_with_duplicates(
    spark, monkeypatch, count
):
    monkeypatch.setattr(neighbours, "TILE_ROWS", 200)
    vectors = np.random.default_rng(0).normal(size=(count, 20))
    vectors[::3] = vectors[0]
    vectors[1::6] = vectors[1] + vectors[1::6] * 1e-3
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    rows = [(f"w{i}", vector) for i, vector in enumerate(unit_vectors.tolist())]
    unit_vectors_df = create_local_dataframe(
        spark, rows, "word string, vector array<double>"
    )
    assert_neighbour_recall(
        neighbours.nearest_neighbours(unit_vectors_df), unit_vectors_df, 10
    )
    assert neighbours.nearest_neighbours(
        unit_vectors_df.where(col("word") == "w0")
    ).isEmpty()


def test_candidates_per_word_stay_bounded_when_vocabulary_grows_tenfold(
    spark, monkeypatch
):
    original_compare_within = neighbours._compare_within
    pair_counts = Counter()

    def spy_compare_within(cells_df, words_df, *args):
        pair_counts[words_df.count()] += cells_df.agg(
            F.sum(F.size("members") ** 2)
        ).first()[0]
        return original_compare_within(cells_df, words_df, *args)

    monkeypatch.setattr(neighbours, "_compare_within", spy_compare_within)
    rng = np.random.default_rng(1)
    for count in (1_000, 10_000):
        vectors = rng.normal(size=(count // 25, 30)).repeat(
            25, axis=0
        ) + 0.7 * rng.normal(size=(count, 30))
        rows = [
            (f"w{i}", vector)
            for i, vector in enumerate(
                (vectors / np.linalg.norm(vectors, axis=1)[:, None]).tolist()
            )
        ]
        unit_vectors_df = create_local_dataframe(
            spark, rows, "word string, vector array<double>"
        )
        assert_neighbour_recall(
            neighbours.nearest_neighbours(unit_vectors_df), unit_vectors_df, 10
        )
    assert pair_counts[10_000] / 10_000 < 2 * pair_counts[1_000] / 1_000
