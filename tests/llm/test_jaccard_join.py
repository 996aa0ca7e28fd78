"""Test the Jaccard similarity join against a brute-force pairwise comparison."""

import random
from collections import Counter
from fractions import Fraction
from itertools import combinations

import duckdb
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from corpusmill.llm import jaccard_join as join_module
from corpusmill.llm.jaccard_join import drop_near_duplicates, jaccard_join
from corpusmill.llm.queries import near_duplicates
from corpusmill.llm.sql import NEAR_DUPLICATES
from corpusmill.llm.words import Words
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    documents,
    apply_random_edits,
    random_words,
)
from tests.support import collect_sorted_rows


def shingle_set(text, width):
    words = (text or "").encode().lower().split()
    return {
        tuple(words[i : i + width])
        for i in range(max(len(words) - width + 1, bool(words)))
    }


def brute_force_clusters(texts, width=5, threshold=Fraction(3, 4)):
    sets = [shingle_set(text, width) for text in texts]
    edges = [
        (a, b)
        for a, b in combinations(range(len(sets)), 2)
        if sets[a] and _is_similar(sets[a], sets[b], threshold)
    ]
    component = list(range(len(sets)))
    degree = Counter(node for edge in edges for node in edge)
    while any(component[a] != component[b] for a, b in edges):
        for a, b in edges:
            component[a] = component[b] = min(component[a], component[b])
    return [(i, len(sets[i]), component[i], degree[i]) for i in range(len(sets))]


def _is_similar(left, right, threshold):
    intersection_size = len(left & right)
    return intersection_size >= threshold * (len(left) + len(right) - intersection_size)


def make_varied_corpus(seed):
    """Generate a corpus with several patterns of duplication.

    Includes dense and sparse clusters, a chain of incremental edits, exact duplicates, a shared passage, and texts
    with a two-word vocabulary.
    """
    rng = random.Random(seed)
    word_lists = []
    for length, n_copies, max_edits in [
        (120, 150, 5),
        (40, 40, 3),
        (300, 30, 25),
        (9, 10, 1),
        (30_000, 2, 300),
    ]:
        base = random_words(rng, length)
        word_lists += [
            apply_random_edits(rng, base, rng.randint(0, max_edits))
            for _ in range(n_copies)
        ]
    word_lists.append(random_words(rng, 80))
    for _ in range(60):
        word_lists.append(apply_random_edits(rng, word_lists[-1], 2))
    passage = random_words(rng, 60)
    word_lists += [passage + random_words(rng, rng.randint(0, 25)) for _ in range(60)]
    word_lists += [rng.choices("ab", k=rng.randint(1, 40)) for _ in range(120)]
    texts = (
        [" ".join(words) for words in word_lists]
        + EDGE_CASE_TEXTS * 2
        + ["One  TWO\tthree", "one two\nthree"]
    )
    rng.shuffle(texts)
    return texts


@given(
    st.lists(
        st.text("aAbé \n\x00\x1c", max_size=30) | st.none(), min_size=1, max_size=8
    ),
    st.integers(1, 5),
)
def test_shingle_hashing_preserves_set_and_intersection_sizes(texts, width):
    values, offsets = Words.of(pa.array(texts, pa.string())).shingle_sets(width)
    hashed = [values[start:end].tolist() for start, end in zip(offsets, offsets[1:])]
    expected = [shingle_set(text, width) for text in texts]
    assert [*map(len, hashed)] == [*map(len, expected)]
    assert [len(set(a) & set(b)) for a, b in combinations(hashed, 2)] == [
        len(a & b) for a, b in combinations(expected, 2)
    ]


def test_query_matches_sql(spark, small_tables):
    with duckdb.connect() as conn:
        conn.execute(
            f"CREATE VIEW documents AS FROM '{small_tables}/documents.parquet'"
        )
        assert sorted(
            collect_sorted_rows(near_duplicates(spark, small_tables))
        ) == sorted(conn.sql(NEAR_DUPLICATES).fetchall())


def test_matches_brute_force_with_salting_and_tiling(spark, as_if_huge, monkeypatch):
    monkeypatch.setattr("corpusmill.llm.shingle_sets.MIN_HOT_COUNT", 20)
    monkeypatch.setattr("corpusmill.core.joins.FACTS_PER_SALT", 3)
    monkeypatch.setattr(join_module, "SETS_PER_TILE", 7)
    monkeypatch.setattr(join_module, "ENTRIES_PER_INDEX_PART", 2)
    texts = make_varied_corpus(1)
    assert sorted(
        collect_sorted_rows(jaccard_join(documents(spark, texts)))
    ) == brute_force_clusters(texts)


def test_custom_width_and_threshold_without_link_counts(spark):
    texts = make_varied_corpus(2)
    result_df = jaccard_join(
        documents(spark, texts), width=3, threshold=0.6, count_links=False
    )
    assert sorted(collect_sorted_rows(result_df)) == [
        row[:3] for row in brute_force_clusters(texts, 3, Fraction(3, 5))
    ]


def test_large_near_duplicate_cluster_skips_pairwise_comparisons(spark, monkeypatch):
    rng = random.Random(3)
    base = random_words(rng, 400)
    candidate_counts = []
    original_compare = join_module._compared_links
    monkeypatch.setattr(
        join_module,
        "_compared_links",
        lambda *args: candidate_counts.append(args[0].count())
        or original_compare(*args),
    )
    result_df = jaccard_join(
        documents(
            spark, [" ".join(apply_random_edits(rng, base, 2)) for _ in range(1_500)]
        )
    )
    assert collect_sorted_rows(
        result_df.select("component_id", "n_links").distinct()
    ) == [(0, 1_499)]
    assert candidate_counts == [0]


def test_deduplication_keeps_one_row_per_cluster_and_preserves_columns(spark):
    texts_at_threshold = ["a b c d e f g h", "a b c d e f g"]
    ids = [9, 7, 7, -(2**63), 3, 3, None, None, 4, 5]
    docs = documents(
        spark,
        [
            *texts_at_threshold,
            "a b c d e f g",
            "other",
            "short",
            "the longer text",
            "x",
            "x",
            None,
            "",
        ],
        ids,
    )
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert Counter(
        collect_sorted_rows(deduplicated_df.select("doc_id", "text"))
    ) == Counter(
        [
            (7, "a b c d e f g"),
            (-(2**63), "other"),
            (3, "the longer text"),
            (None, "x"),
            (None, "x"),
            (4, None),
            (5, ""),
        ]
    )


def test_empty_table_and_invalid_threshold(spark):
    assert jaccard_join(documents(spark, [])).isEmpty()
    with pytest.raises(ValueError):
        jaccard_join(documents(spark, []), threshold=0)
