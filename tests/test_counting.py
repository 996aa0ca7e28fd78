"""Tests for vocabulary fitting, term weighting, profiling and approximate n-gram counts."""

import math
import tracemalloc
from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
import regex
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from corpusmill.core.joins import MAX_BYTES_CONF_KEY, MAX_ROWS_CONF_KEY
from corpusmill.core.rows import create_local_dataframe
from corpusmill.core.scratch import materialize
from corpusmill.functions.tokens import terms
from corpusmill.jobs import text_vectorizing
from corpusmill.operators.text import frequencies, profiling, vocabulary
from corpusmill.sources.tables import read_table
from tests.support import collect_sorted_rows, write_table


def reference_terms(text):
    return regex.findall(r"[\p{L}\p{N}_]{2,}", (text or "").lower())


@pytest.fixture
def corpus(spark):
    texts = ["the cat saw the dog", "the dog slept", "The owl", None]
    return create_local_dataframe(spark, list(enumerate(texts)), "id int, text string")


def test_term_weights_match_hand_computed_values(spark, corpus):
    vocab_df = vocabulary.fit_vocabulary(corpus, terms("text"))
    unseen_df = create_local_dataframe(
        spark, [(9, "the cat, the unicorn")], "id int, text string"
    )
    cat_idf = math.log(5 / 2) + 1
    the_idf = math.log(5 / 4) + 1
    l2_norm = math.hypot(cat_idf, 2 * the_idf)
    assert collect_sorted_rows(
        vocabulary.compute_term_weights(unseen_df, "id", terms("text"), vocab_df)
    ) == [
        pytest.approx(
            (9, "cat", 0, 1, 1, 1 / math.sqrt(5), cat_idf, cat_idf / l2_norm)
        ),
        pytest.approx(
            (9, "the", 5, 1, 2, 2 / math.sqrt(5), the_idf, 2 * the_idf / l2_norm)
        ),
    ]


def test_normalization_spans_arrow_batches_without_shuffle(corpus, configure):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "3"})
    vocab_df = materialize(
        vocabulary.fit_vocabulary(corpus, terms("text")), "vocabulary"
    )
    weights_df = vocabulary.compute_term_weights(
        corpus.coalesce(1), "id", terms("text"), vocab_df
    )
    assert (
        "- Exchange" not in weights_df._jdf.queryExecution().executedPlan().toString()
    )
    squared_norms_df = weights_df.groupBy("id").agg(
        F.sum(col("tf") ** 2), F.sum(col("tfidf") ** 2)
    )
    assert collect_sorted_rows(squared_norms_df) == [
        pytest.approx((i, 1, 1)) for i in range(3)
    ]


def test_document_frequency_bounds_are_inclusive_and_applied_before_max_terms(corpus):
    def select_terms(**limits):
        return collect_sorted_rows(
            vocabulary.fit_vocabulary(corpus, terms("text"), **limits).select(
                "term_id", "term"
            )
        )

    assert select_terms(min_documents=2, max_document_share=0.75) == [
        (0, "dog"),
        (1, "the"),
    ]
    assert select_terms(max_terms=2, max_document_share=0.5) == [(0, "cat"), (1, "dog")]


def test_quartiles_are_interpolated(spark):
    stats_df = profiling.describe_lengths(
        create_local_dataframe(spark, [(1,), (2,), (3,), (10,)], "n int"), col("n")
    )
    assert tuple(stats_df.first()) == pytest.approx(
        (4, 4.0, 4.082483, 1, 1.75, 2.5, 4.75, 10)
    )


@pytest.mark.parametrize(
    ("tables", "error"), [("small_tables", 0.0001), ("awkward_tables", 0.02)]
)
def test_approximate_ngram_counts_are_within_error_bound(
    spark, request, configure, tables, error
):
    configure({"spark.sql.execution.arrow.maxBytesPerBatch": "200000"})
    documents_df = read_table(
        spark, request.getfixturevalue(tables), "documents", spread=True
    )
    top_ngrams = frequencies.approximate_top_ngrams(
        documents_df, terms("text"), 4, 20, error
    ).collect()
    token_lists = [reference_terms(row.text) for row in documents_df.collect()]
    for size in range(1, 5):
        exact_counts = Counter(
            " ".join(tokens[i : i + size])
            for tokens in token_lists
            for i in range(len(tokens) - size + 1)
        )
        error_bound = error * exact_counts.total()
        estimates = {row.ngram: row.estimate for row in top_ngrams if row.size == size}
        assert len(estimates) == 20
        assert all(
            0 <= exact_counts[ngram] - estimate <= error_bound
            for ngram, estimate in estimates.items()
        )
        max_omitted_count = max(
            count for ngram, count in exact_counts.items() if ngram not in estimates
        )
        assert (
            max_omitted_count
            <= min(exact_counts[ngram] for ngram in estimates) + error_bound
        )


def test_new_documents_are_encoded_with_published_vocabulary(spark, tmp_path):
    train_path = write_table(
        tmp_path / "old",
        "documents",
        [(1, "cat dog", None, None, None), (2, None, None, None, None)],
    )
    unseen_path = write_table(
        tmp_path / "new", "documents", [(3, "Dog, dog, unicorn", None, None, None)]
    )
    text_vectorizing.run(spark, train_path, str(tmp_path / "fitted"))
    version_path = text_vectorizing.encode(
        spark, unseen_path, str(tmp_path / "fitted"), str(tmp_path / "encoded")
    )
    expected = (3, "dog", 1, 1, 2, 1.0, math.log(3 / 2) + 1, 1.0)
    assert collect_sorted_rows(spark.read.parquet(f"{version_path}/vectors")) == [
        pytest.approx(expected)
    ]


def test_large_vocabulary_gives_same_weights_without_window_sort(spark, configure):
    train_rows = [
        (i, f"the the and w{i % 7} rare{i} rare{i} pair{i // 2}") for i in range(40)
    ]
    vocab_df = vocabulary.fit_vocabulary(
        create_local_dataframe(spark, train_rows, "id int, text string"), terms("text")
    )
    edge_case_rows = [
        (3, "the rare3 unicorn"),
        (None, "the rare1"),
        (None, "and"),
        (50, None),
        (51, "unicorn"),
        (52, "rare9"),
    ]
    documents_df = create_local_dataframe(
        spark, train_rows + edge_case_rows, "id int, text string"
    )
    sorted_df = documents_df.coalesce(1).sortWithinPartitions("id")
    expected = collect_sorted_rows(
        vocabulary.compute_term_weights(sorted_df, "id", terms("text"), vocab_df)
    )

    configure(
        {
            MAX_BYTES_CONF_KEY: "2000",
            MAX_ROWS_CONF_KEY: "9",
            "spark.sql.execution.arrow.maxRecordsPerBatch": "3",
        }
    )
    weights_df = vocabulary.compute_term_weights(
        documents_df, "id", terms("text"), vocab_df
    )
    assert collect_sorted_rows(weights_df) == [pytest.approx(row) for row in expected]
    assert "Window" not in weights_df._jdf.queryExecution().executedPlan().toString()
    squared_norms_df = (
        weights_df.groupBy("id")
        .agg(F.sum(col("tf") ** 2), F.sum(col("tfidf") ** 2))
        .drop("id")
    )
    assert collect_sorted_rows(squared_norms_df) == [pytest.approx((1, 1))] * 42


def test_large_batch_is_counted_exactly_with_bounded_memory_per_token():
    token_ids = np.random.default_rng(0).zipf(1.1, 2_000_000) % 50_000
    token_lists = pa.ListArray.from_arrays(
        np.arange(0, len(token_ids) + 1, 500), pa.array(token_ids).cast("string")
    )
    tracemalloc.start()
    ngrams_pdf = pa.Table.from_batches(
        frequencies._heavy_hitter_ngrams(token_lists, 4, 20, 0.0001)
    ).to_pandas()
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert peak_bytes < 20 * len(token_ids)

    token_matrix = token_ids.reshape(-1, 500)
    bigram_keys, counts = np.unique(
        token_matrix[:, :-1] * 50_000 + token_matrix[:, 1:], return_counts=True
    )
    is_heavy_hitter = counts > 0.0001 * counts.sum()
    expected = {
        f"{key // 50_000} {key % 50_000}": count
        for key, count in zip(bigram_keys[is_heavy_hitter], counts[is_heavy_hitter])
    }
    assert (
        ngrams_pdf[ngrams_pdf["size"] == 2].set_index("ngram")["count"].to_dict()
        == expected
    )
