"""Test that chunking and sequence packing preserve all tokens and leave little unused capacity."""

import math
import random
import zlib
from collections import defaultdict
from itertools import accumulate

import numpy as np
import pytest
from pyspark import TaskContext
from tokenizers import Tokenizer

from corpusmill.core.rows import create_local_dataframe
from corpusmill.llm.packing import assemble_sequences, pack_pieces
from corpusmill.llm.queries import get_default_tokenizer_path, packed_sequences
from corpusmill.llm.tokenizing import tokenize_into_pieces
from corpusmill.sources.tables import read_table
from tests.llm.samples import EDGE_CASE_TEXTS, documents
from tests.support import collect_sorted_rows


def reference_pieces(texts, tokenizer_path, capacity):
    tokenizer = Tokenizer.from_file(tokenizer_path)
    for doc_id, text in texts:
        token_ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2], "<u4"
        )
        boundaries = sorted({0, *range(len(token_ids), 0, -capacity)})
        for piece_index, (start, end) in enumerate(zip(boundaries, boundaries[1:])):
            yield doc_id, piece_index, start, end - start, token_ids[
                start:end
            ].tobytes()


def sequence_lengths(rows, capacity):
    """Return each sequence's token count, asserting that its pieces are contiguous and fit within capacity."""
    sequences = defaultdict(list)
    for row in rows:
        sequences[row.sequence_id].append((row.offset, row.length))
    token_counts = []
    for pieces in sequences.values():
        offsets, lengths = zip(*sorted(pieces))
        assert offsets == (0, *accumulate(lengths[:-1])) and sum(lengths) <= capacity
        token_counts.append(sum(lengths))
    return token_counts


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_pieces_match_full_text_tokenization(spark, monkeypatch, name):
    monkeypatch.setattr("corpusmill.llm.tokenizing.SLICE_BYTES", 2_000)
    monkeypatch.setattr("corpusmill.llm.tokenizing.MAX_REMEMBERED_BYTES", 3_000)
    rng = random.Random(0)
    tokenizer_path = get_default_tokenizer_path().replace("byte_bpe_50k.json", name)
    fragments = [
        " ",
        " ",
        " ",
        "\n",
        "\t",
        "\u00a0",
        "\u0085",
        "\u3000",
        "word",
        "Zq",
        ",",
        "×",
        "é",
        "中",
        "😀",
        "'s",
        "'",
        "12",
        ".",
        "<|endoftext|>",
        "\x1c",
    ]
    texts = (
        ["".join(rng.choices(fragments, k=rng.randint(1, 60))) for _ in range(1_500)]
        + EDGE_CASE_TEXTS
        + ["a b " * 40_000, " a" * 15]
    )
    doc_ids = [None, 1, *range(1, len(texts) - 1)]
    actual = collect_sorted_rows(
        tokenize_into_pieces(documents(spark, texts, doc_ids), tokenizer_path, 2, 16)
    )
    assert sorted(actual, key=repr) == sorted(
        reference_pieces(zip(doc_ids, texts), tokenizer_path, 16), key=repr
    )


def test_query_packs_all_pieces_near_optimally(spark, small_tables):
    rows = packed_sequences(spark, small_tables).collect()
    texts = (
        read_table(spark, small_tables, "documents").select("doc_id", "text").collect()
    )
    expected = [
        (*piece, zlib.crc32(ids))
        for *piece, ids in reference_pieces(texts, get_default_tokenizer_path(), 1024)
    ]
    assert sorted(row[:5] for row in rows) == sorted(expected)
    token_counts = sequence_lengths(rows, 1024)
    assert len(token_counts) <= 1.04 * math.ceil(sum(token_counts) / 1024)


def test_single_pool_matches_best_fit_decreasing(spark):
    lengths = random.Random(2).choices(range(1, 80), k=500)
    bin_loads = []
    for length in sorted(lengths, reverse=True):
        best_fit_load = max(
            (load for load in bin_loads if load + length <= 100), default=0
        )
        if best_fit_load:
            bin_loads.remove(best_fit_load)
        bin_loads.append(best_fit_load + length)
    packed_rows = pack_pieces(
        create_local_dataframe(spark, [*zip(lengths)], "length long"), 100
    ).collect()
    assert sorted(sequence_lengths(packed_rows, 100)) == sorted(bin_loads)


def test_merging_underfull_bins_reduces_unused_capacity_for_small_pools(spark):
    rng = random.Random(1)
    pieces_df = create_local_dataframe(
        spark, [(rng.randint(1, 29),) for _ in range(400)], "length long"
    )
    merged, unmerged = (
        sequence_lengths(
            pack_pieces(pieces_df, 100, pool_size=10, nearly_full=ratio).collect(), 100
        )
        for ratio in (0.99, 0)
    )
    assert sum(merged) == sum(unmerged)
    assert 100 * len(merged) - sum(merged) < (100 * len(unmerged) - sum(unmerged)) / 4


@pytest.mark.parametrize(
    "lengths, most", [(range(1, 30), 1.02), (range(1, 101), 1.06), ([60], 1 / 0.6)]
)
def test_multiple_pools_pack_near_optimally(spark, as_if_huge, lengths, most):
    rng = random.Random(1)
    rows = [(rng.choice(lengths), "extra", 5) for _ in range(2_000)]
    packed_df = pack_pieces(
        create_local_dataframe(spark, rows, "length long, item string, offset int"),
        100,
        pool_size=300,
    )
    assert packed_df.columns == ["length", "item", "sequence_id", "offset"]
    token_counts = sequence_lengths(packed_df.collect(), 100)
    assert sum(token_counts) == sum(row[0] for row in rows) and len(
        token_counts
    ) <= most * math.ceil(sum(token_counts) / 100)


def test_task_retries_do_not_drop_or_duplicate_pieces(spark, configure):
    def fail_first_attempt(batches):
        for batch_index, batch in enumerate(batches):
            if batch_index == 2 and TaskContext.get().attemptNumber() == 0:
                raise ConnectionError
            yield batch

    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "20"})
    pieces_df = spark.range(600).selectExpr("id", "id % 9 + 1 AS length").repartition(3)
    rows = pack_pieces(
        pieces_df.mapInArrow(fail_first_attempt, pieces_df.schema), 10, pool_size=250
    ).collect()
    assert sorted(row.id for row in rows) == list(range(600)) and sequence_lengths(
        rows, 10
    )


def test_assembles_sequences_in_order_and_skips_invalid_lengths(spark):
    rows = [(1, b"a"), (3, b"bbb"), (2, b"cc"), (None, b""), (0, b""), (5, b"eeeee")]
    packed_df = pack_pieces(
        create_local_dataframe(spark, rows, "length long, ids binary"), 4
    )
    assert packed_df.filter("sequence_id IS NULL").count() == 3
    assert collect_sorted_rows(assemble_sequences(packed_df).drop("sequence_id")) == [
        ([3, 1], b"bbba"),
        ([2], b"cc"),
    ]
    assert pack_pieces(
        tokenize_into_pieces(documents(spark, []), get_default_tokenizer_path(), 2, 4),
        4,
    ).isEmpty()
