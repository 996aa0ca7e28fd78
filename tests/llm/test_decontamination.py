"""Tests that decontamination detects injected benchmark items and every passage meeting the similarity threshold."""

import math
import random
from collections import Counter

import pytest

from corpusmill.core.rows import create_local_dataframe
from corpusmill.llm.decontamination import VERIFY_BATCH_WORDS, ContaminationDetector
from corpusmill.llm.queries import benchmark_leaks
from corpusmill.sources.tables import SCHEMAS, read_table
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    documents,
    apply_random_edits,
    random_words,
)


def find(spark, texts, items, **settings):
    matches = [[] for _ in texts]
    leaks_df = ContaminationDetector(**settings).find(
        documents(spark, texts),
        create_local_dataframe(spark, items, SCHEMAS["benchmark"]),
    )
    for row in sorted(leaks_df.collect()):
        matches[row.doc_id].append(row[1:])
    return matches


def brute_force_best_passages(texts, items, max_width=5, threshold=0.75):
    """Return the expected ``find`` output for tokenized inputs by scoring every passage against every item."""

    def make_shingles(words, width):
        return [
            tuple(words[i : i + width])
            for i in range(max(len(words) - width + 1, bool(words)))
        ]

    widths = [
        min(len(words), max_width) if len(words) >= 3 else max_width for words in items
    ]
    shingle_sets = [*map(frozenset, map(make_shingles, items, widths))]
    counts = Counter(
        shingle for shingle_set in set(shingle_sets) for shingle in shingle_set
    )
    matches = [[] for _ in texts]
    for leaks, text in zip(matches, texts):
        for item_id, (item, item_shingles, width) in enumerate(
            zip(items, shingle_sets, widths)
        ):
            text_shingles = make_shingles(text, width)
            total_weight = sum(1 / counts[shingle] for shingle in item_shingles)
            span = len(item) + 2 * (len(item) // 8)
            best = (item_id, 0)
            for start in (
                i for i, shingle in enumerate(text_shingles) if shingle in item_shingles
            ):
                passage = text_shingles[start : start + max(span - width + 1, 1)]
                shared = item_shingles.intersection(passage)
                similarity = round(
                    sum(1 / counts[shingle] for shingle in shared) / total_weight, 12
                )
                if similarity > best[1]:
                    best = (
                        item_id,
                        similarity,
                        start,
                        min(start + max(map(passage.index, shared)) + width, len(text)),
                    )
            if best[1] >= threshold:
                leaks.append((item_id, pytest.approx(best[1], abs=1e-11), *best[2:]))
    return matches


def find_in_words(spark, texts, items, **settings):
    return find(
        spark, [*map(" ".join, texts)], [*enumerate(map(" ".join, items))], **settings
    )


def test_matches_brute_force_on_partial_and_edited_quotes(spark):
    # The items and their truncated and edited copies are synthetic.
    rng = random.Random(3)
    items = [random_words(rng, n) for n in range(15, 60)]
    quotes = []
    for words in items:
        quote_length, offset = math.ceil(0.8 * len(words)), rng.randrange(
            len(words) - 5
        )
        quotes += [
            words[:quote_length],
            words[-quote_length:],
            apply_random_edits(rng, words, 2),
        ]
        quotes += [
            words[:offset] + random_words(rng, n) + words[offset + n :] for n in (4, 5)
        ]
    texts = [random_words(rng, 30) + quote + random_words(rng, 30) for quote in quotes]
    expected = brute_force_best_passages(texts, items)
    assert 100 < sum(map(bool, expected)) < len(texts)
    assert find_in_words(spark, texts, items) == expected


@pytest.mark.parametrize(("width", "threshold"), [(5, 0.75), (3, 0.5), (2, 1.0)])
def test_matches_brute_force_on_repetitive_texts_and_overlapping_items(
    spark, width, threshold
):
    # Synthetic data with a three-word vocabulary, so shingles repeat within texts and across items.
    rng = random.Random(width)
    items = [rng.choices("abc", k=rng.randint(1, 40)) for _ in range(30)]
    texts = [
        rng.choices("abc", k=rng.randint(0, 20))
        + apply_random_edits(rng, words, 1) * rng.randint(1, 3)
        for words in items * 3
    ] + items
    expected = brute_force_best_passages(texts, items, width, threshold)
    assert (
        find_in_words(spark, texts, items, width=width, threshold=threshold) == expected
    )


def test_finds_best_passage_across_verification_batches(spark):
    item = ["la"] * 20 + random_words(random.Random(4), 2)
    n = 2 * VERIFY_BATCH_WORDS
    matches = find_in_words(
        spark, [["la"] * n + item[:-1] + ["gap"] * 30 + item], [item], threshold=0.3
    )
    assert matches == [[(0, 1.0, n + 51, n + 73)]]


def test_detects_question_without_shared_instruction_prefix(spark):
    rng = random.Random(5)
    instruction = random_words(rng, 40)
    questions = [random_words(rng, 25) for _ in range(30)]
    texts = [
        random_words(rng, 60) + question + random_words(rng, 60)
        for question in questions
    ]
    matches = find_in_words(
        spark, texts, [instruction + question for question in questions]
    )
    assert [[leak[0] for leak in leaks] for leaks in matches] == [
        [item_id] for item_id in range(30)
    ]


def test_detects_and_drops_text_shorter_than_quoted_item(spark):
    # The items and their copies with deleted words are synthetic.
    rng = random.Random(6)
    items = [random_words(rng, n) for n in (15, 19, 24, 31, 39, 49)]
    texts = [
        text
        for words in items
        for text in (words[1:], words[:-1], words[: math.ceil(0.9 * len(words))])
    ]
    texts += [words[:12] + words[13:] for words in items[2:]]
    expected = brute_force_best_passages(texts, items)
    assert all(expected)
    assert find_in_words(spark, texts, items) == expected
    docs = documents(spark, [" ".join(words) for words in [*texts, items[-1][:20]]])
    benchmark = create_local_dataframe(
        spark, [*enumerate(map(" ".join, items))], SCHEMAS["benchmark"]
    )
    assert [
        row.doc_id
        for row in ContaminationDetector().drop_contaminated(docs, benchmark).collect()
    ] == [len(texts)]


@pytest.mark.parametrize(("n_changed", "shortest"), [(1, 24), (2, 44)])
def test_interior_substitutions_cause_false_negatives_only_for_short_items(
    spark, n_changed, shortest
):
    # The items and their edited copies are synthetic; each substitution breaks five shingles.
    rng = random.Random(7)
    items = [random_words(rng, n) for n in range(15, 60) for _ in range(10)]
    edited = [
        [
            "changed" if i in (4, 10)[:n_changed] else word
            for i, word in enumerate(words)
        ]
        for words in items
    ]
    matches = find_in_words(
        spark,
        [random_words(rng, 20) + words + random_words(rng, 20) for words in edited],
        items,
    )
    expected = [
        [item_id] if len(words) >= shortest else []
        for item_id, words in enumerate(items)
    ]
    assert [[leak[0] for leak in leaks] for leaks in matches] == expected


def test_detects_verbatim_reformatted_and_edited_items_across_shards(
    spark, monkeypatch
):
    monkeypatch.setattr("corpusmill.llm.decontamination.MAX_SHARD_WORDS", 2_000)
    rng = random.Random(1)
    items = [random_words(rng, n) for n in [5, 8, 400, *range(30, 90)]]

    def pad_with_noise(words):
        return " ".join(
            random_words(rng, 7) + words + random_words(rng, rng.randint(0, 300))
        )

    reformatted = [
        pad_with_noise([f"“{word.upper()},”\n" for word in words]) for words in items
    ]
    edited = [
        pad_with_noise([*words[:15], "changed", *words[16:]]) for words in items[2:]
    ]
    clean = [pad_with_noise(rng.sample(words, len(words))) for words in items[2:]] + [
        pad_with_noise(words[:12]) for words in items[2:]
    ]
    long_text = " ".join(random_words(rng, 300_000) + items[1])
    matches = find(
        spark,
        [*reformatted, *edited, *clean, long_text],
        [(i, " ".join(words)) for i, words in enumerate(items)],
    )
    assert matches[:63] == [
        [(i, 1.0, 7, 7 + len(words))] for i, words in enumerate(items)
    ]
    assert (
        sum(
            [leak[0] for leak in leaks] == [i]
            for i, leaks in enumerate(matches[63:124], 2)
        )
        >= 0.95 * 61
    )
    assert not any(matches[124:-1])
    assert matches[-1] == [(1, 1.0, 300_000, 300_008)]


def test_shared_instruction_prefix_alone_is_not_flagged(spark):
    rng = random.Random(2)
    instruction = " ".join(random_words(rng, 40))
    items = [(i, " ".join([instruction, *random_words(rng, 5)])) for i in range(30)]
    assert find(
        spark, [f"{instruction} and some other words here", items[4][1]], items
    ) == [[], [(4, 1.0, 0, 45)]]


def test_drops_documents_matching_items_in_any_shard(spark, monkeypatch):
    monkeypatch.setattr("corpusmill.llm.decontamination.MAX_SHARD_WORDS", 60)
    texts = [" ".join(random_words(random.Random(seed), 20)) for seed in range(9)]
    docs = documents(spark, [*texts, None])
    items = create_local_dataframe(spark, [*enumerate(texts[:8])], SCHEMAS["benchmark"])
    assert sorted(
        ContaminationDetector().drop_contaminated(docs, items).collect()
    ) == sorted(docs.filter("doc_id >= 8").collect())


@pytest.mark.parametrize(
    ("shard_words", "scanned_anchors"), [(10_000, 10_000), (10, 10_000), (10, 5)]
)
def test_detects_short_and_cjk_items_in_prose(
    spark, monkeypatch, shard_words, scanned_anchors
):
    monkeypatch.setattr("corpusmill.llm.decontamination.MAX_SHARD_WORDS", shard_words)
    monkeypatch.setattr(
        "corpusmill.llm.decontamination.MAX_SCANNED_ANCHORS", scanned_anchors
    )
    items = [
        (0, "Who wrote Middlemarch?"),
        (1, "Name the tallest tree."),
        (2, "世界上最长的河流是哪一条？"),
        (3, "Why not?"),
    ]
    texts = [
        "A quiz: who wrote “Middlemarch”? Then name the tallest tree, and why not.",
        "老师问：世界上最长的河流是哪一条呢。",
        "Who wrote it? Name the tallest one. 世界上最长的桥",
        *EDGE_CASE_TEXTS,
    ]
    assert find(spark, texts, items) == [
        [(0, 1.0, 2, 5), (1, 1.0, 6, 10)],
        [(2, 1.0, 3, 15)],
    ] + [[]] * (len(texts) - 2)


def test_scans_documents_once_with_many_shards_and_skewed_matches(spark, monkeypatch):
    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    monkeypatch.setattr("corpusmill.llm.decontamination.MAX_SHARD_WORDS", 100)
    monkeypatch.setattr("corpusmill.llm.decontamination.ROUTED_BYTES_PER_TASK", 1_000)
    texts = [" ".join(random_words(random.Random(seed), 20)) for seed in range(150)]
    docs = documents(spark, texts + texts[:1] * 50)
    rows_read = spark.sparkContext.accumulator(0)
    items = create_local_dataframe(
        spark, [*enumerate(texts[:100])], SCHEMAS["benchmark"]
    )
    matches = (
        ContaminationDetector()
        .find(docs.mapInArrow(count_rows, docs.schema), items)
        .collect()
    )
    assert sorted(row[:2] for row in matches) == [(i, i) for i in range(100)] + [
        (i, 0) for i in range(150, 200)
    ]
    assert rows_read.value == 200


def test_handles_edge_case_texts_and_items(spark):
    item = "one two three four five six"
    items = [
        (1, item),
        (1, item),
        (2, item),
        (None, item),
        (3, None),
        (4, "?!"),
        (5, "Yes"),
    ]
    matches = find(
        spark,
        [
            *EDGE_CASE_TEXTS,
            "one two three",
            "four five six",
            "yes it is",
            "yes.",
            f"{item} {item}",
        ],
        items,
    )
    assert matches == [[]] * (len(EDGE_CASE_TEXTS) + 3) + [
        [(5, 1.0, 0, 1)],
        [(1, 1.0, 0, 6), (2, 1.0, 0, 6)],
    ]
    assert find(spark, [item], []) == [[]]
    assert find(spark, [], items) == []


def test_benchmark_leaks_query_finds_quoted_items(spark, small_tables):
    docs, items = (
        read_table(spark, small_tables, name).collect()
        for name in ("documents", "benchmark")
    )
    expected = {
        (doc.doc_id, item.item_id)
        for doc in docs
        for item in items
        if item.text.lower() in doc.text.lower()
    }
    assert (
        {
            (row.doc_id, row.item_id)
            for row in benchmark_leaks(spark, small_tables).collect()
        }
        == expected
        != set()
    )
