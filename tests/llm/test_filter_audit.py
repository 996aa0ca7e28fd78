"""Tests that the audit matches sequential filtering for every filter order, regardless of input batching."""

import random
import re
from collections import Counter
from itertools import permutations

import pyarrow as pa
import pytest
from pyspark.errors import StreamingQueryException

from corpusmill.core.rows import create_local_dataframe
from corpusmill.llm import filter_audit
from corpusmill.llm.filter_audit import STANDARD_FILTERS, FilterAudit
from corpusmill.llm.queries import filter_interactions
from corpusmill.llm.sql import FILTER_INTERACTIONS
from corpusmill.sources.tables import SCHEMAS
from corpusmill.streaming.arrivals import FileStreamSource, append_batch
from tests.llm.samples import CONFLICTING_COLUMNS, EDGE_CASE_TEXTS, random_words
from tests.support import assert_equals_statement, collect_sorted_rows, write_table

AUDIT = FilterAudit(STANDARD_FILTERS)


def reference_audit_report(docs, labels):
    """Build the expected report for ``(doc_id, text, lang)`` rows by applying the filters sequentially."""

    def get_failed_filters(doc_id, text):
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        same_text_ids = [
            other_id
            for other_id, other_text, _ in docs
            if (other_text or "") == text and other_id is not None
        ]
        failure_flags = (
            len(words) < 100,
            100 * len(set(words)) < 80 * len(words),
            100 * len(re.findall("[A-Z]", text)) > 10 * len(text),
            re.search("[#$%&*|]", text),
            doc_id is not None and min(same_text_ids) < doc_id,
        )
        return {letter for letter, failed in zip("ABCDE", failure_flags) if failed}

    good_ids, toxic_ids = (
        {row[0] for row in labels if row[i] == 1} - {None} for i in (1, 2)
    )
    rows, total_removed = [], Counter()
    for partition in {lang or "" for _, _, lang in docs}:
        doc_failures = [
            (doc_id, get_failed_filters(doc_id, text or ""))
            for doc_id, text, lang in docs
            if (lang or "") == partition
        ]
        for order in map("".join, permutations("ABCDE")):
            remaining = doc_failures
            for step, letter in enumerate(order, 1):
                removed_ids = [
                    doc_id for doc_id, failures in remaining if letter in failures
                ]
                remaining = [doc for doc in remaining if letter not in doc[1]]
                n_redundant = sum(
                    letter in failures for _, failures in doc_failures
                ) - len(removed_ids)
                n_exclusive = sum(failures == {letter} for _, failures in doc_failures)
                removed_by_label = [
                    sum(doc_id in ids for doc_id in removed_ids)
                    for ids in (good_ids, toxic_ids)
                ]
                rows.append(
                    (
                        partition,
                        order,
                        step,
                        len(remaining),
                        len(removed_ids),
                        n_redundant,
                        n_exclusive,
                        *removed_by_label,
                    )
                )
                total_removed[partition, letter] += len(removed_ids)
    return sorted((*row, total_removed[row[0], row[1][row[2] - 1]]) for row in rows)


def append_input_docs(spark, base_dir, docs):
    extra_columns = [
        f"'extra' AS {name}"
        for name in (*CONFLICTING_COLUMNS, "part", "mask", "digest", "toxic", "n")
    ]
    df = create_local_dataframe(
        spark, docs, "doc_id bigint, text string, lang string"
    ).selectExpr("*", *extra_columns)
    df.coalesce(1).write.mode("append").parquet(f"{base_dir}/in")


def run(spark, base_dir, labels=(), audit=AUDIT):
    labels_df = create_local_dataframe(spark, labels, SCHEMAS["labels"])
    query = audit.start(
        FileStreamSource(f"{base_dir}/in", files_per_batch=1),
        labels_df,
        f"{base_dir}/out",
        expected_bytes=5 << 20,
    )
    query.awaitTermination()
    return audit.counters(spark, f"{base_dir}/out")


@pytest.mark.usefixtures("as_if_huge")
def test_report_matches_reference_for_edge_cases_across_batches(
    spark, tmp_path, configure
):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "16"})
    rng = random.Random(0)
    words = [f"w{i}" for i in range(100)]
    boundary_cases = [
        words,
        words[:99],
        words[:80] + words[:20],
        words[:79] + words[:21],
        ["Abcdefghi😀"],
        ["Abcdefgh😀"],
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *map(" ".join, boundary_cases),
        "\v".join(words).upper() + "|",
        "a & b",
    ]
    ids = [None, -(1 << 63), (1 << 63) - 1, *range(1 << 62, (1 << 62) + 12)]
    docs = [
        (rng.choice(ids), rng.choice(texts), rng.choice(["en", "de", "", None]))
        for _ in range(400)
    ]
    docs += [*docs[:20], (5, " ".join(random_words(rng, 300_000)), "fr")]
    labels = [
        (rng.choice(ids), rng.choice([0, 1, None]), rng.choice([0, 0, 1, None]))
        for _ in range(15)
    ]
    for start in range(3):
        append_input_docs(spark, tmp_path, docs[start::3])
    report = AUDIT.report(run(spark, tmp_path, labels))
    assert sorted(map(tuple, report.collect())) == reference_audit_report(docs, labels)


def test_smaller_id_retracts_previous_canonical_document_exactly_once_after_crash(
    spark, tmp_path, monkeypatch
):
    def crash_after_writing(*args):
        append_batch(*args)
        raise ConnectionError

    append_input_docs(spark, tmp_path, [(9, "same", "en")])
    assert collect_sorted_rows(run(spark, tmp_path, [(9, 1, 0)])) == [
        ("en", 1, True, False, 1)
    ]
    append_input_docs(spark, tmp_path, [(4, "same", "de")])
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(filter_audit, "append_batch", crash_after_writing)
        run(spark, tmp_path)
    append_input_docs(spark, tmp_path, [(6, "same", "fr")])
    assert collect_sorted_rows(run(spark, tmp_path)) == [
        ("de", 1, False, False, 1),
        ("en", 17, True, False, 1),
        ("fr", 17, False, False, 1),
    ]
    second_batch_df = spark.read.parquet(f"{tmp_path}/out/changes/batch=1").select(
        "part", "mask", "n"
    )
    assert collect_sorted_rows(second_batch_df) == [
        ("de", 1, 1),
        ("en", 1, -1),
        ("en", 17, 1),
    ]
    with pytest.raises(ValueError, match="was counted by"):
        run(spark, tmp_path, audit=FilterAudit({"X": filter_audit.is_short}))


def test_duplicate_texts_are_aggregated_before_shuffle():
    row = {
        "key": 0,
        "digest": b"x",
        "doc_id": 0,
        "part": "en",
        "mask": 0,
        "good": False,
        "toxic": False,
        "n": 1,
    }
    duplicates = pa.RecordBatch.from_pylist(
        [{**row, "doc_id": doc_id} for doc_id in range(5_000, 0, -1)]
    )
    (combined,) = filter_audit._combine(16, [duplicates])
    assert sorted((row["mask"], row["n"]) for row in combined.to_pylist()) == [
        (0, 1),
        (16, 4_999),
    ]


def test_query_matches_reference_sql(spark, small_tables):
    assert (
        assert_equals_statement(
            filter_interactions(spark, small_tables), FILTER_INTERACTIONS, small_tables
        )
        == 2_400
    )


def test_empty_input_returns_no_rows(spark, tmp_path):
    for name in ("documents", "labels"):
        write_table(tmp_path, name, [])
    assert filter_interactions(spark, str(tmp_path)).collect() == []


@pytest.mark.parametrize("letters", [["E"], ["AB"], list("1234567")])
def test_rejects_invalid_or_too_many_filter_keys(letters):
    with pytest.raises(ValueError, match="a letter of its own"):
        FilterAudit(dict.fromkeys(letters, filter_audit.is_short))
