"""Test that each pipeline stage filters or masks its target records and leaves clean documents unchanged."""

import random

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from corpusmill.core.scratch import materialize
from corpusmill.llm.__main__ import main
from corpusmill.llm.queries import get_default_tokenizer_path
from corpusmill.sources.tables import read_table
from corpusmill.sources.versions import VersionStore, current_version_path
from tests.llm.samples import CONFLICTING_COLUMNS, random_words
from tests.support import collect_sorted_rows, write_table


def test_stages_filter_and_mask_dirty_documents(spark, tmp_path):
    rng = random.Random(0)
    clean = {
        i: " ".join(random_words(rng, 5_000 if i == 3 else 100)) for i in range(10)
    }
    benchmark_text = " ".join(random_words(rng, 30))
    # The email address is synthetic.
    dirty = {
        20: None,
        21: "",
        22: "12 + 34",
        24: "Кошка спит на тёплом подоконнике.",
        30: clean[0],
        31: clean[1].upper() + " and more",
        40: f"{clean[2][:200]} {benchmark_text}",
        50: "write to someone@example.org today",
    }
    rows = [
        (i, text, "en" if i % 2 else None, None, len(text or ""))
        for i, text in (clean | dirty).items()
    ]
    write_table(tmp_path, "documents", rows + rows[:2])
    write_table(tmp_path, "benchmark", [(0, benchmark_text)])

    docs = read_table(spark, str(tmp_path), "documents").selectExpr(
        "*", *(f"1 AS {name}" for name in (*CONFLICTING_COLUMNS, "masked"))
    )
    expected_dtypes = docs.dtypes
    remaining_ids = set(clean | dirty)
    for (name, stage), removed_ids in zip(
        corpus_pipeline.STAGES, [{20, 21, 22, 24}, {30, 31}, {40}, set()]
    ):
        docs, remaining_ids = (
            materialize(stage(spark, docs, str(tmp_path)), name),
            remaining_ids - removed_ids,
        )
        assert (
            docs.dtypes == expected_dtypes
            and {row.doc_id for row in docs.collect()} == remaining_ids
        )

    assert {row.lang for row in docs.collect()} == {"en"}
    expected = clean | {50: "write to [EMAIL] today"}
    assert sorted((row.doc_id, row.text, row.n_chars) for row in docs.collect()) == [
        (i, t, len(t)) for i, t in expected.items()
    ]
    pieces = sorted(
        corpus_pipeline.pack_sequences(spark, docs, str(tmp_path)).collect()
    )
    tokenizer = Tokenizer.from_file(get_default_tokenizer_path())
    for doc_id, text in expected.items():
        token_ids = np.frombuffer(
            b"".join(piece.ids for piece in pieces if piece.doc_id == doc_id), "<u4"
        ).tolist()
        assert (tokenizer.decode(token_ids[:-1]), token_ids[-1]) == (text, 2)


def test_final_stages_preserve_null_empty_duplicate_and_long_texts(spark, tmp_path):
    texts = [None, "", "same text", " ".join(random_words(random.Random(0), 100_000))]
    rows = [(i, text, None, None, None) for i, text in enumerate(texts)]
    write_table(tmp_path, "documents", [*rows, rows[2], (None, *rows[2][1:])])
    write_table(tmp_path, "benchmark", [(0, "an item that nobody quotes"), (1, None)])
    docs = read_table(spark, str(tmp_path), "documents")
    for stage in (
        corpus_pipeline.keep_uncontaminated,
        corpus_pipeline.mask_personal_data,
    ):
        assert collect_sorted_rows(
            stage(spark, docs, str(tmp_path))
        ) == collect_sorted_rows(docs)
    first_pieces_df = corpus_pipeline.pack_sequences(spark, docs, str(tmp_path)).filter(
        "piece = 0"
    )
    assert collect_sorted_rows(first_pieces_df.select("doc_id")) == collect_sorted_rows(
        docs.select("doc_id")
    )


def test_empty_input_produces_empty_output(spark, tmp_path, configure):
    write_table(tmp_path, "documents", [])
    write_table(tmp_path, "benchmark", [])
    configure({corpus_pipeline.ARROW_BATCH_SETTING: "5000000"})
    corpus_pipeline.main([f"--tables={tmp_path}", f"--output={tmp_path}/out"])
    assert spark.conf.get(corpus_pipeline.ARROW_BATCH_SETTING) == "5000000"
    for name in ("sequences", "pieces"):
        assert spark.read.parquet(
            f"{current_version_path(spark, f'{tmp_path}/out')}/{name}"
        ).isEmpty()


def test_failed_run_resumes_from_last_checkpoint(spark, tmp_path, monkeypatch):
    started_stages = []

    def make_stage(name, condition):
        def filter_docs(spark, docs, sf_dir):
            started_stages.append(name)
            return docs.filter(condition)

        return name, filter_docs

    def run_pipeline(input_dir, second_condition="doc_id > 1"):
        monkeypatch.setattr(
            corpus_pipeline,
            "STAGES",
            [make_stage("one", "doc_id > 0"), make_stage("two", second_condition)],
        )
        started_stages.clear()
        result_df = corpus_pipeline.run_with_checkpoints(
            spark, f"{tmp_path}/{input_dir}", f"{tmp_path}/work"
        )
        return sorted(row.doc_id for row in result_df.collect()), started_stages

    for input_dir, n_rows in (("old", 3), ("new", 4)):
        (tmp_path / input_dir).mkdir()
        write_table(
            tmp_path / input_dir,
            "documents",
            [(i, "text", None, None, None) for i in range(n_rows)],
        )
    with pytest.raises(Exception, match="stopped midway"):
        run_pipeline("old", "assert_true(doc_id < 2, 'stopped midway') IS NULL")
    assert run_pipeline("old") == ([2], ["two"])
    assert run_pipeline("old") == ([2], [])
    assert run_pipeline("new") == ([2, 3], ["one", "two"])
    assert [
        VersionStore(spark, f"{tmp_path}/work/{name}").latest()["rows"]
        for name in ("one", "two")
    ] == [3, 2]


def test_cli_runs_single_query(spark, tmp_path):
    write_table(tmp_path, "documents", [(0, "Under the MIT License", None, None, None)])
    main(
        ["--name=license_mentions", f"--tables={tmp_path}", f"--output={tmp_path}/out"]
    )
    assert (
        spark.read.parquet(current_version_path(spark, f"{tmp_path}/out"))
        .first()
        .labels
        == "mit"
    )
