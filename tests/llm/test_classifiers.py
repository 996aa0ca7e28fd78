"""Tests for the language and quality classifiers: held-out accuracy and edge cases."""

import math
import random
import re
import tracemalloc
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from corpusmill.core.rows import create_local_dataframe
from corpusmill.llm.language_id import CharacterNgramHasher, fit_language_model
from corpusmill.llm.quality import (
    N_LINE_FEATURES,
    Lines,
    QualityModel,
    fit_quality_model,
)
from corpusmill.llm.queries import languages, quality_scores
from corpusmill.sources.tables import read_table
from tests.llm.samples import EDGE_CASE_TEXTS, documents, random_words
from tests.support import evaluate, collect_sorted_rows, write_table

LABELLED = [
    ("en", "The cat sat, on the mat."),
    ("en", "that hat"),
    ("de", "Der Hund läuft über den Hof"),
    ("ru", "кот спит"),
]


def grams(text):
    padded = f" {' '.join(re.findall(r'[^\W\d_]+', text.lower()))} "
    return Counter(
        padded[i : i + n] for n in range(1, 5) for i in range(len(padded) - n + 1)
    )


def plain_naive_bayes(text):
    counts = {
        lang: sum((grams(t) for label, t in LABELLED if label == lang), Counter())
        for lang, _ in LABELLED
    }
    vocab = set().union(*counts.values())
    scores = {
        lang: sum(label == lang for label, _ in LABELLED)
        * math.prod(
            ((freqs[g] + 0.1) / (freqs.total() + 0.1 * len(vocab))) ** n
            for g, n in grams(text).items()
            if g in vocab
        )
        for lang, freqs in counts.items()
    }
    best_lang = max(scores, key=scores.get)
    return best_lang, pytest.approx(scores[best_lang] / sum(scores.values()), abs=1e-4)


def predict(spark, train_rows, texts):
    model = fit_language_model(
        create_local_dataframe(spark, train_rows, "lang string, text string"),
        grams=CharacterNgramHasher(bits=22),
    )
    return [
        *map(tuple, evaluate(spark, lambda text: model.predict(spark, text), texts))
    ]


def test_language_posteriors_match_reference_naive_bayes(spark):
    texts = ["e", "THE hat", "über", "Кот!", "n 7 t", "中"]
    invalid_rows = [(None, "unlabelled text"), ("xx", None), ("yy", "123")]
    assert predict(spark, LABELLED + invalid_rows, texts) == [
        *map(plain_naive_bayes, texts)
    ]


def test_language_prediction_handles_edge_cases_ties_and_empty_training_set(spark):
    mostly_german = "the cat " * 20_000 + "der hund läuft " * 150_000
    assert predict(spark, LABELLED, [None, "", " 12 😀 _", mostly_german]) == [
        ("und", 0.0)
    ] * 3 + [("de", 1.0)]
    assert predict(spark, [("b", "same"), ("a", "same")], ["same"]) == [("a", 0.5)]
    assert predict(spark, [], ["text", None]) == [("und", 0.0)] * 2


def test_language_accuracy_on_held_out_documents(spark, large_tables):
    rows = (
        languages(spark, large_tables)
        .join(read_table(spark, large_tables, "documents").drop("text"), "doc_id")
        .collect()
    )
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 4 == 2) for row in rows
    )
    correct = [row.lang_pred == row.lang for row in rows if row.held_out]
    assert sum(correct) >= 0.98 * len(correct)


def test_min_typicality_rejects_gibberish_and_unknown_languages(spark, large_tables):
    docs = read_table(spark, large_tables, "documents", spread=True)
    model = fit_language_model(docs.filter("doc_id % 4 = 0"))

    def predict_language(text):
        return model.predict(spark, text, min_typicality=0.25)["lang"]

    unknown_language_texts = [
        "Suomen kieltä puhuvat äidinkielenään pääosin suomalaiset.",
        "Кошка спит на тёплом подоконнике.",
    ]
    gibberish = [" ".join(random_words(random.Random(seed), 30)) for seed in range(200)]
    assert set(
        evaluate(spark, predict_language, unknown_language_texts + gibberish)
    ) == {"und"}
    assert (
        docs.filter("doc_id % 4 = 1").filter(predict_language("text") == "und").count()
        <= 2
    )


@pytest.mark.parametrize("query", [languages, quality_scores])
def test_empty_input_returns_no_rows(spark, tmp_path, query):
    for name in ("documents", "labels"):
        write_table(tmp_path, name, [])
    assert query(spark, str(tmp_path)).collect() == []


def test_quality_per_class_recall_on_held_out_documents(spark, large_tables):
    rows = (
        quality_scores(spark, large_tables)
        .join(read_table(spark, large_tables, "labels"), "doc_id")
        .collect()
    )
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 3 == 1) for row in rows
    )
    for label in (0, 1):
        correct = [
            row.predicted == label
            for row in rows
            if row.held_out and row.quality == label
        ]
        assert sum(correct) >= 0.9 * len(correct)


def test_held_out_labels_do_not_affect_predictions(spark, small_tables, tmp_path):
    def get_fold(row, n_folds):
        return zlib.crc32(str(row.doc_id).encode()) % n_folds

    docs, labels = (
        read_table(spark, small_tables, name).collect()
        for name in ("documents", "labels")
    )
    write_table(
        tmp_path,
        "documents",
        [
            (*row[:2], "xx" if get_fold(row, 4) == 2 else row.lang, None, None)
            for row in docs
        ],
    )
    write_table(
        tmp_path,
        "labels",
        [(row.doc_id, row.quality ^ (get_fold(row, 3) == 1), None) for row in labels],
    )
    for query in (languages, quality_scores):
        assert collect_sorted_rows(query(spark, str(tmp_path))) == collect_sorted_rows(
            query(spark, small_tables)
        )


def test_quality_score_is_length_weighted_mean_of_line_scores(spark):
    rng = random.Random(0)

    def make_line(is_good, n_words=12):
        words = random_words(rng, n_words)
        return (
            f"{' '.join(words).capitalize()}."
            if is_good
            else " $$$ ".join(words).upper()
        )

    texts = [
        "\n".join(make_line(i % 2, rng.randint(3, 40)) for _ in range(4))
        for i in range(200)
    ]
    labels = [(i, i % 2) for i in range(200)] + [
        (0, 0),
        (1, None),
        (None, 1),
        (200, 1),
        (999, 0),
    ]
    model = fit_quality_model(
        documents(spark, texts + EDGE_CASE_TEXTS),
        create_local_dataframe(spark, labels, "doc_id long, quality int"),
    )
    lines = [
        make_line(True, 30),
        make_line(True),
        make_line(False),
        make_line(False),
        make_line(True),
    ]
    long_text = "\n".join(make_line(i < 500) for i in range(5_000))
    mixed, mostly_bad, *edge_cases = evaluate(
        spark, model.assess, ["\n".join(lines), long_text, *EDGE_CASE_TEXTS]
    )
    assert [round(score) for score in mixed.line_scores] == [1, 1, 0, 0, 1]
    lengths = [len(text.replace(" ", "")) for text in lines]
    assert mixed.score == pytest.approx(
        sum(n * p for n, p in zip(lengths, mixed.line_scores)) / sum(lengths)
    )
    assert len(mostly_bad.line_scores) == 5_000 and mostly_bad.score < 0.15
    assert [row.score for row in edge_cases[:3]] == [0, 0, 0] and all(
        0 <= row.score <= 1 for row in edge_cases
    )


def test_line_scores_match_reference_forward_backward(spark):
    text = "\n".join(
        " ".join(random_words(random.Random(n), n % 9)) + "!" * (n % 3)
        for n in range(1, 41)
    )
    features = next(Lines.of(pa.array([text])).windows()).features
    model = QualityModel(
        np.random.default_rng(0).normal(0, 0.3, (features.shape[1], 3))
    )
    transitions = [
        np.exp([[0, enter], [leave, stay]])
        for enter, leave, stay in features @ model.weights
    ]
    forward = [np.array([1, 0])]
    backward = [np.ones(2)]
    for forward_transition, backward_transition in zip(
        transitions, reversed(transitions)
    ):
        forward.append(forward[-1] @ forward_transition)
        backward.insert(0, backward_transition @ backward[0])
    expected = [
        alpha[1] * beta[1] / (alpha @ beta)
        for alpha, beta in zip(forward[1:], backward[1:])
    ]
    assert evaluate(spark, model.assess, [text])[0].line_scores == pytest.approx(
        expected, abs=1e-6
    )


def random_quality_model():
    return QualityModel(
        np.random.default_rng(0)
        .normal(0, 0.5, (4 * N_LINE_FEATURES + 1, 3))
        .astype(np.float32)
    )


def test_window_size_does_not_affect_line_scores(monkeypatch):
    rng = random.Random(0)
    choices = ["", "$$$", *(" ".join(random_words(rng, n)) + "." for n in range(1, 20))]
    lines = Lines.of(
        pa.array(["\n".join(rng.choices(choices, k=n)) for n in (0, 1, 90, 0, 2, 33)])
    )
    baseline = (
        random_quality_model()._assess(lines).field("line_scores").flatten().to_pylist()
    )
    monkeypatch.setattr("corpusmill.llm.quality.WINDOW_BYTES", 300)
    monkeypatch.setattr("corpusmill.llm.random_field.CHAIN_WINDOW", 7)
    windowed = (
        random_quality_model()._assess(lines).field("line_scores").flatten().to_pylist()
    )
    assert windowed == pytest.approx(baseline, abs=1e-5)


def test_peak_memory_is_bounded_for_five_million_lines():
    texts = pa.array(["a\n" * 5_000_000])
    tracemalloc.start()
    try:
        result = random_quality_model()._assess(Lines.of(texts))
        peak_bytes = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert (
        len(result.field("line_scores").flatten()) == 5_000_000
        and peak_bytes < 64 * 5_000_000
    )


def test_training_with_duplicate_keys_is_order_independent(spark):
    labels = create_local_dataframe(spark, [(0, 1), (1, 0)], "doc_id long, quality int")
    rows = [(0, "A good line.\nAnother one."), (0, "Other words, too."), (1, "$$$ $$$")]
    weights, reordered_weights = (
        fit_quality_model(
            create_local_dataframe(spark, docs, "doc_id long, text string"), labels
        ).weights
        for docs in (rows, rows[::-1] * 2)
    )
    assert weights.any() and (weights == reordered_weights).all()


def test_quality_score_is_neutral_without_training_labels(spark):
    model = fit_quality_model(
        documents(spark, []),
        create_local_dataframe(spark, [], "doc_id long, quality int"),
    )
    assert [
        row.score for row in evaluate(spark, model.assess, ["Some text.\nMore.", None])
    ] == pytest.approx([0.5, 0])
