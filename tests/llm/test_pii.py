"""Test PII detection against reference regexes. All names, numbers and credentials are synthetic."""

import hashlib
import random
import re

import numpy as np
import pytest

from corpusmill.llm.pii import estimate_reliabilities, fit_pii_model
from corpusmill.llm.pii_labelers import PII_TYPES
from corpusmill.llm.queries import personal_data
from tests.llm.samples import EDGE_CASE_TEXTS, documents
from tests.support import evaluate, collect_sorted_rows, write_table


def digits(value):
    return [int(character) for character in value if character.isdigit()]


def passes_luhn(value):
    return (
        sum(
            sum(divmod(n * (1 + i % 2), 10))
            for i, n in enumerate(reversed(digits(value)))
        )
        % 10
        == 0
    )


RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (
        r"[0-9]([\x20-]?[0-9])+",
        lambda value: 16 <= len(digits(value)) <= 19 and passes_luhn(value),
    ),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda value: 8 <= len(digits(value)) <= 15,
    ),
}


def plain_spans(text):
    return [
        f"{pii_type}:{match.start()}:{match.end()}"
        for pii_type, (pattern, is_valid) in RULES.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]


def test_rule_based_pii_types_match_reference_regexes(spark, tmp_path):
    rng = random.Random(0)
    fragments = [
        "a@b.c",
        "_",
        "@",
        ".",
        ".",
        "1.2",
        "255",
        "256",
        "007",
        "4111 1111",
        "-1111-1111",
        "+",
        "+49 (30)",
        " ",
        "é😀",
        "\n",
        "0",
    ]
    texts = [
        "".join(rng.choices(fragments, k=rng.randint(1, 40))) for _ in range(1_500)
    ]
    texts += [
        *EDGE_CASE_TEXTS,
        "1 " * 50_000,
        "x@" + "a." * 2_000 + "b",
        "x@y.zz 10.0.0.1, " * 3_000,
        "4111 1111-1111-1111",
    ]
    write_table(
        tmp_path,
        "documents",
        [(i, text, None, None, None) for i, text in enumerate(texts)],
    )
    result_df = personal_data(spark, str(tmp_path))
    rows = sorted(collect_sorted_rows(result_df))
    for (_, *counts, digest, spans), expected in zip(
        rows, map(plain_spans, texts), strict=True
    ):
        assert spans.split(",")[: len(expected)] == expected
        assert counts == [
            sum(span.startswith(pii_type) for span in expected) for pii_type in RULES
        ]
        assert digest == hashlib.sha256(",".join(expected).encode()).hexdigest()
    assert all(sum(row[column] for row in rows) > 10 for column in range(1, 5))
    assert not re.search(
        "Python|Arrow|Pandas", result_df._jdf.queryExecution().executedPlan().toString()
    )


def test_redacts_vote_based_pii_types_and_preserves_other_text(spark):
    cases = {
        "\ufeff😀 Write to jo@example.org, é or +1 (555) 010-9999!": "\ufeff😀 Write to [EMAIL], é or [PHONE]!",
        "Dear Maria Quill, meet Dr. Zorba Vantz in New York.": "Dear [NAME], meet Dr. [NAME] in New York.",
        'token = "0a1b2c3d4e5f60718293a4b5c6d7e8f9" and password=hunter2hunter2': (
            'token = "[SECRET]" and password=[SECRET]'
        ),
        "SSN 123-45-6789, call 555-010-9999": "SSN [NATIONAL_ID], call [LOCAL_PHONE]",
        "pay DE89 3704 0044 0532 0130 00 or 1234567812345678": "pay [IBAN] or [ACCOUNT]",
        "jo [at] example [dot] org": "[SPELLED_EMAIL]",
        "from +1 10.20.30.40 and 1.2.3.4@example.org.": "from [PHONE] and [EMAIL].",
    }
    non_pii_texts = [
        "commit 0a1b2c3d4e5f60718293a4b5c6d7e8f9",
        "order 1234567812345678",
        "password: required",
        "000-00-0000",
        "DE00 3704 0044 0532 0130 01",
        "The Thing Thing Thing",
        "a" * 300_000 + "@ " + "7" * 300_000,
        *EDGE_CASE_TEXTS,
    ]
    texts = [*cases, *non_pii_texts]
    for corpus in (texts + ["Word Word " * 500] * 2, []):
        assert evaluate(
            spark, fit_pii_model(documents(spark, corpus)).redact, texts
        ) == [*cases.values(), *non_pii_texts]


def test_fitting_downweights_conflicting_labeler(spark):
    # The format labeler consistently disagrees with the context cue and the token prefix list.
    corpus = ["token=ghp_abcdefghijklmnopqrs"] * 300
    unfitted, fitted = (
        fit_pii_model(documents(spark, texts)) for texts in ([], corpus)
    )
    secret_index = [pii_type.name for pii_type in PII_TYPES].index("secret")
    assert (
        fitted.reliabilities[secret_index, 0]
        < 0.6
        < unfitted.reliabilities[secret_index, 0]
    )
    assert evaluate(spark, unfitted.redact, corpus[:1]) == corpus[:1]
    assert evaluate(spark, fitted.redact, corpus[:1]) == ["token=[SECRET]"]


def test_reliabilities_are_recovered_without_labels():
    rng = np.random.default_rng(0)
    true_labels = np.where(rng.random((50_000, 1)) < 0.3, 1, -1)
    reliabilities = [0.95, 0.6, 0.8, 0.7]
    votes = np.where(
        rng.random((50_000, 4)) < reliabilities, true_labels, -true_labels
    ) * (rng.random((50_000, 4)) < 0.7)
    patterns, counts = np.unique(votes, axis=0, return_counts=True)
    assert estimate_reliabilities(patterns, counts) == pytest.approx(
        reliabilities, abs=0.02
    )
