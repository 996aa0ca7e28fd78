"""Test license name detection against a naive search, and fuzzy matching of edited notices."""

import random
import re

import pytest

from corpusmill.llm.license_templates import NOTICES, LicenseTemplate
from corpusmill.llm.licenses import WORD, scan_licenses
from corpusmill.llm.queries import license_mentions
from tests.llm.samples import EDGE_CASE_TEXTS, documents, random_words
from tests.support import collect_sorted_rows, write_table

NAMES = {
    "mit": ["mit", "license"],
    "apache": ["apache", "license"],
    "gpl": ["general", "public", "license"],
}


def named_places(text):
    words = re.findall(WORD, (text or "").encode().lower().decode())
    matches = [
        (i, label)
        for i in range(len(words))
        for label, name in NAMES.items()
        if words[i : i + len(name)] == name
    ]
    starts = [start for start, _ in matches]
    labels = ",".join(sorted({label for _, label in matches}))
    return (
        len(words),
        len(matches),
        min(starts, default=None),
        max(starts, default=None),
        labels,
    )


def test_license_mentions_match_naive_search(spark, tmp_path):
    rng = random.Random(1)
    fragments = [
        "MIT",
        "mit",
        "License",
        "license",
        "Apache",
        "general",
        "PUBLIC",
        "licenses",
        "é",
        "mİt",
        "2",
    ]
    texts = [
        "".join(
            word + rng.choice([" ", "\n", "_", ", ", "", "\u00a0"])
            for word in rng.choices(fragments, k=60)
        )
        for _ in range(150)
    ]
    texts += [
        *EDGE_CASE_TEXTS,
        "mit license",
        "license",
        "this software and " * 5_000,
        "MIT license " * 3_000,
        "word " * 200_000 + "General Public License",
    ]
    write_table(
        tmp_path,
        "documents",
        [(i, text, None, None, None) for i, text in enumerate(texts)],
    )
    result_df = license_mentions(spark, str(tmp_path))
    rows = sorted(collect_sorted_rows(result_df))
    assert [row[1:6] for row in rows] == [*map(named_places, texts)]
    assert all(
        set(row[5].split(",")) - {""} <= set(row[6].split(","))
        and row[7] == bool(row[6])
        for row in rows
    )
    assert not re.search(
        "Python|Arrow|Pandas", result_df._jdf.queryExecution().executedPlan().toString()
    )


def test_matches_notices_with_insertions_and_deletions_but_not_reordering(spark):
    rng = random.Random(2)
    notice = (
        next(template.text for template in NOTICES if template.label == "isc")
        .replace("/", " ")
        .split()
    )
    edited = notice[:8] + ["two", "insertions"] + notice[8:20] + notice[21:]
    reordered = notice[22:] + notice[11:22] + notice[:11]
    texts = [
        " ".join(random_words(rng, 10) + words + random_words(rng, 5))
        for words in (notice, edited, reordered, notice[:9])
    ]
    spans_by_doc = {
        row.doc_id: [(s.label, s.start, s.end, s.similarity) for s in row.spans]
        for row in scan_licenses(documents(spark, texts)).collect()
    }
    n = len(notice)
    assert spans_by_doc == {
        0: [("isc", 10, 10 + n, 1.0)],
        1: [("isc", 10, 11 + n, pytest.approx(1 - 3 / (n + 1)))],
        2: [],
        3: [],
    }


def best_sliding_similarity(words, template_words):
    max_similarity = 0
    for start in range(len(words)):
        distances = list(range(len(template_words) + 1))
        for length, word in enumerate(words[start:], 1):
            prev_row, distances = distances, [length]
            for i, expected in enumerate(template_words):
                distances.append(
                    min(
                        prev_row[i] + (word != expected),
                        prev_row[i + 1] + 1,
                        distances[i] + 1,
                    )
                )
            max_similarity = max(
                max_similarity, 1 - distances[-1] / max(length, len(template_words))
            )
    return max_similarity


def test_similarity_matches_sliding_window_edit_distance(spark):
    rng = random.Random(3)
    template_words = random_words(rng, 40)
    word_lists = []
    for _ in range(60):
        middle = template_words[3:-3]
        for _ in range(rng.randint(0, 14)):
            pos = rng.randrange(len(middle))
            middle[pos : pos + rng.randint(0, 1)] = random_words(rng, rng.randint(0, 1))
        word_lists.append(
            random_words(rng, 4)
            + template_words[:3]
            + middle
            + template_words[-3:]
            + random_words(rng, 4)
        )
    template = LicenseTemplate("own", " ".join(template_words), 0.84)
    matched_df = scan_licenses(
        documents(spark, [*map(" ".join, word_lists)]), templates=[template]
    ).where("size(spans) > 0")
    best_scores = (
        best_sliding_similarity(words, template_words) for words in word_lists
    )
    expected = [
        (i, pytest.approx(similarity))
        for i, similarity in enumerate(best_scores)
        if similarity >= 0.84
    ]
    assert 10 < len(expected) < 60
    assert (
        sorted(
            collect_sorted_rows(
                matched_df.selectExpr("doc_id", "array_max(spans.similarity)")
            )
        )
        == expected
    )


def test_duplicate_rows_null_keys_empty_tables_and_invalid_templates(spark):
    docs = documents(
        spark, ["under CC BY-NC 4.0"] * 2 + ["All rights reserved."], [1, 1, None]
    )
    assert collect_sorted_rows(
        scan_licenses(docs).select("doc_id", "n_words", "spans.label")
    ) == [(1, 6, ["cc-by-nc"]), (None, 3, ["reserved"])]
    assert scan_licenses(documents(spark, [])).isEmpty()
    with pytest.raises(ValueError):
        scan_licenses(docs, templates=[LicenseTemplate("short", "copyleft")])
