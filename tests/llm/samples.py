"""Synthetic texts for testing the training-data operators."""

import random

from corpusmill.core.rows import create_local_dataframe

EDGE_CASE_TEXTS = [
    None,
    "",
    " \n\t ",
    "x",
    "\x00",
    "😀 😀",
    "ÉCOLE école İ K",
    "a\u00a0b\u2028c",
    "12 34",
    "\ufeffword",
]
# Column names that the operators also use internally.
CONFLICTING_COLUMNS = (
    "key",
    "id",
    "row",
    "item",
    "size",
    "count",
    "words",
    "score",
    "spans",
    "offset",
    "host",
    "node",
)


def random_words(rng: random.Random, n_words: int) -> list[str]:
    return [
        "".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=rng.randint(2, 9)))
        for _ in range(n_words)
    ]


def apply_random_edits(rng: random.Random, words: list[str], n_edits: int) -> list[str]:
    """Return a copy of ``words`` with random substitutions, insertions and deletions."""
    edited = list(words)
    for _ in range(n_edits):
        index = rng.randrange(len(edited))
        edited[index : index + rng.randint(0, 1)] = rng.choices(
            ["red", "green", "blue"], k=rng.randint(0, 1)
        )
    return edited


def documents(spark, texts, ids=None):
    """Create a multi-partition ``(doc_id, text)`` DataFrame with extra columns to expose name collisions."""
    df = create_local_dataframe(
        spark,
        list(zip(range(len(texts)) if ids is None else ids, texts)),
        "doc_id long, text string",
    )
    return df.selectExpr(
        "*", *(f"'extra' AS {name}" for name in CONFLICTING_COLUMNS)
    ).repartition(3)
