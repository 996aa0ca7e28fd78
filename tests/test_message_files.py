"""Tests for topic jobs on raw inputs: arbitrary file names, plain directories and a previously trained model."""

import tarfile
import zipfile

import numpy as np
import pandas as pd
import pytest

from corpusmill.cli import main
from corpusmill.core.rows import create_local_dataframe
from corpusmill.jobs import folder_topics, message_topics, topic_corpus
from corpusmill.plans import topics
from corpusmill.sources.versions import publish, current_version_path
from tests.support import collect_sorted_rows, word_rows, write_table

CARS = b"Subject: x\n\n" + b"tyre brake " * 20
PETS = b"Subject: x\n\n" + b"kitten caf\xe9 " * 20


@pytest.fixture
def lexicon(tmp_path):
    return write_table(tmp_path, "lexicon", word_rows("stop", "the"))


def write_tree(root, files):
    for path, content in files.items():
        (root / path).parent.mkdir(parents=True, exist_ok=True)
        (root / path).write_bytes(content)
    return str(root)


def test_archive_members_with_duplicate_or_non_numeric_basenames_are_separate_documents(
    spark, tmp_path, lexicon
):
    files = {"cars/1": CARS, "pets/1": PETS, "pets/note.txt": PETS}
    with zipfile.ZipFile(tmp_path / "forum.zip", "w") as archive:
        for path, content in files.items():
            archive.writestr(path, content)
    version_path = message_topics.run(
        spark,
        str(tmp_path / "forum.zip"),
        lexicon,
        str(tmp_path / "topics"),
        n_topics=2,
    )
    rows = sorted(message_topics.report(spark, version_path).collect())
    assert [(len(row.proportions), sum(row.proportions)) for row in rows] == [
        (2, pytest.approx(1))
    ] * 3
    assert rows[0].main_topic != rows[1].main_topic == rows[2].main_topic
    assert collect_sorted_rows(spark.read.parquet(f"{version_path}/docnames")) == [
        (i, f"messages:{i}", path) for i, path in enumerate(files)
    ]

    version_path = topic_corpus.run(
        spark, write_tree(tmp_path / "tree", files), lexicon, str(tmp_path / "corpus")
    )
    assert collect_sorted_rows(spark.read.parquet(f"{version_path}/paths")) == list(
        enumerate(files)
    )


def test_every_file_becomes_document_keyed_by_relative_path(spark, tmp_path, lexicon):
    files = {
        "cars/_1": CARS,
        "cars/old/.1": CARS,
        'pets/a, "b"\nc': PETS,
        "pets/a b": PETS,
        "pets/a%20b": PETS,
        "empty": b"",
    }
    version_path = folder_topics.run(
        spark,
        write_tree(tmp_path / "tree", files),
        lexicon,
        str(tmp_path / "out"),
        n_topics=2,
    )
    rows = folder_topics.report(spark, version_path).collect()
    expected_terms = {CARS: {"tyre", "brake"}, PETS: {"kitten", "café"}, b"": set()}
    assert {
        row.docname: (row.n_words, set((row.main_terms or [])[:2])) for row in rows
    } == {
        path: (40 if content else 0, expected_terms[content])
        for path, content in files.items()
    }


def test_folder_topics_reads_only_current_objects_in_bucket_inventory(
    spark, tmp_path, lexicon
):
    input_path = write_tree(
        tmp_path / "forum", {"cars/1": CARS, "pets/a b": PETS, "pets/unlisted": PETS}
    )
    inventory_rows = [
        ("forum/cars/1", 1, True, False),
        ("forum/pets/a b", 1, None, None),
        ("forum/cars/", 0, True, False),
        ("forum/gone", None, True, True),
        ("forum/gone", 1, False, False),
        ("forum2/cars/2", 1, True, False),
    ]
    inventory_df = create_local_dataframe(
        spark,
        inventory_rows,
        "key string, size long, is_latest boolean, is_delete_marker boolean",
    )
    inventory_df.write.parquet(f"{tmp_path}/report")
    main(
        [
            "folder-topics",
            f"--tree={input_path}",
            f"--lexicon={lexicon}",
            f"--output={tmp_path}/out",
            "--n-topics=2",
            f"--inventory={tmp_path}/report",
            "--prefix=forum",
        ]
    )
    documents_df = spark.read.parquet(
        current_version_path(spark, f"{tmp_path}/out") + "/documents"
    )
    assert collect_sorted_rows(documents_df) == [("cars/1", 40), ("pets/a b", 40)]


@pytest.fixture
def reported_forum(spark, tmp_path, monkeypatch):
    """Create a directory and an inventory covering four of its messages (two in archives), and disable file listing."""
    root = tmp_path / "forum"
    write_tree(
        root,
        {
            "cars/1": CARS,
            "pets/2": PETS,
            "pets/9": PETS,
            "unlisted.zip": b"",
            "_SUCCESS": b"",
        },
    )
    with zipfile.ZipFile(root / "old posts.zip", "w") as archive:
        archive.writestr("cars/3", CARS)
    with tarfile.open(root / "older.tgz", "w:gz") as archive:
        archive.add(root / "pets/2", "pets/4")
    object_names = [
        "cars/1",
        "pets/2",
        "old posts.zip",
        "old posts.zip",
        "older.tgz",
        "_SUCCESS",
    ]
    inventory_df = create_local_dataframe(
        spark,
        [(f"forum/{name}", 100) for name in object_names],
        "key string, size long",
    )
    inventory_df.write.parquet(f"{tmp_path}/report")
    monkeypatch.delattr("corpusmill.sources.messages._listed_files")
    return str(root), {"inventory": f"{tmp_path}/report", "prefix": "forum"}
