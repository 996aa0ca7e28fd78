"""Tests for ingesting raw files without IDs into tables. All test data is synthetic."""

import json
import zipfile

import pytest

from corpusmill.sources.raw import read_raw
from tests.support import assert_same_rows, collect_sorted_rows

TEXT_FORMS = {
    "reviews": (
        {
            "a": 'Body,Title,ok,t,v,y\n"two\nlines ""q""",,True,5,0.0,1.0\n',
            "b": "Body,Title,ok,t,v,y\nx,y,,6,,0.0\n",
        },
        [(0, 'two\nlines "q"', None, True, 5, 0.0, 1), (1, "x", "y", None, 6, None, 0)],
    ),
    "plots": ({"a": '7\t"Open\tquote\n\n'}, [(0, 7, '"Open\tquote'), (1, None, None)]),
    "movies": (
        {"a": "7\t\tFilm\t1999\t\t90\t{}\t{}\t{}\n"},
        [(7, None, "Film", "1999", None, 90.0, "{}", "{}", "{}")],
    ),
    "corpus_lines": ({"a": "one\n\n", "b": "two"}, [(0, "one"), (1, ""), (2, "two")]),
    "press_releases": (
        {"a": "one\n", "b": "two\n"},
        [(0, "a", "one"), (1, "b", "two")],
    ),
    "word_vectors": (
        {"a": "2 2\nthe 1 2 \ncat 0.5 -1e0 \n"},
        [("the", 1, [1.0, 2.0]), ("cat", 2, [0.5, -1.0])],
    ),
    "word_pairs": ({"a": "cat\tdog\t7.5\n"}, [(0, "cat", "dog", 7.5)]),
    "lexicon": (
        {
            "a": "kind,entry,base,tag,weight\nstop,the,,,\nname,acme,Acme,ORGANIZATION,0.5\n"
        },
        [
            ("stop", "the", "the", "WORD", 1.0),
            ("name", "acme", "Acme", "ORGANIZATION", 0.5),
        ],
    ),
    "plot_annotations": (
        {"phrases/a": '{"Line": 4}\n{"Li\n', "entities/a": '{"Line": 4}\n'},
        [
            (0, 4, "phrases", '{"Line": 4}'),
            (2, -1, "phrases", '{"Li'),
            (1, 4, "entities", '{"Line": 4}'),
        ],
    ),
}


@pytest.mark.parametrize("table", TEXT_FORMS)
def test_read_raw_parses_text_formats(spark, tmp_path, table):
    files, expected = TEXT_FORMS[table]
    for name, content in files.items():
        (tmp_path / name).parent.mkdir(exist_ok=True)
        (tmp_path / name).write_text(content)
    assert_same_rows(
        collect_sorted_rows(read_raw(spark, str(tmp_path), table)), expected
    )


def test_messages_allow_duplicate_file_names_across_categories(spark, tmp_path):
    with zipfile.ZipFile(tmp_path / "forum.zip", "w") as archive:
        archive.writestr("forum/pets/1", b"b")
        archive.writestr("forum/cars/1", b"a")
    assert collect_sorted_rows(read_raw(spark, str(tmp_path), "messages")) == [
        (0, "forum/cars/1", "cars", b"a"),
        (1, "forum/pets/1", "pets", b"b"),
    ]


def test_event_fields_are_mapped_to_table_schema(spark, tmp_path):
    span = {
        "Text": "Acme",
        "Type": "ORGANIZATION",
        "BeginOffset": 0,
        "EndOffset": 4,
        "GroupScore": 1,
        "Score": 0.5,
    }
    event = {"Triggers": [], "Arguments": [{"Role": "BUYER", "EntityIndex": 0}]}
    record = json.dumps(
        {
            "File": "wire.txt",
            "Line": 3,
            "Entities": [{"Mentions": [span]}],
            "Events": [event],
        }
    )
    (tmp_path / "events.jsonl").write_text(f"{record}\n{record}\n")
    (row,) = read_raw(spark, str(tmp_path), "event_annotations").collect()
    assert (row.doc_id, row.file_name, row.file_line) == (0, "wire.txt", 3)
    assert (
        row.entities[0].mentions[0].group_score == 1.0
        and row.events[0].arguments[0].role == "BUYER"
    )


def test_read_raw_rejects_unknown_table(spark):
    with pytest.raises(ValueError, match="no raw form"):
        read_raw(spark, "anywhere", "recipes")
