"""Tests for annotation ingestion, stored search documents and facets."""

import json

import pytest

from corpusmill.core.rows import create_local_dataframe
from corpusmill.jobs import movie_annotations, movie_search, plot_store
from corpusmill.operators.search import facets
from corpusmill.operators.search.index import SearchIndex
from corpusmill.sources.tables import SCHEMAS
from tests.support import collect_sorted_rows, word_rows, write_table


def key_phrases_json(text):
    return json.dumps(
        {
            "KeyPhrases": [
                {"Text": text, "BeginOffset": 2, "EndOffset": 5, "Score": 0.5},
                {"Score": 1},
            ]
        }
    )


def test_late_arriving_annotations_do_not_overwrite_newer_ones(spark, tmp_path):
    plots_path = write_table(tmp_path, "plots", [(1, 10, "a new plot")])
    movies_path = write_table(tmp_path, "movies", [(10, None, "Film", *[None] * 6)])
    output_dir = str(tmp_path / "output")

    def load_annotations(name, rows):
        annotations_path = write_table(tmp_path / name, "plot_annotations", rows)
        return movie_annotations.run(
            spark, annotations_path, plots_path, movies_path, output_dir
        )

    load_annotations(
        "first",
        [
            (5, 1, "phrases", key_phrases_json("new")),
            (6, 1, "entities", '{"Entities": []}'),
        ],
    )
    # Both invalid payloads are synthetic.
    invalid_rows = [
        (7, 1, "phrases", '{"KeyPh'),
        (8, 1, "entities", '{"ErrorCode": "TIMED_OUT"}'),
    ]
    version_dir = load_annotations(
        "second",
        [(2, 1, "phrases", key_phrases_json("old")), *invalid_rows, *invalid_rows],
    )

    (document,) = SearchIndex(spark, output_dir).documents().collect()
    assert [tuple(span) for span in document.keyphrases] == [("new", None, 2, 5, 0.5)]
    assert collect_sorted_rows(spark.read.parquet(f"{version_dir}/quarantine")) == [
        (*invalid_rows[0], "malformed"),
        (*invalid_rows[1], "error: TIMED_OUT"),
    ]


def test_plot_store_upserts_whole_documents_and_rejects_null_ids(spark, tmp_path):
    output_dir = str(tmp_path)
    plot_store.load(
        create_local_dataframe(spark, [(0, 3, "first")], SCHEMAS["plots"]), output_dir
    )
    batch_df = create_local_dataframe(
        spark,
        [(1, 3, "second"), (2, 3, None), (3, 4, "other"), (4, None, "lost")],
        SCHEMAS["plots"],
    )
    for _ in range(2):
        version_dir = plot_store.load(batch_df, output_dir)
        assert collect_sorted_rows(
            plot_store.get_plot_table(spark, output_dir).read()
        ) == [(3, 2, None), (4, 3, "other")]
    assert collect_sorted_rows(spark.read.parquet(f"{version_dir}/rejected")) == [
        (4, None, "lost")
    ]


@pytest.mark.parametrize(
    ("choices", "names"),
    [
        ([], ["A", "B"]),
        ([("tags", "x"), ("places", "p")], ["A"]),
        ([("tags", "X")], []),
        ([("tags", None)], []),
    ],
)
def test_drill_down_applies_arbitrary_facet_filters(spark, choices, names):
    rows = [("A", ["x", "x"], ["p"]), ("B", ["x", "y"], []), (None, ["x"], ["p"])]
    documents_df = create_local_dataframe(
        spark, rows, "name string, tags array<string>, places array<string>"
    )
    dashboard = (
        facets.drill_down(documents_df, ["tags", "places"], choices, listed="name")
        .orderBy("rank")
        .collect()
    )
    assert [row.value for row in dashboard if row.field == "name"] == names
    assert all(
        row.n_documents == row.total_documents
        for row in dashboard
        if (row.field, row.value) in choices
    )


def test_search_job_publishes_document_facets(spark, tmp_path):
    (tmp_path / "plots.tsv").write_text("0\t7\tA fox in Ystadt\n1\t7\tA fox\n")
    (tmp_path / "movies.tsv").write_text("7\t\tFilm" + "\t" * 6 + "\n")
    lexicon_path = write_table(
        tmp_path,
        "lexicon",
        [*word_rows("stop", "a in"), ("name", "ystadt", "Ystadt", "LOCATION", 1.0)],
    )
    version_dir = movie_search.run(
        spark,
        f"{tmp_path}/plots.tsv",
        f"{tmp_path}/movies.tsv",
        lexicon_path,
        f"{tmp_path}/output",
    )
    assert collect_sorted_rows(spark.read.parquet(f"{version_dir}/facets")) == [
        ("keyphrases", 1, "fox", 2, 2),
        ("keyphrases", 2, "ystadt", 1, 2),
        ("location", 1, "ystadt", 1, 2),
    ]
