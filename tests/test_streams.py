"""Tests that streaming results match batch results across stops and restarts."""

import json
import time

import pyarrow.parquet as pq
import pytest

from corpusmill.cli import main
from corpusmill.core.rows import create_local_dataframe
from corpusmill.core.storage import Location
from corpusmill.operators.search.facets import facet_terms
from corpusmill.operators.search.index import SearchIndex
from corpusmill.sources.tables import read_table, table_path
from corpusmill.sources.versions import current_version_path
from corpusmill.streaming import search
from corpusmill.streaming.arrivals import FileStreamSource
from tests.support import collect_sorted_rows, write_table

# At this magnitude, consecutive IDs collide when cast to floating point.
LARGE_INT = 1 << 62


def read_arrow_table(directory, name):
    return pq.read_table(table_path(directory, name))


def write_parquet_atomically(table, directory, name):
    """Write a hidden Parquet file, then rename it so readers never see a partial file."""
    directory.mkdir(exist_ok=True)
    pq.write_table(table, directory / f".{name}")
    (directory / f".{name}").rename(directory / name)


def test_corrections_retract_previous_values_across_restarts(
    spark, tmp_path, monkeypatch
):
    def build_payload(values):
        return json.dumps(
            {"KeyPhrases": [{"Text": f"v{value:03d}"} for value in values]}
        )

    def spy_counts_after(session, folder, batch_id):
        scan_batch_ids.append(batch_id + 1)
        return original_counts_after(session, folder, batch_id)

    scan_batch_ids = []
    original_counts_after = search.counts_after
    monkeypatch.setattr("corpusmill.operators.search.dashboards.LEADERS", 30)
    monkeypatch.setattr(search, "counts_after", spy_counts_after)
    plots_path = write_table(
        tmp_path, "plots", [(LARGE_INT + line, 7, "A plot") for line in range(5)]
    )
    movies_path = write_table(tmp_path, "movies", [(7, None, "Film", *[None] * 6)])
    input_dir = tmp_path / "in"
    output_dir = str(tmp_path / "out")

    # Records are (delivery ID, line, phrases): new documents, two corrections, then a late record and a duplicate.
    batches = [
        [(10, 0, range(100)), (11, 1, range(3)), (12, 2, range(3, 40))],
        [(13, 3, [99]), (14, 4, [99, 99])],
        [(15, 1, [])],
        [(16, 2, [])],
        [(9, 0, [1]), (12, 2, range(3, 40))],
    ]
    latest_by_line = {}
    for batch_index, batch in enumerate(batches):
        rows = [
            (
                LARGE_INT + delivery_id,
                LARGE_INT + line,
                "phrases",
                build_payload(values),
            )
            for delivery_id, line, values in batch
        ]
        rows += [
            (line, LARGE_INT + line, "entities", '{"Entities": []}')
            for _, line, _ in batch
        ]
        write_parquet_atomically(
            pq.read_table(write_table(tmp_path, "plot_annotations", rows)),
            input_dir,
            str(batch_index),
        )
        query = search.refresh_facets(
            spark, FileStreamSource(str(input_dir)), plots_path, movies_path, output_dir
        )
        query.awaitTermination()

        latest_by_line |= {
            line: (delivery_id, values)
            for delivery_id, line, values in batch
            if delivery_id > latest_by_line.get(line, [0])[0]
        }
        current_rows = [
            ([f"v{value:03d}" for value in values],)
            for _, values in latest_by_line.values()
        ]
        expected_df = facet_terms(
            create_local_dataframe(spark, current_rows, "keyphrases array<string>"),
            ["keyphrases"],
        )
        assert collect_sorted_rows(
            search.read_dashboard(spark, output_dir)
        ) == collect_sorted_rows(expected_df)
        # The plots are read only on the first run, not on restarts.
        assert sum(progress.numInputRows for progress in query.recentProgress) == len(
            rows
        ) + 5 * (batch_index == 0)
    assert scan_batch_ids == [3]
    with pytest.raises(ValueError, match="other plots"):
        search.refresh_facets(
            spark,
            FileStreamSource(str(input_dir)),
            movies_path,
            movies_path,
            output_dir,
        )


def write_phrase_inputs(tmp_path, phrases):
    """Write annotations with one phrase and no entities per line, starting at 0, and return the input directory."""
    payloads = [json.dumps({"KeyPhrases": [{"Text": phrase}]}) for phrase in phrases]
    rows = [
        (2 * line, line, "phrases", payload) for line, payload in enumerate(payloads)
    ]
    rows += [
        (2 * line + 1, line, "entities", '{"Entities": []}')
        for line in range(len(phrases))
    ]
    write_parquet_atomically(
        pq.read_table(write_table(tmp_path, "plot_annotations", rows)),
        tmp_path / "in",
        "a",
    )
    return str(tmp_path / "in")


def write_movies(directory, names):
    return write_table(
        directory,
        "movies",
        [(movie_id, None, name, *[None] * 6) for movie_id, name in enumerate(names)],
    )


def test_incremental_loads_upsert_documents_and_failed_load_is_ignored(
    spark, tmp_path, monkeypatch
):
    source = FileStreamSource(write_phrase_inputs(tmp_path, "abc"))
    output_dir = str(tmp_path / "out")
    movies_path = write_movies(tmp_path, ["Dawn", "Dusk"])
    initial_plots_path = write_table(
        tmp_path / "first", "plots", [(0, 0, "Draft"), (1, 0, "Kept")]
    )

    def index_and_collect():
        search.index_deliveries(
            spark, source, initial_plots_path, movies_path, output_dir
        ).awaitTermination()
        return collect_sorted_rows(
            SearchIndex(spark, output_dir).documents().select("line_no", "name", "plot")
        )

    def load_plots(name, rows):
        search.load_plots(
            spark, write_table(tmp_path / name, "plots", rows), movies_path, output_dir
        )

    def raise_connection_error(*_):
        raise ConnectionError

    with pytest.raises(FileNotFoundError, match="no search stream"):
        load_plots("early", [])
    assert index_and_collect() == [(0, "Dawn", "Draft"), (1, "Dawn", "Kept")]
    load_plots(
        "second",
        [
            (0, 0, "Revised"),
            (1, 99, "Of an unknown film"),
            (2, 1, None),
            (3, 1, "Never annotated"),
        ],
    )
    load_plots("third", [(0, 1, "Final")])
    load_plots("empty", [])
    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(Location, "rename_to", raise_connection_error)
        load_plots("broken", [(0, 0, "Half written")])
    assert index_and_collect() == [
        (0, "Dusk", "Final"),
        (1, "Dawn", "Kept"),
        (2, "Dusk", None),
    ]


def test_running_facet_stream_ingests_plots_and_supports_filtering_its_state(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(
        "corpusmill.streaming.arrivals.REFRESH_INTERVAL", "100 milliseconds"
    )
    input_dir = write_phrase_inputs(tmp_path, ["x=1", "x=1", "y", "x=1", "x=1"])
    output_dir = str(tmp_path / "out")
    movies_path = write_movies(tmp_path, ["Dawn", "Dusk", None])

    def load_plots(name, movie_ids):
        plots_path = write_table(
            tmp_path / name,
            "plots",
            [(line, movie_id, "A plot") for line, movie_id in enumerate(movie_ids)],
        )
        main(
            [
                "load-plots",
                f"--plots={plots_path}",
                f"--movies={movies_path}",
                f"--output={output_dir}",
            ]
        )
        # Wait twice: the first call may return after a file listing that started before the load was visible.
        query.processAllAvailable()
        query.processAllAvailable()

    query = search.refresh_facets(
        spark, FileStreamSource(input_dir, continuous=True), None, None, output_dir
    )
    try:
        query.processAllAvailable()
        assert search.read_dashboard(spark, output_dir).isEmpty()
        load_plots("first", [0, 0, 1, 2])
        load_plots("renamed", [1])
        main(
            [
                "filter-dashboard",
                f"--stream={output_dir}",
                f"--output={tmp_path}/view",
                "--choices",
                "keyphrases=x=1",
            ]
        )
    finally:
        query.stop()
    assert collect_sorted_rows(search.read_dashboard(spark, output_dir)) == [
        ("keyphrases", 1, "x=1", 3, 4),
        ("keyphrases", 2, "y", 1, 4),
    ]
    assert collect_sorted_rows(
        spark.read.parquet(current_version_path(spark, f"{tmp_path}/view") + "/facets")
    ) == [
        ("keyphrases", 1, "x=1", 3, 3),
        ("name", 1, "Dawn", 1, 3),
        ("name", 2, "Dusk", 1, 3),
    ]
    snapshot_df = search.read_documents_at_batch(spark, output_dir, batch_id=1).select(
        "line_no", "name"
    )
    assert collect_sorted_rows(snapshot_df) == [
        (0, "Dawn"),
        (1, "Dawn"),
        (2, "Dusk"),
        (3, None),
    ]
    with pytest.raises(ValueError, match="field=value"):
        search.filter_dashboard(spark, output_dir, f"{tmp_path}/view", ["colour=red"])


def test_single_input_file_is_parsed_in_parallel_with_exact_counts(
    spark, tmp_path, capsys
):
    source = FileStreamSource(
        write_phrase_inputs(tmp_path, "ab" * 50), files_per_batch=1
    )
    output_dir = str(tmp_path / "out")
    plots_path = write_table(
        tmp_path, "plots", [(line, 0, "A plot") for line in range(99)]
    )
    query = search.refresh_facets(
        spark, source, plots_path, write_movies(tmp_path, ["Dawn"]), output_dir
    )
    query.awaitTermination()
    query.explain()
    assert (
        f"RoundRobinPartitioning({spark.sparkContext.defaultParallelism})"
        in capsys.readouterr().out
    )
    counts_df = search.counts_after(spark, output_dir).filter("field = 'keyphrases'")
    assert collect_sorted_rows(counts_df) == [
        ("keyphrases", "a", 50),
        ("keyphrases", "b", 49),
    ]
