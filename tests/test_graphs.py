"""Tests for event tables, event graphs and connected components."""

import random

import pytest

from corpusmill.core.rows import create_local_dataframe
from corpusmill.jobs import event_tables
from corpusmill.operators.events import annotations, components, event_graphs
from corpusmill.sources.tables import EVENT_COLUMNS, read_table
from corpusmill.sources.versions import current_version_path
from tests.support import assert_equals_sql, collect_sorted_rows


def span(text, span_type="ORGANIZATION", begin=0, confidence=1.0):
    return (begin, begin + len(text), text, span_type, 0.8, confidence)


@pytest.fixture(scope="module")
def document(spark):
    entities = [
        ([span("Acme"), span("it", begin=5), span("Apex", begin=8)],),
        ([span("Oslo", "LOCATION", 13, 0.5)],),
    ]
    triggers = [span("sold", "SALE", 18), span("sale", "IPO", 99)]
    arguments = [
        (0, "BUYER", 0.9),
        (0, "seller", 0.6),
        (1, "SELLER", 0.7),
        (-1, "PLACE", 0.5),
    ]
    return create_local_dataframe(
        spark, [(7, entities, [(triggers, arguments)])], f"doc_id int, {EVENT_COLUMNS}"
    )


def test_compact_graph_keeps_last_argument_and_nulls_low_confidence_node_attributes(
    document,
):
    assert collect_sorted_rows(event_graphs.compact_edges(document)) == [
        (7, "tr0", "en0", "seller", 60.0),
        (7, "tr0", "en1", "SELLER", 70.0),
    ]
    assert collect_sorted_rows(event_graphs.compact_nodes(document)) == [
        (7, "en0", "entity", "ORGANIZATION", "Apex", 8.0),
        (7, "en1", None, None, None, None),
        (7, "tr0", "trigger", "SALE", "SALE", 8.0),
    ]


def test_full_graph_has_four_node_kinds(document):
    nodes_df = event_graphs.build_graph_nodes(event_graphs.build_graph_edges(document))
    assert dict(nodes_df.groupBy("kind").count().collect()) == {
        "event": 1,
        "trigger": 2,
        "entity_group": 2,
        "entity": 3,
    }


def test_pivot_keeps_roles_that_differ_only_in_case(document):
    assert annotations.pivot_roles(
        annotations.compact_events(document)
    ).first().asDict() == {
        "doc_id": 7,
        "event_index": 0,
        "event_type": "SALE",
        "triggers": ["sale", "sold"],
        "BUYER": ["Acme", "Apex", "it"],
        "SELLER": ["Oslo"],
        "seller_": ["Acme", "Apex", "it"],
    }


def test_validation_finds_misaligned_spans_and_unlinked_arguments(document):
    with_text_df = document.selectExpr("*", "'Acme it Apex Oslo sold' AS release")
    assert [
        row.text
        for row in annotations.find_misaligned_spans(with_text_df, "release").collect()
    ] == ["sale"]
    assert collect_sorted_rows(annotations.find_unlinked_arguments(document)) == [
        (7, 0, 3, -1, "PLACE", 0.5)
    ]


def test_event_table_job_can_be_rerun_after_failure(
    spark, awkward_tables, tmp_path, monkeypatch
):
    def raise_connection_error(*_, **__):
        raise ConnectionError

    input_path = str(tmp_path / "deliveries")
    output_path = str(tmp_path / "output")
    read_table(spark, awkward_tables, "event_annotations").write.json(input_path)
    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(
            event_tables.event_graphs, "compact_edges", raise_connection_error
        )
        event_tables.run(spark, input_path, output_path)
    with pytest.raises(FileNotFoundError):
        current_version_path(spark, output_path)

    event_tables.run(spark, input_path, output_path)
    query_by_table = {
        "spans": "annotation_spans",
        "edges": "event_graph_edges",
        "document_counts": "event_annotation_job",
    }
    for table, query_name in query_by_table.items():
        assert_equals_sql(
            spark.read.parquet(f"{current_version_path(spark, output_path)}/{table}"),
            query_name,
            awkward_tables,
        )


def reference_components(edges):
    component_by_node = {node: {node} for edge in edges for node in edge}
    for left, right in edges:
        merged = component_by_node[left] | component_by_node[right]
        component_by_node.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in component_by_node.items()}


@pytest.mark.parametrize("merge_in_tasks", [True, False])
def test_connected_components_on_path_star_and_random_graphs(
    spark, configure, monkeypatch, merge_in_tasks
):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    if not merge_in_tasks:
        monkeypatch.setattr(components, "MERGED_EDGES", 1)
        configure({"spark.sql.execution.arrow.maxBytesPerBatch": "1"})
    rng = random.Random(0)
    path_nodes = rng.sample(range(150), 150)
    edges = [
        *zip(path_nodes, path_nodes[1:]),
        *[(1_050, 1_000 + i) for i in range(100)],
        (5_000, 5_000),
    ]
    edges += [
        (rng.randrange(2_000, 2_200), rng.randrange(2_000, 2_200)) for _ in range(100)
    ]
    rng.shuffle(edges)
    actual = components.connected_components(
        create_local_dataframe(spark, edges, "a int, b int")
    ).collect()
    assert sorted(map(tuple, actual)) == sorted(reference_components(edges).items())


def test_event_table_job_filters_by_event_type_and_threshold(
    spark, awkward_tables, tmp_path
):
    annotations_df = read_table(spark, awkward_tables, "event_annotations")
    annotations_df.write.json(str(tmp_path / "deliveries"))
    version_path = event_tables.run(
        spark, str(tmp_path / "deliveries"), str(tmp_path / "output"), ["IPO"], 0.7
    )
    deduplicated_df = annotations_df.select(
        "doc_id", "entities", "events"
    ).dropDuplicates(["doc_id"])
    ipo_events_df = annotations.explode_events(deduplicated_df).filter(
        "array_contains(event.triggers.type, 'IPO')"
    )
    ipo_source_keys = {
        (row.doc_id, f"tr{row.event_index}") for row in ipo_events_df.collect()
    }
    edges = collect_sorted_rows(
        event_tables.event_graphs.compact_edges(deduplicated_df, 0.7)
    )
    assert (
        edges
        != collect_sorted_rows(spark.read.parquet(f"{version_path}/edges"))
        == [edge for edge in edges if edge[:2] in ipo_source_keys]
        != []
    )
