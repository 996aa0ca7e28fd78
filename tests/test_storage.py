"""Tests for versioned output, keyed tables and the scratch directory."""

from types import SimpleNamespace

import pytest
from pyspark.sql.functions import col, raise_error, when

from corpusmill.core import scratch
from corpusmill.core.rows import create_local_dataframe
from corpusmill.core.runtime import clone_session
from corpusmill.core.storage import Location
from corpusmill.sources.keyed_table import KeyedTable
from corpusmill.sources.versions import VersionStore, publish, current_version_path
from tests.support import assert_same_rows, collect_sorted_rows

SCHEMA = "id int, text string"


def test_publish_updates_current_version_only_on_success(spark, tmp_path):
    output_dir = str(tmp_path)
    with pytest.raises(FileNotFoundError):
        current_version_path(spark, output_dir)
    with publish(spark, output_dir) as first_version:
        pass
    with pytest.raises(ConnectionError), publish(spark, output_dir):
        raise ConnectionError
    assert current_version_path(spark, output_dir) == first_version
    with publish(spark, output_dir) as second_version:
        pass
    assert current_version_path(spark, output_dir) == second_version != first_version


def test_keyed_table_matches_reference_dict_across_compactions(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), ["id"], SCHEMA, max_parts=3)
    expected = {}
    assert table.read().isEmpty()
    for batch_index, ids in enumerate(
        [range(500), [3], [], [3, 4], range(490, 510), [4], [3]]
    ):
        updates = {i: None if i == 4 else f"load {batch_index}" for i in ids}
        table.upsert(create_local_dataframe(spark, list(updates.items()), SCHEMA))
        expected.update(updates)
        assert_same_rows(collect_sorted_rows(table.read()), expected.items())
    assert len(VersionStore(spark, str(tmp_path)).latest()["parts"]) <= 3
    unused_dirs = tuple(
        directory.rpartition("/")[2] for directory in table.unused_folders()
    )
    assert unused_dirs and not any(
        name in path for name in unused_dirs for path in table.read().inputFiles()
    )
    assert collect_sorted_rows(table.fetch(3)) == [(3, "load 6")]
    assert collect_sorted_rows(
        table.read_matching(create_local_dataframe(spark, [(4,), (-1,)], "id int"))
    ) == [(4, None)]


def test_failed_upsert_leaves_table_unchanged(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), ["id"], SCHEMA)
    table.upsert(create_local_dataframe(spark, [(1, "kept")], SCHEMA))
    failing_col = (
        when(col("id") == 3, raise_error("lost")).otherwise("new").alias("text")
    )
    with pytest.raises(Exception, match="lost"):
        table.upsert(spark.range(4).select(col("id").cast("int"), failing_col))
    assert collect_sorted_rows(table.read()) == [(1, "kept")]


def test_upsert_skips_duplicate_load_id(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), ["id"], SCHEMA)
    for text in ("first", "again"):
        table.upsert(create_local_dataframe(spark, [(1, text)], SCHEMA), load_id=0)
    assert collect_sorted_rows(table.read()) == [(1, "first")]


def test_materialize_writes_to_checkpoint_dir(spark):
    materialized_df = scratch.materialize(spark.range(3), "numbers")
    checkpoint_dir = scratch.get_checkpoint_dir(spark).removeprefix("file:")
    assert materialized_df.count() == 3
    assert all(checkpoint_dir in path for path in materialized_df.inputFiles())


def test_cluster_requires_explicit_checkpoint_dir():
    def resolve_checkpoint_dir(master, overrides):
        context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
        conf = {"spark.sql.warehouse.dir": "file:/warehouse", **overrides}
        return scratch.get_checkpoint_dir(
            SimpleNamespace(conf=conf, sparkContext=context)
        )

    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        resolve_checkpoint_dir("yarn", {})
    assert (
        resolve_checkpoint_dir("yarn", {"spark.checkpoint.dir": "hdfs:///shared"})
        == "hdfs:///shared"
    )
    assert resolve_checkpoint_dir("local[2]", {}) == "file:/warehouse"


def test_iteration_checkpointer_retains_only_latest_checkpoint(spark):
    checkpointer = scratch.IterationCheckpointer("numbers")
    first_df = checkpointer.advance(spark.range(3))
    assert collect_sorted_rows(
        checkpointer.advance(first_df.select(col("id") + 1).toDF("id"))
    ) == [(1,), (2,), (3,)]
    assert not any(Location(spark, path).exists() for path in first_df.inputFiles())


def test_batch_scoped_scratch_tables_are_deleted_on_exit(spark):
    outer_df = scratch.materialize(spark.range(3), "numbers")
    with scratch.passing_scratch(spark):
        temp_files = scratch.materialize(outer_df, "numbers").inputFiles()
    assert temp_files and not any(Location(spark, path).exists() for path in temp_files)
    assert outer_df.count() == 3


def test_read_matching_prunes_buckets_for_sparse_keys(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("corpusmill.sources.keyed_table.BUCKET_BYTES", 20_000)
    table = KeyedTable(spark, str(tmp_path), ["id"], SCHEMA)
    table.upsert(
        spark.range(20_000).selectExpr("int(id) AS id", "md5(string(id)) AS text")
    )
    table.upsert(create_local_dataframe(spark, [(9_000, "late")], SCHEMA))
    keys_df = create_local_dataframe(spark, [(3,), (9_000,), (19_999,)], "id bigint")
    matched_df = table.read_matching(keys_df)
    assert collect_sorted_rows(matched_df) == collect_sorted_rows(
        table.read().join(keys_df, "id", "left_semi")
    ) and (9_000, "late") in collect_sorted_rows(matched_df)
    assert len(matched_df.inputFiles()) <= 4 and len(table.read().inputFiles()) > 30
    assert table.read_matching(keys_df.limit(0)).isEmpty()


def test_retention_expires_only_versions_from_current_run(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("corpusmill.sources.versions.KEPT_VERSIONS", 2)
    KeyedTable(spark, str(tmp_path), ["id"], SCHEMA).upsert(
        create_local_dataframe(spark, [(0, "earlier run")], SCHEMA)
    )
    previous_run_paths = set(tmp_path.rglob("*"))
    table = KeyedTable(spark, str(tmp_path), ["id"], SCHEMA, max_parts=2)
    for row_id in range(1, 13):
        table.upsert(create_local_dataframe(spark, [(row_id, "this run")], SCHEMA))
        assert (
            len(list(tmp_path.glob("_versions/*.json"))) <= 3
            and len(list(tmp_path.glob("part-*"))) <= 6
        )
    assert table.read().count() == 13 and previous_run_paths <= set(tmp_path.rglob("*"))


def test_cloned_session_inherits_checkpoint_dir_set_at_runtime(spark, tmp_path):
    parent_session = spark.newSession()
    parent_session._jconf.setConfString(scratch.CHECKPOINT_DIR_CONF_KEY, str(tmp_path))
    assert scratch.get_checkpoint_dir(clone_session(parent_session, {})) == str(
        tmp_path
    )
