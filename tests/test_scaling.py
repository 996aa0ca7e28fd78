"""Scalability tests for large and skewed data: broadcast thresholds, shuffle counts and scan pruning."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit, repeat, spark_partition_id, when

from corpusmill.core import joins, ranking
from corpusmill.plans import (
    documents,
    embeddings,
    events,
    plots,
    releases,
    reviews,
    topics,
)
from corpusmill.sources.spreading import repartition_for_parallelism
from tests.support import collect_sorted_rows


@pytest.fixture
def plan_at_scale(spark, small_tables, configure, capsys):
    """Return a function that captures a query's physical plan for input large enough to skip repartitioning."""
    configure({"spark.sql.files.maxPartitionBytes": "1k"})

    def get_physical_plan(query):
        query(spark, small_tables).explain()
        return capsys.readouterr().out

    return get_physical_plan


@pytest.mark.parametrize(
    ("query", "shuffles"),
    [
        (documents.normalize_text, 0),
        (documents.token_table, 0),
        (embeddings.lemmatize_corpus, 0),
        (reviews.clean_reviews, 0),
        (topics.infer_topics, 0),
        (documents.top_english_bigrams, 1),
        (events.event_graph_nodes, 1),
        (events.join_events_entities, 1),
        (plots.detect_key_phrases, 1),
        (reviews.score_reviews, 1),
        (releases.detect_events, 2),
    ],
)
def test_number_of_shuffles(plan_at_scale, query, shuffles):
    plan = plan_at_scale(query)
    assert plan.count("- Exchange") == shuffles
    assert not any(
        slow_op in plan
        for slow_op in ("Cartesian", "NestedLoop", "BatchEvalPython", "SinglePartition")
    )


def test_scan_uses_predicate_pushdown_and_column_pruning(plan_at_scale):
    plan = plan_at_scale(documents.top_english_bigrams)
    assert "EqualTo(lang,en)" in plan
    assert "ReadSchema: struct<text:string,lang:string>" in plan


@pytest.mark.parametrize(("n_files", "is_spread"), [(1, True), (64, False)])
def test_unsplittable_input_is_repartitioned_only_when_file_count_is_low(
    spark, tmp_path, n_files, is_spread
):
    for i in range(n_files):
        (tmp_path / f"{i}.txt").write_text("text\n")
    df = spark.read.text(str(tmp_path))
    assert (
        repartition_for_parallelism(df, str(tmp_path), splittable=False) is not df
    ) == is_spread


def test_broadcast_depends_on_measured_size(spark, configure):
    df = spark.range(10).withColumn("text", repeat(lit("x"), 1_000))
    configure({joins.MAX_BYTES_CONF_KEY: "5000", joins.MAX_ROWS_CONF_KEY: "4"})
    assert joins.fits_broadcast(df.limit(4)) and not joins.fits_broadcast(df)
    assert (
        len(joins.collect_if_small(df.limit(4))) == 4
        and joins.collect_if_small(df) is None
    )
    assert (
        joins.collect_if_small(df.limit(2).withColumn("text", repeat("text", 3)))
        is None
    )


@pytest.mark.usefixtures("as_if_huge")
@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_large_lookup_matches_plain_join_and_distributes_hot_keys(spark, how):
    join_key = when(col("id") % 3 == 0, 7).when(col("id") % 3 == 1, col("id"))
    facts_df = spark.range(0, 3_000, numPartitions=8).withColumn("key", join_key)
    lookup_df = spark.range(1_500).select(
        col("id").alias("key"), (-col("id")).alias("value")
    )
    joined_df = joins.LookupTable(lookup_df, "key").join(facts_df, how)
    assert collect_sorted_rows(joined_df) == collect_sorted_rows(
        facts_df.join(lookup_df, "key", how)
    )
    assert (
        joined_df.groupBy(spark_partition_id()).count().agg(F.max("count")).first()[0]
        < 500
    )


@pytest.mark.usefixtures("as_if_huge")
def test_large_lookup_evaluates_fact_table_once(spark):
    row_counter = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            row_counter.add(len(batch))
            yield batch

    assert (
        joins.LookupTable(spark.range(50), "id")
        .join(spark.range(100).mapInArrow(count_rows, "id long"))
        .count()
        == 50
    )
    assert row_counter.value == 100


@pytest.mark.usefixtures("as_if_huge")
@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_matches_plain_join_and_distributes_hot_key(spark, how):
    facts_df = spark.range(8_000).withColumn(
        "key", when(col("id") % 10 > 0, 7).otherwise(col("id"))
    )
    lookup_df = spark.range(4_000).select(
        col("id").alias("key"), (-col("id")).alias("value")
    )
    joined_df = joins.salted_join(facts_df, lookup_df, "key", ["id"], how)
    assert collect_sorted_rows(joined_df) == collect_sorted_rows(
        facts_df.join(lookup_df, "key", how)
    )
    assert (
        joined_df.groupBy(spark_partition_id()).count().agg(F.max("count")).first()[0]
        < 3_500
    )


@pytest.mark.usefixtures("as_if_huge")
@pytest.mark.parametrize("count", [0, 2, 1_000])
def test_row_numbers_have_no_gaps_across_partitions(spark, count):
    numbered_df = ranking.add_row_numbers(
        spark.range(count), [desc("id")], "position", start=1
    )
    assert dict(numbered_df.collect()) == {i: count - i for i in range(count)}


def test_row_range_fetches_by_position(spark):
    assert collect_sorted_rows(
        ranking.select_row_range(spark.range(0, 100, 7), "id", 2, 4)
    ) == [(14, 2), (21, 3)]
