"""Streaming updates of search documents and their dashboard from late, duplicate or corrected deliveries.

For each line, Spark's keyed state holds the plot with its movie title and the latest valid record of each job. A batch
accesses only the state pages that contain its own lines and reads no stored table. Plots can be supplied on the first
start, at any later time through :func:`load_plots`, or both, and each load is read once.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_position,
    col,
    from_json,
    inline,
    lit,
    struct,
    to_json,
    transform,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from corpusmill.core.runtime import run_concurrently
from corpusmill.core.scratch import materialize
from corpusmill.operators.search.dashboards import DashboardStore
from corpusmill.operators.search.documents import FACET_FIELDS, facet_lists, span_texts
from corpusmill.operators.search.facets import drill_down, filter_by_facets
from corpusmill.operators.search.index import SearchIndex
from corpusmill.sources.deliveries import (
    JOBS,
    OK,
    REJECTION_SCHEMA,
    SPAN,
    named_spans,
    parse_deliveries,
    rejection,
)
from corpusmill.sources.versions import publish, current_version_path
from corpusmill.streaming.arrivals import (
    FileStreamSource,
    append_batch,
    checkpoint_path,
)
from corpusmill.streaming.plot_loads import PlotLoads
from corpusmill.streaming.state import (
    ADDED,
    NO_SLOT,
    PASSED,
    read_aggregate_state,
    read_aggregated_records,
    record_changes,
    record_session,
)

# A job's slot is its index in JOBS; the plot uses the slot after the last job.
_PLOT_SLOT = len(JOBS)
_PLOT_FIELDS = "movie_id bigint, name string, plot string"


def index_deliveries(
    spark: SparkSession,
    deliveries: FileStreamSource,
    plots: str | None,
    movies: str | None,
    output: str,
) -> StreamingQuery:
    """Upsert search documents into ``<output>/documents`` and append rejected records to ``<output>/quarantine``."""
    spark = record_session(spark)
    index = SearchIndex(spark, output)
    contents = col("contents")
    record_json = to_json(struct("delivery_id", named_spans("items").alias("spans")))
    delivery_parts = _read_delivery_parts(
        spark, deliveries, record_json, rejected=to_json(rejection())
    )
    plot_parts = _read_plot_parts(
        spark, plots, movies, output, ["movie_id", "name", "plot"]
    )

    def parse_annotated_plots(added: DataFrame) -> DataFrame:
        df = added.select(
            col("key").alias("line_no"),
            contents,
            _fields(contents[_PLOT_SLOT], _PLOT_FIELDS),
        )
        for slot, job in enumerate(JOBS):
            latest_record = from_json(
                contents[slot], f"delivery_id bigint, spans array<{SPAN}>"
            )
            df = df.withColumns(
                {
                    job: latest_record["spans"],
                    f"{job}_delivery": latest_record["delivery_id"],
                }
            )
        return df

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        changes = materialize(batch_df, "changes")
        rejected = (
            changes.filter(col("sign") == PASSED)
            .select(_fields(contents[0], REJECTION_SCHEMA))
            .distinct()
        )
        run_concurrently(
            spark,
            lambda: append_batch(rejected, f"{output}/quarantine", batch_id),
            lambda: index.replace(
                parse_annotated_plots(changes.filter(col("sign") == ADDED)), batch_id
            ),
        )

    return deliveries.write(
        record_changes(delivery_parts.union(plot_parts), _PLOT_SLOT + 1),
        output,
        write_batch,
    )


def refresh_facets(
    spark: SparkSession,
    deliveries: FileStreamSource,
    plots: str | None,
    movies: str | None,
    output: str,
) -> StreamingQuery:
    """Publish the facet counts and the total number of search documents after every batch."""
    spark = record_session(spark)
    dashboards = DashboardStore(spark, f"{output}/dashboard", FACET_FIELDS)
    spans = transform(
        named_spans("items"),
        lambda span: span.dropFields("begin_offset", "end_offset", "score"),
    )
    distinct_spans = array_distinct(spans)
    plot_parts = _read_plot_parts(spark, plots, movies, output, ["name"])
    parts = _read_delivery_parts(spark, deliveries, to_json(distinct_spans)).union(
        plot_parts
    )

    # A corrected document emits a retraction and an addition; a second stateful operator maintains the counts.
    facet_changes = _facet_values(record_changes(parts, _PLOT_SLOT + 1), "sign")

    def publish_dashboard(batch_df: DataFrame, batch_id: int) -> None:
        dashboards.publish(
            materialize(batch_df, "counts"),
            lambda: counts_after(spark, output, batch_id - 1),
        )

    return deliveries.write(
        dashboards.count(facet_changes), output, publish_dashboard, mode="update"
    )


def load_plots(spark: SparkSession, plots: str, movies: str, output: str) -> str:
    """Stage new or corrected plots for the next batch of a running or stopped search stream.

    A plot replaces any previously loaded plot for its line, and completes a document whose deliveries arrived first.
    A plot with no matching movie is dropped and replaces nothing.
    """
    return PlotLoads(spark, output).add(plots, movies)


def read_dashboard(spark: SparkSession, output: str) -> DataFrame:
    """Read the latest dashboard published by :func:`refresh_facets`."""
    return spark.read.parquet(current_version_path(spark, f"{output}/dashboard"))


def counts_after(
    spark: SparkSession, output: str, batch_id: int | None = None
) -> DataFrame:
    """Read ``(field, value, n_documents)`` from the :func:`refresh_facets` state as of a batch (default: latest)."""
    counts = read_aggregate_state(spark, checkpoint_path(output), batch_id).toDF(
        "field", "value", "n_documents"
    )
    return counts.filter("n_documents > 0")


def read_documents_at_batch(
    spark: SparkSession, output: str, batch_id: int | None = None
) -> DataFrame:
    """Read the ``line_no``, movie ``name`` and facet values of the documents counted in :func:`counts_after`."""
    records = read_aggregated_records(spark, checkpoint_path(output), batch_id)
    movie_name = from_json(col("contents")[_PLOT_SLOT], "name string")["name"]
    return _facet_values(records, col("key").alias("line_no"), movie_name.alias("name"))


def filter_dashboard(
    spark: SparkSession, stream: str, output: str, choices: Sequence[str] = ()
) -> str:
    """Publish the facets and movies of a facet stream's current documents that match every ``field=value`` filter."""
    facet_filters = [tuple(choice.split("=", 1)) for choice in choices]
    if any(len(pair) != 2 or pair[0] not in FACET_FIELDS for pair in facet_filters):
        raise ValueError(
            f"a choice is field=value, with a field of {', '.join(FACET_FIELDS)}"
        )
    filtered_df = materialize(
        filter_by_facets(read_documents_at_batch(spark, stream), facet_filters),
        "documents",
    )
    with publish(spark, output) as version_dir:
        drill_down(filtered_df, FACET_FIELDS, [], listed="name").write.parquet(
            f"{version_dir}/facets"
        )
    return version_dir


def _facet_values(records: DataFrame, *keep: Column | str) -> DataFrame:
    """Select the ``keep`` columns and each facet's values from the records of :func:`refresh_facets`."""
    spans = {
        job: from_json(col("contents")[slot], f"array<{SPAN}>")
        for slot, job in enumerate(JOBS)
    }
    return span_texts(records.withColumns(spans).select(*keep, *facet_lists()))


def _read_delivery_parts(
    spark: SparkSession,
    deliveries: FileStreamSource,
    valid: Column,
    rejected: Column | None = None,
) -> DataFrame:
    """Stream valid deliveries with ``valid`` as content; invalid ones pass through only if ``rejected`` is given."""
    parsed = parse_deliveries(deliveries.read_spread(spark, "plot_annotations"))
    is_valid = col("status") == OK
    return (parsed.filter(is_valid) if rejected is None else parsed).select(
        when(is_valid, col("line_no")).otherwise(col("delivery_id")).alias("key"),
        when(is_valid, array_position(lit(list(JOBS)), col("job")) - 1)
        .otherwise(NO_SLOT)
        .alias("slot"),
        col("delivery_id").alias("version"),
        when(is_valid, valid).otherwise(rejected).alias("content"),
    )


def _read_plot_parts(
    spark: SparkSession,
    plots: str | None,
    movies: str | None,
    output: str,
    fields: Sequence[str],
) -> DataFrame:
    """Stream plots with their movie titles, using the load number as the version."""
    loads = PlotLoads(spark, output)
    loads.begin(fields, plots, movies)
    return loads.stream().select("line_no", lit(_PLOT_SLOT), "load", "content")


def _fields(json_col: Column, schema: str) -> Column:
    """Parse a JSON record and expand its fields into columns."""
    return inline(array(from_json(json_col, schema)))
