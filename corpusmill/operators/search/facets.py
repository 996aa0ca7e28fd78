"""Facet counts over documents whose fields are arrays of values."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    array_distinct,
    asc,
    col,
    count,
    create_map,
    desc,
    explode,
    lit,
)

from corpusmill.core.ranking import add_row_numbers, top_k_per_group
from corpusmill.core.rows import explode_array

FACET_SIZE = 25


def facet_counts(
    documents: DataFrame, fields: Sequence[str], weight: Column | None = None
) -> DataFrame:
    """Return ``(field, value, n_documents)``, where each document adds 1, or its ``weight``, per distinct value."""
    values_by_field = create_map(
        *[expr for field in fields for expr in (lit(field), array_distinct(field))]
    )
    weight_expr = (lit(1) if weight is None else weight).alias("weight")
    per_field = documents.select(
        weight_expr, explode(values_by_field).alias("field", "values")
    )
    values = explode_array(per_field, ["field", "weight"], "values", "value")
    return values.groupBy("field", "value").agg(F.sum("weight").alias("n_documents"))


def top_values(
    counts: DataFrame, total_documents: Column, size: int = FACET_SIZE
) -> DataFrame:
    """Build a dashboard of each field's ``size`` most frequent values, with the total document count in every row."""
    return _format_dashboard(
        top_k_per_group(counts, ["field"], _frequency_order(), size), total_documents
    )


def facet_terms(
    documents: DataFrame, fields: Sequence[str], size: int = FACET_SIZE
) -> DataFrame:
    """Build the facet dashboard for a set of documents."""
    return top_values(
        facet_counts(documents, fields), _count_documents(documents), size
    )


def most_frequent_value(documents: DataFrame, field: str) -> str | None:
    """Return a field's most frequent value, or None if it has no values."""
    top_row = facet_counts(documents, [field]).orderBy(*_frequency_order()).first()
    return top_row.value if top_row else None


def top_facet_filters(
    documents: DataFrame, fields: Sequence[str]
) -> list[tuple[str, str | None]]:
    """Build drill-down filters from each field's most frequent value among documents matching the preceding filters."""
    filters = []
    for field in fields:
        filters.append(
            (field, most_frequent_value(filter_by_facets(documents, filters), field))
        )
    return filters


def filter_by_facets(
    documents: DataFrame, filters: Sequence[tuple[str, str | None]]
) -> DataFrame:
    """Return documents that match every ``(field, value)`` filter; a None value matches nothing."""
    for field, value in filters:
        documents = documents.filter(array_contains(field, lit(value).cast("string")))
    return documents


def drill_down(
    documents: DataFrame,
    fields: Sequence[str],
    filters: Sequence[tuple[str, str | None]],
    listed: str,
) -> DataFrame:
    """Build the dashboard for documents matching all filters, including every value of their ``listed`` column."""
    filtered_docs = filter_by_facets(documents, filters)
    listing_counts = facet_counts(
        filtered_docs.select(array_compact(array(listed)).alias(listed)), [listed]
    )
    listing = _format_dashboard(
        add_row_numbers(listing_counts, _frequency_order(), "rank", start=1),
        _count_documents(filtered_docs),
    )
    return facet_terms(filtered_docs, fields).unionByName(listing)


def _frequency_order() -> list[Column]:
    return [desc("n_documents"), asc("value")]


def _count_documents(documents: DataFrame) -> Column:
    return documents.agg(count("*")).scalar()


def _format_dashboard(ranked: DataFrame, total_documents: Column) -> DataFrame:
    return ranked.select(
        "field",
        col("rank").cast("int"),
        "value",
        "n_documents",
        total_documents.alias("total_documents"),
    )
