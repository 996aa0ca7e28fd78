"""Incrementally update stored search documents as deliveries arrive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, struct, when

from corpusmill.core.joins import hint_sort_merge
from corpusmill.operators.search.documents import (
    DOCUMENT_SCHEMA,
    ENTITY_FIELDS,
    newest_annotations,
    search_documents,
)
from corpusmill.sources.keyed_table import KeyedTable

# Maps the column that tracks each job's latest delivery to the array columns that the job populates.
_DELIVERED_FIELDS = {
    "phrases_delivery": ("keyphrases",),
    "entities_delivery": tuple(ENTITY_FIELDS),
}


class SearchIndex:
    """Search documents stored at an output location, including those annotated by only one of the two jobs.

    Loads are idempotent and may arrive out of order, since an older record never overwrites a newer one. Each load
    writes only the affected lines.
    """

    def __init__(self, spark: SparkSession, output: str):
        schema = ", ".join(
            [DOCUMENT_SCHEMA, *[f"{name} bigint" for name in _DELIVERED_FIELDS]]
        )
        self._table = KeyedTable(spark, f"{output}/documents", ["line_no"], schema)

    def documents(self) -> DataFrame:
        """Return the documents that have deliveries from both jobs."""
        return (
            self._table.read()
            .dropna(subset=list(_DELIVERED_FIELDS))
            .drop(*_DELIVERED_FIELDS)
        )

    def load(self, records: DataFrame, titled_plots: DataFrame) -> None:
        """Merge valid records into the stored documents by ``line_no``."""
        existing = self._table.read_matching(records.select("line_no").distinct())
        annotated = titled_plots.join(
            hint_sort_merge(newest_annotations(records)), "line_no"
        )
        incoming = search_documents(annotated, *_DELIVERED_FIELDS)
        self._table.upsert(_merge_latest_lists(incoming, existing))

    def replace(self, annotated_plots: DataFrame, load_id: int) -> None:
        """Upsert titled plots without reading their existing rows. Their annotations must be the latest."""
        self._table.upsert(
            search_documents(annotated_plots, *_DELIVERED_FIELDS), load_id
        )


def _merge_latest_lists(incoming: DataFrame, existing: DataFrame) -> DataFrame:
    """Return the incoming rows, keeping a job's existing values where its incoming delivery is null or older."""
    existing_row = col("stored")
    merged = {}
    for delivery_col, fields in _DELIVERED_FIELDS.items():
        keep_existing = col(delivery_col).isNull() | (
            existing_row[delivery_col] > col(delivery_col)
        )
        merged.update(
            {
                name: when(keep_existing, existing_row[name]).otherwise(col(name))
                for name in (delivery_col, *fields)
            }
        )
    previous = existing.select("line_no", struct(*merged).alias("stored"))
    return (
        incoming.join(hint_sort_merge(previous), "line_no", "left")
        .withColumns(merged)
        .drop("stored")
    )
