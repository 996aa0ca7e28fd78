"""Incrementally publish the top facet values without rescanning all counts on every update."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc, lit

from corpusmill.core.ranking import top_k_per_group
from corpusmill.core.rows import create_local_dataframe
from corpusmill.operators.search.facets import FACET_SIZE, facet_counts, top_values
from corpusmill.sources.versions import VersionStore

# Number of top values tracked per facet between dashboard versions.
LEADERS = 8 * FACET_SIZE

# The total document count is computed as a synthetic facet present in every document.
_TOTAL = "_total"
_COUNTS_SCHEMA = "field string, value string, n_documents bigint"


class DashboardStore:
    """Versioned storage for the dashboards at an output location.

    Each version is committed with every facet's top values and a cutoff below which all untracked values rank. The next
    version is computed from that state and the updated counts, with a full recompute if too many tracked values drop
    below the cutoff.
    """

    def __init__(self, spark: SparkSession, output: str, fields: Sequence[str]):
        self._spark = spark
        self._versions = VersionStore(spark, output)
        self._fields = [*fields, _TOTAL]

    def count(self, signed_documents: DataFrame) -> DataFrame:
        """Compute facet counts for :meth:`publish`, weighting each document by its ``sign`` (1 or -1)."""
        return facet_counts(
            signed_documents.withColumn(_TOTAL, lit([""])), self._fields, col("sign")
        )

    def publish(
        self, updated_counts: DataFrame, load_previous_counts: Callable[[], DataFrame]
    ) -> None:
        """Publish the dashboard with ``updated_counts`` (new values, not deltas) applied. This is idempotent."""
        previous_state = self._versions.latest().get("leaders", {})
        tracked_counts = create_local_dataframe(
            self._spark,
            [row for facet in previous_state.values() for row in facet["rows"]],
            _COUNTS_SCHEMA,
        )
        state = self._leaders(
            tracked_counts,
            updated_counts,
            {field: facet["cutoff"] for field, facet in previous_state.items()},
        )
        if any(
            facet["cutoff"] and len(facet["rows"]) < FACET_SIZE
            for facet in state.values()
        ):
            state = self._leaders(load_previous_counts(), updated_counts, {})

        total_documents = lit(sum(count for _, _, count in state[_TOTAL]["rows"])).cast(
            "long"
        )
        rows = [
            row
            for field, facet in state.items()
            if field != _TOTAL
            for row in facet["rows"]
        ]
        folder = self._versions.new_folder("run")
        top_values(
            create_local_dataframe(self._spark, rows, _COUNTS_SCHEMA), total_documents
        ).write.parquet(str(self._versions.root / folder))
        self._versions.commit({"folder": folder, "leaders": state})

    def _leaders(
        self,
        counts: DataFrame,
        updated_counts: DataFrame,
        cutoffs: dict[str, Sequence | None],
    ) -> dict[str, dict]:
        """Upsert the updated counts and return each field's top ``rows`` and ``cutoff`` row (None if all values are tracked)."""

        def sort_key(row: Sequence) -> tuple[int, str]:
            return -row[2], row[1]

        merged_counts = (
            counts.join(updated_counts, ["field", "value"], "left_anti")
            .unionByName(updated_counts)
            .filter("n_documents > 0")
        )
        top_rows = (
            top_k_per_group(
                merged_counts, ["field"], [desc("n_documents"), "value"], LEADERS
            )
            .drop("rank")
            .collect()
        )
        state = {}
        for field in self._fields:
            cutoff = cutoffs.get(field)
            rows = [
                row
                for row in top_rows
                if row.field == field
                and (cutoff is None or sort_key(row) <= sort_key(cutoff))
            ]
            state[field] = {
                "rows": rows,
                "cutoff": max(rows, key=sort_key) if len(rows) == LEADERS else cutoff,
            }
        return state
