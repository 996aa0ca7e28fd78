"""Replace or drop tokens using a lookup table, preserving token order."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_compact, col, lit, transform, when

from corpusmill.core.joins import LookupTable, collect_if_small
from corpusmill.core.rows import explode_array
from corpusmill.functions.arrays import collect_in_order, null_to_empty_array
from corpusmill.functions.tokens import map_distinct

MAX_INLINE_WORDS = 1_000


class TokenRewriter:
    """Rewrites tokens using a table of unique ``(token, replacement)`` rows; a null replacement drops the token.

    The table size is checked once. A short drop list is inlined in the query plan and a table that fits in
    memory is broadcast; neither shuffles the corpus. A larger table is joined to the exploded tokens.
    """

    def __init__(self, table: DataFrame):
        self._dropped = self._shared = self._lookup = None
        rows = collect_if_small(table.select("token", "replacement"))
        if rows is None:
            self._lookup = LookupTable(table.withColumn("listed", lit(True)), "token")
        elif len(rows) <= MAX_INLINE_WORDS and all(
            row.replacement is None for row in rows
        ):
            self._dropped = sorted(row.token for row in rows)
        else:
            self._shared = table.sparkSession.sparkContext.broadcast(dict(rows))

    @classmethod
    def dropping(cls, words: DataFrame) -> "TokenRewriter":
        """Create a rewriter that drops the words in a single-column DataFrame."""
        return cls(
            words.toDF("token").withColumn("replacement", lit(None).cast("string"))
        )

    def apply(self, documents: DataFrame, key: str, *columns: str) -> DataFrame:
        """Rewrite the token arrays in ``columns``; ``key`` identifies a document."""
        rewritten = self.apply_keeping_places(documents, key, *columns)
        return rewritten.withColumns(
            {column: array_compact(column) for column in columns}
        )

    def apply_keeping_places(
        self, documents: DataFrame, key: str, *columns: str
    ) -> DataFrame:
        """Like :meth:`apply`, but replace dropped tokens with null to preserve positions."""
        if self._lookup is None:
            return documents.withColumns(
                {column: self._within_row(col(column)) for column in columns}
            )
        for column in columns:
            documents = self._by_join(documents, key, column)
        return documents

    def _within_row(self, tokens: Column) -> Column:
        if self._shared is None:
            return transform(
                tokens, lambda token: when(~token.isin(self._dropped), token)
            )
        broadcast_map = self._shared
        return map_distinct(tokens, lambda token: broadcast_map.value.get(token, token))

    def _by_join(self, documents: DataFrame, key: str, column: str) -> DataFrame:
        tokens = self._lookup.join(
            explode_array(documents, [key], column, "token", "position"), "left"
        )
        rewritten = when(col("listed"), col("replacement")).otherwise(col("token"))
        arrays = tokens.groupBy(key).agg(
            collect_in_order(col("position"), rewritten).alias("_rewritten")
        )
        return (
            documents.join(arrays, key, "left")
            .withColumn(column, null_to_empty_array("_rewritten"))
            .drop("_rewritten")
        )
