"""Vocabulary fitting and bag-of-words term weighting.

For both steps, ``tokens`` may be an array of terms or a materialized :func:`.count_terms` column. The latter avoids
tokenizing the corpus twice when it is used for both fitting and weighting.
"""

from collections.abc import Iterator, Sequence
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.ml.feature import CountVectorizerModel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    concat,
    count_if,
    desc,
    inline_outer,
    lit,
    log,
    row_number,
    size,
    sort_array,
    struct,
    unwrap_udt,
)
from pyspark.sql.types import StructType

from corpusmill.core.joins import LookupTable, broadcast_most_frequent, hint_sort_merge
from corpusmill.core.ragged import row_sums, find_run_offsets
from corpusmill.core.ranking import add_row_numbers
from corpusmill.core.rows import explode_array
from corpusmill.core.scratch import materialize
from corpusmill.functions.arrays import evaluate_once
from corpusmill.functions.tokens import count_terms
from corpusmill.operators.text.frequencies import token_counts


def term_statistics(documents: DataFrame, tokens: Column) -> DataFrame:
    """Compute ``(term, term_count, doc_count)`` in a single aggregation with a map-side combine."""
    if _has_token_counts(documents, tokens):
        entries = explode_array(documents, [], tokens, "entry").select("entry.*")
        return entries.groupBy("term").agg(
            F.sum("term_count").alias("term_count"), F.count("*").alias("doc_count")
        )
    tokenized = documents.select(tokens.alias("tokens")).select(
        "tokens", array_distinct("tokens").alias("distinct")
    )
    exploded = explode_array(
        tokenized,
        [size("tokens").alias("n_tokens")],
        concat("tokens", "distinct"),
        "term",
        "position",
    )
    is_occurrence = col("position") < col("n_tokens")
    return exploded.groupBy("term").agg(
        count_if(is_occurrence).alias("term_count"),
        count_if(~is_occurrence).alias("doc_count"),
    )


def fit_vocabulary(
    documents: DataFrame,
    tokens: Column,
    max_terms: int | None = None,
    min_documents: int = 1,
    max_document_share: float = 1.0,
) -> DataFrame:
    """Fit a vocabulary of ``(term, term_id, term_count, doc_count, idf)``, assigning IDs in code point order.

    The inclusive document frequency bounds apply first; then the ``max_terms`` most frequent terms are
    kept. ``idf`` is ``ln((N + 1) / (doc_count + 1)) + 1``, where N counts all documents, including empty ones.
    """
    n_documents = documents.count()
    max_documents = int(Fraction(str(max_document_share)) * n_documents)
    candidates = term_statistics(documents, tokens).filter(
        col("doc_count").between(min_documents, max_documents)
    )
    if max_terms is None:
        indexed = add_row_numbers(candidates, ["term"], "term_id")
    else:
        # The limit bounds the unpartitioned window to max_terms rows.
        top_terms = candidates.orderBy(desc("term_count"), "term").limit(max_terms)
        indexed = top_terms.withColumn(
            "term_id", row_number().over(Window.orderBy("term")) - 1
        )
    idf = log((n_documents + 1) / (col("doc_count") + 1)) + 1
    return indexed.select(
        "term", "term_id", "term_count", "doc_count", idf.alias("idf")
    )


def most_frequent_terms(
    documents: DataFrame, tokens: Column, max_terms: int
) -> list[str]:
    """Return the ``max_terms`` most frequent tokens, sorted in code point order."""
    top_terms = (
        token_counts(documents, tokens)
        .orderBy(desc("occurrences"), "token")
        .limit(max_terms)
    )
    return top_terms.agg(sort_array(collect_list("token"))).first()[0]


def count_known_terms(
    documents: DataFrame, key: str, tokens: Column, vocabulary: DataFrame
) -> DataFrame:
    """Count the in-vocabulary terms of each document, returning ``(key, term, term_id, idf, term_count)``."""
    return _count_known(documents, key, tokens, _build_term_lookup(vocabulary))


def compute_term_weights(
    documents: DataFrame, key: str, tokens: Column, vocabulary: DataFrame
) -> DataFrame:
    """Encode documents as long-format binary, count, TF and TF-IDF vectors, skipping out-of-vocabulary terms.

    TF and TF-IDF are L2-normalized per document. If the vocabulary can be broadcast, each document's rows stay
    contiguous and no shuffle is needed. Otherwise, each document is shuffled as a single row, and only its rare
    terms are shuffled as separate rows.
    """
    lookup = _build_term_lookup(vocabulary)
    count = col("term_count").cast("double")
    weights = {"tf": count, "tfidf": count * col("idf")}
    if lookup.is_broadcast:
        counts = _count_known(documents, key, tokens, lookup)
    else:
        counts = _count_known_grouped(documents, key, tokens, vocabulary)
    weighted = counts.withColumns(weights)
    normalized = weighted.mapInArrow(
        partial(_normalize_by_key, key, list(weights)), weighted.schema
    )
    return normalized.select(
        key,
        "term",
        "term_id",
        lit(1).alias("present"),
        "term_count",
        "tf",
        "idf",
        "tfidf",
    )


def with_term_vector(
    documents: DataFrame,
    output_col: str,
    tokens: Column,
    terms: Sequence[str],
    binary: bool = False,
) -> DataFrame:
    """Add a sparse MLlib vector of counts or binary indicators over a small vocabulary, without a shuffle."""
    # MLlib rejects an empty vocabulary, so fall back to the empty string, which matches no token.
    model = CountVectorizerModel.from_vocabulary(
        list(terms) or [""], "_tokens", output_col, binary=binary
    )
    return model.transform(documents.withColumn("_tokens", tokens)).drop("_tokens")


def with_count_arrays(
    documents: DataFrame, tokens: Column, terms: Sequence[str]
) -> DataFrame:
    """Add a sparse count vector as plain arrays: ascending ``term_ids`` and 32-bit ``term_counts``."""
    vectorized = with_term_vector(documents, "_vector", tokens, terms)
    vector = col("_vector")
    return (
        vectorized.withColumn("_vector", evaluate_once(unwrap_udt("_vector")))
        .withColumns(
            {
                "term_ids": vector["indices"],
                "term_counts": vector["values"].cast("array<float>"),
            }
        )
        .drop("_vector")
    )


def _has_token_counts(documents: DataFrame, tokens: Column) -> bool:
    return isinstance(
        documents.select(tokens).schema[0].dataType.elementType, StructType
    )


def _build_term_lookup(vocabulary: DataFrame) -> LookupTable:
    return LookupTable(
        vocabulary.select("term", "term_id", "idf", "doc_count"), "term", "doc_count"
    )


def _count_known(
    documents: DataFrame, key: str, tokens: Column, vocabulary: LookupTable
) -> DataFrame:
    entries = tokens if _has_token_counts(documents, tokens) else count_terms(tokens)
    counts = explode_array(documents, [key], entries, "entry").select(key, "entry.*")
    return vocabulary.join(counts).select(key, "term", "term_id", "idf", "term_count")


def _count_known_grouped(
    documents: DataFrame, key: str, tokens: Column, vocabulary: DataFrame
) -> DataFrame:
    """Like :func:`_count_known`, but keep each document's rows contiguous for a vocabulary of any size.

    Rare terms use a sort-merge join. Documents are exploded and joined to the frequent terms only after the shuffle.
    """
    lookup = vocabulary.select("term", "term_id", "idf", "doc_count")
    frequent = broadcast_most_frequent(lookup, "doc_count")
    lookup_cols = ["term_id", "idf"]
    if not _has_token_counts(documents, tokens):
        documents = materialize(
            documents.select(key, count_terms(tokens).alias("entries")), "term-counts"
        )
        tokens = col("entries")
    counts = tokens["term_count"].cast("array<int>")
    term_arrays = documents.select(
        key, tokens["term"].alias("term"), counts.alias("term_count")
    )
    entries = inline_outer(arrays_zip("term", "term_count"))

    rare = (
        term_arrays.select(key, entries)
        .join(frequent, "term", "left_anti")
        .join(hint_sort_merge(lookup), "term")
    )
    singleton_arrays = [array(name).alias(name) for name in ("term", "term_count")]
    combined = term_arrays.unionByName(
        rare.select(key, *singleton_arrays, struct(*lookup_cols).alias("rare")),
        allowMissingColumns=True,
    )
    joined = (
        combined.repartition(key)
        .sortWithinPartitions(key)
        .select(key, "rare", entries)
        .join(frequent, "term", "left")
    )
    coalesced_cols = [
        coalesce(col("rare")[name], name).alias(name) for name in lookup_cols
    ]
    return joined.select(
        key, "term", *coalesced_cols, col("term_count").cast("long")
    ).filter(col("term_id").isNotNull())


def _normalize_by_key(
    key: str, names: Sequence[str], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """L2-normalize columns per run of equal keys, buffering each batch's last run in case it spans batches."""

    def find_key_offsets(rows: pa.RecordBatch) -> np.ndarray:
        keys = (
            rows[key].dictionary_encode("encode").indices
            if rows[key].null_count
            else rows[key]
        )
        return find_run_offsets(keys.to_numpy(zero_copy_only=False))

    def normalize_batch(rows: pa.RecordBatch) -> pa.RecordBatch:
        offsets = find_key_offsets(rows)
        for name in names:
            values = rows[name].to_numpy()
            norms = np.repeat(np.sqrt(row_sums(values**2, offsets)), np.diff(offsets))
            rows = rows.set_column(
                rows.schema.get_field_index(name), name, pa.array(values / norms)
            )
        return rows

    pending = []
    for batch in batches:
        rows = pa.concat_batches([*pending, batch])
        last_run_start = find_key_offsets(rows)[-2]
        pending = [rows[last_run_start:]]
        yield normalize_batch(rows[:last_run_start])
    yield from map(normalize_batch, pending)
