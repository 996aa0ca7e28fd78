"""Training-data queries: each is a function of ``(spark, sf_dir)`` that runs one operator on a table in ``sf_dir``."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_max,
    array_min,
    coalesce,
    col,
    concat_ws,
    crc32,
    length,
    lit,
    lower,
    sha2,
    size,
    struct,
    transform,
)

from corpusmill.core.joins import LookupTable
from corpusmill.core.rows import create_local_dataframe
from corpusmill.core.scratch import materialize, scratch_path
from corpusmill.functions.arrays import evaluate_once, sorted_set
from corpusmill.llm.decontamination import ContaminationDetector
from corpusmill.llm.filter_audit import STANDARD_FILTERS, FilterAudit
from corpusmill.llm.graph_search import find_nearest_neighbours
from corpusmill.llm.html_extraction import fit_content_model
from corpusmill.llm.jaccard_join import jaccard_join
from corpusmill.llm.language_id import fit_language_model
from corpusmill.llm.license_templates import CORE_NAMES
from corpusmill.llm.licenses import scan_licenses
from corpusmill.llm.packing import pack_pieces
from corpusmill.llm.pii import fit_pii_model
from corpusmill.llm.pii_labelers import PII_TYPES
from corpusmill.llm.quality import fit_quality_model
from corpusmill.llm.tokenizing import tokenize_into_pieces
from corpusmill.llm.url_filter import RULE_SCHEMA, filter_urls, looks_like_spam
from corpusmill.llm.vector_codes import fit_codebooks, is_valid_vector
from corpusmill.sources.tables import read_table, table_path
from corpusmill.streaming.arrivals import backfill

SEQUENCE_LENGTH = 1024
EOD_TOKEN_ID = 2
URL_RULES = (
    ("net", "/", "block"),
    ("example.net", "/en/", "allow"),
    ("example.com", "/de/", "block"),
    ("org", "/fr/", "allow"),
)


def get_default_tokenizer_path() -> str:
    """Return the path of the byte-level BPE file under the ``TOKENIZER_DIR`` environment variable's directory."""
    return f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.json"


def near_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Cluster near-duplicate documents using a Jaccard similarity threshold of 0.75 on five-word shingle sets."""
    return jaccard_join(_read_documents(spark, sf_dir))


def license_mentions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's MIT, Apache and GPL mention positions, all detected licenses and the top similarity."""
    spans = col("spans")
    core_mentions = F.filter(spans, lambda span: span["template"] < len(CORE_NAMES))
    return scan_licenses(_read_documents(spark, sf_dir)).select(
        "doc_id",
        "n_words",
        size(core_mentions).cast("long").alias("n_base"),
        array_min(core_mentions["start"]).alias("first_word"),
        array_max(core_mentions["start"]).alias("last_word"),
        array_join(sorted_set(core_mentions["label"]), ",").alias("base_labels"),
        array_join(sorted_set(spans["label"]), ",").alias("labels"),
        coalesce(array_max(spans["similarity"]), lit(0.0)).alias("score"),
    )


def benchmark_leaks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return one row per matching document and benchmark item, with the passage. Clean documents are omitted."""
    return ContaminationDetector().find(
        _read_documents(spark, sf_dir), read_table(spark, sf_dir, "benchmark")
    )


def quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score each document's quality with a model trained on the labels of two of three folds."""
    docs = _read_documents(spark, sf_dir)
    held_out = _fold_id(3) == 1
    model = fit_quality_model(
        docs, read_table(spark, sf_dir, "labels").filter(~held_out)
    )
    scored = docs.select(
        "doc_id",
        held_out.alias("held_out"),
        model.assess("text")["score"].alias("score"),
    )
    return scored.withColumn("predicted", (col("score") >= 0.5).cast("int"))


def languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict each document's language with a model trained on three of four folds."""
    docs = _read_documents(spark, sf_dir)
    held_out = _fold_id(4) == 2
    prediction = fit_language_model(docs.filter(~held_out)).predict(spark, "text")
    predictions = docs.select(
        "doc_id", held_out.alias("held_out"), prediction.alias("guess")
    )
    return predictions.select(
        "doc_id", "held_out", col("guess.lang").alias("lang_pred"), "guess.score"
    )


def personal_data(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return per-document counts and a digest of the high-confidence PII types, and all spans as ``kind:start:end``."""
    docs = _read_documents(spark, sf_dir)
    high_confidence_types = [
        pii_type.name for pii_type in PII_TYPES if pii_type.certain
    ]

    def filter_spans(*type_names: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*type_names))

    def format_spans(spans: Column) -> Column:
        return array_join(
            transform(
                spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    return docs.select(
        "doc_id", evaluate_once(fit_pii_model(docs).spans("text")).alias("spans")
    ).select(
        "doc_id",
        *(
            size(filter_spans(name)).cast("long").alias(f"n_{name}")
            for name in high_confidence_types
        ),
        sha2(format_spans(filter_spans(*high_confidence_types)), 256).alias(
            "base_sha256"
        ),
        format_spans(col("spans")).alias("spans"),
    )


def url_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Allow or block each page's URL using ``URL_RULES``, falling back to its host's spam rate."""
    rules = create_local_dataframe(spark, URL_RULES, RULE_SCHEMA)
    return filter_urls(
        read_table(spark, sf_dir, "pages", spread=True), looks_like_spam("html"), rules
    )


def nearest_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find the ten nearest neighbours of each embedding whose id is divisible by 100. ``score`` is the distance."""
    vectors = read_table(spark, sf_dir, "embeddings")
    neighbours = find_nearest_neighbours(
        vectors, vectors.filter(col("vec_id") % 100 == 0)
    )
    return neighbours.toDF("query_id", "rank", "vec_id", "score")


def page_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Extract each page's main text with a model trained on the pages whose markup identifies the article."""
    pages = read_table(spark, sf_dir, "pages", spread=True)
    texts = pages.select(
        "page_id", "url", fit_content_model(pages).main_text("html").alias("text")
    )
    return texts.withColumn("n_chars", length("text").cast("long"))


def packed_sequences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Pack tokenized documents into training sequences and return each piece's position and token id checksum."""
    pieces = tokenize_into_pieces(
        _read_documents(spark, sf_dir),
        get_default_tokenizer_path(),
        EOD_TOKEN_ID,
        SEQUENCE_LENGTH,
    )
    return pack_pieces(
        pieces.withColumn("ids_crc32", crc32("ids")).drop("ids"), SEQUENCE_LENGTH
    )


def filter_interactions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report per-language removals by each of four text filters and the duplicate filter in all 120 orderings."""
    audit = FilterAudit(STANDARD_FILTERS)
    output_path = scratch_path(spark, "audit")
    files = backfill(spark, table_path(sf_dir, "documents"))
    audit.start(
        files, read_table(spark, sf_dir, "labels"), output_path
    ).awaitTermination()
    return audit.report(audit.counters(spark, output_path))


def quantize_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Encode valid embeddings as eight codebook entries, with per-vector and per-label error and a codebook digest."""
    vectors = read_table(spark, sf_dir, "embeddings").filter(
        is_valid_vector("embedding")
    )
    codebooks = fit_codebooks(vectors)
    # Wrap the label in a struct to make the join null-safe.
    label = struct("label").alias("label")
    encoded = codebooks.encode("embedding").alias("encoded")
    codes = materialize(
        vectors.select("vec_id", label, encoded).select("vec_id", "label", "encoded.*"),
        "codes",
    )
    label_errors = LookupTable(
        codes.groupBy("label").agg(F.sum("error").alias("label_error")), "label"
    )
    digest = lit(codebooks.fingerprint()).alias("codebooks_sha256")
    return label_errors.join(codes).select(
        "vec_id", lower(F.hex("code")).alias("code"), "error", "label_error", digest
    )


def _read_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    return read_table(spark, sf_dir, "documents", spread=True)


def _fold_id(n_folds: int) -> Column:
    return crc32(col("doc_id").cast("string")) % n_folds
