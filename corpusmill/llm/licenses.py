"""Detect license names and notices in documents by diagonal voting, using only DataFrame functions.

Each word n-gram in a document is joined to its positions in the templates. A match votes for its *diagonal*: the
word offset at which the template would start in the document. Insertions and deletions shift matches to nearby
diagonals, so those are merged. Candidate spans with enough votes are verified by edit distance.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_max,
    array_position,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    count,
    count_if,
    decode,
    flatten,
    floor,
    get,
    greatest,
    lag,
    least,
    levenshtein,
    lit,
    lower,
    posexplode,
    regexp_extract_all,
    size,
    sort_array,
    struct,
    transform,
    try_mod,
    unhex,
    when,
    xxhash64,
)

from corpusmill.core.joins import broadcast_if_small
from corpusmill.core.rows import explode_array
from corpusmill.functions.arrays import bind, constant_array, evaluate_once
from corpusmill.llm.license_templates import TEMPLATES, LicenseTemplate

WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
NGRAM_SIZE = 3
MAX_TEMPLATE_WORDS = 20_000

_TEMPLATE_SCHEMA = "struct<label:string,text:string,min_similarity:double>"
# Word-level edit distance encodes each word as one CJK ideograph; the block has room for every word of a template.
_BASE_CODE_POINT = 0x4E00


def scan_licenses(
    docs: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    templates: Sequence[LicenseTemplate] = TEMPLATES,
) -> DataFrame:
    """Return ``(key, n_words, spans)`` per key, where each span is ``(start, end, template, label, similarity)``.

    Words are runs of ASCII letters, digits and non-ASCII characters; matching is case-insensitive. ``start`` and
    ``end`` (exclusive) are zero-based word offsets, and ``template`` is an index into ``templates``. Similarity is
    ``1 - edit_distance / max_length``, in words. Spans are sorted, and those of different templates may overlap.

    Null text is treated as empty. Rows with the same key, including null, are merged into one row with all their
    distinct spans and the maximum ``n_words``. Other columns are ignored.
    """
    template_table = _build_template_table(docs.sparkSession, templates)
    tokenized_docs = docs.select(
        col(key).alias("key"),
        evaluate_once(_words(coalesce(text, lit("")))).alias("words"),
    )
    matches = _find_ngram_matches(tokenized_docs, template_table)
    diagonals = matches.groupBy("key", "template", "diagonal").agg(
        F.max("n_words").alias("n_words"),
        count("*").alias("votes"),
        F.first("drift").alias("drift"),
        F.max("context").alias("context"),
    )
    candidates = _merge_diagonals(diagonals).join(
        broadcast_if_small(template_table.drop("drift")), "template", "left"
    )
    scored_spans = candidates.select(
        "key",
        "n_words",
        evaluate_once(_find_best_span()).alias("span"),
        "min_similarity",
    )
    accepted_span = when(col("span.similarity") >= col("min_similarity"), col("span"))
    return scored_spans.groupBy(col("key").alias(key)).agg(
        F.max("n_words").cast("long").alias("n_words"),
        sort_array(collect_set(accepted_span)).alias("spans"),
    )


def _words(text: Column) -> Column:
    return regexp_extract_all(lower(text), lit(WORD), 0)


def _build_template_table(
    spark: SparkSession, templates: Sequence[LicenseTemplate]
) -> DataFrame:
    """Validate the templates and return ``(template, label, min_similarity, wording, drift)``.

    ``drift`` is the maximum difference in word count between a template and a match.
    """
    template_array = constant_array(
        [template._asdict() for template in templates], _TEMPLATE_SCHEMA
    )
    table = (
        spark.range(0, 1, 1, 1)
        .select(posexplode(template_array).alias("template", "given"))
        .select(
            "template",
            "given.label",
            "given.min_similarity",
            _words(col("given.text")).alias("wording"),
        )
    )
    is_valid = size("wording").between(2, MAX_TEMPLATE_WORDS) & col(
        "min_similarity"
    ).between(0.5, 1)
    if invalid_row := table.filter(~is_valid).first():
        raise ValueError(
            f"template {invalid_row.template} needs 2 to {MAX_TEMPLATE_WORDS} words and similarity from 0.5"
        )
    return table.withColumn(
        "drift", floor(size("wording") * (1 / col("min_similarity") - 1)).cast("int")
    )


def _hash_ngrams(words: Column, width: int) -> Column:
    return transform(
        words,
        lambda _, i: xxhash64(lit(width), *(get(words, i + n) for n in range(width))),
    )


def _find_ngram_matches(documents: DataFrame, templates: DataFrame) -> DataFrame:
    """Return one row per n-gram match, with the words around its diagonal, plus one placeholder row per document.

    Two-word templates are matched on bigrams. All others use longer n-grams, which give far fewer false positives.
    """
    template_words = col("wording")
    words = col("words")
    template_ngrams = when(
        size(template_words) == 2, F.slice(_hash_ngrams(template_words, 2), 1, 1)
    ).otherwise(
        F.slice(
            _hash_ngrams(template_words, NGRAM_SIZE),
            1,
            size(template_words) - NGRAM_SIZE + 1,
        )
    )
    ngram_positions = posexplode(template_ngrams).alias("at", "gram")
    index = broadcast_if_small(
        templates.select(
            "template", "drift", size(template_words).alias("size"), ngram_positions
        )
    )

    all_ngrams = concat(
        array(lit(None).cast("long")),
        _hash_ngrams(words, 2),
        _hash_ngrams(words, NGRAM_SIZE),
    )
    hashed_docs = documents.withColumn("grams", evaluate_once(all_ngrams))
    doc_ngrams = explode_array(hashed_docs, ["key", "words"], "grams", "gram", "number")
    matches = doc_ngrams.join(index, "gram", "left").filter(
        col("template").isNotNull() | (col("number") == 0)
    )
    diagonal = try_mod(col("number") - 1, size(words)) - col("at")
    context_start = greatest(diagonal - col("drift"), lit(0))
    context = F.slice(
        words, context_start + 1, diagonal + col("size") + col("drift") - context_start
    )
    return matches.select(
        "key",
        size(words).alias("n_words"),
        "template",
        "drift",
        diagonal.alias("diagonal"),
        context.alias("context"),
    )


def _merge_diagonals(diagonals: DataFrame) -> DataFrame:
    """For each document and template, merge consecutive diagonals at most ``drift`` apart into one row."""
    window = Window.partitionBy("key", "template").orderBy("diagonal")
    starts_run = col("diagonal") - lag("diagonal").over(window) > col("drift")
    runs = diagonals.withColumn("starts_run", starts_run).withColumn(
        "run", count_if("starts_run").over(window)
    )
    return runs.groupBy("key", "template", "run").agg(
        F.max("n_words").alias("n_words"),
        F.sum("votes").alias("votes"),
        collect_list("diagonal").alias("diagonals"),
        F.max(struct("votes", "diagonal", "drift", "context")).alias("best"),
    )


def _find_best_span() -> Column:
    """Return the most similar span bounded by diagonals near the top-voted one, or null if there are too few votes."""
    template_words = col("wording")
    best = col("best")
    template_size = size("wording")
    context_start = greatest(best["diagonal"] - best["drift"], lit(0))

    def encode_words(words: Column) -> Column:
        hex_codes = transform(
            words,
            lambda word: F.hex(array_position(template_words, word) + _BASE_CODE_POINT),
        )
        return decode(unhex(array_join(hex_codes, "")), "UTF-16BE")

    def score_span(start_diagonal: Column, end_diagonal: Column) -> Column:
        start = greatest(start_diagonal, context_start)
        length = greatest(
            least(end_diagonal + template_size, context_start + size(best["context"]))
            - start,
            lit(0),
        )
        distance = levenshtein(
            encode_words(F.slice(best["context"], start - context_start + 1, length)),
            encode_words(template_words),
        )
        similarity = 1 - distance / greatest(template_size, length)
        return struct(
            similarity.alias("similarity"), start.alias("start"), length.alias("length")
        )

    nearby_diagonals = F.filter(
        "diagonals",
        lambda diagonal: F.abs(diagonal - best["diagonal"]) <= best["drift"],
    )
    best_span = array_max(
        flatten(
            transform(
                nearby_diagonals,
                lambda first: transform(
                    nearby_diagonals, lambda last: score_span(first, last)
                ),
            )
        )
    )
    # Count filter: each word edit removes at most the votes of the n-grams containing that word.
    min_votes = (
        template_size
        - NGRAM_SIZE
        + 1
        - NGRAM_SIZE * ceil(template_size * (1 - col("min_similarity")))
    )
    labeled_span = bind(
        best_span,
        lambda span: struct(
            span["start"].cast("long").alias("start"),
            (span["start"] + span["length"]).cast("long").alias("end"),
            "template",
            "label",
            span["similarity"].alias("similarity"),
        ),
    )
    return when(col("votes") >= min_votes, labeled_span)
