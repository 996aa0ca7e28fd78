"""Pipeline that turns a table of raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the input table directory, and processes the full output
of the previous stage. All stages except the last preserve their input columns. Each output is materialized as Parquet
in the session's shared directory, so losing an executor recomputes at most part of one stage.
:func:`run_with_checkpoints` persists the outputs after the application exits, so an interrupted run can resume after
its last completed stage.

Every stage processes full texts of any length, tolerates extra columns, and returns empty output for empty input. A
stage may reduce the session's Arrow batch size; :func:`run` and :func:`run_with_checkpoints` restore it once the
stage's output is written.
"""

import argparse
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, length, struct, when

from corpusmill.core.runtime import get_session, restoring
from corpusmill.core.scratch import materialize, write_and_reload
from corpusmill.core.storage import Location
from corpusmill.functions.arrays import evaluate_once
from corpusmill.llm.decontamination import ContaminationDetector
from corpusmill.llm.jaccard_join import drop_near_duplicates
from corpusmill.llm.language_id import fit_language_model
from corpusmill.llm.packing import assemble_sequences, pack_pieces
from corpusmill.llm.pii import fit_pii_model
from corpusmill.llm.queries import (
    EOD_TOKEN_ID,
    SEQUENCE_LENGTH,
    get_default_tokenizer_path,
)
from corpusmill.llm.tokenizing import tokenize_into_pieces
from corpusmill.sources.tables import read_table
from corpusmill.sources.versions import VersionStore, publish, current_version_path

MIN_LANGUAGE_SCORE = 0.5
MIN_TYPICALITY = 0.25
ARROW_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
ARROW_BATCH_BYTES = 2 << 20


def keep_identified(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts that are null, contain no letters, are gibberish, or do not match a single known language.

    The model is trained on documents with a ``lang`` label and fills in the missing labels. If no document is labeled,
    every text containing a letter is kept. Rows are evaluated independently, including duplicates.
    """
    _configure_batch_size(spark)
    model = fit_language_model(docs)
    if not model.languages:
        return docs.filter(col("text").rlike(r"\p{L}"))
    prediction = evaluate_once(model.predict(spark, "text", MIN_TYPICALITY)).alias(
        "guess"
    )
    identified_df = docs.select(struct("*").alias("row"), prediction).filter(
        col("guess.score") >= MIN_LANGUAGE_SCORE
    )
    labeled_row = col("row").withField("lang", coalesce("row.lang", "guess.lang"))
    return identified_df.select(labeled_row.alias("row")).select("row.*")


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop exact and near duplicates, keeping one row with the smallest id per group and all texts without words."""
    _configure_batch_size(spark)
    return drop_near_duplicates(docs)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows containing a ``benchmark`` table item, checking each independently; null and empty texts are kept."""
    _configure_batch_size(spark)
    return ContaminationDetector().drop_contaminated(
        docs, read_table(spark, sf_dir, "benchmark")
    )


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with placeholders, preserving all rows, including duplicates.

    Null and empty texts are unchanged, and ``n_chars`` is recomputed for modified texts.
    """
    masked_df = docs.select(
        struct("*").alias("row"),
        evaluate_once(fit_pii_model(docs).redact("text")).alias("masked"),
    )
    row = col("row").withField("text", col("masked"))
    if "n_chars" in docs.columns:
        n_chars = when(col("masked") != col("row.text"), length("masked")).otherwise(
            col("row.n_chars")
        )
        row = row.withField("n_chars", n_chars)
    return masked_df.select(row.alias("row")).select("row.*")


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and pack documents, returning ``(doc_id, piece, start, length, ids, sequence_id, offset)``.

    Null texts are treated as empty, and duplicate rows are each packed.
    :func:`corpusmill.llm.packing.assemble_sequences` concatenates the pieces of each sequence.
    """
    _configure_batch_size(spark)
    return pack_pieces(
        tokenize_into_pieces(
            docs, get_default_tokenizer_path(), EOD_TOKEN_ID, SEQUENCE_LENGTH
        ),
        SEQUENCE_LENGTH,
    )


def _configure_batch_size(spark: SparkSession) -> None:
    """Cap the Arrow batch size; by default each core holds several off-heap copies of tens of megabytes of text."""
    spark.conf.set(ARROW_BATCH_SETTING, ARROW_BATCH_BYTES)


STAGES = [
    ("language_id", keep_identified),
    ("near_duplicates", keep_one_per_group),
    ("decontamination", keep_uncontaminated),
    ("pii", mask_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table."""
    docs = read_table(spark, sf_dir, "documents", spread=True)
    for name, stage in STAGES:
        with restoring(spark, ARROW_BATCH_SETTING):
            docs = materialize(stage(spark, docs, sf_dir), name)
    return docs


def run_with_checkpoints(spark: SparkSession, sf_dir: str, work: str) -> DataFrame:
    """Apply all stages like :func:`run`, checkpointing each output under ``work`` and reusing existing checkpoints.

    Each stage's manifest records its input path and output row count (``rows``). A completed stage reruns only when
    its input path changes, so tables modified in place require a new ``work`` directory.
    """
    docs = read_table(spark, sf_dir, "documents", spread=True)
    input_path = str(Location(spark, sf_dir))
    for name, stage in STAGES:
        versions = VersionStore(spark, f"{work}/{name}")
        if versions.latest().get("input") != input_path:
            version_dir = versions.new_folder("run")
            with restoring(spark, ARROW_BATCH_SETTING):
                output_df = write_and_reload(
                    stage(spark, docs, sf_dir), str(versions.root / version_dir)
                )
            versions.commit(
                {"folder": version_dir, "input": input_path, "rows": output_df.count()}
            )
        input_path = current_version_path(spark, f"{work}/{name}")
        docs = spark.read.parquet(input_path)
    return docs


def main(argv: Sequence[str] | None = None) -> None:
    """Publish the training ``sequences`` and the ``pieces`` table that maps documents to their sequence positions."""
    parser = argparse.ArgumentParser(
        description="Clean, tokenize and pack a table of documents."
    )
    parser.add_argument("--tables", required=True)
    parser.add_argument("--output", required=True)
    parser.add_argument(
        "--work",
        help="a folder that keeps each stage's result, from which a stopped run goes on",
    )
    args = parser.parse_args(argv)
    spark = get_session("corpus pipeline")
    packed_df = (
        run_with_checkpoints(spark, args.tables, args.work)
        if args.work
        else run(spark, args.tables)
    )
    with publish(spark, args.output) as output_dir:
        assemble_sequences(packed_df).write.parquet(f"{output_dir}/sequences")
        packed_df.drop("ids").write.parquet(f"{output_dir}/pieces")
    print(output_dir)


if __name__ == "__main__":
    main()
