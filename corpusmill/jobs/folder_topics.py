"""Fit a topic model on a directory tree of arbitrarily named message files.

Outputs: ``documents`` (each file's path and word count) and the CSV files ``topic_terms`` and
``doc_topics``. The ``docname`` column holds the file path.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, size

from corpusmill.core.scratch import materialize
from corpusmill.jobs.message_topics import with_topics, write_topic_files
from corpusmill.operators.text.cleaning import extract_message_bodies, topic_words
from corpusmill.operators.text.lexicon import Lexicon
from corpusmill.operators.topics.corpus import TopicCorpus
from corpusmill.sources.folders import read_by_inventory, read_inventory, read_tree
from corpusmill.sources.versions import publish


def run(
    spark: SparkSession,
    tree: str,
    lexicon: str,
    output: str,
    n_topics: int = 20,
    inventory: str | None = None,
    prefix: str | None = None,
) -> str:
    """Fit topics on the message bodies of all Latin-1 files under ``tree``. Paths are not used as features.

    Pass a storage ``inventory`` report to avoid directory listing; ``prefix`` is the tree's path in that report.
    """
    if inventory is None:
        files_df = read_tree(spark, tree)
    else:
        files_df = read_by_inventory(
            read_inventory(spark, inventory, prefix or ""), tree
        )
    bodies_df = extract_message_bodies(files_df).select(
        col("path").alias("docname"), "body"
    )
    words_df = materialize(
        topic_words(bodies_df, "docname", "body", Lexicon.read(spark, lexicon)).drop(
            "body"
        ),
        "words",
    )
    with publish(spark, output) as version_dir:
        words_df.select(
            "docname", size("words").cast("long").alias("n_words")
        ).write.parquet(f"{version_dir}/documents")
        write_topic_files(TopicCorpus.fit(words_df, "docname"), n_topics, version_dir)
    return version_dir


def report(spark: SparkSession, version_dir: str) -> DataFrame:
    """Return each file's published topic mixture and main topic, both null if it has no in-vocabulary words."""
    return with_topics(
        spark.read.parquet(f"{version_dir}/documents"), version_dir, multiline=True
    )
