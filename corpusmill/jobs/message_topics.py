"""Fit a topic model on archived forum messages and infer each message's topic proportions.

Outputs: ``messages`` (the stripped bodies as text), ``docnames`` (a mapping from those lines to message IDs and
paths), and the CSV files ``topic_terms`` and ``doc_topics``.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, format_string

from corpusmill.core.rows import explode_array
from corpusmill.core.runtime import run_concurrently
from corpusmill.core.scratch import materialize, write_and_reload
from corpusmill.functions.arrays import collect_in_order
from corpusmill.operators.text.cleaning import extract_message_bodies, topic_words
from corpusmill.operators.text.lexicon import Lexicon
from corpusmill.operators.topics.corpus import TopicCorpus
from corpusmill.operators.topics.reports import top_terms, with_main_topic
from corpusmill.operators.topics.training import SHORT_PATIENCE, TopicTrainer
from corpusmill.sources.delimited import read_csv, write_csv
from corpusmill.sources.lines import write_numbered_lines
from corpusmill.sources.messages import read_messages
from corpusmill.sources.versions import publish

TERMS_PER_TOPIC = 10


def run(
    spark: SparkSession,
    archives: str,
    lexicon: str,
    output: str,
    n_topics: int = 20,
    inventory: str | None = None,
    prefix: str | None = None,
) -> str:
    """Fit topics on all message bodies in archives or a directory tree. Headers and paths are not used as features.

    Pass a storage ``inventory`` report to avoid directory listing; ``prefix`` is the messages' path in that report.
    """
    bodies_df = materialize(
        extract_message_bodies(read_messages(spark, archives, inventory, prefix)).drop(
            "content"
        ),
        "bodies",
    )
    with publish(spark, output) as version_dir:

        def write_bodies() -> DataFrame:
            lines_df = write_numbered_lines(
                bodies_df, f"{version_dir}/messages", "message_id", "body"
            )
            id_mapping_df = lines_df.select(
                "message_id", format_string("messages:%d", "line").alias("docname")
            )
            return write_and_reload(
                id_mapping_df.join(bodies_df.drop("body"), "message_id"),
                f"{version_dir}/docnames",
            )

        words_df = topic_words(
            bodies_df, "message_id", "body", Lexicon.read(spark, lexicon)
        )
        docnames_df, corpus = run_concurrently(
            spark, write_bodies, lambda: TopicCorpus.fit(words_df, "message_id")
        )
        write_topic_files(corpus, n_topics, version_dir, docnames_df)
    return version_dir


def report(spark: SparkSession, version_dir: str) -> DataFrame:
    """Return each message's published topic mixture and main topic, both null if it has no in-vocabulary words."""
    return with_topics(
        spark.read.schema("message_id bigint, docname string").parquet(
            f"{version_dir}/docnames"
        ),
        version_dir,
    )


def write_topic_files(
    corpus: TopicCorpus,
    n_topics: int,
    version_dir: str,
    docnames_df: DataFrame | None = None,
) -> None:
    """Fit a topic model and write both topic CSV files. A corpus keyed by ``message_id`` requires ``docnames_df``."""
    spark = corpus.vectors.sparkSession
    non_empty_df = corpus.long_documents(threshold=0)
    model, _ = TopicTrainer(n_topics, patience=SHORT_PATIENCE).fit(
        non_empty_df, corpus.terms
    )
    mixtures_df = model.infer(non_empty_df)
    doc_topics_df = (
        mixtures_df
        if docnames_df is None
        else mixtures_df.join(docnames_df, "message_id")
    )
    run_concurrently(
        spark,
        lambda: write_csv(
            top_terms(model.table(spark), TERMS_PER_TOPIC).drop("rank"),
            f"{version_dir}/topic_terms",
        ),
        lambda: write_csv(
            explode_array(
                doc_topics_df, ["docname"], "proportions", "proportion", "topic"
            ),
            f"{version_dir}/doc_topics",
        ),
    )


def with_topics(
    documents_df: DataFrame, version_dir: str, multiline: bool = False
) -> DataFrame:
    """Join published topic mixtures and main topics on ``docname``. Set ``multiline`` if names may contain newlines."""
    spark = documents_df.sparkSession
    topic_terms_df = read_csv(
        spark,
        f"{version_dir}/topic_terms",
        "topic int, term string, weight double",
        multiline=False,
    )
    schema = "docname string, topic int, proportion double"
    doc_topics_df = read_csv(
        spark, f"{version_dir}/doc_topics", schema, multiline=multiline
    )
    mixtures_df = doc_topics_df.groupBy("docname").agg(
        collect_in_order(col("topic"), col("proportion")).alias("proportions")
    )
    return with_main_topic(
        documents_df.join(mixtures_df, "docname", "left").select(
            *documents_df.columns, "proportions"
        ),
        topic_terms_df,
    )
