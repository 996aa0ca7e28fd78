"""Prepare topic model training data from forum messages in archives or a directory tree.

Outputs: ``vocabulary.txt``, count ``vectors`` by split and shard, the source ``paths`` by message ID, and
``summary.json``, which reports how many messages were dropped as too short.
"""

from pyspark.sql import DataFrame, SparkSession

from corpusmill.core.rows import create_local_dataframe
from corpusmill.core.runtime import run_concurrently
from corpusmill.core.storage import Location
from corpusmill.operators.text.cleaning import extract_message_bodies, topic_words
from corpusmill.operators.text.lexicon import Lexicon
from corpusmill.operators.topics.corpus import VOCABULARY_SIZE, TopicCorpus
from corpusmill.sources.messages import read_messages
from corpusmill.sources.model_files import read_vocabulary, write_vocabulary
from corpusmill.sources.shards import read_shards, write_shards
from corpusmill.sources.versions import publish, current_version_path


def run(
    spark: SparkSession,
    archives: str,
    lexicon: str,
    output: str,
    vocabulary_size: int = VOCABULARY_SIZE,
    inventory: str | None = None,
    prefix: str | None = None,
) -> str:
    """Extract, clean and vectorize message bodies; the vocabulary is fitted before any messages are dropped.

    Pass a storage ``inventory`` report and the messages' ``prefix`` within it to avoid directory listing.
    """
    messages_df = read_messages(spark, archives, inventory, prefix)
    corpus = build_message_corpus(
        messages_df, Lexicon.read(spark, lexicon), vocabulary_size
    )
    return publish_corpus(
        spark, corpus, output, messages_df.select("message_id", "path")
    )


def build_message_corpus(
    messages_df: DataFrame, lexicon: Lexicon, vocabulary_size: int = VOCABULARY_SIZE
) -> TopicCorpus:
    """Build the vocabulary and count vectors from raw messages."""
    words_df = topic_words(
        extract_message_bodies(messages_df), "message_id", "body", lexicon
    )
    return TopicCorpus.fit(words_df, "message_id", vocabulary_size)


def publish_corpus(
    spark: SparkSession,
    corpus: TopicCorpus,
    output: str,
    paths_df: DataFrame | None = None,
) -> str:
    """Publish a corpus in the layout that :mod:`.topic_model` expects for training."""
    vocabulary_df = create_local_dataframe(
        spark, list(enumerate(corpus.terms)), "term_id int, term string"
    )
    with publish(spark, output) as version_dir:
        if paths_df is not None:
            paths_df.write.parquet(f"{version_dir}/paths")
        run_concurrently(
            spark,
            lambda: write_vocabulary(vocabulary_df, f"{version_dir}/vocabulary.txt"),
            lambda: write_shards(
                corpus.long_documents(), f"{version_dir}/vectors", "message_id"
            ),
            lambda: Location(spark, f"{version_dir}/summary.json").write_json(
                corpus.summary().first().asDict()
            ),
        )
    return version_dir


def read_corpus(spark: SparkSession, output: str) -> TopicCorpus:
    """Read the current corpus at ``output``, validating that the vector length matches the vocabulary size."""
    version_dir = current_version_path(spark, output)
    vector_length = Location(spark, f"{version_dir}/summary.json").read_json()[
        "vector_length"
    ]
    rows = (
        read_vocabulary(spark, f"{version_dir}/vocabulary.txt")
        .orderBy("term_id")
        .take(vector_length + 1)
    )
    if len(rows) != vector_length:
        raise ValueError(
            f"the vectors in {version_dir} have length {vector_length}, which is not the size of the vocabulary"
        )
    return TopicCorpus(
        [row.term for row in rows],
        read_shards(spark, f"{version_dir}/vectors", "message_id"),
    )
