"""Online topic model training on a stream of raw messages, without reprocessing earlier messages.

Outputs: a new ``model`` version after every batch, for use by :mod:`corpusmill.jobs.topic_inference`, and the count
vectors of the ``validation`` messages, on which :func:`validate` evaluates the current model.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from corpusmill.core.joins import collect_if_small
from corpusmill.core.runtime import run_concurrently
from corpusmill.core.scratch import materialize
from corpusmill.core.storage import Location
from corpusmill.functions.numbers import TRAIN, VALIDATION
from corpusmill.operators.text.cleaning import extract_message_bodies, topic_words
from corpusmill.operators.text.lexicon import Lexicon
from corpusmill.operators.topics.corpus import TopicCorpus
from corpusmill.operators.topics.online import TopicLearner, held_out_loss
from corpusmill.operators.topics.training import TopicTrainer
from corpusmill.sources.model_files import read_vocabulary
from corpusmill.sources.versions import VersionStore, publish, current_version_path
from corpusmill.streaming.arrivals import FileStreamSource, append_batch, read_appended

# Training repeats over the initial mini-batches until the relative loss improvement falls below this threshold.
TOLERANCE = 0.01


def learn_topics(
    spark: SparkSession,
    messages: FileStreamSource,
    vocabulary: str,
    lexicon: str,
    output: str,
    n_topics: int = 20,
    batch_size: int = 0,
) -> StreamingQuery:
    """Update a stored topic model over a vocabulary file, once per ``batch_size`` incoming training messages.

    If ``batch_size`` is 0, the mini-batch size scales with the number of messages in the micro-batch.
    """
    word_lists = Lexicon.read(spark, lexicon)
    model_store = VersionStore(spark, f"{output}/model")
    terms = _read_terms(spark, vocabulary)

    def commit_model(learner: TopicLearner, batch_id: int) -> None:
        version_dir = model_store.new_folder("run")
        learner.save(spark, f"{model_store.root}/{version_dir}/learner.json")
        learner.model().save(spark, f"{model_store.root}/{version_dir}/model.json")
        model_store.commit({"folder": version_dir, "batch_id": batch_id})

    def train_on_batch(batch_df: DataFrame, batch_id: int) -> None:
        # The batch ID is committed with the model, so replayed batches are skipped rather than trained on twice.
        if batch_id <= model_store.latest()["batch_id"]:
            return
        words = topic_words(
            extract_message_bodies(batch_df), "message_id", "body", word_lists
        )
        vectors = materialize(
            TopicCorpus.encode(words, "message_id", terms).long_documents(),
            "count-vectors",
        )
        train_df, validation_df = (
            vectors.filter(col("split") == split) for split in (TRAIN, VALIDATION)
        )
        learner, _ = run_concurrently(
            spark,
            lambda: load_current_learner(spark, output).learn(
                train_df, "message_id", batch_size
            ),
            lambda: append_batch(validation_df, f"{output}/validation", batch_id),
        )
        commit_model(learner, batch_id)

    if not model_store.latest():
        commit_model(
            TopicLearner.start(terms, TopicTrainer(n_topics, tolerance=TOLERANCE)),
            batch_id=-1,
        )
    current_learner = load_current_learner(spark, output)
    if (current_learner.terms, current_learner.settings.n_topics) != (terms, n_topics):
        raise ValueError(
            f"{output} was started with another vocabulary or number of topics"
        )
    return messages.start(spark, "messages", output, train_on_batch)


def validate(spark: SparkSession, output: str) -> str:
    """Evaluate the stream's current model on all validation messages and publish the loss to ``<output>/loss``."""
    learner = load_current_learner(spark, output)
    vectors_path = f"{output}/validation"
    can_evaluate = learner.n_documents and Location(spark, vectors_path).names()
    loss = (
        held_out_loss(learner.model(), read_appended(spark, vectors_path))
        if can_evaluate
        else None
    )
    with publish(spark, f"{output}/loss") as loss_dir:
        Location(spark, f"{loss_dir}/loss.json").write_json(
            {"n_train": learner.n_documents, "validation_loss": loss}
        )
    return loss_dir


def load_current_learner(spark: SparkSession, output: str) -> TopicLearner:
    """Load the latest learner committed by :func:`learn_topics`."""
    return TopicLearner.load(
        spark, f"{current_version_path(spark, f'{output}/model')}/learner.json"
    )


def _read_terms(spark: SparkSession, vocabulary: str) -> list[str]:
    rows = collect_if_small(
        read_vocabulary(spark, vocabulary).select("term_id", "term")
    )
    if rows is None:
        raise ValueError(f"{vocabulary} has too many terms for a topic model")
    return [row.term for row in sorted(rows)]
