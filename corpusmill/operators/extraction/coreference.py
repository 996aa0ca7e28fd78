"""Rule-based coreference resolution for pronouns and definite descriptions such as "the company"."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    avg,
    coalesce,
    col,
    collect_list,
    desc,
    explode_outer,
    lit,
    size,
    sort_array,
    struct,
    when,
)

from corpusmill.core.rows import create_local_dataframe
from corpusmill.functions.arrays import bind
from corpusmill.operators.extraction.entities import (
    MENTION,
    spans_by_sentence,
    with_entities,
)
from corpusmill.operators.text.lexicon import Lexicon

PRONOUN = "pronoun"
PLURAL = "plural"
DESCRIPTION = "description"
SPEAKER = "speaker"

# Anaphors keyed by (kind, entity type). Plurals can refer to both persons and organizations.
ANAPHORS = {
    (PRONOUN, "PERSON"): (
        "he",
        "him",
        "his",
        "himself",
        "she",
        "her",
        "hers",
        "herself",
    ),
    (PRONOUN, "ORGANIZATION"): ("it", "its", "itself"),
    (PLURAL, None): ("they", "them", "their", "theirs", "themselves"),
    (DESCRIPTION, "ORGANIZATION"): (
        "the company",
        "the firm",
        "the group",
        "the corporation",
    ),
    (DESCRIPTION, "LOCATION"): ("the city", "the town"),
    (SPEAKER, "ORGANIZATION"): ("we", "our"),
}
PARTY_TYPES = ("PERSON", "ORGANIZATION")
MAX_SENTENCE_DISTANCE = 2
# Descriptions resolve to the topic (the document's first entity) for this many sentences after its last mention.
TOPIC_SENTENCES = 5


def resolve_coreferences(
    documents: DataFrame, keys: Sequence[str], text: str, lexicon: Lexicon
) -> DataFrame:
    """Return one row per anaphor and referenced entity, with its antecedent mention, or nulls if unresolved.

    A pronoun resolves to the subject (the first mention of its type) of the latest sentence that has one, at most
    two sentences back. A plural resolves to that sentence's persons and organizations: those of the first one's
    type if there are several, otherwise all. In both cases ``score`` halves with each sentence of distance.

    A first-person "we" resolves to the document's topic (the first entity of its type), scored by the topic's share
    of that type's mentions so far. A description does the same until ``TOPIC_SENTENCES`` sentences after the topic's
    last mention, then falls back to the latest subject. Entity indexes match :func:`.entities.with_entities`.
    """
    names = lexicon.entries(MENTION).select("kind", "entry", "base", "tag", "weight")
    anaphor_entries = [
        (kind, word, word, tag, 1.0)
        for (kind, tag), words in ANAPHORS.items()
        for word in words
    ]
    entries = names.unionByName(
        create_local_dataframe(documents.sparkSession, anaphor_entries, names.schema)
    )
    spans = with_entities(spans_by_sentence(documents, keys, text, entries), keys)
    spans_with_candidates = _with_parties(
        _with_candidates(_drop_spans_overlapping_mentions(spans, keys), keys), keys
    )

    def sentence_distance(mention: Column) -> Column:
        return col("sentence") - mention["sentence"]

    kind = col("kind")
    topic = col("topic")
    subject = col("subject")
    is_topic_active = (sentence_distance(topic) <= TOPIC_SENTENCES) | (
        topic["sentence"] == subject["sentence"]
    )
    refers_to_topic = (kind == SPEAKER) | ((kind == DESCRIPTION) & is_topic_active)
    singular_candidates = array(when(refers_to_topic, topic).otherwise(subject))
    candidates = when(kind == PLURAL, _plural_antecedents(col("parties"))).otherwise(
        singular_candidates
    )
    ignores_distance = kind.isin(DESCRIPTION, SPEAKER)
    antecedents = F.filter(
        candidates,
        lambda mention: ignores_distance
        | (sentence_distance(mention) <= MAX_SENTENCE_DISTANCE),
    )
    anaphors = spans_with_candidates.filter(
        kind.isin(PRONOUN, PLURAL, DESCRIPTION, SPEAKER)
    )
    return anaphors.withColumn("antecedent", explode_outer(antecedents)).select(
        *keys,
        "begin_offset",
        "end_offset",
        col("text").alias("mention"),
        "kind",
        coalesce("antecedent.type", "type").alias("type"),
        "antecedent.entity_index",
        "antecedent.canonical",
        col("antecedent.begin_offset").alias("antecedent_offset"),
        when(refers_to_topic, col("share"))
        .otherwise(F.pow(0.5, sentence_distance(col("antecedent"))))
        .alias("score"),
    )


def _mention_struct() -> Column:
    return when(
        col("kind") == MENTION,
        struct("begin_offset", "sentence", "entity_index", "canonical", "type"),
    )


def _with_candidates(spans: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add the latest ``topic`` mention, its ``share`` of mentions and the latest ``subject`` for each span's type."""
    type_window = Window.partitionBy(*keys, "type").orderBy("begin_offset")
    annotated = spans.withColumns(
        {
            "on_topic": col("entity_index") == F.min("entity_index").over(type_window),
            "subject": F.min(_mention_struct()).over(
                Window.partitionBy(*keys, "type", "sentence").orderBy("begin_offset")
            ),
        }
    )
    return annotated.withColumns(
        {
            "topic": F.max(when(col("on_topic"), _mention_struct())).over(type_window),
            "subject": F.max("subject").over(type_window),
            "share": avg(col("on_topic").cast("int")).over(type_window),
        }
    )


def _with_parties(spans: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add ``parties`` to each plural: the preceding persons and organizations in the latest sentence that has any."""
    party = when(col("type").isin(*PARTY_TYPES), _mention_struct())
    latest_sentence = F.max(party["sentence"]).over(
        Window.partitionBy(*keys).orderBy("begin_offset")
    )
    sentence_parties = sort_array(
        collect_list(party).over(Window.partitionBy(*keys, "latest"))
    )
    annotated = spans.withColumn("latest", latest_sentence).withColumn(
        "parties", when(col("kind") == PLURAL, sentence_parties)
    )
    offset = col("begin_offset")
    return annotated.withColumn(
        "parties", F.filter("parties", lambda mention: mention["begin_offset"] < offset)
    )


def _plural_antecedents(parties: Column) -> Column:
    def prefer_same_type(distinct_parties: Column) -> Column:
        same_type = F.filter(
            distinct_parties, lambda party: party["type"] == distinct_parties[0]["type"]
        )
        return when(size(same_type) > 1, same_type).otherwise(distinct_parties)

    entity_indexes = parties["entity_index"]
    return bind(
        F.filter(
            parties,
            lambda party, i: array_position(entity_indexes, party["entity_index"])
            == i + 1,
        ),
        prefer_same_type,
    )


def _drop_spans_overlapping_mentions(
    spans: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Drop non-mention spans that overlap a mention."""
    is_mention = col("kind") == MENTION
    document_window = Window.partitionBy(*keys)
    prev_mention_end = F.max(when(is_mention, col("end_offset"))).over(
        document_window.orderBy("begin_offset")
    )
    next_mention_begin = F.min(when(is_mention, col("begin_offset"))).over(
        document_window.orderBy(desc("begin_offset"))
    )
    overlaps = (prev_mention_end > col("begin_offset")) | (
        next_mention_begin < col("end_offset")
    )
    return (
        spans.withColumn("free", is_mention | ~coalesce(overlaps, lit(False)))
        .filter("free")
        .drop("free")
    )
