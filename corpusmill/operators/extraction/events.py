"""Extract business events from trigger words and the entities mentioned in the same sentence."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    col,
    collect_list,
    create_map,
    explode_outer,
    flatten,
    get,
    isnan,
    lag,
    lit,
    sort_array,
    struct,
    transform,
    when,
)

from corpusmill.functions.arrays import collect_in_order, map_runs
from corpusmill.operators.events.annotations import (
    SPAN_FIELDS,
    document_keys,
    explode_events,
    keep_event_types,
)
from corpusmill.operators.extraction.entities import (
    MENTION,
    TRIGGER,
    entity_mention_window,
    spans_by_sentence,
    with_entities,
)
from corpusmill.operators.text.lexicon import Lexicon

# Business event types for which lexicons define triggers.
EVENT_TYPES = (
    "BANKRUPTCY",
    "EMPLOYMENT",
    "CORPORATE_ACQUISITION",
    "INVESTMENT_GENERAL",
    "CORPORATE_MERGER",
    "IPO",
    "RIGHTS_ISSUE",
    "SECONDARY_OFFERING",
    "SHELF_OFFERING",
    "TENDER_OFFERING",
    "STOCK_SPLIT",
)
# Entity type -> (role if the entity precedes the event's first trigger, role otherwise).
ROLES = {
    "PERSON": ("ACTOR", "TARGET"),
    "ORGANIZATION": ("ACTOR", "TARGET"),
    "LOCATION": ("PLACE", "PLACE"),
    "DATE": ("DATE", "DATE"),
    "MONETARY_VALUE": ("AMOUNT", "AMOUNT"),
}


def annotate_events(
    documents: DataFrame,
    keys: Sequence[str],
    text: str,
    lexicon: Lexicon,
    event_types: Sequence[str] | None = None,
    rule_scores: bool = False,
) -> DataFrame:
    """Return one ``(keys, entities, events)`` row per document, nested like externally supplied event annotations.

    Triggers of the same type in a sentence form one event, and the entities mentioned in that sentence are its
    arguments. ``event_types`` filters events by type, preserving their indexes; by default all are kept.

    With ``rule_scores``, a span's ``group_score`` is its rule's weight, and an argument's score is the highest
    weight among its entity's mentions in the sentence.
    """
    spans = with_entities(
        spans_by_sentence(documents, keys, text, lexicon.entries(MENTION, TRIGGER)),
        keys,
    )
    score_cols = {"party_score": col("group_score")}
    if rule_scores:
        entity_sentence_window = Window.partitionBy(*keys, "entity_index", "sentence")
        max_score = F.max(when(~isnan("score"), col("score"))).over(
            entity_sentence_window
        )
        score_cols = {"party_score": max_score, "group_score": col("score")}
    spans = spans.withColumns(score_cols)
    per_document = (
        _group_by_sentence(spans, keys)
        .groupBy(*keys)
        .agg(
            sort_array(flatten(collect_list("mentions"))).alias("mentions"),
            flatten(collect_in_order(col("sentence"), col("events"))).alias("events"),
        )
    )

    def build_entity(start: Column, count: Column) -> Column:
        return struct(
            col("mentions")[start]["canonical"].alias("canonical"),
            F.slice("mentions", start + 1, count)["span"].alias("mentions"),
        )

    entities = map_runs(col("mentions"), build_entity, "entity_index").alias("entities")
    return keep_event_types(per_document.select(*keys, entities, "events"), event_types)


def event_arguments(annotated: DataFrame) -> DataFrame:
    """Flatten :func:`annotate_events` to one row per event argument; an event with none gets ``entity_index`` -1."""
    events = explode_events(annotated).dropna(subset="event")
    arguments = events.withColumn("argument", explode_outer("event.arguments"))
    first_trigger = col("event.triggers")[0]
    return arguments.select(
        *document_keys(annotated),
        "event_index",
        coalesce("argument.entity_index", lit(-1)).alias("entity_index"),
        first_trigger["type"].alias("event_type"),
        first_trigger["text"].alias("trigger_text"),
        first_trigger["begin_offset"].alias("trigger_offset"),
        get("entities", col("argument.entity_index"))["canonical"].alias("canonical"),
        "argument.role",
    )


def _group_by_sentence(spans: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Aggregate mentions and events per sentence. Its parties are the distinct entities eligible for a role."""
    span = struct(*SPAN_FIELDS)
    offset = col("begin_offset")
    is_mention = col("kind") == MENTION
    is_repeat = col("sentence").eqNullSafe(
        lag("sentence").over(entity_mention_window(keys))
    )
    mention = struct("entity_index", span.alias("span"), "canonical")
    party = struct("entity_index", "begin_offset", "type", "party_score")
    sentences = (
        spans.withColumn("is_party", is_mention & col("type").isin(*ROLES) & ~is_repeat)
        .groupBy(*keys, "sentence")
        .agg(
            collect_list(when(is_mention, mention)).alias("mentions"),
            collect_in_order(when(col("kind") == TRIGGER, offset), span).alias(
                "triggers"
            ),
            collect_in_order(when(col("is_party"), offset), party).alias("parties"),
        )
    )

    def filter_triggers(event_type: Column) -> Column:
        return F.filter("triggers", lambda trigger: trigger["type"] == event_type)

    triggers_by_type = transform(array_distinct("triggers.type"), filter_triggers)
    return sentences.select(
        *keys,
        "sentence",
        "mentions",
        transform(triggers_by_type, _event_struct).alias("events"),
    )


def _event_struct(triggers: Column) -> Column:
    roles = create_map(
        *[
            lit(value)
            for entity_type, pair in ROLES.items()
            for value in (entity_type, list(pair))
        ]
    )

    def build_argument(party: Column) -> Column:
        role_index = (party["begin_offset"] >= triggers[0]["begin_offset"]).cast("int")
        return struct(
            party["entity_index"].alias("entity_index"),
            roles[party["type"]][role_index].alias("role"),
            party["party_score"].alias("score"),
        )

    return struct(
        triggers.alias("triggers"),
        transform("parties", build_argument).alias("arguments"),
    )
