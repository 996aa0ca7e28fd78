"""Flatten nested event annotations into tables.

The input has one row per document: key columns, ``entities`` that group mentions, and ``events`` that group
triggers and arguments. An argument references an entity in the same document by 0-based index, so every
reference is resolved within the row, without a shuffle. All other columns are treated as the document key.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    array_max,
    array_min,
    array_remove,
    coalesce,
    col,
    collect_list,
    concat,
    exists,
    flatten,
    get,
    inline,
    length,
    lit,
    map_from_entries,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from corpusmill.core.rows import explode_array
from corpusmill.functions.arrays import (
    bind,
    map_nested,
    null_to_empty_array,
    sorted_set,
)
from corpusmill.functions.numbers import exceeds_threshold
from corpusmill.functions.text import (
    to_char_array,
    null_to_empty_string,
    substring_from_chars,
)

CONFIDENCE_THRESHOLD = 0.5
SPAN_FIELDS = ("begin_offset", "end_offset", "text", "type", "score", "group_score")


def document_keys(documents: DataFrame) -> list[str]:
    """Return the names of the columns that identify a document."""
    return [name for name in documents.columns if name not in ("entities", "events")]


def is_valid_entity_index(entity_index: Column) -> Column:
    """Check whether the index is within the bounds of the row's ``entities`` array."""
    return coalesce((entity_index >= 0) & (entity_index < size("entities")), lit(False))


def get_entity_mentions(entity_index: Column) -> Column:
    """Return the mentions of the entity at the given index, or an empty array if there is no such entity."""
    return null_to_empty_array(get("entities", entity_index)["mentions"])


def longest_mention_index(mentions: Column) -> Column:
    """Return the index of the mention with the longest text, choosing the last on a tie."""
    lengths = transform(
        mentions,
        lambda m, i: struct(
            length(null_to_empty_string(m["text"])), i.alias("position")
        ),
    )
    return array_max(lengths)["position"]


def keep_event_types(
    documents: DataFrame, event_types: Sequence[str] | None
) -> DataFrame:
    """Null out events with no trigger of the given types, preserving event indexes. None keeps all events."""
    if event_types is None:
        return documents

    def null_if_excluded(event: Column) -> Column:
        return when(
            exists(
                event["triggers"],
                lambda trigger: trigger["type"].isin(list(event_types)),
            ),
            event,
        )

    return documents.withColumn("events", transform("events", null_if_excluded))


def explode_events(documents: DataFrame) -> DataFrame:
    """Return one row per ``event``, with its ``event_index`` and its document's ``entities``."""
    return explode_array(
        documents,
        [*document_keys(documents), "entities"],
        "events",
        "event",
        "event_index",
    )


def flatten_mentions(documents: DataFrame) -> DataFrame:
    """Return one row per mention, with its ``entity_index`` and ``mention_index``."""
    keys = [*document_keys(documents), "entity_index"]
    mentions = explode_array(
        _explode_entities(documents),
        keys,
        "entity.mentions",
        "mention",
        "mention_index",
    )
    return mentions.select(*keys, "mention_index", "mention.*")


def select_canonical_mentions(documents: DataFrame) -> DataFrame:
    """Return each entity's longest mention, used as its canonical name, and its mention count."""
    mentions = col("entity.mentions")
    entities = (
        _explode_entities(documents)
        .filter(size(mentions) > 0)
        .withColumn("mention_index", longest_mention_index(mentions))
    )
    return entities.select(
        *document_keys(documents),
        "entity_index",
        "mention_index",
        *[
            mentions[col("mention_index")][name].alias(name)
            for name in ("text", "type", "score", "group_score")
        ],
        size(mentions).alias("n_mentions"),
    )


def flatten_events(documents: DataFrame) -> DataFrame:
    """Return one row per argument-trigger pair of each event, with trigger fields suffixed ``_event``."""
    return _arguments_with_triggers(documents).drop("entities")


def join_events_entities(documents: DataFrame) -> DataFrame:
    """Expand :func:`flatten_events` to one row per entity mention, with mention fields suffixed ``_entity``."""
    flattened = _arguments_with_triggers(documents)
    key_cols = [
        *document_keys(documents),
        "event_index",
        "argument_index",
        "trigger_index",
    ]
    value_cols = [
        name for name in flattened.columns if name not in (*key_cols, "entities")
    ]
    mentions = explode_array(
        flattened,
        key_cols + value_cols,
        get_entity_mentions(col("entity_index")),
        "mention",
        "mention_index",
    )
    return mentions.select(
        *key_cols, "mention_index", *value_cols, *_span_columns("mention", "entity")
    )


def find_unlinked_arguments(documents: DataFrame) -> DataFrame:
    """Return the arguments whose entity index is null, negative or out of bounds."""
    unlinked = _explode_arguments(documents).filter(
        ~is_valid_entity_index(col("argument.entity_index"))
    )
    return unlinked.select(
        *document_keys(documents), "event_index", "argument_index", "argument.*"
    )


def filter_by_confidence(
    documents: DataFrame, threshold: float = CONFIDENCE_THRESHOLD
) -> DataFrame:
    """Return the triggers, mentions and arguments above the confidence threshold, with their original indexes."""

    def flatten_items(
        groups_col: str, kind: str, label_field: str, confidence_field: str
    ) -> Column:
        def to_item_struct(
            item: Column, group_index: Column, item_index: Column
        ) -> Column:
            is_span = kind != "argument"
            return struct(
                lit(kind).alias("kind"),
                group_index.alias("group_index"),
                item_index.alias("item_index"),
                item[label_field].alias("label"),
                (item["text"] if is_span else lit(None).cast("string")).alias("text"),
                (lit(None).cast("int") if is_span else item["entity_index"]).alias(
                    "entity_index"
                ),
                item[confidence_field].alias("confidence"),
            )

        return map_nested(col(groups_col), to_item_struct)

    all_items = concat(
        flatten_items("events.triggers", "trigger", "type", "group_score"),
        flatten_items("entities.mentions", "mention", "type", "group_score"),
        flatten_items("events.arguments", "argument", "role", "score"),
    )
    return documents.select(*document_keys(documents), inline(all_items)).filter(
        exceeds_threshold(col("confidence"), threshold)
    )


def ordered_spans(documents: DataFrame) -> DataFrame:
    """Return each document's mention and trigger spans in text order, numbered by ``span_index``.

    Ties on offset are broken by kind (mentions before triggers), then by input order.
    """

    def to_sortable_spans(groups_col: str, kind: str) -> Column:
        return map_nested(
            col(groups_col),
            lambda span, group_index, item_index: struct(
                span["begin_offset"].isNull().alias("unplaced"),
                span["begin_offset"].alias("begin_offset"),
                lit(kind).alias("kind"),
                group_index.alias("group_index"),
                item_index.alias("item_index"),
                span["end_offset"].alias("end_offset"),
                span["type"].alias("label"),
            ),
        )

    keys = document_keys(documents)
    spans = sort_array(
        concat(
            to_sortable_spans("entities.mentions", "mention"),
            to_sortable_spans("events.triggers", "trigger"),
        )
    )
    return explode_array(documents, keys, spans, "span", "span_index").select(
        *keys,
        "span_index",
        "span.kind",
        "span.begin_offset",
        "span.end_offset",
        "span.label",
    )


def find_misaligned_spans(documents: DataFrame, text: str) -> DataFrame:
    """Return the mentions and triggers whose text differs from the ``text`` column's substring at their offsets."""
    spans = map_nested(
        concat(
            null_to_empty_array("entities.mentions"),
            null_to_empty_array("events.triggers"),
        ),
        lambda span, *_: span,
    )

    def is_misaligned(span: Column) -> Column:
        return ~substring_from_chars(
            "characters", span["begin_offset"], span["end_offset"]
        ).eqNullSafe(span["text"])

    with_chars = documents.withColumn("characters", to_char_array(text))
    return with_chars.select(
        *document_keys(documents.drop(text)), inline(F.filter(spans, is_misaligned))
    )


def compact_events(documents: DataFrame) -> DataFrame:
    """Return one row per event and role, with the most frequent type, distinct triggers and distinct role mentions.

    Events without triggers and arguments that resolve to no mention are dropped.
    """

    def get_mention_texts(argument: Column) -> Column:
        return get("entity_texts", argument["entity_index"])

    def group_by_role(linked_arguments: Column) -> Column:
        def to_role_struct(role: Column) -> Column:
            texts = flatten(
                transform(
                    F.filter(
                        linked_arguments, lambda argument: argument["role"] == role
                    ),
                    get_mention_texts,
                )
            )
            return struct(role.alias("role"), sorted_set(texts).alias("mentions"))

        return transform(sorted_set(linked_arguments["role"]), to_role_struct)

    def summarize_event(event: Column, index: Column) -> Column:
        triggers = event["triggers"]
        linked_arguments = F.filter(
            event["arguments"], lambda argument: get_mention_texts(argument).isNotNull()
        )
        return struct(
            index.alias("event_index"),
            _array_mode(triggers["type"]).alias("event_type"),
            sorted_set(triggers["text"]).alias("triggers"),
            when(size(triggers) > 0, bind(linked_arguments, group_by_role)).alias(
                "roles"
            ),
        )

    keys = document_keys(documents)
    entity_texts = transform(
        "entities.mentions", lambda m: when(size(m) > 0, sorted_set(m["text"]))
    )
    events = documents.withColumn("entity_texts", entity_texts).select(
        *keys, inline(transform("events", summarize_event))
    )
    return events.select(
        *keys, "event_index", "event_type", "triggers", inline("roles")
    ).select(*keys, "event_index", "role", "event_type", "triggers", "mentions")


def pivot_roles(event_roles: DataFrame) -> DataFrame:
    """Pivot the output of :func:`compact_events` to one row per event and one column of mentions per role.

    The number of roles is limited by ``spark.sql.pivotMaxValues``. If a role collides with another column name
    (case-insensitively), underscores are appended until it is unique.
    """
    group_cols = [
        name for name in event_roles.columns if name not in ("role", "mentions")
    ]
    max_roles = int(event_roles.sparkSession.conf.get("spark.sql.pivotMaxValues"))
    roles = sorted(
        row.role for row in event_roles.select("role").distinct().take(max_roles + 1)
    )
    if len(roles) > max_roles:
        raise ValueError(
            f"more than {max_roles} roles; raise spark.sql.pivotMaxValues or use the long form"
        )
    mentions_by_role = map_from_entries(collect_list(struct("role", "mentions")))
    used_names = {name.lower() for name in group_cols} | {""}
    role_cols = []
    for role in roles:
        name = role
        while name.lower() in used_names:
            name += "_"
        used_names.add(name.lower())
        role_cols.append(null_to_empty_array(col("by_role")[role]).alias(name))
    return (
        event_roles.groupBy(*group_cols)
        .agg(mentions_by_role.alias("by_role"))
        .select(*group_cols, *role_cols)
    )


def _explode_entities(documents: DataFrame) -> DataFrame:
    return explode_array(
        documents, document_keys(documents), "entities", "entity", "entity_index"
    )


def _explode_arguments(documents: DataFrame) -> DataFrame:
    return explode_array(
        explode_events(documents),
        ["*"],
        "event.arguments",
        "argument",
        "argument_index",
    )


def _arguments_with_triggers(documents: DataFrame) -> DataFrame:
    return explode_array(
        _explode_arguments(documents),
        ["*"],
        "event.triggers",
        "trigger",
        "trigger_index",
    ).select(
        *document_keys(documents),
        "entities",
        "event_index",
        "argument_index",
        "trigger_index",
        "argument.entity_index",
        "argument.role",
        col("argument.score").alias("score_argument"),
        *_span_columns("trigger", "event"),
    )


def _span_columns(span_col: str, suffix: str) -> list[Column]:
    return [col(span_col)[name].alias(f"{name}_{suffix}") for name in SPAN_FIELDS]


def _array_mode(values: Column) -> Column:
    """Return the most frequent non-null element, breaking ties by first occurrence."""

    def with_sort_keys(non_null_values: Column) -> Column:
        return transform(
            array_distinct(non_null_values),
            lambda value, i: struct(
                size(array_remove(non_null_values, value)), i, value.alias("value")
            ),
        )

    return array_min(bind(array_compact(values), with_sort_keys))["value"]
