"""Build node and edge tables from nested event annotations, per document and across documents."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    col,
    concat,
    concat_ws,
    count,
    flatten,
    get,
    inline,
    lit,
    lower,
    size,
    sort_array,
    struct,
    substring_index,
    transform,
    when,
)

from corpusmill.core.rows import explode_array
from corpusmill.functions.arrays import bind, map_runs, null_to_empty_array, sorted_set
from corpusmill.functions.numbers import exceeds_threshold
from corpusmill.operators.events.annotations import (
    CONFIDENCE_THRESHOLD,
    document_keys,
    longest_mention_index,
    map_nested,
    get_entity_mentions,
    is_valid_entity_index,
)

# Scale factors that convert scores in [0, 1] to node sizes and edge weights for visualization.
NODE_SIZE_FACTOR = 10
EDGE_WEIGHT_FACTOR = 100


def compact_edges(
    documents: DataFrame, threshold: float = CONFIDENCE_THRESHOLD
) -> DataFrame:
    """Return ``(src, dst, role, weight)`` from event ``tr<i>`` to entity ``en<j>`` per argument above the threshold."""
    edges = map_nested(
        _confident_arguments(threshold),
        lambda argument, event_index, _: struct(
            _node_id("tr", event_index).alias("src"),
            _node_id("en", argument["entity_index"]).alias("dst"),
            argument["role"].alias("role"),
            (argument["score"] * EDGE_WEIGHT_FACTOR).alias("weight"),
        ),
    )
    return documents.select(*document_keys(documents), inline(edges))


def compact_nodes(
    documents: DataFrame, threshold: float = CONFIDENCE_THRESHOLD
) -> DataFrame:
    """Return ``(node_id, kind, tag, label, size)`` for the endpoints of :func:`compact_edges`, so none is isolated.

    An event takes its attributes from its first trigger and an entity from its longest mention. If that span is
    missing or does not exceed the confidence threshold, the node is kept with null attributes.
    """

    def build_node(node_id: Column, kind: str, span: Column) -> Column:
        return struct(
            node_id.alias("node_id"), lit(kind).alias("kind"), span.alias("span")
        )

    def build_event_node(arguments: Column, index: Column) -> Column:
        first_trigger = get(col("events")[index]["triggers"], 0)
        return when(
            size(arguments) > 0,
            build_node(_node_id("tr", index), "trigger", first_trigger),
        )

    def build_entity_node(index: Column) -> Column:
        return build_node(
            _node_id("en", index),
            "entity",
            _longest_mention(get_entity_mentions(index)),
        )

    keys = document_keys(documents)
    nodes = concat(
        array_compact(transform("links", build_event_node)),
        transform(array_distinct(flatten("links")["entity_index"]), build_entity_node),
    )
    attributes = {
        "kind": col("kind"),
        "tag": col("span.type"),
        "label": when(col("kind") == "trigger", col("span.type")).otherwise(
            col("span.text")
        ),
        "size": col("span.score") * NODE_SIZE_FACTOR,
    }
    is_confident = exceeds_threshold(col("span.group_score"), threshold)
    return (
        documents.withColumn("links", _confident_arguments(threshold))
        .select(*keys, inline(nodes))
        .select(
            *keys,
            "node_id",
            *[
                when(is_confident, value).alias(name)
                for name, value in attributes.items()
            ]
        )
    )


def build_graph_edges(
    documents: DataFrame, threshold: float = CONFIDENCE_THRESHOLD
) -> DataFrame:
    """Return ``(src, dst, kind, label, confidence)`` for edges above the threshold in each document's full graph.

    Edges run from events to their triggers, from events to entity groups, and from groups to their mentions.
    """

    def build_edge(
        src: Column, dst: Column, kind: str, label: Column, confidence: Column
    ) -> Column:
        return struct(
            src.alias("src"),
            dst.alias("dst"),
            lit(kind).alias("kind"),
            label.alias("label"),
            confidence.alias("confidence"),
        )

    def build_span_edges(
        groups_col: str, src_prefix: str, dst_prefix: str, kind: str
    ) -> Column:
        def build_span_edge(
            span: Column, group_index: Column, item_index: Column
        ) -> Column:
            return build_edge(
                _node_id(src_prefix, group_index),
                _node_id(dst_prefix, group_index, item_index),
                kind,
                span["text"],
                span["group_score"],
            )

        return map_nested(col(groups_col), build_span_edge)

    def build_argument_edge(argument: Column, event_index: Column, _: Column) -> Column:
        entity_index = argument["entity_index"]
        endpoints = _node_id("event:", event_index), _node_id(
            "entity_group:", entity_index
        )
        return when(
            is_valid_entity_index(entity_index),
            build_edge(*endpoints, "argument", argument["role"], argument["score"]),
        )

    edges = concat(
        build_span_edges("events.triggers", "event:", "trigger:", "trigger"),
        build_span_edges("entities.mentions", "entity_group:", "entity:", "mention"),
        array_compact(map_nested(_confident_arguments(threshold), build_argument_edge)),
    )
    return documents.select(*document_keys(documents), inline(edges)).filter(
        exceeds_threshold(col("confidence"), threshold)
    )


def build_graph_nodes(edges: DataFrame) -> DataFrame:
    """Return ``(node_id, kind, label)`` for the endpoints of :func:`build_graph_edges`.

    Only triggers and mentions have a label.
    """
    keys = [
        name
        for name in edges.columns
        if name not in ("src", "dst", "kind", "label", "confidence")
    ]
    endpoints = array(
        struct(col("src").alias("node_id"), lit(None).cast("string").alias("label")),
        struct(
            col("dst").alias("node_id"),
            when(col("kind") != "argument", col("label")).alias("label"),
        ),
    )
    nodes = edges.select(*keys, inline(endpoints)).distinct()
    return nodes.select(
        *keys, "node_id", substring_index("node_id", ":", 1).alias("kind"), "label"
    )


def build_entity_network(
    documents: DataFrame,
    entity_type: str = "ORGANIZATION",
    threshold: float = CONFIDENCE_THRESHOLD,
) -> DataFrame:
    """Return ``(name_a, name_b, n_events, n_documents)`` for entities above the threshold that co-occur in an event.

    Entities are matched across documents by their longest mention, case-insensitively. Pairs are generated only
    within a single event, so a company that appears in a third of all documents does not cause skew.
    """

    def get_entity_name(mention: Column) -> Column:
        is_eligible = (mention["type"] == entity_type) & exceeds_threshold(
            mention["group_score"], threshold
        )
        return when(is_eligible, lower(mention["text"]))

    def get_participant_names(arguments: Column) -> Column:
        return sorted_set(
            transform(
                arguments, lambda argument: get("names", argument["entity_index"])
            )
        )

    keys = document_keys(documents)
    names = transform(
        "entities.mentions",
        lambda mentions: bind(_longest_mention(mentions), get_entity_name),
    )
    events = explode_array(
        documents.withColumn("names", names),
        keys,
        transform(_confident_arguments(threshold), get_participant_names),
        "parties",
    )
    participants = explode_array(events, ["*"], "parties", "name_a", "position")
    pairs = explode_array(
        participants,
        [*keys, "name_a"],
        F.slice("parties", col("position") + 2, size("parties")),
        "name_b",
    )
    return (
        pairs.groupBy(*keys, "name_a", "name_b")
        .count()
        .groupBy("name_a", "name_b")
        .agg(F.sum("count").alias("n_events"), count("*").alias("n_documents"))
    )


def _confident_arguments(threshold: float) -> Column:
    """Return each event's arguments above the threshold, deduplicated by entity (keeping the last)."""

    def is_eligible(argument: Column) -> Column:
        return argument["entity_index"].isNotNull() & exceeds_threshold(
            argument["score"], threshold
        )

    def with_sort_key(argument: Column, position: Column) -> Column:
        return struct(
            argument["entity_index"].alias("index"),
            position,
            argument.alias("argument"),
        )

    def keep_last_per_entity(arguments: Column) -> Column:
        indexed = transform(
            F.filter(null_to_empty_array(arguments), is_eligible), with_sort_key
        )
        return bind(
            sort_array(indexed),
            lambda ordered: map_runs(
                ordered,
                lambda start, n: ordered[start + n - 1]["argument"],
                field="index",
            ),
        )

    return transform(null_to_empty_array("events.arguments"), keep_last_per_entity)


def _longest_mention(mentions: Column) -> Column:
    return get(mentions, longest_mention_index(mentions))


def _node_id(prefix: str, *indexes: Column) -> Column:
    return concat(
        lit(prefix), concat_ws(":", *[index.cast("string") for index in indexes])
    )
