"""Format conversations as training text with a loss mask, using only DataFrame functions.

Conversations are split into parts of bounded length, so a very long one is distributed across tasks. The template's
state machine still validates the whole conversation: each part is reduced to a start-to-end state transition map, and
composing the maps gives each part's start state. The maps depend only on roles, so the text is shuffled once.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_join,
    arrays_zip,
    call_function,
    coalesce,
    col,
    collect_list,
    concat,
    element_at,
    flatten,
    get,
    length,
    lit,
    log2,
    posexplode,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    when,
    zip_with,
)

from corpusmill.functions.arrays import (
    bind,
    collect_in_order,
    evaluate_once,
    prefix_scan,
)
from corpusmill.functions.text import null_to_empty_string
from corpusmill.llm.chat_templates import (
    INSTRUCTION_TEMPLATE,
    ChatTemplate,
    RoleStateMachine,
    make_segment,
)

TURNS_PER_PART = 1_024

_MAX_TURN = (1 << 63) - 1


def format_chats(
    turns: DataFrame,
    template: ChatTemplate = INSTRUCTION_TEMPLATE,
    part_turns: int = TURNS_PER_PART,
) -> DataFrame:
    """Format ``(conv_id, turn, role, text)`` rows as ``(conv_id, part, n_parts, status, bad_turn, segments)``.

    Parts are numbered from 0 and each covers a range of ``part_turns`` turn numbers. Concatenating their
    ``(text, loss)`` segments in order gives the full conversation. Its ``status`` is ``valid``, ``unfinished`` (ends
    in a non-final state) or ``out_of_order``. ``bad_turn`` is the number of the first out-of-order turn, set on the
    part that contains it. All conversations are formatted regardless of status; filtering is left to the caller.

    A null text or role becomes an empty string, and a null turn gets the maximum turn number. Rows that share a turn
    number, including duplicates, are all kept and sorted by role and text. Null IDs are grouped into one conversation.
    Other columns are ignored, and empty input produces no rows.
    """
    turn_number = coalesce(col("turn").cast("long"), lit(_MAX_TURN))
    normalized_df = turns.select(
        # Wrap the ID in a struct to make the join key null-safe.
        struct("conv_id").alias("conversation"),
        call_function("div", turn_number, lit(part_turns)).alias("range"),
        turn_number.alias("turn"),
        null_to_empty_string("role").alias("role"),
        null_to_empty_string("text").alias("text"),
    )
    by_part = normalized_df.groupBy("conversation", "range")
    texts_df = by_part.agg(
        sort_array(collect_list(struct("turn", "role", "text"))).alias("turns")
    )
    roles_df = by_part.agg(collect_in_order(col("turn"), col("role")).alias("roles"))

    turn_segments = flatten(
        transform("turns", lambda turn: template.segments(turn["role"], turn["text"]))
    )
    bos_segment = make_segment(
        when(col("part") == 0, template.begin).otherwise(""), lit(False)
    )
    return texts_df.join(
        _compute_part_states(roles_df, template.order).hint("merge"),
        ["conversation", "range"],
    ).select(
        "conversation.conv_id",
        "part",
        "n_parts",
        template.order.status(col("last_state")).alias("status"),
        _find_first_rejected_turn(col("turns"), col("state"), template.order).alias(
            "bad_turn"
        ),
        F.filter(
            concat(array(bos_segment), turn_segments),
            lambda segment: segment["text"] != "",
        ).alias("segments"),
    )


def merge_chat_parts(parts_df: DataFrame) -> DataFrame:
    """Merge parts into one ``(conv_id, status, bad_turn, segments)`` row per conversation.

    Each conversation must fit in a single row. Only multi-part conversations are shuffled again.
    """
    merged_df = (
        parts_df.filter("n_parts > 1")
        .groupBy("conv_id", "status")
        .agg(
            F.min("bad_turn").alias("bad_turn"),
            flatten(collect_in_order(col("part"), col("segments"))).alias("segments"),
        )
    )
    return parts_df.filter("n_parts = 1").select(merged_df.columns).union(merged_df)


def formatted_text(segments: Column) -> Column:
    """Concatenate the segments into the training text."""
    return array_join(segments["text"], "")


def loss_spans(segments: Column) -> Column:
    """Return ``[start, end)`` code point offsets of the :func:`formatted_text` spans included in the loss."""

    def to_span(segment: Column, end: Column) -> Column:
        return when(
            segment["loss"],
            struct((end - length(segment["text"])).alias("start"), end.alias("end")),
        )

    end_offsets = prefix_scan(
        transform(segments, lambda segment: length(segment["text"])),
        lambda left, right: left + right,
    )
    return array_compact(zip_with(segments, end_offsets, to_span))


def _compute_part_states(
    parts_df: DataFrame, state_machine: RoleStateMachine
) -> DataFrame:
    """Number each conversation's parts and compute their start ``state`` and the conversation's ``last_state``."""
    exit_states = transform(
        sequence(lit(0), lit(state_machine.rejected)),
        lambda s: aggregate("roles", s, state_machine.step),
    )
    transitions_df = parts_df.groupBy("conversation").agg(
        sort_array(collect_list(struct("range", exit_states.alias("exits")))).alias(
            "parts"
        )
    )
    end_states = transform(
        _compose_prefix_transitions(col("parts.exits")), lambda composed: composed[0]
    )
    states_df = transitions_df.select(
        "conversation", "parts.range", evaluate_once(end_states).alias("reached")
    )
    start_states = transform(
        "range", lambda _, part: coalesce(get("reached", part - 1), lit(0))
    )
    return states_df.select(
        "conversation",
        size("range").alias("n_parts"),
        element_at("reached", -1).alias("last_state"),
        posexplode(arrays_zip("range", start_states.alias("state"))).alias(
            "part", "start"
        ),
    ).select("conversation", "n_parts", "last_state", "part", "start.*")


def _compose_prefix_transitions(transitions: Column) -> Column:
    """Compose each state transition map with all preceding maps, using a recursive-doubling prefix scan."""

    def compose_at_offset(maps: Column, offset: Column) -> Column:
        return transform(
            maps,
            lambda current, i: coalesce(
                transform(get(maps, i - offset), lambda s: current[s]), current
            ),
        )

    def scan(maps: Column) -> Column:
        passes = sequence(lit(0), log2(size(maps)).cast("int"))
        return aggregate(
            transform(passes, lambda n: F.pow(2, n).cast("int")),
            maps,
            compose_at_offset,
        )

    return bind(transitions, scan)


def _find_first_rejected_turn(
    turns: Column, start_state: Column, state_machine: RoleStateMachine
) -> Column:
    """Return the number of the turn that enters the rejecting state, or null if no turn in this part does."""

    def advance(acc: Column, turn: Column) -> Column:
        updated = struct(
            state_machine.step(acc["state"], turn["role"]).alias("state"),
            turn["turn"].alias("turn"),
        )
        return when(acc["state"] == state_machine.rejected, acc).otherwise(updated)

    initial = struct(start_state.alias("state"), lit(None).cast("long").alias("turn"))
    return aggregate(
        turns,
        initial,
        advance,
        lambda acc: when(acc["state"] == state_machine.rejected, acc["turn"]),
    )
