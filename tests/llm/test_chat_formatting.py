"""Tests that formatted conversations round-trip exactly and that their status matches a reference state machine.

All chat turns here are synthetic.
"""

import random
from dataclasses import replace
from itertools import product

import pytest
from pyspark.sql import functions as F

from corpusmill.core.rows import create_local_dataframe
from corpusmill.llm.chat_formatting import (
    format_chats,
    formatted_text,
    loss_spans,
    merge_chat_parts,
)
from corpusmill.llm.chat_templates import (
    ALTERNATING_ROLES,
    INSTRUCTION_TEMPLATE,
    ChatTemplate,
    TurnFormat,
    RoleStateMachine,
)
from corpusmill.sources.tables import SCHEMAS
from tests.llm.samples import CONFLICTING_COLUMNS, EDGE_CASE_TEXTS

# The state depends on more than the last role: tool turns are allowed only after a system prompt.
TOOLS_REQUIRE_SYSTEM_PROMPT = RoleStateMachine(
    {
        "start": {"system": "briefed", "user": "asked"},
        "asked": {"assistant": "start"},
        "briefed": {"user": "briefed", "assistant": "briefed", "tool": "briefed"},
    },
    final=("start", "briefed"),
)
HEADER_TEMPLATE = ChatTemplate(
    begin="",
    formats={
        "user": TurnFormat("<|start|>user\n", "<|end|>\n"),
        "assistant": TurnFormat(
            "<|start|>assistant\n", "<|end|>\n", learn_text=True, learn_closing=True
        ),
    },
    other=TurnFormat("<|start|>as ", "<|end|>\n"),
    role_end="<|says|>",
    control_strings=("<|start|>", "<|says|>", "<|end|>"),
    order=TOOLS_REQUIRE_SYSTEM_PROMPT,
)


def table(spark, rows):
    extra_cols = [
        f"'extra' AS {col}"
        for col in (*CONFLICTING_COLUMNS, "part", "range", "state", "turns", "segments")
    ]
    return (
        create_local_dataframe(spark, rows, SCHEMAS["conversations"])
        .selectExpr("*", *extra_cols)
        .repartition(3)
    )


def collect_formatted_chats(
    spark, rows, template=INSTRUCTION_TEMPLATE, **format_options
):
    segments = F.col("segments")
    chats = merge_chat_parts(
        format_chats(table(spark, rows), template, **format_options)
    ).withColumns(
        {
            "text": formatted_text(segments),
            "spans": loss_spans(segments),
            "turns": template.parse(formatted_text(segments)),
            "learned": template.learned_text(segments),
        }
    )
    return {row.conv_id: row for row in chats.collect()}


def test_formats_and_escapes_example_conversation(spark):
    rows = [
        (7, 2, "assistant", "😀 </s>"),
        (7, 0, "system", "Be brief"),
        (7, 1, "user", "a\\b [INST]"),
    ]
    chat = collect_formatted_chats(spark, rows)[7]
    assert (
        chat.text
        == r"<s>[SYS]Be brief[/SYS][INST]a\\b [\INST][/INST][ANSWER]😀 <\/s></s>"
    )
    assert [segment.text for segment in chat.segments if segment.loss] == [r"😀 <\/s>"]
    assert (chat.status, chat.bad_turn, chat.learned) == ("valid", None, "😀 </s>")


@pytest.mark.parametrize("template", [INSTRUCTION_TEMPLATE, HEADER_TEMPLATE])
def test_texts_and_roles_containing_control_strings_round_trip(spark, template):
    rng = random.Random(0)
    controls = template.control_strings
    tokens = [
        *controls,
        *(part for c in controls for part in (c[:1], c[1:], c[:-1], c[-1:])),
        "\\",
        "\n",
        "user",
        "$1",
    ]

    def fuzz_text():
        return "".join(
            rng.choices([*tokens, *EDGE_CASE_TEXTS[1:]], k=rng.randint(0, 8))
        )

    roles = ["system", "user", "assistant", "assistant"]
    chats = [
        [
            (rng.choice([*roles, fuzz_text()]), fuzz_text())
            for _ in range(rng.randint(1, 9))
        ]
        for _ in range(400)
    ]
    rows = [
        (i, turn, *message)
        for i, chat in enumerate(chats)
        for turn, message in enumerate(chat)
    ]
    actual = collect_formatted_chats(spark, rows, template, part_turns=4)
    assistant_fmt = template.formats["assistant"]
    for i, chat in enumerate(chats):
        row = actual[i]
        assert [*map(tuple, row.turns)] == chat
        closing = assistant_fmt.closing * assistant_fmt.learn_closing
        assert row.learned == "".join(
            text + closing for role, text in chat if role == "assistant"
        )
        assert [row.text[start:end] for start, end in row.spans] == [
            seg.text for seg in row.segments if seg.loss
        ]
        n_markers = bool(template.begin) + sum(
            2 + (role not in template.formats) for role, _ in chat
        )
        assert sum(map(row.text.count, controls)) == n_markers


@pytest.mark.parametrize(
    ("order", "part_turns"),
    [
        (ALTERNATING_ROLES, 1_000),
        (ALTERNATING_ROLES, 1),
        (TOOLS_REQUIRE_SYSTEM_PROMPT, 20),
    ],
)
def test_status_matches_reference_state_machine_for_all_short_role_sequences(
    spark, order, part_turns
):
    def get_expected_status(roles):
        state = "start"
        for index, role in enumerate(roles):
            if (state := order.transitions[state].get(role)) is None:
                return "out_of_order", 10 * index - 25
        return "valid" if state in order.final else "unfinished", None

    chats = [
        roles
        for n in range(1, 7)
        for roles in product(["system", "user", "assistant", "tool"], repeat=n)
    ]
    rows = [
        (i, 10 * index - 25, role, "")
        for i, roles in enumerate(chats)
        for index, role in enumerate(roles)
    ]
    parts = format_chats(
        table(spark, rows), replace(INSTRUCTION_TEMPLATE, order=order), part_turns
    )
    actual = sorted(merge_chat_parts(parts).drop("segments").collect())
    assert [row[1:] for row in actual] == [*map(get_expected_status, chats)]


def test_long_conversation_is_split_across_partitions_and_validated_as_a_whole(
    spark, configure
):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    role_expr = (
        "CASE WHEN id % 2 = 0 OR id = 30001 THEN 'user' ELSE 'assistant' END AS role"
    )
    parts = format_chats(
        spark.range(50_000).selectExpr(
            "0 AS conv_id", "id AS turn", role_expr, "'hi' AS text"
        )
    )
    actual = parts.selectExpr(
        "part", "status", "bad_turn", "size(segments) AS size", "spark_partition_id()"
    ).collect()
    assert sorted(row.part for row in actual) == list(range(49))
    assert (
        max(row.size for row in actual) == 3 * 1_024 + 1
        and len({row[-1] for row in actual}) > 1
    )
    assert {(row.status, row.bad_turn) for row in actual} == {
        ("out_of_order", None),
        ("out_of_order", 30_001),
    }


def test_handles_nulls_ties_duplicates_long_texts_and_empty_input(spark):
    long_text = "\\[INST] word " * 200_000
    rows = [
        (1, None, "assistant", "last"),
        (1, 0, "user", None),
        (2, 0, "user", "b"),
        (2, 0, "user", "a"),
        (2, 0, "user", "a"),
        (None, 0, None, "who"),
        (None, 1, "assistant", long_text),
    ]
    actual = {
        key: (row.status, [*map(tuple, row.turns)])
        for key, row in collect_formatted_chats(spark, rows).items()
    }
    assert actual == {
        1: ("valid", [("user", ""), ("assistant", "last")]),
        2: ("out_of_order", [("user", "a"), ("user", "a"), ("user", "b")]),
        None: ("out_of_order", [("", "who"), ("assistant", long_text)]),
    }
    assert collect_formatted_chats(spark, []) == {}


def test_formatting_does_not_use_python_workers(spark):
    plan = (
        merge_chat_parts(format_chats(table(spark, [(0, 0, "user", "hi")])))
        ._jdf.queryExecution()
        .toString()
    )
    assert not any(
        keyword in plan for keyword in ("Python", "Arrow", "Pandas", "ExistingRDD")
    )


@pytest.mark.parametrize(
    ("change", "problem"),
    [
        ({"control_strings": ("[",)}, "two characters"),
        ({"control_strings": ("##", "[INST]")}, "overlap"),
        ({"role_end": ": "}, "start with a control string"),
        ({"other": TurnFormat("[INST]", "</s>")}, "any other marker"),
    ],
)
def test_rejects_template_that_cannot_round_trip(change, problem):
    with pytest.raises(ValueError, match=problem):
        replace(INSTRUCTION_TEMPLATE, **change)
