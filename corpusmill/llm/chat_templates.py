"""Declarative chat templates: turn markers for each role, loss masking and the allowed turn order."""

import re
from collections.abc import Iterable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_position,
    coalesce,
    concat,
    length,
    lit,
    regexp_replace,
    size,
    split,
    struct,
    substring,
    transform,
    when,
)

from corpusmill.functions.arrays import bind, constant_array

ESCAPE = "\\"
VALID = "valid"
UNFINISHED = "unfinished"
OUT_OF_ORDER = "out_of_order"


@dataclass(frozen=True)
class RoleStateMachine:
    """A finite-state machine over roles, where ``transitions[state][role]`` is the next state.

    The first declared state is the initial state. A role with no transition leads to an absorbing rejecting state.
    In column expressions, states are numbered from 0.
    """

    transitions: Mapping[str, Mapping[str, str]]
    final: tuple[str, ...]

    def __post_init__(self) -> None:
        referenced = {
            target
            for outgoing in self.transitions.values()
            for target in outgoing.values()
        } | set(self.final)
        if undeclared := referenced - set(self.transitions):
            raise ValueError(f"these states are not declared: {sorted(undeclared)}")

    @property
    def rejected(self) -> int:
        """The index of the rejecting state, one past the last declared state."""
        return len(self.transitions)

    def step(self, state: Column, role: Column) -> Column:
        """Return the next state after a turn by ``role``."""
        state_ids = {name: index for index, name in enumerate(self.transitions)}
        roles = sorted(
            {role for outgoing in self.transitions.values() for role in outgoing}
        )
        transition_table = [
            [
                state_ids.get(outgoing.get(role), self.rejected)
                for role in (None, *roles)
            ]
            for outgoing in (*self.transitions.values(), {})
        ]
        role_index = array_position(constant_array(roles, "string"), role).cast("int")
        return constant_array(transition_table, "array<int>")[state][role_index]

    def status(self, state: Column) -> Column:
        """Return the status of a conversation that ends in ``state``."""
        statuses = [
            VALID if name in self.final else UNFINISHED for name in self.transitions
        ]
        return constant_array([*statuses, OUT_OF_ORDER], "string")[state]


@dataclass(frozen=True)
class TurnFormat:
    """A turn's opening and closing markers, and whether its text and closing marker are included in the loss."""

    opening: str
    closing: str
    learn_text: bool = False
    learn_closing: bool = False


@dataclass(frozen=True)
class ChatTemplate:
    """A serialization format for conversations that always round-trips through :meth:`parse`.

    A conversation starts with ``begin``. A role without a format falls back to ``other``, with its name and
    ``role_end`` before the text. Text is escaped to prevent marker injection: a backslash is inserted after the first
    character of any ``control_strings`` it contains, and existing backslashes are doubled.
    """

    begin: str
    formats: Mapping[str, TurnFormat]
    other: TurnFormat
    role_end: str
    control_strings: tuple[str, ...]
    order: RoleStateMachine

    def __post_init__(self) -> None:
        controls = self.control_strings
        formats = self._all_formats()
        if any(len(control) < 2 or ESCAPE in control for control in controls):
            raise ValueError("a control string needs two characters and no backslash")
        suffixes = [control[i:] for control in controls for i in range(1, len(control))]
        if any(
            suffix.startswith(control) or control.startswith(suffix)
            for suffix in suffixes
            for control in controls
        ):
            raise ValueError(
                "control strings must not overlap, or a text could complete one"
            )
        if not all(
            marker.startswith(controls)
            for marker in (self.role_end, *(fmt.opening for fmt in formats))
        ):
            raise ValueError(
                "role_end and every opening must start with a control string"
            )
        markers = [
            self.begin,
            self.role_end,
            *(marker for fmt in formats for marker in (fmt.opening, fmt.closing)),
        ]
        if any(
            sum(marker.count(fmt.opening) for marker in markers) > 1 for fmt in formats
        ):
            raise ValueError("an opening must not occur in any other marker")

    def escape(self, text: Column) -> Column:
        """Escape control strings and backslashes in ``text``."""
        start_patterns = [
            f"{re.escape(control[0])}(?={re.escape(control[1:])})"
            for control in self.control_strings
        ]
        pattern = _build_alternation_pattern(
            [ESCAPE, *self.control_strings], [re.escape(ESCAPE), *start_patterns]
        )
        return regexp_replace(text, pattern, r"$0\\")

    def unescape(self, text: Column) -> Column:
        """Reverse :meth:`escape`."""
        return regexp_replace(text, r"\\(\\?)", "$1")

    def segments(self, role: Column, text: Column) -> Column:
        """Format a turn as three ``(text, loss)`` segments: opening marker, escaped text and closing marker."""

        def build_markers(fmt: TurnFormat, *role_header: Column) -> Column:
            return struct(
                make_segment(concat(lit(fmt.opening), *role_header), lit(False)).alias(
                    "opening"
                ),
                lit(fmt.learn_text).alias("learn_text"),
                make_segment(lit(fmt.closing), lit(fmt.learn_closing)).alias("closing"),
            )

        role_cases = [
            when(role == name, build_markers(fmt)) for name, fmt in self.formats.items()
        ]
        return bind(
            coalesce(
                *role_cases,
                build_markers(self.other, self.escape(role), lit(self.role_end)),
            ),
            lambda fmt: array(
                fmt["opening"],
                make_segment(self.escape(text), fmt["learn_text"]),
                fmt["closing"],
            ),
        )

    def parse(self, formatted: Column) -> Column:
        """Parse a formatted conversation, or one of its parts, into ``(role, text)`` turns."""
        openings = [fmt.opening for fmt in self._all_formats()]

        def strip_markers(raw_turn: Column, fmt: TurnFormat) -> Column:
            return substring(
                raw_turn,
                len(fmt.opening) + 1,
                length(raw_turn) - len(fmt.opening + fmt.closing),
            )

        def parse_turn(raw_turn: Column) -> Column:
            role_cases = [
                when(
                    raw_turn.startswith(fmt.opening),
                    array(self.escape(lit(role)), strip_markers(raw_turn, fmt)),
                )
                for role, fmt in self.formats.items()
            ]
            return bind(
                coalesce(
                    *role_cases,
                    split(
                        strip_markers(raw_turn, self.other), re.escape(self.role_end), 2
                    ),
                ),
                lambda fields: struct(
                    self.unescape(fields[0]).alias("role"),
                    self.unescape(fields[1]).alias("text"),
                ),
            )

        # Prepend a space so the split always yields a leading element before the first turn.
        chunks = split(
            concat(lit(" "), formatted),
            f"(?={_build_alternation_pattern(openings, map(re.escape, openings))})",
        )
        return bind(
            chunks, lambda arr: transform(F.slice(arr, 2, size(arr)), parse_turn)
        )

    def learned_text(self, segments: Column) -> Column:
        """Unescape the segments included in the loss and concatenate them in order."""
        loss_segments = F.filter(segments, lambda segment: segment["loss"])
        return array_join(
            transform(loss_segments, lambda segment: self.unescape(segment["text"])), ""
        )

    def _all_formats(self) -> list[TurnFormat]:
        return [*self.formats.values(), self.other]


def make_segment(text: Column, loss: Column) -> Column:
    """Build a ``(text, loss)`` segment, where ``loss`` marks whether the text is included in the loss."""
    return struct(text.alias("text"), loss.alias("loss"))


def _build_alternation_pattern(strings: Iterable[str], patterns: Iterable[str]) -> str:
    """Build a regex alternation with a first-character lookahead that quickly rejects most positions."""
    first_chars = "".join(sorted({re.escape(string[0]) for string in strings}))
    return f"(?=[{first_chars}])(?:{'|'.join(patterns)})"


# An optional system turn, then alternating user and assistant turns; a tool result also requires an assistant reply.
ALTERNATING_ROLES = RoleStateMachine(
    {
        "start": {"system": "briefed", "user": "asked"},
        "briefed": {"user": "asked"},
        "asked": {"assistant": "answered"},
        "answered": {"user": "asked", "tool": "asked"},
    },
    final=("answered",),
)

INSTRUCTION_TEMPLATE = ChatTemplate(
    begin="<s>",
    formats={
        "system": TurnFormat("[SYS]", "[/SYS]"),
        "user": TurnFormat("[INST]", "[/INST]"),
        "assistant": TurnFormat("[ANSWER]", "</s>", learn_text=True),
    },
    other=TurnFormat("[ROLE]", "[/TEXT]"),
    role_end="[TEXT]",
    control_strings=(
        "<s>",
        "</s>",
        "[SYS]",
        "[/SYS]",
        "[INST]",
        "[/INST]",
        "[ANSWER]",
        "[ROLE]",
        "[TEXT]",
        "[/TEXT]",
    ),
    order=ALTERNATING_ROLES,
)
