"""Chat formatting for training: role markers, escaped text and a loss mask.

A ``ChatTemplate`` declares the markers and a finite-state machine whose state is the role of the
previous turn. The machine accepts a turn if its role may follow that state, and emits the turn's segments.

Conversations are processed in chunks of consecutive turn numbers, so that a very long one is not
collected in a single task. A chunk depends only on the final state of the preceding chunk.
"""

from __future__ import annotations

import re
from collections.abc import Collection, Mapping
from dataclasses import dataclass
from itertools import product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from nightledger.llm.expressions import extract_matches, null_to_empty, prefix_sums

TURNS_PER_CHUNK = 1000


@dataclass(frozen=True)
class RoleMarkers:
    """A turn's opening and closing markers, and whether the loss covers its text and its closing marker."""

    opening: str
    closing: str
    learn_text: bool = False
    learn_closing: bool = False


@dataclass(frozen=True)
class ChatTemplate:
    """The role markers and allowed role transitions of a chat format.

    ``may_follow`` maps each state to the roles it accepts; ``None`` is the initial state.

    A role not in ``roles`` uses the ``other_roles`` markers, and its text is prefixed with the role name
    and ``role_separator``. The control strings are all markers and ``reserved`` strings, stripped of
    surrounding whitespace. Within a text, they are escaped by inserting a backslash after their first
    character, and existing backslashes are doubled.
    """

    beginning: str
    roles: Mapping[str, RoleMarkers]
    other_roles: RoleMarkers
    role_separator: str
    may_follow: Mapping[str | None, Collection[str]]
    may_end: Collection[str]
    reserved: Collection[str] = ()

    def __post_init__(self) -> None:
        openings = [markers.opening.strip() for markers in self.all_marks]
        if len(set(openings)) < len(openings):
            raise ValueError("every role needs an opening of its own")
        if any(len(control) < 2 or "\\" in control for control in self.control_strings):
            raise ValueError(
                "a control string needs two characters or more, and no backslash"
            )
        for left, right in product(self.control_strings, repeat=2):
            if (left != right and left in right) or any(
                right.startswith(left[offset:]) for offset in range(1, len(left))
            ):
                raise ValueError(
                    f"{left!r} and {right!r} can overlap, so a text beside a marker could forge one"
                )

    @property
    def all_marks(self) -> list[RoleMarkers]:
        return [*self.roles.values(), self.other_roles]

    @property
    def control_strings(self) -> list[str]:
        markers = [
            marker
            for role_markers in self.all_marks
            for marker in (role_markers.opening, role_markers.closing)
        ]
        optional_markers = filter(None, [self.beginning, *self.reserved])
        return sorted(
            {
                marker.strip()
                for marker in (*markers, self.role_separator, *optional_markers)
            }
        )

    def escape(self, text: Column) -> Column:
        first_char_patterns = (
            f"{re.escape(control[0])}(?={re.escape(control[1:])})"
            for control in self.control_strings
        )
        return F.regexp_replace(text, "|".join([r"\\", *first_char_patterns]), r"$0\\")

    def accepts(self, state: Column, role: Column) -> Column:
        transitions = [
            state.eqNullSafe(F.lit(prev_role)) & role.isin(list(next_roles))
            for prev_role, next_roles in self.may_follow.items()
        ]
        return F.array_contains(F.array(F.lit(False), *transitions), True)

    def segments(self, role: Column, text: Column) -> Column:
        """Return the opening, content and closing segments of a turn."""

        def wrap_in_markers(markers: RoleMarkers, content: Column) -> Column:
            opening = _segment(F.lit(markers.opening))
            closing = _segment(F.lit(markers.closing), markers.learn_closing)
            return F.array(opening, _segment(content, markers.learn_text), closing)

        prefixed_text = F.concat(
            self.escape(role), F.lit(self.role_separator), self.escape(text)
        )
        role_branches = (
            F.when(role == name, wrap_in_markers(markers, self.escape(text)))
            for name, markers in self.roles.items()
        )
        return F.coalesce(
            *role_branches, wrap_in_markers(self.other_roles, prefixed_text)
        )

    def parse(self, formatted: Column) -> Column:
        """Parse a formatted conversation into the ``role`` and original ``text`` of each turn."""

        def strip_markers(turn: Column, markers: RoleMarkers) -> Column:
            length = F.length(turn) - len(markers.opening) - len(markers.closing)
            return turn.substr(F.lit(len(markers.opening) + 1), length)

        def parse_turn(turn: Column) -> Column:
            role_branches = (
                F.when(
                    turn.startswith(markers.opening),
                    _turn(F.lit(name), unescape(strip_markers(turn, markers))),
                )
                for name, markers in self.roles.items()
            )
            role_and_text = F.split(
                strip_markers(turn, self.other_roles), re.escape(self.role_separator)
            )
            return F.coalesce(
                *role_branches,
                _turn(unescape(role_and_text[0]), unescape(role_and_text[1])),
            )

        turn_pattern = "|".join(
            f"{re.escape(markers.opening)}.*?{re.escape(markers.closing)}"
            for markers in self.all_marks
        )
        return F.transform(
            extract_matches(formatted, f"(?s){turn_pattern}"), parse_turn
        )


INSTRUCT_TEMPLATE = ChatTemplate(
    beginning="<s>",
    roles={
        "system": RoleMarkers("[SYSTEM] ", " [/SYSTEM]"),
        "user": RoleMarkers("[INST] ", " [/INST]"),
        "assistant": RoleMarkers("[ANSWER] ", "</s>", learn_text=True),
        "tool": RoleMarkers("[TOOL] ", " [/TOOL]"),
    },
    other_roles=RoleMarkers("[ROLE] ", " [/ROLE]"),
    role_separator=" [SAYS] ",
    may_follow={
        None: ("system", "user"),
        "system": ("user",),
        "user": ("assistant",),
        "assistant": ("user", "tool"),
        "tool": ("assistant", "tool"),
    },
    may_end=("assistant",),
)


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"(?s)\\(.)", "$1")


def format_turns(
    turns: DataFrame,
    template: ChatTemplate = INSTRUCT_TEMPLATE,
    turns_per_chunk: int = TURNS_PER_CHUNK,
) -> DataFrame:
    """Format rows of ``conv_id``, ``turn``, ``role`` and ``text`` into one row per conversation chunk.

    ``piece`` is the zero-based chunk index, and each chunk spans ``turns_per_chunk`` turn numbers. A chunk
    has its ``segments`` (``text``, ``loss``) and its ``rejected_turns``, whose role may not follow the
    previous one. ``valid`` is true if the whole conversation has no rejected turns and ends in an
    accepting state. Nothing is dropped: filter on ``valid`` to train on well-formed conversations only.

    A null role or text is treated as empty, and null turn numbers sort last. Rows with the same turn
    number, including exact duplicates, are separate turns, ordered by role and text. Rows with a null
    ``conv_id`` form one conversation.
    """
    # Wrapping the keys in structs makes the join null-safe and sorts null turn numbers last.
    is_unnumbered = F.isnull("turn").alias("unnumbered")
    chunk_key = F.struct(
        is_unnumbered, F.floor(F.col("turn") / turns_per_chunk).alias("span")
    )
    order_cols = (F.col("turn"), null_to_empty("role").alias("role"))
    chunks = turns.groupBy(
        F.struct("conv_id").alias("conversation"), chunk_key.alias("span")
    )

    chunk_window = Window.partitionBy("conversation").orderBy("span")
    conversation_window = chunk_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    last_role = F.element_at("roles", -1)["role"]
    chunk_states = chunks.agg(
        F.sort_array(F.collect_list(F.struct(*order_cols))).alias("roles")
    ).withColumns(
        {
            "piece": F.row_number().over(chunk_window) - 1,
            "state": F.lag(last_role).over(chunk_window),
        }
    )
    rejected = F.filter(
        "roles",
        lambda turn, i: ~template.accepts(
            F.coalesce(F.get("roles", i - 1)["role"], "state"), turn["role"]
        ),
    )
    all_accepted = F.every(F.size("rejected_turns") == 0).over(conversation_window)
    has_valid_end = (
        F.last(last_role).over(conversation_window).isin(list(template.may_end))
    )
    validated = chunk_states.withColumn("rejected_turns", rejected["turn"]).withColumn(
        "valid", all_accepted & has_valid_end
    )

    chunk_turns = chunks.agg(
        F.sort_array(
            F.collect_list(F.struct(*order_cols, null_to_empty("text").alias("text")))
        ).alias("said")
    )
    turn_segments = F.flatten(
        F.transform("said", lambda turn: template.segments(turn["role"], turn["text"]))
    )
    bos_segments = F.when(
        F.col("piece") == 0, F.array(_segment(F.lit(template.beginning)))
    ).otherwise(F.array())
    return chunk_turns.join(validated, ["conversation", "span"]).select(
        "conversation.conv_id",
        "piece",
        F.concat(bos_segments, turn_segments).alias("segments"),
        "rejected_turns",
        "valid",
    )


def assemble_conversations(chunks: DataFrame) -> DataFrame:
    """Merge the chunks from ``format_turns``, for consumers that need one row per conversation.

    Adds the formatted ``text`` and its ``loss_spans`` in code points (zero-based ``start``, exclusive ``end``).
    """
    sorted_chunks = F.sort_array(
        F.collect_list(F.struct("piece", "segments", "rejected_turns"))
    )
    conversations = chunks.groupBy("conv_id", "valid").agg(
        *(
            F.flatten(sorted_chunks[name]).alias(name)
            for name in ("segments", "rejected_turns")
        )
    )
    end_offsets = prefix_sums(F.transform("segments.text", lambda text: F.length(text)))

    def to_loss_span(segment: Column, end: Column) -> Column:
        return F.when(
            segment["loss"],
            F.struct(
                (end - F.length(segment["text"])).alias("start"), end.alias("end")
            ),
        )

    loss_spans = F.array_compact(F.zip_with("segments", end_offsets, to_loss_span))
    return conversations.withColumns(
        {"text": F.array_join("segments.text", ""), "loss_spans": loss_spans}
    )


def compute_round_trip_digests(
    conversations: DataFrame, template: ChatTemplate = INSTRUCT_TEMPLATE
) -> DataFrame:
    """Parse the output of ``assemble_conversations`` and compute digests to compare with the source.

    ``turns_sha256`` covers each parsed turn's role and text, each followed by a newline.
    ``loss_chars`` and ``loss_sha256`` cover all text included in the loss, unescaped.
    """
    loss_texts = F.filter("segments", lambda segment: segment["loss"])["text"]
    parsed = conversations.withColumns(
        {
            "turns": template.parse(F.col("text")),
            "learned": unescape(F.array_join(loss_texts, "")),
        }
    )
    lines = F.transform(
        "turns",
        lambda turn: F.concat(turn["role"], F.lit("\n"), turn["text"], F.lit("\n")),
    )
    return parsed.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
        F.length("learned").cast("long").alias("loss_chars"),
        F.sha2("learned", 256).alias("loss_sha256"),
        F.length("text").cast("long").alias("formatted_chars"),
        "valid",
    )


def _segment(text: Column, loss: bool = False) -> Column:
    return F.struct(text.alias("text"), F.lit(loss).alias("loss"))


def _turn(role: Column, text: Column) -> Column:
    return F.struct(role.alias("role"), text.alias("text"))
