"""Format conversations for training with a declarative chat template, using only DataFrame functions.

A finite-state machine validates role order, using the previous role as its state. Each turn is rendered as text
segments with a loss mask flag. Control strings inside messages are backslash-escaped, which prevents turn injection
and keeps the original text recoverable.
"""

import re
from collections.abc import Mapping
from dataclasses import dataclass
from itertools import permutations, product
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lapsewatch.llm.frames import floor_div, nulls_last_key, record, unique_column_name

START = None
# The state machine processes chunks of 2 ** TURN_CHUNK_BITS turn numbers in parallel.
TURN_CHUNK_BITS = 8


class RoleFormat(NamedTuple):
    """A role's opening and closing markers, with loss mask flags for the message and the closing marker."""

    opening: str
    closing: str
    loss: bool = False
    closing_loss: bool = False


@dataclass(frozen=True)
class ChatTemplate:
    """Turn markers and allowed role transitions for a chat format.

    ``transitions`` maps ``START`` and each role to the allowed next roles; a complete conversation ends with one of
    ``final_roles``. Roles missing from ``frames`` use ``other_frame``, with the role name before ``other_separator``.
    Every marker must begin with one of ``controls``, the strings that are escaped in messages.
    """

    controls: tuple[str, ...]
    begin: str
    frames: Mapping[str, RoleFormat]
    other_frame: RoleFormat
    other_separator: str
    transitions: Mapping[str | None, tuple[str, ...]]
    final_roles: tuple[str, ...]

    def __post_init__(self):
        if any(len(control) < 2 or "\\" in control for control in self.controls):
            raise ValueError(
                "A control string needs two characters or more, and no backslash."
            )
        for left, right in product(self.controls, repeat=2):
            if any(
                right.startswith(left[i:]) or left.startswith(right, i)
                for i in range(1, len(left))
            ):
                raise ValueError(f"The control strings {left} and {right} can overlap.")
        markers = [*self.openings, *self.closings, self.other_separator]
        if not all(marker.startswith(self.controls) for marker in markers):
            raise ValueError("Every marker must begin with a control string.")
        if any(
            left.startswith(right) for left, right in permutations(self.openings, 2)
        ):
            raise ValueError("No opening marker may begin with another.")

    @property
    def openings(self) -> list[str]:
        return [fmt.opening for fmt in (*self.frames.values(), self.other_frame)]

    @property
    def closings(self) -> list[str]:
        return [fmt.closing for fmt in (*self.frames.values(), self.other_frame)]


INSTRUCT = ChatTemplate(
    controls=(
        "<s>",
        "</s>",
        "[SYS]",
        "[/SYS]",
        "[INST]",
        "[/INST]",
        "[ANSWER]",
        "[ROLE]",
        "[SAYS]",
        "[/ROLE]",
    ),
    begin="<s>",
    frames={
        "system": RoleFormat("[SYS]", "[/SYS]"),
        "user": RoleFormat("[INST]", "[/INST]"),
        "assistant": RoleFormat("[ANSWER]", "</s>", loss=True),
    },
    other_frame=RoleFormat("[ROLE]", "[/ROLE]"),
    other_separator="[SAYS]",
    transitions={
        START: ("system", "user"),
        "system": ("user",),
        "user": ("assistant",),
        "assistant": ("user", "tool"),
        "tool": ("tool", "assistant"),
    },
    final_roles=("assistant",),
)


def format_turns(turns: DataFrame, template: ChatTemplate = INSTRUCT) -> DataFrame:
    """Add zero-based ``position``, ``legal`` and ``segments`` to each (``conv_id``, ``turn``, ``role``, ``text``) row.

    Turns with an invalid transition are still formatted, and the state machine continues from their role. Null texts
    and roles are treated as empty strings, and text is never truncated. Turns are ordered by number (nulls last), then
    role, then text; duplicate rows count as separate turns. Rows with a null ``conv_id`` form one conversation. Empty
    input produces empty output.

    No task needs a whole conversation: the conversation-level window uses one row per chunk to get its initial state.
    """
    chunk_col = unique_column_name(turns, "_stretch")
    context_col = unique_column_name(turns, "_entry")
    return _run_state_machine(turns, template, chunk_col, context_col).drop(
        chunk_col, context_col
    )


def format_conversations(
    turns: DataFrame, template: ChatTemplate = INSTRUCT, max_turns: int | None = None
) -> DataFrame:
    """Build one training example per conversation: ``conv_id``, ``part``, ``n_turns``, ``segments`` and ``text``.

    ``first_illegal`` is the position of the first invalid transition, ``valid`` is true if there is none, and
    ``complete`` is true if the last role is a final role. Each example is one row; set ``max_turns`` to split long
    conversations into numbered parts without data loss. Nulls and duplicates are handled as in ``format_turns``.
    """
    position = F.col("position")
    formatted = _run_state_machine(
        turns.select("conv_id", "turn", "role", "text"), template, "stretch", "entry"
    )
    keys = "conv_id", (
        floor_div(position, max_turns) if max_turns else F.lit(0).cast("long")
    ).alias("part")
    agg_exprs = (
        F.count("*").alias("n_turns"),
        F.bool_and("legal").alias("valid"),
        F.min(F.when(~F.col("legal"), position)).alias("first_illegal"),
        F.max_by(
            F.coalesce("role", F.lit("")).isin(*template.final_roles), position
        ).alias("complete"),
        F.flatten(
            F.sort_array(F.collect_list(F.struct(position, "segments")))["segments"]
        ).alias("segments"),
    )
    # A single-chunk conversation is already in one partition, so only multi-chunk conversations need a second shuffle.
    single_chunk = (
        formatted.filter("entry.alone")
        .groupBy("stretch", *keys)
        .agg(*agg_exprs)
        .drop("stretch")
    )
    multi_chunk = formatted.filter("NOT entry.alone").groupBy(*keys).agg(*agg_exprs)
    return single_chunk.union(multi_chunk).withColumn(
        "text", F.array_join("segments.text", "")
    )


def parse_turns(formatted: Column, template: ChatTemplate = INSTRUCT) -> Column:
    """Parse a formatted conversation into the ``role`` and original ``text`` of each turn."""

    def strip_markers(raw_turn: Column, fmt: RoleFormat) -> Column:
        return F.substr(
            raw_turn,
            F.lit(len(fmt.opening) + 1),
            F.length(raw_turn) - len(fmt.opening + fmt.closing),
        )

    def parse_turn(raw_turn: Column) -> Column:
        role_and_text = strip_markers(raw_turn, template.other_frame)
        separator = template.other_separator
        role, text = (
            unescape(F.substring_index(role_and_text, separator, side))
            for side in (1, -1)
        )
        turn = record(role=role, text=text)
        for name, fmt in template.frames.items():
            candidate = record(
                role=F.lit(name), text=unescape(strip_markers(raw_turn, fmt))
            )
            turn = F.when(raw_turn.startswith(fmt.opening), candidate).otherwise(turn)
        return turn

    pattern = f"(?s)(?:{_build_alternation(template.openings)}).*?(?:{_build_alternation(template.closings)})"
    return F.transform(F.regexp_extract_all(formatted, F.lit(pattern), 0), parse_turn)


def extract_loss_text(segments: Column) -> Column:
    """Concatenate, in order, the segments that contribute to the loss and unescape the result."""
    return unescape(
        F.array_join(F.filter(segments, lambda segment: segment["loss"])["text"], "")
    )


def escape(text: Column, template: ChatTemplate = INSTRUCT) -> Column:
    """Insert a backslash after every backslash and after the first character of every control string."""
    special_tokens = ["\\", *template.controls]
    first_chars = re.escape("".join(sorted({token[0] for token in special_tokens})))
    return F.regexp_replace(
        text,
        f"(?s)(?=[{first_chars}])(?={_build_alternation(special_tokens)}).",
        r"$0\\",
    )


def unescape(text: Column) -> Column:
    """Undo ``escape``."""
    return F.regexp_replace(text, r"(?s)\\(.)", "$1")


def _run_state_machine(
    turns: DataFrame, template: ChatTemplate, chunk_col: str, context_col: str
) -> DataFrame:
    """Format turns, partitioned by ``chunk_col``. ``alone`` in ``context_col`` flags single-chunk conversations."""
    role, text = (F.coalesce(F.col(name), F.lit("")) for name in ("role", "text"))
    sort_key = record(turn=nulls_last_key(F.col("turn")), role=role)
    chunk_number = nulls_last_key(
        F.shiftright(F.col("turn").cast("long"), TURN_CHUNK_BITS)
    )
    chunked = turns.withColumn(
        chunk_col, record(conv_id=F.col("conv_id"), number=chunk_number)
    )

    conv_window = Window.partitionBy(F.col(chunk_col)["conv_id"]).orderBy(
        F.col(chunk_col)["number"]
    )
    chunk_context = record(
        state=F.lag("last_role").over(conv_window),
        earlier=F.sum("turns").over(conv_window) - F.col("turns"),
        alone=F.lag("turns").over(conv_window).isNull()
        & F.lead("turns").over(conv_window).isNull(),
    )
    chunks = chunked.groupBy(chunk_col).agg(
        F.count("*").alias("turns"), F.max(sort_key)["role"].alias("last_role")
    )
    with_context = chunked.join(
        chunks.select(chunk_col, chunk_context.alias(context_col)), chunk_col
    )

    chunk_window = Window.partitionBy(chunk_col).orderBy(sort_key, text)
    turn_context = record(
        state=F.coalesce(F.lag(role).over(chunk_window), F.col(context_col)["state"]),
        position=F.col(context_col)["earlier"] + F.row_number().over(chunk_window) - 1,
        alone=F.col(context_col)["alone"],
    )
    state = F.col(context_col)["state"]
    position = F.col(context_col)["position"]
    output_columns = {
        "position": position,
        "legal": _is_valid_transition(state, role, template),
        "segments": _build_segments(role, text, position == 0, template),
    }
    return with_context.withColumn(context_col, turn_context).withColumns(
        output_columns
    )


def _build_alternation(strings: list[str]) -> str:
    return "|".join(map(re.escape, sorted(strings, key=len, reverse=True)))


def _is_valid_transition(state: Column, role: Column, template: ChatTemplate) -> Column:
    is_valid = F.lit(False)
    for previous_role, next_roles in template.transitions.items():
        is_valid |= state.eqNullSafe(previous_role) & role.isin(*next_roles)
    return is_valid


def _build_segments(
    role: Column, text: Column, is_first: Column, template: ChatTemplate
) -> Column:
    def render_turn(fmt: RoleFormat, *header: Column) -> Column:
        opening = F.concat(
            F.when(is_first, template.begin).otherwise(""), F.lit(fmt.opening), *header
        )
        parts = (
            (opening, False),
            (escape(text, template), fmt.loss),
            (F.lit(fmt.closing), fmt.closing_loss),
        )
        return F.array(*(record(text=part, loss=F.lit(loss)) for part, loss in parts))

    segments = render_turn(
        template.other_frame, escape(role, template), F.lit(template.other_separator)
    )
    for name, fmt in template.frames.items():
        segments = F.when(role == name, render_turn(fmt)).otherwise(segments)
    return segments
