"""Chat templating and loss masking for training, implemented entirely in Spark SQL expressions."""

import re
from collections.abc import Collection, Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    create_map,
    flatten,
    floor,
    lit,
    map_from_arrays,
    posexplode,
    regexp_extract_all,
    regexp_replace,
    size,
    sort_array,
    struct,
    substr,
    transform,
    try_element_at,
    when,
    zip_with,
)

from rollbook.functions.columns import column

TURNS_PER_PART = 64

# Error state entered on an out-of-order turn. It has no outgoing transitions.
INVALID = "invalid"

_LAST_PART = 2**63 - 1


@dataclass(frozen=True)
class ChatTemplate:
    """Defines the turn delimiters, the roles included in the loss, and the allowed turn order.

    A conversation is the `opening` followed by, for each turn, `before_role`, the role,
    `after_role`, the text and `after_text`. In roles and texts, the `escape` character is inserted
    into each of the `controls` and is itself doubled, so content cannot be mistaken for a marker.

    `transitions` is a finite-state machine that maps each state and allowed role to the next state.
    Its first key is the initial state, and a complete conversation ends in a `final` state.
    """

    opening: str = "<s>"
    before_role: str = "<|"
    after_role: str = "|>\n"
    after_text: str = "</s>\n"
    controls: Collection[str] = ("<s>", "</s>", "<|", "|>", "[INST]", "[/INST]")
    escape: str = "\N{SYMBOL FOR ESCAPE}"
    loss_roles: Collection[str] = ("assistant",)
    loss_on_after_text: bool = False
    transitions: Mapping[str, Mapping[str, str]] = field(
        default_factory=lambda: {
            "start": {"system": "briefed", "user": "asked"},
            "briefed": {"user": "asked"},
            "asked": {"assistant": "answered"},
            "answered": {"user": "asked", "tool": "asked"},
        }
    )
    final: Collection[str] = ("answered",)

    def __post_init__(self) -> None:
        if len(self.escape) != 1 or any(
            len(c) < 2 or self.escape in c for c in self.controls
        ):
            raise ValueError(
                "The escape is one character, and controls are two or more others"
            )
        markers = (self.before_role, self.after_role, self.after_text)
        if not all(
            any(control in marker for control in self.controls) for marker in markers
        ):
            raise ValueError("Every marker of a turn must hold a control string")
        target_states = {
            state for by_role in self.transitions.values() for state in by_role.values()
        }
        if not {*target_states, *self.final} <= self.transitions.keys() - {INVALID}:
            raise ValueError("Every state must be listed in the transitions")

    def escaped(self, text: Column) -> Column:
        """Escape all control strings in the text."""
        control_patterns = (
            f"(?<={re.escape(c[0])})(?={re.escape(c[1:])})" for c in self.controls
        )
        pattern = "|".join((f"(?={re.escape(self.escape)})", *control_patterns))
        return regexp_replace(text, pattern, "\\" + self.escape)

    def unescaped(self, text: Column) -> Column:
        """Reverse the escaping applied by `escaped`."""
        return regexp_replace(text, f"(?s){re.escape(self.escape)}(.)", "$1")

    def parsed(self, formatted: Column) -> Column:
        """Parse a formatted conversation into the `role` and `text` of each turn."""
        markers = map(re.escape, (self.before_role, self.after_role, self.after_text))
        pattern = lit("(?s)" + "(.*?)".join(markers))
        turns = substr(formatted, lit(len(self.opening) + 1))
        return zip_with(
            regexp_extract_all(turns, pattern, 1),
            regexp_extract_all(turns, pattern, 2),
            lambda role, text: struct(
                self.unescaped(role).alias("role"), self.unescaped(text).alias("text")
            ),
        )


def format_chats(
    turns: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    *,
    id_col: str = "conv_id",
    turn_col: str = "turn",
    role_col: str = "role",
    text_col: str = "text",
    turns_per_part: int = TURNS_PER_PART,
) -> DataFrame:
    """Format conversations as `segments`, each with a `text` and a `loss` flag.

    Returns one row per `conv_id` and `part`, a range of `turns_per_part` turn numbers. This spreads
    long conversations across tasks, though most have a single part. Each row also has `n_turns`
    and the conversation-level columns `n_parts`, `is_valid` (the template's state machine allows
    every turn) and `is_complete` (it also ends in a final state).

    Invalid conversations are still formatted. A null text or role is treated as empty. Null turn
    numbers sort last, ties are broken by role and text, and duplicate rows count as separate turns.
    Rows with a null id form one conversation. Other columns are ignored.
    """
    turn_number = column(turn_col).cast("long")
    role, text = (
        coalesce(column(c).cast("string"), lit("")) for c in (role_col, text_col)
    )
    part = coalesce(floor(turn_number / turns_per_part), lit(_LAST_PART))
    # A struct key makes the join null-safe and lets it reuse the groupBy shuffle.
    key = struct(column(id_col).alias("conv_id"), part.alias("part"))
    keyed_turns = turns.select(key, turn_number, role, text).toDF(
        "key", "turn", "role", "text"
    )
    parts = keyed_turns.groupBy("key").agg(
        _collect_sorted("turn", "role", "text").alias("turns")
    )
    opening = array(_segment(lit(template.opening), lit(False)))
    body = flatten(transform("turns", lambda turn: _turn_segments(turn, template)))
    return parts.join(
        _validate_turn_order(keyed_turns, template).hint("merge"), "key"
    ).select(
        "key.*",
        "n_parts",
        size("turns").cast("long").alias("n_turns"),
        concat(when(col("place") == 0, opening).otherwise(array()), body).alias(
            "segments"
        ),
        (col("state") != INVALID).alias("is_valid"),
        col("state").isin(*template.final).alias("is_complete"),
    )


def build_training_examples(parts: DataFrame) -> DataFrame:
    """Merge the parts from `format_chats` into one row per conversation, which must fit in a row.

    Each row has the formatted `text`, `loss_spans`, validation flags and `segments`. A span is the
    zero-based `start` and the `length`, in code points, of a segment included in the loss.
    """

    def accumulate_spans(acc: Column, segment: Column) -> Column:
        length = F.length(segment["text"])
        span = struct(acc["end"].alias("start"), length.alias("length"))
        spans = acc["spans"]
        spans = when(segment["loss"], array_append(spans, span)).otherwise(spans)
        return struct((acc["end"] + length).alias("end"), spans.alias("spans"))

    def concat_parts(col_name: str) -> Column:
        return flatten(_collect_sorted("part", col_name)[col_name]).alias(col_name)

    def compute_loss_spans(start: Column) -> Column:
        empty_spans = array().cast("array<struct<start: long, length: int>>")
        initial = struct(start.cast("long").alias("end"), empty_spans.alias("spans"))
        return aggregate("segments", initial, accumulate_spans)["spans"]

    text = array_join(col("segments")["text"], "")
    start = F.sum("chars").over(Window.partitionBy("conv_id").orderBy("part")) - col(
        "chars"
    )
    multi_part = (
        parts.where(col("n_parts") > 1)
        .withColumn("chars", F.length(text))
        .withColumn("start", start)
        .withColumn("loss_spans", compute_loss_spans(col("start")))
        .groupBy("conv_id", "is_valid", "is_complete")
        .agg(concat_parts("loss_spans"), concat_parts("segments"))
    )
    # Most conversations have a single part and do not need another shuffle.
    single_part = parts.where(col("n_parts") == 1).withColumn(
        "loss_spans", compute_loss_spans(lit(0))
    )
    return multi_part.unionByName(single_part.select(multi_part.columns)).select(
        "conv_id",
        text.alias("text"),
        "loss_spans",
        "is_valid",
        "is_complete",
        "segments",
    )


def _collect_sorted(*col_names: str) -> Column:
    return sort_array(collect_list(struct(*col_names)))


def _segment(text: Column, loss: Column) -> Column:
    return struct(text.alias("text"), loss.alias("loss"))


def _turn_segments(turn: Column, template: ChatTemplate) -> Column:
    is_loss_role = turn["role"].isin(*template.loss_roles)
    role = template.escaped(turn["role"])
    header = concat(lit(template.before_role), role, lit(template.after_role))
    return array(
        _segment(header, lit(False)),
        _segment(template.escaped(turn["text"]), is_loss_role),
        _segment(
            lit(template.after_text), is_loss_role & lit(template.loss_on_after_text)
        ),
    )


def _validate_turn_order(turns: DataFrame, template: ChatTemplate) -> DataFrame:
    """Return each part's index (`place`) with its conversation's `n_parts` and end `state`.

    The state machine runs over each part from every possible state. The results are then composed
    in order, which needs only one small row per part and none of the text.
    """
    states = list(template.transitions)
    transition_map = create_map(
        *(
            item
            for state, by_role in template.transitions.items()
            for role, next_state in by_role.items()
            for item in (lit([state, role]), lit(next_state))
        )
    )

    def apply_turn(state: Column, role: Column) -> Column:
        return coalesce(
            try_element_at(transition_map, array(state, role)), lit(INVALID)
        )

    def apply_part(state: Column, part: Column) -> Column:
        exit_states = map_from_arrays(lit(states), part["exits"])
        return coalesce(try_element_at(exit_states, state), lit(INVALID))

    return (
        turns.groupBy("key")
        .agg(_collect_sorted("turn", "role")["role"].alias("roles"))
        .withColumn(
            "exits", transform(lit(states), lambda s: aggregate("roles", s, apply_turn))
        )
        .groupBy("key.conv_id")
        .agg(
            _collect_sorted("key", "exits").alias("parts"), count("*").alias("n_parts")
        )
        .withColumn("state", aggregate("parts", lit(states[0]), apply_part))
        .select(
            "state", "n_parts", posexplode(col("parts")["key"]).alias("place", "key")
        )
    )
