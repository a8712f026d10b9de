"""Tests for chat formatting. All conversations are synthetic."""

import random
import re
from itertools import product

import pytest
from pyspark.sql.functions import col

from rollbook.llm.chat import ChatTemplate, format_chats, build_training_examples
from tests.llm.support import EDGE_CASE_TEXTS, create_df, generate_text
from tests.support import get_physical_plan, collect_tuples

TURNS_SCHEMA = "conv_id long, turn long, role string, text string"

IM_CHAT_TEMPLATE = ChatTemplate(
    opening="",
    before_role="<|im_start|>",
    after_role="<|im_sep|>",
    after_text="<|im_end|>",
    controls=("<|im_",),
    escape="\\",
    loss_on_after_text=True,
)


def test_builds_segments_and_loss_spans(spark):
    turns_df = create_df(
        spark, [(1, 1, "assistant", "é</s>"), (1, 0, "user", "[INST]hi")], TURNS_SCHEMA
    )
    parts_df = format_chats(turns_df)
    assert list(map(tuple, parts_df.first().segments)) == [
        ("<s>", False),
        *(("<|user|>\n", False), ("[␛INST]hi", False), ("</s>\n", False)),
        *(("<|assistant|>\n", False), ("é<␛/s>", True), ("</s>\n", False)),
    ]
    text = "<s><|user|>\n[␛INST]hi</s>\n<|assistant|>\né<␛/s></s>\n"
    assert collect_tuples(build_training_examples(parts_df).drop("segments")) == [
        (1, text, [(40, 6)], True, True)
    ]


@pytest.mark.parametrize("turns_per_part", [1, 3, 64])
def test_state_machine_validates_all_short_role_sequences(spark, turns_per_part):
    roles = {"s": "system", "u": "user", "a": "assistant", "t": "tool", "x": None}
    sequences = [
        "".join(seq) for size in range(1, 6) for seq in product(roles, repeat=size)
    ]
    rows = [
        (n, index - 2, roles[r], "")
        for n, seq in enumerate(sequences)
        for index, r in enumerate(seq)
    ]
    parts_df = format_chats(
        create_df(spark, rows, TURNS_SCHEMA), turns_per_part=turns_per_part
    )
    assert sorted(
        collect_tuples(
            build_training_examples(parts_df), "conv_id", "is_valid", "is_complete"
        )
    ) == [
        (
            n,
            bool(re.fullmatch("s?(u(a[ut])*a?)?", seq)),
            bool(re.fullmatch("s?u(a[ut])*a", seq)),
        )
        for n, seq in enumerate(sequences)
    ]


@pytest.mark.parametrize("template", [ChatTemplate(), IM_CHAT_TEMPLATE])
def test_arbitrary_text_is_escaped_and_round_trips(spark, template):
    rng = random.Random(0)
    fragments = [
        *template.controls,
        template.after_text,
        template.escape,
        *"<|>/s[$1\\\n",
    ]
    texts = [*EDGE_CASE_TEXTS, generate_text(100_000, 1)]
    texts += ["".join(rng.choices(fragments, k=rng.randrange(8))) for _ in range(600)]
    rows = [(n % 5, n, texts[-1 - n % 500], text) for n, text in enumerate(texts)]
    turns_df = create_df(spark, rows, TURNS_SCHEMA)

    escaped = [
        text or ""
        for (text,) in turns_df.select(template.escaped(col("text"))).collect()
    ]
    assert not any(control in text for text in escaped for control in template.controls)
    examples_df = build_training_examples(
        format_chats(turns_df, template, turns_per_part=50)
    )
    for conv_id, parsed in examples_df.select(
        "conv_id", template.parsed(col("text"))
    ).collect():
        assert parsed == [
            (role, text or "") for c, _, role, text in rows if c == conv_id
        ]


def test_loss_spans_can_include_end_marker(spark):
    turns_df = create_df(
        spark, [(1, 0, "user", "q"), (1, 1, "assistant", "a")], TURNS_SCHEMA
    )
    row = build_training_examples(
        format_chats(turns_df, IM_CHAT_TEMPLATE, turns_per_part=1)
    ).first()
    assert [row.text[start:][:length] for start, length in row.loss_spans] == [
        "a",
        "<|im_end|>",
    ]


def test_handles_nulls_ties_duplicates_and_column_collisions(spark):
    rows = [
        (None, None, "user", "z"),
        (None, 0, "user", "b"),
        *[(None, 0, None, None)] * 2,
    ]
    turns_df = create_df(spark, rows, TURNS_SCHEMA).selectExpr(
        "*", "1 AS part", "1 AS segments", "1 AS state"
    )
    text = "<s>" + "<||>\n</s>\n" * 2 + "<|user|>\nb</s>\n<|user|>\nz</s>\n"
    examples_df = build_training_examples(format_chats(turns_df)).drop("segments")
    assert collect_tuples(examples_df) == [(None, text, [], False, False)]


def test_splits_long_conversation_without_python_udfs(spark):
    role_expr = "if(id % 2 = 0, 'user', 'assistant') AS role"
    parts_df = format_chats(
        spark.range(6400).selectExpr("1 conv_id", "id turn", role_expr, "'hi' text")
    )
    assert collect_tuples(parts_df, "n_turns", "is_complete") == [(64, True)] * 100
    assert not re.search(
        "Python|Arrow|Pandas", get_physical_plan(build_training_examples(parts_df))
    )


@pytest.mark.parametrize(
    "settings",
    [{"escape": "<"}, {"after_text": "\n"}, {"transitions": {"start": {"user": "x"}}}],
)
def test_rejects_unsafe_templates(settings):
    with pytest.raises(ValueError):
        ChatTemplate(**settings)


def test_empty_table(spark):
    assert (
        build_training_examples(
            format_chats(create_df(spark, [], TURNS_SCHEMA))
        ).collect()
        == []
    )
