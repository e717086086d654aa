"""Tests for chat formatting. Turns not read from the sample tables are synthetic."""

import random
from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from lapsewatch.llm.__main__ import main
from lapsewatch.llm.chat import (
    INSTRUCT,
    RoleFormat,
    format_conversations,
    format_turns,
    extract_loss_text,
    parse_turns,
)
from lapsewatch.llm.queries import read_corpus_table, summarise_formatted
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_no_python_udfs,
    assert_columns_preserved,
    random_text,
    table,
    with_clashing_columns,
)

ROLES = {"s": "system", "u": "user", "a": "assistant", "t": "tool", "?": None}
TAGGED_TEMPLATE = replace(
    INSTRUCT,
    controls=("<|start|>", "<|end|>", "<|sep|>"),
    begin="",
    frames={
        "user": RoleFormat("<|start|>user\n", "<|end|>\n"),
        "assistant": RoleFormat(
            "<|start|>assistant\n", "<|end|>\n", loss=True, closing_loss=True
        ),
    },
    other_frame=RoleFormat("<|start|>as ", "<|end|>\n"),
    other_separator="<|sep|>",
)


def test_formats_expected_text_and_loss_mask(spark):
    turns = table(
        spark,
        "conversations",
        [(1, 1, "assistant", "a</s>\\"), (1, 0, "user", "[INST]?")],
    )
    example = format_conversations(turns).first()
    assert example.text == "<s>[INST][\\INST]?[/INST][ANSWER]a<\\/s>\\\\</s>"
    assert [segment.loss for segment in example.segments] == [
        False,
        False,
        False,
        False,
        True,
        False,
    ]


@pytest.mark.parametrize(
    "template, after_answer", [(INSTRUCT, ""), (TAGGED_TEMPLATE, "<|end|>\n")]
)
def test_adversarial_texts_and_roles_round_trip(spark, template, after_answer):
    rng = random.Random(0)
    partial_controls = [
        part for control in template.controls for part in (control[:2], control[2:])
    ]
    fragments = [
        *template.controls,
        *partial_controls,
        "\\",
        "\n",
        "😀",
        "$1",
        "<",
        "[",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(6))) for _ in range(600)]
    texts += [*EDGE_CASE_TEXTS, random_text(1, 200_000)]
    roles = [*ROLES.values(), "assistant", f"x{template.other_separator}\\"]
    rows = [(i % 40, i, rng.choice(roles), text) for i, text in enumerate(texts)]

    examples = format_conversations(table(spark, "conversations", rows[::-1]), template)
    parsed_df = examples.select(
        "conv_id",
        parse_turns(F.col("text"), template),
        extract_loss_text(F.col("segments")),
        "segments",
    )
    assert parsed_df.count() == 40
    for conv_id, turns, loss_text, segments in parsed_df.collect():
        expected = [
            (role or "", text or "")
            for row_conv_id, _, role, text in rows
            if row_conv_id == conv_id
        ]
        assert turns == expected
        assert loss_text == "".join(
            text + after_answer for role, text in expected if role == "assistant"
        )
        assert not any(
            control in segment.text
            for segment in segments[1::3]
            for control in template.controls
        )


@pytest.mark.parametrize("stride", [1, 200])
def test_state_machine_finds_first_invalid_role_transition(spark, stride):
    cases = {
        "suaua": None,
        "uau": None,
        "uatta": None,
        "a": 0,
        "uua": 1,
        "uasu": 2,
        "uaua?": 4,
    }
    rows = [
        (conv_id, position * stride, ROLES[role_code], "hi")
        for conv_id, sequence in enumerate(cases)
        for position, role_code in enumerate(sequence)
    ]
    examples = (
        format_conversations(table(spark, "conversations", rows))
        .orderBy("conv_id")
        .collect()
    )
    expected = [
        (first_illegal, first_illegal is None, sequence.endswith("a"))
        for sequence, first_illegal in cases.items()
    ]
    assert [
        (row.first_illegal, row.valid, row.complete) for row in examples
    ] == expected


def test_nulls_ties_and_duplicates_are_ordered_deterministically(spark):
    rows = [
        (None, -5, "user", "z"),
        (None, 1, "assistant", "y"),
        *[(None, 1, "user", "a")] * 2,
        (None, 1, "user", "b"),
    ]
    rows.append((None, None, "assistant", None))
    formatted = format_turns(
        with_clashing_columns(
            table(spark, "conversations", rows[::-1]), "_stretch", "position"
        )
    )
    assert [row[:4] for row in formatted.orderBy("position").collect()] == rows
    assert sorted(row.position for row in formatted.collect()) == list(range(6))
    assert_columns_preserved(formatted, "_stretch")


def test_large_conversation_spans_partitions_and_splits_at_max_turns(
    spark, as_if_large
):
    rows = [(7, i, ("user", "assistant")[i % 2], str(i)) for i in range(20_000)]
    turns = table(spark, "conversations", rows)
    valid_df = (
        format_turns(turns).filter("legal").select(F.spark_partition_id().alias("task"))
    )
    partition_counts = [
        row["count"] for row in valid_df.groupBy("task").count().collect()
    ]
    assert sum(partition_counts) == 20_000 and max(partition_counts) < 6_000
    parts = format_conversations(turns, max_turns=3_000).orderBy("part").collect()
    assert (
        len(parts) == 7
        and "".join(part.text for part in parts)
        == format_conversations(turns).first().text
    )


def test_sample_is_valid_and_formatted_without_python_udfs(spark, sample_dir):
    turns = read_corpus_table(spark, sample_dir, "conversations")
    summary = summarise_formatted(turns)
    assert_no_python_udfs(summary)
    assert summary.filter("valid").agg(F.sum("n_turns")).first()[0] == turns.count()
    assert summarise_formatted(table(spark, "conversations", [])).collect() == []


def test_cli_writes_examples_to_parquet(spark, tiny_dir, tmp_path):
    main(["chat_examples", "--data", tiny_dir, "--output", str(tmp_path / "examples")])
    expected = format_conversations(read_corpus_table(spark, tiny_dir, "conversations"))
    assert sorted(spark.read.parquet(str(tmp_path / "examples")).collect()) == sorted(
        expected.collect()
    )


@pytest.mark.parametrize(
    "change",
    [
        {"controls": (*INSTRUCT.controls, "#")},
        {"controls": (*INSTRUCT.controls, "]x")},
        {"other_separator": ": "},
        {"other_frame": RoleFormat("[INST] ", "[/ROLE]")},
    ],
)
def test_rejects_ambiguous_templates(change):
    with pytest.raises(ValueError):
        replace(INSTRUCT, **change)
