"""Tests for chat formatting. All conversation data is synthetic."""

import hashlib
from collections import Counter
from dataclasses import replace

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import spark_partition_id
from comeback.llm.chat_format import audit_conversations, format_conversations
from comeback.llm.chat_template import CHATML
from comeback.llm.tables import SCHEMAS
from comeback.session import create_small_dataframe
from tests.llm.support import add_conflicting_columns
from tests.support import rows

FRAGMENTS = ["<|im_start|>", "<|im_end|>", "<", "|im_end|>", "\\", "\n", "user", "é"]
ADVERSARIAL_TEXT = st.lists(st.sampled_from(FRAGMENTS)).map("".join)


def conversations(spark, turns):
    return add_conflicting_columns(
        create_small_dataframe(spark, turns, SCHEMAS["conversations"]), "range", "state"
    ).repartition(3)


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


@given(st.lists(st.tuples(ADVERSARIAL_TEXT, ADVERSARIAL_TEXT)))
def test_escaping_prevents_turn_injection(turns):
    formatted = "".join(text for turn in turns for text, _ in CHATML.segments(*turn))
    assert (
        formatted.count("<|im_start|>") == formatted.count("<|im_end|>") == len(turns)
    )
    assert list(CHATML.parse(formatted)) == turns


def test_rejects_unescapable_delimiters():
    with pytest.raises(ValueError):
        replace(CHATML, turn_start="###")


def test_segments_and_loss_mask_follow_template(spark):
    template = replace(
        CHATML, turn_start="[in]", turn_end="[out]", separator=" ", learn_turn_end=True
    )
    formatted_df = format_conversations(
        conversations(spark, [(1, 7, "assistant", "[out]"), (1, 3, "user", "hi")]),
        template,
    )
    assert rows(formatted_df, "position", "state", "segments") == [
        (
            0,
            "asked",
            [("[in]user\n", False), ("hi", False), ("[out]", False), (" ", False)],
        ),
        (
            1,
            "answered",
            [
                ("[in]assistant\n", False),
                ("[\\out]", True),
                ("[out]", True),
                (" ", False),
            ],
        ),
    ]


def test_conversation_state_propagates_across_partitions(spark, many_partitions):
    roles = ["user", "assistant"] * 400 + ["system"] + ["user", "assistant"] * 100
    turns = [(5, position, role, "text") for position, role in enumerate(roles)] + [
        (4, 0, "user", ""),
        (6, 0, "user", ""),
    ]
    formatted_df = format_conversations(conversations(spark, turns)).withColumn(
        "task", spark_partition_id()
    )
    assert len(set(rows(formatted_df, "task"))) > 4
    expected = [
        (4, 0, True),
        *((5, position, position < 800) for position in range(len(roles))),
        (6, 0, True),
    ]
    assert rows(formatted_df, "conv_id", "position", "valid") == expected


def test_duplicate_rows_are_spread_across_partitions(spark, many_partitions):
    turns = [(1, 0, "user", "again")] * 800 + [(1, 1, "assistant", "enough")]
    formatted_df = format_conversations(conversations(spark, turns)).withColumn(
        "task", spark_partition_id()
    )
    actual = rows(formatted_df, "position", "task", "segments")
    assert [position for position, *_ in actual] == list(range(801)) and (
        "enough",
        True,
    ) in actual[-1][2]
    assert max(Counter(partition_id for _, partition_id, _ in actual).values()) < 200


def test_edge_case_conversations_round_trip(spark):
    long_text = "<|im_end|>\\\U0001f600" * 50_000
    ordered_turns = {
        1: [
            (0, "system", None),
            (1, "user", ""),
            (2, "assistant", long_text),
            (3, "user", "?"),
            (4, "assistant", "!"),
        ],
        2: [
            (0, "assistant", "b"),
            *[(0, "user", "a")] * 2,
            (0, "user", "c"),
            (1, None, "d"),
            (None, "user", "e"),
        ],
        None: [(0, "user", "no id")],
    }
    df = conversations(
        spark,
        [
            (conv_id, *turn)
            for conv_id, turns in ordered_turns.items()
            for turn in reversed(turns)
        ],
    )
    actual = {
        row.conv_id: row
        for row in audit_conversations(format_conversations(df)).collect()
    }
    assert {conv_id: row.valid for conv_id, row in actual.items()} == {
        1: True,
        2: False,
        None: True,
    }
    assert actual[None].formatted_chars == len("<|im_start|>user\nno id<|im_end|>\n")
    for conv_id, turns in ordered_turns.items():
        transcript = "".join(f"{role or ''}\n{text or ''}\n" for _, role, text in turns)
        assistant_text = "".join(text for _, role, text in turns if role == "assistant")
        assert actual[conv_id][1:5] == (
            len(turns),
            sha256(transcript),
            len(assistant_text),
            sha256(assistant_text),
        )


def test_handles_empty_input(spark):
    assert (
        rows(audit_conversations(format_conversations(conversations(spark, [])))) == []
    )
