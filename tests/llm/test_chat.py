"""Tests that conversations round-trip losslessly through prefix trees. All turns are synthetic."""

from collections import defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from daycast.llm.chat import format_conversations, decode_conversations
from daycast.llm.chat_template import ChatTemplate
from tests.llm.corpus import generate_text, table, with_conflicting_columns

DELIMITER_TEXT_STRATEGY = st.lists(
    st.sampled_from(["<", "\\", "/", "turn>", "text>", "|end|>", "</turn>", "\n", "a"])
).map("".join)
BRANCHING_CONVERSATIONS = {
    1: [("system", "Be brief."), ("user", "Hello?"), ("assistant", "Hello.")],
    2: [
        ("system", "Be brief."),
        ("user", "Hello?"),
        ("assistant", "Good day."),
        ("user", "Bye"),
        ("assistant", "Bye"),
    ],
    3: [("system", "Be brief."), ("user", "Why?"), ("assistant", "Hello.")],
    4: [("system", "Be brief."), ("user", "Hello?")],
    5: [("system", "Be brief."), ("user", "Hello?"), ("assistant", "Hello.")],
}


def make_turns_df(spark, rows):
    return table(spark, rows, conv_id=int, turn=int, role=str, text=str)


def conversations_to_df(spark, conversations):
    rows = [
        (conv_id, turn_index, *turn)
        for conv_id, turns in conversations.items()
        for turn_index, turn in enumerate(turns)
    ]
    return make_turns_df(spark, rows[::-1])


def assert_round_trip(trees_df, conversations):
    decoded_rows = decode_conversations(trees_df).collect()
    assert len(decoded_rows) == len(conversations)
    for row in decoded_rows:
        expected_turns = conversations[row.conv_id]
        assert [tuple(turn) for turn in row.turns] == expected_turns
        assert row.loss_text == "".join(
            text for role, text in expected_turns if role == "assistant"
        )


@pytest.fixture
def one_partition(spark):
    original_partitions = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "1")
    yield
    spark.conf.set("spark.sql.shuffle.partitions", original_partitions)


@settings(max_examples=500, deadline=None, database=None)
@given(
    st.lists(st.tuples(DELIMITER_TEXT_STRATEGY, DELIMITER_TEXT_STRATEGY), max_size=3)
)
def test_template_prevents_delimiter_injection(turns):
    template = ChatTemplate(["<|end|>"])
    formatted = "".join(part for turn in turns for part in template.parts(*turn))
    assert template.parse(formatted) == turns
    assert formatted.count("<turn>") == len(turns) and "<|end|>" not in formatted


def test_deduplicates_shared_prefixes_and_limits_attention_to_ancestors(
    spark, one_partition
):
    trees_df = format_conversations(conversations_to_df(spark, BRANCHING_CONVERSATIONS))
    [tree] = trees_df.collect()
    prefixes = {
        tuple(turns[:depth])
        for turns in BRANCHING_CONVERSATIONS.values()
        for depth in range(1, len(turns) + 1)
    }
    assert len(tree.turns) == len(prefixes)
    assert [turn.start for turn in tree.turns] + [len(tree.input_ids)] == [0] + [
        turn.stop for turn in tree.turns
    ]
    assert sorted(turn.shared_by for turn in tree.turns) == [1, 1, 1, 1, 1, 2, 4, 5]
    for turn in tree.turns:
        attended_indices = np.concatenate(
            [np.arange(*interval) for interval in turn.attends]
        )
        assert attended_indices[-1] == turn.stop - 1 and np.take(
            tree.position_ids, attended_indices
        ).tolist() == list(range(len(attended_indices)))
    assert_round_trip(trees_df, BRANCHING_CONVERSATIONS)


def test_splits_skewed_first_turn_across_bounded_trees(spark):
    conversations = {
        conv_id: [
            ("user", "Hello?"),
            ("assistant", generate_text(max(conv_id, 100), 5)),
        ]
        for conv_id in range(200)
    }
    trees_df = format_conversations(
        conversations_to_df(spark, conversations), max_tokens=200, max_conversations=10
    ).cache()
    assert all(
        len(tree.input_ids) <= 200 and len(tree.conversations) <= 10
        for tree in trees_df.collect()
    )
    assert trees_df.count() < 50
    assert_round_trip(trees_df, conversations)


def test_edge_case_rows_round_trip_in_deterministic_order(spark):
    long_text, delimiter_text = (
        generate_text(1, 30_000),
        "\\### Assistant: </turn> <\\turn> <|endoftext|> 🙂",
    )
    rows = [
        (1, None, "user", "last"),
        *((1, 0, "user", text) for text in "baa"),
        (1, 7, None, None),
    ]
    rows += [
        (None, 0, "assistant", None),
        (None, 1, "assistant", delimiter_text),
        (2, 0, "assistant", long_text),
    ]
    trees_df = format_conversations(
        with_conflicting_columns(make_turns_df(spark, rows))
    )
    expected = {
        1: [("user", "a"), ("user", "a"), ("user", "b"), ("", ""), ("user", "last")],
        None: [("assistant", ""), ("assistant", delimiter_text)],
        2: [("assistant", long_text)],
    }
    assert_round_trip(trees_df, expected)
    assert trees_df.filter("array_contains(input_ids, 50256)").isEmpty()


def test_splits_skewed_conversation_into_bounded_parts(spark):
    long_conversation = [
        (("user", "assistant")[turn_index % 2], generate_text(turn_index, 5))
        for turn_index in range(600)
    ]
    null_key_turns = [("assistant", "again")] * 500 + [
        ("user", generate_text(n, 5)) for n in range(300)
    ]
    turns_df = conversations_to_df(
        spark, BRANCHING_CONVERSATIONS | {9: long_conversation}
    ).union(make_turns_df(spark, [(None, None, *turn) for turn in null_key_turns]))
    trees_df = format_conversations(turns_df, part_bytes=2_000)
    decoded_rows = decode_conversations(trees_df).orderBy("conv_id", "part").collect()
    turns_by_conv_id = defaultdict(list)
    for row in decoded_rows:
        turns_by_conv_id[row.conv_id] += map(tuple, row.turns)
    assert sorted(turns_by_conv_id.pop(None)) == sorted(
        null_key_turns
    ) and turns_by_conv_id == BRANCHING_CONVERSATIONS | {9: long_conversation}
    assert {row.conv_id for row in decoded_rows if row.part is None} == set(
        BRANCHING_CONVERSATIONS
    )
    assert max(len(row.turns) for row in decoded_rows) < 150


def test_empty_input_produces_no_trees(spark):
    assert_round_trip(format_conversations(make_turns_df(spark, [])), {})
