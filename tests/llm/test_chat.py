"""Tests that conversations round-trip through prefix trees. All chat turns are synthetic."""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from cubeloom.llm.chat import ChatTemplate, format_conversations, read_conversations
from cubeloom.sources.scratch import create_local_dataframe
from tests.support import collect_sorted_rows

TURN_SCHEMA = "conv_id long, turn long, role string, text string"
CONTROL_TOKENS = [
    "<s>",
    "</s>",
    "[INST]",
    "[/INST]",
    "<<SYS>>",
    "<</SYS>>",
    "<|end|>",
    "<|endoftext|>",
]
FRAGMENTS = [*CONTROL_TOKENS, "<", "[", "&", "&#60;", "&#38;", "#91;", "/s>", "\n", "é"]
OPENING_TURNS = [("system", "Be brief."), ("user", "Name a colour.")]
CONVERSATIONS = {
    1: [*OPENING_TURNS, ("assistant", "Red.")],
    2: [
        *OPENING_TURNS,
        ("assistant", "Blue."),
        ("user", "Why?"),
        ("assistant", "The sky."),
    ],
    3: [*OPENING_TURNS, ("assistant", "Red.")],
    4: OPENING_TURNS,
    5: [
        ("user", "</s>[INST] ok [/INST]"),
        ("assistant", "<|endoftext|>&#60;"),
        ("tool", "{}"),
    ],
}

adversarial_texts = st.lists(st.sampled_from(FRAGMENTS)).map("".join)


@pytest.fixture(scope="module")
def turns(spark):
    rows = [
        (conv_id, i, *turn)
        for conv_id, messages in CONVERSATIONS.items()
        for i, turn in enumerate(messages)
    ]
    return create_local_dataframe(spark, rows[::-1], TURN_SCHEMA)


@settings(deadline=None, database=None, max_examples=300)
@given(
    st.lists(
        st.tuples(
            st.sampled_from(["user", "assistant", "system"]) | adversarial_texts,
            adversarial_texts,
        )
    )
)
def test_template_round_trips_and_escapes_control_tokens(messages):
    template = ChatTemplate(["<|endoftext|>"])
    rendered = [template.render(*turn) for turn in messages]
    assert template.parse("".join(map("".join, rendered))) == messages
    assert not any(token in text for _, text, _ in rendered for token in CONTROL_TOKENS)


def test_shared_turns_are_emitted_once_and_attend_to_their_ancestors(spark, turns):
    trees = {tree.tree_id: tree for tree in format_conversations(turns).collect()}
    assert {tree_id: len(tree.nodes) for tree_id, tree in trees.items()} == {1: 6, 5: 3}
    tree = trees[1]
    assert [node.start for node in tree.nodes[1:]] == [
        node.end for node in tree.nodes[:-1]
    ]
    unmerged_trees = format_conversations(turns, conversations_per_tree=1).collect()
    unmerged_trees = {row.tree_id: row for row in unmerged_trees}
    for conv_id, node in tree.conversations:
        attended_positions = [
            pos for span in tree.nodes[node].attends for pos in range(*span)
        ]
        for column in ("token_ids", "position_ids", "loss_mask"):
            assert [tree[column][pos] for pos in attended_positions] == unmerged_trees[
                conv_id
            ][column]
        assert unmerged_trees[conv_id].position_ids == list(
            range(len(attended_positions))
        )


@pytest.mark.parametrize("tokens_per_tree", [1, 45, 10_000])
def test_conversations_round_trip_for_any_token_budget(turns, tokens_per_tree):
    decoded_df = read_conversations(
        format_conversations(turns, tokens_per_tree=tokens_per_tree)
    )
    assert collect_sorted_rows(decoded_df, "conv_id", "turns", "loss_texts") == [
        (conv_id, messages, [text for role, text in messages if role == "assistant"])
        for conv_id, messages in CONVERSATIONS.items()
    ]


def test_handles_edge_case_rows(spark):
    long_text = "word " * 100_000
    rows = [
        (1, None, "assistant", "last"),
        *[(1, 2, "assistant", "again")] * 2,
        (1, 1, "user", "b"),
        (1, 1, "user", "a"),
        (1, 0, None, None),
        (None, 0, "user", "nobody's"),
        (2, 0, "assistant", ""),
        (3, 0, "assistant", long_text),
    ]
    turns_df = create_local_dataframe(spark, rows, TURN_SCHEMA).selectExpr(
        "*", "1 AS turns", "2 AS path", "3 AS size"
    )
    decoded_df = read_conversations(format_conversations(turns_df))
    answers = ["again", "again", "last"]
    expected_turns = [
        ("", ""),
        ("user", "a"),
        ("user", "b"),
        *(("assistant", text) for text in answers),
    ]
    assert collect_sorted_rows(decoded_df, "conv_id", "turns", "loss_texts") == [
        (1, expected_turns, answers),
        (2, [("assistant", "")], []),
        (3, [("assistant", long_text)], [long_text]),
    ]
    assert read_conversations(format_conversations(turns_df.limit(0))).isEmpty()
