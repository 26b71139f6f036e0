"""Tests for quote parsing and reply threading. All messages are synthetic."""

import random
import textwrap

import pytest

from tapcast.llm.quotations import format_conversations, link_quotations, parse_quotes
from tests.llm.corpora import generate_text, table

SCHEMA = "conv_id long, turn long, role string, text string"

THREAD = [
    (1, 0, "user", "Hello all\nThe pump stalls at night. Is that known?"),
    (
        1,
        1,
        "assistant",
        "On Monday, Kim wrote:\n> THE PUMP   stalls\n> at night.\n\nTry the valve.",
    ),
    (1, 2, "assistant", "Mine too.\n\n> Is that known?"),
    (
        1,
        3,
        "user",
        "> > The pump stalls at night. Is that known?\n> Try the valve.\nThat worked.",
    ),
    (1, 4, None, "Good."),
    (1, 5, "user", "> Never said here.\n>> Mine too.\nSame model?"),
    (2, 0, "user", "> Try the valve.\nWho said that?"),
]


def test_parses_quote_levels_and_strips_attribution_lines():
    body, passages = parse_quotes(
        "Kim wrote:\r\n\r\n> Lee wrote:\r\n> > Ａ  b.\r\n>>c\r\n> Yes\r\nSo 1 > 0. I wrote:"
    )
    assert body == "So 1 > 0. I wrote:"
    assert {passage for passage in passages if passage[0]} == {
        (2, "a b."),
        (2, "c"),
        (1, "yes"),
    }
    assert parse_quotes("  as it was\n")[0] == "  as it was\n"


def test_links_replies_to_quoted_messages(spark):
    linked_df = link_quotations(table(spark, THREAD, SCHEMA))
    ordered_df = linked_df.orderBy("conv_id", "position").select(
        "turn", "parent_turn", "quoted_turns", "depth", "text"
    )
    assert list(map(tuple, ordered_df.collect())) == [
        (0, None, [], 0, THREAD[0][3]),
        (1, 0, [0], 1, "Try the valve."),
        (3, 1, [1, 0], 2, "That worked."),
        (4, 3, [], 3, "Good."),
        (2, 0, [0], 1, "Mine too."),
        (5, 2, [2], 2, "Same model?"),
        (0, None, [], 0, "Who said that?"),
    ]
    chats = {
        (row.conv_id, row.part): row.chat
        for row in format_conversations(linked_df, part_messages=2).collect()
    }
    assert (
        len(chats) == 4
        and chats[1, 1] == "<|user|>\nThat worked.<|end|>\n<|unknown|>\nGood.<|end|>"
    )


@pytest.mark.parametrize("block_bits", [4, 10])
def test_large_reply_tree_is_ordered_depth_first(spark, block_bits):
    rng = random.Random(0)
    parents = {
        turn: rng.choice([0, rng.randrange(turn), *[turn - 1] * 4])
        for turn in range(1, 400)
    }
    texts = [f"Message {turn} is {generate_text(turn, 25)}" for turn in range(400)]
    rows = [(1, 0, "user", texts[0])] + [
        (
            1,
            turn,
            "user",
            f"{textwrap.indent(textwrap.fill(texts[parent], 30), '> ')}\n{texts[turn]}",
        )
        for turn, parent in parents.items()
    ]

    def traverse_preorder(turn: int, depth: int):
        yield turn, parents.get(turn), depth, texts[turn]
        for child in (child for child, parent in parents.items() if parent == turn):
            yield from traverse_preorder(child, depth + 1)

    linked_df = link_quotations(table(spark, rows, SCHEMA), block_bits)
    actual = linked_df.select(
        "position", "turn", "parent_turn", "depth", "text"
    ).collect()
    assert sorted(map(tuple, actual)) == [
        (i, *message) for i, message in enumerate(traverse_preorder(0, 0))
    ]


def test_edge_case_rows_get_unique_positions(spark):
    rows = [
        *[(None, 0, "user", "twice")] * 2,
        (None, None, None, None),
        (3, -7, "user", generate_text(0, 30_000)),
        (3, 2**62, "user", "one of a tie"),
        (3, 2**62, "user", "> one of a tie\n> written later"),
        (4, 0, "user", "> written later"),
        (4, 1, "user", "written later"),
    ]
    actual = (
        link_quotations(table(spark, rows, SCHEMA))
        .orderBy("conv_id", "position")
        .collect()
    )
    assert [(row.conv_id, row.turn, row.position) for row in actual] == [
        *[(None, 0, 0), (None, None, 1)],
        *[(3, -7, 0), (3, 2**62, 1), (3, 2**62, 2)],
        *[(4, 0, 0), (4, 1, 1)],
    ]
    assert [row.parent_turn for row in actual] == [None, 0, None, -7, 2**62, None, 0]
    assert (
        actual[1].text == actual[5].text == ""
        and actual[2].text == generate_text(0, 30_000)
        and not actual[5].quoted_turns
    )


def test_empty_input_returns_no_conversations(spark):
    assert format_conversations(link_quotations(table(spark, [], SCHEMA))).isEmpty()
