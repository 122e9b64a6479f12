"""Tests for building reply trees from quoted text. All chat turns are synthetic."""

import random

import pytest

from millwatch.llm import quotations
from millwatch.llm.quotations import build_conversations, link_replies
from tests.compare import assert_rows_equal
from tests.llm import build

MESSAGES_SCHEMA = "conv_id BIGINT, turn BIGINT, role STRING, text STRING"
THREAD = [
    "Which pump is leaking? And who has the key to hall two?",
    "On Monday, someone wrote:\r\n> WHICH pump is\r\n> leaking\r\n\r\nThe green one.",
    " > And who has the key\n > to hall two?\nThe porter.",
    ">> Which pump is leaking? And who has the key to hall two?\n> The green one.\nIt is mended.\n> Unheard of.\nTrue.",
    "Try this:\n```\n>>> 1 > 0\n```",
    "> Never said.\n> > The porter.\nThanks.",
    "> Thanks.",
]


def thread(spark):
    return build.table(
        spark,
        MESSAGES_SCHEMA,
        [(1, 10 * i, "user", text) for i, text in enumerate(THREAD)],
    )


def test_links_partial_wrapped_and_nested_quotes_to_source_message(spark):
    expected = [
        (0, 0, None, 0, False, THREAD[0]),
        (1, 10, 0, 1, True, "The green one."),
        (2, 30, 10, 2, True, "It is mended.\nTrue."),
        (3, 40, 30, 3, False, THREAD[4]),
        (4, 20, 0, 1, True, "The porter."),
        (5, 50, 20, 2, True, "Thanks."),
        (6, 60, 50, 3, True, ""),
    ]
    assert_rows_equal(link_replies(thread(spark)).drop("conv_id", "role"), expected)


def test_splits_long_conversation_into_parts(spark):
    parts = build_conversations(thread(spark), 5, "%s: %s|").orderBy("part").collect()
    assert [(part.n_messages, part.n_quote_links) for part in parts] == [(5, 3), (2, 2)]
    assert [message.turn for message in parts[0].messages] == [
        0,
        10,
        30,
        40,
        20,
    ] and parts[1].text == "user: Thanks.|"


@pytest.mark.parametrize("row_messages", [1, 512])
def test_orders_random_chain_and_star_trees_depth_first(
    spark, monkeypatch, at_scale, row_messages
):
    monkeypatch.setattr(quotations, "ROW_MESSAGES", row_messages)
    rng, rows, expected = random.Random(6), [], []
    tree_specs = [(size, rng.randrange) for size in (1, 2, 3, 4, 5, 8, 9, 60)]
    tree_specs += [(65, lambda i: i - 1), (64, lambda _: 0)]
    for conv_id, (size, choose_parent) in enumerate(tree_specs):
        paths = [[0]]
        rows.append((conv_id, 0, "user", "Message 0."))
        for turn in range(1, size):
            paths.append([*paths[choose_parent(turn)], turn])
            quotes = [
                f"{'>' * level} Message {paths[-1][-1 - level]}."
                for level in (2, 1)
                if level < len(paths[-1])
            ]
            rows.append(
                (conv_id, turn, "user", "\n".join([*quotes, f"Message {turn}."]))
            )
        for position, (*ancestors, turn) in enumerate(sorted(paths)):
            parent = ancestors[-1] if ancestors else None
            expected.append(
                (
                    conv_id,
                    position,
                    turn,
                    "user",
                    parent,
                    len(ancestors),
                    bool(ancestors),
                    f"Message {turn}.",
                )
            )
    assert_rows_equal(link_replies(build.table(spark, MESSAGES_SCHEMA, rows)), expected)


def test_handles_edge_case_rows(spark):
    long_text = "\n".join(f"Line {i}." for i in range(20_000))
    rows = [
        (None, 1, None, "a"),
        (None, 1, None, "a"),
        (None, None, "user", None),
        (None, 2, "user", ""),
    ]
    rows += [
        (1, 0, "user", "> later"),
        (1, 1, "user", "later"),
        (2, 0, "user", "tie"),
        (2, 0, "assistant", "tie"),
    ]
    rows += [
        (3, 0, "user", long_text),
        (3, 1, "user", "> a"),
        (3, 2, "user", "> " + long_text.replace("\n", "\n> ") + "\nYes"),
    ]
    result_df = build_conversations(
        build.with_conflicting_columns(build.table(spark, MESSAGES_SCHEMA, rows)),
        template="%s=%s",
    )
    conversations = {row.conv_id: row for row in result_df.collect()}
    assert [(m.turn, m.text) for m in conversations[None].messages] == [
        (1, "a"),
        (2, ""),
        (None, None),
    ]
    assert (
        conversations[None].text == "unknown=a" and conversations[1].n_quote_links == 0
    )
    assert [m.position for m in conversations[2].messages] == [0, 1]
    replies = [
        (m.reply_to, m.linked_by_quote, m.text) for m in conversations[3].messages[1:]
    ]
    assert replies == [(0, False, ""), (0, True, "Yes")]
