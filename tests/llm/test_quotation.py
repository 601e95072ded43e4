"""Tests for quote-based message threading. All messages are synthetic."""

import random

from tests.llm.support import generate_text, with_conflicting_columns
from waylake.llm.quotation import build_conversations, thread_messages


def make_messages(spark, rows):
    schema = "conv_id long, turn long, role string, text string"
    return with_conflicting_columns(spark.createDataFrame(rows, schema))


def test_replies_are_threaded_under_quoted_message(spark):
    texts = [
        "Shall we meet on Monday? I can bring the maps.",
        "Has anyone seen my keys",
        "On Friday, Ann wrote:\r\n> shall we meet\r\n>on MONDAY?\r\n\r\nTuesday is better.",
        "> Has anyone seen my keys\nThey are here.",
        "> > Shall we meet on Monday? I can bring the maps.\n> Tuesday is better.\nAgreed.",
        "> I can bring the maps.\nPlease do.\n> They are here.\nGood.",
        "> Nobody said this.\n> A later thought.\n```\n> Agreed.\n```\n2 > 1",
        "A later thought.",
        "> Unknown.\n>> They are here.",
    ]
    rows = [(1, turn, "user", text) for turn, text in enumerate(texts)]
    threaded_df = thread_messages(
        make_messages(spark, [*rows, (2, 9, "user", "> Agreed.\nElsewhere.")])
    )
    threaded_df = threaded_df.orderBy("conv_id", "position").select(
        "turn", "reply_to", "depth", "text"
    )
    assert list(map(tuple, threaded_df.collect())) == [
        (0, None, 0, texts[0]),
        (2, 0, 1, "Tuesday is better."),
        (4, 2, 2, "Agreed."),
        (5, 0, 1, "Please do.\nGood."),
        (1, None, 0, texts[1]),
        (3, 1, 1, "They are here."),
        (8, 3, 2, ""),
        (6, None, 0, "```\n> Agreed.\n```\n2 > 1"),
        (7, None, 0, texts[7]),
        (9, None, 0, "Elsewhere."),
    ]


def test_large_thread_is_ordered_depth_first_and_split_into_bounded_parts(spark):
    rng = random.Random(1)
    parents = [None] + [
        rng.choices([n - 1, 0, rng.randrange(n)], [8, 1, 1])[0] for n in range(1, 200)
    ]
    rows = [
        (1, n, "user", f"> Message {parent}.\nMessage {n}.")
        for n, parent in enumerate(parents)
    ]

    def traverse_preorder(node):
        return [
            node,
            *(
                n
                for child in range(200)
                if parents[child] == node
                for n in traverse_preorder(child)
            ),
        ]

    parts = (
        build_conversations(make_messages(spark, rows), messages_per_part=64)
        .orderBy("part")
        .collect()
    )
    assert [len(part.turns) for part in parts] == [64, 64, 64, 8]
    assert [turn for part in parts for turn in part.turns] == traverse_preorder(0)
    assert [turn for part in parts for turn in part.reply_to] == [
        parents[n] for n in traverse_preorder(0)
    ]


def test_handles_edge_case_rows_and_very_long_message(spark):
    long_text = "\n".join(f"{generate_text(n, 8)}." for n in range(10_000))
    reply_text = (
        "".join(f"> {line}\n" for line in long_text.split("\n"))
        + ">" * 50_000
        + "\nToo long."
    )
    rows = [(None, 0, "user", "Lost."), (1, None, None, "First."), (1, 0, "user", None)]
    rows += [(1, 1, "assistant", "> First.\nHi.")] * 2 + [
        (2, 0, "a", long_text),
        (2, 1, "b", reply_text),
    ]
    rows += [(3, 0, "user", "One."), (3, 0, "user", "Two.")]
    conversations = {
        row.conv_id: row
        for row in build_conversations(make_messages(spark, rows)).collect()
    }
    assert {conv_id: row.turns for conv_id, row in conversations.items()} == {
        1: [None, 1, 0],
        2: [0, 1],
        3: [0, 0],
    }
    assert conversations[1].chat == (
        "<|im_start|>unknown\nFirst.<|im_end|>\n<|im_start|>assistant\nHi.<|im_end|>\n"
    )
    assert conversations[2].reply_to == [None, 0]
    assert (
        conversations[2].chat
        == f"<|im_start|>a\n{long_text}<|im_end|>\n<|im_start|>b\nToo long.<|im_end|>\n"
    )


def test_empty_input_returns_no_rows(spark):
    assert build_conversations(make_messages(spark, [])).collect() == []
