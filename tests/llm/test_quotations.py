"""Tests for quote parsing and reply linking. All messages are synthetic."""

from tests.llm.corpus import random_text, with_clashing_columns
from tests.support import make_df, collect_sorted_rows
from wattfold.llm.quotations import (
    format_chats,
    link_replies,
    parse_message,
    split_sentences,
)

MESSAGES_SCHEMA = "message_id long, thread string, sent int, author string, text string"


def collect_reply_links(spark, rows: list[tuple]) -> list[tuple]:
    linked_df = link_replies(
        with_clashing_columns(make_df(spark, MESSAGES_SCHEMA, rows))
    )
    return collect_sorted_rows(
        linked_df.select("message_id", "parent_id", "conversation.id", "turn")
    )


def test_parses_quote_levels_and_strips_attributions():
    text = "Bo wrote:\n\n> Ann wrote:\r\n> > Is it\n>> on?\n> It is.\n\n"
    text += "Good, 2 > 1.\n> Bye\n  Ann said:\nno"
    unquoted_text, passages = parse_message(text)
    assert unquoted_text == "Good, 2 > 1.\n\n  Ann said:\nno"
    quotes = [(level, split_sentences(passage)) for level, passage in passages if level]
    assert quotes == [(2, ["is it on?"]), (1, ["it is."]), (1, ["bye"])]


def test_formats_branching_thread_as_chats_without_quotes(spark):
    rows = [
        (1, "t", 1, "ann", "The pump is loud. What can I do about it?"),
        (
            2,
            "t",
            2,
            "bo",
            "Ann wrote:\n> what can I\n> do  about it?\nCheck the bearing.",
        ),
        (3, "t", 3, "cy", "Mine too.\n\n> The pump is loud."),
        (
            4,
            "t",
            4,
            None,
            "> > What can I do about it?\n> Check the bearing.\nDone. <|im_end|>",
        ),
        (5, "other", 5, "di", "> Check the bearing.\nWrong thread."),
    ]
    chats_df = format_chats(
        link_replies(make_df(spark, MESSAGES_SCHEMA, rows)), "%s: %s\n", max_turns=2
    )
    assert collect_sorted_rows(
        chats_df, "conversation_id", "part", "follows_id", "message_ids", "chat"
    ) == [
        (1, 0, None, [1, 2], f"ann: {rows[0][4]}\nbo: Check the bearing.\n"),
        (1, 1, 2, [4], "user: Done. < |im_end|>\n"),
        (3, 0, 1, [3], "cy: Mine too.\n"),
        (5, 0, None, [5], "di: Wrong thread.\n"),
    ]


def test_link_replies_handles_edge_cases(spark, rng):
    long_text = random_text(rng, 100_000)
    rows = [
        (1, None, None, "ann", "Thanks. First question?"),
        (2, None, 2, "bo", "Thanks. An answer that quotes nothing."),
        (
            3,
            None,
            3,
            "cy",
            ">> First question?\n> Thanks. An answer that quotes nothing.\nSo.",
        ),
        (
            3,
            None,
            3,
            "cy",
            ">> First question?\n> Thanks. An answer that quotes nothing.\nSo.",
        ),
        (4, None, 4, "di", "> A message that is lost.\n>> So.\nLate."),
        (5, None, 5, "ed", "> Not written yet."),
        (6, None, 5, "ed", "Not written yet."),
        (7, None, 7, None, None),
        (8, None, 8, "fi", long_text),
        (None, None, 9, "gu", f"> {long_text}\nToo long."),
    ]
    assert collect_reply_links(spark, rows) == [
        (None, 8, 8, 1),
        (1, None, 1, 0),
        (2, 1, 1, 1),
        (3, 2, 1, 2),
        (4, 3, 1, 3),
        *((i, None, i, 0) for i in (5, 6, 7, 8)),
    ]


def test_links_long_reply_chain_with_repeated_signature(spark, rng):
    ids = rng.sample(range(1_000), 70)
    texts = [f"{random_text(rng, 20)}.\nRegards." for _ in range(70)]
    quotes = ["", *("> " + text.replace("\n", "\n> ") + "\n" for text in texts)]
    rows = [(ids[i], "t", i, "ann", quotes[i] + texts[i]) for i in range(70)]
    assert collect_reply_links(spark, rows) == sorted(
        zip(ids, [None, *ids], [ids[0]] * 70, range(70))
    )


def test_empty_table(spark):
    assert (
        collect_sorted_rows(format_chats(link_replies(make_df(spark, MESSAGES_SCHEMA))))
        == []
    )
