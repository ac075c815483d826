"""Tests for reconstructing message threads from quotations. All messages are synthetic."""

import textwrap

from tests.comparing import collect_sorted_rows
from tests.datasets import frame
from tests.llm.samples import make_random_text, with_conflicting_columns
from tillbook.llm.quotations import link_quotations, parse_quote_levels


def run_link_quotations(spark, rows):
    return link_quotations(
        with_conflicting_columns(
            frame(spark, "message_id long, role string, text string", rows)
        )
    )


def test_parses_quote_levels_and_drops_attribution_lines():
    text = "On Monday, Kim wrote:\n\n> Sam wrote:\n> > old\n>> older\n > newer\nAs Kim wrote:\nx > y"
    quoted_lines = [(2, " old"), (2, " older"), (1, " newer")]
    assert parse_quote_levels(text) == [
        (0, ""),
        *quoted_lines,
        (0, "As Kim wrote:"),
        (0, "x > y"),
    ]


def test_reconstructs_threads_from_full_partial_rewrapped_and_nested_quotes(spread_out):
    question = "Hello all.\n\nThe nightly build fails on the second step. Has anyone seen that before?"
    rewrapped = textwrap.indent(
        textwrap.fill("THE nightly build fails on the second step.", 20), "> "
    )
    rows = [
        (1, "user", question),
        (2, "user", "Is the office open on Friday?"),
        (
            3,
            "assistant",
            f"Clear the cache.\n\nOn Monday, Kim wrote:\n{textwrap.indent(question, '> ')}",
        ),
        (
            4,
            "user",
            "> Clear the cache.\n>> Has anyone seen that before?\nThat worked!",
        ),
        (5, "assistant", f"{rewrapped}\nWhich step is that?\n> Hello all.\nHello."),
        (
            6,
            None,
            "> This was in a lost message.\n> > Is the office open on Friday?\nGood to know.",
        ),
        (7, "user", "> Nobody here ever said this.\nNew topic."),
        (8, "user", "> Written only later.\nToo early."),
        (9, "user", "Written only later.\n> Written only later."),
        (10, "user", None),
        (11, "user", ""),
        (11, "user", ""),
        (None, "user", "> Clear the cache.\nNo id."),
    ]
    result = run_link_quotations(spread_out, rows).cache()
    assert collect_sorted_rows(
        result, "thread_id", "turn", "message_id", "parent_id", "depth", "text"
    ) == [
        (1, 0, 1, None, 0, question),
        (1, 1, 3, 1, 1, "Clear the cache."),
        (1, 2, 5, 1, 1, "Which step is that?\nHello."),
        (1, 3, 4, 3, 2, "That worked!"),
        (2, 0, 2, None, 0, "Is the office open on Friday?"),
        (2, 1, 6, 2, 1, "Good to know."),
        (7, 0, 7, None, 0, "New topic."),
        (8, 0, 8, None, 0, "Too early."),
        (9, 0, 9, None, 0, "Written only later."),
        (10, 0, 10, None, 0, ""),
        (11, 0, 11, None, 0, ""),
    ]
    assert collect_sorted_rows(result.filter("thread_id = 2"), "turn", "chat") == [
        (0, "<|user|>\nIs the office open on Friday?<|end|>\n"),
        (1, "<|unknown|>\nGood to know.<|end|>\n"),
    ]


def test_handles_deep_threads_long_texts_and_duplicate_root_messages(spark):
    texts = [
        make_random_text(30_000, 0),
        *(make_random_text(8, seed) for seed in range(1, 20)),
    ]
    deep_thread = [
        (turn, "user", f"> {texts[turn - 1] if turn else ''}\n{text}")
        for turn, text in enumerate(texts)
    ]
    short_threads = [
        (n, "user", "Can you help?" if n % 2 == 0 else f"> Can you help?\nYes, {n}.")
        for n in range(100, 160)
    ]
    assert collect_sorted_rows(
        run_link_quotations(spark, deep_thread + short_threads),
        "message_id",
        "thread_id",
        "depth",
    ) == [
        *((turn, 0, turn) for turn in range(20)),
        *((n, n - n % 2, n % 2) for n in range(100, 160)),
    ]


def test_prefers_full_message_match_unless_quote_is_too_short(spread_out):
    first = f"{make_random_text(30, 1)}."
    second = f"{make_random_text(10, 2)}."
    rewrapped = textwrap.indent(textwrap.fill(f"{first} {second}".upper(), 40), "> ")
    rows = [
        (1, "user", f"{first} {second}"),
        (2, "user", f"{first}\n\n{second}"),
        (3, "user", f"{first} I pasted that from elsewhere."),
        (4, "user", f"{rewrapped}\nAll of it: the later of two equal messages."),
        (5, "user", f"> {first}\nOnly a part: the last to say it."),
        (6, "user", f"{first} {second}"),
        (7, "user", "Thanks."),
        (8, "user", "Thanks. I will try that."),
        (9, "user", "> Thanks.\nYou are welcome."),
        (10, "user", f"> ...\n>> {first} {second}\nThe outer quote has no words."),
    ]
    parents = collect_sorted_rows(
        run_link_quotations(spread_out, rows), "message_id", "parent_id"
    )
    assert parents == [(n, {4: 2, 5: 3, 9: 8, 10: 6}.get(n)) for n in range(1, 11)]


def test_empty_input_returns_no_rows(spark):
    assert run_link_quotations(spark, []).collect() == []
