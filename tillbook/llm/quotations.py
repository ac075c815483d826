"""Reconstruct conversation threads from messages that quote each other, as in email and forums.

Each message is parsed into its body and its quotes by nesting level. Passages are normalised and hashed, so quotes
still match after rewrapping. Most replies quote a whole message, which a single hash identifies. Other quotes are
hashed per sentence, and each sentence votes for the latest message whose body contains it. This gives each reply's
parent, and pointer doubling finds its thread. Only hashes are stored, and quoted text is never shuffled.
"""

import re
from collections.abc import Callable, Iterator
from functools import partial
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    expr,
    format_string,
    isnotnull,
    lit,
)

from tillbook.llm.arrays import hash_spans, lengths_to_row_indices
from tillbook.llm.batches import Columns, map_slices
from tillbook.llm.corpus import deduplicate_by_id, sanitize_text
from tillbook.llm.words import tokenize_alphanumeric
from tillbook.operators.joins import lookup, prefilter_by_keys
from tillbook.operators.ordering import running_totals, with_row_number
from tillbook.sources.workspace import materialize

QUOTE_PREFIX = re.compile(r"(?:[ \t]*>)*")
# Matches the attribution line that email clients insert above a quote.
ATTRIBUTION = re.compile(r"\b(wrote|writes|schrieb|a écrit|escribió)\b.{0,80}:\s*$")
SENTENCE_END = re.compile(r"(?<=[.!?])\s+")

CHAT_TURN_TEMPLATE = "<|%s|>\n%s<|end|>\n"
# A shorter quote, such as "Thanks.", may match the full body of an unrelated message by chance.
MIN_DISTINCTIVE_BYTES = 64

# Lines or passages, each paired with its quote level.
LinesWithDepth = list[tuple[int, str]]
Splitter = Callable[[LinesWithDepth], Iterator[tuple[int, str]]]


def link_quotations(
    messages: DataFrame, min_share: float = 0.25, template: str = CHAT_TURN_TEMPLATE
) -> DataFrame:
    """Group ``messages`` (``message_id``, ``role``, ``text``) into threads. Ids must increase over time.

    Returns one row per message: ``thread_id`` (the root message), ``turn`` (zero-based, by depth and then id, so a
    reply always follows its parent), ``message_id``, ``parent_id``, ``depth``, ``role``, ``text`` without quotes or
    attribution lines, and ``chat`` (role and text formatted with ``template``). A thread is never collected into a
    single row or task.

    If the outermost quote has at least ``MIN_DISTINCTIVE_BYTES`` and matches the full body of an earlier message, that
    message is the parent. Otherwise the parent is the earlier message that contributed the most quoted text, and at
    least ``min_share`` of it, at the outermost level with such a match. A reply to a missing message therefore links
    to its grandparent. Ties, and passages found in several messages, resolve to the latest message.

    A message with null or empty text, or with no matching quotes, starts a new thread. A null role is rendered as
    'unknown' in ``chat``. Long text is never truncated. Rows with a null id are dropped, and duplicate ids keep the
    row with the greatest text. Other columns are ignored, and empty input produces empty output.
    """
    deduplicated = deduplicate_by_id(
        messages.select(col("message_id").cast("long"), "role", sanitize_text()),
        "message_id",
        "text",
    )
    parent_links = _find_parents(deduplicated, min_share)
    turns = with_row_number(
        _assign_threads(parent_links),
        ["depth", "message_id"],
        "place",
        by=["thread_id"],
    )
    chat = format_string(template, coalesce("role", lit("unknown")), "text").alias(
        "chat"
    )
    turn = (col("place") - 1).alias("turn")
    bodies = map_slices(
        deduplicated, "text", _strip_quotes, "message_id long, role string, text string"
    )
    threaded = bodies.join(turns.hint("shuffle_hash"), "message_id")
    return threaded.select(
        "thread_id", turn, "message_id", "parent_id", "depth", "role", "text", chat
    )


def parse_quote_levels(text: str) -> LinesWithDepth:
    """Return the quote level and content of each line, excluding attribution lines."""
    lines = []
    for line in text.split("\n"):
        prefix = QUOTE_PREFIX.match(line)[0]
        lines.append((prefix.count(">"), line[len(prefix) :]))
    non_blank_indices = [
        index for index, (_, content) in enumerate(lines) if content.strip()
    ]
    attribution_indices = {
        index
        for index, next_index in pairwise(non_blank_indices)
        if lines[next_index][0] > lines[index][0]
        and ATTRIBUTION.search(lines[index][1])
    }
    return [
        line for index, line in enumerate(lines) if index not in attribution_indices
    ]


def _get_text_at_level(lines: LinesWithDepth, target_level: int) -> str:
    return "\n".join(
        content for level, content in lines if level == target_level
    ).strip()


def _strip_quotes(batch: pa.RecordBatch) -> Columns:
    texts = [
        _get_text_at_level(parse_quote_levels(text), 0)
        for text in batch["text"].to_pylist()
    ]
    return {"message_id": batch["message_id"], "role": batch["role"], "text": texts}


def _split_body_and_outermost_quote(lines: LinesWithDepth) -> Iterator[tuple[int, str]]:
    yield 0, _get_text_at_level(lines, 0)
    if outermost := min(
        (level for level, content in lines if level and content.strip()), default=0
    ):
        yield outermost, _get_text_at_level(lines, outermost)


def _split_sentences(lines: LinesWithDepth, quoted: bool) -> Iterator[tuple[int, str]]:
    """Yield the quoted or unquoted sentences. Each paragraph's lines are joined first, so wrapping has no effect."""
    for (level, has_content), paragraph in groupby(
        lines, lambda line: (line[0], bool(line[1].strip()))
    ):
        if has_content and (level > 0) == quoted:
            for sentence in SENTENCE_END.split(
                " ".join(content for _, content in paragraph)
            ):
                yield level, sentence


def _hash_passages(split: Splitter, batch: pa.RecordBatch) -> Columns:
    passages_per_message = [
        list(split(parse_quote_levels(text))) for text in batch["text"].to_pylist()
    ]
    passage_texts = pa.array(
        [passage for passages in passages_per_message for _, passage in passages],
        pa.string(),
    )
    data, offsets = tokenize_alphanumeric(passage_texts).joined()
    return {
        "message_id": batch["message_id"].take(
            lengths_to_row_indices(list(map(len, passages_per_message)))
        ),
        "level": [level for passages in passages_per_message for level, _ in passages],
        "digest": hash_spans(data, offsets[:-1], np.diff(offsets)).view(np.int64),
        "size": np.diff(offsets),
    }


def _extract_passages(messages: DataFrame, split: Splitter) -> DataFrame:
    schema = "message_id long, level int, digest long, size long"
    return map_slices(
        messages.select("message_id", "text"),
        "text",
        partial(_hash_passages, split),
        schema,
    )


def _find_parents(messages: DataFrame, min_share: float) -> DataFrame:
    """Return every ``message_id`` with its ``parent_id``, which is null for root messages."""
    passages = materialize(_extract_passages(messages, _split_body_and_outermost_quote))
    matches = _match_quote_sources(
        passages.filter(col("size") >= MIN_DISTINCTIVE_BYTES)
    )
    parents = materialize(matches.select("message_id", "parent_id").dropna())
    unmatched = materialize(
        passages.filter("level > 0")
        .select("message_id")
        .join(parents, "message_id", "left_anti")
    )
    if not unmatched.isEmpty():
        parents = parents.union(_find_parents_by_vote(messages, unmatched, min_share))
    return (
        passages.filter("level = 0")
        .select("message_id")
        .join(parents, "message_id", "left")
    )


def _find_parents_by_vote(
    messages: DataFrame, replies: DataFrame, min_share: float
) -> DataFrame:
    """Return ``message_id`` and ``parent_id`` for the ``replies`` whose quoted sentences identify a parent."""
    quoted = _extract_passages(
        prefilter_by_keys(messages, replies, ["message_id"]),
        partial(_split_sentences, quoted=True),
    )
    quoted = materialize(
        quoted.filter("size > 0").join(replies, "message_id", "left_semi")
    )
    originals = materialize(
        prefilter_by_keys(
            _extract_passages(messages, partial(_split_sentences, quoted=False)),
            quoted,
            ["digest"],
        )
    )
    votes = _match_quote_sources(quoted.unionByName(originals))

    vote_totals = (
        votes.repartition("message_id")
        .groupBy("message_id", "level", "parent_id")
        .agg(F.sum("size").alias("n"))
    )
    share = col("n") / F.sum("n").over(Window.partitionBy("message_id", "level"))
    eligible = vote_totals.withColumn("share", share).filter(
        isnotnull("parent_id") & (col("share") >= min_share)
    )
    return eligible.groupBy("message_id").agg(
        expr("max_by(parent_id, struct(-level, n, parent_id)) AS parent_id")
    )


def _match_quote_sources(passages: DataFrame) -> DataFrame:
    """Return each quoted passage with its latest earlier source message as ``parent_id``, or null if unmatched."""
    # A running count of originals ordered by (passage, message) gives each quote the index of the preceding original.
    # This is an as-of join by range shuffle, so even a hot key in a third of all messages spreads over many tasks.
    order = ["digest", "message_id", desc("level")]
    numbered = running_totals(passages, order, {"nth": expr("int(level = 0)")})
    numbered = materialize(
        numbered.select("message_id", "level", "digest", "size", "nth")
    )
    originals = numbered.filter("level = 0").select(
        "digest", "nth", col("message_id").alias("parent_id")
    )
    return lookup(numbered.filter("level > 0"), originals, ["digest", "nth"], "left")


def _assign_threads(parent_links: DataFrame) -> DataFrame:
    """Add ``thread_id`` and ``depth`` by pointer doubling: each pass doubles the distance covered towards the root."""
    state = materialize(
        parent_links.selectExpr(
            "message_id",
            "parent_id",
            "nvl(parent_id, message_id) AS thread_id",
            "bigint(parent_id IS NOT NULL) AS depth",
            "parent_id IS NULL AS settled",
        )
    )
    while (unresolved := state.filter("NOT settled")).count():
        ancestors = state.selectExpr(
            "message_id AS thread_id",
            "thread_id AS top",
            "depth AS further",
            "settled AS ends",
        )
        updated = lookup(unresolved, ancestors, ["thread_id"])
        updated = updated.selectExpr(
            "message_id", "parent_id", "top", "depth + further", "ends"
        )
        state = materialize(state.filter("settled").union(updated))
    return state.drop("settled")
