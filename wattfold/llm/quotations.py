"""Reconstruct chat conversations from email or forum messages, inferring replies from quotes.

Each message is parsed into its unquoted body and its quotes by nesting level. Both are split into
normalised sentences and hashed, so quotes still match after trimming or re-wrapping. Quoted hashes
are joined to the earliest message in the thread whose body contains them, which identifies each
message's parent. The replies are then ordered and formatted with their quotes stripped.

No aggregation is keyed on thread or sentence alone, so skew in either is tolerated.
"""

import re
from collections import Counter
from itertools import groupby

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattfold.llm.tasks import ColumnBatches, materialize, with_fields
from wattfold.llm.text import text_slices
from wattfold.operators.frames import lookup_join, union_by_name

# A single ChatML turn, formatted with (author, text).
CHATML_TEMPLATE = "<|im_start|>%s\n%s<|im_end|>\n"

_QUOTE_MARKS = re.compile(r"(?:[ \t]{0,3}>)*+")
_ATTRIBUTION = re.compile(
    r"\b(?:wrote|writes|said|schrieb|écrit|escribió)\b.{0,80}:\s*$"
)
_SENTENCE_BREAK = re.compile(r"(?<=[.!?]) |(?<=[。！？])")
_HOPS_PER_PASS = 3


def parse_message(text: str) -> tuple[str, list[tuple[int, str]]]:
    """Return the unquoted body and all passages as (quote level, text), where 0 is unquoted.

    A line's quote level is its number of leading `>`. A passage is a run of non-blank lines at the
    same level. Attribution lines such as "Ann wrote:" that introduce a deeper level are dropped.
    """
    lines, next_level = [], 0
    for line in reversed(text.split("\n")):
        prefix = _QUOTE_MARKS.match(line)[0]
        level, content = prefix.count(">"), line[len(prefix) :].rstrip()
        if not (level < next_level and _ATTRIBUTION.search(content)):
            lines.append((level, content))
        next_level = level if content else next_level
    passages = [
        (level, "\n".join(content for _, content in group))
        for (level, has_content), group in groupby(
            reversed(lines), lambda x: (x[0], bool(x[1]))
        )
        if has_content
    ]
    return "\n\n".join(passage for level, passage in passages if level == 0), passages


def split_sentences(passage: str) -> list[str]:
    """Split a passage into case-folded sentences with normalised whitespace."""
    sentences = _SENTENCE_BREAK.split(" ".join(passage.casefold().split()))
    return [sentence.strip() for sentence in sentences if sentence]


def link_replies(messages: DataFrame) -> DataFrame:
    """Link messages (`message_id`, `thread`, `sent`, `author`, `text`) into conversations.

    Returns these columns, with quotes stripped from `text`, plus `parent_id`, `conversation` and
    `turn`.

    Each quote level is matched to the earlier message in the thread that originated the most quoted
    characters, with ties going to the later message. The parent is the outermost level's match. If
    no level matches, the parent is inferred from nested quotes in other messages. The earliest
    reply continues its parent's conversation, and every other reply starts a new one at turn 0.
    `conversation` is the (sent, id, digest) key of the conversation's first message.

    Messages are ordered by `sent` (nulls first), then by ID and digest. Null threads form a single
    thread, null text is treated as empty, and rows are deduplicated. Other columns are ignored.
    """
    digest = F.xxhash64(F.to_json(F.struct("thread", "author")), "text").alias("digest")
    message_key = F.struct("sent", F.col("message_id").alias("id"), digest).alias(
        "place"
    )
    parsed = with_fields(
        messages.select(message_key, "thread", "author", "text"),
        "text",
        _parse_batch,
        "text string, written array<long>, quoted array<struct<level: int, hash: long, size: int>>",
    )
    parsed = materialize(parsed)
    parents = materialize(_find_parents(parsed))
    first_replies = (
        parents.groupBy("parent").agg(F.min("place")).toDF("conversation", "place")
    )

    combined = union_by_name(
        parsed.drop("written", "quoted"), parents, _rank_chains(first_replies)
    )
    first_non_null = (
        F.first(name, ignorenulls=True).alias(name) for name in combined.columns[1:]
    )
    return (
        combined.groupBy("place")
        .agg(*first_non_null)
        .select(
            F.col("place.id").alias("message_id"),
            "thread",
            "place.sent",
            "author",
            "text",
            F.col("parent.id").alias("parent_id"),
            F.coalesce("conversation", "place").alias("conversation"),
            F.coalesce("turn", F.lit(0)).alias("turn"),
        )
    )


def format_chats(
    turns: DataFrame, template: str = CHATML_TEMPLATE, max_turns: int = 64
) -> DataFrame:
    """Format `link_replies` output as one row per conversation, with ordered turns in `chat`.

    Conversations longer than `max_turns` are split across rows numbered by `part`. `follows_id` is
    the parent of the row's first turn. Null authors default to "user". Quote-only messages appear
    in `message_ids` but are not rendered. "<|" is escaped as "< |" so that messages cannot inject
    special tokens to forge a turn.
    """
    author = F.regexp_replace(
        F.coalesce(F.col("author").cast("string"), F.lit("user")), r"\s", " "
    )
    escaped = (
        F.replace(col, F.lit("<|"), F.lit("< |")) for col in (author, F.col("text"))
    )
    rendered = F.when(F.col("text") != "", F.format_string(template, *escaped)).alias(
        "rendered"
    )
    sorted_turns = F.sort_array(
        F.collect_list(F.struct("turn", "message_id", "parent_id", rendered))
    )
    return (
        turns.groupBy(
            "thread", "conversation", F.floor(F.col("turn") / max_turns).alias("part")
        )
        .agg(sorted_turns.alias("turns"))
        .select(
            "thread",
            F.col("conversation.id").alias("conversation_id"),
            "part",
            F.col("turns")[0]["parent_id"].alias("follows_id"),
            F.size("turns").alias("n_turns"),
            F.col("turns.message_id").alias("message_ids"),
            F.array_join("turns.rendered", "").alias("chat"),
        )
    )


def _parse_batch(batch: pa.Array) -> ColumnBatches:
    for texts in text_slices(batch):
        rows = []
        for text in texts.to_pylist():
            body, passages = parse_message(text)
            sizes = Counter()
            for level, passage in passages:
                for sentence in split_sentences(passage):
                    sizes[
                        level, xxhash.xxh3_64_intdigest(sentence.encode()) >> 1
                    ] += len(sentence)
            body_hashes = [
                sentence_hash for level, sentence_hash in sizes if level == 0
            ]
            rows.append(
                (
                    body,
                    body_hashes,
                    [(*key, size) for key, size in sizes.items() if key[0]],
                )
            )
        yield list(zip(*rows))


def _find_parents(parsed: DataFrame) -> DataFrame:
    """Return (place, parent) message keys for each message whose parent can be inferred."""
    join_key = F.xxhash64("thread", "hash").alias("passage")
    unquoted = parsed.select("place", "thread", F.explode("written").alias("hash"))
    originals = unquoted.groupBy(join_key).agg(F.min("place").alias("original"))
    quoted = parsed.select("place", "thread", F.inline("quoted"))
    matches = lookup_join(
        quoted.select("place", "level", "size", join_key), originals, ["passage"]
    )
    scores = matches.filter("original < place").groupBy("place", "level", "original")
    scores = (
        scores.agg(F.sum("size").alias("size"))
        .repartition("place")
        .groupBy("place", "level")
    )
    levels = scores.agg(
        F.max(F.struct("size", "original"))["original"].alias("original")
    )

    # Ordered from outermost to innermost, each quote level is a reply to the next.
    chain = F.sort_array(F.collect_list(F.struct("level", "original")))["original"]
    chains = levels.groupBy("place").agg(
        F.array_prepend(chain, F.col("place")).alias("chain")
    )
    edges = chains.select("chain", F.posexplode("chain").alias("depth", "parent"))
    edges = edges.select(
        F.get("chain", F.col("depth") - 1).alias("place"), "depth", "parent"
    )
    edges = edges.filter("depth > 0 AND parent < place")
    nearest_parent = F.max(F.struct(-F.col("depth"), "parent"))["parent"]
    return edges.groupBy("place").agg(nearest_parent.alias("parent"))


def _rank_chains(first_replies: DataFrame) -> DataFrame:
    """Resolve each message's chain root and position, returning (place, conversation, turn).

    On input, `conversation` points to the predecessor. Pointer jumping resolves a chain of n
    messages in O(log n) passes. Only messages that have not reached their root enter the next pass.
    """
    pending = first_replies.withColumns(
        {"turn": F.lit(1).cast("long"), "is_open": F.lit(True)}
    )
    pending = materialize(pending.select("place", "conversation", "turn", "is_open"))
    resolved = []
    while not pending.isEmpty():
        pointers = union_by_name(pending, *resolved).toDF(
            "conversation", "further", "steps", "goes_on"
        )
        for _ in range(_HOPS_PER_PASS):
            pending = lookup_join(pending, pointers, ["conversation"], "left").select(
                "place",
                F.coalesce("further", "conversation").alias("conversation"),
                (F.col("turn") + F.coalesce("steps", F.lit(0))).alias("turn"),
                F.coalesce("goes_on", F.lit(False)).alias("is_open"),
            )
        updated = materialize(pending)
        pending = updated.filter("is_open")
        resolved = [*resolved, updated.filter("NOT is_open")]
    return union_by_name(pending, *resolved).drop("is_open")
