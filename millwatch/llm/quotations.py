"""Reconstruct conversations in reply order from threads with quoted replies, and strip the quotes.

A message is a row of ``conv_id``, ``turn``, ``role`` and ``text``. Outside fenced code, lines that start with ``>``
are quoted, one level per marker. The sentences and lines of quoted passages are normalised to lower-case letters and
digits and hashed, so a quote matches its original even if it was truncated or rewrapped. Only built-in functions
are used, and no step has to process a long thread in a single task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_remove,
    array_union,
    btrim,
    coalesce,
    collect_list,
    count,
    count_if,
    expr,
    flatten,
    format_string,
    get,
    length,
    lit,
    lower,
    ltrim,
    regexp_extract,
    regexp_replace,
    replace,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    translate,
    when,
    xxhash64,
)

from millwatch.functions import exprs, let
from millwatch.operators.lookup import salted_left_join
from millwatch.operators.ordered import WindowFrame, OrderedGroups
from millwatch.workspace import Materializer, scratch, stored

CHAT_TEMPLATE = "<|im_start|>%s\n%s<|im_end|>\n"
# Threads of up to this many messages are sorted within a single row; longer ones are distributed across tasks.
ROW_MESSAGES = 512

_FENCE = "```"
# Attribution lines ("... wrote:") that email clients put before a quote, in English, German, French and Spanish.
_ATTRIBUTION = r"(?md)^(?=.*:[ \t]*$).{0,300}\b(?:wrote|writes|schrieb.{0,100}|a écrit|escribió) ?:[ \t]*\n(?=\s*>)"
_QUOTED_LINE = r"(?md)^[ \t]*>.*\n?"
_MARKS = r"^[ \t>]*"


def build_conversations(
    messages: DataFrame, part_messages: int = 256, template: str = CHAT_TEMPLATE
) -> DataFrame:
    """Return one row per conversation ``part``, each with at most ``part_messages`` messages.

    The ``messages`` column holds the rows from ``link_replies`` in reply order. ``text`` renders the messages that have
    unquoted text using ``template``, which takes the role (``unknown`` if null) and the text.
    """
    linked = link_replies(messages)
    parts = linked.groupBy(
        "conv_id", expr(f"position DIV {part_messages} AS part")
    ).agg(
        count("*").alias("n_messages"),
        count_if("linked_by_quote").alias("n_quote_links"),
        sort_array(collect_list(struct(*linked.drop("conv_id").columns))).alias(
            "messages"
        ),
    )
    non_empty = F.filter("messages", lambda message: message.text != "")
    turns = transform(
        non_empty,
        lambda m: format_string(template, coalesce(m.role, lit("unknown")), m.text),
    )
    return parts.withColumn("text", array_join(turns, ""))


def link_replies(messages: DataFrame) -> DataFrame:
    """Place each distinct message in its reply tree, and strip quotes and attribution lines from its ``text``.

    A quoted passage is attributed to the earliest message in the conversation that contains it unquoted. A message's
    parent is the earlier message it quotes most at the outermost level with a known original, with ties going to the
    later one; this sets ``linked_by_quote``. Otherwise the parent is the previous message. ``position`` is the
    zero-based depth-first preorder index, ``reply_to`` is the parent's turn and ``depth`` is the number of ancestors.

    Rows are deduplicated. Rows with a null ``conv_id`` form one conversation, null turns sort last, and ties on turn
    are broken by a hash of role and text. A null text stays null. Other columns are ignored.
    """
    sort_key = "struct(turn IS NULL AS unnumbered, turn, xxhash64(role IS NULL, role, text) AS digest) AS place"
    keyed = messages.selectExpr("struct(conv_id) AS thread", sort_key, "role", "text")
    message_key = ["thread", "place"]
    with scratch(messages.sparkSession) as store:
        ordered = OrderedGroups(
            store(keyed.select(*message_key).distinct()), ["thread"], ["place"]
        )
        numbered = store(
            ordered.cumulative({"number": ("sum", "1")}, {"size": ("sum", "1")})
        )
        passages = store(
            _extract_passages(keyed)
            .join(numbered, message_key)
            .selectExpr("thread", "number", "inline(passages)")
        )
        tree = store(
            numbered.join(
                _infer_parents_from_quotes(passages), ["thread", "number"], "left"
            ).selectExpr(
                "* EXCEPT (origin)",
                "origin IS NOT NULL AS linked_by_quote",
                "coalesce(origin, number - 1) AS parent",
            )
        )
        links = stored(_rank_depth_first(tree, store))
    unquoted = keyed.select(
        *message_key,
        "role",
        _extract_unquoted_text(_split_on_code_fences("text")).alias("text"),
    ).dropDuplicates(message_key)
    return unquoted.join(links, message_key).select(
        "thread.conv_id",
        "position",
        "place.turn",
        "role",
        "reply_to",
        "depth",
        "linked_by_quote",
        "text",
    )


def _split_on_code_fences(text: str) -> Column:
    """Split the text on code fences and strip attribution lines from the prose segments, which are at even indices."""
    segments = split(replace(text, lit("\r\n"), lit("\n")), f"(?md)^{_FENCE}")
    return transform(
        segments,
        lambda segment, i: when(i % 2 == 1, segment).otherwise(
            _strip_quote_pattern(segment, _ATTRIBUTION)
        ),
    )


def _strip_quote_pattern(text: Column, pattern: str) -> Column:
    return when(text.contains(">"), regexp_replace(text, pattern, "")).otherwise(text)


def _extract_unquoted_text(segments: Column) -> Column:
    unquoted = transform(
        segments,
        lambda segment, i: when(i % 2 == 1, segment).otherwise(
            _strip_quote_pattern(segment, _QUOTED_LINE)
        ),
    )
    return btrim(array_join(unquoted, _FENCE), lit(" \t\n"))


def _split_by_quote_depth(segments: Column) -> Column:
    """Group consecutive lines by quote ``depth`` (0 if unquoted), with quote markers stripped from each ``body``."""

    def parse_line(line: Column, is_code: Column) -> Column:
        markers = regexp_extract(line, _MARKS, 0)
        depth = when(is_code, 0).otherwise(length(translate(markers, " \t", "")))
        return struct(depth.alias("depth"), ltrim(line, lit(" \t>")).alias("body"))

    def group_runs(lines: Column) -> Column:
        def build_run(start: Column, end: Column) -> Column:
            body = array_join(F.slice(lines, start + 1, end - start).body, "\n")
            return struct(get(lines, start).depth.alias("depth"), body.alias("body"))

        indices = sequence(lit(0), size(lines) - 1)
        starts = F.filter(
            indices, lambda i: ~get(lines, i).depth.eqNullSafe(get(lines, i - 1).depth)
        )
        return let(
            starts,
            lambda s: transform(
                s,
                lambda start, i: build_run(start, coalesce(get(s, i + 1), size(lines))),
            ),
        )

    parsed = transform(
        segments,
        lambda segment, i: transform(
            split(segment, "\n"), lambda x: parse_line(x, i % 2 == 1)
        ),
    )
    return let(flatten(parsed), group_runs)


def _extract_passages(messages: DataFrame) -> DataFrame:
    """Extract ``passages`` (``depth``, ``hash``, ``length``) for the sentences and lines of each distinct message.

    Messages with null text are dropped.
    """

    def hash_run(run: Column) -> Column:
        def hash_passage(passage: Column) -> Column:
            return struct(
                run.depth.alias("depth"),
                xxhash64(passage).alias("hash"),
                length(passage).alias("length"),
            )

        normalised = regexp_replace(lower(run.body), r"[^\p{L}\p{N}.!?。\n]+", "")
        return transform(
            array_remove(let(normalised, split_sentences_and_lines), ""), hash_passage
        )

    def split_sentences_and_lines(normalised: Column) -> Column:
        unwrapped = replace(replace(normalised, lit("\n\n"), lit(".")), lit("\n"))
        return array_union(split(unwrapped, "[.!?。]"), split(normalised, "[.!?。\n]"))

    passages = flatten(
        transform(_split_by_quote_depth(_split_on_code_fences("text")), hash_run)
    ).alias("passages")
    return (
        messages.filter("text IS NOT NULL")
        .select("thread", "place", passages)
        .dropDuplicates(["thread", "place"])
    )


def _infer_parents_from_quotes(passages: DataFrame) -> DataFrame:
    """Return the parent message number, ``origin``, for each message whose quotes match an earlier message."""
    originals = (
        passages.filter("depth = 0")
        .groupBy("thread", "hash")
        .agg(*exprs("min(number) AS origin"))
    )
    return (
        salted_left_join(
            passages.filter("depth > 0"), originals, "thread", "hash", row_id="number"
        )
        .filter("origin < number")
        .groupBy("thread", "number", "depth", "origin")
        .agg(*exprs("sum(length) AS quoted"))
        .groupBy("thread", "number")
        .agg(*exprs("max(struct(-depth, quoted, origin)).origin AS origin"))
    )


def _rank_depth_first(tree: DataFrame, store: Materializer) -> DataFrame:
    """Add ``position``, ``depth`` and ``reply_to`` to ``tree``. The short- and long-thread paths are equivalent."""
    ranked = _rank_short_threads(tree.filter(f"size <= {ROW_MESSAGES}"))
    max_thread_size = tree.selectExpr("coalesce(max(size), 0)").first()[0]
    if max_thread_size <= ROW_MESSAGES:
        return ranked
    long_threads = store(tree.filter(f"size > {ROW_MESSAGES}"))
    parent_turns = long_threads.selectExpr(
        "thread", "number AS parent", "place.turn AS reply_to"
    )
    replies = salted_left_join(
        long_threads, parent_turns, "thread", "parent", row_id="number"
    )
    return ranked.unionByName(
        replies.join(
            _rank_by_euler_tour(long_threads, max_thread_size, store),
            ["thread", "number"],
        )
    )


def _rank_short_threads(tree: DataFrame) -> DataFrame:
    """Aggregate each short thread into one row and sort its messages by their path from the root."""
    paths = """aggregate(members, array(CAST(array() AS ARRAY<BIGINT>)),
        (paths, member) -> array_append(paths, array_append(paths[member.parent], member.number)))"""
    to_struct = "(path, member) -> struct(path, member, get(members, int(member.parent) - 1).place.turn AS reply_to)"
    sorted_messages = (
        f"sort_array(zip_with(slice({paths}, 2, size(members)), members, {to_struct}))"
    )
    return (
        tree.groupBy("thread")
        .agg(
            *exprs(
                "sort_array(collect_list(struct(number, parent, place, size, linked_by_quote))) AS members"
            )
        )
        .selectExpr("thread", f"posexplode({sorted_messages}) AS (at, row)")
        .selectExpr(
            "thread",
            "row.member.*",
            "row.reply_to",
            "bigint(at) AS position",
            "size(row.path) - 1L AS depth",
        )
    )


def _rank_by_euler_tour(
    tree: DataFrame, max_thread_size: int, store: Materializer
) -> DataFrame:
    """Compute each message's ``position`` and ``depth`` by ranking its tree's Euler tour (Tarjan and Vishkin, 1985).

    Uses pointer jumping: each step points to an earlier step and holds the partial sums since it. Each pass doubles
    that distance, so a thread of n messages needs about log2(n) passes. A tour is a linked list, so no join key is hot.
    """
    steps = store(_build_euler_tour(tree))
    for _ in range((2 * max_thread_size - 1).bit_length()):
        predecessors = steps.selectExpr(
            "thread", "step AS back", "struct(back, entered, depth) AS far"
        )
        steps = store(
            # A step that has reached the start keeps a unique sentinel pointer that matches no step.
            steps.join(predecessors, ["thread", "back"], "left").selectExpr(
                "thread",
                "step",
                "IF(far.back > 0, far.back, -step) AS back",
                "entered + coalesce(far.entered, 0) AS entered",
                "depth + coalesce(far.depth, 0) AS depth",
            )
        )
    entry_steps = steps.filter("step % 2 = 0")
    return entry_steps.selectExpr(
        "thread",
        "step DIV 2 AS number",
        "entered - 1 AS position",
        "depth - 1 AS depth",
    )


def _build_euler_tour(tree: DataFrame) -> DataFrame:
    """Build the Euler tour: step ``2n`` enters message n, ``2n + 1`` leaves it, and ``back`` is the previous step."""
    siblings = OrderedGroups(
        tree.select("thread", "number", "parent"), ["thread", "parent"], ["number"]
    )
    last_replies = (
        tree.groupBy("thread", "parent")
        .agg(*exprs("max(number)"))
        .toDF("thread", "number", "last_reply")
    )
    entry_predecessor = "CASE WHEN sibling > 0 THEN 2 * sibling + 1 WHEN parent > 0 THEN 2 * parent ELSE -2 END"
    return (
        siblings.sliding(WindowFrame(-1, -1, {"sibling": "max(number)"}))
        .join(last_replies, ["thread", "number"], "left")
        .selectExpr(
            "thread",
            f"""stack(
                2,
                2 * number, {entry_predecessor}, 1L, 1L,
                2 * number + 1, coalesce(2 * last_reply + 1, 2 * number), 0L, -1L
            ) AS (step, back, entered, depth)""",
        )
    )
