"""Count tokens per section or field from a single encoding of the whole document.

Encoding sections separately changes the tokens at each boundary, so the counts would not add up to what a model reads.
Instead, each token's character span is interval-joined to the section spans. A token that crosses a boundary is
allocated according to an ``AllocationRule``:

- ``start``: to the section that contains its first character;
- ``majority``: to the section that contains most of its characters, with ties going to the earlier one;
- ``proportional``: to each section in proportion to the character overlap.

Gaps between sections are allocated tokens the same way, reported as ``n_unassigned``. Each counting function adds
``n_tokens``, ``n_crossing``, ``n_unassigned`` and ``sections``, an array of ``name``, ``start``, ``end`` and
``n_tokens``. Section and unassigned counts sum to ``n_tokens``. Null and empty texts have no tokens, and special token
strings are encoded as ordinary text. Rows are processed independently, without a shuffle.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator, Sequence
from typing import Literal, get_args

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat_ws,
    length,
    lit,
    make_valid_utf8,
    struct,
)

from millwatch.llm.batches import Kernel, apply_batch_kernel
from millwatch.llm.vocabularies import Vocabulary

AllocationRule = Literal["start", "majority", "proportional"]
Span = tuple[str | None, int, int]

# A sentence ends after a line break, or after terminal punctuation and the whitespace that follows it.
SENTENCE_END = r"[.!?]\s+|\n\s*"
PARAGRAPH_END = r"\n\s*"

_COUNTS_SCHEMA = """n_tokens BIGINT, n_crossing BIGINT, n_unassigned DOUBLE,
    sections ARRAY<STRUCT<name: STRING, start: BIGINT, end: BIGINT, n_tokens: DOUBLE>>"""


def count_tokens_by_section(
    docs: DataFrame,
    vocabulary: Vocabulary,
    section_end: str = PARAGRAPH_END,
    rule: AllocationRule = "majority",
) -> DataFrame:
    """Split ``text`` into unnamed sections after each match of ``section_end``, and count the tokens in each."""
    pattern = re.compile(section_end)

    def find_sections(text: str) -> list[Span]:
        ends = [*(match.end() for match in pattern.finditer(text)), len(text)]
        return [
            (None, start, end) for start, end in zip([0, *ends], ends) if start < end
        ]

    return _count(docs, vocabulary, rule, find_sections, col("text"))


def count_tokens_by_span(
    docs: DataFrame,
    vocabulary: Vocabulary,
    spans: Column,
    rule: AllocationRule = "majority",
    text: Column | None = None,
) -> DataFrame:
    """Count the tokens in ``spans``, an array of ``name`` and half-open ``start`` and ``end`` character offsets.

    Spans are returned sorted and clipped to the text. Overlapping characters are assigned to the span that starts
    first. Spans with a null bound are ignored.
    """
    return _count(
        docs,
        vocabulary,
        rule,
        _normalise_spans,
        col("text") if text is None else text,
        spans,
    )


def count_tokens_by_field(
    df: DataFrame,
    vocabulary: Vocabulary,
    fields: Sequence[str],
    separator: str = "\n",
    rule: AllocationRule = "majority",
) -> DataFrame:
    """Concatenate the ``fields`` columns with ``separator`` and count the tokens in each. Null fields are skipped."""
    spans, start = [], lit(0)
    for name in fields:
        spans.append(
            struct(
                lit(name).alias("name"),
                start.alias("start"),
                (start + length(name)).alias("end"),
            )
        )
        start = start + coalesce(length(name) + len(separator), lit(0))
    return count_tokens_by_span(
        df, vocabulary, array(*spans), rule, concat_ws(separator, *fields)
    )


def allocate_tokens(
    starts: np.ndarray, ends: np.ndarray, edges: np.ndarray, rule: AllocationRule
) -> tuple[np.ndarray, int]:
    """Return the token count per interval between the ascending ``edges``, and how many tokens cross an edge."""
    first_interval = np.searchsorted(edges, starts, side="right") - 1
    crosses_edge = ends > edges[first_interval + 1]
    n_intervals = len(edges) - 1
    crossing = np.flatnonzero(crosses_edge)
    if rule == "start" or not len(crossing):
        return np.bincount(first_interval, minlength=n_intervals).astype(float), len(
            crossing
        )

    # Expand to one row per (crossing token, overlapped interval) pair.
    n_overlaps = np.searchsorted(edges, ends[crossing]) - first_interval[crossing]
    token_idx = np.repeat(crossing, n_overlaps)
    offsets = np.cumsum(n_overlaps) - n_overlaps
    interval_idx = (
        first_interval[token_idx]
        + np.arange(len(token_idx))
        - np.repeat(offsets, n_overlaps)
    )
    overlap = np.minimum(ends[token_idx], edges[interval_idx + 1]) - np.maximum(
        starts[token_idx], edges[interval_idx]
    )
    if rule == "proportional":
        crossing_counts = np.bincount(
            interval_idx, overlap / (ends[token_idx] - starts[token_idx]), n_intervals
        )
    else:
        crossing_counts = np.bincount(
            interval_idx[np.lexsort((-overlap, token_idx))[offsets]],
            minlength=n_intervals,
        ).astype(float)
    return np.bincount(
        first_interval[~crosses_edge], minlength=n_intervals
    ) + crossing_counts, len(crossing)


def _count(
    docs: DataFrame,
    vocabulary: Vocabulary,
    rule: AllocationRule,
    get_spans: Callable[..., list[Span]],
    text: Column,
    *extra_cols: Column,
) -> DataFrame:
    if rule not in get_args(AllocationRule):
        raise ValueError(f"The rule must be one of {get_args(AllocationRule)}.")
    broadcast_vocabulary = docs.sparkSession.sparkContext.broadcast(tuple(vocabulary))

    def make_kernel() -> Kernel:
        encode = Vocabulary(*broadcast_vocabulary.value).encoder()

        def kernel(*columns: pa.Array) -> Iterator[tuple]:
            rows = zip(*(column.to_pylist() for column in columns))
            return zip(
                *(
                    _build_counts_row(
                        len(row[0]), *encode(row[0]), get_spans(*row), rule
                    )
                    for row in rows
                )
            )

        return kernel

    return apply_batch_kernel(
        docs,
        make_kernel,
        _COUNTS_SCHEMA,
        coalesce(make_valid_utf8(text), lit("")),
        *extra_cols,
    )


def _build_counts_row(
    text_length: int,
    starts: np.ndarray,
    ends: np.ndarray,
    spans: Sequence[Span],
    rule: AllocationRule,
) -> tuple:
    """Build one output row matching ``_COUNTS_SCHEMA``."""
    if not len(starts):
        return 0, 0, 0.0, [(*span, 0.0) for span in spans]
    # Treat a zero-width token, such as a word-start marker, as covering the next character.
    starts = np.minimum(starts, text_length - 1)
    ends = np.minimum(np.maximum(ends, starts + 1), text_length)
    edges = sorted({0, text_length, *(bound for span in spans for bound in span[1:])})
    counts, n_crossing = allocate_tokens(starts, ends, np.array(edges), rule)
    unassigned = dict(zip(edges, counts.tolist()))
    sections = [
        (name, start, end, unassigned.pop(start) if start < end else 0.0)
        for name, start, end in spans
    ]
    return len(starts), n_crossing, sum(unassigned.values(), 0.0), sections


def _normalise_spans(text: str, given: Sequence[dict | None] | None) -> list[Span]:
    valid_spans = [
        span
        for span in given or ()
        if span and None not in (span["start"], span["end"])
    ]
    spans, last_end = [], 0
    for span in sorted(valid_spans, key=lambda span: span["start"]):
        start = min(max(span["start"], last_end), len(text))
        last_end = min(max(span["end"], start), len(text))
        spans.append((span["name"], start, last_end))
    return spans
