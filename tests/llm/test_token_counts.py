"""Tests for token attribution, covering a per-character reference count and each vocabulary type."""

import random
from collections import Counter

import numpy as np
import pytest
import tokenizers
from pyspark.sql.functions import col

from millwatch.llm.corpus import read_corpus_table
from millwatch.llm.queries import sentence_token_counts
from millwatch.llm.token_counts import (
    SENTENCE_END,
    allocate_tokens,
    count_tokens_by_field,
    count_tokens_by_section,
    count_tokens_by_span,
)
from millwatch.llm.vocabularies import load_vocabulary
from tests.compare import assert_rows_equal
from tests.llm import build

BPE_RANKS_FILE = "byte_bpe_50k.tiktoken"


@pytest.mark.parametrize("rule", ["start", "majority", "proportional"])
def test_allocation_matches_per_character_count(rule):
    rng = random.Random(rule)
    for _ in range(200):
        token_bounds, section_bounds = (
            sorted({0, 40, *rng.sample(range(40), rng.randrange(25))}) for _ in range(2)
        )
        section_by_char = [
            section
            for section, (start, end) in enumerate(
                zip(section_bounds, section_bounds[1:])
            )
            for _ in range(start, end)
        ]
        expected_counts = np.zeros(len(section_bounds) - 1)
        expected_crossing = 0
        for start, end in zip(token_bounds, token_bounds[1:]):
            overlaps = Counter(section_by_char[start:end])
            expected_crossing += len(overlaps) > 1
            assigned_section = (
                section_by_char[start]
                if rule == "start"
                else max(overlaps, key=overlaps.get)
            )
            for section, n_chars in overlaps.items():
                expected_counts[section] += (
                    n_chars / (end - start)
                    if rule == "proportional"
                    else section == assigned_section
                )
        counts, n_crossing = allocate_tokens(
            np.array(token_bounds[:-1]),
            np.array(token_bounds[1:]),
            np.array(section_bounds),
            rule,
        )
        assert (
            counts == pytest.approx(expected_counts) and n_crossing == expected_crossing
        )


@pytest.mark.parametrize(
    ("rule", "counts"),
    [("start", [2, 0]), ("majority", [1, 1]), ("proportional", [1 + 2 / 6, 4 / 6])],
)
def test_token_spanning_two_fields_follows_allocation_rule(spark, rule, counts):
    df = build.table(
        spark, "title STRING, note STRING, body STRING", [("Hello w", None, "orld")]
    )
    row = count_tokens_by_field(
        df, load_vocabulary(BPE_RANKS_FILE), df.columns, "", rule
    ).first()
    assert (row.n_tokens, row.n_crossing, row.n_unassigned) == (2, 1, 0)
    assert row.sections == [
        ("title", 0, 7, pytest.approx(counts[0])),
        ("body", 7, 11, pytest.approx(counts[1])),
    ]


def test_spans_are_sorted_clipped_and_made_disjoint(spark):
    spans = [("c", 14, 99), ("a", -3, 7), ("b", 3, 5), None, ("d", None, 2)]
    schema = "text STRING, spans ARRAY<STRUCT<name: STRING, start: INT, end: INT>>"
    df = build.table(spark, schema, [("one two three four", spans), ("two", None)])
    counts_df = count_tokens_by_span(
        df, load_vocabulary(BPE_RANKS_FILE), col("spans")
    ).orderBy("text")
    expected = [(1, [("a", 0, 7, 2), ("b", 7, 7, 0), ("c", 14, 18, 1)]), (1, [])]
    assert counts_df.select("n_unassigned", "sections").collect() == expected


def test_offsets_from_byte_lengths_match_huggingface_tokenizers(
    spark, small_capture_dir
):
    docs_df = read_corpus_table(spark, small_capture_dir, "documents")
    reference_vocab = load_vocabulary("byte_bpe_50k.json")
    counts_df, expected_df = (
        count_tokens_by_section(docs_df, vocab, SENTENCE_END)
        for vocab in (load_vocabulary(BPE_RANKS_FILE), reference_vocab)
    )
    assert_rows_equal(counts_df, expected_df)
    tokenizer = tokenizers.Tokenizer.from_buffer(reference_vocab.content)
    assert all(
        row.n_tokens == len(tokenizer.encode(row.text)) for row in counts_df.collect()
    )


def test_sentence_token_counts_sum_to_document_total(spark, small_capture_dir):
    rows = sentence_token_counts(spark, small_capture_dir).collect()
    assert all(
        sum(section.n_tokens for section in row.sections) == row.n_tokens > 0
        for row in rows
    )
    assert len(rows) == 200 and any(row.n_crossing for row in rows)


@pytest.mark.parametrize(
    "name", [BPE_RANKS_FILE, "word_bpe_49k.json", "piece_bpe_32k.model"]
)
def test_handles_edge_case_rows(spark, name):
    texts = [
        None,
        "",
        " \n ",
        "\U0001f3ed\n日本 <|endoftext|> <s>",
        "a\nb",
        "a\nb",
        "many words\n" * 30_000,
    ]
    result_df = count_tokens_by_section(
        build.with_conflicting_columns(build.make_documents_df(spark, *texts)),
        load_vocabulary(name),
    )
    rows = build.collect_ordered_by_id(result_df, "n_tokens", "sections")
    assert (
        rows[0] == rows[1] == (0, [])
        and rows[4] == rows[5]
        and rows[3][0] > 10
        and len(rows[6][1]) == 30_000
    )
    assert all(
        sum(section.n_tokens for section in sections) == total
        for total, sections in rows
    )
    build.assert_extra_columns_preserved(result_df, "n_tokens", "sections")


def test_encodes_very_long_whitespace_run():
    starts, ends = load_vocabulary(BPE_RANKS_FILE).encoder()(" " * 1_200_000 + "é")
    assert len(starts) == 1_200_000 and ends[-1] == 1_200_001
