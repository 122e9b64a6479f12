"""Tests for benchmark contamination detection: handwritten cases, source text offsets and reference SQL parity."""

import random

from millwatch.llm import queries_sql
from millwatch.llm.decontamination import find_contamination
from millwatch.llm.queries import benchmark_contamination
from tests.compare import assert_matches_sql, assert_rows_equal
from tests.llm import build

ITEMS_SCHEMA = "item_id BIGINT, text STRING"
TWELVE_WORD_TEXT = "one two three four five six seven eight nine ten eleven twelve"


def test_query_matches_reference_sql(spark, capture_dir):
    result_df = benchmark_contamination(spark, capture_dir)
    assert_matches_sql(result_df, queries_sql.BENCHMARK_CONTAMINATION, capture_dir)
    assert not result_df.filter("contaminated").isEmpty()


def test_ngram_matches_ignore_case_and_punctuation_and_map_to_original_offsets(spark):
    items_df = build.table(
        spark,
        ITEMS_SCHEMA,
        [(10, TWELVE_WORD_TEXT), (9, "Größe_42"), (2, "ten, eleven")],
    )
    passage = "TWO  three-four five\nsix (seven) eight nine ten eleven"
    contaminated_text = f"\U0001f3ed é {passage}. And größe 42!"
    docs_df = build.make_documents_df(
        spark,
        contaminated_text,
        TWELVE_WORD_TEXT.replace("six", "6"),
        "GRÖßE 42 often eleven",
    )
    first, second, third = sorted(find_contamination(docs_df, items_df).collect())
    assert (first.n_words, first.n_hit, first.item_ids) == (15, 12, ["10", "2", "9"])
    assert [first.text[start:end] for start, end in first.hit_spans] == [
        passage,
        "größe 42",
    ]
    assert (second.n_hit, second.item_ids, second.hit_words) == (2, ["2"], [(9, 11)])
    assert not third.contaminated


def test_ngrams_do_not_span_question_and_answer_columns(spark):
    rows = [("q", "a b c d", "e f"), ("r", None, "g")]
    items_df = build.table(
        spark, "item_id STRING, question STRING, answer STRING", rows
    )
    result_df = find_contamination(
        build.make_documents_df(spark, "b c d", "c d e", "e f g"),
        items_df,
        ["question", "answer"],
        3,
    )
    assert build.collect_ordered_by_id(result_df, "n_hit", "item_ids") == [
        (3, ["q"]),
        (0, []),
        (3, ["q", "r"]),
    ]


def test_sharded_benchmark_matches_single_automaton_result(spark, at_scale):
    rng = random.Random(2)
    items = [
        (item_id, build.generate_text(rng, rng.randint(1, 25))) for item_id in range(12)
    ]
    contaminated_texts = [
        " ".join(text[rng.randrange(20) :] for _, text in rng.sample(items, 3))
        for _ in range(20)
    ]
    docs_df = build.with_conflicting_columns(
        build.make_documents_df(spark, *contaminated_texts, *contaminated_texts, None)
    )
    benchmark_df = build.table(spark, ITEMS_SCHEMA, items)
    sharded_df = find_contamination(docs_df, benchmark_df, automaton_bytes=2000)
    assert_rows_equal(sharded_df, find_contamination(docs_df, benchmark_df))
    build.assert_extra_columns_preserved(sharded_df, "n_words")


def test_handles_edge_case_rows(spark):
    items_df = build.table(
        spark,
        ITEMS_SCHEMA,
        [(1, "a b"), (1, "a b"), (None, "c"), (2, None), (3, ""), (4, "?!")],
    )
    docs_df = build.documents(
        spark,
        [
            (1, None),
            (2, ""),
            (None, "c"),
            (3, "a b"),
            (3, "a b"),
            (4, "a b x " * 100_000),
        ],
    )
    expected = [
        (1, 0, 0, []),
        (2, 0, 0, []),
        (None, 1, 1, []),
        *[(3, 2, 2, ["1"])] * 2,
        (4, 300_000, 200_000, ["1"]),
    ]
    assert_rows_equal(
        find_contamination(docs_df, items_df).select(
            "doc_id", "n_words", "n_hit", "item_ids"
        ),
        expected,
    )
    assert (
        find_contamination(docs_df, items_df.limit(0)).filter("contaminated").isEmpty()
    )
