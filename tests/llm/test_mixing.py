"""Tests for temperature mixing: the solved exponent meets its targets and samples match the source weights."""

import math
import random
from collections import Counter

import pytest
from pyspark.sql.functions import col

from millwatch.llm.mixing import mix_sources, solve_temperature
from millwatch.llm.queries import temperature_mix
from tests.compare import assert_rows_equal
from tests.llm import build

SOURCE_SIZES = [(1_000_000, 1), (50_000, 2), (10_000, 1)]


def weights(temperature):
    return [
        size**temperature.exponent / temperature.normaliser
        for size, count in SOURCE_SIZES
        for _ in range(count)
    ]


def compute_entropy(probabilities):
    return -sum(p * math.log2(p) for p in probabilities)


@pytest.fixture(scope="module")
def docs(spark):
    rng = random.Random(7)
    sources = ["web"] * 3000 + ["books"] * 600 + [None] * 200
    rows = [
        (doc_id, "text", source, rng.randint(1, 40))
        for doc_id, source in enumerate(sources)
    ]
    return build.table(
        spark, "doc_id BIGINT, text STRING, source STRING, length INT", rows
    )


def run_mix_sources(docs, **options):
    return mix_sources(
        docs, target_entropy=1.4, tokens=col("length"), block_tokens=500, **options
    )


def test_exponent_meets_target_entropy_unless_capped_by_repetition_limit():
    assert compute_entropy(
        weights(solve_temperature(SOURCE_SIZES, None, 1.5, 100))
    ) == pytest.approx(1.5)
    capped = solve_temperature(SOURCE_SIZES, None, 1.5, 3)
    assert (
        weights(capped)[-1] * capped.budget == pytest.approx(3 * 10_000)
        and compute_entropy(weights(capped)) < 1.5
    )


def test_infeasible_targets_use_nearest_feasible_mix():
    assert weights(solve_temperature(SOURCE_SIZES, 1000, 9, 4)) == pytest.approx(
        [0.25] * 4
    )
    assert solve_temperature(SOURCE_SIZES, None, 0, 4).exponent == 1
    assert solve_temperature(SOURCE_SIZES, 10**9, 2, 2) == pytest.approx(
        (1, 1_110_000, 2_220_000)
    )


def test_sampling_fills_each_budget_with_full_epochs_and_one_partial_epoch(docs):
    rows = run_mix_sources(docs).collect()
    total_tokens = docs.groupBy().sum("length").first()[0]
    source_weights = {row.source: row.source_weight for row in rows}
    assert compute_entropy(source_weights.values()) == pytest.approx(1.4)
    assert len({(row.doc_id, row.epoch) for row in rows}) == len(rows) and all(
        0 <= row.mix_order < 1 for row in rows
    )
    for source, n_docs in docs.groupBy("source").count().collect():
        source_rows = [row for row in rows if row.source == source]
        assert sum(row.n_tokens for row in source_rows) == pytest.approx(
            source_weights[source] * total_tokens, abs=21
        )
        *full_epochs, _ = sorted(Counter(row.epoch for row in source_rows).items())
        assert (
            all(count == n_docs for _, count in full_epochs)
            and len(full_epochs) == {"web": 0, "books": 1, None: 3}[source]
        )
        assert sum(row.mix_order < 0.3 for row in source_rows) / len(
            source_rows
        ) == pytest.approx(0.3, abs=0.04)


def test_document_order_differs_per_epoch(docs):
    rows = run_mix_sources(docs).filter("source IS NULL").orderBy("mix_order").collect()
    assert (
        len(
            {
                tuple(row.doc_id for row in rows if row.epoch == epoch)
                for epoch in range(3)
            }
        )
        == 3
    )


def test_sample_depends_on_seed_but_not_partitioning(docs, request):
    expected = run_mix_sources(docs).collect()
    assert {row.doc_id for row in run_mix_sources(docs, seed=1).collect()} != {
        row.doc_id for row in expected
    }
    request.getfixturevalue("at_scale")
    assert_rows_equal(run_mix_sources(docs.repartition(7)), expected)


def test_query_token_proportions_match_source_weights(spark, capture_dir):
    per_source = (
        temperature_mix(spark, capture_dir)
        .groupBy("source", "source_weight")
        .sum("n_tokens")
        .collect()
    )
    total_tokens = sum(n_tokens for *_, n_tokens in per_source)
    assert len(per_source) == 20 and all(
        n_tokens / total_tokens == pytest.approx(w, rel=0.1)
        for _, w, n_tokens in per_source
    )


def test_handles_edge_case_rows(spark, at_scale):
    rows = [
        (1, None, "a"),
        (2, " ", "b"),
        (None, "x y", "a"),
        (3, "z", "a"),
        (3, "z", "a"),
        (4, "w " * 200_000, "a"),
    ]
    docs_df = build.table(spark, "doc_id BIGINT, text STRING, source STRING", rows)
    result_df = mix_sources(build.with_conflicting_columns(docs_df))
    assert_rows_equal(
        result_df.select("doc_id", "n_tokens", "epoch"),
        [(None, 2, 0), (3, 1, 0), (3, 1, 0), (4, 200_000, 0)],
    )
    build.assert_extra_columns_preserved(result_df, "n_tokens", "epoch")
