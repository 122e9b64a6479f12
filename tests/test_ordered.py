"""Tests that window functions over groups split into blocks match a plain Python loop over each full group."""

import random
from itertools import groupby

import pyarrow as pa
import pytest

from millwatch.operators import ordered
from millwatch.operators.ordered import (
    WindowFrame,
    OrderedGroups,
    take_first_n_per_group,
)
from tests.compare import assert_rows_equal

_RNG = random.Random(3)
SKEWED_KEYS = (
    ["hot"] * 200
    + [None] * 60
    + ["warm"] * 30
    + [f"cold{index}" for index in range(20)]
)
ROWS = [
    (key, _RNG.randrange(25), row_id, _RNG.randrange(-9, 99))
    for row_id, key in enumerate(SKEWED_KEYS)
]
SORTED_GROUPS = [
    sorted(rows, key=lambda row: row[1:3])
    for _, rows in groupby(ROWS, key=lambda row: row[0])
]


@pytest.fixture
def rows(spark):
    return spark.createDataFrame(
        pa.table(dict(zip(("key", "time", "id", "amount"), zip(*ROWS))))
    )


@pytest.fixture(params=[1, 4, 40, 10**9])
def groups(request, monkeypatch, rows):
    monkeypatch.setattr(ordered, "BLOCK_ROWS", request.param)
    return OrderedGroups(rows, ["key"], ["time", "id"])


def test_sliding_windows_span_block_boundaries(groups):
    result_df = groups.sliding(
        WindowFrame(-5, 0, {"behind": "collect_list(id)"}),
        WindowFrame(1, 3, {"ahead": "collect_list(id)"}),
    )
    expected = []
    for group in SORTED_GROUPS:
        ids = [row[2] for row in group]
        expected += [
            (*row, ids[max(index - 5, 0) : index + 1], ids[index + 1 : index + 4])
            for index, row in enumerate(group)
        ]
    assert_rows_equal(result_df, expected)


def test_cumulative_aggregates_span_block_boundaries(groups):
    result_df = groups.cumulative(
        running={"so_far": ("sum", "amount"), "peak": ("max", "amount")},
        overall={"total": ("sum", "amount"), "least": ("min", "amount")},
    )
    expected = []
    for group in SORTED_GROUPS:
        amounts = [row[3] for row in group]
        for row_number, row in enumerate(group, start=1):
            expected.append(
                (
                    *row,
                    sum(amounts[:row_number]),
                    max(amounts[:row_number]),
                    sum(amounts),
                    min(amounts),
                )
            )
    assert_rows_equal(result_df, expected)


def test_all_rows_form_one_group_without_partition_keys(rows, at_scale):
    numbered_df = OrderedGroups(rows, [], ["id"]).cumulative(
        {"position": ("sum", "1L")}
    )
    assert_rows_equal(
        numbered_df.select("id", "position"),
        [(row_id, row_id + 1) for row_id in range(len(ROWS))],
    )


def test_splits_hot_key_with_tied_timestamps_but_not_small_groups(spark):
    skewed_df = spark.range(3_000_000).selectExpr(
        "IF(id < 1000000, -1, id DIV 100) AS key", "0 AS time", "id"
    )
    block_sizes_df = (
        OrderedGroups(skewed_df, ["key"], ["time", "id"])
        .blocks.groupBy("key", "_block")
        .count()
    )
    hot_block_count, max_block_size, other_block_count = block_sizes_df.selectExpr(
        "count_if(key = -1)", "max(count)", "count_if(key >= 0)"
    ).first()
    assert hot_block_count >= 10 and max_block_size < 3 * ordered.BLOCK_ROWS
    assert other_block_count == 20_000


def test_block_boundary_count_is_capped(rows, monkeypatch):
    monkeypatch.setattr(ordered, "BLOCK_ROWS", 1)
    monkeypatch.setattr(ordered, "MAX_CUTS", 7)
    assert (
        OrderedGroups(rows, [], ["id"]).blocks.selectExpr("max(_block)").first()[0] == 7
    )


def test_take_first_n_per_group(rows):
    expected = [
        (*row, rank)
        for group in SORTED_GROUPS
        for rank, row in enumerate(group[:2], start=1)
    ]
    assert_rows_equal(
        take_first_n_per_group(rows, ["key"], ["time", "id"], 2, "rank"), expected
    )
