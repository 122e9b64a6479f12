"""Tests for connected components and alert throttling against plain Python reference results."""

import random

import numpy as np
import pyarrow as pa
import pytest

from millwatch.functions.clock import MINUTE
from millwatch.operators import ordered
from millwatch.operators.components import find_component_roots
from millwatch.operators.throttle import throttle
from tests.build import time_at
from tests.compare import assert_rows_equal


def test_finds_component_roots_of_chain_star_and_clique(spark):
    rng = random.Random(1)
    chain = [f"c{index:03}" for index in rng.sample(range(150), 150)]
    spokes = [f"s{index:02}" for index in range(40)]
    clique = ["\U0001f3ed", "Ａ", "é"]
    edges = [
        *zip(chain, chain[1:]),
        *(("zhub", spoke) for spoke in spokes),
        *((a, b) for a in clique for b in clique),
    ]
    rng.shuffle(edges)
    edges_df = spark.createDataFrame(
        pa.table(dict(zip("ab", zip(*edges))))
    ).repartition(12)
    components = (chain, [*spokes, "zhub"], clique)
    assert_rows_equal(
        find_component_roots(edges_df),
        [
            (node, min(nodes))
            for nodes in components
            for node in nodes
            if node != min(nodes)
        ],
    )


@pytest.mark.parametrize("block_rows", [1, 7, 150, 10**9])
def test_throttle_is_independent_of_block_size(spark, monkeypatch, block_rows):
    monkeypatch.setattr(ordered, "BLOCK_ROWS", block_rows)
    rng = random.Random(block_rows)
    now = 0
    alerts = []
    for index in range(600):
        now += rng.choice([0, 5, 15, 30]) + 900 * (rng.random() < 0.01)
        jitter = rng.choice([0] * 12 + [-400, 200])
        alerts.append(
            (2**60 + index, rng.choice("aaab"), "WARNING", time_at(now + jitter))
        )

    expected, last_sent = [], {}
    for index, sensor_id, level, received_at in alerts:
        if (
            sensor_id not in last_sent
            or received_at >= last_sent[sensor_id][1] + 5 * MINUTE
        ):
            last_sent[sensor_id] = index, received_at
        expected.append(
            (
                index,
                sensor_id,
                level,
                received_at,
                last_sent[sensor_id][0] == index,
                last_sent[sensor_id][0],
            )
        )

    columns = dict(
        zip(("message_id", "sensor_id", "alert_level", "received_at"), zip(*alerts))
    )
    schema = "message_id BIGINT, sensor_id STRING, alert_level STRING, received_at TIMESTAMP_NTZ"
    assert_rows_equal(
        throttle(spark.createDataFrame(pa.table(columns), schema), 5 * MINUTE), expected
    )


def test_throttle_distributes_alert_burst_across_python_tasks(
    spark, monkeypatch, tmp_path
):
    monkeypatch.setattr(ordered, "BLOCK_ROWS", 100)
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    received_at_expr = "TIMESTAMP_NTZ '2025-03-01 12:00:00' + make_dt_interval(0, 0, 0, id * 0.2) AS received_at"
    alerts_df = session.range(6000).selectExpr(
        "id AS message_id",
        "'a' AS sensor_id",
        "'WARNING' AS alert_level",
        received_at_expr,
    )
    original_map_in_pandas = type(alerts_df).mapInPandas

    def spy_map_in_pandas(df, func, schema):
        def record_input_size(batches):
            batches = list(batches)
            entry_count = sum(
                max(map(np.size, row))
                for batch in batches
                for row in batch.itertuples(index=False)
            )
            (tmp_path / str(entry_count)).touch()
            return func(iter(batches))

        return original_map_in_pandas(df, record_input_size, schema)

    monkeypatch.setattr(type(alerts_df), "mapInPandas", spy_map_in_pandas)
    throttled_df = throttle(alerts_df, 5 * MINUTE).select("message_id", "covered_by")
    assert_rows_equal(
        throttled_df,
        [(message_id, message_id // 1500 * 1500) for message_id in range(6000)],
    )
    assert max(int(path.name) for path in tmp_path.iterdir()) < 3000
