"""Tests that approximate aggregates and samples stay within their stated error bounds."""

from datetime import timedelta

import numpy as np
import pandas as pd
import pytest

from millwatch.operators import series, sketches
from millwatch.plans import analysis, charts, live
from millwatch.sources.tables import read_table
from tests.compare import assert_rows_equal


@pytest.fixture(params=["capture_dir", "awkward_dir", "empty_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture
def typed(data_dir):
    readings_pdf = pd.read_parquet(f"{data_dir}/readings.parquet").dropna(
        subset="sensor_type"
    )
    return readings_pdf.assign(day=readings_pdf.event_time.dt.date)


@pytest.fixture
def measured(typed):
    return dict(list(typed[np.isfinite(typed.value)].groupby("sensor_type")))


def assert_rank_within_tolerance(values, estimate, quantile, tolerance):
    assert values.min() <= estimate <= values.max()
    assert (values < estimate).sum() <= (quantile + tolerance) * len(values) + 1
    assert (values <= estimate).sum() >= (quantile - tolerance) * len(values) - 1


def test_approximate_quartiles(spark, data_dir, measured):
    rows = analysis.quartiles_approx(spark, data_dir).collect()
    assert sorted(row.sensor_type for row in rows) == sorted(measured)
    for row in rows:
        values = measured[row.sensor_type].value
        assert (row.value_count, row.min_value, row.max_value) == (
            len(values),
            values.min(),
            values.max(),
        )
        for name, quantile in sketches.QUARTILES.items():
            assert_rank_within_tolerance(values, row[name], quantile, 0.001)


def test_weekly_percentiles(spark, data_dir, measured):
    rows = analysis.weekly_percentiles_approx(spark, data_dir).collect()
    assert_rows_equal(
        [row[:2] for row in rows],
        [
            (sensor_type, day)
            for sensor_type, group in measured.items()
            for day in set(group.day)
        ],
    )
    for row in rows:
        group = measured[row.sensor_type]
        values = group.value[
            group.day.between(row.end_day - timedelta(days=6), row.end_day)
        ]
        assert row.value_count == len(values) and row.p50 <= row.p95 <= row.p99
        for name, quantile in sketches.PERCENTILES.items():
            assert_rank_within_tolerance(values, row[name], quantile, 0.005)


def test_daily_sketches_stay_small_and_accurate_at_high_cardinality(spark):
    row_count = 2_100_000
    event_time_expr = "TIMESTAMP_NTZ'2025-03-01 00:00:00' + pmod(id, 7) * INTERVAL 1 DAY AS event_time"
    sketches_df = sketches.daily_sketches(
        spark.range(row_count).selectExpr(
            "'gas' AS sensor_type", "double(id) AS value", event_time_expr
        )
    )
    assert sketches_df.selectExpr("max(length(sketch))").first()[0] < 100_000
    full_week = (
        sketches.estimate_rolling_percentiles(sketches_df)
        .where(f"value_count = {row_count}")
        .first()
    )
    for name, quantile in sketches.PERCENTILES.items():
        assert full_week[name] / row_count == pytest.approx(quantile, abs=0.005)


def test_active_sensors(spark, data_dir, typed):
    expected_groups = dict(
        list(typed.dropna(subset="sensor_id").groupby(["day", "sensor_type"]))
    )
    rows = live.active_sensors_approx(spark, data_dir).collect()
    assert_rows_equal([row[:2] for row in rows], expected_groups)
    for row in rows:
        group = expected_groups[row.event_day, row.sensor_type]
        assert row.readings == len(group)
        for estimate, subset in (
            (row.active_sensors, group),
            (row.anomalous_sensors, group[group.is_anomaly.eq(True)]),
        ):
            exact_count = subset.sensor_id.nunique()
            assert abs(estimate - exact_count) <= (
                max(2, 0.05 * exact_count) if exact_count else 0
            )


def test_chart_sample_is_representative(spark, data_dir, measured):
    samples_by_type = dict(
        list(charts.chart_sample(spark, data_dir).toPandas().groupby("sensor_type"))
    )
    assert samples_by_type.keys() == measured.keys()
    for sensor_type, sample in samples_by_type.items():
        population = measured[sensor_type]
        assert (
            len(sample)
            == sample.merge(population).reading_id.nunique()
            == min(600, len(population))
        )
        assert set(sample.weight) == {len(population) / len(sample)}
        for column in ("value", "event_time"):
            ecdfs = [
                np.searchsorted(np.sort(rows[column]), population[column], "right")
                / len(rows)
                for rows in (sample, population)
            ]
            assert np.abs(ecdfs[0] - ecdfs[1]).max() <= 0.1


def test_chart_sample_is_independent_of_row_order(spark, capture_dir):
    readings_df = read_table(spark, capture_dir, "readings")
    assert_rows_equal(
        series.sample_for_chart(readings_df, 50),
        series.sample_for_chart(readings_df.repartition(5, "value"), 50),
    )
