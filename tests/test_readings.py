"""Tests for the sensor reading operators, with expected values computed by hand."""

import math

import pytest

from millwatch.operators import (
    correlation,
    dedup,
    detection,
    evaluation,
    patterns,
    quality,
)
from millwatch.operators.clipping import compute_normal_ranges
from millwatch.operators.distribution import STATISTICS, Distribution
from millwatch.operators.features import FEATURE_NAMES, compute_sliding_features
from tests.build import time_at, readings, values
from tests.compare import assert_rows_equal


def collect_features(df, window_size=10):
    return (
        compute_sliding_features(df, window_size)
        .orderBy("reading_id")
        .select(*FEATURE_NAMES)
        .collect()
    )


def test_thresholds_are_exclusive(spark, thresholds):
    flagged_df = detection.apply_thresholds(
        values(spark, 55.0, 55.01, 82.5, 82.51, math.nan, None, math.inf), thresholds
    )
    levels = [None, "WARNING", "WARNING", "CRITICAL", None, None, "CRITICAL"]
    expected = [
        (reading_id, level is not None, level)
        for reading_id, level in enumerate(levels, start=1)
    ]
    assert_rows_equal(
        flagged_df.select("reading_id", "potential_anomaly", "alert_level"), expected
    )


def test_sensor_type_without_threshold_is_never_anomalous(spark, thresholds):
    df = readings(
        spark,
        *(
            {"sensor_type": name, "value": 1e9}
            for name in ("pressure", "Temperature", None)
        )
    )
    assert_rows_equal(
        detection.apply_thresholds(df, thresholds).select(
            "threshold", "potential_anomaly"
        ),
        [(None, False)] * 3,
    )


def test_alert_episode_ends_on_normal_reading_but_not_on_null(spark, thresholds):
    episodes = detection.find_alert_episodes(
        values(spark, 60.0, None, 90.0, 20.0, 56.0), thresholds
    )
    assert_rows_equal(
        episodes,
        [
            (1, "a", time_at(0), time_at(2), 2, 90.0, "CRITICAL"),
            (5, "a", time_at(4), time_at(4), 1, 56.0, "WARNING"),
        ],
    )


def test_detection_delays_report_late_and_missed_detections(spark, thresholds):
    numbers = (40.0, 50.0, 60.0, 20.0, 30.0, 30.0, 30.0, 20.0, 90.0)
    df = readings(
        spark, *({"value": number, "is_anomaly": number > 20} for number in numbers)
    )
    expected = [(1, "a", time_at(0), 3, 2, 2.0), (5, "a", time_at(4), 3, None, None)]
    assert_rows_equal(evaluation.compute_detection_delays(df, thresholds), expected)


def test_stuck_runs_are_found_across_blocks(spark, at_scale):
    df = values(
        spark, *[1.0] * 150, *[2.0] * 3, 1.0, 1.0, 3.0, None, 3.0, 3.0, 4.0, *[3.0] * 90
    )
    expected = [
        (150, 0, 150, 1.0),
        (153, 150, 3, 2.0),
        (159, 155, 3, 3.0),
        (250, 160, 90, 3.0),
    ]
    assert_rows_equal(
        quality.find_stuck_runs(df, min_length=3),
        [
            ("a", last, time_at(first), time_at(last - 1), length, value)
            for last, first, length, value in expected
        ],
    )


def test_features_start_at_third_reading(spark):
    first, second, third = collect_features(values(spark, 1.0, 2.0, 3.0))
    assert set(first) == set(second) == {None}
    assert tuple(third) == (3, 2.0, 1.0, 3.0, 2.0, 1.0, 1.0, 1.0, None, None, False)


def test_spike_is_above_moving_average(spark):
    last = collect_features(values(spark, 1.0, 1.0, 1.0, 1.0, 10.0))[-1]
    assert (last.moving_avg_5, last.above_moving_avg, last.rate_of_change) == (
        2.8,
        True,
        2.25,
    )


def test_constant_values_and_timestamps_give_zero_variance_and_rate_of_change(spark):
    last = collect_features(
        readings(spark, *[{"value": -0.1, "event_time": time_at()}] * 7)
    )[-1]
    assert (
        last.std_value,
        last.variance_value,
        last.rate_of_change,
        last.above_moving_avg,
    ) == (0.0, 0.0, 0.0, True)


@pytest.mark.parametrize(
    ("size", "expected"),
    [
        (1, (None,) * 4),
        (2, (None,) * 4),
        (4, (4, 9.0, None, True)),
        (10, (10, 3.0, 10.0, True)),
        (50, (12, 1.0, 10.0, False)),
    ],
)
def test_window_size_is_configurable(spark, size, expected):
    last = collect_features(values(spark, *map(float, range(1, 13))), size)[-1]
    assert (
        last.window_count,
        last.min_value,
        last.moving_avg_5,
        last.window_complete,
    ) == expected


@pytest.mark.parametrize(
    ("times", "kept"),
    [((0.5, 0.4), [0.4]), ((0.5, 0.6), [0.5, 0.6]), ((1.5, 2.5), [1.5])],
)
def test_dedup_keeps_one_reading_per_rounded_second(spark, times, kept):
    deduped_df = dedup.dedup_rounded(
        readings(spark, *({"event_time": time_at(time)} for time in times))
    )
    assert_rows_equal(
        deduped_df.select("event_time"), [(time_at(time),) for time in kept]
    )


def test_dedup_keeps_first_arrival_even_with_null_value(spark):
    deduped_df = dedup.dedup_exact(
        readings(
            spark,
            *({"event_time": time_at(), "value": value} for value in (None, 1.0, 2.0))
        )
    )
    assert_rows_equal(
        deduped_df.select("reading_id", "value", "copies", "conflicting"),
        [(1, None, 3, True)],
    )
    assert_rows_equal(
        dedup.dedup_exact(deduped_df).select("reading_id", "copies"), [(1, 1)]
    )


def test_union_batches_allows_missing_columns(spark):
    combined_df = dedup.union_batches(
        values(spark, 1.0), values(spark, 2.0).drop("unit")
    )
    assert_rows_equal(combined_df.select("value", "unit"), [(1.0, "°C"), (2.0, None)])


@pytest.mark.parametrize(
    ("numbers", "expected"),
    [
        (
            (1.0, 2.0, 3.0, 4.0, None, math.nan),
            (2.5, math.sqrt(5 / 3), 1.0, 1.75, 2.5, 3.25, 4.0),
        ),
        ((7.0,), (7.0, None, 7.0, 7.0, 7.0, 7.0, 7.0)),
        ((math.inf,), (None,) * 7),
    ],
)
def test_statistics_ignore_non_finite_values(spark, numbers, expected):
    stats_df = Distribution(values(spark, *numbers)).describe()
    assert_rows_equal(
        stats_df.select("readings", *STATISTICS), [(len(numbers), *expected)]
    )


def test_constant_values_have_exactly_zero_stddev(spark):
    df = values(spark, *[0.1] * 7)
    assert (
        Distribution(df).describe().first().std_value
        == compute_normal_ranges(df).first().std_value
        == 0.0
    )


@pytest.mark.parametrize(
    ("numbers", "counts"), [((1.0, 2.0, 3.0, 4.0), [1, 1, 2]), ((2.0, 2.0), [0, 2])]
)
def test_histogram_assigns_edge_values_to_upper_bin(spark, numbers, counts):
    bins = Distribution(values(spark, *numbers)).histogram(len(counts))
    assert_rows_equal(bins.select("bin_index", "readings"), enumerate(counts))


def test_value_on_iqr_fence_is_not_an_outlier(spark):
    distribution = Distribution(values(spark, -1.5, 2.0, 3.0, 4.0, 7.0))
    assert_rows_equal(
        distribution.box_plot(), [("temperature", 5, 2.0, 2.0, 3.0, 4.0, 7.0, 1, 0)]
    )
    assert_rows_equal(
        distribution.outliers().select("value", "side", "fence"), [(-1.5, "low", -1.0)]
    )


def test_peak_hour_ties_resolve_to_earliest_hour(spark):
    df = readings(
        spark, {"event_time": time_at(hours=3)}, {"event_time": time_at(hours=1)}
    )
    assert_rows_equal(
        patterns.peak_hours(patterns.hourly_stats(df)),
        [("temperature", 13, 20.0, 13, 1)],
    )


def test_missing_hours_can_be_zero_filled(spark):
    filled_df = patterns.count_anomalies_by_hour(
        readings(spark, {"is_anomaly": True}, {"is_anomaly": None}), fill=True
    )
    assert_rows_equal(filled_df, [(hour, int(hour == 12)) for hour in range(24)])


def compute_minute_means(spark, **series):
    rows = [
        {"sensor_type": name, "event_time": time_at(minutes=minute), "value": value}
        for name, numbers in series.items()
        for minute, value in enumerate(numbers)
    ]
    return correlation.minute_means(readings(spark, *rows))


def test_sensor_type_is_dense_at_50_percent_minute_coverage(spark):
    means = compute_minute_means(
        spark, early=[1.0, 2.0], late=[None, None, 5.0, 5.0], rare=[1.0]
    )
    assert_rows_equal(
        correlation.type_density(means),
        [("early", 2, 4, True), ("late", 2, 4, True), ("rare", 1, 4, False)],
    )
    assert_rows_equal(
        correlation.type_correlation(means),
        [
            ("early", "early", 2, 1.0),
            ("early", "late", 0, None),
            ("late", "early", 0, None),
            ("late", "late", 2, None),
        ],
    )


def test_correlation_is_empty_with_single_dense_type(spark):
    means = compute_minute_means(spark, dense=[1.0, 2.0, 3.0], rare=[1.0])
    assert (
        correlation.type_correlation(means).isEmpty()
        and correlation.first_pair_scatter(means).isEmpty()
    )


@pytest.mark.parametrize("task_values", [1000, 1])
def test_clipping_stops_at_max_passes(spark, monkeypatch, task_values):
    monkeypatch.setattr("millwatch.operators.clipping.TASK_VALUES", task_values)
    ranges_df = compute_normal_ranges(
        values(spark, *[1.0] * 30, 1e2, 1e4, 1e6), max_passes=2
    )
    assert_rows_equal(
        ranges_df.select("rounds", "kept", "removed", "normal_low", "normal_high"),
        [(2, 31, 2, 1.0, 100.0)],
    )
