"""Test operators against small hand-computed examples, and correlations against pandas."""

import math

import numpy as np
import pandas as pd
import pytest

from millwatch.functions.clock import HOUR, MINUTE
from millwatch.operators import (
    alerts,
    alignment,
    correlation,
    detection,
    drift,
    evaluation,
    points,
    quality,
    series,
)
from tests.build import time_at, make_message_rows, messages, payload, readings, table
from tests.compare import assert_rows_equal


def make_sensors_df(spark, **sensors):
    defaults = {"sensor_type": "temperature", "unit": "°C", "location": "hall"}
    return table(
        spark,
        "sensors",
        [
            {"sensor_id": sensor_id, **defaults, **overrides}
            for sensor_id, overrides in sensors.items()
        ],
    )


def make_labelled_rows(*value_label_pairs, **common_fields):
    return [
        {"value": float(value), "is_anomaly": bool(label), **common_fields}
        for value, label in value_label_pairs
    ]


def test_sensor_threshold_overrides_type_threshold(spark, thresholds):
    sensors = make_sensors_df(
        spark,
        a={"anomaly_threshold": 30, "critical_threshold": 35},
        b={"anomaly_threshold": math.nan},
    )
    samples = (("a", 30), ("a", 35), ("a", 36), ("b", 50), ("b", 56), ("unlisted", 83))
    readings_df = readings(
        spark,
        *({"sensor_id": sensor_id, "value": value} for sensor_id, value in samples)
    )
    alerts_df = detection.find_registry_alerts(readings_df, sensors, thresholds)
    expected = [(2, 30.0, "sensor", "WARNING"), (3, 30.0, "sensor", "CRITICAL")]
    expected += [(5, 55.0, "type", "WARNING"), (6, 55.0, "type", "CRITICAL")]
    assert_rows_equal(alerts_df.drop("sensor_id", "value"), expected)


def test_conformance_counts_registry_mismatches(spark):
    sensors = make_sensors_df(spark, a={"normal_low": 20, "normal_high": 25}, b={})
    readings_df = readings(
        spark,
        {},
        {"unit": "", "value": 19},
        {"location": None, "value": 26},
        {"sensor_id": "c"},
    )
    expected = [
        ("a", "active", 3, 0, 1, 0, 1, 1),
        ("b", "silent", *[0] * 6),
        ("c", "unlisted", 1, *[0] * 5),
    ]
    assert_rows_equal(
        quality.check_registry_conformance(readings_df, sensors), expected
    )


def test_feed_quality_counts_each_issue_type(spark):
    time_offsets = ((0, 60), (0, 61.5), (100, 62), (50, 63))
    rows = [
        {"event_time": time_at(event_seconds), "received_at": time_at(received_seconds)}
        for event_seconds, received_seconds in time_offsets
    ]
    rows[0]["value"] = math.inf
    assert_rows_equal(
        quality.compute_feed_quality(readings(spark, *rows)),
        [("a", 4, 1, 1, 1, 1, 1, 61.5)],
    )


def test_threshold_rule_is_evaluated_against_labels(spark, thresholds):
    readings_df = readings(
        spark,
        *make_labelled_rows((60, 1), (60, 0), (55, 1), (20, 1), (20, 0)),
        {"sensor_type": "flow"}
    )
    expected = [
        ("temperature", 1, 1, 2, 1, 1 / 2, 1 / 3, 2 / 5),
        ("flow", 0, 0, 0, 1, None, None, None),
    ]
    assert_rows_equal(
        evaluation.evaluate_threshold_rule(readings_df, thresholds), expected
    )


def test_threshold_is_tuned_on_history_and_evaluated_on_holdout(spark, thresholds):
    holdout_rows = make_labelled_rows(
        (25, 1), (25, 0), (60, 1), event_time=time_at(days=1)
    )
    readings_df = readings(
        spark,
        *make_labelled_rows((10, 0), (20, 0), (30, 1), (40, 0), (50, 1)),
        *holdout_rows
    )
    tuned_df = evaluation.tune_thresholds(readings_df, thresholds, time_at(days=1))
    assert_rows_equal(tuned_df, [("temperature", 20.0, 0.8, 0.8, 55.0, 2 / 3)])


def test_spike_detection_and_threshold_rule_flag_different_readings(spark, thresholds):
    readings_df = readings(
        spark,
        *make_labelled_rows(*[(20, 0)] * 4, (40, 1), (60, 1), (60, 0), (60, 0), (60, 1))
    )
    assert_rows_equal(
        evaluation.compare_moving_average_to_rule(readings_df, thresholds),
        [("temperature", 5, 4, 4, 3, 3, 2, 2)],
    )


def test_downsampling_keeps_endpoints_and_earliest_tied_extremes(spark):
    readings_df = readings(
        spark,
        *make_labelled_rows((5, 0), (9, 1), (1, 0), (9, 0), (4, 0)),
        {"event_time": time_at(minutes=15)}
    )
    first_bucket = (time_at(), 5, 1, 5.0, 4.0, 1.0, time_at(2), 9.0, time_at(1))
    second_bucket = (
        time_at(900),
        1,
        0,
        20.0,
        20.0,
        20.0,
        time_at(900),
        20.0,
        time_at(900),
    )
    assert_rows_equal(
        series.downsample_series(readings_df).drop("sensor_type"),
        [first_bucket, second_bucket],
    )


def test_writer_progress_is_reported_at_twentieth_point(spark):
    messages_df = messages(
        spark,
        *[payload()] * 19,
        *["link down"] * 10,
        payload(value="7"),
        None,
        payload()
    )
    expected = [
        ("progress", 20, 10, False, 30, "temperature", 7.0),
        ("final", 21, 11, True, None, None, None),
    ]
    assert_rows_equal(
        points.compute_writer_progress(points.screen_writes(messages_df)), expected
    )


def test_sensors_are_ranked_by_alert_count_then_critical_count(spark):
    alert_rows = make_message_rows(
        *(payload(sensor_id=sensor_id) for sensor_id in "aabd"),
        payload(sensor_id="c", alert_level="CRITICAL")
    )
    ranked_df = alerts.top_alerting_sensors(
        alerts.parse_alerts(
            table(spark, "alert_messages", [*alert_rows, alert_rows[3]])
        ),
        top=3,
    )
    assert_rows_equal(
        ranked_df.drop("alert_day"),
        [(1, "a", 2, 0, 40.0), (2, "c", 1, 1, 20.0), (3, "b", 1, 0, 20.0)],
    )


def test_alert_is_counted_in_four_sliding_windows(spark):
    first, second = make_message_rows(
        payload(), payload(sensor_id="b", alert_level="CRITICAL")
    )
    alerts_df = alerts.parse_alerts(
        table(
            spark,
            "alert_messages",
            [first, {**second, "received_at": time_at(minutes=45)}],
        )
    )
    counts_df = alerts.count_alerts_by_sliding_window(
        alerts.count_alerts_by_slot(alerts_df, 15 * MINUTE), 15 * MINUTE, HOUR
    )
    expected_counts = [*[(1, 0, 1)] * 3, (2, 1, 2), *[(1, 1, 1)] * 3]
    assert_rows_equal(
        counts_df,
        [
            (time_at(minutes=15 * step), "unknown", *row)
            for step, row in enumerate(expected_counts, -3)
        ],
    )


def test_alert_context_joins_latest_reading_per_neighbour_within_last_minute(
    spark, thresholds
):
    samples = (
        ("b", 0, 70),
        ("c", -1, 1),
        ("d", 60, 1),
        ("d", 60, 2),
        ("d", 61, 3),
        ("a", 60, 90),
        ("e", 60, 90),
    )
    readings_df = readings(
        spark,
        *(
            {"sensor_id": sensor_id, "event_time": time_at(seconds), "value": value}
            for sensor_id, seconds, value in samples
        )
    )
    context_df = alignment.join_alert_context(
        readings_df,
        make_sensors_df(spark, a={}, b={}, c={}, d={}, e={"location": None}),
        thresholds,
    )
    expected = [
        (1, 2, False, 1.0),
        (6, 1, True, 60.0),
        (6, 4, False, 0.0),
        (7, None, None, None),
    ]
    assert_rows_equal(
        context_df.select(
            "reading_id", "neighbour_reading_id", "neighbour_over", "age_seconds"
        ),
        expected,
    )


def test_only_short_gaps_are_interpolated(spark):
    readings_df = readings(
        spark,
        *(
            {"event_time": time_at(seconds), "value": value}
            for seconds, value in ((0.5, 0), (2.5, 4), (2.5, 9), (13, 7))
        )
    )
    expected = [
        (time_at(1), 1.0, True),
        (time_at(2), 3.0, True),
        (time_at(13), 7.0, False),
    ]
    assert_rows_equal(
        alignment.interpolate_to_grid(readings_df).drop("sensor_id"), expected
    )


def test_drift_is_max_distance_between_empirical_cdfs(spark):
    recent_rows = make_labelled_rows(
        (3, 0), (5, 0), (99, 1), event_time=time_at(days=1)
    )
    readings_df = readings(
        spark,
        *make_labelled_rows((1, 0), (2, 0), (3, 0), (3, 0)),
        *recent_rows,
        {"sensor_id": "b"}
    )
    assert_rows_equal(
        drift.compute_value_drift(readings_df, time_at(days=1)),
        [("a", 4, 2, 2.5, 4.0, 0.5), ("b", 1, 0, 20.0, None, None)],
    )


def test_multi_week_correlations_match_pandas(spark, at_scale):
    rng = np.random.default_rng(0)
    wide_pdf = pd.DataFrame(
        1e6 + rng.normal(size=(60, 1)) + rng.normal(size=(60, 5)), columns=list("abcde")
    )
    wide_pdf = wide_pdf.mask(rng.random(wide_pdf.shape) < 0.2)
    rows = (
        {
            "event_time": time_at(days=day),
            "sensor_id": sensor_id,
            "sensor_type": sensor_id,
            "value": value,
        }
        for (day, sensor_id), value in wide_pdf.stack().items()
    )
    readings_df = readings(spark, *rows)
    expected = wide_pdf.corr()
    type_correlations = correlation.type_correlation(
        correlation.minute_means(readings_df)
    ).collect()
    sensor_correlations = correlation.sensor_correlation(
        readings_df, make_sensors_df(spark, **dict.fromkeys(wide_pdf, {}))
    ).collect()
    assert (len(type_correlations), len(sensor_correlations)) == (25, 10)
    assert all(
        row.correlation == pytest.approx(expected[row[0]][row[1]])
        for row in type_correlations + sensor_correlations
    )
