"""Tests that the alert context join shuffles readings twice and handles resends, duplicates and nulls."""

from contextlib import nullcontext

import pytest

from millwatch.operators.alignment import join_alert_context
from tests.build import time_at, readings, table, tiny_limits
from tests.compare import assert_rows_equal


def make_sensors_df(spark, *sensor_locations):
    return table(
        spark,
        "sensors",
        [
            {"sensor_id": sensor_id, "location": location}
            for sensor_id, location in sensor_locations
        ],
    )


def test_shuffles_readings_twice_and_skips_sensors_without_neighbours(
    spark, thresholds, stage_counts
):
    # Use ten readings per second so that few of them carry over into the next time bucket.
    normal_readings = [
        {"sensor_id": sensor_id, "event_time": time_at(step / 10)}
        for sensor_id in "abc"
        for step in range(1000)
    ]
    readings_df = readings(
        spark, *normal_readings, {"event_time": time_at(50), "value": 90.0}
    )
    context_df = join_alert_context(
        readings_df,
        make_sensors_df(spark, ("a", "hall"), ("b", "hall"), ("c", "roof")),
        thresholds,
    )
    assert_rows_equal(context_df, [(3001, "a", 90.0, "b", 1501, 20.0, False, 0.0)])
    assert 2000 < sum(stage_counts("shuffleWriteRecords")) < 2.1 * 2000


@pytest.mark.parametrize("limits", [nullcontext, tiny_limits])
def test_handles_resends_duplicates_and_nulls(spark, thresholds, limits):
    resent_rows = [
        (reading_id, "b", 5, float(reading_id)) for reading_id in range(199, 99, -1)
    ]
    duplicate_rows = 2 * [(1, "a", 4, 90.0), (2, "c", 3, 1.0)]
    null_rows = [
        (None, "c", 3, 2.0),
        (None, "d", 2, 3.0),
        (3, None, 4, 90.0),
        (4, "c", 4, None),
        (5, "c", None, 90.0),
    ]
    isolated_rows = [
        (6, "lone", 4, 90.0),
        (7, "unplaced", 4, 90.0),
        (8, "unlisted", 4, 90.0),
    ]
    input_rows = [
        {
            "reading_id": reading_id,
            "sensor_id": sensor_id,
            "event_time": seconds and time_at(seconds),
            "value": value,
        }
        | ({"sensor_type": None} if sensor_id == "b" else {})
        for reading_id, sensor_id, seconds, value in (
            *resent_rows,
            *duplicate_rows,
            *null_rows,
            *isolated_rows,
            (9, "a", 65, 90.0),
        )
    ]
    sensors_df = make_sensors_df(
        spark,
        *((sensor_id, "hall") for sensor_id in "abccd"),
        ("lone", "roof"),
        ("unplaced", None)
    )
    with limits():
        context_df = join_alert_context(
            readings(spark, *input_rows), sensors_df, thresholds
        ).drop("sensor_id", "value")
    expected = [
        *(2 * [(1, "c", 2, 1.0, False, 1.0), (1, "d", None, None, None, 2.0)]),
        *((reading_id, None, None, None, None, None) for reading_id in (5, 5, 6, 7, 8)),
        (9, "b", 199, 199.0, False, 60.0),
    ]
    assert_rows_equal(context_df, expected)
