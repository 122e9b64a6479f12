"""Alignment of irregular sensor time series: resampling to a regular grid, and as-of joins between sensors."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from millwatch.functions import exprs
from millwatch.functions.clock import (
    MINUTE,
    SECOND,
    floor_time,
    interval,
    seconds,
    steps_between,
)
from millwatch.operators.detection import apply_thresholds
from millwatch.operators.lookup import lookup
from millwatch.operators.ordered import WindowFrame, OrderedGroups
from millwatch.operators.readings import EVENT_ORDER, filter_finite_readings
from millwatch.workspace import materialize

# Readings are joined on location and a time bin of this size, so a large location does not skew the join.
_RANGE_JOIN_BIN_SIZE = 10 * SECOND


def interpolate_to_grid(
    readings: DataFrame, step: timedelta = SECOND, max_gap: timedelta = 10 * SECOND
) -> DataFrame:
    """Resample each sensor to multiples of ``step``, linearly interpolating only across gaps of at most ``max_gap``.

    If several finite values share a timestamp, the first to arrive is used.
    """
    by_timestamp = filter_finite_readings(readings, "sensor_id").groupBy(
        "sensor_id", "event_time"
    )
    points = _with_next_reading(
        by_timestamp.agg(*exprs("min_by(value, reading_id) AS value"))
    )
    end = f"IF(next_time - event_time <= {interval(max_gap)}, next_time, event_time)"
    fraction = (
        f"{seconds('grid_time - event_time')} / {seconds('next_time - event_time')}"
    )
    return (
        _explode_time_steps(points, "event_time", end, step, "grid_time")
        .filter(
            f"grid_time = event_time OR grid_time > event_time AND grid_time < {end}"
        )
        .selectExpr(
            "sensor_id",
            "grid_time",
            f"IF(grid_time = event_time, value, value + (next_value - value) * ({fraction})) AS value",
            "grid_time != event_time AS is_interpolated",
        )
    )


def join_alert_context(
    readings: DataFrame,
    sensors: DataFrame,
    thresholds: DataFrame,
    max_age: timedelta = MINUTE,
) -> DataFrame:
    """Join each over-threshold reading to the latest reading, at most ``max_age`` old, of every co-located sensor.

    If the neighbours also exceed their thresholds, the event is real; if not, the sensor may be faulty. An unmatched
    reading gets one row with null context. This as-of join matches on each reading's validity interval, so it produces
    no surplus rows to filter out. A neighbour reading without a reading id reports only its sensor and age.
    """
    values = filter_finite_readings(readings, "sensor_id").select(
        "reading_id", "sensor_id", "sensor_type", "event_time", "value"
    )
    enriched = lookup(
        apply_thresholds(values, thresholds),
        _get_sensor_locations(sensors),
        "sensor_id",
    )
    neighbours = enriched.filter("has_neighbours").select(
        *EVENT_ORDER, "value", "potential_anomaly", "sensor_id", "location"
    )
    # Only a sensor's last reading at each timestamp passes this filter, so no prior deduplication is needed.
    deduped = _with_next_reading(neighbours, EVENT_ORDER).filter(
        "next_time IS NULL OR next_time > event_time"
    )
    expiry = f"event_time + {interval(max_age)}"
    intervals = _explode_time_steps(
        deduped,
        "event_time",
        f"least(next_time, {expiry})",
        _RANGE_JOIN_BIN_SIZE,
        "slot",
    )
    alerts = enriched.filter("potential_anomaly").withColumn(
        "slot", expr(floor_time("event_time", _RANGE_JOIN_BIN_SIZE))
    )
    join_cond = f"""alert.location = near.location AND alert.slot = near.slot AND alert.sensor_id != near.sensor_id
        AND alert.event_time BETWEEN near.event_time AND near.{expiry}
        AND (alert.event_time < near.next_time) IS NOT FALSE"""
    return (
        alerts.alias("alert")
        .join(intervals.alias("near"), expr(join_cond), "left")
        .selectExpr(
            "alert.reading_id",
            "alert.sensor_id",
            "alert.value",
            "near.sensor_id AS neighbour_id",
            "near.reading_id AS neighbour_reading_id",
            "IF(near.reading_id IS NULL, NULL, near.value) AS neighbour_value",
            "IF(near.reading_id IS NULL, NULL, near.potential_anomaly) AS neighbour_over",
            f"{seconds('alert.event_time - near.event_time')} AS age_seconds",
        )
    )


def _get_sensor_locations(sensors: DataFrame) -> DataFrame:
    """Return each sensor's ``location`` and ``has_neighbours`` flag. Only sensors with neighbours provide context."""
    is_shared = "location IS NOT NULL AND count(*) OVER (PARTITION BY location) > 1"
    return sensors.selectExpr("sensor_id", "location", f"{is_shared} AS has_neighbours")


def _with_next_reading(
    df: DataFrame, order_by: Sequence[str] = ("event_time",)
) -> DataFrame:
    """Add the time and value of the sensor's next row, sorted by ``order_by``."""
    lead_frame = WindowFrame(
        1, 1, {"next_time": "first(event_time)", "next_value": "first(value)"}
    )
    return OrderedGroups(materialize(df), ["sensor_id"], order_by).sliding(lead_frame)


def _explode_time_steps(
    df: DataFrame, start: str, end: str, step: timedelta, output_col: str
) -> DataFrame:
    """Repeat each row for every multiple of ``step`` from ``start``, rounded down, up to ``end``."""
    grid_start = floor_time(start, step)
    exploded = df.selectExpr(
        "*",
        f"explode(sequence(0L, {steps_between(grid_start, end, step)})) AS {output_col}",
    )
    return exploded.withColumn(
        output_col, expr(f"{grid_start} + {output_col} * {interval(step)}")
    )
