"""Per-sensor data quality checks for the feed."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame

from millwatch.functions import exprs
from millwatch.functions.clock import MINUTE, interval, seconds
from millwatch.functions.numeric import finite
from millwatch.operators.lookup import lookup
from millwatch.operators.ordered import WindowFrame, OrderedGroups
from millwatch.operators.readings import EVENT_ORDER, filter_finite_readings
from millwatch.workspace import materialize

# A sensor is considered stuck after this many consecutive identical values.
MIN_STUCK_RUN_LENGTH = 10


def compute_feed_quality(
    readings: DataFrame, late_threshold: timedelta = MINUTE
) -> DataFrame:
    """Count duplicate, missing-value, late, future-dated and out-of-order readings for each sensor."""
    rows = readings.filter("sensor_id IS NOT NULL").selectExpr(
        "sensor_id",
        "reading_id",
        "event_time",
        "received_at",
        f"{finite('value')} IS NULL AS valueless",
    )
    with_max_event_time = OrderedGroups(rows, ["sensor_id"], ["reading_id"]).cumulative(
        {"newest": ("max", "event_time")}
    )
    return with_max_event_time.groupBy("sensor_id").agg(
        *exprs(
            "count(*) AS readings",
            "count(*) - count(DISTINCT event_time) AS resends",
            "count_if(valueless) AS no_value",
            f"count_if(received_at - event_time > {interval(late_threshold)}) AS late",
            "count_if(received_at < event_time) AS clock_ahead",
            "count_if(event_time < newest) AS out_of_order",
            f"{seconds('max(received_at - event_time)')} AS max_delay_seconds",
        )
    )


def find_stuck_runs(
    readings: DataFrame, min_length: int = MIN_STUCK_RUN_LENGTH
) -> DataFrame:
    """Return one row per run of at least ``min_length`` identical values from a sensor, in event-time order.

    A stuck sensor stays within its limits, so threshold checks miss it. Missing values do not break a run.
    """
    if min_length < 2:
        raise ValueError(f"A run takes at least two readings, not {min_length}.")
    finite_readings = filter_finite_readings(readings, "sensor_id").select(
        "sensor_id", *EVENT_ORDER, "value"
    )
    windows = OrderedGroups(finite_readings, ["sensor_id"], EVENT_ORDER).sliding(
        WindowFrame(
            1 - min_length,
            0,
            {"recent": "collect_list(value)", "since": "first(event_time)"},
        ),
        WindowFrame(-min_length, -min_length, {"before": "first(value)"}),
    )
    # Filter to the few readings that end a full window of identical values before assigning run ids.
    stuck_readings = materialize(
        windows.filter(
            f"size(recent) = {min_length} AND array_min(recent) = array_max(recent)"
        ).selectExpr(
            *finite_readings.columns, "since", "IF(before = value, 0L, 1L) AS opens"
        )
    )
    return (
        OrderedGroups(stuck_readings, ["sensor_id"], EVENT_ORDER)
        .cumulative({"run": ("sum", "opens")})
        .groupBy("sensor_id", "run")
        .agg(
            *exprs(
                "max_by(reading_id, struct(event_time, reading_id)) AS last_reading_id",
                "min(since) AS started_at",
                "max(event_time) AS ended_at",
                f"count(*) + {min_length - 1} AS readings",
                "max(value) AS stuck_value",
            )
        )
        .drop("run")
    )


def check_registry_conformance(readings: DataFrame, sensors: DataFrame) -> DataFrame:
    """Return each sensor's status (active, silent or unlisted) and counts of readings that violate the registry."""
    registry = sensors.selectExpr(
        "sensor_id",
        "sensor_type AS listed_type",
        "unit AS listed_unit",
        "location AS listed_location",
        "nanvl(normal_low, NULL) AS normal_low",
        "nanvl(normal_high, NULL) AS normal_high",
    )
    observed = readings.filter("sensor_id IS NOT NULL").selectExpr(
        "reading_id",
        "sensor_id",
        "sensor_type",
        "unit",
        "location",
        f"{finite('value')} AS value",
    )
    checks = {
        "readings": "true",
        "wrong_type": "sensor_type != listed_type",
        "wrong_unit": "unit != listed_unit",
        "wrong_location": "location != listed_location",
        "below_range": "value < normal_low",
        "above_range": "value > normal_high",
    }
    counts = (
        lookup(observed, registry, "sensor_id")
        .groupBy("sensor_id")
        .agg(
            *exprs(
                *(
                    f"count_if({condition}) AS {name}"
                    for name, condition in checks.items()
                )
            )
        )
    )
    status = "CASE WHEN listed IS NULL THEN 'unlisted' WHEN readings IS NULL THEN 'silent' ELSE 'active' END"
    return counts.join(
        sensors.selectExpr("sensor_id", "true AS listed"), "sensor_id", "full"
    ).selectExpr(
        "sensor_id",
        f"{status} AS sensor_status",
        *(f"coalesce({name}, 0L) AS {name}" for name in checks),
    )
