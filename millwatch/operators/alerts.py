"""Downstream processing of published alerts: operator notices, rankings and counts."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame

from millwatch.functions import exprs, payload
from millwatch.functions.clock import floor_time, interval
from millwatch.functions.numeric import percent
from millwatch.operators.messages import (
    ENVELOPE_COLUMNS,
    UNKNOWN,
    decode_fields,
    validate_messages,
    add_raw_number_text,
)
from millwatch.operators.ordered import take_first_n_per_group

# The notice template, the payload keys that populate it, and the defaults for missing keys.
_NOTICE_TEMPLATE = r"Sensor: %s\nLocation: %s\nValue: %s %s\nLevel: %s\nTime: %s"
_NOTICE_KEYS = ("sensor_type", "location", "value", "unit", "alert_level", "timestamp")
_NOTICE_DEFAULTS = {"location": UNKNOWN, "alert_level": "'WARNING'"}

# The output schema of ``count_alerts_by_slot``, and the key and aggregates that merge its rows across batches.
SLOT_SCHEMA = """slot_start TIMESTAMP_NTZ, location STRING, sensor_id STRING, alerts BIGINT, critical_alerts BIGINT,
    opening STRUCT<received_at: TIMESTAMP_NTZ, message_id: BIGINT>, ended_at TIMESTAMP_NTZ"""
SLOT_KEY = ("slot_start", "location", "sensor_id")
_ALERT_SUMS = ("sum(alerts) AS alerts", "sum(critical_alerts) AS critical_alerts")
SLOT_AGGREGATES = (*_ALERT_SUMS, "min(opening) AS opening", "max(ended_at) AS ended_at")


def screen_notices(messages: DataFrame) -> DataFrame:
    """Validate alert messages and render each as a five-line ``notice`` that shows the fields as they were sent."""
    decoded = add_raw_number_text(decode_fields(messages, *_NOTICE_KEYS), *_NOTICE_KEYS)
    field_exprs = {
        key: payload.format_field(
            f"body.{key}", f"spelled.{key}", _NOTICE_DEFAULTS.get(key, "NULL")
        )
        for key in _NOTICE_KEYS
    }
    return validate_messages(
        decoded, [key for key in _NOTICE_KEYS if key not in _NOTICE_DEFAULTS]
    ).selectExpr(
        *ENVELOPE_COLUMNS,
        f"{field_exprs['alert_level']} AS alert_level",
        f"format_string('{_NOTICE_TEMPLATE}', {', '.join(field_exprs.values())}) AS notice",
    )


def parse_alerts(messages: DataFrame) -> DataFrame:
    """Parse alerts with a string sensor id, keeping redeliveries. Any level except exactly CRITICAL becomes WARNING."""
    return (
        decode_fields(messages, "sensor_id", "location", "alert_level")
        .filter(f"{payload.kind('body.sensor_id')} = 'string'")
        .selectExpr(
            "message_id",
            "received_at",
            f"{payload.text('body.sensor_id')} AS sensor_id",
            f"coalesce({payload.text('body.location')}, {UNKNOWN}) AS location",
            f"IF({payload.text('body.alert_level')} = 'CRITICAL', 'CRITICAL', 'WARNING') AS alert_level",
        )
    )


def top_alerting_sensors(alerts: DataFrame, top: int = 10) -> DataFrame:
    """Return each day's ``top`` sensors by alert count, with their share of the day's alerts."""
    counts = (
        alerts.selectExpr(
            "message_id",
            "to_date(received_at) AS alert_day",
            "sensor_id",
            "alert_level",
        )
        .distinct()
        .groupBy("alert_day", "sensor_id")
        .agg(
            *exprs(
                "count(*) AS alerts",
                "count_if(alert_level = 'CRITICAL') AS critical_alerts",
            )
        )
    )
    order_by = ["alerts DESC", "critical_alerts DESC", "sensor_id"]
    top_sensors = take_first_n_per_group(
        counts, ["alert_day"], order_by, top, "day_rank"
    )
    daily_totals = counts.groupBy("alert_day").agg(*exprs("sum(alerts) AS day_alerts"))
    return top_sensors.join(daily_totals, "alert_day").selectExpr(
        "alert_day",
        "day_rank",
        "sensor_id",
        "alerts",
        "critical_alerts",
        f"{percent('alerts', 'day_alerts')} AS share_pct",
    )


def count_alerts_by_slot(alerts: DataFrame, slot_size: timedelta) -> DataFrame:
    """Count alerts per time slot, location and sensor, recording the first alert and the time of the last."""
    return alerts.groupBy(
        *exprs(
            f"{floor_time('received_at', slot_size)} AS slot_start",
            "location",
            "sensor_id",
        )
    ).agg(
        *exprs(
            "count(*) AS alerts",
            "count_if(alert_level = 'CRITICAL') AS critical_alerts",
            "min(struct(received_at, message_id)) AS opening",
            "max(received_at) AS ended_at",
        )
    )


def count_alerts_by_sliding_window(
    slots: DataFrame, slot_size: timedelta, window_size: timedelta
) -> DataFrame:
    """Roll up ``count_alerts_by_slot`` to alerts and distinct sensors per location, in windows sliding by one slot."""
    window_start = f"slot_start - step * {interval(slot_size)} AS window_start"
    return (
        slots.selectExpr(
            "*", f"explode(sequence(0, {window_size // slot_size - 1})) AS step"
        )
        .groupBy(*exprs(window_start, "location"))
        .agg(*exprs(*_ALERT_SUMS, "count(DISTINCT sensor_id) AS sensors"))
    )


def assign_slots_to_incidents(slots: DataFrame, max_gap: timedelta) -> DataFrame:
    """Sessionize each location's slots into incidents, identified by their ``first_slot``.

    ``slots`` must come from ``count_alerts_by_slot`` with a slot size of ``max_gap``. Such a slot cannot span two
    incidents, so the window functions process one row per slot regardless of alert volume.
    """
    window_spec = "OVER (PARTITION BY location ORDER BY slot_start)"
    return (
        slots.groupBy("location", "slot_start")
        .agg(
            *exprs(
                "min(opening.received_at) AS started_at", "max(ended_at) AS ended_at"
            )
        )
        .selectExpr(
            "*",
            f"started_at - lag(ended_at) {window_spec} <= {interval(max_gap)} AS continues",
        )
        .selectExpr(
            "location",
            "slot_start",
            f"max(IF(continues, NULL, slot_start)) {window_spec} AS first_slot",
        )
    )


def aggregate_incidents(slots: DataFrame, assignments: DataFrame) -> DataFrame:
    """Aggregate ``slots`` to one row per incident, using the ``assignments`` from ``assign_slots_to_incidents``."""
    return (
        slots.join(assignments, ["location", "slot_start"])
        .groupBy("location", "first_slot")
        .agg(
            *exprs(
                "min(opening).message_id AS first_message_id",
                "min_by(sensor_id, opening) AS first_sensor_id",
                "min(opening).received_at AS started_at",
                "max(ended_at) AS ended_at",
                *_ALERT_SUMS,
                "count(DISTINCT sensor_id) AS sensors",
            )
        )
    )
