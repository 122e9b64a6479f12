"""Queries on the alert log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from millwatch.operators import alerts
from millwatch.sources.tables import ARRIVAL_ORDER, read_log, stream_table
from millwatch.streaming.alerts import (
    AlertCounter,
    AlertThrottle,
    IncidentTracker,
    Notifier,
)
from millwatch.workspace import new_folder


def alert_notices_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the alert log through the notifier and return one human-readable notification per alert."""
    notifier = Notifier(spark, new_folder(spark, "notifier"))
    notifier.catch_up(stream_table(spark, data_dir, "alert_messages", ARRIVAL_ORDER))
    return notifier.notices.read().drop("received_at")


def alert_counts_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the alert log and count alerts per location in one-hour windows sliding every 15 minutes."""
    counter = AlertCounter(spark, new_folder(spark, "alert-counts"))
    counter.catch_up(stream_table(spark, data_dir, "alert_messages", ARRIVAL_ORDER))
    return counter.counts.read()


def alert_throttle_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the alert log and return each alert's throttle decision, with a 5-minute cooldown per sensor and level."""
    throttle = AlertThrottle(spark, new_folder(spark, "throttle"))
    throttle.catch_up(stream_table(spark, data_dir, "alert_messages", throttle.order))
    return throttle.decisions.read().drop("received_at")


def alert_incidents_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the alert log and sessionize alerts into incidents by location, recording the first sensor to alert."""
    tracker = IncidentTracker(spark, new_folder(spark, "incidents"))
    tracker.catch_up(stream_table(spark, data_dir, "alert_messages", ARRIVAL_ORDER))
    return tracker.incidents()


def top_alerting_sensors(
    spark: SparkSession, data_dir: str, top: int = 10
) -> DataFrame:
    """Return the ``top`` sensors by alert count for each day."""
    return alerts.top_alerting_sensors(
        alerts.parse_alerts(read_log(spark, data_dir, "alert_messages")), top
    )
