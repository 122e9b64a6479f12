"""Queries that parse the logs into clean readings and monitor the feed's data quality."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from millwatch.functions.clock import DAY
from millwatch.jobs import export, retention
from millwatch.jobs.intake import load_readings
from millwatch.operators import dedup, drift, messages, quality
from millwatch.plans import CAPTURE_END, HISTORY_END
from millwatch.sources.csv_files import read_csv
from millwatch.sources.tables import read_log, read_logs, read_table, stream_table
from millwatch.streaming.dedup import Deduplicator
from millwatch.streaming.silence import SilenceMonitor
from millwatch.workspace import new_folder


def parse_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the raw log into typed readings with calendar columns, quarantining invalid messages."""
    readings = load_readings(
        read_log(spark, data_dir, "raw_messages"), new_folder(spark, "intake")
    )
    return messages.add_calendar_columns(
        readings.drop("received_at")
    ).withColumnRenamed("reading_id", "message_id")


def fetch_bounded(
    spark: SparkSession,
    data_dir: str,
    since: datetime = CAPTURE_END - 7 * DAY,
    limit: int = 3000,
) -> DataFrame:
    """Preview the first ``limit`` readings in the raw log, starting at ``since``."""
    readings = messages.fetch_readings(
        read_table(spark, data_dir, "raw_messages"), since, limit
    )
    return readings.selectExpr(
        "reading_id AS message_id",
        "fetch_position",
        "event_time",
        "sensor_id",
        "sensor_type",
        "value",
    )


def payload_field_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the payload keys and JSON types observed in the three logs."""
    logs = read_logs(spark, data_dir)
    # Only the alert log contains redelivered messages, so only it needs deduplication.
    logs["alert_messages"] = logs["alert_messages"].drop("message_key").distinct()
    return messages.profile_payload_fields(logs)


def retention_sweep(
    spark: SparkSession, data_dir: str, now: datetime = CAPTURE_END
) -> DataFrame:
    """Write the unexpired rows of each log and count retained and expired rows per day."""
    return retention.sweep(
        read_logs(spark, data_dir), new_folder(spark, "retained"), now
    )


def dedup_exact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate by sensor and event time, keeping the first arrival with a copy count and a conflict flag."""
    columns = (
        "reading_id",
        "sensor_id",
        "event_time",
        "sensor_type",
        "value",
        "is_anomaly",
    )
    readings = read_table(spark, data_dir, "readings").select(*columns)
    return dedup.dedup_exact(readings).select(*columns, "copies", "conflicting")


def dedup_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the stream by sensor and event time, separating out readings more than a day late."""
    job = Deduplicator(spark, new_folder(spark, "dedup"))
    job.catch_up(stream_table(spark, data_dir, "readings", job.order))
    return job.passed.read().select(
        "reading_id", "sensor_id", "event_time", "sensor_type", "value"
    )


def export_clean_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the readings as time-ordered CSV, deduplicated by sensor and second, and read the export back."""
    output_dir = new_folder(spark, "export")
    export.export_clean_csv(
        read_table(spark, data_dir, "readings"), output_dir, "cleaned"
    )
    return read_csv(spark, output_dir, "cleaned")


def feed_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute data quality metrics per sensor: duplicates, missing values, and late or out-of-order readings."""
    return quality.compute_feed_quality(read_table(spark, data_dir, "readings"))


def stuck_sensor_runs(
    spark: SparkSession, data_dir: str, min_length: int = quality.MIN_STUCK_RUN_LENGTH
) -> DataFrame:
    """Find runs of identical consecutive values per sensor, a fault that thresholds cannot detect."""
    return quality.find_stuck_runs(read_table(spark, data_dir, "readings"), min_length)


def sensor_drift(
    spark: SparkSession, data_dir: str, recent_from: datetime = HISTORY_END
) -> DataFrame:
    """Measure the drift of each sensor's recent non-anomalous values from its historical baseline."""
    return drift.compute_value_drift(
        read_table(spark, data_dir, "readings"), recent_from
    )


def registry_conformance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report mismatches between the feed and the registry, per sensor."""
    return quality.check_registry_conformance(
        read_table(spark, data_dir, "readings"), read_table(spark, data_dir, "sensors")
    )


def sensor_silence_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the readings and record each sensor's reporting gaps longer than six hours."""
    monitor = SilenceMonitor(spark, new_folder(spark, "silence"))
    monitor.catch_up(stream_table(spark, data_dir, "readings", monitor.order))
    return monitor.silences.read()
