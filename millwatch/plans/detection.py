"""Queries that apply thresholds to readings and evaluate detection performance."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from millwatch.jobs.backfill import backfill_verdicts, rebuild_alerts
from millwatch.operators import alignment, detection, evaluation, features
from millwatch.plans import HISTORY_END
from millwatch.sources.store import PointStore
from millwatch.sources.tables import read_log, read_table, stream_table
from millwatch.streaming.detector import Detector
from millwatch.streaming.features import FeatureStream
from millwatch.streaming.store_writer import StoreWriter
from millwatch.streaming.system import MonitoringSystem
from millwatch.workspace import new_folder


def _load_readings_and_thresholds(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "readings"), read_table(
        spark, data_dir, "thresholds"
    )


def detect_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the raw log through the detector and return each published message with its alert level, if any."""
    detector = Detector(
        spark, new_folder(spark, "detector"), read_table(spark, data_dir, "thresholds")
    )
    detector.catch_up(stream_table(spark, data_dir, "raw_messages"))
    processed = detection.parse_published_verdicts(detector.processed.read())
    alert_levels = detection.parse_published_verdicts(detector.alerts.read()).select(
        "message_id", "alert_level"
    )
    enriched = processed.drop("alert_level").join(alert_levels, "message_id", "left")
    return enriched.select(*processed.drop("received_at").columns)


def monitoring_end_to_end(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the detector, store writer and notifier on the raw log and count each one's output per sensor type."""
    system = MonitoringSystem(
        spark,
        new_folder(spark, "monitoring"),
        read_table(spark, data_dir, "thresholds"),
    )
    system.catch_up(stream_table(spark, data_dir, "raw_messages"))
    return system.deliveries()


def operations_journal_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the detector and store writer on their logs and return their anomaly, error and progress journal entries."""
    detector = Detector(
        spark, new_folder(spark, "detector"), read_table(spark, data_dir, "thresholds")
    )
    writer = StoreWriter(
        spark,
        new_folder(spark, "writer"),
        PointStore(spark, new_folder(spark, "store")),
    )
    for job, log_table in ((detector, "raw_messages"), (writer, "processed_messages")):
        job.catch_up(stream_table(spark, data_dir, log_table, ["message_id"]))
    return detector.journal.read().unionByName(writer.journal.read())


def alert_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild alerts from the raw log as JSON, preserving all payload fields and adding a log line for each."""
    messages = read_log(spark, data_dir, "raw_messages")
    thresholds = read_table(spark, data_dir, "thresholds")
    return rebuild_alerts(messages, thresholds, new_folder(spark, "alerts"))


def detect_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the sensor type thresholds to all historical readings and write the detection results and alerts."""
    enriched = backfill_verdicts(
        *_load_readings_and_thresholds(spark, data_dir), new_folder(spark, "backfill")
    )
    return enriched.select(
        "reading_id", "threshold", "potential_anomaly", "alert_level"
    )


def registry_detect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate alerts using each sensor's registry thresholds, falling back to the sensor type threshold."""
    readings, thresholds = _load_readings_and_thresholds(spark, data_dir)
    return detection.find_registry_alerts(
        readings, read_table(spark, data_dir, "sensors"), thresholds
    )


def alert_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each sensor's runs of above-threshold readings, with their length, peak value and highest alert level."""
    return detection.find_alert_episodes(
        *_load_readings_and_thresholds(spark, data_dir)
    )


def alert_context(spark: SparkSession, data_dir: str) -> DataFrame:
    """As-of join each above-threshold reading to the latest readings of the other sensors at its location."""
    readings, thresholds = _load_readings_and_thresholds(spark, data_dir)
    return alignment.join_alert_context(
        readings, read_table(spark, data_dir, "sensors"), thresholds
    )


def sliding_features(
    spark: SparkSession, data_dir: str, window_size: int = features.WINDOW_SIZE
) -> DataFrame:
    """Compute features for each reading over a per-sensor sliding window in event-time order."""
    return features.compute_sliding_features(
        read_table(spark, data_dir, "readings"), window_size
    )


def sliding_features_stream(
    spark: SparkSession, data_dir: str, window_size: int = features.WINDOW_SIZE
) -> DataFrame:
    """Stream the readings and publish features for each over a per-sensor sliding window in arrival order."""
    job = FeatureStream(spark, new_folder(spark, "features"), window_size)
    job.catch_up(stream_table(spark, data_dir, "readings", job.order))
    return job.features.read().select(
        "reading_id", "sensor_id", *features.FEATURE_NAMES
    )


def rule_vs_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute precision, recall and F1 of the threshold rule against the labels, per sensor type."""
    return evaluation.evaluate_threshold_rule(
        *_load_readings_and_thresholds(spark, data_dir)
    )


def fault_detection_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the threshold rule's detection delay for each labelled fault, in readings and seconds."""
    return evaluation.compute_detection_delays(
        *_load_readings_and_thresholds(spark, data_dir)
    )


def moving_average_vs_rule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare how many labelled anomalies the moving-average signal and threshold rule detect, per sensor type."""
    return evaluation.compare_moving_average_to_rule(
        *_load_readings_and_thresholds(spark, data_dir)
    )


def tune_thresholds(
    spark: SparkSession, data_dir: str, train_before: datetime = HISTORY_END
) -> DataFrame:
    """Find the threshold that maximises F1 per sensor type and compare it with the current one on later readings."""
    return evaluation.tune_thresholds(
        *_load_readings_and_thresholds(spark, data_dir), train_before
    )
