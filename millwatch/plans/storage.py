"""Queries that write, maintain and read the point store."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from millwatch.functions.clock import timestamp
from millwatch.jobs import export, maintenance, report
from millwatch.jobs.rollup import DashboardRollup
from millwatch.operators import points
from millwatch.operators.messages import accepted, get_rejected_messages
from millwatch.plans import CAPTURE_END, HISTORY_END
from millwatch.sources.store import PointStore
from millwatch.sources.tables import read_log, read_table, stream_table, write_table
from millwatch.streaming.features import FeatureEnricher
from millwatch.streaming.store_writer import StoreWriter
from millwatch.workspace import new_folder


def _read_point_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "point_fields")


def _read_validated_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return points.screen_writes(read_log(spark, data_dir, "processed_messages"))


def _create_store(spark: SparkSession) -> PointStore:
    return PointStore(spark, new_folder(spark, "store"))


def store_points_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the processed log into an empty store and return the latest value of every field."""
    store = _create_store(spark)
    StoreWriter(spark, new_folder(spark, "writer"), store).catch_up(
        stream_table(spark, data_dir, "processed_messages")
    )
    return points.get_latest_fields(store.read()).select(
        *points.POINT_KEY, "field_name", "field_value"
    )


def writer_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine processed messages that fail the store writer's validation, with their rejection reasons."""
    quarantine = write_table(
        get_rejected_messages(_read_validated_log(spark, data_dir)),
        new_folder(spark, "writer"),
        "quarantine",
    )
    return quarantine.select("message_id", "reason", "missing_field", "payload")


def writer_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the store writer's counters after every 20 written points, plus its final totals."""
    return points.compute_writer_progress(_read_validated_log(spark, data_dir))


def writer_anomaly_warnings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the accepted messages that the detector flagged as potential anomalies."""
    anomalies = accepted(_read_validated_log(spark, data_dir)).filter(
        "potential_anomaly"
    )
    return anomalies.select("message_id", "sensor_id", "value", "unit")


def flatten_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the numeric entries of each accepted message's schemaless features into named fields."""
    return points.flatten_features(accepted(_read_validated_log(spark, data_dir)))


def enrich_features_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich the processed message stream with window features and return the feature fields the writer would store."""
    enricher = FeatureEnricher(spark, new_folder(spark, "enricher"))
    enricher.catch_up(
        stream_table(spark, data_dir, "processed_messages", enricher.order)
    )
    return points.flatten_features(
        accepted(points.screen_writes(enricher.enriched.read()))
    )


def replay_into_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the processed log and stored points into a new store and return the upsert outcome per point value."""
    log = read_log(spark, data_dir, "processed_messages")
    return maintenance.replay_log(
        log,
        _read_point_fields(spark, data_dir),
        _create_store(spark),
        new_folder(spark, "replay"),
    )


def compact_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the store to the latest value of each field and return the result."""
    store = _create_store(spark)
    maintenance.compact(_read_point_fields(spark, data_dir), store)
    return store.read().select(*points.FIELD_COLUMNS, "versions")


def backfill_store_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rewrite the store with backfilled window features and return all feature fields."""
    return maintenance.backfill_features(
        _read_point_fields(spark, data_dir), _create_store(spark)
    )


def rescore_stored_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rewrite the store with anomaly flags based on the current thresholds and return the changed points."""
    return maintenance.rescore(
        _read_point_fields(spark, data_dir),
        read_table(spark, data_dir, "thresholds"),
        _create_store(spark),
    )


def store_probe_last_hour(
    spark: SparkSession, data_dir: str, now: datetime = CAPTURE_END
) -> DataFrame:
    """Write a probe point as a health check and return it along with all fields from the last hour."""
    return maintenance.probe(
        _read_point_fields(spark, data_dir), _create_store(spark), now
    )


def recent_readings(
    spark: SparkSession,
    data_dir: str,
    now: datetime = CAPTURE_END,
    hours: int = 2,
    minutes: int = 30,
) -> DataFrame:
    """Return one row per stored point in the lookback window (one hour if ``hours`` and ``minutes`` are both 0)."""
    readings = report.select_readings(
        store=_read_point_fields(spark, data_dir), now=now, hours=hours, minutes=minutes
    )
    return readings.drop("reading_id")


def store_range_report(
    spark: SparkSession,
    data_dir: str,
    now: datetime = CAPTURE_END,
    hours: int = 72,
    minutes: int = 0,
) -> DataFrame:
    """Report summary statistics per sensor type for stored points in the lookback window."""
    output_dir = new_folder(spark, "report")
    return report.range_report(
        output_dir,
        store=_read_point_fields(spark, data_dir),
        now=now,
        hours=hours,
        minutes=minutes,
    )


def store_range_analysis(
    spark: SparkSession,
    data_dir: str,
    now: datetime = CAPTURE_END,
    hours: int = 72,
    minutes: int = 0,
) -> DataFrame:
    """Write all analysis tables for stored points in the lookback window and return their key metrics."""
    output_dir = new_folder(spark, "analysis")
    report.analyse_range(
        _read_point_fields(spark, data_dir), output_dir, now, hours, minutes
    )
    return report.key_figures(spark, output_dir)


def store_catch_up(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the store, ingest the processed log, and return the hourly rollup from before and after ingestion."""
    store = _create_store(spark)
    rollup = DashboardRollup(spark, new_folder(spark, "rollup"))

    def refresh_hourly_stats() -> DataFrame:
        rollup.catch_up(store)
        key_expr = "struct(period_start AS hour_start, location, sensor_type) AS cell"
        return (
            rollup.read()
            .filter("tier = 'hour'")
            .selectExpr(key_expr, "points", "mean_value", "min_value", "max_value")
        )

    maintenance.compact(_read_point_fields(spark, data_dir), store)
    stats_before = refresh_hourly_stats().selectExpr(
        "cell", "points AS points_before", "mean_value AS mean_before"
    )
    StoreWriter(spark, new_folder(spark, "writer"), store).catch_up(
        stream_table(spark, data_dir, "processed_messages")
    )
    joined = (
        refresh_hourly_stats()
        .join(stats_before, "cell", "left")
        .fillna({"points_before": 0})
    )
    return joined.selectExpr("cell.*", "* EXCEPT (cell)")


def dashboard_rollup(
    spark: SparkSession, data_dir: str, last_refresh: datetime = HISTORY_END
) -> DataFrame:
    """Build hourly and daily rollups as of ``last_refresh``, then refresh them incrementally with later writes."""
    fields = _read_point_fields(spark, data_dir)
    rollup = DashboardRollup(spark, new_folder(spark, "rollup"))
    rollup.refresh(fields.filter(f"written_at < {timestamp(last_refresh)}"))
    rollup.refresh(fields, written_since=last_refresh)
    return rollup.read()


def export_line_protocol(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the store's current contents as line protocol for a time-series database and read the export back."""
    return export.export_points(
        _read_point_fields(spark, data_dir), new_folder(spark, "lines")
    )
