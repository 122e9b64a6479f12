"""Queries that run the live analysis and the dashboards over a stream."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from millwatch.functions.clock import HOUR, MINUTE
from millwatch.sources.tables import ARRIVAL_ORDER, read_table, stream_table
from millwatch.streaming.dashboards import (
    ActiveSensors,
    Dashboard,
    MinuteStats,
    SensorStates,
)
from millwatch.streaming.exports import SAVE_INTERVAL, Exporter
from millwatch.streaming.live import LiveAnalyser, StreamingHistograms
from millwatch.workspace import new_folder


def _run_live_analyser(
    spark: SparkSession, data_dir: str, cycle: timedelta = MINUTE
) -> LiveAnalyser:
    analyser = LiveAnalyser(spark, new_folder(spark, "live"), cycle, save_interval=None)
    analyser.catch_up(stream_table(spark, data_dir, "raw_messages", ARRIVAL_ORDER))
    return analyser


def _run_dashboard(
    dashboard: Dashboard, data_dir: str, order: tuple[str, ...] = ()
) -> DataFrame:
    dashboard.catch_up(stream_table(dashboard.spark, data_dir, "readings", order))
    return dashboard.board.read()


def live_analysis_stream(
    spark: SparkSession, data_dir: str, cycle: timedelta = MINUTE
) -> DataFrame:
    """Run the live analyser on the raw log and return reading and anomaly counts per cycle and sensor type."""
    return _run_live_analyser(spark, data_dir, cycle).cycles.read()


def live_cycle_series(
    spark: SparkSession, data_dir: str, cycle: timedelta = MINUTE
) -> DataFrame:
    """Run the live analyser on the raw log and return a time series per cycle and sensor type for plotting."""
    return _run_live_analyser(spark, data_dir, cycle).series()


def live_final_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the live analyser on the raw log, stop it, and read back its final CSV export."""
    exporter = _run_live_analyser(spark, data_dir).exporter
    return exporter.read_export(exporter.finish())


def live_periodic_exports(
    spark: SparkSession,
    data_dir: str,
    cycle: timedelta = 6 * HOUR,
    save_interval: int = SAVE_INTERVAL,
) -> DataFrame:
    """Stream readings to cumulative gzipped CSV exports, periodically and on shutdown, and return the export log."""
    exporter = Exporter(
        spark, new_folder(spark, "exports"), cycle, save_interval, compression="gzip"
    )
    exporter.catch_up_and_finish(
        stream_table(spark, data_dir, "readings", exporter.order)
    )
    return exporter.ledger().drop("export_name")


def live_histogram_stream(
    spark: SparkSession, data_dir: str, cycle: timedelta = MINUTE
) -> DataFrame:
    """Stream readings and maintain a 10-bin histogram per cycle and sensor type."""
    job = StreamingHistograms(spark, new_folder(spark, "histograms"), cycle)
    job.catch_up(stream_table(spark, data_dir, "readings", ARRIVAL_ORDER))
    return job.histograms()


def minute_stats_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream readings into per-minute aggregates by location and sensor type, updating them as late data arrives."""
    return _run_dashboard(
        MinuteStats(spark, new_folder(spark, "minutes")), data_dir, ARRIVAL_ORDER
    )


def sensor_state_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream readings into a dashboard table with each sensor's latest reading and alert state."""
    thresholds = read_table(spark, data_dir, "thresholds")
    return _run_dashboard(
        SensorStates(spark, new_folder(spark, "states"), thresholds), data_dir
    )


def active_sensors_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream readings into approximate distinct counts of active and anomalous sensors per day and sensor type."""
    return _run_dashboard(ActiveSensors(spark, new_folder(spark, "active")), data_dir)
