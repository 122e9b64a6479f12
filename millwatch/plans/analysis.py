"""Queries for descriptive statistics and anomaly patterns."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from millwatch.jobs.report import analyse_log
from millwatch.operators import patterns, sketches
from millwatch.operators.clipping import compute_normal_ranges
from millwatch.operators.distribution import STATISTICS, Distribution
from millwatch.sources.tables import (
    DEFAULT_THRESHOLDS,
    read_log,
    read_table,
    write_table,
)
from millwatch.workspace import new_folder


def analysis_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Analyse the raw log, write the export, report and chart tables, and return the summary per sensor type."""
    return analyse_log(
        read_log(spark, data_dir, "raw_messages"), new_folder(spark, "analysis")
    )


def dataset_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the readings in one row: count, time range, sensors, types, locations and anomaly rate."""
    return patterns.overview(read_table(spark, data_dir, "readings"))


def describe_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact descriptive statistics per sensor type."""
    distribution = Distribution(read_table(spark, data_dir, "readings"), "sensor_type")
    return distribution.describe().select("sensor_type", "readings", *STATISTICS)


def describe_by_sensor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact descriptive statistics and the anomaly rate per sensor."""
    distribution = Distribution(read_table(spark, data_dir, "readings"), "sensor_id")
    return distribution.describe().select(
        "sensor_id", "readings", "anomalies", "anomaly_pct", *STATISTICS
    )


def anomaly_share_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank sensor types by their share of the labelled anomalies."""
    return patterns.anomaly_shares(read_table(spark, data_dir, "readings"))


def anomalies_by_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count labelled anomalies per location."""
    return patterns.count_anomalies_by(
        read_table(spark, data_dir, "readings"), "location"
    )


def anomalies_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count labelled anomalies per hour of day."""
    return patterns.count_anomalies_by_hour(read_table(spark, data_dir, "readings"))


def anomaly_value_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count, mean, minimum and maximum of labelled anomalies per sensor type."""
    return patterns.anomaly_values(read_table(spark, data_dir, "readings"))


def hourly_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count, mean and maximum of the values per sensor type and hour of day."""
    return patterns.hourly_stats(read_table(spark, data_dir, "readings"))


def hourly_average_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot the mean value per hour of day into one column per monitored sensor type."""
    return patterns.pivot_hourly_means(
        hourly_stats(spark, data_dir), sorted(DEFAULT_THRESHOLDS)
    )


def peak_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the hour of day with the highest mean and the hour with the most values, per sensor type."""
    return patterns.peak_hours(hourly_stats(spark, data_dir))


def quartiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quartiles per sensor type in a single pass with bounded memory."""
    return sketches.estimate_quartiles(read_table(spark, data_dir, "readings"))


def weekly_percentiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write daily quantile sketches per sensor type and estimate rolling seven-day percentiles from them alone."""
    daily_sketches = sketches.daily_sketches(read_table(spark, data_dir, "readings"))
    return sketches.estimate_rolling_percentiles(
        write_table(daily_sketches, new_folder(spark, "percentiles"), "daily_sketches")
    )


def normal_range_clipping(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each sensor's normal range by iterative sigma clipping, without using labels."""
    return compute_normal_ranges(read_table(spark, data_dir, "readings"))
