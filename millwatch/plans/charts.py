"""Queries that build chart data: time series, distributions and correlations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from millwatch.operators import alignment, correlation, series
from millwatch.operators.distribution import HISTOGRAM_BINS, Distribution
from millwatch.sources.tables import read_table
from millwatch.workspace import materialize


def series_with_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sensor type's readings in event-time order, with labelled anomalies marked."""
    return series.build_series_with_anomalies(read_table(spark, data_dir, "readings"))


def series_envelope(spark: SparkSession, data_dir: str) -> DataFrame:
    """Downsample each sensor type's series to 15-minute buckets, keeping the min and max to preserve spikes."""
    return series.downsample_series(read_table(spark, data_dir, "readings"))


def chart_sample(spark: SparkSession, data_dir: str, size: int = 600) -> DataFrame:
    """Draw an unbiased, reproducible sample of each sensor type, small enough to plot."""
    return series.sample_for_chart(read_table(spark, data_dir, "readings"), size)


def value_histogram(
    spark: SparkSession, data_dir: str, bins: int = HISTOGRAM_BINS
) -> DataFrame:
    """Compute an equal-width histogram per sensor type, with mean and median markers."""
    return Distribution(read_table(spark, data_dir, "readings")).histogram(bins)


def box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute box plot statistics per sensor type: quartiles, whiskers and outlier counts."""
    return Distribution(read_table(spark, data_dir, "readings")).box_plot()


def box_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the readings outside their sensor type's IQR fences."""
    readings = read_table(spark, data_dir, "readings").select(
        "reading_id", "sensor_type", "value", "is_anomaly"
    )
    return Distribution(readings).outliers()


def interpolate_to_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample each sensor to a one-second grid, linearly interpolating gaps of up to ten seconds."""
    return alignment.interpolate_to_grid(read_table(spark, data_dir, "readings"))


def minute_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean value per minute and sensor type."""
    return correlation.minute_means(read_table(spark, data_dir, "readings"))


def dense_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag the sensor types that have data in enough minutes to compute correlations."""
    return correlation.type_density(materialize(minute_means(spark, data_dir)))


def type_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the correlation matrix of the dense sensor types from their per-minute means."""
    return correlation.type_correlation(materialize(minute_means(spark, data_dir)))


def first_pair_scatter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return scatter plot points for the first two dense sensor types."""
    return correlation.first_pair_scatter(materialize(minute_means(spark, data_dir)))


def sensor_pair_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations between sensors at the same location, excluding labelled anomalies."""
    readings = read_table(spark, data_dir, "readings")
    sensors = read_table(spark, data_dir, "sensors")
    return correlation.sensor_correlation(readings, sensors)


def correlated_sensor_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components of correlated sensors to identify those monitoring the same process."""
    readings = read_table(spark, data_dir, "readings")
    sensors = read_table(spark, data_dir, "sensors")
    return correlation.find_correlated_groups(readings, sensors)
