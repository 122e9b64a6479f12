"""Aggregate readings by time, sensor type and location. All aggregations support partial (map-side) aggregation.

Functions that take ``readings`` also accept the output of ``digest``, so a report can compute them all from one scan.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from millwatch.functions import exprs
from millwatch.functions.numeric import TOLERANCE, finite, percent
from millwatch.operators.ordered import OrderedGroups
from millwatch.operators.readings import filter_labelled_anomalies
from millwatch.workspace import materialize, coalesce_if_small

_SUMMARY_KEY = ("sensor_id", "sensor_type", "location", "hour_of_day", "is_anomaly")
_TIME_RANGE_AGGS = ("min(first_time) AS first_time", "max(last_time) AS last_time")
_MIN_MAX_AGGS = ("min(min_value) AS min_value", "max(max_value) AS max_value")
_MEAN_AGG = "try_divide(sum(value_sum), sum(value_count)) AS mean_value"


def to_summary_rows(readings: DataFrame) -> DataFrame:
    """Project readings to the ``digest`` schema. Input that already has that schema is returned unchanged."""
    if "value_sum" in readings.columns:
        return readings
    return readings.selectExpr("*", "hour(event_time) AS hour_of_day").selectExpr(
        *_SUMMARY_KEY,
        "1L AS readings",
        f"bigint({finite('value')} IS NOT NULL) AS value_count",
        *(
            f"{finite('value')} AS {name}"
            for name in ("value_sum", "min_value", "max_value")
        ),
        *(f"event_time AS {name}" for name in ("first_time", "last_time")),
    )


def digest(readings: DataFrame) -> DataFrame:
    """Pre-aggregate counts, sums and min/max by sensor, type, location, hour of day and anomaly label.

    The output size does not grow with the time range.
    """
    sum_aggs = (
        f"sum({name}) AS {name}" for name in ("readings", "value_count", "value_sum")
    )
    return (
        to_summary_rows(readings)
        .groupBy(*_SUMMARY_KEY)
        .agg(*exprs(*sum_aggs, *_MIN_MAX_AGGS, *_TIME_RANGE_AGGS))
    )


def overview(readings: DataFrame) -> DataFrame:
    """Return a one-row summary of the reading count, time range, sensors, types, locations and anomaly rate."""
    count_aggs = (
        "sum(readings) AS readings",
        "sum(IF(is_anomaly, readings, 0L)) AS anomalies",
    )
    per_sensor = (
        to_summary_rows(readings)
        .groupBy("sensor_id", "sensor_type", "location")
        .agg(*exprs(*count_aggs, *_TIME_RANGE_AGGS))
    )
    return per_sensor.selectExpr(
        "coalesce(sum(readings), 0L) AS readings",
        *_TIME_RANGE_AGGS,
        "count(DISTINCT sensor_id) AS sensors",
        "CAST(size(collect_set(sensor_type)) AS BIGINT) AS type_count",
        "sort_array(collect_set(sensor_type)) AS sensor_types",
        "sort_array(collect_set(location)) AS locations",
        "coalesce(sum(anomalies), 0L) AS anomalies",
        f"{percent('sum(anomalies)', 'sum(readings)')} AS anomaly_pct",
    )


def compute_type_coverage(readings: DataFrame) -> DataFrame:
    """Return the distinct sensor count and the first and last event time for each sensor type."""
    return (
        _get_summary_rows_with_type(readings)
        .groupBy("sensor_type")
        .agg(*exprs("count(DISTINCT sensor_id) AS sensors", *_TIME_RANGE_AGGS))
    )


def count_anomalies_by(readings: DataFrame, *columns: str) -> DataFrame:
    """Count labelled anomalies grouped by ``columns``, excluding rows with a null in any of them."""
    anomalies = filter_labelled_anomalies(to_summary_rows(readings)).filter(
        " AND ".join(f"{name} IS NOT NULL" for name in columns)
    )
    return anomalies.groupBy(*columns).agg(*exprs("sum(readings) AS anomalies"))


def count_anomalies_by_hour(readings: DataFrame, fill: bool = False) -> DataFrame:
    """Count labelled anomalies by hour of day. ``fill`` zero-fills missing hours so a chart axis has all 24."""
    counts = count_anomalies_by(readings, "hour_of_day")
    if not fill:
        return counts
    return (
        counts.selectExpr(
            "map_from_entries(collect_list(struct(hour_of_day, anomalies))) AS counts"
        )
        .selectExpr("counts", "explode(sequence(0, 23)) AS hour_of_day")
        .selectExpr("hour_of_day", "coalesce(counts[hour_of_day], 0L) AS anomalies")
    )


def anomaly_shares(readings: DataFrame) -> DataFrame:
    """Return each sensor type's count and percentage of all labelled anomalies, ranked by descending count."""
    counts = materialize(
        count_anomalies_by(readings, "sensor_type").selectExpr(
            "*", "-anomalies AS rarity"
        )
    )
    ranked = OrderedGroups(
        coalesce_if_small(counts), [], ["rarity", "sensor_type"]
    ).cumulative(
        running={"position": ("sum", "1L")}, overall={"total": ("sum", "anomalies")}
    )
    return ranked.selectExpr(
        "sensor_type",
        "anomalies",
        f"{percent('anomalies', 'total')} AS share_pct",
        "CAST(position AS INT) AS frequency_rank",
    )


def anomaly_values(readings: DataFrame) -> DataFrame:
    """Return the count and the mean, min and max value of labelled anomalies for each sensor type."""
    aggs = exprs("sum(readings) AS anomalies", _MEAN_AGG, *_MIN_MAX_AGGS)
    return (
        filter_labelled_anomalies(_get_summary_rows_with_type(readings))
        .groupBy("sensor_type")
        .agg(*aggs)
    )


def hourly_stats(readings: DataFrame) -> DataFrame:
    """Return the count, mean and max of finite values by sensor type and hour of day."""
    aggs = exprs(
        "sum(value_count) AS value_count", _MEAN_AGG, "max(max_value) AS max_value"
    )
    return (
        _get_summary_rows_with_type(readings)
        .groupBy("sensor_type", "hour_of_day")
        .agg(*aggs)
    )


def _get_summary_rows_with_type(readings: DataFrame) -> DataFrame:
    return to_summary_rows(readings).filter("sensor_type IS NOT NULL")


def pivot_hourly_means(hourly: DataFrame, sensor_types: Sequence[str]) -> DataFrame:
    """Pivot the means from ``hourly_stats`` to one row per hour and one column for each of ``sensor_types``."""
    return (
        hourly.groupBy("hour_of_day")
        .pivot("sensor_type", list(sensor_types))
        .max("mean_value")
    )


def peak_hours(hourly: DataFrame) -> DataFrame:
    """Find the hours with the highest mean and the highest value count for each sensor type in ``hourly_stats``.

    Ties resolve to the earliest hour.
    """
    return (
        hourly.filter("value_count > 0")
        .selectExpr("*", "max(mean_value) OVER (PARTITION BY sensor_type) AS highest")
        .groupBy("sensor_type")
        .agg(
            *exprs(
                f"min(hour_of_day) FILTER (WHERE mean_value >= highest - {TOLERANCE}) AS peak_hour",
                "max(mean_value) AS peak_mean",
                "max_by(hour_of_day, struct(value_count, -hour_of_day)) AS busiest_hour",
                "max(value_count) AS busiest_count",
            )
        )
    )
