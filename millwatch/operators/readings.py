"""Common filters on readings, shared by most analyses."""

from __future__ import annotations

from pyspark.sql import DataFrame

from millwatch.functions.numeric import is_finite

# Sort key for a sensor's readings: event time, with arrival order as the tiebreaker.
EVENT_ORDER = ("event_time", "reading_id")


def filter_finite_readings(readings: DataFrame, *required_columns: str) -> DataFrame:
    """Return readings with a finite value and no nulls in ``required_columns``."""
    return readings.filter(
        " AND ".join(
            [is_finite("value"), *(f"{name} IS NOT NULL" for name in required_columns)]
        )
    )


def filter_labelled_anomalies(readings: DataFrame) -> DataFrame:
    """Return readings labelled as anomalies by the producer, regardless of the detector's output."""
    return readings.filter("is_anomaly")


def filter_normal_readings(readings: DataFrame) -> DataFrame:
    """Return readings that are not labelled as anomalies."""
    return readings.filter("is_anomaly IS NOT TRUE")
