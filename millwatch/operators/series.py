"""Prepare data for time-series charts."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame

from millwatch.functions import exprs
from millwatch.functions.clock import MINUTE, floor_time
from millwatch.functions.numeric import finite
from millwatch.operators.lookup import lookup
from millwatch.operators.ordered import OrderedGroups, take_first_n_per_group
from millwatch.operators.readings import EVENT_ORDER, filter_finite_readings
from millwatch.workspace import materialize


def build_series_with_anomalies(
    readings: DataFrame, series_keys: Sequence[str] = ("sensor_type",)
) -> DataFrame:
    """Number each series' readings by event time and copy the values of labelled anomalies to ``anomaly_value``.

    Readings with a null sensor type are dropped.
    """
    rows = readings.filter("sensor_type IS NOT NULL").selectExpr(
        *series_keys, *EVENT_ORDER, f"{finite('value')} AS value", "is_anomaly"
    )
    numbered = OrderedGroups(rows, series_keys, EVENT_ORDER).cumulative(
        {"series_position": ("sum", "1L")}
    )
    return numbered.selectExpr(
        "reading_id",
        *series_keys,
        "series_position",
        "event_time",
        "value",
        "IF(is_anomaly, value, NULL) AS anomaly_value",
    )


def downsample_series(
    readings: DataFrame, bucket_size: timedelta = 15 * MINUTE
) -> DataFrame:
    """Downsample to the first, last, min and max value (OHLC) per sensor type and time bucket, preserving spikes."""
    return (
        filter_finite_readings(readings, "sensor_type")
        .groupBy(
            *exprs(
                f"{floor_time('event_time', bucket_size)} AS bucket_start",
                "sensor_type",
            )
        )
        .agg(
            *exprs(
                "count(*) AS readings",
                "count_if(is_anomaly) AS anomalies",
                "min_by(value, struct(event_time, reading_id)) AS open_value",
                "max_by(value, struct(event_time, reading_id)) AS close_value",
                "min(value) AS min_value",
                "min_by(event_time, struct(value, event_time)) AS min_at",
                "max(value) AS max_value",
                "min_by(event_time, struct(-value, event_time)) AS max_at",
            )
        )
        .selectExpr("sensor_type", "* EXCEPT (sensor_type)")
    )


def sample_per_group(
    readings: DataFrame, key: str, size: int, seed: int = 0
) -> DataFrame:
    """Sample ``size`` readings per non-null ``key`` (all of a smaller group), with the group size in ``group_rows``.

    The readings with the lowest id hashes are selected, so the sample is uniform and independent of row order.
    """
    group_sizes = materialize(
        readings.groupBy(key).agg(*exprs("count(*) AS group_rows"))
    )
    normalized_hash = f"xxhash64(reading_id, {seed}) / pow(2, 64) + 0.5D"
    # Pre-filter by hash to reduce the shuffle. With this margin, the chance of undersampling a group is below 1e-40.
    oversample_size = 2 * size + 200
    hashed = lookup(readings, group_sizes, key, how="inner").selectExpr(
        "*", f"{normalized_hash} AS _lot"
    )
    candidates = hashed.filter(f"_lot * group_rows <= {oversample_size}")
    return take_first_n_per_group(candidates, [key], ["_lot", "reading_id"], size).drop(
        "_lot"
    )


def sample_for_chart(readings: DataFrame, size: int = 600, seed: int = 0) -> DataFrame:
    """Return a deterministic sample stratified by sensor type. Each sampled row represents ``weight`` readings."""
    rows = filter_finite_readings(readings, "sensor_type").select(
        "reading_id", "sensor_type", "event_time", "value"
    )
    return sample_per_group(rows, "sensor_type", size, seed).selectExpr(
        *rows.columns, f"group_rows / least(group_rows, {size}) AS weight"
    )
