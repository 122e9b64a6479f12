"""Deduplication of resent readings, by exact or rounded event time.

Both rules use aggregations rather than ranking windows, so any number of duplicates is combined before the shuffle.
``dedup_by_cycle`` applies them to every snapshot of a growing table at once.
Time is the first grouping key because it sorts faster than strings. Null sensor ids are treated as one sensor.
"""

from __future__ import annotations

from datetime import timedelta
from functools import reduce

from pyspark.sql import DataFrame

from millwatch.functions import exprs
from millwatch.functions.clock import MINUTE, SECOND, round_time
from millwatch.functions.numeric import finite

# If any minute has more readings than this, duplicates are pre-aggregated before partitioning by second to limit skew.
CROWDED_ROWS = 200_000


def union_batches(*batches: DataFrame) -> DataFrame:
    """Union batches by column name, filling missing columns with nulls."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), batches
    )


def dedup_exact(readings: DataFrame) -> DataFrame:
    """Keep the first arrival per sensor and timestamp, counting its ``copies`` and flagging ``conflicting`` values."""
    key = ("event_time", "sensor_id")
    other_cols = ", ".join(
        f"`{name}`"
        for name in readings.columns
        if name not in (*key, "copies", "conflicting")
    )
    return (
        readings.groupBy(*key)
        .agg(
            *exprs(
                f"min_by(struct({other_cols}), reading_id) AS kept",
                "count(*) AS copies",
                f"coalesce(min({finite('value')}) < max({finite('value')}), false) AS conflicting",
            )
        )
        .select(*key, "kept.*", "copies", "conflicting")
    )


def dedup_rounded(readings: DataFrame, step: timedelta = SECOND) -> DataFrame:
    """Keep the earliest reading per sensor and time rounded to ``step``, breaking ties by arrival order.

    That tie-break makes a preceding ``dedup_exact`` redundant.
    """
    other_cols = ", ".join(
        f"`{name}`" for name in readings.columns if name != "sensor_id"
    )
    return (
        readings.groupBy(*exprs(round_time("event_time", step), "sensor_id"))
        .agg(
            *exprs(
                f"min_by(struct({other_cols}), struct(event_time, reading_id)) AS kept"
            )
        )
        .select("sensor_id", "kept.*")
        .select(*readings.columns)
    )


def dedup_by_cycle(readings: DataFrame) -> DataFrame:
    """Sort readings by time and annotate them with the result of both dedup rules as of any arrival ``cycle``.

    A reading is the first for its sensor and timestamp until the cycle ``repeated_from``, and the earliest for its
    sensor and rounded second until ``replaced_from``; null means it is never superseded. Each row represents
    ``copies`` readings from its cycle. A single range shuffle both orders the readings and co-locates duplicates.
    """
    if (
        readings.groupBy(*exprs(round_time("event_time", MINUTE)))
        .count()
        .filter(f"count > {CROWDED_ROWS}")
        .isEmpty()
    ):
        with_counts = readings.selectExpr("*", "1L AS copies")
    else:
        key = ("event_time", "sensor_id", "cycle")
        other_cols = ", ".join(
            f"`{name}`" for name in readings.columns if name not in key
        )
        dedup_aggs = exprs(
            f"min_by(struct({other_cols}), reading_id) AS kept", "count(*) AS copies"
        )
        with_counts = (
            readings.groupBy(*key).agg(*dedup_aggs).select(*key, "kept.*", "copies")
        )
    rounded_time = round_time("event_time", SECOND)
    frame = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    return (
        with_counts.repartitionByRange(*exprs(rounded_time))
        .selectExpr("*", f"{rounded_time} AS _second")
        .selectExpr(
            "* EXCEPT (_second)",
            f"min(cycle) OVER (PARTITION BY _second, sensor_id, event_time ORDER BY reading_id {frame}) repeated_from",
            f"min(cycle) OVER (PARTITION BY _second, sensor_id ORDER BY event_time, reading_id {frame}) replaced_from",
        )
        .sortWithinPartitions("event_time", "reading_id")
    )
