"""Approximate quantiles using bounded-size sketches."""

from __future__ import annotations

from pyspark.sql import DataFrame

from millwatch.functions import exprs
from millwatch.operators.distribution import QUARTILES
from millwatch.operators.readings import filter_finite_readings

DAILY_SKETCHES_SCHEMA = (
    "sensor_type STRING, event_day DATE, value_count BIGINT, sketch BINARY"
)
PERCENTILES = {"p50": 0.5, "p95": 0.95, "p99": 0.99}

# A KLL sketch of this size retains about 6000 values and has a rank error of about 0.15%.
_SKETCH_SIZE = 2048


def estimate_quartiles(readings: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Estimate quartiles per sensor type in one pass, with a rank error of about ``1 / accuracy``.

    The count, min and max are exact.
    """
    estimates = f"percentile_approx(value, array({', '.join(map(str, QUARTILES.values()))}), {accuracy})"
    return (
        filter_finite_readings(readings, "sensor_type")
        .groupBy("sensor_type")
        .agg(
            *exprs(
                "count(*) AS value_count",
                "min(value) AS min_value",
                *(
                    f"{estimates}[{index}] AS {name}"
                    for index, name in enumerate(QUARTILES)
                ),
                "max(value) AS max_value",
            )
        )
    )


def daily_sketches(readings: DataFrame) -> DataFrame:
    """Build a mergeable KLL sketch per sensor type and day, small enough to retain after the raw readings expire."""
    return (
        filter_finite_readings(readings, "sensor_type")
        .groupBy(*exprs("sensor_type", "to_date(event_time) AS event_day"))
        .agg(
            *exprs(
                "count(*) AS value_count",
                f"kll_sketch_agg_double(value, {_SKETCH_SIZE}) AS sketch",
            )
        )
    )


def estimate_rolling_percentiles(
    sketches: DataFrame, window_days: int = 7
) -> DataFrame:
    """Estimate ``PERCENTILES`` for each sensor type and day in ``daily_sketches``.

    Each estimate covers the ``window_days`` calendar days ending on that day.
    """
    quantiles = ", ".join(f"{quantile}D" for quantile in PERCENTILES.values())
    merged_sketch = f"kll_merge_agg_double(sketch, {_SKETCH_SIZE})"
    return (
        sketches.selectExpr(
            "*",
            f"explode(sequence(event_day, date_add(event_day, {window_days - 1}))) AS end_day",
        )
        .groupBy("sensor_type", "end_day")
        .agg(
            *exprs(
                "sum(value_count) AS value_count",
                f"kll_sketch_get_quantile_double({merged_sketch}, array({quantiles})) AS found",
                "max(event_day) AS last_day",
            )
        )
        .filter("last_day = end_day")
        .selectExpr(
            "sensor_type",
            "end_day",
            "value_count",
            *(f"found[{index}] AS {name}" for index, name in enumerate(PERCENTILES)),
        )
    )
