"""Drift detection: gradual changes in sensor values that breach no threshold but make the baseline stale."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame

from millwatch.functions import exprs
from millwatch.functions.clock import timestamp
from millwatch.operators.distribution import quantile
from millwatch.operators.ordered import OrderedGroups
from millwatch.operators.readings import filter_normal_readings, filter_finite_readings
from millwatch.workspace import materialize

_PERIODS = ("history", "recent")


def compute_value_drift(readings: DataFrame, recent_start: datetime) -> DataFrame:
    """Return each sensor's count and median of normal values before and since ``recent_start``, and their ``drift``.

    ``drift`` is the exact Kolmogorov-Smirnov distance, from 0 to 1, or null if either period has no values. It is
    computed from cumulative counts per distinct value, so no task has to hold all of a sensor's values.
    """
    is_recent = f"event_time >= {timestamp(recent_start)}"
    value_counts = materialize(
        filter_finite_readings(filter_normal_readings(readings), "sensor_id")
        .groupBy("sensor_id", "value")
        .agg(
            *exprs(
                f"count_if(NOT {is_recent}) AS history",
                f"count_if({is_recent}) AS recent",
            )
        )
    )
    cumulative_counts = OrderedGroups(
        value_counts, ["sensor_id"], ["value"]
    ).cumulative(
        running={f"{period}_so_far": ("sum", period) for period in _PERIODS},
        overall={f"{period}_total": ("sum", period) for period in _PERIODS},
    )
    cdf_diff = " - ".join(
        f"try_divide({period}_so_far, {period}_total)" for period in _PERIODS
    )
    return cumulative_counts.groupBy("sensor_id").agg(
        *exprs(
            *(f"sum({period}) AS {period}_count" for period in _PERIODS),
            *(
                f"{quantile(0.5, f'{period}_so_far', f'{period}_total')} AS {period}_median"
                for period in _PERIODS
            ),
            f"max(abs({cdf_diff})) AS drift",
        )
    )
