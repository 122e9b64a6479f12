"""Unsupervised estimation of each sensor's normal range by iterative outlier removal (sigma clipping)."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from millwatch.functions import exprs
from millwatch.functions.numeric import TOLERANCE
from millwatch.operators.lookup import lookup
from millwatch.operators.readings import filter_finite_readings
from millwatch.workspace import materialize

# A sensor with at most this many distinct values runs all of its passes in a single task.
TASK_VALUES = 100_000

_RANGES = {
    "sensor_id": "STRING",
    "rounds": "INT",
    "kept": "BIGINT",
    "removed": "BIGINT",
    "normal_low": "DOUBLE",
    "normal_high": "DOUBLE",
    "mean_value": "DOUBLE",
    "std_value": "DOUBLE",
}
_KEPT_STATISTICS = (
    "count(*) AS kept",
    "min(value) AS normal_low",
    "max(value) AS normal_high",
    "IF(min(value) = max(value), min(value), avg(value)) AS mean_value",
    "IF(count(*) > 1 AND min(value) = max(value), 0D, stddev_samp(value)) AS std_value",
)


def compute_normal_ranges(
    readings: DataFrame, num_sigmas: float = 3.0, max_passes: int = 10
) -> DataFrame:
    """Compute each sensor's normal range by clipping at ``num_sigmas`` until convergence or ``max_passes``.

    ``rounds`` counts the passes that removed values. Most sensors have low cardinality and are clipped in a single
    task from their value counts. High-cardinality sensors need one distributed aggregation per pass.
    """
    if num_sigmas < 1:
        raise ValueError("Clipping below one deviation could remove all values.")
    values = filter_finite_readings(readings, "sensor_id").select("sensor_id", "value")
    counts = materialize(
        values.groupBy("sensor_id", "value").agg(*exprs("count(*) AS weight"))
    )
    high_cardinality = (
        counts.groupBy("sensor_id")
        .count()
        .where(f"count > {TASK_VALUES}")
        .select("sensor_id")
    )
    if high_cardinality.isEmpty():
        return _sigma_clip_local(counts, num_sigmas, max_passes)
    high_cardinality = materialize(high_cardinality)
    return _sigma_clip_local(
        lookup(counts, high_cardinality, "sensor_id", how="anti"),
        num_sigmas,
        max_passes,
    ).unionByName(
        _sigma_clip_distributed(
            materialize(lookup(values, high_cardinality, "sensor_id", how="semi")),
            num_sigmas,
            max_passes,
        )
    )


def _sigma_clip_local(
    counts: DataFrame, num_sigmas: float, max_passes: int
) -> DataFrame:
    def clip(values: np.ndarray, weights: np.ndarray) -> tuple:
        total_count = weights.sum()
        for passes in range(max_passes + 1):
            inlier_count = weights.sum()
            mean = np.average(values, weights=weights) if len(values) > 1 else values[0]
            std = (
                np.sqrt(weights @ (values - mean) ** 2 / (inlier_count - 1))
                if inlier_count > 1
                else np.nan
            )
            is_outlier = np.abs(values - mean) - num_sigmas * std > TOLERANCE
            if passes == max_passes or not is_outlier.any():
                break
            values = values[~is_outlier]
            weights = weights[~is_outlier]
        return (
            passes,
            inlier_count,
            total_count - inlier_count,
            values[0],
            values[-1],
            mean,
            std,
        )

    def clip_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = [
                (sensor, *clip(values, weights))
                for sensor, values, weights in batch.itertuples(index=False)
            ]
            yield pd.DataFrame(rows, columns=list(_RANGES))

    return (
        counts.groupBy("sensor_id")
        .agg(*exprs("sort_array(collect_list(struct(value, weight))) AS counted"))
        .select("sensor_id", "counted.value", "counted.weight")
        .mapInPandas(
            clip_batches,
            ", ".join(f"{name} {data_type}" for name, data_type in _RANGES.items()),
        )
    )


def _sigma_clip_distributed(
    values: DataFrame, num_sigmas: float, max_passes: int
) -> DataFrame:
    """Clip with one aggregation per pass. Inliers always form an interval, so the state is one row per sensor."""
    initial_state = ("0 AS rounds", "count(*) AS total", "true AS shrinking")
    ranges = materialize(
        values.groupBy("sensor_id").agg(*exprs(*_KEPT_STATISTICS, *initial_state))
    )
    for _ in range(max_passes):
        active = ranges.where("shrinking").selectExpr(
            "sensor_id", "struct(*) AS before"
        )
        if active.isEmpty():
            break
        is_outlier = f"abs(value - before.mean_value) - {num_sigmas} * before.std_value > {TOLERANCE}"
        changed = "count(*) < max(before.kept)"
        next_state = (
            f"max(before.rounds) + int({changed}) AS rounds",
            "max(before.total) AS total",
            f"{changed} AS shrinking",
        )
        clipped = (
            lookup(values, active, "sensor_id", how="inner")
            .where(
                f"value BETWEEN before.normal_low AND before.normal_high AND ({is_outlier}) IS NOT TRUE"
            )
            .groupBy("sensor_id")
            .agg(*exprs(*_KEPT_STATISTICS, *next_state))
        )
        ranges = materialize(ranges.where("NOT shrinking").unionByName(clipped))
    return ranges.selectExpr("*", "total - kept AS removed").select(*_RANGES)
