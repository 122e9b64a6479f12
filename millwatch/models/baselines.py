"""Per-sensor baselines for z-score outlier detection, which also covers sensor types with no configured limit."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from millwatch.functions import exprs
from millwatch.functions.numeric import TOLERANCE
from millwatch.operators.lookup import lookup
from millwatch.operators.readings import filter_normal_readings, filter_finite_readings
from millwatch.sources.tables import write_table

Z_SCORE_THRESHOLD = 3.0
MIN_VALUES = 10

_SCHEMA = "sensor_id STRING, baseline_mean DOUBLE, baseline_std DOUBLE"


def fit_baselines(history: DataFrame, folder: str) -> None:
    """Save the mean and standard deviation of each sensor's normal readings, unless they are too few or constant."""
    usable_expr = f"count(*) >= {MIN_VALUES} AND min(value) < max(value) AS usable"
    baselines = (
        filter_finite_readings(filter_normal_readings(history), "sensor_id")
        .groupBy("sensor_id")
        .agg(
            *exprs(
                "avg(value) AS baseline_mean",
                "stddev_samp(value) AS baseline_std",
                usable_expr,
            )
        )
    )
    write_table(baselines.filter("usable").drop("usable"), folder, "baselines")


def load_baselines(spark: SparkSession, folder: str) -> DataFrame:
    """Load the baselines saved by ``fit_baselines``."""
    return spark.read.schema(_SCHEMA).parquet(f"{folder}/baselines")


def find_baseline_outliers(
    readings: DataFrame, baselines: DataFrame, z_threshold: float = Z_SCORE_THRESHOLD
) -> DataFrame:
    """Return the batch or streaming readings whose absolute ``z_score`` exceeds ``z_threshold``."""
    values = filter_finite_readings(readings, "sensor_id").select(
        "reading_id", "sensor_id", "value"
    )
    return (
        lookup(values, baselines, "sensor_id", how="inner")
        .selectExpr("*", "try_divide(value - baseline_mean, baseline_std) AS z_score")
        .filter(f"abs(z_score) - {z_threshold} > {TOLERANCE}")
    )
