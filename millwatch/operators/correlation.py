"""Correlation between sensor types and between individual sensors, based on their per-minute means."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from millwatch.functions import exprs
from millwatch.functions.clock import MINUTE, round_time
from millwatch.functions.numeric import TOLERANCE, bounded_correlation
from millwatch.operators.components import find_component_roots
from millwatch.operators.lookup import lookup
from millwatch.operators.pairs import compute_pairwise_correlations
from millwatch.operators.readings import filter_normal_readings, filter_finite_readings
from millwatch.workspace import materialize, coalesce_if_small

# A type is included in the correlation analysis if it has a mean in at least this fraction of all minutes.
MIN_DENSITY = 0.5
# Minimum overlap in minutes to compare two sensors, and minimum absolute correlation to link them.
MIN_SHARED_MINUTES = 5
MIN_CORRELATION_STRENGTH = 0.7


def minute_means(
    readings: DataFrame, key: str = "sensor_type", step: timedelta = MINUTE
) -> DataFrame:
    """Compute the mean value per ``key`` and event time, with times rounded half to even to ``step``."""
    return (
        filter_finite_readings(readings, key)
        .groupBy(*exprs(f"{round_time('event_time', step)} AS minute_time", key))
        .agg(*exprs("count(*) AS value_count", "avg(value) AS mean_value"))
    )


def type_density(means: DataFrame) -> DataFrame:
    """Count how many of the minutes in ``minute_means`` each type covers, and flag types that reach ``MIN_DENSITY``."""
    all_minutes = means.selectExpr("count(DISTINCT minute_time)").scalar()
    return (
        means.groupBy("sensor_type")
        .agg(*exprs("count(*) AS filled_minutes"))
        .withColumn("all_minutes", all_minutes)
        .selectExpr("*", f"filled_minutes >= {MIN_DENSITY} * all_minutes AS is_dense")
    )


def type_correlation(means: DataFrame) -> DataFrame:
    """Compute the full correlation matrix of the dense types in ``minute_means``; empty if there are fewer than two."""
    dense = coalesce_if_small(materialize(_dense_types(means)))
    if dense.count() < 2:
        dense = dense.filter("false")
    # Add a sentinel row with null time and value per type, so pairs with no overlap still appear in the result.
    series = lookup(means, dense, "sensor_type", how="semi").unionByName(
        dense, allowMissingColumns=True
    )
    left = series.selectExpr(
        "struct(minute_time) AS minute", "sensor_type AS type_a", "mean_value AS x"
    )
    has_variance = f"least(max(x) - min(x), max(y) - min(y)) >= {TOLERANCE}"
    pearson = bounded_correlation("covar_samp(x, y)", "stddev_samp(x) * stddev_samp(y)")
    return (
        left.join(left.toDF("minute", "type_b", "y"), "minute")
        .groupBy("type_a", "type_b")
        .agg(
            *exprs(
                "count(x) AS shared_minutes",
                f"IF({has_variance}, {pearson}, NULL) AS correlation",
            )
        )
    )


def first_pair_scatter(means: DataFrame) -> DataFrame:
    """Return scatter plot points from ``minute_means`` for the first two dense types in code point order."""
    names = [
        row.sensor_type for row in _dense_types(means).orderBy("sensor_type").head(2)
    ]
    axes = dict(zip("xy", names if len(names) == 2 else [None, None]))
    return (
        means.filter(col("sensor_type").isin(names))
        .groupBy("minute_time")
        .agg(
            *(
                lit(name).cast("string").alias(f"type_{axis}")
                for axis, name in axes.items()
            ),
            *(
                F.max(when(col("sensor_type") == name, col("mean_value"))).alias(
                    f"mean_{axis}"
                )
                for axis, name in axes.items()
            ),
        )
        .filter("mean_x IS NOT NULL AND mean_y IS NOT NULL")
    )


def _dense_types(means: DataFrame) -> DataFrame:
    return type_density(means).filter("is_dense").select("sensor_type")


def sensor_correlation(
    readings: DataFrame, sensors: DataFrame, min_overlap: int = MIN_SHARED_MINUTES
) -> DataFrame:
    """Correlate normal readings of sensors that share a registered location and at least ``min_overlap`` minutes."""
    locations = sensors.filter("location IS NOT NULL").select("sensor_id", "location")
    # After the aggregation a sensor has at most one row per minute, so this join has no hot key.
    means = minute_means(filter_normal_readings(readings), "sensor_id").join(
        locations, "sensor_id"
    )
    series = materialize(
        means.selectExpr(
            "location AS cohort", "sensor_id AS member", "minute_time", "mean_value"
        )
    )
    pairs = compute_pairwise_correlations(series).filter(
        f"shared_minutes >= {min_overlap}"
    )
    return pairs.selectExpr(
        "member_a AS sensor_a",
        "member_b AS sensor_b",
        "cohort AS location",
        "shared_minutes",
        "correlation",
    )


def find_correlated_groups(
    readings: DataFrame,
    sensors: DataFrame,
    min_strength: float = MIN_CORRELATION_STRENGTH,
) -> DataFrame:
    """Group sensors into connected components of strong ``sensor_correlation``, keyed by their smallest sensor id."""
    edges = sensor_correlation(readings, sensors).filter(
        F.abs("correlation") >= min_strength
    )
    roots = find_component_roots(edges.select("sensor_a", "sensor_b"))
    members = sensors.join(roots, col("sensor_id") == col("node"), "left").selectExpr(
        "sensor_id", "coalesce(root, sensor_id) AS group_id"
    )
    group_sizes = roots.groupBy(*exprs("root AS group_id")).agg(
        *exprs("count(*) + 1 AS group_size")
    )
    return lookup(members, group_sizes, "group_id").selectExpr(
        "sensor_id", "group_id", "coalesce(group_size, 1L) AS group_size"
    )
