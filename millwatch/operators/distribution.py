"""Exact value statistics: moments, quartiles, histograms and box plots.

Spark's exact ``percentile`` holds all distinct values of a group in one task's memory. This module instead aggregates
the readings into counts per distinct value in a single scan, then derives quartiles from the cumulative counts, which
are computed across as many tasks as the group needs.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame

from millwatch.functions import exprs
from millwatch.functions.numeric import TOLERANCE, bin_index, bin_range, finite, percent
from millwatch.operators.lookup import lookup
from millwatch.operators.ordered import OrderedGroups
from millwatch.operators.readings import filter_finite_readings
from millwatch.workspace import materialize, coalesce_if_small

QUARTILES = {"q1": 0.25, "median_value": 0.5, "q3": 0.75}
STATISTICS = ("mean_value", "std_value", "min_value", *QUARTILES, "max_value")
HISTOGRAM_BINS = 30
# Interquartile range (IQR) multiplier for the box plot's outlier fences.
FENCE_FACTOR = 1.5

_IS_LOW_OUTLIER = f"low_fence - value > {TOLERANCE}"
_IS_HIGH_OUTLIER = f"value - high_fence > {TOLERANCE}"


class Distribution:
    """Value distribution of ``readings`` per non-null ``key``. Statistics ignore null, NaN and infinite values."""

    def __init__(self, readings: DataFrame, key: str = "sensor_type"):
        self.key = key
        self._readings = readings
        value_counts = (
            readings.filter(f"{key} IS NOT NULL")
            .groupBy(*exprs(key, f"{finite('value')} AS value"))
            .agg(*exprs("count(*) AS readings", "count_if(is_anomaly) AS anomalies"))
        )
        self._counts = coalesce_if_small(materialize(value_counts))

    def describe(self) -> DataFrame:
        """Return ``readings`` (total row count), ``value_count``, anomaly metrics and ``STATISTICS`` per key."""
        weighted = self._counts.selectExpr(
            "*", "IF(value IS NULL, 0L, readings) AS weight"
        )
        cumulative_counts = OrderedGroups(weighted, [self.key], ["value"]).cumulative(
            running={"at_or_below": ("sum", "weight")},
            overall={
                "total": ("sum", "weight"),
                "value_sum": ("sum", "value * weight"),
            },
        )
        sum_of_squares = "sum(weight * pow(value - try_divide(value_sum, total), 2))"
        variance = f"try_divide(IF(min(value) = max(value), 0D, {sum_of_squares}), max(total) - 1)"
        return cumulative_counts.groupBy(self.key).agg(
            *exprs(
                "sum(readings) AS readings",
                "max(total) AS value_count",
                "sum(anomalies) AS anomalies",
                f"{percent('sum(anomalies)', 'sum(readings)')} AS anomaly_pct",
                "try_divide(max(value_sum), max(total)) AS mean_value",
                f"sqrt({variance}) AS std_value",
                "min(value) AS min_value",
                *(
                    f"{quantile(probability)} AS {name}"
                    for name, probability in QUARTILES.items()
                ),
                "max(value) AS max_value",
            )
        )

    @cached_property
    def summary(self) -> DataFrame:
        """The result of ``describe``, materialized once and shared by all charts."""
        return materialize(self.describe())

    def histogram(self, num_bins: int = HISTOGRAM_BINS) -> DataFrame:
        """Return ``num_bins`` equal-width bins per key, including empty bins, with the key's mean and median."""
        low, high = bin_range("min_value", "max_value")
        bin_ranges = self.summary.selectExpr(
            self.key, f"{low} AS low", f"{high} AS high", "mean_value", "median_value"
        )
        return (
            lookup(
                self._counts.filter("value IS NOT NULL"),
                bin_ranges,
                self.key,
                how="inner",
            )
            .groupBy(
                *bin_ranges.columns,
                *exprs(f"{bin_index('value', 'low', 'high', num_bins)} AS bin_index"),
            )
            .agg(*exprs("sum(readings) AS readings"))
            .groupBy(*bin_ranges.columns)
            .agg(
                *exprs(
                    "map_from_entries(collect_list(struct(bin_index, readings))) AS filled_bins"
                )
            )
            .selectExpr("*", f"explode(sequence(0, {num_bins - 1})) AS bin_index")
            .selectExpr(
                self.key,
                "bin_index",
                f"low + bin_index * (high - low) / {num_bins} AS bin_low",
                f"low + (bin_index + 1) * (high - low) / {num_bins} AS bin_high",
                "coalesce(try_element_at(filled_bins, bin_index), 0L) AS readings",
                "mean_value AS type_mean",
                "median_value AS type_median",
            )
        )

    def box_plot(self) -> DataFrame:
        """Return quartiles, whiskers (the extreme values within the fences) and low/high outlier counts per key."""
        inlier_filter = f"FILTER (WHERE NOT ({_IS_LOW_OUTLIER} OR {_IS_HIGH_OUTLIER}))"
        return (
            lookup(
                self._counts.filter("value IS NOT NULL"),
                self._fences,
                self.key,
                how="inner",
            )
            .groupBy(self.key)
            .agg(
                *exprs(
                    "sum(readings) AS value_count",
                    f"least(min(value) {inlier_filter}, min(q1)) AS whisker_low",
                    *(f"min({name}) AS {name}" for name in QUARTILES),
                    f"greatest(max(value) {inlier_filter}, min(q3)) AS whisker_high",
                    f"sum(IF({_IS_LOW_OUTLIER}, readings, 0L)) AS low_outliers",
                    f"sum(IF({_IS_HIGH_OUTLIER}, readings, 0L)) AS high_outliers",
                )
            )
        )

    def outliers(self) -> DataFrame:
        """Return the readings outside the fences, with their ``side`` and the ``fence`` they crossed."""
        return (
            lookup(
                filter_finite_readings(self._readings, self.key),
                self._fences,
                self.key,
                how="inner",
            )
            .filter(f"{_IS_LOW_OUTLIER} OR {_IS_HIGH_OUTLIER}")
            .selectExpr(
                *self._readings.columns,
                f"IF({_IS_LOW_OUTLIER}, 'low', 'high') AS side",
                f"IF({_IS_LOW_OUTLIER}, low_fence, high_fence) AS fence",
            )
        )

    @cached_property
    def _fences(self) -> DataFrame:
        fence_offset = f"{FENCE_FACTOR}D * (q3 - q1)"
        return self.summary.selectExpr(
            self.key,
            *QUARTILES,
            f"q1 - {fence_offset} AS low_fence",
            f"q3 + {fence_offset} AS high_fence",
        )


def quantile(
    probability: float,
    cumulative_column: str = "at_or_below",
    total_column: str = "total",
) -> str:
    """Build a SQL aggregate that computes a quantile by linear interpolation between the two closest ranks."""
    rank = f"({total_column} - 1) * {probability}D"
    lower, upper = (
        f"min(IF({cumulative_column} > {round_fn}({rank}), value, NULL))"
        for round_fn in ("floor", "ceil")
    )
    return f"{lower} + ({upper} - {lower}) * max({rank} - floor({rank}))"
