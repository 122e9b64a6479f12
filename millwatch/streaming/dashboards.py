"""Dashboard tables maintained by streaming aggregations.

No watermark is set, so late readings always update their aggregate row and input order does not matter.
Each batch writes only the rows that changed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from millwatch.functions import exprs
from millwatch.functions.clock import MINUTE, floor_time
from millwatch.operators.detection import apply_thresholds
from millwatch.operators.patterns import to_summary_rows
from millwatch.operators.readings import filter_finite_readings
from millwatch.operators.sketches import (
    DAILY_SKETCHES_SCHEMA,
    daily_sketches,
    estimate_rolling_percentiles,
)
from millwatch.streaming.hourly import HourlyTable
from millwatch.streaming.job import StreamJob
from millwatch.workspace import cached

# 2^14 HyperLogLog registers: a standard error of 0.8 % in 16 KB, and exact counts for small sets.
_REGISTER_BITS = 14
_MINUTE_SCHEMA = "minute_start TIMESTAMP_NTZ, location STRING, sensor_type STRING, readings BIGINT, anomalies BIGINT"


class Dashboard(StreamJob):
    """Upserts the changed rows of an aggregation into ``board``."""

    output_mode = "update"
    schema: str
    key: tuple[str, ...]

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.board = self.upsert_table("board", self.schema, *self.key)

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        self.board.append(batch_id, batch)


class MinuteStats(Dashboard):
    """Computes counts and value statistics per event-time minute, location and sensor type.

    The number of minutes is unbounded, so running totals are kept in a table instead of the state store.
    """

    output_mode = "append"
    schema = f"{_MINUTE_SCHEMA}, mean_value DOUBLE, min_value DOUBLE, max_value DOUBLE"
    key = ("minute_start", "location", "sensor_type")

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        sum_exprs = [
            f"sum({name}) AS {name}"
            for name in ("readings", "anomalies", "value_count", "value_sum")
        ]
        self._totals = HourlyTable(
            spark,
            f"{folder}/totals",
            f"{_MINUTE_SCHEMA}, value_count BIGINT, value_sum DOUBLE, min_value DOUBLE, max_value DOUBLE",
            self.key,
            [*sum_exprs, "min(min_value) AS min_value", "max(max_value) AS max_value"],
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        summaries = to_summary_rows(stream.filter("sensor_type IS NOT NULL"))
        minute_expr = f"{floor_time('first_time', MINUTE)} AS minute_start"
        return summaries.selectExpr(
            "*", minute_expr, "IF(is_anomaly, 1L, 0L) AS anomalies"
        )

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        with cached(self._totals.fold(batch)) as updates:
            totals = self._totals.fold(self._totals.merge(batch_id, updates, self.key))
            self.board.append(
                batch_id,
                totals.selectExpr(
                    "*", "try_divide(value_sum, value_count) AS mean_value"
                ),
            )


class SensorStates(Dashboard):
    """Tracks each sensor's latest reading by event time, its state (OK, WARNING or CRITICAL) and its counts."""

    schema = """sensor_id STRING, reading_id BIGINT, event_time TIMESTAMP_NTZ, sensor_type STRING, value DOUBLE,
        sensor_state STRING, readings BIGINT, alerts BIGINT"""
    key = ("sensor_id",)

    def __init__(self, spark: SparkSession, folder: str, thresholds: DataFrame):
        super().__init__(spark, folder)
        self._thresholds = thresholds

    def prepare(self, stream: DataFrame) -> DataFrame:
        columns = "event_time, reading_id, sensor_type, value, coalesce(alert_level, 'OK') AS sensor_state"
        return (
            apply_thresholds(
                filter_finite_readings(stream, "sensor_id"), self._thresholds
            )
            .groupBy(*self.key)
            .agg(
                *exprs(
                    f"max(struct({columns})) AS latest",
                    "count(*) AS readings",
                    "count(alert_level) AS alerts",
                )
            )
            .select("sensor_id", "latest.*", "readings", "alerts")
        )


class ActiveSensors(Dashboard):
    """Estimates distinct counts of active sensors and sensors with a labelled anomaly, per day and sensor type."""

    schema = "event_day DATE, sensor_type STRING, readings BIGINT, active_sensors BIGINT, anomalous_sensors BIGINT"
    key = ("event_day", "sensor_type")

    def prepare(self, stream: DataFrame) -> DataFrame:
        def approx_count_distinct_sql(expr: str) -> str:
            return f"hll_sketch_estimate(hll_sketch_agg({expr}, {_REGISTER_BITS}))"

        return (
            stream.filter("sensor_id IS NOT NULL AND sensor_type IS NOT NULL")
            .selectExpr(
                "to_date(event_time) AS event_day",
                "sensor_type",
                "xxhash64(sensor_id) AS sensor",
                "is_anomaly",
            )
            .groupBy(*self.key)
            .agg(
                *exprs(
                    "count(*) AS readings",
                    f"{approx_count_distinct_sql('sensor')} AS active_sensors",
                    f"{approx_count_distinct_sql('IF(is_anomaly, sensor, NULL)')} AS anomalous_sensors",
                )
            )
        )


class DailySketches(Dashboard):
    """Maintains a compact sketch per sensor type and day, so percentiles can be estimated after the readings expire."""

    schema = DAILY_SKETCHES_SCHEMA
    key = ("sensor_type", "event_day")

    def prepare(self, stream: DataFrame) -> DataFrame:
        return daily_sketches(stream)

    def percentiles(self, days: int = 7) -> DataFrame:
        """Estimate percentiles per sensor type and day, over a rolling window of ``days`` ending on that day."""
        return estimate_rolling_percentiles(self.board.read(), days)
