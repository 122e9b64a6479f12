"""Live analysis: summary statistics for each cycle of readings.

A cycle is a tumbling window over arrival time, not a trigger. No data arriving between triggers is lost, and the
statistics do not depend on micro-batch boundaries.
"""

from __future__ import annotations

import logging
from datetime import datetime, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from millwatch.functions import exprs
from millwatch.functions.clock import MINUTE, floor_time, timestamp
from millwatch.functions.numeric import bin_index, bin_range
from millwatch.operators.lookup import lookup
from millwatch.operators.messages import (
    to_readings,
    get_rejected_messages,
    validate_readings,
)
from millwatch.operators.readings import filter_finite_readings
from millwatch.operators.series import build_series_with_anomalies
from millwatch.sources.tables import REJECTS_SCHEMA
from millwatch.streaming.exports import SAVE_INTERVAL, Exporter
from millwatch.streaming.hourly import HourlyTable
from millwatch.streaming.job import StreamJob
from millwatch.workspace import cached, run_concurrently

log = logging.getLogger(__name__)

LIVE_BINS = 10

_CYCLE_TYPE_KEY = ("cycle_start", "sensor_type")
_CYCLE_TYPE_SCHEMA = "cycle_start TIMESTAMP_NTZ, sensor_type STRING"
_COUNTS_SCHEMA = f"{_CYCLE_TYPE_SCHEMA}, readings BIGINT, anomalies BIGINT"
_SUM_AGGS = ("sum(readings) AS readings", "sum(anomalies) AS anomalies")
_CYCLE_TOTALS_SCHEMA = """cycle_readings BIGINT, cycle_anomalies BIGINT, cycle_first_time TIMESTAMP_NTZ,
    cycle_last_time TIMESTAMP_NTZ"""


class LiveAnalyser(StreamJob):
    """Consumes the raw log and maintains ``cycles``: reading and anomaly counts per cycle and type, with cycle totals.

    Invalid messages go to ``quarantine``. Valid readings go to ``exporter``, which accumulates them and exports them
    every ``save_interval`` cycles; call ``exporter.finish()`` after the last run for the final export.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        cycle: timedelta = MINUTE,
        save_interval: int | None = SAVE_INTERVAL,
    ):
        super().__init__(spark, folder)
        self._cycle = cycle
        partials_schema = (
            f"{_COUNTS_SCHEMA}, first_time TIMESTAMP_NTZ, last_time TIMESTAMP_NTZ"
        )
        agg_exprs = [
            *_SUM_AGGS,
            "min(first_time) AS first_time",
            "max(last_time) AS last_time",
        ]
        self._partials = HourlyTable(
            spark, f"{folder}/partials", partials_schema, _CYCLE_TYPE_KEY, agg_exprs
        )
        self.cycles = self.upsert_table(
            "cycles", f"{_COUNTS_SCHEMA}, {_CYCLE_TOTALS_SCHEMA}", *_CYCLE_TYPE_KEY
        )
        self.quarantine = self.table("quarantine", REJECTS_SCHEMA)
        self.exporter = Exporter(spark, folder, cycle, save_interval)
        self.order = self.exporter.order

    def series(self, since: datetime | None = None) -> DataFrame:
        """Return the live chart's time series per sensor type, starting with the cycle that contains ``since``."""
        readings = self.exporter.accumulated.read()
        if since:
            readings = readings.filter(
                f"received_at >= {floor_time(timestamp(since), self._cycle)}"
            )
        return build_series_with_anomalies(
            readings.selectExpr("*", _cycle_start_sql(self._cycle)), _CYCLE_TYPE_KEY
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        return validate_readings(stream)

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        self.exporter.allow_disorder = self.allow_disorder
        with cached(batch):
            readings = to_readings(batch)
            self.exporter.write_batch(readings, batch_id)
            write_quarantine = partial(
                self.quarantine.append, batch_id, get_rejected_messages(batch)
            )
            run_concurrently(
                self.spark,
                [partial(self._update_cycles, readings, batch_id), write_quarantine],
            )

    def _update_cycles(self, readings: DataFrame, batch_id: int) -> None:
        with cached(self._count(readings)) as batch_counts:
            self.cycles.append(
                batch_id,
                _compute_cycle_statistics(
                    self._partials.merge(batch_id, batch_counts, ["cycle_start"])
                ),
            )
        self._log_newest_cycle(batch_id)

    def _log_newest_cycle(self, batch_id: int) -> None:
        if log.isEnabledFor(logging.INFO):
            totals = self.cycles.history([batch_id]).drop(
                "sensor_type", "readings", "anomalies", "batch_id"
            )
            for row in totals.orderBy("cycle_start", ascending=False).head(1):
                log.info("Cycle %s: %d readings, %d anomalies, stamped %s to %s", *row)

    def _count(self, readings: DataFrame) -> DataFrame:
        return readings.groupBy(
            *exprs(_cycle_start_sql(self._cycle), "sensor_type")
        ).agg(
            *exprs(
                "count(*) AS readings",
                "count_if(is_anomaly) AS anomalies",
                "min(event_time) AS first_time",
                "max(event_time) AS last_time",
            )
        )


def _cycle_start_sql(cycle: timedelta) -> str:
    return f"{floor_time('received_at', cycle)} AS cycle_start"


def _compute_cycle_statistics(partial_aggs: DataFrame) -> DataFrame:
    totals = partial_aggs.groupBy("cycle_start").agg(
        *exprs(
            "sum(readings) AS cycle_readings",
            "sum(anomalies) AS cycle_anomalies",
            "min(first_time) AS cycle_first_time",
            "max(last_time) AS cycle_last_time",
        )
    )
    return (
        partial_aggs.filter("sensor_type IS NOT NULL")
        .groupBy(*_CYCLE_TYPE_KEY)
        .agg(*exprs(*_SUM_AGGS))
        .join(totals, "cycle_start")
    )


class StreamingHistograms(StreamJob):
    """Consumes readings and maintains a histogram of values for each cycle and sensor type.

    Bin edges change as readings arrive, so the job stores counts per value and rebins the cycles each batch affects.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        cycle: timedelta = MINUTE,
        num_bins: int = LIVE_BINS,
    ):
        super().__init__(spark, folder)
        self._cycle, self._bins = cycle, num_bins
        counts_schema = f"{_CYCLE_TYPE_SCHEMA}, value DOUBLE, readings BIGINT"
        self._values = HourlyTable(
            spark,
            f"{folder}/values",
            counts_schema,
            [*_CYCLE_TYPE_KEY, "value"],
            _SUM_AGGS[:1],
        )
        bins_schema = "range_low DOUBLE, range_high DOUBLE, bins ARRAY<STRUCT<bin_index: INT, readings: BIGINT>>"
        self._histograms = self.upsert_table(
            "histograms", f"{_CYCLE_TYPE_SCHEMA}, {bins_schema}", *_CYCLE_TYPE_KEY
        )

    def histograms(self) -> DataFrame:
        """Return one row per cycle, sensor type and non-empty bin."""
        bins = self._histograms.read().selectExpr("*", "inline(bins)")
        return bins.select(
            *_CYCLE_TYPE_KEY, "bin_index", "range_low", "range_high", "readings"
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        return filter_finite_readings(stream, "sensor_type").selectExpr(
            _cycle_start_sql(self._cycle), "sensor_type", "value"
        )

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        with cached(
            batch.groupBy(*batch.columns).agg(*exprs("count(*) AS readings"))
        ) as batch_counts:
            counts = self._values.merge(batch_id, batch_counts, _CYCLE_TYPE_KEY)
            with cached(_compute_value_ranges(counts)) as ranges:
                self._histograms.append(
                    batch_id, _aggregate_bin_counts(counts, ranges, self._bins)
                )


def _compute_value_ranges(counts: DataFrame) -> DataFrame:
    low, high = bin_range("min(value)", "max(value)")
    return counts.groupBy(*_CYCLE_TYPE_KEY).agg(
        *exprs(f"{low} AS range_low", f"{high} AS range_high")
    )


def _aggregate_bin_counts(
    counts: DataFrame, ranges: DataFrame, num_bins: int
) -> DataFrame:
    return (
        lookup(counts, ranges, *_CYCLE_TYPE_KEY, how="inner")
        .groupBy(
            *ranges.columns,
            *exprs(
                f"{bin_index('value', 'range_low', 'range_high', num_bins)} AS bin_index"
            ),
        )
        .agg(*exprs("sum(readings) AS readings"))
        .groupBy(*ranges.columns)
        .agg(*exprs("sort_array(collect_list(struct(bin_index, readings))) AS bins"))
    )
