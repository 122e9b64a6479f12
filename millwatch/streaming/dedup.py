"""Streaming deduplication of readings with bounded state."""

from __future__ import annotations

from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, collect_set, count_if, expr, struct, when

from millwatch.functions import exprs
from millwatch.functions.clock import DAY, HOUR, interval
from millwatch.sources.batches import BatchMetadata
from millwatch.sources.tables import ARRIVAL_ORDER, READINGS_SCHEMA
from millwatch.streaming.hourly import HourlyTable, hour_index_sql
from millwatch.streaming.job import StreamJob
from millwatch.workspace import cached, run_concurrently

_DEDUP_KEY = ("event_time", "sensor_id")
_DEDUP_KEY_SCHEMA = "event_time TIMESTAMP_NTZ, sensor_id STRING"


class Deduplicator(StreamJob):
    """Appends the first arrival per sensor and event time to ``passed``, and per-batch duplicate counts to ``resends``.

    Readings received more than ``max_delay`` after their event time go to ``too_late`` and are excluded from
    deduplication, so an hour is evicted from ``instants`` once any further duplicates would be late. The watermark is
    based on arrival time, so a sensor clock that runs ahead cannot expire state. Arrivals may lag by up to
    ``grace_period``. If out-of-order input is allowed, a reading that lags further and falls in an evicted hour also
    goes to ``too_late``.
    """

    order = ARRIVAL_ORDER

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        max_delay: timedelta = DAY,
        grace_period: timedelta = HOUR,
    ):
        super().__init__(spark, folder)
        self._max_delay = max_delay
        self._horizon = max_delay + grace_period
        self._progress = BatchMetadata(spark, f"{folder}/progress")
        self.instants = HourlyTable(
            spark, f"{folder}/instants", _DEDUP_KEY_SCHEMA, _DEDUP_KEY
        )
        self.passed = self.table("passed", READINGS_SCHEMA)
        self.too_late = self.table("too_late", READINGS_SCHEMA)
        self.resends = self.table("resends", f"{_DEDUP_KEY_SCHEMA}, dropped BIGINT")

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        watermark_hour = self._progress.get(batch_id - 1).get("first_hour", 0)
        # Timestamp arithmetic is slow, so cache the derived columns with the batch.
        flagged = batch.selectExpr(
            "*",
            f"received_at - event_time > {interval(self._max_delay)} AS _late",
            f"{hour_index_sql('event_time')} AS _hour",
        )
        is_late = col("_late")
        is_expired = col("_hour") < watermark_hour
        is_on_time = ~is_late & ~is_expired
        next_watermark_hour = expr(
            f"greatest({hour_index_sql(f'max(received_at) - {interval(self._horizon)}')}, {watermark_hour})"
        )
        with cached(flagged):
            out_of_order_count, watermark_hour, hours = flagged.agg(
                count_if(is_expired & ~is_late),
                next_watermark_hour,
                collect_set(when(is_on_time, col("_hour"))),
            ).first()
            if out_of_order_count:
                self.went_back(batch_id)
            on_time = flagged.filter(is_on_time).drop("_late", "_hour")
            write_late = partial(
                self.too_late.append, batch_id, flagged.filter(~is_on_time)
            )
            run_concurrently(
                self.spark,
                [
                    write_late,
                    partial(self._pass_new, on_time, batch_id, watermark_hour, hours),
                ],
            )
        self._progress.put(batch_id, {"first_hour": watermark_hour})

    def _pass_new(
        self, readings: DataFrame, batch_id: int, watermark_hour: int, hours: list[int]
    ) -> None:
        non_key_columns = ", ".join(
            name for name in readings.columns if name not in _DEDUP_KEY
        )
        first_arrival = f"min_by(struct({non_key_columns}), struct(received_at, reading_id)) AS first"
        deduped = (
            readings.groupBy(*_DEDUP_KEY)
            .agg(*exprs(first_arrival, "count(*) AS copies"))
            .select(*_DEDUP_KEY, "first.*", "copies")
        )
        join_key = struct(*_DEDUP_KEY).alias("instant")
        with cached(deduped):
            self.instants.add(
                batch_id, deduped, forget_before=watermark_hour, hours=hours
            )
            incoming = deduped.select("*", join_key)
            seen_keys = self.instants.read(batch_id - 1, hours).select(join_key)
            with cached(
                incoming.select("instant", "copies").join(seen_keys, "instant", "semi")
            ) as matched_keys:
                new_readings = incoming.join(matched_keys, "instant", "anti")
                duplicate_counts = new_readings.selectExpr(
                    *_DEDUP_KEY, "copies - 1 AS dropped"
                ).union(matched_keys.select("instant.*", "copies"))
                self.resends.append(batch_id, duplicate_counts.filter("dropped > 0"))
                # Spark now knows the actual size of `matched_keys`, and reshuffles the full rows only if it is large.
                self.passed.append(batch_id, new_readings)
