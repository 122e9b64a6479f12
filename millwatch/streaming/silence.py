"""Detection of sensors that have stopped reporting, which value thresholds cannot catch."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from millwatch.functions import exprs
from millwatch.functions.clock import HOUR, floor_time, interval, seconds
from millwatch.sources.tables import ARRIVAL_ORDER
from millwatch.streaming.job import StreamJob
from millwatch.streaming.state import VersionedStateTable
from millwatch.workspace import cached

_SILENCES_SCHEMA = "sensor_id STRING, silent_from TIMESTAMP_NTZ, back_at TIMESTAMP_NTZ, silent_seconds DOUBLE"


class SilenceMonitor(StreamJob):
    """Records sensor reporting gaps longer than ``max_gap`` in ``silences``. Ongoing gaps have a null ``back_at``.

    The current time is the latest arrival across all sensors, so a historical replay matches the live run. Readings
    must arrive in ``received_at`` order. The state holds each sensor's last-seen timestamp.
    """

    order = ARRIVAL_ORDER

    def __init__(self, spark: SparkSession, folder: str, max_gap: timedelta = 6 * HOUR):
        super().__init__(spark, folder)
        self._max_gap = max_gap
        self._last_signs = VersionedStateTable(
            spark, f"{folder}/last_signs", "sensor_id STRING, received_at TIMESTAMP_NTZ"
        )
        self.silences = self.upsert_table(
            "silences", _SILENCES_SCHEMA, "sensor_id", "silent_from"
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        return stream.select("sensor_id", "received_at")

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        last_seen = self._last_signs.before(batch_id)
        if batch_id and self._contradicts(batch, last_seen):
            self.went_back(batch_id)
        # A bucket of length max_gap cannot contain a longer gap, so only its first and last arrivals are needed.
        buckets = (
            batch.unionByName(last_seen)
            .groupBy(
                *exprs(
                    "sensor_id", f"{floor_time('received_at', self._max_gap)} AS slot"
                )
            )
            .agg(
                *exprs(
                    "min(received_at) AS first_sign", "max(received_at) AS last_sign"
                )
            )
        )
        with cached(buckets):
            gap_sql = "coalesce(back_at, clock) - silent_from"
            silences = (
                buckets.filter("sensor_id IS NOT NULL")
                .selectExpr(
                    "sensor_id",
                    "last_sign AS silent_from",
                    "lead(first_sign) OVER (PARTITION BY sensor_id ORDER BY slot) AS back_at",
                )
                .withColumn("clock", buckets.selectExpr("max(last_sign)").scalar())
                .filter(f"{gap_sql} > {interval(self._max_gap)}")
                .selectExpr("*", f"{seconds(gap_sql)} AS silent_seconds")
            )
            self.silences.append(batch_id, silences)
            self._last_signs.hand_on(
                batch_id,
                buckets.groupBy("sensor_id").agg(
                    *exprs("max(last_sign) AS received_at")
                ),
            )

    def _contradicts(self, batch: DataFrame, last_seen: DataFrame) -> bool:
        """Return whether any arrival precedes its sensor's last-seen time or is early enough to invalidate a gap."""
        deadline_sql = f"received_at + {interval(self._max_gap)}"
        return not (
            batch.groupBy("sensor_id")
            .agg(*exprs("min(received_at) AS first_sign"))
            .join(last_seen, "sensor_id")
            .withColumn("clock", last_seen.selectExpr("max(received_at)").scalar())
            .filter(
                f"first_sign < received_at OR first_sign <= {deadline_sql} AND clock > {deadline_sql}"
            )
            .isEmpty()
        )
