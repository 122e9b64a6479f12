"""Time-series store for point fields, backed by Parquet and partitioned by event date."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import hour, to_date

from millwatch.functions.clock import HOUR, as_utc, timestamp, utc_now
from millwatch.sources.batches import BatchTable
from millwatch.sources.tables import POINT_FIELDS_SCHEMA, validate_output_path

# Streaming batch IDs start at 0, so a store can be bootstrapped from a snapshot and then updated by a stream.
_SNAPSHOT_BATCH = -1


@dataclass(frozen=True)
class TimeRange:
    """A half-open event-time interval ``[start, end)``, in UTC."""

    start: datetime
    end: datetime

    @classmethod
    def last(
        cls, hours: int = 0, minutes: int = 0, now: datetime | None = None
    ) -> TimeRange:
        """Return a lookback range ending at ``now`` (default: current time). A zero duration defaults to one hour."""
        if hours < 0 or minutes < 0:
            raise ValueError("Hours and minutes cannot be negative.")
        end = as_utc(now) if now else utc_now()
        return cls(end - (timedelta(hours=hours, minutes=minutes) or HOUR), end)

    def select(self, df: DataFrame) -> DataFrame:
        """Filter ``df`` to this range, pruning partitions by ``event_date`` if that column is present."""
        start = timestamp(self.start)
        end = timestamp(self.end)
        if "event_date" in df.columns:
            df = df.filter(f"event_date BETWEEN to_date({start}) AND to_date({end})")
        return df.filter(f"event_time >= {start} AND event_time < {end}")


class PointStore:
    """Stores one row per field write. Streaming writes override the snapshot; otherwise the highest ``write_id`` wins.

    Upserts are append-only and merged on read by ``millwatch.operators.points``. ``versions`` is populated by
    compaction and is null otherwise.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._table = BatchTable(
            spark,
            folder,
            f"{POINT_FIELDS_SCHEMA}, versions BIGINT, event_date DATE",
            ["event_date"],
        )

    def read(self) -> DataFrame:
        """Return every field write with its ``batch_id``, including superseded versions."""
        return self._table.history()

    def exists(self) -> bool:
        """Return whether any batch has been written to the store."""
        return bool(self._table.batch_ids())

    def next_batch_id(self) -> int:
        """Return the ID following the last stored batch."""
        return self._table.next_batch_id()

    def append(self, batch_id: int, fields: DataFrame) -> None:
        """Upsert fields unless the batch is already stored. Batches span short time ranges, so no shuffle is needed."""
        self._table.append(batch_id, _sort_partitions_by_time(_add_event_date(fields)))

    def write_snapshot(self, fields: DataFrame) -> None:
        """Write the initial snapshot, replacing any existing one so that an interrupted job can be retried."""
        validate_output_path(fields, self._table.folder)
        # Rebalancing consolidates each hour into a few files and splits skewed hours across tasks.
        by_hour = (
            _add_event_date(fields)
            .withColumn("_hour", hour("event_time"))
            .hint("rebalance", "event_date", "_hour")
        )
        self._table.replace(_SNAPSHOT_BATCH, _sort_partitions_by_time(by_hour))


def _add_event_date(fields: DataFrame) -> DataFrame:
    return fields.withColumn("event_date", to_date("event_time"))


def _sort_partitions_by_time(df: DataFrame) -> DataFrame:
    """Sort each partition by event time, so range queries benefit from data skipping within a day."""
    return df.sortWithinPartitions("event_date", "event_time")
