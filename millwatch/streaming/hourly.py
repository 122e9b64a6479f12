"""State indexed by hour, so the cost of a batch depends on the hours it affects rather than on the full history."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import struct

from millwatch.functions import exprs
from millwatch.functions.clock import HOUR, steps_between, timestamp
from millwatch.sources.batches import BatchMetadata, BatchTable
from millwatch.sources.files import Location

# Once an hour is spread over this many batches, the next batch that writes to it compacts that hour into its own output.
MAX_PIECES = 8


def to_hour_index(dt: datetime) -> int:
    """Return the integer that ``HourlyTable`` uses to identify the hour containing ``dt``."""
    return (dt - datetime.min) // HOUR


def hour_index_sql(time_expr: str) -> str:
    """Return the SQL equivalent of ``to_hour_index``."""
    return steps_between(timestamp(datetime.min), f"({time_expr})", HOUR)


class HourlyTable:
    """Per-batch partial aggregates, with a persisted index from each hour of ``key[0]`` to the batches containing it.

    Rows with the same ``key`` are combined using the SQL aggregates in ``totals``. Late rows are always accepted, and a
    restart reads only the index. Folders written by this instance are deleted once all their hours are compacted or
    expired.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: str,
        key: Sequence[str],
        totals: Sequence[str] = (),
    ):
        self._table = BatchTable(spark, folder, schema)
        self._notes = BatchMetadata(spark, f"{folder}/_index")
        self._key = list(key)
        self._totals = totals
        self._hour = hour_index_sql(key[0])
        self._hours_held: dict[int, set[int]] = {}
        self._emptied_by: dict[int, int] = {}

    def add(
        self,
        batch_id: int,
        df: DataFrame,
        forget_before: int = 0,
        hours: list[int] | None = None,
    ) -> list[int]:
        """Store a batch's cached ``df`` and return its distinct hours. Must be called for every batch, even if empty.

        Pass the distinct ``hours``, if already known, to avoid an extra scan.
        """
        if hours is None:
            hours = [hour for (hour,) in df.selectExpr(self._hour).distinct().collect()]
        index = _HourBatchIndex(self._notes, batch_id - 1)
        hours_to_compact = [
            hour for hour in hours if len(index.pieces(hour)) >= MAX_PIECES
        ]
        if not self._table.has_batch(batch_id):
            compacted = self.fold(self._read(index, hours_to_compact))
            self._table.append(
                batch_id,
                df.to(self._table.schema)
                .union(compacted)
                .sortWithinPartitions(self._key[0]),
            )
            self._hours_held[batch_id] = set(hours)
        self._release(index, hours_to_compact, batch_id)
        for hour in hours:
            index.edit(hour).append(batch_id)
        self._release(index, index.hours_before(forget_before), batch_id)
        index.save(batch_id)
        # Defer deletion to a later batch: a replay of the batch that made a folder obsolete would still read it.
        for obsolete_id in [
            stored_id
            for stored_id, emptied_by in self._emptied_by.items()
            if emptied_by < batch_id
        ]:
            Location(self._table.spark, self._table.batch_folder(obsolete_id)).remove()
            del self._emptied_by[obsolete_id], self._hours_held[obsolete_id]
        return hours

    def read(self, batch_id: int, hours: Iterable[int]) -> DataFrame:
        """Read the unmerged rows for ``hours`` as of the end of ``batch_id``, the current or previous batch."""
        return self._read(_HourBatchIndex(self._notes, batch_id), hours)

    def merge(
        self, batch_id: int, df: DataFrame, group_cols: Sequence[str]
    ) -> DataFrame:
        """Store ``df`` with ``add`` and return its union with all earlier rows that match it on ``group_cols``."""
        existing = self.read(batch_id - 1, self.add(batch_id, df))
        join_key = struct(*group_cols).alias("_group")
        matched = existing.select("*", join_key).join(
            df.select(join_key).distinct(), "_group", "semi"
        )
        return df.to(self._table.schema).unionByName(matched.drop("_group"))

    def fold(self, df: DataFrame) -> DataFrame:
        """Aggregate to one row per key, or deduplicate if no aggregates are configured."""
        aggregated = (
            df.groupBy(*self._key).agg(*exprs(*self._totals))
            if self._totals
            else df.distinct()
        )
        return aggregated.to(self._table.schema)

    def _read(self, index: _HourBatchIndex, hours: Iterable[int]) -> DataFrame:
        # An old batch can still contain compacted or expired hours, so read only the hours indexed for each batch.
        hours_by_batch = defaultdict(list)
        for hour in hours:
            for batch_id in index.pieces(hour):
                hours_by_batch[batch_id].append(hour)
        df = self._table.history(list(hours_by_batch))
        if hours_by_batch:
            packed_keys = ", ".join(
                f"{batch_id << 32 | hour}L"
                for batch_id, batch_hours in hours_by_batch.items()
                for hour in batch_hours
            )
            start = datetime.min + min(map(min, hours_by_batch.values())) * HOUR
            df = df.filter(
                f"{self._key[0]} >= {timestamp(start)} AND (batch_id << 32 | {self._hour}) IN ({packed_keys})"
            )
        return df.drop("batch_id")

    def _release(
        self, index: _HourBatchIndex, hours: Iterable[int], batch_id: int
    ) -> None:
        for hour in hours:
            for stored_id in self._hours_held.keys() & index.pieces(hour):
                self._hours_held[stored_id].discard(hour)
                if not self._hours_held[stored_id]:
                    self._emptied_by[stored_id] = batch_id
            index.edit(hour).clear()


class _HourBatchIndex:
    """Maps each hour to the batches containing its rows, as of a given batch.

    The index has one page per day. Each batch saves the pages it modified and, for the remaining days, the ID of the
    batch that stores the page.
    """

    def __init__(self, metadata: BatchMetadata, batch_id: int):
        self._notes = metadata
        self._loaded = {batch_id: metadata.get(batch_id)}
        self._keepers: dict[int, int] = dict(self._loaded[batch_id].get("keepers", ()))
        self._changed: dict[int, list[list[int]]] = {}

    def pieces(self, hour: int) -> list[int]:
        return self._page(hour // 24)[hour % 24]

    def edit(self, hour: int) -> list[int]:
        """Mark the hour's page as modified and return the hour's batch IDs for in-place updates."""
        return self._changed.setdefault(hour // 24, self._page(hour // 24))[hour % 24]

    def hours_before(self, end: int) -> list[int]:
        return [
            hour
            for day in {*self._keepers, *self._changed}
            for hour in range(24 * day, min(24 * day + 24, end))
        ]

    def save(self, batch_id: int) -> None:
        pages = {day: page for day, page in self._changed.items() if any(page)}
        page_refs = {
            day: page_batch_id
            for day, page_batch_id in self._keepers.items()
            if day not in self._changed
        }
        metadata = {
            "keepers": [*page_refs.items(), *((day, batch_id) for day in pages)],
            "pages": pages,
        }
        self._notes.put(batch_id, metadata, keep=self._keepers.values())

    def _page(self, day: int) -> list[list[int]]:
        if day in self._changed or day not in self._keepers:
            return self._changed.get(day) or [[] for _ in range(24)]
        page_batch_id = self._keepers[day]
        if page_batch_id not in self._loaded:
            self._loaded[page_batch_id] = self._notes.get(page_batch_id)
        return self._loaded[page_batch_id]["pages"][str(day)]
