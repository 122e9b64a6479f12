"""State that streaming jobs persist between batches.

Spark's per-key state functions send all of a key's rows in a batch to one task, which a hot key or a large backlog
would overload. Jobs here instead keep state in streaming aggregations, which partially aggregate before the shuffle, or
in the tables defined here and in ``hourly``, which each batch joins using distributed operators.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from millwatch.sources.batches import BatchTable
from millwatch.sources.files import Location
from millwatch.streaming.hourly import HourlyTable

# Number of batches between full snapshots of a ``KeyedStateTable``. This bounds how much history a batch must read.
FULL_VERSION_EVERY = 16


class VersionedStateTable:
    """A state table in which each batch writes a new version for the next batch to read.

    A replayed batch still reads the previous batch's version. Older versions written by this instance are deleted, so
    storage does not grow while a job runs.
    """

    def __init__(self, spark: SparkSession, folder: str, schema: str):
        self._versions = BatchTable(spark, folder, schema)
        self._written: list[int] = []

    def before(self, batch_id: int) -> DataFrame:
        """Return the state saved by the previous batch, or an empty DataFrame for the first batch."""
        return self._history(batch_id).drop("batch_id")

    def hand_on(self, batch_id: int, df: DataFrame) -> None:
        """Save ``df`` as the state for the next batch. Must be called for every batch, even if empty."""
        if self._versions.has_batch(batch_id):
            return
        self._versions.append(batch_id, df)
        self._written.append(batch_id)
        while self._written[0] < self._oldest_needed(batch_id):
            Location(
                self._versions.spark, self._versions.batch_folder(self._written.pop(0))
            ).remove()

    def _history(self, batch_id: int) -> DataFrame:
        required_versions = range(self._oldest_needed(batch_id), batch_id)
        return self._versions.history(
            [
                version
                for version in required_versions
                if self._versions.has_batch(version)
            ]
        )

    def _oldest_needed(self, batch_id: int) -> int:
        return batch_id - 1


class KeyedStateTable(VersionedStateTable):
    """A state table with a few rows per ``key``. Each batch replaces the keys it writes and leaves the rest unchanged."""

    def __init__(self, spark: SparkSession, folder: str, schema: str, key: str):
        super().__init__(spark, folder, schema)
        self._key = key

    def before(self, batch_id: int, keys: DataFrame | None = None) -> DataFrame:
        """Return the latest state before ``batch_id`` for each of ``keys``, or for all keys if omitted."""
        versions = self._history(batch_id)
        return self._newest(
            versions if keys is None else versions.join(keys, self._key, "semi")
        )

    def hand_on(self, batch_id: int, df: DataFrame) -> None:
        if batch_id and batch_id % FULL_VERSION_EVERY == 0:
            updates = df.to(self._versions.schema).selectExpr(
                "*", f"{batch_id}L AS batch_id"
            )
            df = self._newest(updates.unionByName(self._history(batch_id)))
        super().hand_on(batch_id, df)

    def _newest(self, versions: DataFrame) -> DataFrame:
        ranked = versions.selectExpr(
            "*",
            f"rank() OVER (PARTITION BY {self._key} ORDER BY batch_id DESC) AS _age",
        )
        return ranked.filter("_age = 1").select(*self._versions.schema.names)

    def _oldest_needed(self, batch_id: int) -> int:
        return max(batch_id - 1, 0) // FULL_VERSION_EVERY * FULL_VERSION_EVERY


class MessageDeduplicator:
    """Deduplicates redelivered messages, however late they arrive, without keeping message IDs in memory.

    A redelivered message keeps its original ``received_at``, so only that hour is checked for duplicates.
    """

    def __init__(self, spark: SparkSession, folder: str):
        schema = "received_at TIMESTAMP_NTZ, message_id BIGINT"
        self._ids = HourlyTable(spark, folder, schema, ["received_at", "message_id"])

    def admit(self, batch_id: int, messages: DataFrame) -> DataFrame:
        """Record a batch's distinct, cached ``messages`` and return those not seen in any earlier batch."""
        hours = self._ids.add(batch_id, messages)
        return messages.join(self._ids.read(batch_id - 1, hours), "message_id", "anti")
