"""Parquet tables with exactly-once micro-batch writes."""

from __future__ import annotations

import json
from collections.abc import Collection, Sequence
from functools import cached_property
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from millwatch.functions import exprs
from millwatch.sources.files import Location, publishing
from millwatch.sources.tables import stream_files, write_table

_BATCH_PREFIX = "batch_id="


class Sink(Protocol):
    """A destination for a stream's micro-batches, identified by batch ID."""

    def append(self, batch_id: int, df: DataFrame) -> None:
        """Write one micro-batch."""

    def next_batch_id(self) -> int:
        """Return the lowest starting batch ID from which no batch would be treated as a replay."""


class BatchTable:
    """An append-only table with one directory per batch.

    Each batch is written to a hidden staging directory and committed by renaming it, so readers never see a partial
    batch. Committed batches are immutable, which makes replays after a failure idempotent. Like Spark's streaming
    checkpoints, this requires a file system with atomic renames.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: str,
        partition_by: Sequence[str] = (),
    ):
        self.spark = spark
        self.folder = folder
        self._ddl = schema
        self._partition_by = list(partition_by)

    @cached_property
    def schema(self) -> StructType:
        return StructType.fromDDL(self._ddl)

    def batch_folder(self, batch_id: int) -> str:
        return f"{self.folder}/{_BATCH_PREFIX}{batch_id}"

    def batch_ids(self) -> list[int]:
        """Return the committed batch IDs in ascending order."""
        names = Location(self.spark, self.folder).children()
        return sorted(
            int(name.removeprefix(_BATCH_PREFIX))
            for name in names
            if name.startswith(_BATCH_PREFIX)
        )

    def next_batch_id(self) -> int:
        return max(self.batch_ids(), default=-1) + 1

    def has_batch(self, batch_id: int) -> bool:
        return Location(self.spark, self.batch_folder(batch_id)).exists()

    def append(self, batch_id: int, df: DataFrame) -> None:
        """Conform ``df`` to the table schema and commit it as batch ``batch_id``, unless that batch already exists."""
        writer = df.to(self.schema).write
        if self.has_batch(batch_id):
            # A stateful stream commits its state only if the replayed batch is evaluated.
            writer.format("noop").mode("append").save()
            return
        with publishing(
            self.spark, self.folder, f"{_BATCH_PREFIX}{batch_id}", replace=False
        ) as staging_path:
            writer.partitionBy(self._partition_by).parquet(staging_path)

    def replace(self, batch_id: int, df: DataFrame) -> None:
        """Overwrite a batch. Intended for batch jobs that own the table; streams only use ``append``."""
        write_table(
            df.to(self.schema),
            self.folder,
            f"{_BATCH_PREFIX}{batch_id}",
            self._partition_by,
        )

    def history(self, batch_ids: Sequence[int] | None = None) -> DataFrame:
        """Read the given batches (all by default), including the ``batch_id`` column."""
        schema = f"{self._ddl}, batch_id BIGINT"
        if batch_ids is None:
            paths = [self.folder] if Location(self.spark, self.folder).exists() else []
        else:
            paths = [self.batch_folder(batch_id) for batch_id in batch_ids]
        if not paths:
            return empty_table(self.spark, schema)
        return (
            self.spark.read.schema(schema)
            .option("basePath", self.folder)
            .parquet(*paths)
        )

    def read(self) -> DataFrame:
        """Read all rows in the table."""
        return self.history().drop("batch_id")

    def follow(self, batch_bytes: int | None = None) -> DataFrame:
        """Read appended rows as a stream for a downstream job."""
        Location(self.spark, self.folder).make_folder()
        return stream_files(self.spark, self.folder, self._ddl, batch_bytes)


class UpsertTable(BatchTable):
    """A merge-on-read table in which each batch upserts at most one row per key.

    Writes store only changed rows; reads merge the batches written since the last ``compact``.
    """

    def __init__(
        self, spark: SparkSession, folder: str, schema: str, key: Sequence[str]
    ):
        super().__init__(spark, folder, schema)
        self.key = list(key)
        self._snapshots = BatchTable(spark, f"{folder}/_snapshots/current", schema)

    def read(self) -> DataFrame:
        """Return the latest row for each key. Filters on key columns are pushed down to the scan."""
        return self._current(self.batch_ids())

    def compact(self) -> None:
        """Snapshot the latest rows as the base for subsequent reads. Safe to call while the writer is running."""
        batch_ids = self.batch_ids()
        if batch_ids:
            self._snapshots.append(batch_ids[-1], self._current(batch_ids))

    def _current(self, batch_ids: Sequence[int]) -> DataFrame:
        snapshot_ids = self._snapshots.batch_ids()[-1:]
        delta_ids = (
            [batch_id for batch_id in batch_ids if batch_id > snapshot_ids[0]]
            if snapshot_ids
            else batch_ids
        )
        versions = self.history(delta_ids)
        if snapshot_ids:
            versions = versions.unionByName(self._snapshots.history(snapshot_ids))
        if len(snapshot_ids) + len(delta_ids) <= 1:
            return versions.drop("batch_id")
        value_cols = [name for name in self.schema.names if name not in self.key]
        latest = versions.groupBy(*self.key).agg(
            *exprs(*(f"max_by({name}, batch_id) AS {name}" for name in value_cols))
        )
        return latest.select(*self.schema.names)


class BatchMetadata:
    """Small per-batch JSON metadata, such as running totals, read and written without running a Spark job."""

    def __init__(self, spark: SparkSession, folder: str):
        self._spark, self._folder = spark, folder
        self._written: set[int] = set()

    def get(self, batch_id: int) -> dict:
        """Return the batch's metadata, or an empty dict if it has none."""
        metadata_file = self._location(batch_id)
        return json.loads(metadata_file.read_text()) if metadata_file.exists() else {}

    def latest(self) -> dict:
        names = Location(self._spark, self._folder).children()
        return self.get(max((int(name) for name in names if name.isdigit()), default=0))

    def put(self, batch_id: int, metadata: dict, keep: Collection[int] = ()) -> None:
        """Write the batch's metadata unless it already exists.

        Also delete entries written by this instance, except for this batch, the previous one and those in ``keep``.
        """
        if not self._location(batch_id).exists():
            with publishing(
                self._spark, self._folder, str(batch_id), replace=False
            ) as staging_path:
                Location(self._spark, staging_path).write_text(json.dumps(metadata))
            self._written.add(batch_id)
        for expired_id in self._written - {batch_id, batch_id - 1, *keep}:
            self._location(expired_id).remove()
            self._written.remove(expired_id)

    def _location(self, batch_id: int) -> Location:
        return Location(self._spark, f"{self._folder}/{batch_id}")


def empty_table(spark: SparkSession, schema: str) -> DataFrame:
    """Return an empty DataFrame with the given schema, which the optimizer recognises as an empty relation."""
    return spark.sql(f"SELECT inline(CAST(array() AS ARRAY<STRUCT<{schema}>>)) LIMIT 0")
