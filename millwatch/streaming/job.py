"""Base class for streaming jobs, handling the output folder, checkpointing and query startup."""

from __future__ import annotations

import logging
from abc import ABC, abstractmethod
from collections.abc import Callable
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from millwatch.session import temporary_defaults
from millwatch.sources.batches import BatchTable, Sink, UpsertTable
from millwatch.sources.files import Location

log = logging.getLogger(__name__)

_STATE_STORE_PREFIX = "spark.sql.streaming.stateStore"
# Applied unless the session overrides them. RocksDB lets state exceed the heap, tracking its row count costs a read
# per write, and no job here needs no-data micro-batches.
_STREAM_DEFAULTS = {
    f"{_STATE_STORE_PREFIX}.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    f"{_STATE_STORE_PREFIX}.rocksdb.changelogCheckpointing.enabled": "true",
    f"{_STATE_STORE_PREFIX}.rocksdb.trackTotalNumberOfRows": "false",
    "spark.sql.streaming.noDataMicroBatches.enabled": "false",
    # Lets the optimizer prune a source behind an always-false filter, so a skipped backlog is never read.
    "spark.sql.optimizer.pruneFiltersCanPruneStreamingSubplan": "true",
}


class StreamJob(ABC):
    """A streaming query with its checkpoint and outputs under ``folder``, which all executors must share.

    ``prepare`` defines the streaming transformations and ``write_batch`` writes the outputs. After a failure Spark
    replays the last batch with the same ID, so ``write_batch`` must be idempotent. ``external_sinks`` are the outputs
    stored outside the folder.

    A job that sets ``order`` requires its batches in that order, which ``stream_table`` and ``Sequencer`` provide. It
    fails if a batch is far enough out of order to affect results or, with ``allow_disorder``, warns and continues.
    """

    output_mode = "append"
    order: tuple[str, ...] = ()
    allow_disorder = False

    def __init__(self, spark: SparkSession, folder: str, *external_sinks: Sink | None):
        self.spark = spark
        self.folder = folder
        self._given = [sink for sink in external_sinks if sink]

    def prepare(self, stream: DataFrame) -> DataFrame:
        """Transform the source stream into the input for ``write_batch``."""
        return stream

    @abstractmethod
    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        """Write the outputs of one micro-batch."""

    def start(
        self,
        stream: DataFrame,
        trigger_interval: timedelta | None = None,
        *,
        from_latest: bool = False,
    ) -> StreamingQuery:
        """Start the query with a processing-time trigger, or with ``availableNow`` if ``trigger_interval`` is None.

        With ``from_latest``, the first run skips the data already in the source. Later runs resume from the checkpoint,
        so data that arrived while the job was down is processed.
        """
        init_marker = Location(self.spark, f"{self.folder}/positioned")
        if not init_marker.exists():
            if any(sink.next_batch_id() for sink in self._given):
                raise ValueError(
                    f"The new job {self.folder} would take another job's batches for its own replays."
                )
            if from_latest:
                # Spark lists the backlog and commits its offsets; the filter removes the scan from the plan.
                self._start(
                    stream.filter("false"), _discard_batch, None
                ).awaitTermination()
            init_marker.make_folder()
        return self._start(stream, self.write_batch, trigger_interval)

    def catch_up(self, stream: DataFrame, *, from_latest: bool = False) -> None:
        """Process all data available since the last checkpoint, then return."""
        self.start(stream, from_latest=from_latest).awaitTermination()
        self.on_stop()

    def on_stop(self) -> None:
        """Log the end of a run."""
        log.debug("Stopped %s", self.folder)

    def went_back(self, batch_id: int) -> None:
        """Raise or warn about an out-of-order batch. Jobs call this before publishing any of the batch's results."""
        message = (
            f"Batch {batch_id} of {self.folder} goes back in {', '.join(self.order)}"
        )
        if not self.allow_disorder:
            raise ValueError(f"{message}. Feed the job in order, or allow disorder.")
        log.warning("%s, so its results depend on how the stream was cut", message)

    def table(self, name: str, schema: str) -> BatchTable:
        """Return an append-only output table for this job."""
        return BatchTable(self.spark, f"{self.folder}/{name}", schema)

    def upsert_table(self, name: str, schema: str, *key_cols: str) -> UpsertTable:
        """Return an output table for this job that upserts rows by ``key_cols``."""
        return UpsertTable(self.spark, f"{self.folder}/{name}", schema, key_cols)

    def _start(
        self,
        stream: DataFrame,
        batch_handler: Callable,
        trigger_interval: timedelta | None,
    ) -> StreamingQuery:
        trigger = (
            {"availableNow": True}
            if trigger_interval is None
            else {"processingTime": f"{trigger_interval.total_seconds()} seconds"}
        )
        writer = (
            self.prepare(stream)
            .writeStream.outputMode(self.output_mode)
            .foreachBatch(batch_handler)
            .trigger(**trigger)
        )
        # A query copies the session's settings when it starts.
        with temporary_defaults(stream.sparkSession, _STREAM_DEFAULTS):
            return writer.start(checkpointLocation=f"{self.folder}/checkpoint")


def _discard_batch(batch: DataFrame, batch_id: int) -> None:
    batch.write.format("noop").mode("append").save()
