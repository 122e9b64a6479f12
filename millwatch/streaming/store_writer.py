"""The store writer: upserts processed messages as time-series points."""

from __future__ import annotations

import logging
from dataclasses import dataclass
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from millwatch.functions import exprs
from millwatch.functions.clock import timestamp, utc_now
from millwatch.operators.messages import accepted, get_rejected_messages
from millwatch.operators.points import (
    ERROR_LIMIT,
    screen_writes,
    build_writer_journal,
    messages_to_fields,
)
from millwatch.sources.batches import BatchMetadata
from millwatch.sources.store import PointStore
from millwatch.sources.tables import JOURNAL_SCHEMA, REJECTS_SCHEMA
from millwatch.streaming.job import StreamJob
from millwatch.workspace import cached, run_concurrently

log = logging.getLogger(__name__)

_COUNTERS_SCHEMA = "sensor_type STRING, written_points BIGINT, errors BIGINT, anomalies BIGINT, last_write TIMESTAMP_NTZ"


@dataclass(frozen=True)
class WriterTotals:
    """Aggregated store writer metrics."""

    written_points: int
    errors: int
    anomalies: int
    last_write: datetime | None

    @classmethod
    def of(cls, counters: DataFrame) -> WriterTotals:
        sum_exprs = (
            f"coalesce(sum({name}), 0)"
            for name in ("written_points", "errors", "anomalies")
        )
        return cls(*counters.selectExpr(*sum_exprs, "max(last_write)").first())


class StoreWriter(StreamJob):
    """Writes accepted messages to ``store`` and rejected messages to ``quarantine``, and counts both in ``counters``.

    ``journal`` records each error, each stored anomaly and every twentieth point, with running totals at that message.
    """

    def __init__(self, spark: SparkSession, folder: str, store: PointStore):
        super().__init__(spark, folder, store)
        self.store = store
        self.quarantine = self.table("quarantine", REJECTS_SCHEMA)
        self.counters = self.table("counters", _COUNTERS_SCHEMA)
        self.journal = self.table("journal", JOURNAL_SCHEMA)
        self._progress = BatchMetadata(spark, f"{folder}/progress")

    def prepare(self, stream: DataFrame) -> DataFrame:
        return screen_writes(stream)

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        previous_totals = self._progress.get(batch_id - 1)
        now = utc_now()
        written_count = previous_totals.get("written_points", 0)
        error_count = previous_totals.get("errors", 0)
        with cached(batch):
            self.store.append(batch_id, messages_to_fields(accepted(batch), now))
            outputs = (
                (self.quarantine, get_rejected_messages(batch)),
                (self.counters, _count(batch, now)),
                (self.journal, build_writer_journal(batch, written_count, error_count)),
            )
            run_concurrently(
                self.spark,
                [partial(table.append, batch_id, df) for table, df in outputs],
            )
        batch_totals = WriterTotals.of(self.counters.history([batch_id]))
        written_count = written_count + batch_totals.written_points
        error_count = error_count + batch_totals.errors
        self._progress.put(
            batch_id, {"written_points": written_count, "errors": error_count}
        )
        log.info("Written %d points, %d errors", written_count, error_count)
        if batch_totals.anomalies:
            log.warning(
                "Stored %d anomalous points: see %s",
                batch_totals.anomalies,
                self.journal.batch_folder(batch_id),
            )
        if batch_totals.errors and error_count > ERROR_LIMIT:
            log.warning(
                "%d errors, more than %d: see %s",
                error_count,
                ERROR_LIMIT,
                self.quarantine.folder,
            )

    def totals(self) -> WriterTotals:
        """Return the totals across all batches, including those from previous runs."""
        return WriterTotals.of(self.counters.read())

    def on_stop(self) -> None:
        totals = self._progress.latest()
        log.info(
            "Stopped after %d points and %d errors",
            totals.get("written_points", 0),
            totals.get("errors", 0),
        )


def _count(validated_messages: DataFrame, now: datetime) -> DataFrame:
    return validated_messages.groupBy("sensor_type").agg(
        *exprs(
            "count_if(reason IS NULL) AS written_points",
            "count(reason) AS errors",
            "count_if(reason IS NULL AND potential_anomaly) AS anomalies",
            f"max({timestamp(now)}) FILTER (WHERE reason IS NULL) AS last_write",
        )
    )
