"""Periodic CSV exports of all readings received from a stream so far."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import ExitStack, contextmanager
from datetime import datetime, timedelta
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, Row, SparkSession

from millwatch.functions import exprs
from millwatch.functions.clock import MINUTE, floor_time, steps_between, timestamp
from millwatch.jobs.export import CycleExports, ExportSummary, cycle_exports
from millwatch.sources.batches import BatchMetadata
from millwatch.sources.csv_files import read_csv
from millwatch.sources.tables import ARRIVAL_ORDER, READINGS_SCHEMA
from millwatch.streaming.job import StreamJob
from millwatch.workspace import run_concurrently

SAVE_INTERVAL = 10

_LEDGER_SCHEMA = """export_kind STRING, cycle_number BIGINT, accumulated BIGINT, distinct_readings BIGINT, records BIGINT,
    first_time TIMESTAMP_NTZ, last_time TIMESTAMP_NTZ, export_name STRING"""


class _PendingExport(NamedTuple):
    """An export named ``<kind>_<number>`` that covers readings received through the end of ``last_cycle``."""

    kind: str
    number: int
    last_cycle: int


class Exporter(StreamJob):
    """Appends readings to ``accumulated`` and exports a cleaned snapshot after every ``save_interval``-th cycle.

    Cycle 1 starts at the first arrival, and cycles without arrivals are not exported. Periodic exports require readings
    in ``received_at`` order. Setting ``save_interval`` to None disables them and removes the ordering requirement.
    An export is committed once it is recorded in the ledger, and is never rewritten.

    Exports are cumulative, so their total size grows much faster than the input. With ``compression="gzip"`` they are
    written as ``.csv.gz`` files.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        cycle: timedelta = MINUTE,
        save_interval: int | None = SAVE_INTERVAL,
        compression: str | None = None,
    ):
        super().__init__(spark, folder)
        self._cycle = cycle
        self._save_interval = save_interval
        self._compression = compression
        self._ledgers = {
            kind: self.table(f"{kind}_exports", _LEDGER_SCHEMA)
            for kind in ("cycle", "final")
        }
        self.order = ARRIVAL_ORDER if save_interval else ()
        self._progress = BatchMetadata(spark, f"{folder}/progress")
        self._origin: datetime | None = None
        self._open_cycle = 1
        self._cleaned: CycleExports | None = None
        self._caches = ExitStack()
        self._finish_follows = False
        self.accumulated = self.table("accumulated", READINGS_SCHEMA)

    def ledger(self) -> DataFrame:
        """Return one row per committed export, with its name and summary statistics."""
        return self._ledgers["cycle"].read().unionByName(self._ledgers["final"].read())

    def read_export(self, name: str) -> DataFrame:
        """Read the export with the given name."""
        return read_csv(self.spark, f"{self.folder}/exports", name)

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        if not self._save_interval:
            self.accumulated.append(batch_id, batch)
            return
        self._release_cleaned()
        self._resume(self._progress.get(batch_id - 1))
        arrival_times = self._arrivals(batch)
        first_arrival, latest_cycle = self._first_arrival_and_last_cycle(arrival_times)
        first_unexported_cycle = (
            self._open_cycle - (self._open_cycle - 1) % self._save_interval
        )
        if (
            first_arrival
            and first_arrival
            < self._origin + (first_unexported_cycle - 1) * self._cycle
        ):
            self.went_back(batch_id)
        self.accumulated.append(batch_id, batch)
        self._export_all(
            self._exports_due_before(latest_cycle, arrival_times), latest_cycle
        )
        self._progress.put(
            batch_id,
            (
                {"origin": self._origin.isoformat(), "open_cycle": latest_cycle}
                if self._origin
                else {}
            ),
        )

    def finish(self, for_good: bool = True) -> str:
        """Export all accumulated readings after the stream has stopped, and return the export name.

        If ``for_good`` is true, also close the open cycle. Otherwise it stays open for the next run to continue.
        """
        last_batch_id = max(self.accumulated.batch_ids(), default=0)
        self._resume(self._progress.latest())
        # The last batch's metadata has the latest cycle. It is missing after an interruption or without a save interval.
        arrival_times = (
            []
            if self._progress.get(last_batch_id)
            else self._arrivals(self.accumulated.read())
        )
        _, latest_cycle = self._first_arrival_and_last_cycle(arrival_times)
        if self._origin:
            periodic = (
                self._exports_due_before(latest_cycle + 1, arrival_times)
                if self._save_interval and for_good
                else []
            )
            self._export_all(
                [*periodic, _PendingExport("final", last_batch_id, latest_cycle)],
                latest_cycle,
            )
        return f"final_{last_batch_id}"

    def catch_up_and_finish(self, stream: DataFrame) -> str:
        """Run ``catch_up`` and ``finish``, reusing the readings cleaned in the last batch for the final export."""
        self._finish_follows = True
        try:
            self.catch_up(stream)
            return self.finish()
        finally:
            self._finish_follows = False
            self._release_cleaned()

    def _resume(self, metadata: dict) -> None:
        self._origin = datetime.fromisoformat(metadata["origin"]) if metadata else None
        self._open_cycle = metadata.get("open_cycle", 1)

    def _arrivals(self, readings: DataFrame) -> list[datetime]:
        """Return the first and last arrival times and, for periodic exports, at least one per non-empty cycle.

        A cycle-length bucket overlaps at most two cycles regardless of alignment, so its min and max are sufficient.
        """
        group_cols = (
            exprs(floor_time("received_at", self._cycle)) if self._save_interval else []
        )
        bounds = readings.groupBy(*group_cols).agg(
            *exprs("min(received_at) AS first", "max(received_at) AS last")
        )
        return [
            arrival
            for row in bounds.collect()
            for arrival in (row.first, row.last)
            if arrival
        ]

    def _first_arrival_and_last_cycle(
        self, arrival_times: list[datetime]
    ) -> tuple[datetime | None, int]:
        """Return the first arrival time and the latest cycle. If the cycle origin is unset, set it to that arrival."""
        first_arrival = min(arrival_times, default=None)
        self._origin = self._origin or first_arrival
        return first_arrival, max(self._cycles_reached(arrival_times))

    def _cycles_reached(self, arrival_times: list[datetime]) -> set[int]:
        """Return the open cycle and all later cycles that contain any of ``arrival_times``."""
        cycles = {
            (arrival - self._origin) // self._cycle + 1 for arrival in arrival_times
        }
        return {
            self._open_cycle,
            *(cycle for cycle in cycles if cycle > self._open_cycle),
        }

    def _exports_due_before(
        self, open_cycle: int, arrival_times: list[datetime]
    ) -> list[_PendingExport]:
        """Return the exports due for cycles that have closed since the last batch."""
        closed_cycles = sorted(
            cycle for cycle in self._cycles_reached(arrival_times) if cycle < open_cycle
        )
        return [
            _PendingExport("cycle", cycle, cycle)
            for cycle in closed_cycles
            if cycle % self._save_interval == 0
        ]

    def _start_of(self, cycle: int) -> str:
        return timestamp(self._origin + (cycle - 1) * self._cycle)

    def _received_before(self, cycle: int) -> DataFrame:
        cycle_sql = f"{steps_between(timestamp(self._origin), 'received_at', self._cycle)} + 1 AS cycle"
        return (
            self.accumulated.read()
            .filter(f"received_at < {self._start_of(cycle)}")
            .selectExpr("*", cycle_sql)
        )

    def _export_all(self, exports: list[_PendingExport], latest_cycle: int) -> None:
        """Write the ``exports`` that are not yet in the ledger, cleaning and sorting the readings only once."""
        missing = [
            export
            for export in exports
            if not self._ledgers[export.kind].has_batch(export.number)
        ]
        if missing:
            last_cycles = sorted({export.last_cycle for export in missing})
            with self._cleaned_up_to(
                latest_cycle if self._finish_follows else last_cycles[-1]
            ) as source:
                # Counting first also materialises the cache, so concurrent exports do not each try to populate it.
                counts = {
                    row.last_cycle: row
                    for row in source.input_counts(last_cycles).collect()
                }
                tasks = [
                    partial(self._export, source, counts[export.last_cycle], *export)
                    for export in missing
                ]
                run_concurrently(self.spark, tasks)

    @contextmanager
    def _cleaned_up_to(self, last_cycle: int) -> Iterator[CycleExports]:
        """Yield the cleaned readings. If ``finish`` will follow, keep them cached until a new batch invalidates them."""
        try:
            if not self._cleaned:
                self._cleaned = self._caches.enter_context(
                    cycle_exports(self._received_before(last_cycle + 1))
                )
            yield self._cleaned
        finally:
            if not self._finish_follows:
                self._release_cleaned()

    def _release_cleaned(self) -> None:
        self._cleaned = None
        self._caches.close()

    def _export(
        self,
        source: CycleExports,
        counts: Row,
        kind: str,
        export_number: int,
        last_cycle: int,
    ) -> None:
        ledger = self._ledgers[kind]
        name = f"{kind}_{export_number}"
        summary = ExportSummary(counts.records, counts.first_time, counts.last_time)
        source.export_clean_csv(
            last_cycle, f"{self.folder}/exports", name, self._compression, summary
        )
        ledger_entry = self.spark.range(1, numPartitions=1).selectExpr(
            f"'{kind}' AS export_kind",
            f"{last_cycle}L AS cycle_number",
            f"{counts.accumulated}L AS accumulated",
            f"{counts.distinct_readings}L AS distinct_readings",
            f"{summary.records}L AS records",
            f"{timestamp(summary.first_time)} AS first_time",
            f"{timestamp(summary.last_time)} AS last_time",
            f"'{name}' AS export_name",
        )
        ledger.append(export_number, ledger_entry)
