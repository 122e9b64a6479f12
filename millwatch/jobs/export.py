"""Exports for other tools: cleaned readings as CSV, and stored points as line protocol."""

from __future__ import annotations

import logging
from collections.abc import Callable, Collection, Iterator
from contextlib import contextmanager
from datetime import datetime
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame

from millwatch.functions import exprs
from millwatch.operators.dedup import dedup_by_cycle, dedup_rounded
from millwatch.operators.points import get_latest_fields
from millwatch.sources.csv_files import write_csv, write_ordered_csv
from millwatch.sources.line_protocol import IS_WRITABLE, write_lines
from millwatch.sources.tables import write_table
from millwatch.workspace import cached

log = logging.getLogger(__name__)

_EXPORT_COLUMNS = (
    "reading_id",
    "event_time",
    "sensor_id",
    "sensor_type",
    "location",
    "value",
    "unit",
    "is_anomaly",
)


class ExportSummary(NamedTuple):
    """Record count and time range of an export."""

    records: int
    first_time: datetime | None
    last_time: datetime | None


def export_clean_csv(
    readings: DataFrame, output_dir: str, name: str = "cleaned"
) -> ExportSummary:
    """Write ``<output_dir>/<name>`` as time-ordered CSV, deduplicated by sensor and second. Skip the write if empty."""
    with cached(dedup_rounded(readings.select(*_EXPORT_COLUMNS))) as deduped_df:
        return _publish_export(deduped_df, write_csv, output_dir, name)


class CycleExports:
    """Exports deduplicated snapshots of a growing readings table as of the end of any cycle."""

    def __init__(self, ordered_df: DataFrame):
        self._ordered = ordered_df

    def input_counts(self, last_cycles: Collection[int]) -> DataFrame:
        """Count total (``accumulated``) and ``distinct_readings`` up to each ``last_cycle``, omitting empty snapshots.

        The same pass computes each export's ``records`` count, ``first_time`` and ``last_time``.
        """
        is_current = _is_current_at_cycle("last_cycle")
        aggregations = exprs(
            "sum(copies) AS accumulated",
            "count_if(repeated_from IS NULL OR repeated_from > last_cycle) AS distinct_readings",
            f"count_if({is_current}) AS records",
            f"min(event_time) FILTER (WHERE {is_current}) AS first_time",
            f"max(event_time) FILTER (WHERE {is_current}) AS last_time",
        )
        exploded_df = self._ordered.selectExpr(
            "*", f"explode(array({', '.join(map(str, last_cycles))})) AS last_cycle"
        )
        return (
            exploded_df.filter("cycle <= last_cycle")
            .groupBy("last_cycle")
            .agg(*aggregations)
        )

    def export_clean_csv(
        self,
        last_cycle: int,
        output_dir: str,
        name: str,
        compression: str | None,
        summary: ExportSummary | None = None,
    ) -> ExportSummary:
        """Export the readings received by the end of ``last_cycle``, like the module-level ``export_clean_csv``.

        Pass a ``summary`` from ``input_counts`` to avoid recounting the records.
        """
        snapshot_df = self._ordered.filter(_is_current_at_cycle(str(last_cycle)))
        return _publish_export(
            snapshot_df,
            partial(write_ordered_csv, compression=compression),
            output_dir,
            name,
            summary,
        )


@contextmanager
def cycle_exports(readings: DataFrame) -> Iterator[CycleExports]:
    """Deduplicate, sort and cache ``readings`` for reuse across exports. Each row must have its arrival ``cycle``."""
    with cached(
        dedup_by_cycle(readings.select(*_EXPORT_COLUMNS, "cycle"))
    ) as ordered_df:
        yield CycleExports(ordered_df)


def _is_current_at_cycle(last_cycle: str) -> str:
    return f"cycle <= {last_cycle} AND (replaced_from IS NULL OR replaced_from > {last_cycle})"


def _publish_export(
    df: DataFrame,
    write_fn: Callable[[DataFrame, str, str], None],
    output_dir: str,
    name: str,
    summary: ExportSummary | None = None,
) -> ExportSummary:
    summary = summary or ExportSummary(
        *df.selectExpr("count(*)", "min(event_time)", "max(event_time)").first()
    )
    if summary.records:
        write_fn(df, output_dir, name)
        log.info(
            "Exported %d records from %s to %s as %s/%s", *summary, output_dir, name
        )
    else:
        log.info("No readings to export")
    return summary


def export_points(fields: DataFrame, output_dir: str) -> DataFrame:
    """Write a store's latest ``fields`` to ``<output_dir>/lines`` for a time-series database; return the lines.

    Fields that line protocol cannot represent are written to the table ``<output_dir>/unwritable``.
    """
    with cached(
        get_latest_fields(fields).drop("write_id", "written_at", "versions")
    ) as latest_df:
        write_table(latest_df.filter(f"NOT ({IS_WRITABLE})"), output_dir, "unwritable")
        return write_lines(latest_df.filter(IS_WRITABLE), output_dir, "lines")
