"""Hourly and daily dashboard aggregates, refreshed incrementally from the point store."""

from __future__ import annotations

from datetime import datetime, time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from millwatch.functions import exprs
from millwatch.functions.clock import DAY, HOUR, floor_time, timestamp
from millwatch.functions.numeric import finite
from millwatch.operators.lookup import lookup
from millwatch.operators.points import get_latest_points, filter_sensor_fields
from millwatch.sources.batches import BatchMetadata, UpsertTable
from millwatch.sources.store import PointStore
from millwatch.workspace import cached, materialize

_SCHEMA = """tier STRING, period_start TIMESTAMP_NTZ, location STRING, sensor_type STRING, points BIGINT,
    mean_value DOUBLE, min_value DOUBLE, max_value DOUBLE, flagged BIGINT"""
_FIELDS = ("value", "potential_anomaly")
_HOUR_START_EXPR = f"{floor_time('event_time', HOUR)} AS period_start"


class DashboardRollup:
    """Hourly and daily count, mean, min, max and flagged count by location and sensor type, stored at ``path``."""

    def __init__(self, spark: SparkSession, path: str):
        self._table = UpsertTable(
            spark, path, _SCHEMA, ["tier", "period_start", "location", "sensor_type"]
        )
        self._progress = BatchMetadata(spark, f"{path}/_progress")

    def read(self) -> DataFrame:
        """Return the current aggregates, excluding empty groups.

        A group whose values were all overwritten by non-finite ones is stored with 0 points.
        """
        return self._table.read().filter("points > 0")

    def catch_up(self, store: PointStore) -> None:
        """Update the aggregates with the batches added to ``store`` since the last call."""
        checkpoint = self._progress.latest()
        end_batch_id = store.next_batch_id()
        if checkpoint.get("end") != end_batch_id:
            change_filter = f"batch_id >= {checkpoint['end']}" if checkpoint else None
            self._recompute(
                store.read().filter(f"batch_id < {end_batch_id}"), change_filter
            )
            if store.exists():
                self._progress.put(end_batch_id, {"end": end_batch_id})

    def refresh(self, fields: DataFrame, written_since: datetime | None = None) -> None:
        """Recompute from ``fields`` the hours and days with writes since ``written_since`` (all if it is None)."""
        self._recompute(
            fields, written_since and f"written_at >= {timestamp(written_since)}"
        )

    def _recompute(self, fields: DataFrame, change_filter: str | None) -> None:
        """Recompute the affected hours, roll them up into days and upsert both.

        A correction can replace a minimum, so hours are recomputed in full rather than adjusted.
        """
        fields = filter_sensor_fields(fields, *_FIELDS)
        unchanged_hours = None
        if change_filter:
            fields, unchanged_hours = self._narrow_to_changes(fields, change_filter)
        with cached(_aggregate_hourly(fields)) as hourly_df:
            all_hours = (
                hourly_df
                if unchanged_hours is None
                else hourly_df.unionByName(unchanged_hours)
            )
            self._table.append(
                self._table.next_batch_id(),
                hourly_df.unionByName(_aggregate_daily(all_hours)),
            )

    def _narrow_to_changes(
        self, fields: DataFrame, change_filter: str
    ) -> tuple[DataFrame, DataFrame]:
        """Return the fields in the changed hours and the stored aggregates for the other hours of those days."""
        changed_hours = materialize(
            fields.filter(change_filter).selectExpr(_HOUR_START_EXPR).distinct()
        )
        days = [
            day
            for (day,) in changed_hours.selectExpr("to_date(period_start)")
            .distinct()
            .collect()
        ]
        date_literals = ", ".join(f"DATE'{day}'" for day in days) or "NULL"
        if "event_date" in fields.columns:
            fields = fields.filter(f"event_date IN ({date_literals})")
        elif days:
            fields = fields.filter(
                f"event_time >= {timestamp(datetime.combine(min(days), time.min))}"
            )
        stored_hours = self._table.read().filter(
            f"tier = 'hour' AND to_date(period_start) IN ({date_literals})"
        )
        return (
            lookup(
                fields.selectExpr("*", _HOUR_START_EXPR),
                changed_hours,
                "period_start",
                how="semi",
            ),
            lookup(stored_hours, changed_hours, "period_start", how="anti"),
        )


def _aggregate_hourly(fields: DataFrame) -> DataFrame:
    return (
        get_latest_points(fields, *_FIELDS)
        .withColumn("value", expr(finite("value")))
        .groupBy(*exprs("'hour' AS tier", _HOUR_START_EXPR, "location", "sensor_type"))
        .agg(
            *exprs(
                "count(value) AS points",
                "avg(value) AS mean_value",
                "min(value) AS min_value",
                "max(value) AS max_value",
                "count_if(value IS NOT NULL AND potential_anomaly = 1) AS flagged",
            )
        )
    )


def _aggregate_daily(hourly_df: DataFrame) -> DataFrame:
    day_start_expr = f"{floor_time('period_start', DAY)} AS period_start"
    return hourly_df.groupBy(
        *exprs("'day' AS tier", day_start_expr, "location", "sensor_type")
    ).agg(
        *exprs(
            "sum(points) AS points",
            "try_divide(sum(mean_value * points), sum(points)) AS mean_value",
            "min(min_value) AS min_value",
            "max(max_value) AS max_value",
            "sum(flagged) AS flagged",
        )
    )
