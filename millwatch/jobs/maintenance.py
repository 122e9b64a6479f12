"""Maintenance jobs for the point store.

Each job reads stored fields and writes its result to a separate store, so the source stays usable until readers switch
over, and an interrupted run can be safely retried.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame

from millwatch.functions.clock import SECOND, timestamp, utc_now
from millwatch.jobs.intake import quarantine_invalid_messages
from millwatch.operators import points
from millwatch.operators.features import WINDOW_SIZE
from millwatch.operators.messages import accepted
from millwatch.sources.store import PointStore, TimeRange
from millwatch.workspace import materialize

# The point that the health check writes.
_PROBE_RECORD = {
    "measurement": "'temperature_sensor'",
    "sensor_id": "'sensor_1'",
    "sensor_type": "NULL",
    "machine_id": "NULL",
    "location": "NULL",
    "field_name": "'temperature'",
    "field_value": "25.6D",
}


def compact(fields: DataFrame, target: PointStore) -> None:
    """Write only the latest value of each field to ``target``."""
    target.write_snapshot(points.get_latest_fields(fields))


def replay_log(
    messages: DataFrame, fields: DataFrame, target: PointStore, output_dir: str
) -> DataFrame:
    """Upsert a processed log into ``fields``, write the result to ``target`` and return how each point's value changed.

    Messages take precedence over stored values. Those the store writer would reject go to ``<output_dir>/quarantine``.
    """
    valid_df = accepted(
        quarantine_invalid_messages(points.screen_writes(messages), output_dir)
    )
    merged_df = points.upsert(fields, points.messages_to_fields(valid_df, utc_now()))
    target.write_snapshot(merged_df)
    # Recomputing the merge for just the values is cheaper than persisting a second copy of the whole store.
    return points.get_value_changes(merged_df)


def backfill_features(
    fields: DataFrame, target: PointStore, window_size: int = WINDOW_SIZE
) -> DataFrame:
    """Write ``fields`` with recomputed window features to ``target``, and return all its sensor feature fields."""
    now = utc_now()
    target.write_snapshot(
        points.upsert(
            fields, points.compute_window_feature_fields(fields, now, window_size)
        )
    )
    recomputed_expr = f"written_at = {timestamp(now)} AS recomputed"
    return (
        points.filter_sensor_fields(target.read())
        .filter(f"startswith(field_name, '{points.FEATURE_PREFIX}')")
        .selectExpr(
            *points.TAGS, "event_time", "field_name", "field_value", recomputed_expr
        )
    )


def rescore(fields: DataFrame, thresholds: DataFrame, target: PointStore) -> DataFrame:
    """Write ``fields`` to ``target`` with anomaly flags recomputed from ``thresholds``; return the corrections."""
    stale_df = materialize(points.find_stale_anomaly_flags(fields, thresholds))
    corrections_df = points.points_to_fields(
        stale_df, {"potential_anomaly": "new_flag"}, utc_now()
    )
    target.write_snapshot(points.upsert(fields, corrections_df))
    return stale_df.drop("measurement", "write_id")


def probe(
    fields: DataFrame, probe_store: PointStore, now: datetime | None = None
) -> DataFrame:
    """Check storage end to end: write a point to ``probe_store`` and read it back with the last hour of ``fields``."""
    last_hour = TimeRange.last(now=now)
    batch_id = probe_store.next_batch_id()
    point = {
        **_PROBE_RECORD,
        "event_time": timestamp(last_hour.end - SECOND),
        "write_id": f"{batch_id}L",
        "written_at": timestamp(last_hour.end),
    }
    probe_store.append(
        batch_id,
        fields.sparkSession.range(1).selectExpr(
            *(f"{sql} AS {name}" for name, sql in point.items())
        ),
    )
    merged_df = points.upsert(
        last_hour.select(fields), last_hour.select(probe_store.read())
    )
    return merged_df.select(*points.POINT_KEY, "field_name", "field_value")
