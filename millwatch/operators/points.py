"""Build time-series points from messages and resolve field writes to their latest values.

A point is keyed by a measurement, four tags and a timestamp. It has any number of numeric fields, and each write
overwrites only the fields it contains. Tables use long format, with one row per field write.
"""

from __future__ import annotations

from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, max_by, when

from millwatch.functions import exprs, payload
from millwatch.functions.clock import timestamp
from millwatch.functions.payload import kind
from millwatch.operators.detection import apply_thresholds
from millwatch.operators.features import SHORT_NAMES, WINDOW_SIZE, add_window_features
from millwatch.operators.messages import (
    ENVELOPE_COLUMNS,
    UNKNOWN,
    add_column_without_inlining,
    decode_fields,
    validate_messages,
    add_payload_timestamp,
)
from millwatch.operators.ordered import OrderedGroups
from millwatch.operators.readings import filter_finite_readings
from millwatch.workspace import materialize

SENSOR_MEASUREMENT = "sensor_measurement"
FEATURE_PREFIX = "feature_"
TAGS = ("sensor_id", "sensor_type", "machine_id", "location")
POINT_KEY = ("measurement", *TAGS, "event_time")
FIELD_COLUMNS = (*POINT_KEY, "field_name", "field_value", "write_id", "written_at")

# The writer reports progress every 20 points and warns once the error count exceeds 10.
PROGRESS_INTERVAL = 20
ERROR_LIMIT = 10


def screen_writes(messages: DataFrame) -> DataFrame:
    """Validate processed messages for storage. A missing or invalid timestamp falls back to ``received_at``."""
    required = ("sensor_id", "sensor_type", "value", "unit")
    optional = (
        "machine_id",
        "location",
        "timestamp",
        "is_anomaly",
        "potential_anomaly",
        "features",
    )
    timestamped = add_payload_timestamp(
        decode_fields(messages, *required, *optional), "sent_at"
    )
    decoded = add_column_without_inlining(
        timestamped, "value", payload.coerce_number("body.value")
    )
    rules = {
        "bad_value": "value IS NOT NULL",
        "bad_features": f"body.features IS NULL OR {kind('body.features')} = 'object'",
    }
    return validate_messages(decoded, required, rules).selectExpr(
        *ENVELOPE_COLUMNS,
        f"'{SENSOR_MEASUREMENT}' AS measurement",
        *(f"{payload.text(f'body.{tag}', absent=UNKNOWN)} AS {tag}" for tag in TAGS),
        "coalesce(sent_at, received_at) AS event_time",
        "value",
        f"{payload.text('body.unit')} AS unit",
        f"{payload.parse_boolean('body.is_anomaly')} AS is_anomaly",
        f"{payload.parse_boolean('body.potential_anomaly')} AS potential_anomaly",
        f"{_numeric_entries_sql('body.features')} AS feature_fields",
    )


def _numeric_entries_sql(features: str) -> str:
    """Return SQL that extracts the numeric and boolean entries of a JSON object as an array of field structs."""
    entries = f"map_entries(try_cast({features} AS {payload.ALL_FIELDS_SCHEMA}))"
    numeric_entries = (
        f"filter({entries}, entry -> {kind('entry.value')} IN ('number', 'boolean'))"
    )
    return f"""transform({numeric_entries}, entry -> {_field_struct_sql(f"concat('{FEATURE_PREFIX}', entry.key)", "entry.value")})"""


def _field_struct_sql(name: str, value: str) -> str:
    return f"named_struct('field_name', {name}, 'field_value', CAST({value} AS DOUBLE))"


def _field_array_sql(columns: Mapping[str, str]) -> str:
    return "array({})".format(
        ", ".join(
            _field_struct_sql(f"'{name}'", column) for name, column in columns.items()
        )
    )


def flatten_features(writes: DataFrame) -> DataFrame:
    """Explode the ``features`` of valid messages into one row per numeric entry."""
    entries = writes.selectExpr("message_id", "explode_outer(feature_fields) AS field")
    return entries.filter("field IS NOT NULL").select("message_id", "field.*")


def messages_to_fields(writes: DataFrame, written_at: datetime) -> DataFrame:
    """Convert valid messages to field rows. The log offset is used as ``write_id``, so replays are idempotent."""
    base_fields = _field_array_sql(
        {name: name for name in ("value", "is_anomaly", "potential_anomaly")}
    )
    return writes.selectExpr(
        *POINT_KEY,
        f"inline(concat({base_fields}, coalesce(feature_fields, array())))",
        "message_id AS write_id",
        f"{timestamp(written_at)} AS written_at",
    ).filter("field_value IS NOT NULL")


def points_to_fields(
    points: DataFrame, columns: Mapping[str, str], written_at: datetime
) -> DataFrame:
    """Unpivot the output of ``get_latest_points`` into field rows; ``columns`` maps field names to column names.

    A derived field inherits the ``write_id`` of its source, so any later write of the point supersedes it.
    """
    return points.selectExpr(
        *POINT_KEY,
        f"inline({_field_array_sql(columns)})",
        "write_id",
        f"{timestamp(written_at)} AS written_at",
    ).filter("field_value IS NOT NULL")


def filter_sensor_fields(fields: DataFrame, *field_names: str) -> DataFrame:
    """Filter field rows to the sensor measurement and, if given, to ``field_names``."""
    sensor_fields = fields.filter(f"measurement = '{SENSOR_MEASUREMENT}'")
    return (
        sensor_fields.filter(col("field_name").isin(*field_names))
        if field_names
        else sensor_fields
    )


def write_order_sql(fields: DataFrame) -> str:
    """Return the SQL sort key that orders the writes of a field.

    In a store, streamed batches must sort after the snapshot, whose ids come from another source and may be larger.
    """
    return (
        f"IF(batch_id < 0, write_id - {2**64}BD, write_id)"
        if "batch_id" in fields.columns
        else "write_id"
    )


def get_latest_fields(fields: DataFrame) -> DataFrame:
    """Return the latest write for each point and field, with the number of distinct writes in ``versions``."""
    write_order = write_order_sql(fields)
    latest_aggs = (
        f"max_by({name}, {write_order}) AS {name}"
        for name in ("field_value", "write_id", "written_at")
    )
    return fields.groupBy(*POINT_KEY, "field_name").agg(
        *exprs(*latest_aggs, f"count(DISTINCT {write_order}) AS versions")
    )


def get_latest_points(fields: DataFrame, *field_names: str) -> DataFrame:
    """Pivot to one row per point, with its latest ``write_id`` and the latest value of each of ``field_names``."""
    write_order = expr(write_order_sql(fields))
    columns = [
        max_by("field_value", when(col("field_name") == name, write_order)).alias(name)
        for name in field_names
    ]
    return fields.groupBy(*POINT_KEY).agg(
        max_by("write_id", write_order).alias("write_id"), *columns
    )


def fields_to_readings(fields: DataFrame) -> DataFrame:
    """Convert sensor points to readings, using the latest ``write_id`` as ``reading_id``. Units are not stored."""
    return get_latest_points(
        filter_sensor_fields(fields), "value", "is_anomaly"
    ).selectExpr(
        "write_id AS reading_id",
        "event_time",
        "sensor_id",
        "sensor_type",
        f"coalesce(location, {UNKNOWN}) AS location",
        "value",
        "is_anomaly <=> 1D AS is_anomaly",
    )


def upsert(stored: DataFrame, updates: DataFrame) -> DataFrame:
    """Merge ``updates`` into ``stored`` and return the latest fields. Updates take precedence regardless of write id.

    Each row also has ``old_value`` (the previously stored value) and an ``updated`` flag. The merge is a single
    aggregation, which combines duplicate writes before the shuffle and treats null tags as equal.
    """
    combined = stored.selectExpr(
        *FIELD_COLUMNS, f"{write_order_sql(stored)} AS stored_id", "NULL AS update_id"
    ).unionByName(
        updates.selectExpr(*FIELD_COLUMNS, "NULL AS stored_id", "write_id AS update_id")
    )
    return combined.groupBy(*POINT_KEY, "field_name").agg(
        *exprs(
            "coalesce(max_by(field_value, update_id), max_by(field_value, stored_id)) AS field_value",
            "coalesce(max(update_id), max_by(write_id, stored_id)) AS write_id",
            "coalesce(max_by(written_at, update_id), max_by(written_at, stored_id)) AS written_at",
            "max_by(field_value, stored_id) AS old_value",
            "max(update_id) IS NOT NULL AS updated",
        )
    )


def get_value_changes(merged: DataFrame) -> DataFrame:
    """Classify each sensor point's value after an ``upsert`` as inserted, updated, unchanged or untouched."""
    return filter_sensor_fields(merged, "value").selectExpr(
        *TAGS,
        "event_time",
        "old_value",
        "field_value AS new_value",
        """CASE
            WHEN NOT updated THEN 'untouched'
            WHEN old_value IS NULL THEN 'inserted'
            WHEN old_value = field_value THEN 'unchanged'
            ELSE 'updated'
        END AS outcome""",
    )


def compute_window_feature_fields(
    fields: DataFrame, written_at: datetime, window_size: int = WINDOW_SIZE
) -> DataFrame:
    """Compute feature fields for stored sensor points over a trailing window partitioned by the four tags."""
    points = materialize(
        filter_finite_readings(
            get_latest_points(filter_sensor_fields(fields, "value"), "value")
        )
    )
    with_features = add_window_features(
        points, window_size, series=TAGS, order=["event_time"]
    )
    return points_to_fields(
        with_features,
        {FEATURE_PREFIX + short_name: name for name, short_name in SHORT_NAMES.items()},
        written_at,
    )


def find_stale_anomaly_flags(fields: DataFrame, thresholds: DataFrame) -> DataFrame:
    """Find sensor points whose stored ``old_flag`` is null or differs from the ``new_flag`` given by ``thresholds``."""
    field_names = ("value", "potential_anomaly")
    points = (
        get_latest_points(filter_sensor_fields(fields, *field_names), *field_names)
        .filter("value IS NOT NULL")
        .selectExpr("* EXCEPT (potential_anomaly)", "potential_anomaly = 1 AS old_flag")
    )
    return (
        apply_thresholds(points, thresholds)
        .filter("old_flag IS DISTINCT FROM potential_anomaly")
        .selectExpr(
            *POINT_KEY,
            "write_id",
            "value",
            "threshold",
            "old_flag",
            "potential_anomaly AS new_flag",
        )
    )


def build_writer_journal(
    validated: DataFrame,
    initial_point_count: int = 0,
    initial_error_count: int = 0,
    every: int = PROGRESS_INTERVAL,
) -> DataFrame:
    """Build the writer's journal entries: ``error``, ``stored_anomaly``, and one ``progress`` per ``every`` points."""
    outcomes = validated.selectExpr(
        "message_id",
        "reason IS NULL AS written",
        "potential_anomaly",
        *(
            f"IF(reason IS NULL, {name}, NULL) AS {name}"
            for name in ("sensor_id", "sensor_type", "value", "unit")
        ),
    )
    counters = {
        "points": ("sum", "IF(written, 1L, 0L)"),
        "failures": ("sum", "IF(written, 0L, 1L)"),
    }
    entry_kinds = f"""array(
        IF(NOT written, 'error', NULL),
        IF(written AND potential_anomaly, 'stored_anomaly', NULL),
        IF(written AND pmod(written_points, {every}) = 0, 'progress', NULL)
    )"""
    return (
        OrderedGroups(outcomes, [], ["message_id"])
        .cumulative(counters)
        .selectExpr(
            "*",
            f"points + {initial_point_count} AS written_points",
            f"failures + {initial_error_count} AS errors",
        )
        .selectExpr(
            "*",
            f"errors > {ERROR_LIMIT} AS too_many_errors",
            f"explode({entry_kinds}) AS entry_kind",
        )
        .filter("entry_kind IS NOT NULL")
    )


def compute_writer_progress(
    validated: DataFrame, every: int = PROGRESS_INTERVAL
) -> DataFrame:
    """Return the writer's counters for a validated log, once per ``every`` written points, plus the final totals."""
    outcomes = materialize(validated.drop("payload", "feature_fields"))
    progress = build_writer_journal(outcomes, every=every).filter(
        "entry_kind = 'progress'"
    )
    totals = outcomes.selectExpr(
        "'final' AS entry_kind",
        "count_if(reason IS NULL) AS written_points",
        "count(reason) AS errors",
    )
    return progress.unionByName(totals, allowMissingColumns=True).selectExpr(
        "entry_kind AS report_kind",
        "written_points",
        "errors",
        f"errors > {ERROR_LIMIT} AS too_many_errors",
        "message_id",
        "sensor_type",
        "value",
    )
