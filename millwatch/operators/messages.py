"""Validation and decoding of the JSON messages in a log.

Each consumer has its own validation rules. A ``validate_*`` function keeps every message and adds ``reason``, which is
null for valid ones; ``accepted`` and ``get_rejected_messages`` split the result. All of this also works on streams.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from millwatch.functions import exprs, payload
from millwatch.functions.clock import parse_iso_time, timestamp
from millwatch.functions.numeric import percent
from millwatch.functions.payload import kind
from millwatch.operators.lookup import lookup
from millwatch.workspace import materialize

UNKNOWN = "'unknown'"
IDENTITY_IS_STRING = " AND ".join(
    f"{kind(f'body.{key}')} IN ('string', 'null')"
    for key in ("sensor_id", "sensor_type")
)

# Columns needed to quarantine a message. The payload is most of a message's size, so it is nulled for valid ones.
ENVELOPE_COLUMNS = (
    "message_id",
    "message_key",
    "IF(reason IS NULL, NULL, payload) AS payload",
    "received_at",
    "reason",
    "missing_field",
)


def add_column_without_inlining(df: DataFrame, column_name: str, sql: str) -> DataFrame:
    """Add a column through a one-row generator, so that Catalyst does not inline its expression into later filters."""
    return df.selectExpr("*", f"explode(array({sql})) AS {column_name}")


def decode(messages: DataFrame, schema: str) -> DataFrame:
    """Add ``body``, the payload parsed with ``schema``, or null if the payload is not a single JSON object."""
    parsed = add_column_without_inlining(
        messages, "_framed", payload.parse_with_sentinel("payload")
    )
    return add_column_without_inlining(
        parsed, "body", payload.extract_json_object("_framed", "payload", schema)
    ).drop("_framed")


def decode_fields(messages: DataFrame, *fields: str) -> DataFrame:
    """Add ``body``, a struct with the given top-level payload fields as VARIANT."""
    return decode(messages, payload.schema_for_fields(fields))


def add_raw_number_text(messages: DataFrame, *fields: str) -> DataFrame:
    """Add ``spelled``, a struct like ``body`` that preserves numbers as their original JSON text."""
    parsed = f"try_parse_json({payload.quote_numbers('payload')})"
    return add_column_without_inlining(
        messages,
        "spelled",
        f"try_cast({parsed} AS {payload.schema_for_fields(fields)})",
    )


def add_payload_timestamp(decoded: DataFrame, column_name: str) -> DataFrame:
    """Parse ``body.timestamp`` into the UTC column ``column_name``; null if it is missing or invalid."""
    with_raw_timestamp = decoded.selectExpr(
        "*", f"{payload.text('body.timestamp')} AS _stamp"
    )
    return add_column_without_inlining(
        with_raw_timestamp, column_name, parse_iso_time("_stamp")
    ).drop("_stamp")


def validate_messages(
    decoded: DataFrame,
    required_fields: Sequence[str],
    rules: Mapping[str, str] | None = None,
) -> DataFrame:
    """Add ``reason`` and ``missing_field``. ``rules`` maps reasons to conditions; the first failure is reported."""
    missing_cases = " ".join(
        f"WHEN body.{field} IS NULL THEN '{field}'" for field in required_fields
    )
    rule_cases = " ".join(
        f"WHEN ({condition}) IS NOT TRUE THEN '{reason}'"
        for reason, condition in (rules or {}).items()
    )
    checked = decoded.selectExpr(
        "*", f"CASE WHEN body IS NULL THEN NULL {missing_cases} END AS missing_field"
    )
    reason_sql = f"""CASE
        WHEN body IS NULL THEN 'not_json_object'
        WHEN missing_field IS NOT NULL THEN 'missing_field'
        {rule_cases}
    END"""
    return add_column_without_inlining(checked, "reason", reason_sql)


def accepted(validated: DataFrame) -> DataFrame:
    """Return the messages that passed validation."""
    return validated.filter("reason IS NULL").drop("reason", "missing_field")


def get_rejected_messages(validated: DataFrame) -> DataFrame:
    """Return the messages that failed validation, with their original payload and the rejection reason."""
    return validated.filter("reason IS NOT NULL").selectExpr(*ENVELOPE_COLUMNS)


def validate_readings(messages: DataFrame) -> DataFrame:
    """Validate raw messages for analysis, which requires a valid timestamp but allows a null value."""
    required_fields = ("sensor_id", "sensor_type", "value", "timestamp")
    decoded = add_payload_timestamp(
        decode_fields(messages, *required_fields, "location", "unit", "is_anomaly"),
        "event_time",
    )
    rules = {
        "bad_identity": IDENTITY_IS_STRING,
        "bad_value": f"{kind('body.value')} IN ('number', 'null')",
        "bad_timestamp": "event_time IS NOT NULL",
    }
    return validate_messages(decoded, required_fields, rules).selectExpr(
        *ENVELOPE_COLUMNS,
        "event_time",
        f"{payload.text('body.sensor_id')} AS sensor_id",
        f"{payload.text('body.sensor_type')} AS sensor_type",
        f"{payload.text('body.location', absent=UNKNOWN)} AS location",
        "try_cast(body.value AS DOUBLE) AS value",
        f"""{payload.text("body.unit", absent="''")} AS unit""",
        f"{payload.parse_boolean('body.is_anomaly')} AS is_anomaly",
    )


def to_readings(validated: DataFrame) -> DataFrame:
    """Convert the valid rows from ``validate_readings`` to readings, using the log position as ``reading_id``."""
    return (
        accepted(validated)
        .drop("message_key", "payload")
        .withColumnRenamed("message_id", "reading_id")
    )


def add_calendar_columns(readings: DataFrame) -> DataFrame:
    """Add the UTC hour and minute of each reading."""
    return readings.selectExpr(
        "*", "hour(event_time) AS hour_of_day", "minute(event_time) AS minute_of_hour"
    )


def fetch_readings(
    messages: DataFrame, since: datetime | None = None, limit: int = 3000
) -> DataFrame:
    """Return the first ``limit`` readings received at or after ``since``, numbered by ``fetch_position``.

    Invalid messages are rare, so the head of the log is parsed first, and the rest only if that yields too few rows.
    """
    if since:
        messages = messages.filter(f"received_at >= {timestamp(since)}")

    def get_first_readings(log: DataFrame) -> DataFrame:
        return to_readings(validate_readings(log)).orderBy("reading_id").limit(limit)

    head_size = 2 * limit
    head_ids = messages.select("message_id").orderBy("message_id").limit(head_size)
    message_count, last_id = head_ids.selectExpr("count(*)", "max(message_id)").first()
    readings = materialize(
        get_first_readings(messages.filter(col("message_id") <= last_id))
    )
    if message_count == head_size and readings.count() < limit:
        readings = get_first_readings(messages)
    return readings.selectExpr(
        "*", "CAST(row_number() OVER (ORDER BY reading_id) AS BIGINT) AS fetch_position"
    )


def profile_payload_fields(logs: Mapping[str, DataFrame]) -> DataFrame:
    """Count top-level payload fields by log and JSON type, to detect schema drift."""
    named_logs = [
        log.select(lit(name).alias("log_name"), "payload", "received_at")
        for name, log in logs.items()
    ]
    objects = decode(
        reduce(DataFrame.unionByName, named_logs), payload.ALL_FIELDS_SCHEMA
    ).filter("body IS NOT NULL")
    entries = objects.selectExpr(
        "log_name",
        "received_at",
        "posexplode_outer(body) AS (entry, field_name, field)",
    )
    # Each object is also counted once, under its first field, which avoids a second pass for the totals.
    field_counts = materialize(
        entries.groupBy(
            *exprs("log_name", "field_name", f"{kind('field')} AS json_kind")
        ).agg(
            *exprs(
                "count(*) AS messages",
                "count_if(coalesce(entry, 0) = 0) AS objects",
                "min(received_at) AS first_seen",
                "max(received_at) AS last_seen",
            )
        )
    )
    totals = field_counts.groupBy("log_name").agg(F.sum("objects").alias("all_objects"))
    return lookup(
        field_counts.filter("field_name IS NOT NULL"), totals, "log_name"
    ).selectExpr(
        "log_name",
        "field_name",
        "json_kind",
        "messages",
        f"{percent('messages', 'all_objects')} AS share_pct",
        "first_seen",
        "last_seen",
    )
