"""Threshold-based detection: a value strictly above its threshold is a potential anomaly."""

from __future__ import annotations

from pyspark.sql import DataFrame, GroupedData
from pyspark.sql.functions import expr

from millwatch.functions import exprs, payload
from millwatch.functions.clock import epoch_seconds_now, from_epoch_seconds
from millwatch.functions.numeric import exceeds, finite, severity
from millwatch.operators.lookup import lookup
from millwatch.operators.messages import (
    IDENTITY_IS_STRING,
    decode_fields,
    validate_messages,
    add_raw_number_text,
)
from millwatch.operators.ordered import OrderedGroups
from millwatch.operators.readings import EVENT_ORDER, filter_finite_readings

_PUBLISHED_SCHEMA = """sensor_id STRING, sensor_type STRING, value DOUBLE, threshold DOUBLE, potential_anomaly BOOLEAN,
    alert_level STRING, processed_at DECIMAL(18, 6)"""

# SQL over the output of ``detect_messages``: the journal entry for an anomaly, or null for any other message.
ANOMALY_ENTRY = f"""IF(potential_anomaly, struct(
    'detected' AS entry_kind, {payload.text("body.sensor_id")} AS sensor_id, sensor_type, value,
    {payload.text("body.unit")} AS unit
), NULL)"""


def apply_thresholds(readings: DataFrame, thresholds: DataFrame) -> DataFrame:
    """Add ``threshold``, ``potential_anomaly`` and ``alert_level``. A type without a threshold is never anomalous."""
    return lookup(readings, thresholds, "sensor_type").selectExpr(
        "*",
        f"{exceeds('value', 'threshold')} AS potential_anomaly",
        f"{severity('value', 'threshold')} AS alert_level",
    )


def detect_messages(messages: DataFrame, thresholds: DataFrame) -> DataFrame:
    """Validate raw messages and apply the thresholds, on a batch or streaming DataFrame.

    A valid message gets ``processed_json``: its payload plus the anomaly flag, threshold and processing time.
    An anomaly also gets ``alert_json``, which adds the alert level.
    """
    required = ("sensor_id", "sensor_type", "value")
    result_fields = {
        "potential_anomaly": "potential_anomaly",
        "threshold": "threshold",
        "processed_at": epoch_seconds_now(),
    }
    alert_fields = {**result_fields, "alert_level": "alert_level"}
    rules = {
        "bad_identity": IDENTITY_IS_STRING,
        "bad_value": f"{payload.kind('body.value')} = 'number'",
    }
    validated = validate_messages(
        decode_fields(messages, *required, "unit", *alert_fields), required, rules
    ).selectExpr(
        "*",
        f"{payload.text('body.sensor_type')} AS sensor_type",
        "IF(reason IS NULL, try_cast(body.value AS DOUBLE), NULL) AS value",
    )
    return apply_thresholds(validated, thresholds).selectExpr(
        "*",
        f"IF(reason IS NULL, {payload.set_fields('payload', 'body', result_fields)}, NULL) AS processed_json",
        f"IF(potential_anomaly, {payload.set_fields('payload', 'body', alert_fields)}, NULL) AS alert_json",
    )


def alert_records(detected: DataFrame) -> DataFrame:
    """Select the alerts from the output of ``detect_messages``, each with its JSON field names and a log line."""
    anomalies = add_raw_number_text(
        detected.filter("potential_anomaly"), "value", "unit"
    )
    value, unit = (
        payload.format_field(f"body.{key}", f"spelled.{key}")
        for key in ("value", "unit")
    )
    return anomalies.selectExpr(
        "message_id",
        "message_key",
        "alert_level",
        "alert_json",
        "sort_array(json_object_keys(alert_json)) AS field_names",
        f"concat('Anomaly! ', sensor_type, ': ', {value}, {unit}) AS log_line",
    )


def parse_published_verdicts(messages: DataFrame) -> DataFrame:
    """Parse messages published by the detector, decoding the fields it guarantees into columns."""
    decoded = messages.selectExpr(
        "* EXCEPT (payload)",
        f"inline(array(from_json(payload, '{_PUBLISHED_SCHEMA}')))",
    )
    return decoded.withColumn("processed_at", expr(from_epoch_seconds("processed_at")))


def find_registry_alerts(
    readings: DataFrame, sensors: DataFrame, thresholds: DataFrame
) -> DataFrame:
    """Return readings above their sensor's registered threshold, falling back to the threshold for their type."""
    sensor_thresholds = sensors.selectExpr(
        "sensor_id",
        f"{finite('anomaly_threshold')} AS own_limit",
        f"{finite('critical_threshold')} AS critical_limit",
    )
    type_thresholds = thresholds.selectExpr(
        "sensor_type", f"{finite('threshold')} AS type_limit"
    )
    values = filter_finite_readings(readings).select(
        "reading_id", "sensor_id", "sensor_type", "value"
    )
    return (
        lookup(
            lookup(values, type_thresholds, "sensor_type"),
            sensor_thresholds,
            "sensor_id",
        )
        .selectExpr("*", "coalesce(own_limit, type_limit) AS alert_limit")
        .filter("value > alert_limit")
        .selectExpr(
            "reading_id",
            "sensor_id",
            "value",
            "alert_limit",
            "IF(own_limit IS NULL, 'type', 'sensor') AS limit_source",
            f"{severity('value', 'alert_limit', 'critical_limit')} AS alert_level",
        )
    )


def group_consecutive_readings(
    readings: DataFrame, thresholds: DataFrame, condition: str
) -> GroupedData:
    """Group each sensor's consecutive readings that meet ``condition``, a predicate on ``apply_thresholds`` output.

    Each row gets its ``position`` in event-time order. Readings without a finite value neither extend nor end a run.
    """
    values = filter_finite_readings(readings, "sensor_id").select(
        "sensor_id", *EVENT_ORDER, "sensor_type", "value", "is_anomaly"
    )
    # Gaps and islands: the running count of non-matching readings is constant within a run.
    numbered = OrderedGroups(
        apply_thresholds(values, thresholds), ["sensor_id"], EVENT_ORDER
    ).cumulative(
        {"run": ("sum", f"IF({condition}, 0L, 1L)"), "position": ("sum", "1L")}
    )
    return numbered.filter(condition).groupBy("sensor_id", "run")


def find_alert_episodes(readings: DataFrame, thresholds: DataFrame) -> DataFrame:
    """Return one row per run of a sensor's over-threshold readings. Only a reading within the threshold ends a run."""
    episodes = group_consecutive_readings(
        readings, thresholds, "potential_anomaly"
    ).agg(
        *exprs(
            "min_by(reading_id, position) AS first_reading_id",
            "min(event_time) AS started_at",
            "max(event_time) AS ended_at",
            "count(*) AS readings",
            "max(value) AS peak_value",
            "IF(bool_or(alert_level = 'CRITICAL'), 'CRITICAL', 'WARNING') AS alert_level",
        )
    )
    return episodes.selectExpr("first_reading_id", "* EXCEPT (first_reading_id, run)")
