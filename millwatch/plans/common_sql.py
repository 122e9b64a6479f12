"""DuckDB SQL fragments shared by the reference queries."""


def objects(log_table: str) -> str:
    """Build SQL that deduplicates a log and adds ``doc``: the payload if it is a JSON object, otherwise null."""
    return f"""
        SELECT *, IF(json_type(IF(json_valid(payload), payload, NULL)) = 'OBJECT', payload, NULL) AS doc
        FROM (SELECT DISTINCT * FROM {log_table})"""


def has_keys(*keys: str) -> str:
    return " AND ".join(f"json_type(doc, '$.{key}') IS NOT NULL" for key in keys)


def text(key: str, absent: str = "NULL") -> str:
    return f"IF({has_keys(key)}, json_extract_string(doc, '$.{key}'), {absent})"


def boolean_field(key: str) -> str:
    return f"IF({has_keys(key)}, IF(json_type(doc, '$.{key}') = 'BOOLEAN', {text(key)} = 'true', NULL), false)"


def round_timestamp(timestamp: str, seconds: int) -> str:
    """Build SQL that rounds ``timestamp`` to the nearest multiple of ``seconds``, using half-even rounding."""
    interval_us = seconds * 1_000_000
    quotient = f"(epoch_us({timestamp}) // {interval_us})"
    twice_remainder = f"(2 * (epoch_us({timestamp}) % {interval_us}))"
    return f"make_timestamp(({quotient} + IF({twice_remainder} > {interval_us} OR ({twice_remainder} = {interval_us} AND {quotient} % 2 = 1), 1, 0)) * {interval_us})"


def deduplicate_per_second(readings: str) -> str:
    """Build SQL that keeps the earliest row of ``readings`` per sensor and rounded second."""
    return f"""
        SELECT * FROM {readings}
        QUALIFY row_number() OVER (PARTITION BY sensor_id, {round_timestamp("event_time", 1)}
                                   ORDER BY event_time, reading_id) = 1"""


def csv_rows(readings: str) -> str:
    """Build SQL for the rows of ``readings`` after a round trip through the cleaned CSV export."""
    return f"""
        SELECT strftime(event_time, '%Y-%m-%d %H:%M:%S') AS time_text, nullif(sensor_id, '') AS sensor_id,
               nullif(sensor_type, '') AS sensor_type, nullif(location, '') AS location,
               IF(isnan(value), NULL, value) AS value, nullif(unit, '') AS unit, is_anomaly
        FROM ({deduplicate_per_second(readings)})"""


JSON_NUMBER_TYPES = "'DOUBLE', 'BIGINT', 'UBIGINT'"
IDENTITY_IS_STRING = " AND ".join(
    f"json_type(doc, '$.{key}') IN ('VARCHAR', 'NULL')"
    for key in ("sensor_id", "sensor_type")
)

_TIMESTAMP_TEXT = text("timestamp")
PAYLOAD_TIME = rf"""
    CASE WHEN regexp_full_match({_TIMESTAMP_TEXT}, '\d{{4}}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d+)?(Z|[+-]\d\d:\d\d)?')
    THEN try_cast(regexp_extract({_TIMESTAMP_TEXT}, '^.{{19}}(\.\d+)?') AS TIMESTAMP)
         - coalesce(try_cast(regexp_extract({_TIMESTAMP_TEXT}, '\+(\d\d:\d\d)$', 1) || ':00' AS INTERVAL), INTERVAL 0 HOUR)
         + coalesce(try_cast(regexp_extract({_TIMESTAMP_TEXT}, '-(\d\d:\d\d)$', 1) || ':00' AS INTERVAL), INTERVAL 0 HOUR) END"""

OVER = "coalesce(value > threshold AND NOT isnan(value), false)"
ALERT_LEVEL = f"CASE WHEN NOT {OVER} THEN NULL WHEN value > 1.5 * threshold THEN 'CRITICAL' ELSE 'WARNING' END"

FLAGGED_READINGS = f"""
    SELECT readings.*, threshold, {OVER} AS potential_anomaly, {ALERT_LEVEL} AS alert_level
    FROM readings LEFT JOIN thresholds USING (sensor_type)"""

FLAGGED_MESSAGES = f"""
    SELECT *, {OVER} AS potential_anomaly, {ALERT_LEVEL} AS alert_level
    FROM (
        SELECT *, {text("sensor_id")} AS sensor_id, {text("sensor_type")} AS sensor_type,
               try_cast({text("value")} AS DOUBLE) AS value
        FROM ({objects("raw_messages")})
        WHERE {IDENTITY_IS_STRING} AND json_type(doc, '$.value') IN ({JSON_NUMBER_TYPES})
    ) LEFT JOIN thresholds USING (sensor_type)"""

PARSED_READINGS = f"""
    SELECT message_id AS reading_id, {PAYLOAD_TIME} AS event_time, {text("sensor_id")} AS sensor_id,
           {text("sensor_type")} AS sensor_type, {text("location", "'unknown'")} AS location,
           try_cast({text("value")} AS DOUBLE) AS value, {text("unit", "''")} AS unit,
           {boolean_field("is_anomaly")} AS is_anomaly, received_at
    FROM ({objects("raw_messages")})
    WHERE {IDENTITY_IS_STRING} AND json_type(doc, '$.value') IN ({JSON_NUMBER_TYPES}, 'NULL') AND event_time IS NOT NULL"""

FINITE_OR_NULL = (
    "SELECT * REPLACE (IF(isfinite(value), value, NULL) AS value) FROM readings"
)
FINITE_READINGS_WITH_TYPE = (
    "SELECT * FROM readings WHERE sensor_type IS NOT NULL AND isfinite(value)"
)
FINITE_READINGS_WITH_SENSOR = (
    "SELECT * FROM readings WHERE sensor_id IS NOT NULL AND isfinite(value)"
)

ANOMALY_COUNT = "count(*) FILTER (is_anomaly)"
STATISTICS = """avg(value) AS mean_value, stddev_samp(value) AS std_value, min(value) AS min_value,
    quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.5) AS median_value, quantile_cont(value, 0.75) AS q3,
    max(value) AS max_value"""
