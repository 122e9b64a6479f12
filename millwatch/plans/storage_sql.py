"""DuckDB reference SQL for the store queries."""

from millwatch.plans.common_sql import (
    JSON_NUMBER_TYPES,
    OVER,
    PAYLOAD_TIME,
    STATISTICS,
    boolean_field,
    has_keys,
    objects,
    round_timestamp,
    text,
)

_POINT_KEY = "sensor_id, sensor_type, machine_id, location, event_time"
_NOW = "TIMESTAMP '2025-03-11 12:00:00'"

_MISSING_FIELD_CASES = " ".join(
    f"WHEN NOT {has_keys(key)} THEN '{key}'"
    for key in ("sensor_id", "sensor_type", "value", "unit")
)
_IS_NUMERIC = rf"regexp_full_match({text('value')}, '\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*')"
VALIDATED_WRITES = f"""
    SELECT *, CASE WHEN doc IS NULL THEN NULL {_MISSING_FIELD_CASES} END AS missing_field,
           CASE WHEN doc IS NULL THEN 'not_json_object'
                WHEN missing_field IS NOT NULL THEN 'missing_field'
                WHEN {_IS_NUMERIC} IS NOT TRUE THEN 'bad_value'
                WHEN json_type(doc, '$.features') != 'OBJECT' THEN 'bad_features' END AS reason,
           {text("sensor_id")} AS sensor_id, {text("sensor_type")} AS sensor_type,
           {text("machine_id", "'unknown'")} AS machine_id, {text("location", "'unknown'")} AS location,
           coalesce({PAYLOAD_TIME}, received_at) AS event_time, try_cast({text("value")} AS DOUBLE) AS value
    FROM ({objects("processed_messages")})"""
_ACCEPTED_WRITES = f"SELECT * FROM ({VALIDATED_WRITES}) WHERE reason IS NULL"

_FEATURE_FIELDS = f"""
    SELECT message_id, {_POINT_KEY}, 'feature_' || name AS field_name,
           CASE entry WHEN 'true' THEN 1 WHEN 'false' THEN 0 ELSE try_cast(entry AS DOUBLE) END AS field_value
    FROM (
        SELECT *, unnest(json_keys(doc, '$.features')) AS name, unnest(json_type(doc, '$.features.*')) AS kind,
               unnest(json_extract_string(doc, '$.features.*')) AS entry
        FROM ({_ACCEPTED_WRITES})
    ) WHERE kind IN ({JSON_NUMBER_TYPES}, 'BOOLEAN')"""

COMPACT_STORE = f"""
SELECT measurement, {_POINT_KEY}, field_name, field_value, write_id, written_at, count(*) OVER field AS versions
FROM (SELECT DISTINCT * FROM point_fields)
WINDOW field AS (PARTITION BY measurement, {_POINT_KEY}, field_name) QUALIFY write_id = max(write_id) OVER field
"""

_SENSOR_POINTS = f"""
    SELECT {_POINT_KEY}, max(field_value) FILTER (field_name = 'value') AS value,
           max(field_value) FILTER (field_name = 'is_anomaly') = 1 AS is_anomaly,
           max(field_value) FILTER (field_name = 'potential_anomaly') = 1 AS flagged
    FROM ({COMPACT_STORE}) WHERE measurement = 'sensor_measurement' GROUP BY {_POINT_KEY}"""

STORE_POINTS_STREAM = f"""
WITH writes AS (
    {_FEATURE_FIELDS}
    UNION ALL
    SELECT message_id, {_POINT_KEY}, unnest(['value', 'is_anomaly', 'potential_anomaly']),
           unnest([value, {boolean_field("is_anomaly")}::DOUBLE, {boolean_field("potential_anomaly")}::DOUBLE])
    FROM ({_ACCEPTED_WRITES})
)
SELECT 'sensor_measurement' AS measurement, {_POINT_KEY}, field_name, field_value FROM writes WHERE field_value IS NOT NULL
QUALIFY message_id = max(message_id) OVER (PARTITION BY {_POINT_KEY}, field_name)
"""

WRITER_REJECTS = f"SELECT message_id, reason, missing_field, payload FROM ({VALIDATED_WRITES}) WHERE reason IS NOT NULL"

WRITER_PROGRESS = f"""
WITH counted AS (
    SELECT *, count(*) FILTER (reason IS NULL) OVER so_far AS written_points, count(reason) OVER so_far AS errors
    FROM ({VALIDATED_WRITES}) WINDOW so_far AS (ORDER BY message_id)
)
SELECT 'progress' AS report_kind, written_points, errors, errors > 10 AS too_many_errors, message_id, sensor_type, value
FROM counted WHERE reason IS NULL AND written_points % 20 = 0
UNION ALL
SELECT 'final', count(*) - count(reason), count(reason), count(reason) > 10, NULL, NULL, NULL FROM counted
"""

WRITER_ANOMALY_WARNINGS = f"""
SELECT message_id, sensor_id, value, {text("unit")} AS unit FROM ({_ACCEPTED_WRITES}) WHERE {boolean_field("potential_anomaly")}
"""

FLATTEN_FEATURES = (
    f"SELECT message_id, field_name, field_value FROM ({_FEATURE_FIELDS})"
)

ENRICH_FEATURES_STREAM = f"""
WITH windows AS (
    SELECT message_id, reason, count(*) OVER ten AS n, IF(n >= 5, avg(value) OVER five, NULL) AS moving,
           (epoch_us(received_at) - first_value(epoch_us(received_at)) OVER ten) / 1e6 AS span,
           [n, avg(value) OVER ten, min(value) OVER ten, max(value) OVER ten, max(value) OVER ten - min(value) OVER ten,
            stddev_samp(value) OVER ten, var_samp(value) OVER ten,
            IF(span > 0, (value - first_value(value) OVER ten) / span, 0), moving,
            (value - 1.2 * moving > 1e-9)::DOUBLE, (n = 10)::DOUBLE] AS features
    FROM ({VALIDATED_WRITES})
    WHERE json_type(doc, '$.sensor_id') = 'VARCHAR' AND {_IS_NUMERIC} AND isfinite(value)
      AND coalesce(json_type(doc, '$.features'), 'OBJECT') = 'OBJECT'
    WINDOW ten AS (PARTITION BY sensor_id ORDER BY message_id ROWS 9 PRECEDING),
           five AS (PARTITION BY sensor_id ORDER BY message_id ROWS 4 PRECEDING)
), computed AS (
    SELECT message_id, 'feature_' || unnest(['count', 'mean', 'min', 'max', 'range', 'std', 'variance',
               'rate_of_change', 'moving_avg_5', 'above_moving_avg', 'window_complete']) AS field_name,
           unnest(features) AS field_value
    FROM windows WHERE n >= 3 AND reason IS NULL
)
SELECT message_id, field_name, coalesce(new.field_value, sent.field_value) AS field_value
FROM (FROM computed WHERE isfinite(field_value)) AS new
FULL JOIN ({FLATTEN_FEATURES}) AS sent USING (message_id, field_name)
"""

REPLAY_INTO_STORE = f"""
SELECT {_POINT_KEY}, max(stored) AS old_value, coalesce(arg_max(sent, message_id), old_value) AS new_value,
       CASE WHEN count(sent) = 0 THEN 'untouched' WHEN old_value IS NULL THEN 'inserted'
            WHEN old_value = new_value THEN 'unchanged' ELSE 'updated' END AS outcome
FROM (
    SELECT {_POINT_KEY}, value AS stored FROM ({_SENSOR_POINTS}) WHERE value IS NOT NULL
    UNION ALL BY NAME
    SELECT {_POINT_KEY}, value AS sent, message_id FROM ({_ACCEPTED_WRITES})
) GROUP BY {_POINT_KEY}
"""

BACKFILL_STORE_FEATURES = f"""
WITH windows AS (
    SELECT {_POINT_KEY}, [count(*) OVER ten, avg(value) OVER ten, min(value) OVER ten, max(value) OVER ten,
                      max(value) OVER ten - min(value) OVER ten, stddev_samp(value) OVER ten, var_samp(value) OVER ten]
               AS features
    FROM ({_SENSOR_POINTS}) WHERE isfinite(value)
    WINDOW ten AS (PARTITION BY sensor_id, sensor_type, machine_id, location ORDER BY event_time ROWS 9 PRECEDING)
), writes AS (
    SELECT {_POINT_KEY}, 'feature_' || unnest(['count', 'mean', 'min', 'max', 'range', 'std', 'variance']) AS field_name,
           unnest(features) AS field_value, true AS recomputed
    FROM windows WHERE features[1] >= 3
    UNION ALL
    SELECT {_POINT_KEY}, field_name, field_value, false FROM ({COMPACT_STORE})
    WHERE measurement = 'sensor_measurement' AND starts_with(field_name, 'feature_')
)
SELECT * FROM writes QUALIFY row_number() OVER (PARTITION BY {_POINT_KEY}, field_name ORDER BY recomputed DESC) = 1
"""

RESCORE_STORED_POINTS = f"""
SELECT {_POINT_KEY}, value, threshold, flagged AS old_flag, {OVER} AS new_flag
FROM ({_SENSOR_POINTS}) LEFT JOIN thresholds USING (sensor_type)
WHERE value IS NOT NULL AND old_flag IS DISTINCT FROM new_flag
"""

STORE_PROBE_LAST_HOUR = f"""
SELECT * EXCLUDE (is_probe) FROM (
    SELECT measurement, {_POINT_KEY}, field_name, field_value, false AS is_probe FROM ({COMPACT_STORE})
    WHERE event_time >= {_NOW} - INTERVAL 1 HOUR AND event_time < {_NOW}
    UNION ALL
    SELECT 'temperature_sensor', 'sensor_1', NULL, NULL, NULL, {_NOW} - INTERVAL 1 SECOND, 'temperature', 25.6, true
) QUALIFY row_number() OVER (PARTITION BY measurement, {_POINT_KEY}, field_name ORDER BY is_probe DESC) = 1
"""

RECENT_READINGS = f"""
SELECT event_time, sensor_id, sensor_type, coalesce(location, 'unknown') AS location, value,
       is_anomaly IS TRUE AS is_anomaly
FROM ({_SENSOR_POINTS}) WHERE event_time >= {_NOW} - INTERVAL 150 MINUTE AND event_time < {_NOW}
"""

STORE_RANGE_REPORT = f"""
SELECT sensor_type, count(*) AS points, count(DISTINCT sensor_id) AS sensors, {STATISTICS},
       count(*) FILTER (is_anomaly) AS anomalies, 100 * anomalies / points AS anomaly_pct
FROM (SELECT * REPLACE (IF(isfinite(value), value, NULL) AS value) FROM ({_SENSOR_POINTS}))
WHERE event_time >= {_NOW} - INTERVAL 72 HOUR AND event_time < {_NOW} AND sensor_type IS NOT NULL
GROUP BY sensor_type
"""

DASHBOARD_ROLLUP = " UNION ALL ".join(
    f"""
    SELECT '{tier}' AS tier, date_trunc('{tier}', event_time)::TIMESTAMP AS period_start, location, sensor_type,
           count(*) AS points, avg(value) AS mean_value, min(value) AS min_value, max(value) AS max_value,
           count(*) FILTER (flagged) AS flagged
    FROM ({_SENSOR_POINTS}) WHERE isfinite(value) GROUP BY period_start, location, sensor_type"""
    for tier in ("hour", "day")
)

STORE_CATCH_UP = f"""
SELECT date_trunc('hour', event_time) AS hour_start, location, sensor_type, count(new) AS points,
       avg(new) AS mean_value, min(new) AS min_value, max(new) AS max_value,
       count(old) AS points_before, avg(old) AS mean_before
FROM (
    SELECT *, IF(isfinite(new_value), new_value, NULL) AS new, IF(isfinite(old_value), old_value, NULL) AS old
    FROM ({REPLAY_INTO_STORE})
) GROUP BY ALL HAVING count(new) > 0
"""

STORE_RANGE_ANALYSIS = f"""
WITH points AS (
    FROM ({_SENSOR_POINTS})
    WHERE sensor_type IS NOT NULL AND event_time >= {_NOW} - INTERVAL 72 HOUR AND event_time < {_NOW}
), valued AS (
    SELECT *, min(value) OVER own AS low, max(value) OVER own AS high FROM points WHERE isfinite(value)
    WINDOW own AS (PARTITION BY sensor_type)
), means AS (
    SELECT sensor_type, {round_timestamp("event_time", 60)} AS minute_time, avg(value) AS mean FROM valued GROUP BY ALL
), dense AS (
    FROM means QUALIFY 2 * count(*) OVER (PARTITION BY sensor_type) >= (SELECT count(DISTINCT minute_time) FROM means)
)
SELECT 'hourly_mean' AS section, sensor_type, hour(event_time)::VARCHAR AS item, avg(value) AS figure
FROM valued GROUP BY ALL
UNION ALL
SELECT 'histogram', sensor_type,
       IF(low = high, 15, least(floor(30 * (value - low) / (high - low) + 1e-9), 29))::INT::VARCHAR, count(*)
FROM valued GROUP BY ALL
UNION ALL
SELECT 'correlation', a.sensor_type, b.sensor_type,
       IF(least(max(a.mean) - min(a.mean), max(b.mean) - min(b.mean)) < 1e-9, NULL, corr(a.mean, b.mean))
FROM dense a JOIN dense b USING (minute_time) WHERE a.sensor_type != b.sensor_type GROUP BY ALL
UNION ALL
SELECT 'anomaly_hour', sensor_type, hour(event_time)::VARCHAR, count(*) FROM points WHERE is_anomaly GROUP BY ALL
UNION ALL
SELECT 'anomaly_location', sensor_type, coalesce(location, 'unknown'), count(*)
FROM points WHERE is_anomaly GROUP BY ALL
"""
