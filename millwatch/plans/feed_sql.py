"""DuckDB reference SQL for the feed queries."""

from millwatch.plans.common_sql import (
    JSON_NUMBER_TYPES,
    PARSED_READINGS,
    FINITE_READINGS_WITH_SENSOR,
    csv_rows,
    objects,
)

_RETENTION_DAYS = {"raw_messages": 7, "processed_messages": 7, "alert_messages": 30}

PARSE_READINGS = f"""
SELECT reading_id AS message_id, event_time, sensor_id, sensor_type, location, value, unit, is_anomaly,
       hour(event_time) AS hour_of_day, minute(event_time) AS minute_of_hour
FROM ({PARSED_READINGS})
"""

FETCH_BOUNDED = f"""
SELECT reading_id AS message_id, row_number() OVER (ORDER BY reading_id) AS fetch_position, event_time, sensor_id,
       sensor_type, value
FROM ({PARSED_READINGS}) WHERE received_at >= TIMESTAMP '2025-03-04 12:00:00' QUALIFY fetch_position <= 3000
"""

_ALL_OBJECTS = " UNION ALL ".join(
    f"SELECT '{log}' AS log_name, * FROM ({objects(log)})" for log in _RETENTION_DAYS
)

PAYLOAD_FIELD_PROFILE = f"""
WITH entries AS (
    SELECT log_name, received_at, objects, unnest(json_keys(doc)) AS field_name, unnest(json_type(doc, '$.*')) AS kind
    FROM (SELECT *, count(*) OVER (PARTITION BY log_name) AS objects FROM ({_ALL_OBJECTS}) WHERE doc IS NOT NULL)
)
SELECT log_name, field_name,
       CASE WHEN kind IN ({JSON_NUMBER_TYPES}) THEN 'number' WHEN kind = 'VARCHAR' THEN 'string' ELSE lower(kind) END
           AS json_kind,
       count(*) AS messages, 100 * count(*) / max(objects) AS share_pct, min(received_at) AS first_seen,
       max(received_at) AS last_seen
FROM entries GROUP BY ALL
"""

RETENTION_SWEEP = " UNION ALL ".join(f"""
    SELECT '{log}' AS log_name, received_at::DATE AS received_day, count(*) FILTER (kept) AS kept_rows,
           count(*) FILTER (NOT kept) AS expired_rows, min(received_at) FILTER (kept) AS oldest_kept
    FROM (SELECT *, received_at >= TIMESTAMP '2025-03-11 12:00:00' - INTERVAL {days} DAY AS kept FROM {log})
    GROUP BY received_day""" for log, days in _RETENTION_DAYS.items())

DEDUP_EXACT = """
SELECT reading_id, sensor_id, event_time, sensor_type, value, is_anomaly, count(*) OVER instant AS copies,
       count(DISTINCT IF(isfinite(value), value, NULL)) OVER instant > 1 AS conflicting
FROM readings WINDOW instant AS (PARTITION BY sensor_id, event_time) QUALIFY reading_id = min(reading_id) OVER instant
"""

DEDUP_STREAM = """
SELECT reading_id, sensor_id, event_time, sensor_type, value
FROM readings WHERE received_at <= event_time + INTERVAL 24 HOUR
QUALIFY row_number() OVER (PARTITION BY sensor_id, event_time ORDER BY received_at, reading_id) = 1
"""

EXPORT_CLEAN_CSV = csv_rows("readings")

FEED_QUALITY = """
SELECT sensor_id, count(*) AS readings, count(*) - count(DISTINCT event_time) AS resends,
       count(*) FILTER (value IS NULL OR NOT isfinite(value)) AS no_value, count(*) FILTER (delay > 60) AS late,
       count(*) FILTER (delay < 0) AS clock_ahead, count(*) FILTER (event_time < newest_before) AS out_of_order,
       max(delay) AS max_delay_seconds
FROM (
    SELECT *, (epoch_us(received_at) - epoch_us(event_time)) / 1e6 AS delay,
           max(event_time) OVER earlier AS newest_before
    FROM readings WHERE sensor_id IS NOT NULL
    WINDOW earlier AS (PARTITION BY sensor_id ORDER BY reading_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
) GROUP BY sensor_id
"""

STUCK_SENSOR_RUNS = f"""
SELECT sensor_id, last(reading_id ORDER BY event_time, reading_id) AS last_reading_id, min(event_time) AS started_at,
       max(event_time) AS ended_at, count(*) AS readings, value AS stuck_value
FROM (
    SELECT *, row_number() OVER (PARTITION BY sensor_id ORDER BY event_time, reading_id)
              - row_number() OVER (PARTITION BY sensor_id, value ORDER BY event_time, reading_id) AS run
    FROM ({FINITE_READINGS_WITH_SENSOR})
) GROUP BY sensor_id, value, run HAVING readings >= 10
"""

REGISTRY_CONFORMANCE = """
SELECT coalesce(r.sensor_id, s.sensor_id) AS sensor_id,
       CASE WHEN count(s.sensor_id) = 0 THEN 'unlisted' WHEN count(reading_id) = 0 THEN 'silent' ELSE 'active' END
           AS sensor_status,
       count(reading_id) AS readings, count(*) FILTER (r.sensor_type != s.sensor_type) AS wrong_type,
       count(*) FILTER (r.unit != s.unit) AS wrong_unit, count(*) FILTER (r.location != s.location) AS wrong_location,
       count(*) FILTER (isfinite(value) AND NOT isnan(normal_low) AND value < normal_low) AS below_range,
       count(*) FILTER (isfinite(value) AND NOT isnan(normal_high) AND value > normal_high) AS above_range
FROM (SELECT * FROM readings WHERE sensor_id IS NOT NULL) r FULL JOIN sensors s ON r.sensor_id = s.sensor_id
GROUP BY 1
"""

SENSOR_SILENCE_STREAM = """
SELECT *, (epoch_us(coalesce(back_at, (SELECT max(received_at) FROM readings))) - epoch_us(silent_from)) / 1e6
           AS silent_seconds
FROM (
    SELECT sensor_id, received_at AS silent_from,
           lead(received_at) OVER (PARTITION BY sensor_id ORDER BY received_at) AS back_at
    FROM (SELECT DISTINCT sensor_id, received_at FROM readings WHERE sensor_id IS NOT NULL)
) WHERE silent_seconds > 6 * 3600
"""

SENSOR_DRIFT = f"""
WITH normal AS (
    SELECT sensor_id, value, event_time >= TIMESTAMP '2025-03-09' AS recent
    FROM ({FINITE_READINGS_WITH_SENSOR}) WHERE is_anomaly IS NOT TRUE
), gaps AS (
    SELECT *, count(*) FILTER (recent) OVER below / nullif(count(*) FILTER (recent) OVER own, 0)
              - count(*) FILTER (NOT recent) OVER below / nullif(count(*) FILTER (NOT recent) OVER own, 0) AS gap
    FROM normal WINDOW own AS (PARTITION BY sensor_id), below AS (PARTITION BY sensor_id ORDER BY value)
)
SELECT sensor_id, count(*) FILTER (NOT recent) AS history_count, count(*) FILTER (recent) AS recent_count,
       median(value) FILTER (NOT recent) AS history_median, median(value) FILTER (recent) AS recent_median,
       max(abs(gap)) AS drift
FROM gaps GROUP BY sensor_id
"""
