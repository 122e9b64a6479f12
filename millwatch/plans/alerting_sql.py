"""DuckDB SQL reference implementations of the alert queries."""

from millwatch.plans.common_sql import has_keys, objects, text


def _format_field_sql(key: str, default: str = "NULL") -> str:
    return f"""CASE json_type(doc, '$.{key}') WHEN 'NULL' THEN 'None'
        WHEN 'BOOLEAN' THEN IF({text(key)} = 'true', 'True', 'False') ELSE {text(key, default)} END"""


_ALERTS = f"""
    SELECT message_id, received_at, {text("sensor_id")} AS sensor_id,
           coalesce({text("location")}, 'unknown') AS location,
           IF({text("alert_level")} = 'CRITICAL', 'CRITICAL', 'WARNING') AS alert_level
    FROM ({objects("alert_messages")}) WHERE json_type(doc, '$.sensor_id') = 'VARCHAR'"""

ALERT_NOTICES_STREAM = f"""
SELECT message_id, {_format_field_sql("alert_level", "'WARNING'")} AS alert_level,
       concat_ws(chr(10), 'Sensor: ' || {_format_field_sql("sensor_type")}, 'Location: ' || {_format_field_sql("location", "'unknown'")},
                 'Value: ' || {_format_field_sql("value")} || ' ' || {_format_field_sql("unit")}, 'Level: ' || alert_level,
                 'Time: ' || {_format_field_sql("timestamp")}) AS notice
FROM ({objects("alert_messages")}) WHERE {has_keys("sensor_type", "value", "unit", "timestamp")}
"""

ALERT_COUNTS_STREAM = f"""
SELECT window_start, location, count(*) AS alerts, count(*) FILTER (alert_level = 'CRITICAL') AS critical_alerts,
       count(DISTINCT sensor_id) AS sensors
FROM (
    SELECT *, time_bucket(INTERVAL 15 MINUTE, received_at) - to_minutes(unnest([0, 15, 30, 45])) AS window_start
    FROM ({_ALERTS})
) GROUP BY window_start, location
"""

ALERT_THROTTLE_STREAM = f"""
WITH RECURSIVE alerts AS MATERIALIZED (
    SELECT *, row_number() OVER (PARTITION BY sensor_id, alert_level ORDER BY message_id) AS turn FROM ({_ALERTS})
), decided AS (
    SELECT message_id, sensor_id, alert_level, turn, message_id AS covered_by, received_at AS sent_at
    FROM alerts WHERE turn = 1
    UNION ALL
    SELECT a.message_id, a.sensor_id, a.alert_level, a.turn,
           IF(a.received_at >= d.sent_at + INTERVAL 5 MINUTE, a.message_id, d.covered_by),
           IF(a.received_at >= d.sent_at + INTERVAL 5 MINUTE, a.received_at, d.sent_at)
    FROM decided d JOIN alerts a ON a.sensor_id = d.sensor_id AND a.alert_level = d.alert_level AND a.turn = d.turn + 1
)
SELECT message_id, sensor_id, alert_level, message_id = covered_by AS is_sent, covered_by FROM decided
"""

TOP_ALERTING_SENSORS = f"""
SELECT alert_day, row_number() OVER (PARTITION BY alert_day ORDER BY alerts DESC, critical_alerts DESC, sensor_id)
           AS day_rank,
       sensor_id, alerts, critical_alerts, 100 * alerts / sum(alerts) OVER (PARTITION BY alert_day) AS share_pct
FROM (
    SELECT received_at::DATE AS alert_day, sensor_id, count(*) AS alerts,
           count(*) FILTER (alert_level = 'CRITICAL') AS critical_alerts
    FROM ({_ALERTS}) GROUP BY ALL
) QUALIFY day_rank <= 10
"""

ALERT_INCIDENTS_STREAM = f"""
WITH gaps AS (
    SELECT *, coalesce(received_at > lag(received_at) OVER place + INTERVAL 5 MINUTE, true) AS opens
    FROM ({_ALERTS}) WINDOW place AS (PARTITION BY location ORDER BY received_at, message_id)
), numbered AS (
    SELECT *, sum(opens::INT) OVER (PARTITION BY location ORDER BY received_at, message_id) AS incident FROM gaps
)
SELECT max(message_id) FILTER (opens) AS first_message_id, location, max(sensor_id) FILTER (opens) AS first_sensor_id,
       min(received_at) AS started_at, max(received_at) AS ended_at, count(*) AS alerts,
       count(*) FILTER (alert_level = 'CRITICAL') AS critical_alerts, count(DISTINCT sensor_id) AS sensors
FROM numbered GROUP BY location, incident
"""
