"""DuckDB reference SQL for the detection queries."""

from millwatch.plans.common_sql import (
    FLAGGED_MESSAGES,
    FLAGGED_READINGS,
    PAYLOAD_TIME,
    FINITE_READINGS_WITH_SENSOR,
    boolean_field,
    has_keys,
    text,
)
from millwatch.plans.storage_sql import VALIDATED_WRITES

DETECT_STREAM = f"""
SELECT message_id, message_key, sensor_id, sensor_type, value, threshold, potential_anomaly, alert_level
FROM ({FLAGGED_MESSAGES})
"""

MONITORING_END_TO_END = f"""
SELECT sensor_type, count(*) AS processed, count(alert_level) AS alerts,
       count(*) FILTER (alert_level = 'CRITICAL') AS critical_alerts,
       count(*) FILTER (potential_anomaly AND {has_keys("unit", "timestamp")}) AS notices,
       count(*) FILTER (stored) AS written, count(DISTINCT point) FILTER (stored) AS points
FROM (
    SELECT *, {has_keys("unit")} AND coalesce(json_type(doc, '$.features'), 'OBJECT') = 'OBJECT' AS stored,
           (sensor_id, {text("machine_id", "'unknown'")}, {text("location", "'unknown'")},
            coalesce({PAYLOAD_TIME}, received_at)) AS point
    FROM ({FLAGGED_MESSAGES})
) GROUP BY sensor_type
"""

ALERT_RECORDS = f"""
SELECT message_id, message_key, alert_level,
       list_sort(list_distinct(json_keys(doc) || ['potential_anomaly', 'threshold', 'processed_at', 'alert_level']))
           AS field_names,
       IF({has_keys("unit")},
          'Anomaly! ' || sensor_type || ': ' || {text("value")} || coalesce({text("unit")}, 'None'), NULL)
           AS log_line
FROM ({FLAGGED_MESSAGES}) WHERE potential_anomaly
"""

DETECT_BACKFILL = f"SELECT reading_id, threshold, potential_anomaly, alert_level FROM ({FLAGGED_READINGS})"

REGISTRY_DETECT = """
SELECT reading_id, sensor_id, value, alert_limit, IF(own IS NULL, 'type', 'sensor') AS limit_source,
       IF(value > coalesce(critical, 1.5 * alert_limit), 'CRITICAL', 'WARNING') AS alert_level
FROM (
    SELECT r.*, IF(isfinite(anomaly_threshold), anomaly_threshold, NULL) AS own,
           IF(isfinite(critical_threshold), critical_threshold, NULL) AS critical,
           coalesce(own, IF(isfinite(threshold), threshold, NULL)) AS alert_limit
    FROM readings r
    LEFT JOIN sensors s ON r.sensor_id = s.sensor_id
    LEFT JOIN thresholds t ON r.sensor_type = t.sensor_type
) WHERE isfinite(value) AND value > alert_limit
"""

ALERT_EPISODES = f"""
SELECT first(reading_id ORDER BY event_time, reading_id) AS first_reading_id, sensor_id, min(event_time) AS started_at,
       max(event_time) AS ended_at, count(*) AS readings, max(value) AS peak_value, min(alert_level) AS alert_level
FROM (
    SELECT *, row_number() OVER (PARTITION BY sensor_id ORDER BY event_time, reading_id)
              - row_number() OVER (PARTITION BY sensor_id, potential_anomaly ORDER BY event_time, reading_id) AS run
    FROM ({FLAGGED_READINGS}) WHERE sensor_id IS NOT NULL AND isfinite(value)
) WHERE potential_anomaly GROUP BY sensor_id, run
"""


def _window_features_sql(order_by: str, time_col: str) -> str:
    return f"""
    SELECT reading_id, sensor_id, IF(n >= 3, n, NULL) AS window_count, IF(n >= 3, mean, NULL) AS mean_value,
           IF(n >= 3, low, NULL) AS min_value, IF(n >= 3, high, NULL) AS max_value,
           IF(n >= 3, high - low, NULL) AS value_range, IF(n >= 3, sqrt(variance), NULL) AS std_value,
           IF(n >= 3, variance, NULL) AS variance_value,
           IF(n >= 3, IF(span > 0, (value - oldest) / span, 0), NULL) AS rate_of_change,
           IF(n >= 5, moving, NULL) AS moving_avg_5, IF(n >= 5, value - 1.2 * moving > 1e-9, NULL) AS above_moving_avg,
           IF(n >= 3, n = 10, NULL) AS window_complete
    FROM (
        SELECT *, count(*) OVER ten AS n, avg(value) OVER ten AS mean, min(value) OVER ten AS low,
               max(value) OVER ten AS high, var_samp(value) OVER ten AS variance, first_value(value) OVER ten AS oldest,
               (epoch_us({time_col}) - first_value(epoch_us({time_col})) OVER ten) / 1e6 AS span,
               avg(value) OVER (PARTITION BY sensor_id ORDER BY {order_by} ROWS 4 PRECEDING) AS moving
        FROM ({FINITE_READINGS_WITH_SENSOR})
        WINDOW ten AS (PARTITION BY sensor_id ORDER BY {order_by} ROWS 9 PRECEDING)
    )"""


SLIDING_FEATURES = _window_features_sql("event_time, reading_id", "event_time")
SLIDING_FEATURES_STREAM = _window_features_sql("reading_id", "received_at")

RULE_VS_LABEL = f"""
SELECT sensor_type, count(*) FILTER (flagged AND labelled) AS true_pos,
       count(*) FILTER (flagged AND NOT labelled) AS false_pos, count(*) FILTER (labelled AND NOT flagged) AS false_neg,
       count(*) FILTER (NOT flagged AND NOT labelled) AS true_neg,
       true_pos / nullif(true_pos + false_pos, 0) AS rule_precision,
       true_pos / nullif(true_pos + false_neg, 0) AS rule_recall,
       2 * true_pos / nullif(2 * true_pos + false_pos + false_neg, 0) AS f1
FROM (SELECT sensor_type, potential_anomaly AS flagged, is_anomaly IS TRUE AS labelled FROM ({FLAGGED_READINGS}))
WHERE sensor_type IS NOT NULL GROUP BY sensor_type
"""

FAULT_DETECTION_DELAY = f"""
SELECT arg_min(reading_id, turn) AS first_reading_id, sensor_id, min(event_time) AS started_at, count(*) AS readings,
       min(turn) FILTER (potential_anomaly) - min(turn) AS delay_readings,
       (epoch_us(min(event_time) FILTER (potential_anomaly)) - epoch_us(min(event_time))) / 1e6 AS delay_seconds
FROM (
    SELECT *, row_number() OVER (PARTITION BY sensor_id ORDER BY event_time, reading_id) AS turn,
           turn - row_number() OVER (PARTITION BY sensor_id, is_anomaly ORDER BY event_time, reading_id) AS run
    FROM ({FLAGGED_READINGS}) WHERE sensor_id IS NOT NULL AND isfinite(value)
) WHERE is_anomaly GROUP BY sensor_id, run HAVING readings >= 3
"""

MOVING_AVERAGE_VS_RULE = f"""
WITH first_arrivals AS (
    SELECT * FROM ({FLAGGED_READINGS}) WHERE sensor_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY sensor_id, event_time ORDER BY reading_id) = 1
), scored AS (
    SELECT *, value - 1.2 * avg(value) OVER five > 1e-9 AS spike FROM first_arrivals WHERE isfinite(value)
    WINDOW five AS (PARTITION BY sensor_id ORDER BY event_time ROWS 4 PRECEDING) QUALIFY count(*) OVER five = 5
)
SELECT sensor_type, count(*) AS scored, count(*) FILTER (spike) AS spikes,
       count(*) FILTER (potential_anomaly) AS flagged, count(*) FILTER (spike AND potential_anomaly) AS both_signals,
       count(*) FILTER (is_anomaly) AS labelled, count(*) FILTER (is_anomaly AND spike) AS spike_hits,
       count(*) FILTER (is_anomaly AND potential_anomaly) AS rule_hits
FROM scored WHERE sensor_type IS NOT NULL GROUP BY sensor_type
"""

TUNE_THRESHOLDS = """
WITH cases AS (
    SELECT sensor_type, value, is_anomaly, event_time < TIMESTAMP '2025-03-09' AS trains
    FROM readings WHERE sensor_type IS NOT NULL AND isfinite(value) AND is_anomaly IS NOT NULL
), candidates AS (
    SELECT sensor_type, value, count(*) FILTER (is_anomaly) OVER (PARTITION BY sensor_type) AS labelled,
           count(*) OVER above AS flagged, count(*) FILTER (is_anomaly) OVER above AS hits
    FROM cases WHERE trains
    WINDOW above AS (PARTITION BY sensor_type ORDER BY value DESC RANGE UNBOUNDED PRECEDING EXCLUDE GROUP)
), best AS (
    SELECT sensor_type, value AS best_threshold, 2 * hits / (flagged + labelled) AS train_f1
    FROM candidates WHERE labelled > 0
    QUALIFY row_number() OVER (PARTITION BY sensor_type ORDER BY train_f1 DESC, value DESC) = 1
)
SELECT sensor_type, best_threshold, train_f1,
       2 * count(*) FILTER (is_anomaly AND value > best_threshold)
         / nullif(count(*) FILTER (value > best_threshold) + count(*) FILTER (is_anomaly), 0) AS test_f1,
       threshold AS current_threshold,
       IF(threshold IS NULL, NULL, 2) * count(*) FILTER (is_anomaly AND value > threshold)
         / nullif(count(*) FILTER (value > threshold) + count(*) FILTER (is_anomaly), 0) AS current_test_f1
FROM best
LEFT JOIN thresholds USING (sensor_type)
LEFT JOIN (SELECT * FROM cases WHERE NOT trains) USING (sensor_type)
GROUP BY sensor_type, best_threshold, train_f1, threshold
"""

OPERATIONS_JOURNAL_STREAM = f"""
WITH counted AS (
    SELECT *, {text("unit")} AS unit, count(*) FILTER (reason IS NULL) OVER so_far AS points,
           count(reason) OVER so_far AS errors
    FROM ({VALIDATED_WRITES}) WINDOW so_far AS (ORDER BY message_id)
)
SELECT 'detected' AS entry_kind, message_id, sensor_id, sensor_type, value, {text("unit")} AS unit,
       NULL AS written_points, NULL AS errors, NULL AS too_many_errors
FROM ({FLAGGED_MESSAGES}) WHERE potential_anomaly
UNION ALL
SELECT 'error', message_id, NULL, NULL, NULL, NULL, points, errors, errors > 10 FROM counted WHERE reason IS NOT NULL
UNION ALL
SELECT 'stored_anomaly', message_id, sensor_id, sensor_type, value, unit, points, errors, errors > 10
FROM counted WHERE reason IS NULL AND {boolean_field("potential_anomaly")}
UNION ALL
SELECT 'progress', message_id, sensor_id, sensor_type, value, unit, points, errors, errors > 10
FROM counted WHERE reason IS NULL AND points % 20 = 0
"""

ALERT_CONTEXT = f"""
WITH placed AS MATERIALIZED (
    SELECT reading_id, sensor_id, event_time, value, potential_anomaly, sensors.location
    FROM ({FLAGGED_READINGS}) LEFT JOIN sensors USING (sensor_id) WHERE sensor_id IS NOT NULL AND isfinite(value)
)
SELECT alert.reading_id, alert.sensor_id, alert.value, near.sensor_id AS neighbour_id,
       near.reading_id AS neighbour_reading_id, near.value AS neighbour_value, near.potential_anomaly AS neighbour_over,
       (epoch_us(alert.event_time) - epoch_us(near.event_time)) / 1e6 AS age_seconds
FROM (FROM placed WHERE potential_anomaly) AS alert LEFT JOIN placed AS near
  ON near.location = alert.location AND near.sensor_id != alert.sensor_id
 AND near.event_time BETWEEN alert.event_time - INTERVAL 60 SECOND AND alert.event_time
QUALIFY row_number() OVER (
    PARTITION BY alert.reading_id, near.sensor_id ORDER BY near.event_time DESC, near.reading_id DESC
) = 1
"""
