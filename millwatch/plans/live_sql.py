"""DuckDB reference SQL for the live queries."""

from millwatch.plans.common_sql import (
    ANOMALY_COUNT,
    FINITE_OR_NULL,
    FLAGGED_READINGS,
    PARSED_READINGS,
    FINITE_READINGS_WITH_TYPE,
    csv_rows,
    round_timestamp,
)

LIVE_ANALYSIS_STREAM = f"""
SELECT cycle_start, sensor_type, count(*) AS readings, {ANOMALY_COUNT} AS anomalies,
       (sum(count(*)) OVER whole)::BIGINT AS cycle_readings, (sum({ANOMALY_COUNT}) OVER whole)::BIGINT AS cycle_anomalies,
       min(min(event_time)) OVER whole AS cycle_first_time, max(max(event_time)) OVER whole AS cycle_last_time
FROM (SELECT *, date_trunc('minute', received_at) AS cycle_start FROM ({PARSED_READINGS}))
GROUP BY cycle_start, sensor_type WINDOW whole AS (PARTITION BY cycle_start) QUALIFY sensor_type IS NOT NULL
"""

LIVE_CYCLE_SERIES = f"""
SELECT reading_id, date_trunc('minute', received_at) AS cycle_start, sensor_type,
       row_number() OVER (PARTITION BY cycle_start, sensor_type ORDER BY event_time, reading_id) AS series_position,
       event_time, value, IF(is_anomaly, value, NULL) AS anomaly_value
FROM ({PARSED_READINGS}) WHERE sensor_type IS NOT NULL
"""

LIVE_FINAL_EXPORT = csv_rows(f"""(
    SELECT * FROM ({PARSED_READINGS})
    QUALIFY reading_id = min(reading_id) OVER (PARTITION BY sensor_id, event_time))""")

LIVE_PERIODIC_EXPORTS = f"""
WITH arrivals AS (
    SELECT *, (epoch_us(received_at) - min(epoch_us(received_at)) OVER ()) // 21_600_000_000 + 1 AS arrival_cycle
    FROM readings
), exports AS (
    SELECT DISTINCT 'cycle' AS export_kind, arrival_cycle AS cycle_number FROM arrivals WHERE arrival_cycle % 10 = 0
    UNION ALL
    SELECT 'final', max(arrival_cycle) FROM arrivals
), contents AS (
    SELECT *, row_number() OVER (PARTITION BY export_kind, cycle_number, sensor_id, {round_timestamp("event_time", 1)}
                                 ORDER BY event_time, reading_id) = 1 AS kept
    FROM exports JOIN arrivals ON arrival_cycle <= cycle_number
)
SELECT export_kind, cycle_number, count(*) AS accumulated, count(DISTINCT (sensor_id, event_time)) AS distinct_readings,
       count(*) FILTER (kept) AS records, min(event_time) FILTER (kept) AS first_time,
       max(event_time) FILTER (kept) AS last_time
FROM contents GROUP BY export_kind, cycle_number
"""

LIVE_HISTOGRAM_STREAM = f"""
WITH spans AS (
    SELECT *, min(value) OVER cell AS least_value, max(value) OVER cell AS greatest_value
    FROM (SELECT *, date_trunc('minute', received_at) AS cycle_start FROM ({FINITE_READINGS_WITH_TYPE}))
    WINDOW cell AS (PARTITION BY cycle_start, sensor_type)
), ranges AS (
    SELECT *, least_value - IF(least_value = greatest_value, 0.5, 0) AS range_low,
           greatest_value + IF(least_value = greatest_value, 0.5, 0) AS range_high
    FROM spans
)
SELECT cycle_start, sensor_type,
       least(floor(10 * (value - range_low) / (range_high - range_low) + 1e-9), 9)::INT AS bin_index,
       range_low, range_high, count(*) AS readings
FROM ranges GROUP BY ALL
"""

MINUTE_STATS_STREAM = f"""
SELECT date_trunc('minute', event_time) AS minute_start, location, sensor_type, count(*) AS readings,
       {ANOMALY_COUNT} AS anomalies, avg(value) AS mean_value, min(value) AS min_value, max(value) AS max_value
FROM ({FINITE_OR_NULL}) WHERE sensor_type IS NOT NULL GROUP BY minute_start, location, sensor_type
"""

SENSOR_STATE_STREAM = f"""
SELECT sensor_id, reading_id, event_time, sensor_type, value, coalesce(alert_level, 'OK') AS sensor_state,
       count(*) OVER own AS readings, count(alert_level) OVER own AS alerts
FROM ({FLAGGED_READINGS}) WHERE sensor_id IS NOT NULL AND isfinite(value) WINDOW own AS (PARTITION BY sensor_id)
QUALIFY row_number() OVER (PARTITION BY sensor_id ORDER BY event_time DESC, reading_id DESC) = 1
"""
