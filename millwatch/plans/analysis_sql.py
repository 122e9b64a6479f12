"""DuckDB reference SQL for the statistics queries."""

from millwatch.plans.common_sql import (
    ANOMALY_COUNT,
    FINITE_OR_NULL,
    PARSED_READINGS,
    FINITE_READINGS_WITH_SENSOR,
    STATISTICS,
)

ANALYSIS_REPORT = f"""
WITH parsed AS (SELECT * FROM ({PARSED_READINGS}) WHERE sensor_type IS NOT NULL),
busiest AS (
    SELECT sensor_type, hour(event_time) AS busiest_hour FROM parsed WHERE value IS NOT NULL GROUP BY 1, 2
    QUALIFY row_number() OVER (PARTITION BY sensor_type ORDER BY count(*) DESC, busiest_hour) = 1
)
SELECT * EXCLUDE (q1, q3) FROM (
    SELECT sensor_type, upper(sensor_type) AS heading, count(*) AS readings, count(DISTINCT sensor_id) AS sensors,
           min(event_time) AS first_time, max(event_time) AS last_time, {STATISTICS}, {ANOMALY_COUNT} AS anomalies,
           100 * anomalies / count(*) AS anomaly_pct
    FROM parsed GROUP BY sensor_type
) LEFT JOIN busiest USING (sensor_type)
"""

DATASET_OVERVIEW = f"""
SELECT count(*) AS readings, min(event_time) AS first_time, max(event_time) AS last_time,
       count(DISTINCT sensor_id) AS sensors, count(DISTINCT sensor_type) AS type_count,
       coalesce(list_sort(list_distinct(list(sensor_type))), []) AS sensor_types,
       coalesce(list_sort(list_distinct(list(location))), []) AS locations,
       {ANOMALY_COUNT} AS anomalies, 100 * anomalies / nullif(count(*), 0) AS anomaly_pct
FROM readings
"""

DESCRIBE_BY_TYPE = f"""
SELECT sensor_type, count(*) AS readings, {STATISTICS}
FROM ({FINITE_OR_NULL}) WHERE sensor_type IS NOT NULL GROUP BY sensor_type
"""

DESCRIBE_BY_SENSOR = f"""
SELECT sensor_id, count(*) AS readings, {ANOMALY_COUNT} AS anomalies, 100 * anomalies / count(*) AS anomaly_pct,
       {STATISTICS}
FROM ({FINITE_OR_NULL}) WHERE sensor_id IS NOT NULL GROUP BY sensor_id
"""

ANOMALY_SHARE_BY_TYPE = """
SELECT sensor_type, count(*) AS anomalies, 100 * count(*) / sum(count(*)) OVER () AS share_pct,
       row_number() OVER (ORDER BY count(*) DESC, sensor_type) AS frequency_rank
FROM readings WHERE is_anomaly AND sensor_type IS NOT NULL GROUP BY sensor_type
"""

ANOMALIES_BY_LOCATION = """
SELECT location, count(*) AS anomalies FROM readings WHERE is_anomaly AND location IS NOT NULL GROUP BY location
"""

ANOMALIES_BY_HOUR = """
SELECT hour(event_time) AS hour_of_day, count(*) AS anomalies FROM readings WHERE is_anomaly GROUP BY hour_of_day
"""

ANOMALY_VALUE_STATS = f"""
SELECT sensor_type, count(*) AS anomalies, avg(value) AS mean_value, min(value) AS min_value, max(value) AS max_value
FROM ({FINITE_OR_NULL}) WHERE is_anomaly AND sensor_type IS NOT NULL GROUP BY sensor_type
"""

HOURLY_STATS = f"""
SELECT sensor_type, hour(event_time) AS hour_of_day, count(value) AS value_count, avg(value) AS mean_value,
       max(value) AS max_value
FROM ({FINITE_OR_NULL}) WHERE sensor_type IS NOT NULL GROUP BY sensor_type, hour_of_day
"""

_TYPE_MEANS = ", ".join(
    f"avg(value) FILTER (sensor_type = '{sensor_type}') AS {sensor_type}"
    for sensor_type in ("gas", "humidity", "smoke", "temperature", "vibration")
)
HOURLY_AVERAGE_MATRIX = f"""
SELECT hour(event_time) AS hour_of_day, {_TYPE_MEANS}
FROM ({FINITE_OR_NULL}) WHERE sensor_type IS NOT NULL GROUP BY hour_of_day
"""

PEAK_HOURS = f"""
SELECT sensor_type, min(hour_of_day) FILTER (peak_mean - mean_value <= 1e-9) AS peak_hour, peak_mean,
       min(hour_of_day) FILTER (value_count = busiest_count) AS busiest_hour, busiest_count
FROM (
    SELECT *, max(mean_value) OVER by_type AS peak_mean, max(value_count) OVER by_type AS busiest_count
    FROM ({HOURLY_STATS}) WHERE value_count > 0 WINDOW by_type AS (PARTITION BY sensor_type)
) GROUP BY sensor_type, peak_mean, busiest_count
"""

_CLIPPING_PASSES = ", ".join(f"""pass_{iteration} AS MATERIALIZED (
        SELECT sensor_id, value, total, passes + max(far::INT) OVER (PARTITION BY sensor_id) AS passes
        FROM (
            SELECT *, (abs(value - avg(value) OVER own) - 3 * stddev_samp(value) OVER own > 1e-9) IS TRUE AS far
            FROM pass_{iteration - 1} WINDOW own AS (PARTITION BY sensor_id)
        ) QUALIFY NOT far)""" for iteration in range(1, 11))
NORMAL_RANGE_CLIPPING = f"""
WITH pass_0 AS (
    SELECT sensor_id, value, count(*) OVER (PARTITION BY sensor_id) AS total, 0 AS passes FROM ({FINITE_READINGS_WITH_SENSOR})
), {_CLIPPING_PASSES}
SELECT sensor_id, max(passes) AS rounds, count(*) AS kept, max(total) - count(*) AS removed, min(value) AS normal_low,
       max(value) AS normal_high, avg(value) AS mean_value, stddev_samp(value) AS std_value
FROM pass_10 GROUP BY sensor_id
"""
