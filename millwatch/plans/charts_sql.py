"""DuckDB reference SQL for the chart queries."""

from millwatch.plans.common_sql import (
    ANOMALY_COUNT,
    FINITE_OR_NULL,
    FINITE_READINGS_WITH_SENSOR,
    STATISTICS,
    FINITE_READINGS_WITH_TYPE,
    round_timestamp,
)

SERIES_WITH_ANOMALIES = f"""
SELECT reading_id, sensor_type,
       row_number() OVER (PARTITION BY sensor_type ORDER BY event_time, reading_id) AS series_position,
       event_time, value, IF(is_anomaly, value, NULL) AS anomaly_value
FROM ({FINITE_OR_NULL}) WHERE sensor_type IS NOT NULL
"""

SERIES_ENVELOPE = f"""
SELECT sensor_type, time_bucket(INTERVAL 15 MINUTE, event_time) AS bucket_start, count(*) AS readings,
       {ANOMALY_COUNT} AS anomalies, first(value ORDER BY event_time, reading_id) AS open_value,
       last(value ORDER BY event_time, reading_id) AS close_value,
       min(value) AS min_value, first(event_time ORDER BY value, event_time) AS min_at,
       max(value) AS max_value, first(event_time ORDER BY value DESC, event_time) AS max_at
FROM ({FINITE_READINGS_WITH_TYPE}) GROUP BY sensor_type, bucket_start
"""

_DISTRIBUTION_STATS = f"""
    SELECT *, q1 - 1.5 * (q3 - q1) AS low_fence, q3 + 1.5 * (q3 - q1) AS high_fence,
           min_value - IF(min_value = max_value, 0.5, 0) AS low, max_value + IF(min_value = max_value, 0.5, 0) AS high
    FROM (SELECT sensor_type, {STATISTICS} FROM ({FINITE_READINGS_WITH_TYPE}) GROUP BY sensor_type)"""
_VALUES_WITH_OUTLIER_SIDE = f"""
    SELECT *, CASE WHEN low_fence - value > 1e-9 THEN 'low' WHEN value - high_fence > 1e-9 THEN 'high' END AS side,
           least(floor(30 * (value - low) / (high - low) + 1e-9), 29) AS bin_index
    FROM ({FINITE_READINGS_WITH_TYPE}) JOIN ({_DISTRIBUTION_STATS}) USING (sensor_type)"""

VALUE_HISTOGRAM = f"""
SELECT sensor_type, bin_index::INT AS bin_index, low + bin_index * (high - low) / 30 AS bin_low,
       low + (bin_index + 1) * (high - low) / 30 AS bin_high, coalesce(filled, 0) AS readings,
       mean_value AS type_mean, median_value AS type_median
FROM (SELECT *, unnest(range(30)) AS bin_index FROM ({_DISTRIBUTION_STATS}))
LEFT JOIN (SELECT sensor_type, bin_index, count(*) AS filled FROM ({_VALUES_WITH_OUTLIER_SIDE}) GROUP BY ALL)
    USING (sensor_type, bin_index)
"""

BOX_STATS = f"""
SELECT sensor_type, count(*) AS value_count, least(q1, min(value) FILTER (side IS NULL)) AS whisker_low,
       q1, median_value, q3, greatest(q3, max(value) FILTER (side IS NULL)) AS whisker_high,
       count(*) FILTER (side = 'low') AS low_outliers, count(*) FILTER (side = 'high') AS high_outliers
FROM ({_VALUES_WITH_OUTLIER_SIDE}) GROUP BY sensor_type, q1, median_value, q3
"""

BOX_OUTLIERS = f"""
SELECT reading_id, sensor_type, value, is_anomaly, side, IF(side = 'low', low_fence, high_fence) AS fence
FROM ({_VALUES_WITH_OUTLIER_SIDE}) WHERE side IS NOT NULL
"""

MINUTE_MEANS = f"""
SELECT {round_timestamp("event_time", 60)} AS minute_time, sensor_type, count(*) AS value_count, avg(value) AS mean_value
FROM ({FINITE_READINGS_WITH_TYPE}) GROUP BY minute_time, sensor_type
"""

DENSE_TYPES = f"""
SELECT *, 2 * filled_minutes >= all_minutes AS is_dense FROM (
    SELECT sensor_type, count(*) AS filled_minutes,
           (SELECT count(DISTINCT minute_time) FROM ({MINUTE_MEANS})) AS all_minutes
    FROM ({MINUTE_MEANS}) GROUP BY sensor_type
)
"""

_DENSE_CTES = f"""
    means AS MATERIALIZED ({MINUTE_MEANS}),
    dense AS (
        SELECT sensor_type, row_number() OVER (ORDER BY sensor_type) AS place FROM ({DENSE_TYPES}) WHERE is_dense
    )"""
_PEARSON = "IF(max(x) - min(x) >= 1e-9 AND max(y) - min(y) >= 1e-9, corr(x, y), NULL)"

TYPE_CORRELATION = f"""
WITH {_DENSE_CTES}, shared AS (
    SELECT a.sensor_type AS type_a, b.sensor_type AS type_b, a.mean_value AS x, b.mean_value AS y
    FROM means a JOIN means b USING (minute_time)
), cells AS (
    SELECT sensor_type AS type_a, unnest((SELECT list(sensor_type) FROM dense HAVING count(*) >= 2)) AS type_b
    FROM dense
)
SELECT type_a, type_b, count(x) AS shared_minutes, {_PEARSON} AS correlation
FROM cells LEFT JOIN shared USING (type_a, type_b) GROUP BY type_a, type_b
"""

FIRST_PAIR_SCATTER = f"""
WITH {_DENSE_CTES}, placed AS (SELECT * FROM means JOIN dense USING (sensor_type))
SELECT minute_time, x.sensor_type AS type_x, y.sensor_type AS type_y, x.mean_value AS mean_x, y.mean_value AS mean_y
FROM placed x JOIN placed y USING (minute_time) WHERE x.place = 1 AND y.place = 2
"""

SENSOR_PAIR_CORRELATION = f"""
WITH means AS (
    SELECT sensor_id, sensors.location, {round_timestamp("event_time", 60)} AS minute_time, avg(value) AS mean_value
    FROM readings JOIN sensors USING (sensor_id) WHERE isfinite(value) AND is_anomaly IS NOT TRUE GROUP BY ALL
)
SELECT sensor_a, sensor_b, location, count(*) AS shared_minutes, {_PEARSON} AS correlation
FROM (
    SELECT a.sensor_id AS sensor_a, b.sensor_id AS sensor_b, location, a.mean_value AS x, b.mean_value AS y
    FROM means a JOIN means b USING (location, minute_time) WHERE a.sensor_id < b.sensor_id
) GROUP BY sensor_a, sensor_b, location HAVING count(*) >= 5
"""

CORRELATED_SENSOR_GROUPS = f"""
WITH RECURSIVE links AS MATERIALIZED (
    SELECT unnest([sensor_a, sensor_b]) AS here, unnest([sensor_b, sensor_a]) AS there
    FROM ({SENSOR_PAIR_CORRELATION}) WHERE abs(correlation) >= 0.7
), reach AS (
    SELECT sensor_id, sensor_id AS here FROM sensors
    UNION
    SELECT sensor_id, there FROM reach JOIN links USING (here)
)
SELECT sensor_id, min(here) AS group_id, count(*) AS group_size FROM reach GROUP BY sensor_id
"""

INTERPOLATE_TO_GRID = f"""
WITH kept AS (
    SELECT sensor_id, epoch_us(event_time) AS here, arg_min(value, reading_id) AS level
    FROM ({FINITE_READINGS_WITH_SENSOR}) GROUP BY ALL
), gaps AS (
    SELECT *, lead(here) OVER own AS there, lead(level) OVER own AS next_level
    FROM kept WINDOW own AS (PARTITION BY sensor_id ORDER BY here) QUALIFY there - here <= 10000000
)
SELECT sensor_id, make_timestamp(here) AS grid_time, level AS value, false AS is_interpolated
FROM kept WHERE here % 1000000 = 0
UNION ALL
SELECT sensor_id, make_timestamp(tick), level + (next_level - level) * ((tick - here) / (there - here)), true
FROM (SELECT *, unnest(range(here - here % 1000000, there, 1000000)) AS tick FROM gaps) WHERE tick > here
"""
