"""DuckDB reference SQL for the model queries whose results can be reproduced exactly."""

from millwatch.plans.common_sql import FINITE_READINGS_WITH_SENSOR

BASELINE_SCORING_STREAM = f"""
WITH baselines AS (
    SELECT sensor_id, avg(value) AS baseline_mean, stddev_samp(value) AS baseline_std
    FROM ({FINITE_READINGS_WITH_SENSOR}) WHERE received_at < TIMESTAMP '2025-03-09' AND is_anomaly IS NOT TRUE
    GROUP BY sensor_id HAVING count(*) >= 10 AND count(DISTINCT value) > 1
)
SELECT reading_id, sensor_id, value, baseline_mean, baseline_std, (value - baseline_mean) / baseline_std AS z_score
FROM ({FINITE_READINGS_WITH_SENSOR}) JOIN baselines USING (sensor_id)
WHERE received_at >= TIMESTAMP '2025-03-09' AND abs(z_score) - 3 > 1e-9
"""
