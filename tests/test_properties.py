"""Property-based tests for invariants that must hold for any readings, including edge cases."""

import math

from hypothesis import given, settings
from hypothesis import strategies as st

from millwatch.operators.dedup import dedup_exact, dedup_rounded
from millwatch.operators.detection import apply_thresholds
from millwatch.operators.distribution import Distribution
from millwatch.sources.tables import DEFAULT_THRESHOLDS
from tests.build import time_at, readings
from tests.compare import assert_rows_equal

READINGS = st.lists(
    st.fixed_dictionaries(
        {
            "sensor_id": st.sampled_from(["a", "a ", None]),
            "sensor_type": st.sampled_from(
                ["temperature", "vibration", "pressure", None]
            ),
            "event_time": st.integers(0, 12).map(
                lambda quarter_seconds: time_at(quarter_seconds / 4)
            ),
            "value": st.floats(-100, 100)
            | st.sampled_from([None, math.nan, math.inf, 1.5, 2.25, 55.0, 82.5]),
        }
    ),
    min_size=10,
    max_size=40,
)
fast_settings = settings(max_examples=5, deadline=None, database=None, derandomize=True)


@fast_settings
@given(READINGS)
def test_threshold_determines_anomaly_flag_and_alert_level(spark, thresholds, rows):
    for row in apply_thresholds(readings(spark, *rows), thresholds).collect():
        threshold = DEFAULT_THRESHOLDS.get(row.sensor_type, math.inf)
        value = row.value or 0.0
        level = (
            "CRITICAL"
            if value > 1.5 * threshold
            else "WARNING" if value > threshold else None
        )
        assert (row.potential_anomaly, row.alert_level) == (level is not None, level)


@fast_settings
@given(READINGS)
def test_dedup_rounded_is_idempotent_and_unaffected_by_prior_exact_dedup(spark, rows):
    input_df = readings(spark, *rows)
    deduped_df = dedup_rounded(input_df)
    assert_rows_equal(dedup_rounded(deduped_df), deduped_df)
    assert_rows_equal(
        dedup_rounded(dedup_exact(input_df).select(*input_df.columns)), deduped_df
    )


@fast_settings
@given(READINGS)
def test_histogram_counts_every_finite_value_once(spark, rows):
    bins = Distribution(readings(spark, *rows)).histogram(7).collect()
    valid_rows = [
        row
        for row in rows
        if row["sensor_type"]
        and row["value"] is not None
        and math.isfinite(row["value"])
    ]
    assert sum(row.readings for row in bins) == len(valid_rows)
    assert len(bins) == 7 * len({row["sensor_type"] for row in valid_rows})
