"""Tests for the timestamp functions, using pandas and the standard library as references."""

from datetime import UTC, datetime, timedelta, timezone

import pandas as pd
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from millwatch.functions import clock
from tests.build import time_at

HALF_SECOND_TIMESTAMPS = st.integers(-(10**9), 4 * 10**9).map(
    lambda n: datetime(1970, 1, 1) + n * timedelta(milliseconds=500)
)
TIMESTAMPS = st.one_of(
    HALF_SECOND_TIMESTAMPS, st.datetimes(datetime(1900, 1, 1), datetime(2200, 1, 1))
)


def evaluate_expression(spark, sql, inputs):
    schema = "x STRING" if isinstance(inputs[0], str) else "x TIMESTAMP_NTZ"
    return [
        row[0]
        for row in spark.createDataFrame(pa.table({"x": inputs}), schema)
        .selectExpr(sql)
        .collect()
    ]


@settings(max_examples=20, deadline=None, database=None)
@given(
    st.lists(TIMESTAMPS, min_size=1, max_size=50),
    st.sampled_from([clock.SECOND, clock.MINUTE, clock.HOUR, clock.DAY]),
)
def test_round_and_floor_match_pandas(spark, times, step):
    assert evaluate_expression(spark, clock.round_time("x", step), times) == list(
        pd.Series(times).dt.round(step)
    )
    assert evaluate_expression(spark, clock.floor_time("x", step), times) == list(
        pd.Series(times).dt.floor(step)
    )


def test_round_time_rounds_half_to_even(spark):
    times = [time_at(offset) for offset in (0.5, 0.500001, 1.499999, 1.5, 2.5)]
    assert evaluate_expression(spark, clock.round_time("x", clock.SECOND), times) == [
        time_at(0),
        time_at(1),
        time_at(1),
        time_at(2),
        time_at(2),
    ]
    assert evaluate_expression(
        spark, clock.round_time("x", clock.MINUTE), [time_at(30), time_at(90)]
    ) == [time_at(0), time_at(120)]


def test_session_dst_gap_does_not_shift_timestamps(spark):
    gap_time = datetime(2025, 3, 9, 2, 30, 20, 7)
    assert evaluate_expression(
        spark, clock.floor_time("x", clock.MINUTE), [gap_time]
    ) == [datetime(2025, 3, 9, 2, 30)]
    assert evaluate_expression(
        spark,
        clock.from_instant(f"timestamp_micros({clock.epoch_micros('x')})"),
        [gap_time],
    ) == [gap_time]


def test_parse_iso_time_converts_to_utc(spark):
    iso_strings = [
        "2025-03-09T02:30:00",
        "2025-03-09T02:30:00.5Z",
        "2025-03-01T00:10:00.123456789+05:30",
        "2025-03-01T23:00:00-0500",
        "2025-03-01T23:00:00+02",
        "2025-03-01T23:00+02:00",
        "2024-02-29 12:00:00",
        "2025-03-01T12:00",
        "2025-03-01",
    ]
    expected = [clock.as_utc(datetime.fromisoformat(text)) for text in iso_strings]
    assert (
        evaluate_expression(spark, clock.parse_iso_time("x"), iso_strings) == expected
    )


def test_parse_iso_time_returns_null_for_invalid_input(spark):
    malformed = ["", "now", "epoch", "2025", "12:00:00", "07/03/2025 14:05"]
    malformed += [" 2025-03-01T12:00:00", "2025-03-01T12:00:00\n"]
    out_of_range = [
        "2025-02-29T08:15:00",
        "2025-03-04T24:00:00",
        "2025-03-04T23:59:60",
        "0000-01-01T00:00:00Z",
    ]
    assert set(
        evaluate_expression(
            spark,
            clock.parse_iso_time("x"),
            [*malformed, *out_of_range, "2025-03-01T12:00:00 CET"],
        )
    ) == {None}


def test_timezone_aware_datetime_converts_to_utc_literal():
    aware_time = datetime(2025, 3, 1, 14, tzinfo=timezone(timedelta(hours=2)))
    assert (
        clock.timestamp(aware_time)
        == clock.timestamp(aware_time.astimezone(UTC))
        == clock.timestamp(time_at())
    )


@pytest.mark.parametrize(
    "step", [timedelta(0), timedelta(milliseconds=1500), -clock.MINUTE]
)
def test_step_must_be_positive_whole_seconds(step):
    with pytest.raises(ValueError):
        clock.floor_time("x", step)
