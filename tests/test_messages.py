"""Tests for how each consumer validates and transforms log messages. The malformed payloads are synthetic."""

import json
import time

from millwatch.operators import detection, points
from millwatch.operators.alerts import screen_notices
from millwatch.operators.messages import (
    accepted,
    to_readings,
    fetch_readings,
    get_rejected_messages,
    validate_readings,
)
from tests.build import ABSENT, time_at, messages, payload
from tests.compare import assert_rows_equal

NON_OBJECT_PAYLOADS = [
    None,
    "",
    "link down",
    "17",
    "null",
    '"ping"',
    f"[{payload()}]",
    payload()[:-1],
    payload() + " x",
    payload() + "]",
    payload() + ",1",
    payload() + ',"end of payload"]',
    payload() + payload(),
    payload().replace('"', "'"),
]


def collect_column(df, column):
    return [row[column] for row in df.orderBy("message_id").collect()]


def test_payload_must_be_a_single_complete_json_object(spark, thresholds):
    messages_df = messages(spark, *NON_OBJECT_PAYLOADS)
    for validated_df in (
        validate_readings(messages_df),
        screen_notices(messages_df),
        points.screen_writes(messages_df),
        detection.detect_messages(messages_df, thresholds),
    ):
        assert collect_column(validated_df, "reason") == ["not_json_object"] * len(
            NON_OBJECT_PAYLOADS
        )
        assert (
            collect_column(get_rejected_messages(validated_df), "payload")
            == NON_OBJECT_PAYLOADS
        )


def test_reading_rejection_reasons(spark):
    cases = {
        payload(value=None, sensor_id=None): None,
        payload(timestamp=ABSENT): "missing_field",
        payload(value=ABSENT, Value=1, diag={"value": 1}): "missing_field",
        payload(sensor_id=7): "bad_identity",
        payload(value="12.5"): "bad_value",
        payload(value=True): "bad_value",
        payload(timestamp=1740830400): "bad_timestamp",
        payload(timestamp="2025-02-30T08:15:00"): "bad_timestamp",
    }
    assert collect_column(validate_readings(messages(spark, *cases)), "reason") == list(
        cases.values()
    )


def test_defaults_apply_to_missing_keys_but_not_explicit_nulls(spark):
    messages_df = messages(
        spark, payload(unit=ABSENT), payload(unit=None, location=None, is_anomaly=None)
    )
    parsed_df = to_readings(validate_readings(messages_df)).select(
        "reading_id", "location", "unit", "is_anomaly"
    )
    assert_rows_equal(parsed_df, [(1, "unknown", "", False), (2, None, None, None)])


def test_write_rejection_reasons(spark):
    cases = {
        payload(unit=None, timestamp="soon"): (None, None),
        payload(value=" -1.5e2 "): (None, None),
        payload(unit=ABSENT, sensor_type=ABSENT, value="x"): (
            "missing_field",
            "sensor_type",
        ),
        payload(value=None, features=1): ("bad_value", None),
        **{
            payload(value=value): ("bad_value", None)
            for value in ("", "12,5", "NaN", "1d", "0x1F", True, [1])
        },
        **{
            payload(features=features): ("bad_features", None)
            for features in (None, [], "{}")
        },
    }
    validated_df = points.screen_writes(messages(spark, *cases))
    assert list(
        zip(
            collect_column(validated_df, "reason"),
            collect_column(validated_df, "missing_field"),
        )
    ) == list(cases.values())
    assert_rows_equal(
        accepted(validated_df).select("value", "event_time"),
        [(20.5, time_at(1)), (-150.0, time_at(0))],
    )


def test_messages_to_fields_emits_value_flags_and_numeric_features(spark):
    features = {
        "rms.x": 2,
        "Δ t": True,
        "text": "1.5",
        "none": None,
        "fit": {"a": 1},
        "bands": [1],
    }
    valid_df = accepted(
        points.screen_writes(
            messages(spark, payload(is_anomaly="yes", location=None, features=features))
        )
    )
    fields_df = points.messages_to_fields(valid_df, time_at(60))
    expected = {
        "value": 20.5,
        "potential_anomaly": 0.0,
        "feature_rms.x": 2.0,
        "feature_Δ t": 1.0,
    }
    assert_rows_equal(fields_df.select("field_name", "field_value"), expected.items())
    assert_rows_equal(
        fields_df.select("machine_id", "location").distinct(), [("unknown", None)]
    )


def test_detector_preserves_input_fields_and_overwrites_detection_fields(
    spark, thresholds
):
    extra_fields = {"diag": {"value": 1, "unit": None}, "note": 'a "}" b', "none": None}
    payloads = [
        payload(value=90, **extra_fields) + " \n",
        payload(
            value=60,
            threshold="mine",
            alert_level="low",
            processed_at=None,
            **extra_fields,
        ),
        payload(sensor_type="pressure", alert_level="low"),
    ]
    detected_rows = (
        detection.detect_messages(messages(spark, *payloads), thresholds)
        .orderBy("message_id")
        .collect()
    )
    expected = [(True, 55.0, "CRITICAL"), (True, 55.0, "WARNING"), (False, None, None)]
    for raw_payload, row, (is_anomaly, threshold, level) in zip(
        payloads, detected_rows, expected
    ):
        processed = json.loads(row.processed_json)
        processed_at = processed["processed_at"]
        assert abs(processed_at - time.time()) < 600
        assert processed == {
            **json.loads(raw_payload),
            "potential_anomaly": is_anomaly,
            "threshold": threshold,
            "processed_at": processed_at,
        }
        assert len(json.loads(row.processed_json, object_pairs_hook=list)) == len(
            processed
        )
        assert (row.alert_json and json.loads(row.alert_json)) == (
            level and {**processed, "alert_level": level}
        )


def test_log_lines_preserve_original_number_formatting(spark, thresholds):
    payloads = [
        payload(value=1, diag={"value": 2}).replace("1,", f"{number},")
        for number in ("90", "90.0", "90.50", "1E2")
    ]
    messages_df = messages(
        spark, *payloads, payload(value=90, unit=None), payload(value=90, unit=ABSENT)
    )
    lines = collect_column(
        detection.alert_records(detection.detect_messages(messages_df, thresholds)),
        "log_line",
    )
    expected_values = ["90°C", "90.0°C", "90.50°C", "1E2°C", "90None"]
    assert lines == [
        *(f"Anomaly! temperature: {text}" for text in expected_values),
        None,
    ]


def test_notices_render_original_field_values(spark):
    messages_df = messages(
        spark,
        '{"sensor_type": "smoke", "value": 450.230, "unit": "p\\u0070m 2", "timestamp": 17, "note": "\\\\"}',
        payload(
            sensor_type=None,
            value=True,
            unit="true",
            location='the "9" %s',
            alert_level=None,
            note="x" * 20_000,
        ),
    )
    assert collect_column(screen_notices(messages_df), "notice") == [
        "Sensor: smoke\nLocation: unknown\nValue: 450.230 ppm 2\nLevel: WARNING\nTime: 17",
        'Sensor: None\nLocation: the "9" %s\nValue: True true\nLevel: None\nTime: 2025-03-01T12:00:00',
    ]


def test_notices_preserve_json_like_strings_and_nested_numbers(spark):
    raw_payload = payload(location=':12 a":3', unit=[1, {"per": 2}]).replace(
        '"value": 20.5', '"valu\\u0065"\n:\t-2.50'
    )
    (notice,) = collect_column(screen_notices(messages(spark, raw_payload)), "notice")
    assert notice.splitlines()[1:3] == [
        'Location: :12 a":3',
        'Value: -2.50 [1,{"per":2}]',
    ]


def test_invalid_messages_do_not_count_toward_fetch_limit(spark):
    messages_df = messages(
        spark, payload(), payload(), *["link down"] * 10, *[payload()] * 4
    )
    fetched_df = fetch_readings(messages_df, since=time_at(2), limit=3).select(
        "reading_id", "fetch_position"
    )
    assert_rows_equal(fetched_df, [(2, 1), (13, 2), (14, 3)])
    assert fetch_readings(messages_df, limit=100).count() == 6
