"""Synthetic edge-case dataset that still satisfies the tables' data contracts.

The data is skewed, with one sensor producing a third of the rows. IDs are not in arrival order, timestamps have ties
and span a daylight saving gap, and payloads are deliberately malformed in many ways.
"""

from __future__ import annotations

import json
import math
import random
from datetime import datetime, timedelta

from millwatch.sources.tables import DEFAULT_THRESHOLDS

_THRESHOLDS_BY_TYPE = {**DEFAULT_THRESHOLDS, "pressure": 8.0}
_LOCATIONS = [
    "hall",
    'yard, "north"',
    " Kühlraum ",
    "two\nlines\r\n",
    "倉庫\\",
    "\U0001f3ed",
    "Ａ",
    "unknown",
    "",
]
_SENSORS = [
    (f"S{index:02}", list(_THRESHOLDS_BY_TYPE)[index % 6], _LOCATIONS[index // 12])
    for index in range(18)
]
_BURST_START_TIMES = [
    datetime(2025, 3, 1, 12),
    datetime(2025, 3, 3, 23, 56),
    datetime(2025, 3, 4, 11, 56),
    datetime(2025, 3, 6, 8),
    datetime(2025, 3, 8, 23, 56),
    datetime(2025, 3, 9, 1, 56),
    datetime(2025, 3, 11, 11, 56),
]
_EDGE_CASE_VALUES = [None, math.nan, math.inf, -math.inf, -127.0, 0.0, -0.0, 55.0, 82.5]


def tables(seed: int = 7) -> dict[str, list[dict]]:
    """Generate rows for all seven tables, keyed by table name."""
    rng = random.Random(seed)
    alerts = _log(rng, 500, _generate_alert_payload)
    field_rows = [
        row
        for write_id in _ids(rng, 700)
        for row in _generate_field_rows(rng, write_id)
    ]
    return {
        "readings": [
            {"reading_id": reading_id, **_generate_reading(rng)}
            for reading_id in _ids(rng, 3000)
        ],
        "raw_messages": _log(rng, 700, _generate_raw_payload),
        "processed_messages": _log(rng, 500, _generate_processed_payload),
        "alert_messages": alerts + rng.sample(alerts, 40) + alerts[:1] * 100,
        "point_fields": field_rows + rng.sample(field_rows, 60),
        "sensors": [
            _generate_sensor_row(rng, *sensor)
            for sensor in [*_SENSORS[:-1], ("mute", "gas", None)]
        ],
        "thresholds": [
            {"sensor_type": name, "threshold": threshold}
            for name, threshold in DEFAULT_THRESHOLDS.items()
        ],
    }


def _ids(dice: random.Random, count: int) -> list[int]:
    return [*dice.sample(range(-count, 5 * count), count - 1), 2**62 + 1]


def _maybe_inject_edge_case(
    dice: random.Random, default: object, *edge_cases: object
) -> object:
    return dice.choice(edge_cases) if dice.random() < 0.06 else default


def _generate_reading(dice: random.Random) -> dict:
    sensor_id, sensor_type, location = (
        _SENSORS[0] if dice.random() < 0.33 else dice.choice(_SENSORS)
    )
    seconds = dice.randrange(960) / 2
    event_time = dice.choice(_BURST_START_TIMES) + timedelta(
        seconds=seconds, microseconds=_maybe_inject_edge_case(dice, 0, 1, -1, 123_456)
    )
    is_anomaly = dice.random() < 0.15
    baseline = 0.5 + 0.2 * math.sin(seconds / 70 + len(sensor_type))
    threshold_ratio = (
        dice.uniform(0.9, 1.8) if is_anomaly else baseline + dice.gauss(0, 0.05)
    )
    delay = _maybe_inject_edge_case(
        dice, 0.25, 0, 60, 61, -7200, 86_400, 86_401, -400_000
    )
    return {
        "event_time": _maybe_inject_edge_case(
            dice, event_time, datetime(2000, 1, 1), event_time
        ),
        "sensor_id": _maybe_inject_edge_case(
            dice, sensor_id, None, "", sensor_id.lower(), f"{sensor_id} "
        ),
        "sensor_type": _maybe_inject_edge_case(
            dice, sensor_type, None, "", sensor_type.title(), "it's", "\U0001f321", "Ａ"
        ),
        "location": _maybe_inject_edge_case(dice, location, None, *_LOCATIONS),
        "value": _maybe_inject_edge_case(
            dice,
            round(_THRESHOLDS_BY_TYPE[sensor_type] * threshold_ratio, 2),
            *_EDGE_CASE_VALUES,
        ),
        "unit": _maybe_inject_edge_case(dice, "u", None, "", "°F", " "),
        "is_anomaly": _maybe_inject_edge_case(dice, is_anomaly, None),
        "received_at": event_time + timedelta(seconds=delay),
    }


def _generate_raw_payload(dice: random.Random, reading: dict) -> dict:
    event_time = reading["event_time"]
    value = reading["value"]
    json_value = value if value is None or (value and math.isfinite(value)) else 7
    timestamps = [
        event_time.isoformat(),
        f"{event_time.isoformat()}Z",
        f"{(event_time + timedelta(hours=5.5)).isoformat()}+05:30",
    ]
    return {
        **{
            key: reading[key]
            for key in ("sensor_id", "sensor_type", "unit", "location", "is_anomaly")
        },
        "value": _maybe_inject_edge_case(
            dice, json_value, "12.5", "12,5", "", "NaN", True, 900
        ),
        "timestamp": _maybe_inject_edge_case(
            dice,
            dice.choice(timestamps),
            None,
            17,
            "soon",
            "2025-02-30T08:15:00",
            "2025-03-04T25:61:00",
        ),
        "machine_id": _maybe_inject_edge_case(dice, "m1", None, "m2"),
        **_maybe_inject_edge_case(
            dice,
            {},
            {"diag": {"value": 9999, "unit": "V"}},
            {"Value": 1, "": [2]},
            {"threshold": "own"},
        ),
    }


def _generate_processed_payload(dice: random.Random, reading: dict) -> dict:
    features = {
        "mean": dice.random(),
        "rms.x": 3,
        "Δ t": True,
        "std": "1.5",
        "none": None,
        "fit": {"a": 1},
        "bands": [1],
    }
    sampled_features = dict(dice.sample(sorted(features.items()), dice.randrange(4)))
    potential_anomaly = dice.choice([True, False, False, None])
    return {
        **_generate_raw_payload(dice, reading),
        "potential_anomaly": potential_anomaly,
        "features": _maybe_inject_edge_case(dice, sampled_features, None, [], "{}", 3),
    }


def _generate_alert_payload(dice: random.Random, reading: dict) -> dict:
    level = _maybe_inject_edge_case(
        dice, dice.choice(["WARNING", "CRITICAL"]), None, "critical"
    )
    return {**_generate_raw_payload(dice, reading), "alert_level": level}


def _log(dice: random.Random, count: int, generate_payload) -> list[dict]:
    rows = []
    for message_id in _ids(dice, count):
        reading = _generate_reading(dice)
        entries = [
            entry
            for entry in generate_payload(dice, reading).items()
            if dice.random() > 0.02
        ]
        payload = dict(dice.sample(entries, len(entries)))
        text = json.dumps(
            payload, ensure_ascii=dice.random() < 0.5, indent=dice.choice([None, 1])
        )
        mutated_payloads = [
            text[:-1],
            f"[{text}]",
            f"{text} x",
            text + text,
            f" {text}\n",
        ]
        edge_case_payloads = [
            None,
            "",
            "{}",
            "null",
            "17",
            "link down",
            *mutated_payloads,
        ]
        rows.append(
            {
                "message_id": message_id,
                "message_key": reading["sensor_id"],
                "payload": _maybe_inject_edge_case(dice, text, *edge_case_payloads),
                "received_at": reading["received_at"],
            }
        )
    return rows


def _generate_field_rows(dice: random.Random, write_id: int) -> list[dict]:
    reading = _generate_reading(dice)
    point = {
        **{key: reading[key] for key in ("sensor_id", "sensor_type", "location")},
        "write_id": write_id,
        "measurement": _maybe_inject_edge_case(
            dice, "sensor_measurement", "gateway_health"
        ),
        "machine_id": _maybe_inject_edge_case(dice, "m1", None, "unknown"),
        "event_time": reading["event_time"].replace(
            second=reading["event_time"].second // 20 * 20, microsecond=0
        ),
        "written_at": reading["received_at"]
        + timedelta(days=dice.choice([0, 0, 0, 6])),
    }
    field_values = {
        "value": reading["value"],
        "is_anomaly": float(bool(reading["is_anomaly"])),
        "potential_anomaly": dice.choice([0.0, 0.0, 1.0, 2.0]),
        dice.choice(["feature_mean", "feature_old", "featureless"]): dice.random(),
    }
    return [
        {**point, "field_name": name, "field_value": value}
        for name, value in field_values.items()
        if value is not None and dice.random() < 0.8
    ]


def _generate_sensor_row(
    dice: random.Random, sensor_id: str, sensor_type: str, location: str | None
) -> dict:
    def generate_threshold(factor: float) -> float | None:
        return dice.choice(
            [_THRESHOLDS_BY_TYPE[sensor_type] * factor] * 3
            + [None, math.nan, math.inf, -math.inf]
        )

    return {
        "sensor_id": sensor_id,
        "sensor_type": sensor_type,
        "unit": dice.choice(["u", "u", None]),
        "normal_low": generate_threshold(0.4),
        "normal_high": generate_threshold(0.6),
        "anomaly_threshold": generate_threshold(1.1),
        "critical_threshold": generate_threshold(1.2),
        "location": location,
    }
