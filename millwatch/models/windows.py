"""Sliding windows of recent values, used as model inputs."""

from __future__ import annotations

from pyspark.sql import DataFrame

from millwatch.operators.features import WINDOW_SIZE
from millwatch.operators.ordered import WindowFrame, OrderedGroups
from millwatch.operators.readings import EVENT_ORDER, filter_finite_readings


def with_recent_values(
    readings: DataFrame, *frames: WindowFrame, include_own: bool = True
) -> DataFrame:
    """Return the complete readings with ``recent``, their sensor's last ten values oldest first, and its ``median``.

    If ``include_own`` is false, the window excludes the current row. Additional ``frames`` reuse the same sort.
    """
    valid_readings = filter_finite_readings(
        readings, "sensor_id", "sensor_type"
    ).select("sensor_id", *EVENT_ORDER, "sensor_type", "value", "is_anomaly")
    frame_end = 0 if include_own else -1
    recent_frame = WindowFrame(
        frame_end + 1 - WINDOW_SIZE, frame_end, {"recent": "collect_list(value)"}
    )
    windows = OrderedGroups(valid_readings, ["sensor_id"], EVENT_ORDER).sliding(
        recent_frame, *frames
    )
    return windows.selectExpr(
        "*", "get(sort_array(recent), CAST((size(recent) - 1) DIV 2 AS INT)) AS median"
    )


def back(lag: int) -> str:
    """Return SQL for the value ``lag`` positions before the latest in ``recent``, falling back to the oldest."""
    return f"get(recent, greatest(size(recent) - {lag + 1}, 0))"
