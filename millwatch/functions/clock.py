"""Time arithmetic on TIMESTAMP_NTZ columns that hold UTC.

``date_trunc``, ``date_format`` and casts to TIMESTAMP use the session time zone and shift times that fall into a
daylight-saving gap. These expressions use interval arithmetic instead and give the same result in every session.
"""

from __future__ import annotations

from datetime import UTC, datetime, timedelta

SECOND = timedelta(seconds=1)
MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)

_MICROSECOND = timedelta(microseconds=1)
_EPOCH = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"
# Precedes every valid timestamp, so integer division rounds down. It is an even number of days before the epoch.
_ORIGIN = "TIMESTAMP_NTZ'0001-01-01 00:00:00'"

_ISO_DATE = r"(?!0000)\d{4}-\d\d-\d\d"
_ISO_TIME = r"[T ]\d\d:\d\d(:[0-5]\d(\.\d+)?)?"
_ISO_LOCAL = rf"\A{_ISO_DATE}({_ISO_TIME})?\z"
_ISO_ZONED = rf"\A{_ISO_DATE}{_ISO_TIME}(Z|[+-]\d\d(:?\d\d)?)\z"


def as_utc(dt: datetime) -> datetime:
    """Convert ``dt`` to a naive UTC datetime. Naive input is assumed to be UTC already."""
    return dt.astimezone(UTC).replace(tzinfo=None) if dt.tzinfo else dt


def utc_now() -> datetime:
    """Return the current time as a naive UTC datetime."""
    return as_utc(datetime.now(UTC))


def timestamp(dt: datetime) -> str:
    """Format ``dt`` as a TIMESTAMP_NTZ literal in UTC."""
    return f"TIMESTAMP_NTZ'{as_utc(dt).isoformat(' ')}'"


def interval(duration: timedelta) -> str:
    """Format ``duration`` as a day-time interval literal."""
    return f"INTERVAL {duration // _MICROSECOND} MICROSECONDS"


def floor_time(time_expr: str, step: timedelta) -> str:
    """Round ``time_expr`` down to a multiple of ``step``."""
    return f"({_ORIGIN} + {steps_between(_ORIGIN, time_expr, step)} * {interval(step)})"


def round_time(time_expr: str, step: timedelta) -> str:
    """Round ``time_expr`` to the nearest multiple of ``step`` using half-even rounding."""
    # In each two-step period the result increments twice: just after 0.5 steps and exactly at 1.5 steps.
    period_seconds = 2 * _to_whole_seconds(step)
    increments = (
        f"CAST({time_expr} - {_ORIGIN} + {interval(2 * step - boundary)} AS BIGINT) DIV {period_seconds}"
        for boundary in (step / 2 + _MICROSECOND, step * 1.5)
    )
    return f"({_ORIGIN} + ({' + '.join(increments)}) * {interval(step)})"


def steps_between(start: str, end: str, step: timedelta) -> str:
    """Count the whole steps between two timestamps."""
    return f"(CAST({end} - {start} AS BIGINT) DIV {_to_whole_seconds(step)})"


def seconds(interval_expr: str) -> str:
    """Convert an interval to fractional seconds."""
    return f"((({interval_expr}) DIV {interval(_MICROSECOND)}) / 1e6)"


def epoch_micros(time_expr: str) -> str:
    """Convert a timestamp to microseconds since the Unix epoch."""
    return f"(({time_expr} - {_EPOCH}) DIV {interval(_MICROSECOND)})"


def from_instant(instant: str) -> str:
    """Convert a time-zone-aware TIMESTAMP to a TIMESTAMP_NTZ in UTC."""
    return f"({_EPOCH} + unix_micros({instant}) * {interval(_MICROSECOND)})"


def from_epoch_seconds(epoch_seconds: str) -> str:
    """Convert seconds since the Unix epoch to a TIMESTAMP_NTZ in UTC."""
    return from_instant(f"timestamp_seconds(CAST({epoch_seconds} AS DECIMAL(18, 6)))")


def epoch_seconds_now() -> str:
    """Return the current time in epoch seconds. In a stream this is the batch timestamp, which is stable on replay."""
    return "CAST(unix_micros(current_timestamp()) * 0.000001 AS DECIMAL(18, 6))"


def parse_iso_time(text: str) -> str:
    """Parse ISO-8601 text to UTC, assuming UTC if it has no offset. Return null for other formats and invalid dates."""
    # Spark accepts an offset only after seconds.
    with_seconds = (
        f"IF(substr({text}, 17, 1) = ':', {text}, overlay({text}, ':00', 17, 0))"
    )
    return f"""CASE
        WHEN {text} RLIKE r'{_ISO_LOCAL}' THEN try_cast({text} AS TIMESTAMP_NTZ)
        WHEN {text} RLIKE r'{_ISO_ZONED}' THEN {from_instant(f"try_cast({with_seconds} AS TIMESTAMP_LTZ)")}
    END"""


def _to_whole_seconds(step: timedelta) -> int:
    if step < SECOND or step.microseconds:
        raise ValueError(
            f"A time step must be a positive number of whole seconds, not {step}."
        )
    return step // SECOND
