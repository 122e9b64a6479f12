"""Sliding-window features computed over each sensor's most recent readings."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from millwatch.functions import payload
from millwatch.functions.clock import seconds
from millwatch.functions.numeric import TOLERANCE, finite, is_finite
from millwatch.operators.messages import add_column_without_inlining, decode_fields
from millwatch.operators.ordered import WindowFrame, OrderedGroups
from millwatch.operators.readings import EVENT_ORDER, filter_finite_readings

WINDOW_SIZE = 10
# Features are null for windows with fewer readings than this.
MIN_WINDOW = 3
# A value is a spike if it exceeds SPIKE_FACTOR times the moving average of the last five readings.
MOVING_AVERAGE_SIZE = 5
SPIKE_FACTOR = 1.2

_MAX_UNROLLED_SUM_TERMS = 16

# Feature name -> (SQL expression, minimum number of readings).
_FEATURES = {
    "window_count": ("_count", MIN_WINDOW),
    "mean_value": ("_mean", MIN_WINDOW),
    "min_value": ("_min", MIN_WINDOW),
    "max_value": ("_max", MIN_WINDOW),
    "value_range": ("_max - _min", MIN_WINDOW),
    "std_value": ("sqrt(_variance)", MIN_WINDOW),
    "variance_value": ("_variance", MIN_WINDOW),
    "rate_of_change": ("IF(_span > 0, (value - _values[0]) / _span, 0D)", MIN_WINDOW),
    "moving_avg_5": ("_moving", MOVING_AVERAGE_SIZE),
    "above_moving_avg": (
        f"value - {SPIKE_FACTOR}D * _moving > {TOLERANCE}",
        MOVING_AVERAGE_SIZE,
    ),
    "window_complete": ("_complete", MIN_WINDOW),
}
FEATURE_NAMES = tuple(_FEATURES)
# Aliases used for some features in messages and in the store.
SHORT_NAMES = {
    "window_count": "count",
    "mean_value": "mean",
    "min_value": "min",
    "max_value": "max",
    "value_range": "range",
    "std_value": "std",
    "variance_value": "variance",
}


def add_window_features(
    df: DataFrame,
    window_size: int = WINDOW_SIZE,
    *,
    series: Sequence[str] = ("sensor_id",),
    order: Sequence[str] = EVENT_ORDER,
    clock: str = "event_time",
) -> DataFrame:
    """Add the ``FEATURE_NAMES`` columns over a trailing window partitioned by ``series``. Values must be finite.

    ``rate_of_change`` is per second, based on the timestamp column ``clock``. The moving average requires a window of
    at least five readings.
    """
    if window_size < 1:
        raise ValueError(f"A window holds at least one reading, not {window_size}.")
    # Spark recomputes every aggregate of a sliding frame for every row. Collecting the values once is much cheaper.
    frame = WindowFrame(
        1 - window_size,
        0,
        {"_values": "collect_list(value)", "_since": f"first({clock})"},
    )
    window_sum = _sum_last_n_sql(window_size)
    moving_sum = _sum_last_n_sql(MOVING_AVERAGE_SIZE)
    sum_of_squares = _sum_last_n_sql(window_size, "({x} - _mean) * ({x} - _mean)")
    return (
        OrderedGroups(df, series, order)
        .sliding(frame)
        .selectExpr(
            "*",
            "bigint(size(_values)) AS _count",
            f"size(_values) = {window_size} AS _complete",
            "array_min(_values) AS _min",
            "array_max(_values) AS _max",
            f"{window_sum} / size(_values) AS _mean",
            f"{moving_sum} / {MOVING_AVERAGE_SIZE} AS _moving",
            f"{seconds(f'{clock} - _since')} AS _span",
        )
        .selectExpr(
            "*", f"IF(_min = _max, 0D, {sum_of_squares} / (_count - 1)) AS _variance"
        )
        .selectExpr(
            *df.columns,
            *(
                f"IF(_count >= {min_count}, {sql}, NULL) AS {name}"
                for name, (sql, min_count) in _FEATURES.items()
            ),
        )
    )


def _sum_last_n_sql(n: int, term_template: str = "{x}") -> str:
    """Build SQL that sums ``term_template`` over each ``x`` in the last ``n`` elements of ``_values``.

    Short sums are unrolled, because Spark generates code for plain arithmetic but interprets ``aggregate``.
    """
    if n > _MAX_UNROLLED_SUM_TERMS:
        return f"aggregate(slice(reverse(_values), 1, {n}), 0D, (total, x) -> total + {term_template.format(x='x')})"
    terms = (
        term_template.format(x=f"try_element_at(_values, -{offset})")
        for offset in range(n, 0, -1)
    )
    return "({})".format(" + ".join(f"coalesce({term}, 0D)" for term in terms))


def compute_sliding_features(
    readings: DataFrame, window_size: int = WINDOW_SIZE
) -> DataFrame:
    """Compute window features in event-time order for every reading with a sensor ID and a finite value."""
    values = filter_finite_readings(readings, "sensor_id").select(
        "reading_id", "sensor_id", "event_time", "value"
    )
    return add_window_features(values, window_size).select(
        "reading_id", "sensor_id", *FEATURE_NAMES
    )


def extract_message_values(messages: DataFrame) -> DataFrame:
    """Convert each message to a reading, using its position in the log as ``reading_id``.

    ``value`` is null if the message has no string sensor ID, its value is not a finite number or numeric string, or
    ``features`` is present but not an object.
    """
    has_sensor = f"{payload.kind('body.sensor_id')} = 'string'"
    is_valid = f"{has_sensor} AND (body.features IS NULL OR {payload.kind('body.features')} = 'object')"
    decoded = decode_fields(messages, "sensor_id", "value", "features")
    return add_column_without_inlining(
        decoded, "number", payload.coerce_number("body.value")
    ).selectExpr(
        "message_id AS reading_id",
        f"{payload.text('body.sensor_id')} AS sensor_id",
        "received_at",
        f"IF({is_valid}, {finite('number')}, NULL) AS value",
        "message_key",
        "payload",
        "struct(body.features) AS body",
    )


def merge_features_into_messages(
    message_values: DataFrame, features: DataFrame
) -> DataFrame:
    """Convert the output of ``extract_message_values`` back to messages, merging ``features`` into each payload.

    A computed feature overwrites the producer's feature of the same name, unless it is null or not finite.
    """
    map_entries = ", ".join(
        f"'{SHORT_NAMES.get(name, name)}', IF({is_finite(f'double({name})')}, CAST({name} AS VARIANT), NULL)"
        for name in FEATURE_NAMES
    )
    computed_features = features.filter("window_count IS NOT NULL").select(
        "reading_id", *FEATURE_NAMES
    )
    existing_map = (
        f"coalesce(try_cast(body.features AS {payload.ALL_FIELDS_SCHEMA}), map())"
    )
    merged_map = f"map_zip_with({existing_map}, map({map_entries}), (name, own, new) -> coalesce(new, own))"
    field_updates = {
        "features": f"map_filter({merged_map}, (name, entry) -> entry IS NOT NULL)"
    }
    return message_values.join(computed_features, "reading_id", "left").selectExpr(
        "reading_id AS message_id",
        "message_key",
        f"IF(window_count IS NULL, payload, {payload.set_fields('payload', 'body', field_updates)}) AS payload",
        "received_at",
    )
