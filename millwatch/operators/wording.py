"""Format report results as plain text for readers who do not query the tables."""

from __future__ import annotations

from pyspark.sql import DataFrame

from millwatch.workspace import coalesce_if_small


def build_report_lines(
    overview: DataFrame, by_type: DataFrame, by_location: DataFrame
) -> DataFrame:
    """Return one row per report ``line``, in order: the overview, then each sensor type, then each location.

    ``by_type`` holds each type's heading, statistics and peak hours. Values are formatted to two decimal places and
    nulls are shown as a dash.
    """
    overview_line = _format_line_sql(
        "%s readings of %s sensors in %s types, from %s to %s; %s labelled anomalies (%s %%)",
        *(
            "readings",
            "sensors",
            "type_count",
            _format_timestamp_sql("first_time"),
            _format_timestamp_sql("last_time"),
        ),
        *("anomalies", _format_decimal_sql("anomaly_pct")),
    )
    stat_columns = (
        "mean_value",
        "std_value",
        "min_value",
        "max_value",
        "q1",
        "median_value",
        "q3",
    )
    type_line = _format_line_sql(
        "%s: %s readings, %s anomalies; mean %s, deviation %s, range %s to %s, quartiles %s / %s / %s; "
        "highest in hour %s (%s), busiest in hour %s (%s values)",
        *("heading", "readings", "anomalies", *map(_format_decimal_sql, stat_columns)),
        *(
            "peak_hour",
            _format_decimal_sql("peak_mean"),
            "busiest_hour",
            "busiest_count",
        ),
    )
    location_line = _format_line_sql("Anomalies at %s: %s", "location", "anomalies")
    lines = (
        overview.selectExpr("1 AS part", "'' AS subject", f"{overview_line} AS line")
        .union(by_type.selectExpr("2", "sensor_type", type_line))
        .union(by_location.selectExpr("3", "location", location_line))
    )
    return coalesce_if_small(lines).orderBy("part", "subject").select("line")


def _format_line_sql(template: str, *values: str) -> str:
    format_args = ", ".join(f"coalesce(string({value}), '-')" for value in values)
    return rf"translate(format_string('{template}', {format_args}), '\r\n', '  ')"


def _format_decimal_sql(value: str) -> str:
    return f"IF({value} IS NULL, NULL, format_string('%.2f', {value}))"


def _format_timestamp_sql(timestamp: str) -> str:
    return f"left(string({timestamp}), 19)"
