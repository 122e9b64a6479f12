"""Serialize points to line protocol, the text ingestion format for time-series databases and their dashboards.

Each field is written on its own line, ``measurement,tag=text field=value nanoseconds``, since the database merges the
fields of a point anyway. Null tags are omitted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from millwatch.functions.clock import epoch_micros
from millwatch.functions.numeric import is_finite
from millwatch.sources.files import publishing

# Tags are in alphabetical order, as the format recommends. Boolean fields are stored as 1 or 0.
_TAGS = ("location", "machine_id", "sensor_id", "sensor_type")
_BOOLEAN_FIELDS = "'is_anomaly', 'potential_anomaly'"
_MAX_TIMESTAMP_MICROS = (2**63 - 1) // 1000

# Line protocol does not support NaN, infinity, empty names or tags, or timestamps that overflow int64 nanoseconds.
IS_WRITABLE = f"""{is_finite("field_value")} AND measurement != '' AND field_name != ''
    AND ('' IN ({", ".join(_TAGS)})) IS NOT TRUE AND abs({epoch_micros("event_time")}) <= {_MAX_TIMESTAMP_MICROS}"""


def to_line_protocol(fields: DataFrame) -> DataFrame:
    """Serialize each field into a ``line`` column. All input rows must satisfy ``IS_WRITABLE``."""
    tags = ", ".join(
        f"IF({tag} != '', concat('{tag}=', {_escape_sql(tag, ', =')}), NULL)"
        for tag in _TAGS
    )
    series = f"concat_ws(',', {_escape_sql('measurement', ', ')}, {tags})"
    value = f"IF(field_name IN ({_BOOLEAN_FIELDS}), string(field_value = 1), string(field_value))"
    field = f"concat({_escape_sql('field_name', ', =')}, '=', {value})"
    return fields.selectExpr(
        f"concat_ws(' ', {series}, {field}, string({epoch_micros('event_time')} * 1000)) AS line"
    )


def write_lines(fields: DataFrame, folder: str, name: str) -> DataFrame:
    """Write ``fields`` as UTF-8 line protocol files to ``<folder>/<name>`` and return the stored lines."""
    with publishing(fields.sparkSession, folder, name) as staging_path:
        to_line_protocol(fields).write.text(staging_path)
    return fields.sparkSession.read.text(f"{folder}/{name}").toDF("line")


def _escape_sql(column: str, separators: str) -> str:
    """Build a SQL expression that backslash-escapes separators, backslashes and line breaks in ``column``."""
    escaped = rf"regexp_replace({column}, r'[{separators}\\]', r'\\$0')"
    return rf"replace(replace({escaped}, '\n', r'\n'), '\r', r'\r')"
