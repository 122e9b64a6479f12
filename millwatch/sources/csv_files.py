"""Read and write CSV exports of sensor readings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from millwatch.sources.batches import empty_table
from millwatch.sources.files import Location, publishing

_SCHEMA = """time STRING, sensor_id STRING, sensor_type STRING, location STRING, value DOUBLE, unit STRING,
    is_anomaly BOOLEAN"""

# Use RFC 4180 quoting and disable whitespace trimming so that strings round-trip unchanged.
_CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def write_csv(readings: DataFrame, folder: str, name: str) -> None:
    """Write a CSV export to ``<folder>/<name>``. Rows are in time order when its files are read in filename order."""
    write_ordered_csv(readings.orderBy("event_time", "reading_id"), folder, name)


def write_ordered_csv(
    readings: DataFrame, folder: str, name: str, compression: str | None = None
) -> None:
    """Write a CSV export without a shuffle. ``readings`` must be sorted by time within and across partitions."""
    df = readings.selectExpr(
        "left(CAST(event_time AS STRING), 19) AS time",
        "sensor_id",
        "sensor_type",
        "location",
        "nanvl(value, NULL) AS value",
        "unit",
        "is_anomaly",
    )
    with publishing(readings.sparkSession, folder, name) as staging_path:
        df.write.options(**_CSV_OPTIONS, emptyValue="").csv(
            staging_path, compression=compression
        )


def read_csv(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a CSV export, renaming ``time`` to ``time_text``. Return an empty DataFrame if the export is missing."""
    path = f"{folder}/{name}"
    if Location(spark, path).exists():
        df = (
            spark.read.schema(_SCHEMA)
            .options(**_CSV_OPTIONS, multiLine=True, mode="FAILFAST")
            .csv(path)
        )
    else:
        df = empty_table(spark, _SCHEMA)
    return df.withColumnRenamed("time", "time_text")
