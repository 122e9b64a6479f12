"""Schemas, readers and writers for the telemetry tables."""

from __future__ import annotations

import time
from collections.abc import Sequence
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession

from millwatch.sources.files import Location, publishing
from millwatch.workspace import new_folder, get_shuffle_partitions

MESSAGES_SCHEMA = (
    "message_id BIGINT, message_key STRING, payload STRING, received_at TIMESTAMP_NTZ"
)
READINGS_SCHEMA = """reading_id BIGINT, event_time TIMESTAMP_NTZ, sensor_id STRING, sensor_type STRING, location STRING,
    value DOUBLE, unit STRING, is_anomaly BOOLEAN, received_at TIMESTAMP_NTZ"""
POINT_FIELDS_SCHEMA = """write_id BIGINT, measurement STRING, sensor_id STRING, sensor_type STRING, machine_id STRING,
    location STRING, event_time TIMESTAMP_NTZ, field_name STRING, field_value DOUBLE, written_at TIMESTAMP_NTZ"""
SENSORS_SCHEMA = """sensor_id STRING, sensor_type STRING, unit STRING, normal_low DOUBLE, normal_high DOUBLE,
    anomaly_threshold DOUBLE, critical_threshold DOUBLE, location STRING"""
THRESHOLDS_SCHEMA = "sensor_type STRING, threshold DOUBLE"
REJECTS_SCHEMA = f"{MESSAGES_SCHEMA}, reason STRING, missing_field STRING"
JOURNAL_SCHEMA = """entry_kind STRING, message_id BIGINT, sensor_id STRING, sensor_type STRING, value DOUBLE, unit STRING,
    written_points BIGINT, errors BIGINT, too_many_errors BOOLEAN"""

SCHEMAS = {
    "raw_messages": MESSAGES_SCHEMA,
    "processed_messages": MESSAGES_SCHEMA,
    "alert_messages": MESSAGES_SCHEMA,
    "readings": READINGS_SCHEMA,
    "point_fields": POINT_FIELDS_SCHEMA,
    "sensors": SENSORS_SCHEMA,
    "thresholds": THRESHOLDS_SCHEMA,
}

# Upper thresholds for the five monitored sensor types, used when no thresholds table is provided.
DEFAULT_THRESHOLDS = {
    "temperature": 55.0,
    "humidity": 80.0,
    "vibration": 1.5,
    "gas": 400.0,
    "smoke": 300.0,
}

ARRIVAL_ORDER = ("received_at",)
BATCH_BYTES_PER_CORE = 256 * 1024 * 1024
_SLICE_BYTES = 128 * 1024 * 1024
# Single-file logs within this size range are repartitioned before decoding.
_SMALL_FILE_BYTES = (1024 * 1024, 256 * 1024 * 1024)


def build_default_thresholds(spark: SparkSession) -> DataFrame:
    """Return the default thresholds as a DataFrame."""
    return spark.createDataFrame(list(DEFAULT_THRESHOLDS.items()), THRESHOLDS_SCHEMA)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``, which may be a single file or a directory."""
    return spark.read.schema(SCHEMAS[name]).parquet(
        f"{data_dir}/{name}.parquet", recursiveFileLookup=True
    )


def read_log(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a message log, repartitioning if needed to decode all its payloads in parallel."""
    return _repartition_for_decoding(
        read_table(spark, data_dir, name), f"{data_dir}/{name}.parquet"
    )


def read_logs(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """Read the three message logs, keyed by table name."""
    return {
        name: read_table(spark, data_dir, name)
        for name, schema in SCHEMAS.items()
        if schema == MESSAGES_SCHEMA
    }


def write_table(
    df: DataFrame, folder: str, name: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write ``df`` to ``<folder>/<name>``, replacing any previous output, and return the stored table."""
    path = f"{folder}/{name}"
    validate_output_path(df, path)
    with publishing(df.sparkSession, folder, name) as staging_path:
        df.write.parquet(staging_path, partitionBy=list(partition_by))
    return df.sparkSession.read.schema(df.schema).parquet(path)


def validate_output_path(df: DataFrame, path: str) -> None:
    """Raise ``ValueError`` if ``path`` contains any input files of ``df``."""
    output = Location(df.sparkSession, path)
    if not output.exists():
        return
    output_prefix = output.uri.replace(":///", ":/") + "/"
    if any(
        f"{unquote(uri)}/".replace(":///", ":/").startswith(output_prefix)
        for uri in df.inputFiles()
    ):
        raise ValueError(f"The output {path} would replace its own input.")


def stream_table(
    spark: SparkSession, data_dir: str, name: str, order_by: Sequence[str] = ()
) -> DataFrame:
    """Read a table as a stream, in micro-batches sized to the cluster.

    Table files are unordered. With ``order_by``, a table larger than one batch is first range-partitioned into the
    shared directory, so that no row in a batch sorts before any row in an earlier batch.
    """
    path = f"{data_dir}/{name}.parquet"
    schema = SCHEMAS[name]
    batch_bytes = default_batch_bytes(spark)
    if order_by and (table_bytes := Location(spark, path).size()) > batch_bytes:
        path = new_folder(spark, "slices")
        num_files = max(table_bytes // _SLICE_BYTES, get_shuffle_partitions(spark))
        write_range_partitioned(
            read_table(spark, data_dir, name), path, order_by, num_files
        )
    stream = stream_files(spark, path, schema, batch_bytes)
    return (
        _repartition_for_decoding(stream, path) if schema == MESSAGES_SCHEMA else stream
    )


def default_batch_bytes(spark: SparkSession) -> int:
    return BATCH_BYTES_PER_CORE * spark.sparkContext.defaultParallelism


def write_range_partitioned(
    df: DataFrame, path: str, order_by: Sequence[str], num_files: int | None = None
) -> None:
    """Write ``df`` range-partitioned by ``order_by``, setting modification times so a stream reads the files in order.

    If ``num_files`` is omitted, adaptive query execution chooses the number of partitions.
    """
    spark = df.sparkSession
    (
        df.repartitionByRange(num_files, *order_by)
        if num_files
        else df.repartitionByRange(*order_by)
    ).write.parquet(path)
    part_files = [
        name for name in Location(spark, path).children() if name.startswith("part-")
    ]
    start_millis = time.time_ns() // 10**6 - len(part_files)
    for mtime, name in enumerate(
        sorted(part_files, key=lambda name: int(name.split("-")[1])), start_millis
    ):
        Location(spark, f"{path}/{name}").set_modified(mtime)


def _repartition_for_decoding(messages: DataFrame, path: str) -> DataFrame:
    """Repartition a small single-file log across all cores, since it has too few row groups for full parallelism."""
    spark, (min_bytes, max_bytes) = messages.sparkSession, _SMALL_FILE_BYTES
    source = Location(spark, path)
    if source.is_file() and min_bytes <= source.size() <= max_bytes:
        return messages.repartition(spark.sparkContext.defaultParallelism)
    return messages


def stream_files(
    spark: SparkSession, path: str, schema: str, batch_bytes: int | None = None
) -> DataFrame:
    """Stream the Parquet files at or under ``path``, oldest first, in micro-batches of the given or default size."""
    max_bytes = batch_bytes or default_batch_bytes(spark)
    reader = spark.readStream.schema(schema).options(
        recursiveFileLookup=True, maxBytesPerTrigger=max_bytes
    )
    location = Location(spark, path)
    if location.is_file():
        # The file source requires a directory or a glob, so use a glob that matches only this file.
        folder, _, name = location.uri.rpartition("/")
        path = f"{folder}/{{{name}}}"
    return reader.parquet(path)
