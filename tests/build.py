"""Builders for small test inputs. All sensors, locations and payloads in the tests are synthetic."""

from __future__ import annotations

import json
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession

from millwatch.models import per_type
from millwatch.operators import clipping, lookup, ordered, pairs
from millwatch.sources.batches import BatchTable
from millwatch.sources.tables import SCHEMAS

START_TIME = datetime(2025, 3, 1, 12)
ABSENT = object()

_ARROW_TYPES = {
    "BIGINT": pa.int64(),
    "BOOLEAN": pa.bool_(),
    "DOUBLE": pa.float64(),
    "STRING": pa.string(),
    "TIMESTAMP_NTZ": pa.timestamp("us"),
}


def time_at(seconds: float = 0, **timedelta_kwargs: float) -> datetime:
    """Return ``START_TIME`` plus the given offset."""
    return START_TIME + timedelta(seconds=seconds, **timedelta_kwargs)


def make_arrow_table(name: str, rows: Sequence[dict]) -> pa.Table:
    columns = (column.split() for column in SCHEMAS[name].split(","))
    return pa.Table.from_pylist(
        list(rows),
        pa.schema([(column, _ARROW_TYPES[sql_type]) for column, sql_type in columns]),
    )


def table(spark: SparkSession, name: str, rows: Sequence[dict]) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(name, rows), SCHEMAS[name])


def write_data_folder(folder: Path, files: int = 1, **tables: Sequence[dict]) -> str:
    """Write tables as folders of ``files`` Parquet files each."""
    for name, rows in tables.items():
        (folder / f"{name}.parquet").mkdir(parents=True)
        for part in range(files):
            pq.write_table(
                make_arrow_table(name, rows[part::files]),
                folder / f"{name}.parquet" / f"{part}.parquet",
            )
    return str(folder)


def make_reading_rows(*rows: dict) -> list[dict]:
    """Build readings for one temperature sensor, a second apart with IDs from 1. Each row overrides the defaults."""
    defaults = {
        "sensor_id": "a",
        "sensor_type": "temperature",
        "location": "hall",
        "value": 20.0,
        "unit": "°C",
        "is_anomaly": False,
    }
    return [
        {
            "reading_id": index + 1,
            "event_time": time_at(index),
            "received_at": time_at(index),
            **defaults,
            **row,
        }
        for index, row in enumerate(rows)
    ]


def readings(spark: SparkSession, *rows: dict) -> DataFrame:
    return table(spark, "readings", make_reading_rows(*rows))


def values(spark: SparkSession, *reading_values: float | None) -> DataFrame:
    return readings(spark, *({"value": value} for value in reading_values))


def payload(**overrides: object) -> str:
    """Build a raw JSON payload from valid defaults and ``overrides``. Keys set to ``ABSENT`` are omitted."""
    defaults = {
        "sensor_id": "a",
        "sensor_type": "temperature",
        "value": 20.5,
        "unit": "°C",
        "timestamp": START_TIME.isoformat(),
    }
    return json.dumps(
        {
            key: value
            for key, value in {**defaults, **overrides}.items()
            if value is not ABSENT
        }
    )


def make_message_rows(*payloads: str | None) -> list[dict]:
    """Build one message per payload, a second apart with IDs starting at 1."""
    return [
        {
            "message_id": message_id,
            "message_key": "key",
            "payload": text,
            "received_at": time_at(message_id),
        }
        for message_id, text in enumerate(payloads, start=1)
    ]


def messages(spark: SparkSession, *payloads: str | None) -> DataFrame:
    return table(spark, "raw_messages", make_message_rows(*payloads))


def make_fields_df(spark: SparkSession, *rows: dict) -> DataFrame:
    """Build writes to one sensor point's ``value`` field, with IDs from 1. Each row overrides the defaults."""
    defaults = {
        "measurement": "sensor_measurement",
        "sensor_id": "a",
        "sensor_type": "temperature",
        "machine_id": "unknown",
        "location": "unknown",
        "event_time": START_TIME,
        "field_name": "value",
        "field_value": 20.0,
        "written_at": START_TIME,
    }
    return table(
        spark,
        "point_fields",
        [{"write_id": index + 1, **defaults, **row} for index, row in enumerate(rows)],
    )


class IncrementalSource:
    """A streaming source that tests append to one batch at a time."""

    def __init__(self, spark, folder: str, name: str):
        self._spark, self._table = spark, name
        self._log = BatchTable(spark, f"{folder}/feed", SCHEMAS[name])

    def send(self, rows: list[dict]):
        self._log.append(
            len(self._log.batch_ids()),
            table(self._spark, self._table, rows).coalesce(2),
        )
        return self.stream()

    def stream(self):
        return self._log.follow()


@contextmanager
def tiny_limits() -> Iterator[None]:
    """Lower every size limit so that a few hundred rows exercise the code paths for very large inputs."""
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(ordered, "BLOCK_ROWS", 12)
        patch.setattr(lookup, "BROADCAST_BYTES", -1)
        patch.setattr(pairs, "TILE_SERIES", 2)
        patch.setattr(clipping, "TASK_VALUES", 200)
        patch.setattr(per_type, "SHARD_ROWS", 300)
        patch.setattr("millwatch.sources.tables.BATCH_BYTES_PER_CORE", 1)
        patch.setattr("millwatch.workspace.TINY_BYTES", -1)
        yield
