"""Apply each sensor type's model to that type's rows without collecting a whole type in one task.

``rows`` has reading_id, sensor_type and ``inputs``, a fixed-length array. ``models`` is a persisted table with one
row per sensor_type, whose ``group_rows`` column holds the type's approximate row count.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from millwatch.operators.lookup import fits_broadcast, lookup
from millwatch.workspace import spread

SHARD_ROWS = 20_000

# Several Arrow batches are combined and split by type, then scored in chunks that fit the CPU cache.
_BATCHES_AT_ONCE = 16
_CHUNK_ROWS = 4096


def map_shards(
    rows: DataFrame,
    models: DataFrame,
    func: Callable[[dict, pa.Table], dict],
    schema: str,
) -> DataFrame:
    """Call ``func`` with a type's model on each hash shard of its rows. Types without a model are dropped.

    ``func`` returns a dict of the columns in ``schema``, keyed by name.
    """
    sized_models = models.selectExpr("*", f"ceil(group_rows / {SHARD_ROWS}) AS shards")
    sharded = lookup(
        rows, sized_models.select("sensor_type", "shards"), "sensor_type", how="inner"
    ).selectExpr(*rows.columns, "pmod(xxhash64(reading_id), shards) AS shard")
    # Models usually share lineage with the rows; re-alias their columns to avoid ambiguous references.
    aliased = (f"{name} AS {name}" for name in models.columns)
    replicas = sized_models.selectExpr(
        *aliased, "explode(sequence(0, shards - 1)) AS shard"
    )
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def map_shard(shard: pa.Table, model: pa.Table) -> pa.Table:
        if not len(shard):
            return arrow_schema.empty_table()
        return pa.table(func(_to_model_records(model)[0], shard), arrow_schema)

    key = ("sensor_type", "shard")
    return (
        spread(sharded, *key)
        .groupBy(*key)
        .cogroup(spread(replicas, *key).groupBy(*key))
        .applyInArrow(map_shard, schema)
    )


def score_rows(
    rows: DataFrame,
    models: DataFrame,
    score_fn: Callable[[dict, np.ndarray], np.ndarray],
    name: str,
) -> DataFrame:
    """Score rows whose type has a model into the column ``name``. Small models are broadcast to avoid a shuffle."""
    schema = f"reading_id BIGINT, sensor_type STRING, {name} DOUBLE"

    def score_group(model: dict, group: pa.Table) -> dict:
        chunks = np.array_split(
            to_input_matrix(group), math.ceil(len(group) / _CHUNK_ROWS)
        )
        scores = np.concatenate(
            [score_fn(model, chunk) for chunk in chunks], dtype=np.float64
        )
        return {
            "reading_id": group["reading_id"],
            "sensor_type": group["sensor_type"],
            name: scores,
        }

    if not fits_broadcast(models):
        return map_shards(rows, models, score_group, schema)
    models_by_type = {
        model["sensor_type"]: model for model in _to_model_records(models.toArrow())
    }
    broadcast_models = rows.sparkSession.sparkContext.broadcast(models_by_type)

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        while buffer := list(islice(batches, _BATCHES_AT_ONCE)):
            table = pa.Table.from_batches(buffer)
            for sensor_type in (
                broadcast_models.value.keys()
                & table["sensor_type"].unique().to_pylist()
            ):
                group = table.filter(
                    pc.equal(table["sensor_type"], sensor_type)
                ).combine_chunks()
                yield from pa.table(
                    score_group(broadcast_models.value[sensor_type], group)
                ).to_batches()

    return rows.mapInArrow(score_batches, schema)


def to_input_matrix(table: pa.Table) -> np.ndarray:
    """Convert the ``inputs`` column to a matrix with one row per record."""
    return np.asarray(pc.list_flatten(table["inputs"])).reshape(len(table), -1)


def _to_model_records(models: pa.Table) -> list[dict]:
    """Convert model rows to dicts, with array columns as NumPy arrays."""
    return models.to_pandas().to_dict("records")
