"""Rolling window features for streaming readings, based on arrival time.

Each sensor's rows must arrive in ID order. The state holds the last ``window_size - 1`` readings per sensor, which are
only sorted and rewritten by batches that contain that sensor.
"""

from __future__ import annotations

from collections.abc import Callable
from contextlib import nullcontext
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from millwatch.functions import exprs
from millwatch.operators.features import (
    WINDOW_SIZE,
    merge_features_into_messages,
    extract_message_values,
    add_window_features,
)
from millwatch.operators.ordered import take_first_n_per_group
from millwatch.operators.readings import filter_finite_readings
from millwatch.sources.batches import Sink
from millwatch.sources.tables import MESSAGES_SCHEMA
from millwatch.streaming.job import StreamJob
from millwatch.streaming.state import KeyedStateTable
from millwatch.workspace import cached, run_concurrently

_COLUMNS = ("reading_id", "sensor_id", "received_at", "value")
_READING_SCHEMA = (
    "reading_id BIGINT, sensor_id STRING, received_at TIMESTAMP_NTZ, value DOUBLE"
)
_FEATURES_SCHEMA = """window_count BIGINT, mean_value DOUBLE, min_value DOUBLE, max_value DOUBLE, value_range DOUBLE,
    std_value DOUBLE, variance_value DOUBLE, rate_of_change DOUBLE, moving_avg_5 DOUBLE, above_moving_avg BOOLEAN,
    window_complete BOOLEAN"""


class _WindowJob(StreamJob):
    """Base class for jobs that keep each sensor's latest readings as state between batches."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        window_size: int,
        *external_sinks: Sink | None,
    ):
        super().__init__(spark, folder, *external_sinks)
        self._size = window_size
        self._carried = KeyedStateTable(
            spark, f"{folder}/windows", _READING_SCHEMA, "sensor_id"
        )

    def _advance(
        self, readings: DataFrame, batch_id: int, publish: Callable[[DataFrame], None]
    ) -> None:
        """Add features to a batch's readings, pass the result to ``publish``, and update the window state."""
        new_readings = readings.selectExpr(*_COLUMNS, "true AS is_new")
        first_ids = new_readings.groupBy("sensor_id").agg(
            *exprs("min(reading_id) AS start")
        )
        previous_state = self._carried.before(batch_id, first_ids)
        # Spark prunes the first batch's empty state from the query plans, but only if it is not cached.
        with cached(previous_state) if batch_id else nullcontext():
            if (
                batch_id
                and not previous_state.join(first_ids, "sensor_id")
                .filter("start < reading_id")
                .isEmpty()
            ):
                self.went_back(batch_id)
            combined = new_readings.unionByName(
                previous_state.selectExpr("*", "false AS is_new")
            )
            features = add_window_features(
                combined, self._size, order=["reading_id"], clock="received_at"
            ).filter("is_new")
            next_state = take_first_n_per_group(
                combined, ["sensor_id"], ["reading_id DESC"], self._size - 1
            )
            run_concurrently(
                self.spark,
                [
                    partial(publish, features),
                    partial(self._carried.hand_on, batch_id, next_state),
                ],
            )


class FeatureStream(_WindowJob):
    """Computes per-sensor rolling window features for each reading and appends them to ``features``."""

    order = ("reading_id",)

    def __init__(
        self, spark: SparkSession, folder: str, window_size: int = WINDOW_SIZE
    ):
        super().__init__(spark, folder, window_size)
        self.features = self.table("features", f"{_READING_SCHEMA}, {_FEATURES_SCHEMA}")

    def prepare(self, stream: DataFrame) -> DataFrame:
        return filter_finite_readings(stream, "sensor_id").select(*_COLUMNS)

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        with cached(batch):
            self._advance(batch, batch_id, partial(self.features.append, batch_id))


class FeatureEnricher(_WindowJob):
    """Adds window features to a message log and republishes it to ``enriched`` for the store writer to persist.

    The features are merged into each message's existing ``features``. The ID, key and other fields are preserved, and
    messages with no computed features pass through unchanged.
    """

    order = ("message_id",)

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        window_size: int = WINDOW_SIZE,
        enriched: Sink | None = None,
    ):
        super().__init__(spark, folder, window_size, enriched)
        self.enriched = enriched or self.table("enriched", MESSAGES_SCHEMA)

    def prepare(self, stream: DataFrame) -> DataFrame:
        return extract_message_values(stream)

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        def publish(features: DataFrame) -> None:
            self.enriched.append(
                batch_id, merge_features_into_messages(batch, features)
            )

        with cached(batch):
            self._advance(filter_finite_readings(batch), batch_id, publish)
