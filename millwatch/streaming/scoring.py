"""Scoring live readings against saved baselines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from millwatch.models.baselines import (
    Z_SCORE_THRESHOLD,
    find_baseline_outliers,
    load_baselines,
)
from millwatch.streaming.job import StreamJob

_FLAGGED_SCHEMA = """reading_id BIGINT, sensor_id STRING, value DOUBLE, baseline_mean DOUBLE, baseline_std DOUBLE,
    z_score DOUBLE"""


class BaselineScorer(StreamJob):
    """Scores readings against the baselines in ``model_folder`` and appends z-score outliers to ``flagged``.

    The job never modifies the baselines. Each batch reloads them, so a refit takes effect without a restart.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        model_folder: str,
        z_threshold: float = Z_SCORE_THRESHOLD,
    ):
        super().__init__(spark, folder)
        self._model_folder = model_folder
        self._deviations = z_threshold
        self.flagged = self.table("flagged", _FLAGGED_SCHEMA)

    def prepare(self, stream: DataFrame) -> DataFrame:
        return stream.select("reading_id", "sensor_id", "value")

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        baselines = load_baselines(self.spark, self._model_folder)
        self.flagged.append(
            batch_id, find_baseline_outliers(batch, baselines, self._deviations)
        )
