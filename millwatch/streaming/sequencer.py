"""Sorting of out-of-order input files for jobs that require ordered input."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from millwatch.sources.files import publishing
from millwatch.sources.tables import write_range_partitioned
from millwatch.streaming.job import StreamJob

# A batch size large enough for all available data, since rows can only be sorted within a single batch.
UNBOUNDED_BATCH_SIZE = 2**62


class Sequencer(StreamJob):
    """Sorts the available data into ``slices``, which a downstream job can consume in bounded batches of any size.

    Configure the source with ``UNBOUNDED_BATCH_SIZE``. Each batch is a single stateless distributed sort.
    """

    def __init__(
        self, spark: SparkSession, folder: str, schema: str, order: Sequence[str]
    ):
        super().__init__(spark, folder)
        self._order = order
        self.slices = self.table("slices", schema)

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        if not self.slices.has_batch(batch_id):
            folder, _, name = self.slices.batch_folder(batch_id).rpartition("/")
            with publishing(self.spark, folder, name, replace=False) as staging_path:
                write_range_partitioned(batch, staging_path, self._order)
