"""Streaming job that checks raw messages for anomalies and publishes the results."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from millwatch.operators.detection import ANOMALY_ENTRY, detect_messages
from millwatch.operators.messages import ENVELOPE_COLUMNS, get_rejected_messages
from millwatch.sources.batches import Sink
from millwatch.sources.tables import JOURNAL_SCHEMA, MESSAGES_SCHEMA, REJECTS_SCHEMA
from millwatch.streaming.job import StreamJob
from millwatch.workspace import cached, run_concurrently


class Detector(StreamJob):
    """Routes enriched valid messages to ``processed``, anomalies to ``alerts`` and invalid messages to ``quarantine``.

    Messages keep their ID, key and arrival time. ``processed`` and ``alerts`` default to tables in the job's directory
    unless other sinks, such as Kafka topics, are provided. Each anomaly is recorded in ``journal`` as it is detected.
    The job is stateless and requires no shuffle.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        thresholds: DataFrame,
        processed: Sink | None = None,
        alerts: Sink | None = None,
    ):
        super().__init__(spark, folder, processed, alerts)
        self._thresholds = thresholds
        self.processed = processed or self.table("processed", MESSAGES_SCHEMA)
        self.alerts = alerts or self.table("alerts", MESSAGES_SCHEMA)
        self.quarantine = self.table("quarantine", REJECTS_SCHEMA)
        self.journal = self.table("journal", JOURNAL_SCHEMA)

    def prepare(self, stream: DataFrame) -> DataFrame:
        detected = detect_messages(stream, self._thresholds)
        return detected.selectExpr(
            *ENVELOPE_COLUMNS,
            "processed_json",
            "alert_json",
            f"{ANOMALY_ENTRY} AS entry",
        )

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        def select_messages(payload_column: str) -> DataFrame:
            with_payload = batch.filter(f"{payload_column} IS NOT NULL")
            return with_payload.selectExpr(
                "message_id",
                "message_key",
                f"{payload_column} AS payload",
                "received_at",
            )

        with cached(batch):
            self.alerts.append(batch_id, select_messages("alert_json"))
            outputs = (
                (self.processed, select_messages("processed_json")),
                (self.quarantine, get_rejected_messages(batch)),
                (
                    self.journal,
                    batch.filter("entry IS NOT NULL").select("message_id", "entry.*"),
                ),
            )
            run_concurrently(
                self.spark, [partial(sink.append, batch_id, df) for sink, df in outputs]
            )
