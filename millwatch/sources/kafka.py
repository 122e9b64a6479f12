"""Read and write Kafka topics as message logs. Requires ``spark-sql-kafka-0-10`` on the classpath."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from millwatch.functions.clock import as_utc, from_instant

# Message IDs encode both offset and partition, so they are unique per topic and increase within a partition.
_MAX_PARTITIONS = 65_536


def records_to_messages(records: DataFrame) -> DataFrame:
    """Convert Kafka source records to the message log schema."""
    return records.selectExpr(
        f"`offset` * {_MAX_PARTITIONS} + `partition` AS message_id",
        "CAST(key AS STRING) AS message_key",
        "CAST(value AS STRING) AS payload",
        f"{from_instant('`timestamp`')} AS received_at",
    )


def messages_to_records(messages: DataFrame) -> DataFrame:
    """Convert messages to Kafka sink records with the producer's key and a UTF-8 JSON value."""
    return messages.selectExpr(
        "CAST(message_key AS BINARY) AS key", "CAST(payload AS BINARY) AS value"
    )


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic. ``options`` (e.g. security settings, ``maxOffsetsPerTrigger``) pass through to the connector."""

    spark: SparkSession
    servers: str
    name: str
    options: Mapping[str, str] = field(default_factory=dict, repr=False)

    def read(self, since: datetime | None = None) -> DataFrame:
        """Batch-read all retained messages, or start at ``since`` without fetching earlier ones."""
        reader_options = self._connection()
        if since:
            millis = int(as_utc(since).replace(tzinfo=UTC).timestamp() * 1000)
            reader_options |= {
                "startingTimestamp": str(millis),
                "startingOffsetsByTimestampStrategy": "latest",
            }
        return records_to_messages(
            self.spark.read.load(**reader_options, subscribe=self.name)
        )

    def follow(self, from_latest: bool = False) -> DataFrame:
        """Read the topic as a stream. A new query starts at the earliest offsets, or the latest if ``from_latest``."""
        reader_options = {
            "startingOffsets": "latest" if from_latest else "earliest",
            **self._connection(),
        }
        return records_to_messages(
            self.spark.readStream.load(**reader_options, subscribe=self.name)
        )

    def append(self, batch_id: int, messages: DataFrame) -> None:
        """Publish messages with at-least-once delivery: a batch replayed after a failure is sent again."""
        messages_to_records(messages).write.save(
            **self._connection(), topic=self.name, mode="append"
        )

    def next_batch_id(self) -> int:
        """Return 0, since a topic does not track batch IDs."""
        return 0

    def _connection(self) -> dict[str, str]:
        return {
            "format": "kafka",
            "kafka.bootstrap.servers": self.servers,
            **self.options,
        }
