"""Shared CLI options and helpers that resolve them to sources and sinks."""

from __future__ import annotations

import math
from argparse import ArgumentParser, Namespace
from collections.abc import Callable
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from millwatch.functions.clock import MINUTE, timestamp
from millwatch.operators.features import WINDOW_SIZE
from millwatch.operators.messages import to_readings, validate_readings
from millwatch.sources.batches import BatchTable, Sink
from millwatch.sources.kafka import KafkaTopic
from millwatch.sources.tables import (
    MESSAGES_SCHEMA,
    THRESHOLDS_SCHEMA,
    build_default_thresholds,
    stream_files,
)
from millwatch.streaming.exports import SAVE_INTERVAL

_KAFKA_SCHEME = "kafka://"
_SOURCE_HELP = "a Parquet file or folder, or kafka://SERVERS/TOPIC"


def seconds(text: str) -> timedelta:
    return timedelta(seconds=float(text))


def setting(text: str) -> tuple[str, str]:
    key, value = text.split("=", 1)
    return key, value


_OPTIONS = {
    "source": {"required": True, "help": f"the input: {_SOURCE_HELP}"},
    "readings": {"required": True, "help": "a Parquet table of readings"},
    "data": {"required": True, "help": "the folder of the telemetry tables"},
    "output": {"required": True, "help": "the folder for the job's outputs"},
    "store": {"required": True, "help": "the folder of the point store"},
    "target": {"required": True, "help": "the folder of the new point store"},
    "model": {"required": True, "help": "the folder of the saved model"},
    "thresholds": {
        "help": "a Parquet table of limits per sensor type (default: the built-in limits)"
    },
    "processed": {
        "help": f"where judged messages go: {_SOURCE_HELP} (default: OUTPUT/processed)"
    },
    "alerts": {"help": f"where alerts go: {_SOURCE_HELP} (default: OUTPUT/alerts)"},
    "enriched": {
        "help": f"where messages with features go: {_SOURCE_HELP} (default: OUTPUT/enriched)"
    },
    "kafka-option": {
        "type": setting,
        "action": "append",
        "default": [],
        "metavar": "KEY=VALUE",
    },
    "every": {
        "type": seconds,
        "metavar": "SECONDS",
        "help": "keep running with this trigger (default: catch up, end)",
    },
    "batch-mb": {
        "type": float,
        "help": "how much of a file source one micro-batch takes (default: 256 a core)",
    },
    "allow-disorder": {
        "action": "store_true",
        "help": "warn of a batch that goes back in order, instead of stopping",
    },
    "final": {
        "action": "store_true",
        "help": "this run is the last: also end the open cycle and export it if due",
    },
    "listen": {
        "type": seconds,
        "metavar": "SECONDS",
        "help": "wait this long, and use only what arrives meanwhile",
    },
    "from-latest": {
        "action": "store_true",
        "help": "on the very first start, skip what the source already holds",
    },
    "cycle": {
        "type": seconds,
        "default": MINUTE,
        "metavar": "SECONDS",
        "help": "cycle length (default: 60)",
    },
    "save-interval": {
        "type": int,
        "default": SAVE_INTERVAL,
        "help": "cycles between exports; 0 for none",
    },
    "window-size": {
        "type": int,
        "default": WINDOW_SIZE,
        "help": "readings per feature window",
    },
    "now": {
        "type": datetime.fromisoformat,
        "help": "the time to count back from (default: the clock)",
    },
    "since": {
        "type": datetime.fromisoformat,
        "help": "use only what arrived from this time on",
    },
    "hours": {"type": int, "default": 0},
    "minutes": {
        "type": int,
        "default": 0,
        "help": "with --hours, the range to read; one hour if both are 0",
    },
    "max-messages": {
        "type": int,
        "help": "analyse only the first readings (default: all)",
    },
}


def add_command(
    subparsers, name: str, handler: Callable, *options: str, summary: str | None = None
) -> ArgumentParser:
    """Add a subcommand that calls ``handler(spark, args)``, using ``summary`` or the handler's docstring as help."""
    summary = (summary or handler.__doc__).splitlines()[0].replace("``", "")
    parser = subparsers.add_parser(name, help=summary, description=summary)
    for option in options:
        parser.add_argument(f"--{option}", **_OPTIONS[option])
    parser.set_defaults(run=handler)
    return parser


def read_log(
    spark: SparkSession, args: Namespace, since: datetime | None = None
) -> DataFrame:
    """Read messages from ``--source``, optionally only those received at or after ``since``."""
    topic = _resolve_kafka_topic(spark, args.source, args)
    if topic:
        return topic.read(since)
    messages = spark.read.schema(MESSAGES_SCHEMA).parquet(
        args.source, recursiveFileLookup=True
    )
    return messages.filter(f"received_at >= {timestamp(since)}") if since else messages


def read_source_stream(
    spark: SparkSession,
    args: Namespace,
    schema: str = MESSAGES_SCHEMA,
    max_bytes: int | None = None,
) -> DataFrame:
    """Read ``--source`` as a stream. File sources read ``max_bytes`` per micro-batch, defaulting to ``--batch-mb``."""
    topic = _resolve_kafka_topic(spark, args.source, args)
    if topic:
        messages = topic.follow(args.from_latest)
        return (
            messages
            if schema == MESSAGES_SCHEMA
            else to_readings(validate_readings(messages))
        )
    return stream_files(spark, args.source, schema, max_bytes or get_batch_bytes(args))


def get_batch_bytes(args: Namespace) -> int | None:
    return args.batch_mb and math.ceil(args.batch_mb * 1024 * 1024)


def is_topic(uri: str) -> bool:
    return uri.startswith(_KAFKA_SCHEME)


def resolve_message_sink(
    spark: SparkSession, uri: str | None, args: Namespace
) -> Sink | None:
    """Return the Kafka topic or table at ``uri``, or None to use the job's default sink."""
    return uri and (
        _resolve_kafka_topic(spark, uri, args)
        or BatchTable(spark, uri, MESSAGES_SCHEMA)
    )


def thresholds(spark: SparkSession, args: Namespace) -> DataFrame:
    """Read the ``--thresholds`` table, or return the built-in defaults if the option is not set."""
    return (
        spark.read.schema(THRESHOLDS_SCHEMA).parquet(args.thresholds)
        if args.thresholds
        else build_default_thresholds(spark)
    )


def _resolve_kafka_topic(
    spark: SparkSession, uri: str, args: Namespace
) -> KafkaTopic | None:
    if not is_topic(uri):
        return None
    bootstrap_servers, _, topic_name = uri.removeprefix(_KAFKA_SCHEME).rpartition("/")
    return KafkaTopic(spark, bootstrap_servers, topic_name, dict(args.kafka_option))
