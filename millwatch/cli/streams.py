"""Commands that run streaming jobs. With ``--every`` they run until SIGINT or SIGTERM, then shut down gracefully."""

from __future__ import annotations

import signal
from argparse import Namespace
from collections.abc import Callable, Sequence
from contextlib import ExitStack

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from millwatch.cli.options import (
    add_command,
    get_batch_bytes,
    read_source_stream,
    is_topic,
    resolve_message_sink,
    thresholds,
)
from millwatch.sources.store import PointStore
from millwatch.sources.tables import MESSAGES_SCHEMA, READINGS_SCHEMA
from millwatch.streaming.alerts import (
    AlertCounter,
    AlertThrottle,
    IncidentTracker,
    Notifier,
)
from millwatch.streaming.dashboards import (
    ActiveSensors,
    DailySketches,
    MinuteStats,
    SensorStates,
)
from millwatch.streaming.dedup import Deduplicator
from millwatch.streaming.detector import Detector
from millwatch.streaming.features import FeatureEnricher, FeatureStream
from millwatch.streaming.job import StreamJob
from millwatch.streaming.live import LiveAnalyser, StreamingHistograms
from millwatch.streaming.scoring import BaselineScorer
from millwatch.streaming.sequencer import UNBOUNDED_BATCH_SIZE, Sequencer
from millwatch.streaming.silence import SilenceMonitor
from millwatch.streaming.store_writer import StoreWriter
from millwatch.streaming.system import MonitoringSystem

_COMMON_OPTIONS = (
    "source",
    "output",
    "every",
    "batch-mb",
    "from-latest",
    "allow-disorder",
    "kafka-option",
)

# Command name -> (job class, input schema, options passed as extra constructor arguments).
_JOBS = {
    "detect": (Detector, MESSAGES_SCHEMA, ("thresholds", "processed", "alerts")),
    "write-store": (StoreWriter, MESSAGES_SCHEMA, ("store",)),
    "notify": (Notifier, MESSAGES_SCHEMA, ()),
    "throttle": (AlertThrottle, MESSAGES_SCHEMA, ()),
    "count-alerts": (AlertCounter, MESSAGES_SCHEMA, ()),
    "incidents": (IncidentTracker, MESSAGES_SCHEMA, ()),
    "features": (FeatureStream, READINGS_SCHEMA, ("window-size",)),
    "enrich": (FeatureEnricher, MESSAGES_SCHEMA, ("window-size", "enriched")),
    "dedup": (Deduplicator, READINGS_SCHEMA, ()),
    "silences": (SilenceMonitor, READINGS_SCHEMA, ()),
    "histograms": (StreamingHistograms, READINGS_SCHEMA, ("cycle",)),
    "minute-stats": (MinuteStats, READINGS_SCHEMA, ()),
    "sensor-states": (SensorStates, READINGS_SCHEMA, ("thresholds",)),
    "active-sensors": (ActiveSensors, READINGS_SCHEMA, ()),
    "sketches": (DailySketches, READINGS_SCHEMA, ()),
    "score-baselines": (BaselineScorer, READINGS_SCHEMA, ("model",)),
}


def add_commands(subparsers) -> None:
    """Register the streaming commands."""
    add_command(subparsers, "monitor", monitor, *_COMMON_OPTIONS, "thresholds")
    add_command(
        subparsers, "live", live, *_COMMON_OPTIONS, "cycle", "save-interval", "final"
    )
    for name, (job_class, schema, options) in _JOBS.items():
        handler = _make_job_command(job_class, schema, options)
        add_command(
            subparsers,
            name,
            handler,
            *_COMMON_OPTIONS,
            *options,
            summary=job_class.__doc__,
        )


def monitor(spark: SparkSession, args: Namespace) -> None:
    """Run detector, store writer and notifier together on a raw log."""
    system = MonitoringSystem(spark, args.output, thresholds(spark, args))
    raw_stream = read_source_stream(spark, args)
    if args.every is None:
        system.catch_up(raw_stream, from_latest=args.from_latest)
        return
    system.start(raw_stream, args.every, from_latest=args.from_latest)
    try:
        _wait(system.queries)
    finally:
        system.stop()


def live(spark: SparkSession, args: Namespace) -> None:
    """Compute per-cycle statistics for a raw log, and export its readings periodically and on shutdown."""
    analyser = LiveAnalyser(spark, args.output, args.cycle, args.save_interval or None)
    _run_streaming_job(analyser, args, MESSAGES_SCHEMA)
    analyser.exporter.finish(for_good=args.final)


def _make_job_command(
    job_class: type[StreamJob], schema: str, options: Sequence[str]
) -> Callable:
    def run_command(spark: SparkSession, args: Namespace) -> None:
        _run_streaming_job(
            job_class(
                spark,
                args.output,
                *(_resolve_job_argument(spark, args, option) for option in options),
            ),
            args,
            schema,
        )

    return run_command


def _resolve_job_argument(spark: SparkSession, args: Namespace, option: str) -> object:
    value = getattr(args, option.replace("-", "_"))
    match option:
        case "thresholds":
            return thresholds(spark, args)
        case "processed" | "alerts" | "enriched":
            return resolve_message_sink(spark, value, args)
        case "store":
            return PointStore(spark, value)
    return value


def _run_streaming_job(job: StreamJob, args: Namespace, schema: str) -> None:
    """Run a job on ``--source``. Order-sensitive jobs read files via a sequencer; Kafka provides its own ordering."""
    job.allow_disorder, queries = args.allow_disorder, []
    with ExitStack() as stack:

        def start_query(stage: StreamJob, stream: DataFrame, from_latest: bool) -> None:
            queries.append(stage.start(stream, args.every, from_latest=from_latest))
            stack.callback(queries[-1].stop)

        if job.order and not is_topic(args.source):
            sequencer = Sequencer(
                job.spark, f"{job.folder}/sequencer", schema, job.order
            )
            start_query(
                sequencer,
                read_source_stream(job.spark, args, schema, UNBOUNDED_BATCH_SIZE),
                args.from_latest,
            )
            if args.every is None:
                queries.pop().awaitTermination()
            start_query(
                job, sequencer.slices.follow(get_batch_bytes(args)), from_latest=False
            )
        else:
            start_query(
                job, read_source_stream(job.spark, args, schema), args.from_latest
            )
        _wait(queries)
    job.on_stop()


def _wait(queries: Sequence[StreamingQuery]) -> None:
    """Block until SIGINT or SIGTERM is received or any query terminates. Raise if a query fails."""
    received_signals = []
    previous_handlers = {
        signum: signal.signal(
            signum, lambda *handler_args: received_signals.append(handler_args)
        )
        for signum in (signal.SIGINT, signal.SIGTERM)
    }
    try:
        while not received_signals and not any(
            query.awaitTermination(1) for query in queries
        ):
            continue
    finally:
        for signum, handler in previous_handlers.items():
            signal.signal(signum, handler)
