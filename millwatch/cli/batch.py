"""Commands that run batch jobs and named queries."""

from __future__ import annotations

import time
from argparse import Namespace

from pyspark.sql import DataFrame, SparkSession

from millwatch.cli.options import add_command, read_log, thresholds
from millwatch.functions.clock import utc_now
from millwatch.jobs import export, maintenance, report, retention
from millwatch.jobs.rollup import DashboardRollup
from millwatch.models.catalog import MODELS
from millwatch.operators.messages import fetch_readings
from millwatch.plans import get_named_queries
from millwatch.sources.store import PointStore
from millwatch.sources.tables import (
    POINT_FIELDS_SCHEMA,
    READINGS_SCHEMA,
    read_logs,
    write_table,
)


def add_commands(subparsers) -> None:
    """Register the batch commands."""
    add_command(
        subparsers,
        "analyse",
        analyse,
        "source",
        "output",
        "since",
        "listen",
        "max-messages",
        "kafka-option",
    )
    add_command(
        subparsers, "report", report_range, "store", "output", "now", "hours", "minutes"
    )
    add_command(subparsers, "probe", probe, "store", "output", "now")
    add_command(subparsers, "compact", compact, "store", "target")
    add_command(subparsers, "rescore", rescore, "store", "target", "thresholds")
    add_command(
        subparsers,
        "backfill-features",
        backfill_features,
        "store",
        "target",
        "window-size",
    )
    add_command(
        subparsers,
        "replay",
        replay,
        "source",
        "store",
        "target",
        "output",
        "kafka-option",
    )
    add_command(subparsers, "rollup", rollup, "store", "output", "since")
    add_command(subparsers, "sweep", sweep, "data", "output", "now")
    add_command(subparsers, "export-csv", export_csv, "readings", "output")
    add_command(subparsers, "export-points", export_points, "store", "output")
    for parser in (
        add_command(subparsers, "fit", fit, "readings", "model"),
        add_command(subparsers, "score", score, "readings", "model", "output"),
    ):
        parser.add_argument(
            "kind", choices=MODELS, metavar="KIND", help="one of: %(choices)s"
        )
    parser = add_command(subparsers, "query", query, "data")
    parser.add_argument(
        "name",
        choices=sorted(get_named_queries()),
        metavar="NAME",
        help="one of: %(choices)s",
    )
    parser.add_argument(
        "--output", help="also save the result as the Parquet table OUTPUT/NAME"
    )


def analyse(spark: SparkSession, args: Namespace) -> DataFrame:
    """Write the cleaned export, the report and the chart tables for a raw log."""
    since = utc_now() if args.listen else args.since
    if args.listen:
        time.sleep(args.listen.total_seconds())
    messages = read_log(spark, args, since)
    if args.max_messages:
        return report.analyse_readings(
            fetch_readings(messages, limit=args.max_messages), args.output
        )
    return report.analyse_log(messages, args.output)


def report_range(spark: SparkSession, args: Namespace) -> DataFrame:
    """Write the report, chart and anomaly tables for a lookback window over a store."""
    readings = report.analyse_range(
        _read_stored_fields(spark, args),
        args.output,
        args.now,
        args.hours,
        args.minutes,
    )
    return report.range_report(args.output, readings=readings)


def probe(spark: SparkSession, args: Namespace) -> DataFrame:
    """Write a probe point and list it with the last hour of a store."""
    return maintenance.probe(
        _read_stored_fields(spark, args), PointStore(spark, args.output), args.now
    )


def compact(spark: SparkSession, args: Namespace) -> None:
    """Copy a store, keeping only the current value of each field."""
    maintenance.compact(
        _read_stored_fields(spark, args), PointStore(spark, args.target)
    )


def rescore(spark: SparkSession, args: Namespace) -> DataFrame:
    """Copy a store, correcting anomaly flags that do not match the thresholds."""
    return maintenance.rescore(
        _read_stored_fields(spark, args),
        thresholds(spark, args),
        PointStore(spark, args.target),
    )


def backfill_features(spark: SparkSession, args: Namespace) -> DataFrame:
    """Copy a store, adding window features to its points."""
    return maintenance.backfill_features(
        _read_stored_fields(spark, args),
        PointStore(spark, args.target),
        args.window_size,
    )


def replay(spark: SparkSession, args: Namespace) -> DataFrame:
    """Copy a store, merging a processed log into it."""
    target = PointStore(spark, args.target)
    return maintenance.replay_log(
        read_log(spark, args), _read_stored_fields(spark, args), target, args.output
    )


def rollup(spark: SparkSession, args: Namespace) -> DataFrame:
    """Build or refresh the hourly and daily aggregates of a store."""
    dashboard_rollup = DashboardRollup(spark, args.output)
    store = PointStore(spark, args.store)
    if store.exists() and not args.since:
        dashboard_rollup.catch_up(store)
    else:
        dashboard_rollup.refresh(_read_stored_fields(spark, args), args.since)
    return dashboard_rollup.read()


def sweep(spark: SparkSession, args: Namespace) -> DataFrame:
    """Copy the three logs without their expired messages."""
    return retention.sweep(read_logs(spark, args.data), args.output, args.now)


def export_csv(spark: SparkSession, args: Namespace) -> None:
    """Write a table of readings as time-ordered CSV, with one reading per sensor and second."""
    export.export_clean_csv(_readings(spark, args), args.output)


def export_points(spark: SparkSession, args: Namespace) -> None:
    """Write the current content of a store as line protocol, for a time-series database."""
    export.export_points(_read_stored_fields(spark, args), args.output)


def fit(spark: SparkSession, args: Namespace) -> None:
    """Fit a model on a table of readings and save it."""
    MODELS[args.kind].fit(_readings(spark, args), args.model)


def score(spark: SparkSession, args: Namespace) -> DataFrame:
    """Score a table of readings with a saved model."""
    return write_table(
        MODELS[args.kind].score(_readings(spark, args), args.model),
        args.output,
        "scores",
    )


def query(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run a named query on a folder of telemetry tables."""
    result_df = get_named_queries()[args.name](spark, args.data)
    return write_table(result_df, args.output, args.name) if args.output else result_df


def _readings(spark: SparkSession, args: Namespace) -> DataFrame:
    return spark.read.schema(READINGS_SCHEMA).parquet(
        args.readings, recursiveFileLookup=True
    )


def _read_stored_fields(spark: SparkSession, args: Namespace) -> DataFrame:
    """Read the fields from ``--store``, which may be a point store or a plain Parquet table of field writes."""
    store = PointStore(spark, args.store)
    return (
        store.read()
        if store.exists()
        else spark.read.schema(POINT_FIELDS_SCHEMA).parquet(args.store)
    )
