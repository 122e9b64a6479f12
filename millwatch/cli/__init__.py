"""Command-line interface with one subcommand per job."""

from __future__ import annotations

import argparse
import logging
from collections.abc import Sequence

from pyspark.sql import SparkSession

from millwatch.cli import batch, streams
from millwatch.session import build_session


def main(argv: Sequence[str] | None = None) -> None:
    """Run the subcommand specified in ``argv`` and show its result, if any."""
    parser = argparse.ArgumentParser(
        prog="millwatch", description="Monitor and analyse factory sensor telemetry."
    )
    subparsers = parser.add_subparsers(metavar="COMMAND", required=True)
    streams.add_commands(subparsers)
    batch.add_commands(subparsers)
    args = parser.parse_args(argv)

    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("millwatch").setLevel(logging.INFO)
    result_df = args.run(SparkSession.getActiveSession() or build_session(), args)
    if result_df is not None:
        result_df.show(truncate=60)
