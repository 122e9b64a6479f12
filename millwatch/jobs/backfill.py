"""Batch backfill of anomaly detection over historical data."""

from __future__ import annotations

from pyspark.sql import DataFrame

from millwatch.operators.detection import (
    alert_records,
    apply_thresholds,
    detect_messages,
)
from millwatch.sources.files import publishing
from millwatch.sources.tables import write_table


def backfill_verdicts(
    readings: DataFrame, thresholds: DataFrame, output_dir: str
) -> DataFrame:
    """Write readings with anomaly flag and severity to ``enriched`` and anomalies to ``alerts``; return the former."""
    enriched_df = write_table(
        apply_thresholds(readings, thresholds), output_dir, "enriched"
    )
    write_table(enriched_df.filter("potential_anomaly"), output_dir, "alerts")
    return enriched_df


def rebuild_alerts(
    messages: DataFrame, thresholds: DataFrame, output_dir: str
) -> DataFrame:
    """Write a raw log's alerts and their keys to ``<output_dir>/alert_records`` as JSON Lines, and return them."""
    alerts_df = alert_records(detect_messages(messages, thresholds))
    with publishing(messages.sparkSession, output_dir, "alert_records") as staging_path:
        alerts_df.write.json(staging_path, encoding="UTF-8")
    return messages.sparkSession.read.json(
        f"{output_dir}/alert_records", alerts_df.schema, mode="FAILFAST"
    )
