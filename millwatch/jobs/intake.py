"""Batch ingestion of message logs."""

from __future__ import annotations

from pyspark.sql import DataFrame

from millwatch.operators.messages import (
    to_readings,
    get_rejected_messages,
    validate_readings,
)
from millwatch.sources.tables import write_table


def quarantine_invalid_messages(validated_df: DataFrame, output_dir: str) -> DataFrame:
    """Materialize validated messages so their JSON is parsed only once, and copy rejected ones to ``quarantine``."""
    materialized_df = write_table(validated_df, output_dir, "screened")
    write_table(get_rejected_messages(materialized_df), output_dir, "quarantine")
    return materialized_df


def load_readings(messages: DataFrame, output_dir: str) -> DataFrame:
    """Parse readings from a raw log. Write invalid messages to ``<output_dir>/quarantine`` with a rejection reason."""
    return to_readings(
        quarantine_invalid_messages(validate_readings(messages), output_dir)
    )
