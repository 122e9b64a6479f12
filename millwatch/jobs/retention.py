"""Apply retention policies to message logs."""

from __future__ import annotations

import uuid
from collections.abc import Mapping
from datetime import date, datetime
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, to_date

from millwatch.functions import exprs
from millwatch.functions.clock import DAY, timestamp, utc_now
from millwatch.sources.files import Location, publishing
from millwatch.sources.tables import validate_output_path
from millwatch.workspace import materialize

# Retention period for each log, in days.
RETENTION_DAYS = {
    "raw_messages": 7,
    "processed_messages": 7,
    "alert_messages": 30,
    "sensor_features": 7,
}


def sweep(
    logs: Mapping[str, DataFrame],
    output_dir: str,
    now: datetime | None = None,
    retention_days: Mapping[str, int] = RETENTION_DAYS,
) -> DataFrame:
    """Copy each log's unexpired rows to ``<output_dir>/<log>.parquet`` and return daily retention statistics.

    The output is partitioned by day. Logs are append-only, so a later run with the same ``output_dir`` rewrites only
    the partitions whose retained row count has changed. The inputs are not modified.
    """
    now = now or utc_now()
    stats_dfs = []
    for name, log_df in logs.items():
        is_retained = f"received_at >= {timestamp(now - retention_days[name] * DAY)}"
        dated_df = log_df.withColumn("received_day", to_date("received_at"))
        daily_stats = materialize(
            dated_df.groupBy(lit(name).alias("log_name"), "received_day").agg(
                *exprs(
                    f"count_if({is_retained}) AS kept_rows",
                    f"count_if(NOT {is_retained}) AS expired_rows",
                    f"min(received_at) FILTER (WHERE {is_retained}) AS oldest_kept",
                )
            )
        )
        expected_counts = dict(
            daily_stats.filter("kept_rows > 0")
            .select("received_day", "kept_rows")
            .collect()
        )
        _sync_daily_partitions(
            dated_df.filter(is_retained),
            expected_counts,
            f"{output_dir}/{name}.parquet",
        )
        stats_dfs.append(daily_stats)
    return reduce(DataFrame.unionByName, stats_dfs)


def _sync_daily_partitions(
    df: DataFrame, expected_counts: Mapping[date, int], path: str
) -> None:
    """Rewrite from ``df`` each daily partition at ``path`` whose row count differs from ``expected_counts``."""
    spark = df.sparkSession
    validate_output_path(df, path)
    Location(spark, path).make_folder()
    stored_counts = dict(
        spark.read.schema(df.schema)
        .parquet(path)
        .groupBy("received_day")
        .count()
        .collect()
    )
    changed_days = [
        day
        for day in {*stored_counts, *expected_counts}
        if stored_counts.get(day) != expected_counts.get(day)
    ]
    staging_dir = f"{path}/_staging-{uuid.uuid4().hex}"
    df.filter(col("received_day").isin(changed_days)).write.parquet(
        staging_dir, partitionBy="received_day"
    )
    for day in changed_days:
        staged_partition = Location(spark, f"{staging_dir}/received_day={day}")
        staged_partition.make_folder()
        with publishing(spark, path, f"received_day={day}") as pending_path:
            staged_partition.move_to(Location(spark, pending_path))
    Location(spark, staging_dir).remove()
