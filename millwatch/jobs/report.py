"""Build the statistics report and the source tables for its charts."""

from __future__ import annotations

import logging
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import upper
from pyspark.sql.types import StructType

from millwatch.jobs.export import export_clean_csv
from millwatch.jobs.intake import load_readings
from millwatch.operators import correlation, patterns
from millwatch.operators.dedup import union_batches
from millwatch.operators.distribution import STATISTICS, Distribution
from millwatch.operators.points import fields_to_readings
from millwatch.operators.series import build_series_with_anomalies
from millwatch.operators.wording import build_report_lines
from millwatch.sources.batches import empty_table
from millwatch.sources.files import Location, publishing
from millwatch.sources.store import TimeRange
from millwatch.sources.tables import write_table
from millwatch.workspace import materialize, run_concurrently, coalesce_if_small

log = logging.getLogger(__name__)

_SUMMARY_SCHEMA = """sensor_type STRING, heading STRING, readings BIGINT, sensors BIGINT, first_time TIMESTAMP_NTZ,
    last_time TIMESTAMP_NTZ, mean_value DOUBLE, std_value DOUBLE, min_value DOUBLE, median_value DOUBLE,
    max_value DOUBLE, anomalies BIGINT, anomaly_pct DOUBLE, busiest_hour INT"""

# Reports that can be derived from the pre-aggregated readings (the digest) alone.
_DIGEST_REPORTS = {
    "report/overview": patterns.overview,
    "report/coverage_by_type": lambda df: patterns.compute_type_coverage(df).withColumn(
        "heading", upper("sensor_type")
    ),
    "report/hourly_statistics": patterns.hourly_stats,
    "report/hourly_averages": lambda df: patterns.hourly_stats(df)
    .drop("value_count", "max_value")
    .dropna(),
    "report/peak_hours": lambda df: patterns.peak_hours(patterns.hourly_stats(df)),
    "anomalies/by_hour": lambda df: patterns.count_anomalies_by_hour(df, fill=True),
    "anomalies/by_type": patterns.anomaly_shares,
    "anomalies/by_location": lambda df: patterns.count_anomalies_by(df, "location"),
    "anomalies/by_type_and_hour": lambda df: patterns.count_anomalies_by(
        df, "sensor_type", "hour_of_day"
    ),
    "anomalies/by_type_and_location": lambda df: patterns.count_anomalies_by(
        df, "sensor_type", "location"
    ),
    "anomalies/values": patterns.anomaly_values,
}
# Key metric section -> (source table, row filter, sensor type column, item column, metric column).
_KEY_FIGURES = {
    "hourly_mean": (
        "report/hourly_averages",
        "true",
        "sensor_type",
        "hour_of_day",
        "mean_value",
    ),
    "histogram": (
        "charts/histograms",
        "readings > 0",
        "sensor_type",
        "bin_index",
        "readings",
    ),
    "correlation": (
        "charts/type_correlations",
        "type_a != type_b",
        "type_a",
        "type_b",
        "correlation",
    ),
    "anomaly_hour": (
        "anomalies/by_type_and_hour",
        "true",
        "sensor_type",
        "hour_of_day",
        "anomalies",
    ),
    "anomaly_location": (
        "anomalies/by_type_and_location",
        "true",
        "sensor_type",
        "location",
        "anomalies",
    ),
}


def analyse_log(messages: DataFrame, output_dir: str) -> DataFrame:
    """Analyse a raw log in one batch: quarantine invalid messages, then run ``analyse_readings``."""
    return analyse_readings(load_readings(messages, output_dir), output_dir)


def analyse_readings(readings: DataFrame, output_dir: str) -> DataFrame:
    """Write the cleaned export and the ``report``, ``charts`` and ``anomalies`` tables; return the summary by type.

    ``report/text`` holds a plain-text summary. Resent readings are deduplicated only in the export. Nothing is
    written if ``readings`` is empty.
    """
    spark = readings.sparkSession
    if readings.isEmpty():
        log.warning("No readings to analyse")
        return empty_table(spark, _SUMMARY_SCHEMA)

    def write(name: str, df: DataFrame) -> DataFrame:
        return coalesce_if_small(write_table(df, output_dir, name))

    def write_distributions() -> DataFrame:
        distribution = Distribution(
            readings.select("reading_id", "sensor_type", "value", "is_anomaly")
        )
        write("charts/histograms", distribution.histogram())
        write("charts/box_plots", distribution.box_plot())
        write("charts/box_outliers", distribution.outliers())
        return write("report/statistics_by_type", distribution.summary)

    def write_digest_reports() -> dict[str, DataFrame]:
        digest = write("report/digest", patterns.digest(readings))
        tasks = [
            lambda name=name, build=build: write(name, build(digest))
            for name, build in _DIGEST_REPORTS.items()
        ]
        return dict(zip(_DIGEST_REPORTS, run_concurrently(spark, tasks)))

    def write_export_and_series() -> None:
        export_clean_csv(
            (
                readings
                if "unit" in readings.columns
                else readings.selectExpr("*", "'' AS unit")
            ),
            output_dir,
        )
        write("charts/series", build_series_with_anomalies(readings))

    def write_correlations() -> None:
        means = write("charts/minute_means", correlation.minute_means(readings))
        write("charts/type_correlations", correlation.type_correlation(means))
        write("charts/first_pair_scatter", correlation.first_pair_scatter(means))

    statistics, tables, *_ = run_concurrently(
        spark,
        (
            write_distributions,
            write_digest_reports,
            write_export_and_series,
            write_correlations,
        ),
    )
    coverage = tables["report/coverage_by_type"]
    peaks = tables["report/peak_hours"]
    metrics = coalesce_if_small(union_batches(statistics, coverage, peaks))
    by_type = metrics.groupBy("sensor_type").agg(
        *(F.max(name).alias(name) for name in metrics.drop("sensor_type").columns)
    )
    with publishing(spark, output_dir, "report/text") as staging_path:
        build_report_lines(
            tables["report/overview"], by_type, tables["anomalies/by_location"]
        ).write.text(staging_path)
    return write("report/summary", by_type.to(StructType.fromDDL(_SUMMARY_SCHEMA)))


def analyse_range(
    store: DataFrame,
    output_dir: str,
    now: datetime | None = None,
    hours: int = 0,
    minutes: int = 0,
) -> DataFrame:
    """Run ``analyse_readings`` on a lookback window of ``store`` and return the readings.

    The window covers the last ``hours`` and ``minutes``, or one hour if both are 0.
    """
    readings = materialize(
        select_readings(store=store, now=now, hours=hours, minutes=minutes)
    )
    analyse_readings(readings, output_dir)
    return readings


def key_figures(spark: SparkSession, analysis_dir: str) -> DataFrame:
    """Return the key metrics by sensor type in long format; empty if ``analysis_dir`` contains no report."""
    metrics = empty_table(
        spark, "section STRING, sensor_type STRING, item STRING, figure DOUBLE"
    )
    if not Location(spark, f"{analysis_dir}/report/summary").exists():
        return metrics
    for section, (
        name,
        condition,
        type_col,
        item_col,
        metric_col,
    ) in _KEY_FIGURES.items():
        df = spark.read.parquet(f"{analysis_dir}/{name}").filter(condition)
        metrics = metrics.union(
            df.selectExpr(
                f"'{section}'", type_col, f"string({item_col})", f"double({metric_col})"
            )
        )
    return metrics


def select_readings(
    *,
    readings: DataFrame | None = None,
    store: DataFrame | None = None,
    now: datetime | None = None,
    hours: int = 0,
    minutes: int = 0,
) -> DataFrame:
    """Return ``readings`` if given; otherwise convert the ``store`` fields in the lookback window to readings."""
    if readings is not None:
        return readings
    if store is None:
        raise ValueError(
            "Give either a table of readings or the store to read them from."
        )
    return fields_to_readings(TimeRange.last(hours, minutes, now).select(store))


def range_report(
    output_dir: str,
    *,
    readings: DataFrame | None = None,
    store: DataFrame | None = None,
    now: datetime | None = None,
    hours: int = 0,
    minutes: int = 0,
) -> DataFrame:
    """Write and return ``<output_dir>/range_report``: statistics by sensor type for the ``select_readings`` result."""
    selected = select_readings(
        readings=readings, store=store, now=now, hours=hours, minutes=minutes
    )
    if readings is None:
        selected = materialize(selected.drop("reading_id"))
    report = (
        Distribution(selected)
        .describe()
        .join(patterns.compute_type_coverage(selected), "sensor_type")
    )
    columns = (
        "sensor_type",
        "readings AS points",
        "sensors",
        *STATISTICS,
        "anomalies",
        "anomaly_pct",
    )
    return write_table(report.selectExpr(*columns), output_dir, "range_report")
