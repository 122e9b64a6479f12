"""Evaluation of detection rules against the producers' anomaly labels."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame

from millwatch.functions import exprs
from millwatch.functions.clock import seconds, timestamp
from millwatch.functions.numeric import f1_score
from millwatch.operators.dedup import dedup_exact
from millwatch.operators.detection import apply_thresholds, group_consecutive_readings
from millwatch.operators.features import MOVING_AVERAGE_SIZE, add_window_features
from millwatch.operators.lookup import lookup
from millwatch.operators.ordered import OrderedGroups
from millwatch.operators.readings import filter_finite_readings
from millwatch.workspace import materialize

# Minimum number of consecutive labelled anomalies that counts as a fault rather than an isolated spike.
MIN_FAULT_READINGS = 3


def compute_classification_metrics(
    df: DataFrame, prediction_column: str, *group_keys: str
) -> DataFrame:
    """Compute confusion counts, precision, recall and F1 of ``prediction_column`` against ``is_anomaly`` per group."""
    confusion_counts = df.groupBy(*group_keys).agg(
        *exprs(
            f"count_if({prediction_column} AND is_anomaly IS TRUE) AS true_pos",
            f"count_if({prediction_column} AND is_anomaly IS NOT TRUE) AS false_pos",
            f"count_if(NOT {prediction_column} AND is_anomaly IS TRUE) AS false_neg",
            f"count_if(NOT {prediction_column} AND is_anomaly IS NOT TRUE) AS true_neg",
        )
    )
    return confusion_counts.selectExpr(
        "*",
        "try_divide(true_pos, true_pos + false_pos) AS precision",
        "try_divide(true_pos, true_pos + false_neg) AS recall",
        f"{f1_score('true_pos', 'true_pos + false_pos', 'true_pos + false_neg')} AS f1",
    )


def evaluate_threshold_rule(readings: DataFrame, thresholds: DataFrame) -> DataFrame:
    """Compute the threshold rule's classification metrics per sensor type."""
    df = readings.filter("sensor_type IS NOT NULL").select(
        "sensor_type", "value", "is_anomaly"
    )
    metrics = compute_classification_metrics(
        apply_thresholds(df, thresholds), "potential_anomaly", "sensor_type"
    )
    return metrics.withColumnsRenamed(
        {"precision": "rule_precision", "recall": "rule_recall"}
    )


def compute_detection_delays(
    readings: DataFrame, thresholds: DataFrame, min_length: int = MIN_FAULT_READINGS
) -> DataFrame:
    """Return one row per fault (a run of labelled anomalies) with the threshold rule's detection delay.

    ``delay_readings`` and ``delay_seconds`` are null for faults that the rule never detected.
    """
    flagged_filter = "FILTER (WHERE potential_anomaly)"
    faults = group_consecutive_readings(readings, thresholds, "is_anomaly").agg(
        *exprs(
            "min_by(reading_id, position) AS first_reading_id",
            "min(event_time) AS started_at",
            "count(*) AS readings",
            f"min(position) {flagged_filter} - min(position) AS delay_readings",
            f"{seconds(f'min(event_time) {flagged_filter} - min(event_time)')} AS delay_seconds",
        )
    )
    return faults.filter(f"readings >= {min_length}").selectExpr(
        "first_reading_id", "* EXCEPT (first_reading_id, run)"
    )


def compare_moving_average_to_rule(
    readings: DataFrame, thresholds: DataFrame
) -> DataFrame:
    """Deduplicate readings, then count labelled anomalies caught by the spike and threshold rules per sensor type."""
    columns = ("sensor_id", "event_time", "sensor_type", "value", "is_anomaly")
    deduplicated = dedup_exact(
        readings.filter("sensor_id IS NOT NULL").select("reading_id", *columns)
    )
    finite_readings = materialize(filter_finite_readings(deduplicated).select(*columns))
    scored = (
        add_window_features(finite_readings, MOVING_AVERAGE_SIZE, order=["event_time"])
        .selectExpr("sensor_type", "value", "is_anomaly", "above_moving_avg AS spike")
        .filter("spike IS NOT NULL AND sensor_type IS NOT NULL")
    )
    return (
        apply_thresholds(scored, thresholds)
        .groupBy("sensor_type")
        .agg(
            *exprs(
                "count(*) AS scored",
                "count_if(spike) AS spikes",
                "count_if(potential_anomaly) AS flagged",
                "count_if(spike AND potential_anomaly) AS both_signals",
                "count_if(is_anomaly) AS labelled",
                "count_if(is_anomaly AND spike) AS spike_hits",
                "count_if(is_anomaly AND potential_anomaly) AS rule_hits",
            )
        )
    )


def tune_thresholds(
    readings: DataFrame, thresholds: DataFrame, train_cutoff: datetime
) -> DataFrame:
    """Find each sensor type's threshold with the best training F1, and compare it with the current one on test data.

    Readings before ``train_cutoff`` are the training set; later ones are the test set. Every distinct training value
    is a candidate, and all candidates are scored at once from cumulative counts per value.
    """
    value_counts = materialize(
        filter_finite_readings(readings, "sensor_type", "is_anomaly")
        .groupBy(
            *exprs(
                "sensor_type",
                "value",
                f"event_time < {timestamp(train_cutoff)} AS trains",
            )
        )
        .agg(*exprs("count(*) AS readings", "count_if(is_anomaly) AS labels"))
    )
    candidates = OrderedGroups(
        value_counts.filter("trains"), ["sensor_type"], ["value"]
    ).cumulative(
        running={"passed": ("sum", "readings"), "missed": ("sum", "labels")},
        overall={"all_readings": ("sum", "readings"), "all_labels": ("sum", "labels")},
    )
    train_f1 = f1_score("(all_labels - missed)", "all_readings - passed", "all_labels")
    tuned_thresholds = materialize(
        candidates.filter("all_labels > 0")
        .groupBy("sensor_type")
        .agg(
            *exprs(
                f"max(struct({train_f1} AS train_f1, value AS best_threshold)) AS best"
            )
        )
        .join(thresholds, "sensor_type", "left")
        .selectExpr("sensor_type", "best.*", "threshold AS current_threshold")
    )

    def build_test_f1_sql(threshold: str) -> str:
        true_pos, predicted_pos = (
            f"sum(IF(NOT trains AND value > {threshold}, {count}, 0L))"
            for count in ("labels", "readings")
        )
        return f"IF({threshold} IS NULL, NULL, {f1_score(true_pos, predicted_pos, 'sum(IF(trains, 0L, labels))')})"

    return (
        lookup(value_counts, tuned_thresholds, "sensor_type", how="inner")
        .groupBy(*tuned_thresholds.columns)
        .agg(
            *exprs(
                f"{build_test_f1_sql('best_threshold')} AS test_f1",
                f"{build_test_f1_sql('current_threshold')} AS current_test_f1",
            )
        )
        .select(
            "sensor_type",
            "best_threshold",
            "train_f1",
            "test_f1",
            "current_threshold",
            "current_test_f1",
        )
    )
