"""Queries that fit a model, save it, and score with the saved copy."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from millwatch.functions.clock import timestamp
from millwatch.models import classifiers, forecast, isolation_forest, lstm
from millwatch.models.baselines import fit_baselines
from millwatch.models.operating_states import cluster_operating_states
from millwatch.plans import HISTORY_END
from millwatch.sources.tables import read_table, stream_table
from millwatch.streaming.scoring import BaselineScorer
from millwatch.workspace import materialize, new_folder


def baseline_scoring_stream(
    spark: SparkSession, data_dir: str, live_from: datetime = HISTORY_END
) -> DataFrame:
    """Fit per-sensor baselines on historical readings, then stream later readings and flag outliers by z-score."""
    model_dir = new_folder(spark, "baselines")
    train_filter = f"received_at < {timestamp(live_from)}"
    fit_baselines(
        read_table(spark, data_dir, "readings").filter(train_filter), model_dir
    )
    scorer = BaselineScorer(spark, new_folder(spark, "scorer"), model_dir)
    scorer.catch_up(
        stream_table(spark, data_dir, "readings").filter(f"NOT {train_filter}")
    )
    return scorer.flagged.read()


def isolation_forest_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute an unsupervised anomaly score for each reading, using one isolation forest per sensor type."""
    model_dir = new_folder(spark, "isolation")
    features = materialize(
        isolation_forest.forest_inputs(read_table(spark, data_dir, "readings"))
    )
    isolation_forest.fit_forests(features, model_dir)
    return isolation_forest.score_with_forests(features, model_dir)


def lstm_sequence_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train an LSTM autoencoder per sensor type on normal sequences and score readings by reconstruction error."""
    model_dir = new_folder(spark, "lstm")
    sequences = materialize(
        lstm.sequence_inputs(read_table(spark, data_dir, "readings"))
    )
    lstm.fit_autoencoders(sequences, model_dir)
    return lstm.reconstruction_errors(sequences, model_dir)


def anomaly_classifier(
    spark: SparkSession, data_dir: str, train_before: datetime = HISTORY_END
) -> DataFrame:
    """Train a classifier on historical labels and predict the anomaly probability of each later reading."""
    readings = read_table(spark, data_dir, "readings")
    return classifiers.classify_anomalies(
        readings, train_before, new_folder(spark, "classifier")
    )


def early_warning_model(
    spark: SparkSession, data_dir: str, train_before: datetime = HISTORY_END
) -> DataFrame:
    """Train on historical readings and predict the risk of an imminent fault for each later normal reading."""
    return classifiers.warn_early(
        read_table(spark, data_dir, "readings"),
        train_before,
        new_folder(spark, "warning"),
    )


def next_value_forecast(
    spark: SparkSession, data_dir: str, train_before: datetime = HISTORY_END
) -> DataFrame:
    """Train a one-step-ahead forecasting model on historical readings and predict each later reading."""
    model_dir = new_folder(spark, "forecast")
    train_filter = f"event_time < {timestamp(train_before)}"
    samples = materialize(
        forecast.forecast_cases(read_table(spark, data_dir, "readings"))
    )
    forecast.fit_forecast(samples.filter(train_filter), model_dir)
    return forecast.forecast(samples.filter(f"NOT {train_filter}"), model_dir)


def operating_state_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster each location's per-minute data into operating states, with each minute's distance to its centroid."""
    return cluster_operating_states(
        read_table(spark, data_dir, "readings"), new_folder(spark, "clusters")
    )
