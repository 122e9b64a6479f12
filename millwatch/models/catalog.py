"""Registry of models by name. Each has fit and score steps that can run at different times on different readings."""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame

from millwatch.models import (
    baselines,
    classifiers,
    forecast,
    isolation_forest,
    lstm,
    operating_states,
)
from millwatch.models.windows import with_recent_values
from millwatch.workspace import materialize


class Model(NamedTuple):
    """``fit(readings, folder)`` trains and saves a model, and ``score(readings, folder)`` loads and applies it."""

    fit: Callable[[DataFrame, str], object]
    score: Callable[[DataFrame, str], DataFrame]


def _make_model_with_inputs(
    build_inputs: Callable[[DataFrame], DataFrame], fit: Callable, score: Callable
) -> Model:
    return Model(
        lambda readings, folder: fit(materialize(build_inputs(readings)), folder),
        lambda readings, folder: score(build_inputs(readings), folder),
    )


def _make_supervised_model(
    build_examples: Callable[[DataFrame], DataFrame], label_col: str, output_col: str
) -> Model:
    def fit(readings: DataFrame, folder: str) -> None:
        classifiers.fit_window_model(
            materialize(build_examples(readings).filter(f"{label_col} IS NOT NULL")),
            label_col,
            folder,
        )

    def score(readings: DataFrame, folder: str) -> DataFrame:
        return classifiers.predict(
            with_recent_values(readings), folder, output_col
        ).select("reading_id", "sensor_id", output_col)

    return Model(fit, score)


def _score_baselines(readings: DataFrame, folder: str) -> DataFrame:
    return baselines.find_baseline_outliers(
        readings, baselines.load_baselines(readings.sparkSession, folder)
    )


MODELS = {
    "baselines": Model(baselines.fit_baselines, _score_baselines),
    "classifier": _make_supervised_model(
        with_recent_values, "is_anomaly", "probability"
    ),
    "early-warning": _make_supervised_model(
        classifiers.fault_cases, "fault_follows", "risk"
    ),
    "forecast": _make_model_with_inputs(
        forecast.forecast_cases, forecast.fit_forecast, forecast.forecast
    ),
    "isolation-forest": _make_model_with_inputs(
        isolation_forest.forest_inputs,
        isolation_forest.fit_forests,
        isolation_forest.score_with_forests,
    ),
    "lstm": _make_model_with_inputs(
        lstm.sequence_inputs, lstm.fit_autoencoders, lstm.reconstruction_errors
    ),
    "operating-states": Model(
        operating_states.cluster_operating_states, operating_states.nearest_states
    ),
}
