"""One-step-ahead sensor forecasts using one linear model per sensor type.

The model predicts the offset from the median of the last ten values, which makes it robust to a single spike.
Fitting is a single covariance aggregation; only the small per-type system of equations is solved in NumPy.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from millwatch.functions import exprs
from millwatch.functions.numeric import finite
from millwatch.models.windows import back, with_recent_values
from millwatch.operators.lookup import lookup
from millwatch.sources.tables import write_table

MIN_HISTORY = 3
MIN_TRAINING_ROWS = 100

_FEATURE_EXPRS = {
    "last": f"{back(0)} - median",
    "sustained": f"least({back(0)}, {back(1)}) - median",
    "lowest": "array_min(recent) - median",
    "level": "median",
}
# Ridge penalty, expressed as the equivalent number of uninformative training rows.
_RIDGE_PSEUDOCOUNT = 10
_MODEL_SCHEMA = "sensor_type STRING, intercept DOUBLE, weights ARRAY<DOUBLE>"


def forecast_cases(readings: DataFrame) -> DataFrame:
    """Return readings with enough history, adding ``previous_value`` and features computed from earlier values only."""
    return (
        with_recent_values(readings, include_own=False)
        .where(f"size(recent) >= {MIN_HISTORY}")
        .selectExpr(
            "* EXCEPT (recent, is_anomaly)",
            f"{back(0)} AS previous_value",
            *(f"{expr} AS {name}" for name, expr in _FEATURE_EXPRS.items()),
        )
    )


def fit_forecast(cases: DataFrame, folder: str) -> None:
    """Fit and save ridge regression weights for each sensor type with enough rows from ``forecast_cases``."""
    variables = [*_FEATURE_EXPRS, "value - median"]
    means = ", ".join(f"avg({variable})" for variable in variables)
    covariances = ", ".join(
        f"covar_pop({min(a, b)}, {max(a, b)})"
        for a in _FEATURE_EXPRS
        for b in variables
    )
    moments = (
        cases.groupBy("sensor_type")
        .agg(
            *exprs(
                "count(*) AS cases",
                f"array({means}) AS means",
                f"array({covariances}) AS covariances",
            )
        )
        .where(f"cases >= {MIN_TRAINING_ROWS}")
    )
    write_table(
        moments.mapInPandas(_fit_ridge_models, _MODEL_SCHEMA),
        folder,
        "forecast_weights",
    )


def forecast(cases: DataFrame, folder: str) -> DataFrame:
    """Return the saved model's ``forecast`` for each row, dropping sensor types that have no model."""
    weights = cases.sparkSession.read.schema(_MODEL_SCHEMA).parquet(
        f"{folder}/forecast_weights"
    )
    weighted_sum = " + ".join(
        f"weights[{index}] * {name}" for index, name in enumerate(_FEATURE_EXPRS)
    )
    return lookup(cases, weights, "sensor_type", how="inner").selectExpr(
        "reading_id",
        "sensor_type",
        "value",
        "previous_value",
        f"coalesce({finite(f'median + intercept + {weighted_sum}')}, median) AS forecast",
    )


def _fit_ridge_models(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        models = []
        for sensor_type, row_count, means, covariances in batch.itertuples(index=False):
            cov_matrix = np.nan_to_num(covariances, posinf=0.0, neginf=0.0).reshape(
                len(_FEATURE_EXPRS), -1
            )
            feature_cov = cov_matrix[:, :-1]
            target_cov = cov_matrix[:, -1]
            ridge_penalty = np.diag(
                feature_cov.diagonal() * _RIDGE_PSEUDOCOUNT / row_count
            )
            weights = np.linalg.lstsq(
                feature_cov + ridge_penalty, target_cov, rcond=None
            )[0]
            models.append((sensor_type, means[-1] - weights @ means[:-1], weights))
        yield pd.DataFrame(models, columns=["sensor_type", "intercept", "weights"])
