"""Supervised models on rolling-window features: anomaly classification and early warning of sustained faults.

Each uses a single MLlib random forest for all sensor types. Features are scaled by each type's standard deviation, so
that common patterns are shared across types and an unseen type can still be scored.
"""

from __future__ import annotations

import logging
from datetime import datetime

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import RandomForestRegressionModel, RandomForestRegressor
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_repeat, count, expr, lit

from millwatch.functions import exprs
from millwatch.functions.clock import timestamp
from millwatch.models.windows import back, with_recent_values
from millwatch.operators.evaluation import compute_classification_metrics
from millwatch.operators.lookup import lookup
from millwatch.operators.ordered import WindowFrame
from millwatch.operators.readings import filter_normal_readings
from millwatch.sources.files import publishing
from millwatch.sources.tables import write_table
from millwatch.workspace import cached, materialize, spread

log = logging.getLogger(__name__)

# A fault follows a reading if at least three of the next six are labelled anomalies.
FAULT_HORIZON = 6
FAULT_LABELS = 3

_SCALES_SCHEMA = "sensor_type STRING, centre FLOAT, spread FLOAT"
_DIFFERENCE_FEATURES = (
    "value - coalesce(centre, median)",
    "value - median",
    "value - array_min(recent)",
    "value - array_max(recent)",
    f"value - {back(1)}",
    f"{back(1)} - {back(2)}",
    f"{back(2)} - {back(3)}",
    "median",
)
_INPUT_LIMIT = 1e6
# Each task shuffles its histograms at every tree level, an overhead that is only worthwhile with this many rows.
_MIN_ROWS_PER_TASK = 20_000


def fit_window_model(
    examples: DataFrame, label_col: str, folder: str, seed: int = 0
) -> None:
    """Fit and save a model that predicts the boolean ``label_col`` from the output of ``with_recent_values``."""
    spark = examples.sparkSession
    # Cast to float to drop rounding noise from varying summation order, so the same data gives the same model.
    moments = exprs("float(avg(value)) AS centre", "float(stddev_pop(value)) AS spread")
    scaling_stats = write_table(
        examples.groupBy("sensor_type").agg(*moments, count("*").alias("cases")),
        folder,
        "scales",
    )
    row_count = scaling_stats.agg(F.sum("cases")).first()[0] or 0
    labelled = _with_inputs(examples, scaling_stats).selectExpr(
        "reading_id", "inputs", f"double({label_col}) AS label"
    )
    # Deterministic partitioning and row order make the forest's random sampling reproducible.
    train_df = spread(
        labelled, "reading_id", at_most=row_count // _MIN_ROWS_PER_TASK + 1
    ).sortWithinPartitions("reading_id")
    if not row_count:
        log.warning("No cases to learn %s from; every probability will be 0", label_col)
        zero_vector = array_to_vector(array_repeat(lit(0.0), len(_DIFFERENCE_FEATURES)))
        train_df = spark.range(1).select(
            zero_vector.alias("inputs"), lit(0.0).alias("label")
        )
    # With 0/1 labels, variance splits are equivalent to Gini splits, and the mean prediction is the probability.
    estimator = RandomForestRegressor(
        featuresCol="inputs",
        numTrees=12,
        maxDepth=7,
        maxBins=128,
        featureSubsetStrategy="0.5",
        seed=seed,
    )
    with cached(train_df), publishing(spark, folder, "forest") as staging_path:
        estimator.setMinInstancesPerNode(5).fit(train_df).save(staging_path)


def predict(examples: DataFrame, folder: str, output_col: str) -> DataFrame:
    """Add the saved model's predicted probability to the output of ``with_recent_values`` as ``output_col``."""
    scaling_stats = examples.sparkSession.read.schema(_SCALES_SCHEMA).parquet(
        f"{folder}/scales"
    )
    forest = RandomForestRegressionModel.load(f"{folder}/forest").setPredictionCol(
        output_col
    )
    return forest.transform(_with_inputs(examples, scaling_stats)).select(
        *examples.columns, output_col
    )


def classify_anomalies(
    readings: DataFrame, train_before: datetime, folder: str
) -> DataFrame:
    """Train on labelled readings before ``train_before``, score all later readings, and write their ``metrics``."""
    windows = materialize(with_recent_values(readings))
    train_filter = f"event_time < {timestamp(train_before)}"
    fit_window_model(
        windows.filter(f"{train_filter} AND is_anomaly IS NOT NULL"),
        "is_anomaly",
        folder,
    )
    scored = predict(windows.filter(f"NOT {train_filter}"), folder, "probability")
    predictions = scored.selectExpr(
        "reading_id", "is_anomaly", "probability", "probability >= 0.5 AS predicted"
    )
    scores = write_table(predictions, folder, "scores")
    write_table(
        compute_classification_metrics(
            scores.filter("is_anomaly IS NOT NULL"), "predicted"
        ),
        folder,
        "metrics",
    )
    return scores


def fault_cases(readings: DataFrame) -> DataFrame:
    """Label normal readings that have a full lookahead window with ``fault_follows``, known as of ``decided_at``."""
    lookahead_aggs = {
        "followers": "count(*)",
        "labels_ahead": "count_if(is_anomaly)",
        "decided_at": "max(event_time)",
    }
    return (
        filter_normal_readings(
            with_recent_values(readings, WindowFrame(1, FAULT_HORIZON, lookahead_aggs))
        )
        .filter(f"followers = {FAULT_HORIZON}")
        .selectExpr(
            "* EXCEPT (followers, labels_ahead)",
            f"labels_ahead >= {FAULT_LABELS} AS fault_follows",
        )
    )


def warn_early(readings: DataFrame, train_before: datetime, folder: str) -> DataFrame:
    """Train on examples whose label was known before ``train_before``, and predict the fault ``risk`` of later ones."""
    examples = materialize(fault_cases(readings))
    cutoff = timestamp(train_before)
    fit_window_model(examples.filter(f"decided_at < {cutoff}"), "fault_follows", folder)
    scored = predict(examples.filter(f"event_time >= {cutoff}"), folder, "risk")
    return scored.select("reading_id", "sensor_id", "fault_follows", "risk")


def _with_inputs(examples: DataFrame, scaling_stats: DataFrame) -> DataFrame:
    scale_expr = "IF(spread > 0, spread, abs(median) / 2) AS unit"
    scaled = (
        f"coalesce(nanvl(try_divide({difference}, unit), 0D), 0D)"
        for difference in _DIFFERENCE_FEATURES
    )
    features_sql = ", ".join(
        f"least(greatest({value}, -{_INPUT_LIMIT}D), {_INPUT_LIMIT}D)"
        for value in scaled
    )
    examples_with_scale = lookup(examples, scaling_stats, "sensor_type").selectExpr(
        "*", scale_expr
    )
    return examples_with_scale.withColumn(
        "inputs", array_to_vector(expr(f"array({features_sql})"))
    )
