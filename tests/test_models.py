"""Tests for the ML models: scoring coverage, held-out performance and data leakage."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import expr, lit

from millwatch.functions.clock import timestamp
from millwatch.models import classifiers, forecast, isolation_forest, lstm
from millwatch.models.operating_states import cluster_operating_states, nearest_states
from millwatch.operators.lookup import lookup
from millwatch.plans import HISTORY_END, learning
from millwatch.sources.tables import DEFAULT_THRESHOLDS, read_table
from millwatch.workspace import TINY_BYTES, estimate_size_bytes, materialize
from tests.build import time_at, readings, tiny_limits, values
from tests.compare import assert_rows_equal

AFTER_HISTORY_FILTER = f"event_time >= {timestamp(HISTORY_END)}"


@pytest.fixture(params=["capture_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture
def realistic(data_dir, capture_dir):
    """Return whether the data has learnable patterns. Edge-case data only verifies that every row gets a valid score."""
    return data_dir == capture_dir


@pytest.fixture
def used(data_dir):
    readings_pdf = pd.read_parquet(f"{data_dir}/readings.parquet").dropna(
        subset=["sensor_id", "sensor_type"]
    )
    return (
        readings_pdf[np.isfinite(readings_pdf.value)]
        .sort_values(["event_time", "reading_id"])
        .set_index("reading_id")
    )


def align_by_reading_id(result_df, expected):
    """Return the result as a pandas DataFrame in ``expected`` order, asserting that the reading IDs match exactly."""
    result_pdf = result_df.toPandas().set_index("reading_id")
    assert sorted(result_pdf.index) == sorted(expected.index) and len(result_pdf)
    return result_pdf.loc[expected.index]


def compute_roc_auc(scores, labels):
    ranks = scores[labels.notna()].rank()
    is_positive = labels.dropna().astype(bool)
    return (ranks[is_positive].mean() - (is_positive.sum() + 1) / 2) / (
        ~is_positive
    ).sum()


def test_isolation_forest(spark, data_dir, used, realistic):
    expected = used[used.groupby("sensor_type").value.transform("size") >= 256]
    scores = align_by_reading_id(
        learning.isolation_forest_scores(spark, data_dir), expected
    ).anomaly_score
    assert scores.between(0, 1, inclusive="right").all()
    assert not realistic or compute_roc_auc(scores, expected.is_anomaly) >= 0.9


def test_isolation_scores_are_independent_of_labels_and_partitioning(
    spark, small_capture_dir, folder
):
    def fit_and_score(df, model_name):
        inputs_df = isolation_forest.forest_inputs(df)
        isolation_forest.fit_forests(inputs_df, f"{folder}/{model_name}")
        return isolation_forest.score_with_forests(
            inputs_df, f"{folder}/{model_name}"
        ).collect()

    readings_df = read_table(spark, small_capture_dir, "readings")
    baseline_scores = fit_and_score(readings_df, "plain")
    with tiny_limits():
        assert sorted(
            fit_and_score(
                readings_df.withColumn("is_anomaly", lit(True)).repartition(3), "other"
            )
        ) == sorted(baseline_scores)


def test_each_tree_samples_from_all_readings_of_its_sensor_type(spark):
    inputs_df = spark.range(100_000).selectExpr(
        "id AS reading_id", "'gas' AS sensor_type", "array(1D) AS inputs"
    )
    samples = isolation_forest.sample_rows_per_tree(inputs_df).toPandas()
    assert (
        samples.groupby("tree").size().tolist()
        == [isolation_forest.SAMPLES_PER_TREE] * isolation_forest.NUM_TREES
    )
    assert samples.reading_id.nunique() > 0.9 * len(samples)


def test_lstm_autoencoder(spark, data_dir, used, realistic):
    errors = align_by_reading_id(
        learning.lstm_sequence_scores(spark, data_dir), used
    ).reconstruction_error
    assert errors.between(0, np.inf, inclusive="left").all()
    assert not realistic or compute_roc_auc(errors, used.is_anomaly) >= 0.9


def test_rare_sensor_type_falls_back_to_pooled_model(spark, folder):
    rare_type_rows = (
        {"sensor_id": "b", "sensor_type": "flow", "value": value}
        for value in (1.0, 1.1, 1.0, 1.1, 9.0)
    )
    sequences_df = lstm.sequence_inputs(
        readings(
            spark, *({"value": 20.0 + step} for step in range(30)), *rare_type_rows
        )
    )
    lstm.fit_autoencoders(sequences_df, folder)
    errors = (
        lstm.reconstruction_errors(sequences_df, folder)
        .toPandas()
        .set_index("reading_id")
    )
    assert (
        len(errors) == 35
        and errors[errors.sensor_type == "flow"].reconstruction_error.idxmax() == 35
    )


def test_model_size_estimate_does_not_grow_across_epochs(spark, folder, monkeypatch):
    sizes = []
    original_train_epoch = lstm._train_epoch

    def spy_train_epoch(normal_df, models_df, seed):
        sizes.append(estimate_size_bytes(models_df))
        assert sizes[-1] <= max(sizes[0], TINY_BYTES)
        return original_train_epoch(normal_df, models_df, seed)

    monkeypatch.setattr(lstm, "_train_epoch", spy_train_epoch)
    monkeypatch.setattr(lstm, "MIN_GAIN", -1000)
    sequences_df = lstm.sequence_inputs(
        values(spark, *(20.0 + step for step in range(30)))
    )
    lstm.fit_autoencoders(sequences_df, folder, max_epochs=3)
    assert (
        len(sizes) == 6
        and lstm.reconstruction_errors(sequences_df, folder).count() == 30
    )


def test_lookup_handles_size_estimate_inflated_by_repeated_joins(spark):
    joined_df = spark.range(1)
    for _ in range(13):
        joined_df = materialize(joined_df.join(joined_df, "id"))
    assert estimate_size_bytes(joined_df) > TINY_BYTES
    assert_rows_equal(lookup(spark.range(3), joined_df, "id", how="inner"), [(0,)])


def test_lstm_gradient_matches_finite_differences():
    rng = np.random.default_rng(0)
    weights = rng.normal(0, 0.3, lstm.WEIGHT_COUNT)
    windows = rng.normal(size=(5, 10))

    def compute_loss(perturbed_weights):
        return np.mean((lstm.reconstruct(perturbed_weights, windows)[0] - windows) ** 2)

    numerical_gradient = [
        (compute_loss(weights + step) - compute_loss(weights - step)) / 2e-6
        for step in np.eye(len(weights)) * 1e-6
    ]
    assert lstm.reconstruct(weights, windows)[1]() == pytest.approx(
        numerical_gradient, abs=1e-7
    )


def test_shard_averaging_reduces_held_out_error(spark, small_capture_dir, folder):
    readings_df = read_table(spark, small_capture_dir, "readings")
    train_df, test_df = (
        lstm.sequence_inputs(readings_df.where(predicate))
        for predicate in (f"NOT {AFTER_HISTORY_FILTER}", AFTER_HISTORY_FILTER)
    )

    def fit_and_evaluate(epochs):
        lstm.fit_autoencoders(train_df, folder, epochs)
        return (
            lstm.reconstruction_errors(test_df.where("is_normal"), folder)
            .toPandas()
            .reconstruction_error.mean()
        )

    with tiny_limits():
        assert fit_and_evaluate(2) < 0.7 * fit_and_evaluate(0)


def test_anomaly_classifier(spark, data_dir, used, realistic, folder):
    expected = used[used.event_time >= HISTORY_END]
    scores = align_by_reading_id(
        classifiers.classify_anomalies(
            read_table(spark, data_dir, "readings"), HISTORY_END, folder
        ),
        expected,
    )
    assert scores.probability.between(0, 1).all() and scores.predicted.equals(
        scores.probability >= 0.5
    )
    labels = expected.is_anomaly.dropna().astype(bool)
    predicted = scores.predicted[labels.index]
    f1 = 2 * (labels & predicted).sum() / (labels.sum() + predicted.sum())
    assert spark.read.parquet(f"{folder}/metrics").first().f1 == pytest.approx(f1)
    assert not realistic or (
        f1 >= 0.75 and compute_roc_auc(scores.probability, expected.is_anomaly) >= 0.9
    )


def test_early_warning(spark, data_dir, used, realistic):
    labels = used.is_anomaly.eq(True)
    future_anomaly_counts = sum(
        labels.astype(float).groupby(used.sensor_id).shift(-step)
        for step in range(1, 7)
    )
    expected = (
        future_anomaly_counts[
            ~labels & future_anomaly_counts.notna() & (used.event_time >= HISTORY_END)
        ]
        >= 3
    )
    predictions = align_by_reading_id(
        learning.early_warning_model(spark, data_dir), expected
    )
    assert (predictions.fault_follows == expected).all() and predictions.risk.between(
        0, 1
    ).all()
    assert not realistic or compute_roc_auc(predictions.risk, expected) >= 0.8


@pytest.mark.parametrize(
    ("run", "score"),
    [(classifiers.classify_anomalies, "probability"), (classifiers.warn_early, "risk")],
)
def test_held_out_labels_do_not_leak_into_model(
    spark, small_capture_dir, folder, run, score
):
    readings_df = read_table(spark, small_capture_dir, "readings")
    masked_df = readings_df.withColumn(
        "is_anomaly", expr(f"IF({AFTER_HISTORY_FILTER}, NULL, is_anomaly)")
    )
    with_labels = (
        run(readings_df, HISTORY_END, f"{folder}/with")
        .select("reading_id", score)
        .collect()
    )
    without_labels = (
        run(masked_df, HISTORY_END, f"{folder}/without")
        .select("reading_id", score)
        .collect()
    )
    assert with_labels and set(with_labels) <= set(without_labels)


def test_forecast(spark, data_dir, used, realistic):
    examples = used.assign(previous=used.groupby("sensor_id").value.shift())[
        used.groupby("sensor_id").cumcount() >= 3
    ]
    is_train = examples.event_time < HISTORY_END
    expected = examples[
        ~is_train & (is_train.groupby(examples.sensor_type).transform("sum") >= 100)
    ]
    result = align_by_reading_id(
        learning.next_value_forecast(spark, data_dir), expected
    )
    assert (result.previous_value == expected.previous).all() and np.isfinite(
        result.forecast
    ).all()
    squared_errors = (
        result[["forecast", "previous_value"]].sub(expected.value, axis=0) ** 2
    )
    rmse = squared_errors.groupby(result.sensor_type).transform("mean") ** 0.5
    assert not realistic or (rmse.forecast / rmse.previous_value).mean() <= 0.95


def test_forecast_has_no_target_leakage(spark, folder):
    history = [float(step % 7) for step in range(120)]
    forecast.fit_forecast(forecast.forecast_cases(values(spark, *history)), folder)
    test_dfs = (
        forecast.forecast_cases(values(spark, *history, target)).where(
            "reading_id = 121"
        )
        for target in (0.0, 1e6)
    )
    assert (
        len(
            {
                forecast.forecast(test_df, folder).first().forecast
                for test_df in test_dfs
            }
        )
        == 1
    )


def test_forecast_is_exact_for_constant_series(spark, folder):
    examples_df = forecast.forecast_cases(values(spark, *[4.5] * 120))
    forecast.fit_forecast(examples_df, folder)
    assert_rows_equal(
        forecast.forecast(examples_df, folder).select("forecast").distinct(), [(4.5,)]
    )


def test_operating_states(spark, data_dir, realistic):
    readings_pdf = pd.read_parquet(f"{data_dir}/readings.parquet")
    readings_pdf = readings_pdf[np.isfinite(readings_pdf.value)].assign(
        minute_time=readings_pdf.event_time.dt.round("min")
    )
    means = readings_pdf.pivot_table(
        "value", ["location", "minute_time"], "sensor_type"
    )[list(DEFAULT_THRESHOLDS)].dropna()
    vectors = (means - means.mean()) / means.std()
    states = (
        learning.operating_state_clusters(spark, data_dir)
        .toPandas()
        .set_index(["location", "minute_time"])
    )
    assert len(states) == len(vectors) and set(states.state_id) == {0, 1, 2, 3}
    states = states.loc[vectors.index]
    distances = np.linalg.norm(
        vectors.to_numpy()[:, None]
        - vectors.groupby(states.state_id).mean().to_numpy(),
        axis=2,
    )
    assert states.distance.to_numpy() == pytest.approx(
        distances[np.arange(len(states)), states.state_id], abs=1e-9
    )
    assert (distances.argmin(1) == states.state_id).mean() >= 0.95
    assert (
        not realistic
        or (states.distance**2).sum() <= 0.75 * (vectors.to_numpy() ** 2).sum()
    )


@pytest.mark.parametrize(
    "levels", [[1.0], [1.0, 1.0, 2.0], [1.0] * 300 + [1.001, 1.002, 500.0]]
)
def test_low_cardinality_input_gets_one_cluster_per_distinct_vector(
    spark, folder, levels
):
    rows = [
        {
            "sensor_type": sensor_type,
            "event_time": time_at(minutes=minute),
            "value": level if sensor_type == "gas" else 0.1,
        }
        for minute, level in enumerate(levels)
        for sensor_type in DEFAULT_THRESHOLDS
    ]
    states = cluster_operating_states(readings(spark, *rows), folder).toPandas()
    assert (
        states.state_id.nunique()
        == spark.read.parquet(f"{folder}/centres").count()
        == len(set(levels))
    )
    assert states.distance.max() < 1e-9


def test_new_readings_are_assigned_to_nearest_saved_centroid(spark, folder):
    def make_minute_readings(*levels):
        rows = (
            {
                "sensor_type": sensor_type,
                "event_time": time_at(minutes=minute),
                "value": level if sensor_type == "gas" else 0.1,
            }
            for minute, level in enumerate(levels)
            for sensor_type in DEFAULT_THRESHOLDS
        )
        return readings(spark, *rows)

    fitted_states = (
        cluster_operating_states(
            make_minute_readings(10.0, 20.0, 30.0), folder, states=3
        )
        .orderBy("minute_time")
        .collect()
    )
    expected = [
        ("hall", time_at(), fitted_states[0].state_id, 0.2),
        ("hall", time_at(minutes=1), fitted_states[2].state_id, 7.0),
    ]
    assert_rows_equal(
        nearest_states(make_minute_readings(12.0, 100.0), folder), expected
    )


def test_clustering_handles_overflow_in_feature_scaling(spark, folder):
    rows = [
        {
            "sensor_type": sensor_type,
            "event_time": time_at(minutes=minute),
            "value": level if sensor_type == "gas" else float(minute),
        }
        for minute, level in enumerate([1e308, 1e308, -1e308, 1.0])
        for sensor_type in DEFAULT_THRESHOLDS
    ]
    assert (
        cluster_operating_states(readings(spark, *rows), folder)
        .toPandas()
        .state_id.nunique()
        == 4
    )


@pytest.mark.parametrize(
    "query",
    [
        learning.isolation_forest_scores,
        learning.lstm_sequence_scores,
        learning.anomaly_classifier,
        learning.early_warning_model,
        learning.next_value_forecast,
        learning.operating_state_clusters,
    ],
)
def test_empty_input_returns_no_scores(spark, empty_dir, query):
    assert query(spark, empty_dir).collect() == []
