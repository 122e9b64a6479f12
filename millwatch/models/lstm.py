"""An LSTM autoencoder per sensor type, trained on normal sequences. High reconstruction error indicates an anomaly.

Training is data-parallel using model averaging (McMahan et al., AISTATS 2017). In each epoch, every shard of a type's
windows trains a local copy of the weights, and Spark averages the copies.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import from_json, lit

from millwatch.functions import exprs
from millwatch.models.per_type import to_input_matrix, map_shards, score_rows
from millwatch.models.windows import with_recent_values
from millwatch.operators.dedup import union_batches
from millwatch.operators.features import WINDOW_SIZE
from millwatch.operators.ordered import WindowFrame
from millwatch.sources.tables import write_table
from millwatch.workspace import materialize, stored

# Early stopping threshold: the minimum decrease per epoch in the mean squared error of standardised values.
MIN_GAIN = 0.02

_HIDDEN = 6
# Encoder, decoder and output layer weights. Each covers its inputs, the previous hidden state (LSTMs only) and a bias.
_SHAPES = (
    (4 * _HIDDEN, 1 + _HIDDEN + 1),
    (4 * _HIDDEN, 2 * _HIDDEN + 1),
    (_HIDDEN + 1,),
)
_ENDS = np.cumsum([np.prod(shape) for shape in _SHAPES])
WEIGHT_COUNT = int(_ENDS[-1])
_LEAST_BATCH = 64
_EPOCH_STEPS = 40
_PROBE_WINDOWS = 2048
_LEARNING_RATE = 0.01
_MODEL = "sensor_type STRING, group_rows BIGINT, centre FLOAT, spread FLOAT, weights ARRAY<DOUBLE>"


def sequence_inputs(readings: DataFrame) -> DataFrame:
    """Build each reading's window, left-padded with its oldest value. ``is_normal`` marks full, anomaly-free windows."""
    anomaly_count_frame = WindowFrame(
        1 - WINDOW_SIZE, 0, {"labels": "count_if(is_anomaly)"}
    )
    return with_recent_values(readings, anomaly_count_frame).selectExpr(
        "reading_id",
        "sensor_type",
        f"concat(array_repeat(recent[0], {WINDOW_SIZE} - size(recent)), recent) AS inputs",
        f"labels = 0 AND size(recent) = {WINDOW_SIZE} AS is_normal",
    )


def fit_autoencoders(
    sequences: DataFrame, folder: str, max_epochs: int = 20, seed: int = 0
) -> None:
    """Fit and save a model per sensor type with normal ``sequence_inputs``, plus a pooled fallback for other types.

    The pooled model is pretrained on the normal windows of all types, then fine-tuned per type on all of that type's.
    Each stage stops once an epoch lowers the loss by less than ``MIN_GAIN``, or after ``max_epochs``.
    """
    normal = sequences.filter("is_normal").drop("is_normal")
    scaling_stats = materialize(_compute_scaling_stats(normal))
    pooled_weights = np.random.default_rng(seed).normal(0.0, 0.3, WEIGHT_COUNT).tolist()
    for epoch in range(max_epochs):
        result = _average_shard_weights(
            _train_epoch(
                normal, _with_weights(scaling_stats, pooled_weights), [seed, 0, epoch]
            )
        ).first()
        pooled_weights = result.weights or pooled_weights
        if not result.improving:
            break

    active = _with_weights(scaling_stats, pooled_weights)
    converged = [
        _with_weights(scaling_stats.sparkSession.range(1).drop("id"), pooled_weights)
    ]
    for epoch in range(max_epochs):
        if active.isEmpty():
            break
        trained = _average_shard_weights(
            _train_epoch(normal, active, [seed, 1, epoch]), "sensor_type"
        )
        # A checkpoint would propagate the joins' size estimate, whose digit count multiplies with every epoch.
        trained = stored(scaling_stats.join(trained, "sensor_type"))
        converged.append(trained.filter("NOT improving").drop("improving"))
        active = trained.filter("improving").drop("improving")
    write_table(union_batches(active, *converged), folder, "autoencoders")


def reconstruction_errors(sequences: DataFrame, folder: str) -> DataFrame:
    """Compute the absolute error between each reading's scaled value and the saved model's reconstruction.

    A sensor type without its own model falls back to the pooled model, with scaling statistics from ``sequences``.
    """

    def compute_error(model: dict, windows: np.ndarray) -> np.ndarray:
        scaled = _scale(model, windows)
        return np.abs(reconstruct(model["weights"], scaled)[0] - scaled)[:, -1]

    models = sequences.sparkSession.read.schema(_MODEL).parquet(
        f"{folder}/autoencoders"
    )
    per_type_models = models.filter("sensor_type IS NOT NULL")
    pooled_weights = models.filter("sensor_type IS NULL").first().weights
    fallback_models = _with_weights(
        _compute_scaling_stats(sequences).join(per_type_models, "sensor_type", "anti"),
        pooled_weights,
    )
    return score_rows(
        sequences.drop("is_normal"),
        materialize(per_type_models.unionByName(fallback_models)),
        compute_error,
        "reconstruction_error",
    )


def _compute_scaling_stats(sequences: DataFrame) -> DataFrame:
    last_value = "element_at(inputs, -1)"
    moments = (
        f"float(avg({last_value})) AS centre",
        f"float(stddev_pop({last_value})) AS spread",
    )
    return sequences.groupBy("sensor_type").agg(
        *exprs("count(*) AS group_rows", *moments)
    )


def _with_weights(df: DataFrame, weights: Sequence[float]) -> DataFrame:
    return df.withColumn(
        "weights", from_json(lit(json.dumps(weights)), "ARRAY<DOUBLE>")
    )


def _train_epoch(
    normal: DataFrame, models: DataFrame, seed: Sequence[int]
) -> DataFrame:
    """Train one epoch and return each shard's ``weights``, window count (``seen``) and loss decrease (``gain``)."""

    def train_shard(model: dict, shard: pa.Table) -> dict:
        windows = np.random.default_rng(seed).permutation(
            _scale(model, to_input_matrix(shard.sort_by("reading_id")))
        )
        weights = _descend(model["weights"], windows)
        eval_windows = windows[:_PROBE_WINDOWS]
        loss_before, loss_after = (
            np.mean((reconstruct(w, eval_windows)[0] - eval_windows) ** 2)
            for w in (model["weights"], weights)
        )
        loss_decrease = float(loss_before - loss_after)
        return {
            "sensor_type": [model["sensor_type"]],
            "weights": [weights],
            "seen": [len(shard)],
            "gain": [loss_decrease],
        }

    return map_shards(
        normal,
        models,
        train_shard,
        "sensor_type STRING, weights ARRAY<DOUBLE>, seen BIGINT, gain DOUBLE",
    )


def _average_shard_weights(shards: DataFrame, *keys: str) -> DataFrame:
    """Average ``weights`` per ``keys``, weighted by shard size, and flag whether the loss is still ``improving``."""
    weights_expr = "sort_array(collect_list(struct(slot, weight))).weight AS weights"
    return (
        shards.selectExpr(
            *keys, "seen", "gain", "posexplode(weights) AS (slot, weight)"
        )
        .groupBy(*keys, "slot")
        .agg(
            *exprs(
                *(
                    f"sum({name} * seen) / sum(seen) AS {name}"
                    for name in ("weight", "gain")
                )
            )
        )
        .groupBy(*keys)
        .agg(*exprs(weights_expr, f"max(gain) >= {MIN_GAIN} AS improving"))
    )


def _scale(model: dict, windows: np.ndarray) -> np.ndarray:
    """Standardise, then compress the tails, so that unlabelled error codes do not dominate training."""
    return np.arcsinh(
        np.nan_to_num((windows - model["centre"]) / (model["spread"] or 1.0))
    ).astype(np.float32)


def _descend(weights: np.ndarray, windows: np.ndarray) -> np.ndarray:
    """Run one epoch of Adam, cycling through all ``windows`` in a fixed number of steps regardless of shard size."""
    indices = np.arange(max(_EPOCH_STEPS * _LEAST_BATCH, len(windows))) % len(windows)
    moment1 = moment2 = 0.0
    for step, batch in enumerate(np.array_split(indices, _EPOCH_STEPS), start=1):
        gradient = reconstruct(weights, windows[batch])[1]()
        moment1 = 0.9 * moment1 + 0.1 * gradient
        moment2 = 0.99 * moment2 + 0.01 * gradient**2
        weights = weights - _LEARNING_RATE * moment1 / (1 - 0.9**step) / (
            np.sqrt(moment2 / (1 - 0.99**step)) + 1e-8
        )
    return weights


def reconstruct(
    weights: np.ndarray, windows: np.ndarray
) -> tuple[np.ndarray, Callable[[], np.ndarray]]:
    """Return the reconstruction of ``windows`` and a function that computes the gradient of its mean squared error."""
    encoder, decoder, head = map(
        np.reshape, np.split(weights.astype(windows.dtype), _ENDS), _SHAPES
    )
    encoded, encoder_backward = _lstm_layer(encoder, windows.T[:, None])
    decoded, decoder_backward = _lstm_layer(
        decoder, np.broadcast_to(encoded[-1], encoded.shape)
    )
    output = head[:-1] @ decoded + head[-1]

    def compute_gradient() -> np.ndarray:
        d_output = 2 * (output - windows.T)[:, None] / output.size
        d_decoder, d_latent = decoder_backward(d_output * head[:-1, None])
        d_encoded = np.zeros_like(encoded)
        d_encoded[-1] = d_latent.sum(0)
        d_encoder, _ = encoder_backward(d_encoded)
        d_head = np.append((d_output * decoded).sum((0, 2)), d_output.sum())
        return np.concatenate([d_encoder.ravel(), d_decoder.ravel(), d_head])

    return output.T, compute_gradient


def _lstm_layer(weights: np.ndarray, inputs: np.ndarray) -> tuple[np.ndarray, Callable]:
    """Return the hidden states for inputs of shape (time, feature, batch) and a function for the backward pass.

    The batch axis is last so that each gate is one contiguous block, which NumPy vectorises.
    """
    _, input_size, batch_size = inputs.shape
    hidden = cell = np.zeros((_HIDDEN, batch_size), inputs.dtype)
    bias_input = np.ones((1, batch_size), inputs.dtype)
    hidden_states, cache = [], []
    for step_input in inputs:
        combined = np.concatenate([step_input, hidden, bias_input])
        preactivations = (weights @ combined).reshape(4, _HIDDEN, batch_size)
        input_gate, forget_gate, output_gate = gates = 0.5 + 0.5 * np.tanh(
            0.5 * preactivations[:3]
        )
        candidate, prev_cell = np.tanh(preactivations[3]), cell
        cell = forget_gate * prev_cell + input_gate * candidate
        cell_tanh = np.tanh(cell)
        hidden = output_gate * cell_tanh
        hidden_states.append(hidden)
        cache.append((combined, gates, candidate, prev_cell, cell_tanh))

    def backward(d_hidden_states: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        d_weights = np.zeros_like(weights)
        d_inputs = []
        d_hidden = 0.0
        d_cell = 0.0
        for d_output, (combined, gates, candidate, prev_cell, cell_tanh) in zip(
            d_hidden_states[::-1], cache[::-1]
        ):
            input_gate, forget_gate, output_gate = gates
            d_hidden = d_hidden + d_output
            d_cell = d_cell + d_hidden * output_gate * (1 - cell_tanh**2)
            d_preactivations = np.concatenate(
                [
                    d_cell * candidate,
                    d_cell * prev_cell,
                    d_hidden * cell_tanh,
                    d_cell * input_gate,
                ]
            )
            d_preactivations *= np.concatenate(
                [*(gates * (1 - gates)), 1 - candidate**2]
            )
            d_weights += d_preactivations @ combined.T
            d_combined = weights.T @ d_preactivations
            d_inputs.append(d_combined[:input_size])
            d_hidden = d_combined[input_size:-1]
            d_cell = d_cell * forget_gate
        return d_weights, np.stack(d_inputs[::-1])

    return np.stack(hidden_states), backward
