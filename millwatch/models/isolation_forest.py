"""An isolation forest per sensor type (Liu, Ting and Zhou, ICDM 2008): anomalies take fewer splits to isolate.

By design each tree is trained on a small random subsample, so fitting cost is bounded per type and scoring every
reading dominates the runtime. Labels and limits are not used, and scores are deterministic for the same readings.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from millwatch.functions import exprs
from millwatch.models.per_type import to_input_matrix, score_rows
from millwatch.models.windows import with_recent_values
from millwatch.operators.lookup import lookup
from millwatch.operators.ordered import take_first_n_per_group
from millwatch.sources.tables import write_table
from millwatch.workspace import materialize, spread

NUM_TREES = 64
SAMPLES_PER_TREE = 256

_TREE_KEY = ("sensor_type", "tree")
# Trees are complete binary trees in heap order: node i has the children 2i + 1 and 2i + 2.
_MAX_DEPTH = 8
_NUM_INTERNAL_NODES = 2**_MAX_DEPTH - 1
_TREE_FIELDS = ("columns", "cuts", "path_lengths")
_MODEL_SCHEMA = "sensor_type STRING, group_rows BIGINT, columns ARRAY<INT>, cuts ARRAY<DOUBLE>, path_lengths ARRAY<DOUBLE>"


def forest_inputs(readings: DataFrame) -> DataFrame:
    """Build each reading's features: its value and its deviation from the rolling median."""
    return with_recent_values(readings).selectExpr(
        "reading_id", "sensor_type", "array(value, value - median) AS inputs"
    )


def sample_rows_per_tree(inputs: DataFrame, seed: int = 0) -> DataFrame:
    """Uniformly sample ``SAMPLES_PER_TREE`` rows for each ``tree`` of every sensor type that has enough rows.

    Each reading gets a hash-based sampling key per tree, and the lowest keys are selected. Candidates are pre-filtered
    to reduce the shuffle; the probability that this leaves a tree with too few rows is below 1e-40.
    """
    row_counts = (
        inputs.groupBy("sensor_type")
        .agg(*exprs("count(*) AS group_rows"))
        .filter(f"group_rows >= {SAMPLES_PER_TREE}")
    )
    candidates = (
        lookup(inputs, materialize(row_counts), "sensor_type", how="inner")
        .selectExpr("*", f"explode(sequence(1, {NUM_TREES})) AS tree")
        .selectExpr(
            "*", f"xxhash64(reading_id, tree, {seed}) / pow(2, 64) + 0.5D AS lot"
        )
        .filter(f"lot * group_rows <= {2 * SAMPLES_PER_TREE + 50}")
    )
    return take_first_n_per_group(
        spread(candidates, *_TREE_KEY),
        _TREE_KEY,
        ["lot", "reading_id"],
        SAMPLES_PER_TREE,
    )


def fit_forests(inputs: DataFrame, folder: str, seed: int = 0) -> None:
    """Fit and save a forest for each sensor type in ``forest_inputs`` that has enough rows for one tree."""

    def fit_tree(sample: pa.Table) -> pa.Table:
        rng = np.random.default_rng([seed, sample["tree"][0].as_py()])
        tree_fields = {
            name: [values]
            for name, values in zip(
                _TREE_FIELDS, _grow_tree(to_input_matrix(sample), rng)
            )
        }
        return pa.table(
            {name: sample[name][:1] for name in (*_TREE_KEY, "group_rows")}
            | tree_fields
        )

    trees = (
        sample_rows_per_tree(inputs, seed)
        .groupBy(*_TREE_KEY)
        .applyInArrow(fit_tree, f"tree INT, {_MODEL_SCHEMA}")
    )
    concat_exprs = (
        f"flatten(sort_array(collect_list(struct(tree, {name}))).{name}) AS {name}"
        for name in _TREE_FIELDS
    )
    write_table(
        trees.groupBy("sensor_type", "group_rows").agg(*exprs(*concat_exprs)),
        folder,
        "forests",
    )


def score_with_forests(inputs: DataFrame, folder: str) -> DataFrame:
    """Compute each reading's ``anomaly_score`` in (0, 1] with its sensor type's forest; higher is more anomalous."""
    forests = inputs.sparkSession.read.schema(_MODEL_SCHEMA).parquet(
        f"{folder}/forests"
    )
    return score_rows(inputs, forests, _score, "anomaly_score")


def _mean_path_length(size: int) -> float:
    """Return the average number of random splits needed to isolate one of ``size`` points."""
    return (
        2 * (np.log(size - 1) + np.euler_gamma) - 2 * (size - 1) / size
        if size > 2
        else max(size - 1.0, 0.0)
    )


def _grow_tree(
    points: np.ndarray, rng: np.random.Generator
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Build one tree. An unsplit node keeps an infinite threshold, which routes all points to its leftmost leaf."""
    split_features = np.zeros(_NUM_INTERNAL_NODES, dtype=np.int32)
    thresholds = np.full(_NUM_INTERNAL_NODES, np.inf)
    path_lengths = np.zeros(_NUM_INTERNAL_NODES + 1)
    stack = [(0, 0, points)]
    while stack:
        node, depth, node_points = stack.pop()
        low = node_points.min(0, initial=np.inf)
        high = node_points.max(0, initial=-np.inf)
        splittable = np.flatnonzero(low < high)
        if depth == _MAX_DEPTH or not len(splittable):
            leftmost_leaf = ((node + 1) << (_MAX_DEPTH - depth)) - 1
            path_lengths[leftmost_leaf - _NUM_INTERNAL_NODES] = (
                depth + _mean_path_length(len(node_points))
            )
            continue
        feature = splittable[rng.integers(len(splittable))]
        fraction = rng.random()
        split_features[node], thresholds[node] = (
            feature,
            (1 - fraction) * low[feature] + fraction * high[feature],
        )
        right_mask = node_points[:, feature] > thresholds[node]
        stack += [
            (2 * node + 1, depth + 1, node_points[~right_mask]),
            (2 * node + 2, depth + 1, node_points[right_mask]),
        ]
    return split_features, thresholds, path_lengths


def _score(model: dict, points: np.ndarray) -> np.ndarray:
    """Compute anomaly scores by traversing each tree level by level, vectorised over all points."""
    num_trees = len(model["cuts"]) // _NUM_INTERNAL_NODES
    flat_points = points.ravel()
    row_offsets = np.arange(len(points)) * points.shape[1]
    total_path_length = np.zeros(len(points))
    for split_features, thresholds, path_lengths in zip(
        *(model[name].reshape(num_trees, -1) for name in _TREE_FIELDS)
    ):
        node = np.zeros(len(points), dtype=np.intp)
        for _ in range(_MAX_DEPTH):
            node = (
                2 * node
                + 1
                + (flat_points[row_offsets + split_features[node]] > thresholds[node])
            )
        total_path_length += path_lengths[node - _NUM_INTERNAL_NODES]
    return 2.0 ** (-total_path_length / num_trees / _mean_path_length(SAMPLES_PER_TREE))
