"""Pairwise Pearson correlations between the time series of a group.

A self-join on time would shuffle one row per pair and minute, and a large group would overload one task. Instead, time
is split into blocks, the series of each group and block are hash-partitioned into tiles, and one task per tile pair
computes the moments of its series pairs. Spark then merges the moments across blocks. No pair is skipped, and neither
task size nor the replication factor grows with the length of the history.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from millwatch.functions import exprs
from millwatch.functions.clock import DAY, epoch_micros, floor_time
from millwatch.functions.numeric import TOLERANCE, bounded_correlation
from millwatch.operators.lookup import lookup
from millwatch.workspace import spread

TILE_SERIES = 512
BLOCK = 7 * DAY

_SIDE = ("mean", "squares", "min", "max")
_MOMENTS = (
    "shared",
    "products",
    *(f"{name}_{side}" for side in "ab" for name in _SIDE),
)
_PAIRS = "cohort STRING, member_a STRING, member_b STRING, " + ", ".join(
    f"{name} DOUBLE" for name in _MOMENTS
)


def compute_pairwise_correlations(minute_means: DataFrame) -> DataFrame:
    """Compute the correlation of each overlapping pair of cohort members over their shared minutes.

    ``minute_means`` has the columns cohort, member, minute_time and mean_value, and is read three times. Each pair is
    returned in sorted order as ``member_a`` and ``member_b``. ``correlation`` is null if either series is constant.
    """
    pair_keys = "cohort, member_a, member_b"
    # Each block's moments are centred on its own means. Shifting them to the overall means loses no precision.
    mean_shifts = (
        f"mean_{side} - sum(shared * mean_{side}) OVER (PARTITION BY {pair_keys}) / sum(shared) OVER (PARTITION BY {pair_keys})"
        f" AS shift_{side}"
        for side in "ab"
    )
    denominator = " * ".join(
        f"sqrt(sum(squares_{side} + shared * shift_{side} * shift_{side}))"
        for side in "ab"
    )
    pearson = bounded_correlation(
        "sum(products + shared * shift_a * shift_b)", denominator
    )
    both_vary = (
        f"least(max(max_a) - min(min_a), max(max_b) - min(min_b)) >= {TOLERANCE}"
    )
    return (
        _compute_block_moments(minute_means)
        .selectExpr("*", *mean_shifts)
        .groupBy(*pair_keys.split(", "))
        .agg(
            *exprs(
                "bigint(sum(shared)) AS shared_minutes",
                f"IF({both_vary}, {pearson}, NULL) AS correlation",
            )
        )
    )


def _compute_block_moments(minute_means: DataFrame) -> DataFrame:
    with_blocks = minute_means.selectExpr(
        "*", f"{epoch_micros(floor_time('minute_time', BLOCK))} AS block"
    )
    tile_count = (
        f"CAST(ceil(approx_count_distinct(member) / {TILE_SERIES}) AS INT) AS tiles"
    )
    series = with_blocks.groupBy("cohort", "block", "member").agg(
        *exprs(
            f"sort_array(collect_list(struct({epoch_micros('minute_time')} AS minute_time, mean_value))) AS cells"
        )
    )
    tiled_series = (
        lookup(
            series,
            with_blocks.groupBy("cohort", "block").agg(*exprs(tile_count)),
            "cohort",
            "block",
            how="inner",
        )
        .selectExpr(
            "cohort",
            "block",
            "member",
            "cells.minute_time AS minutes",
            "cells.mean_value AS means",
            "pmod(hash(member), tiles) AS tile",
            "explode(sequence(0, tiles - 1)) AS partner",
        )
        .selectExpr(
            "* EXCEPT (partner)",
            "least(tile, partner) AS left_tile",
            "greatest(tile, partner) AS right_tile",
        )
    )
    tile_pair_keys = ("cohort", "block", "left_tile", "right_tile")
    return (
        spread(tiled_series, *tile_pair_keys)
        .groupBy(*tile_pair_keys)
        .applyInPandas(_compute_tile_moments, _PAIRS)
    )


def _compute_tile_moments(key: tuple, series: pd.DataFrame) -> pd.DataFrame:
    """Compute the moments of each member paired with every member of the other tile that sorts after it."""
    cohort, _, left_tile, right_tile = key
    series = series.sort_values("member")
    time_index = np.unique(np.concatenate(series.minutes.to_list()))
    value_matrix = np.full((len(time_index), len(series)), np.nan)
    for column, row in enumerate(series.itertuples()):
        value_matrix[np.searchsorted(time_index, row.minutes), column] = row.means

    names = series.member.to_numpy()
    tiles = series.tile.to_numpy()
    results = []
    for index, row in enumerate(series.itertuples(), start=1):
        other_indices = index + np.flatnonzero(
            tiles[index:] == left_tile + right_tile - row.tile
        )
        other_values = value_matrix[
            np.ix_(np.searchsorted(time_index, row.minutes), other_indices)
        ]
        has_overlap = ~np.isnan(other_values).all(0)
        member_a = np.full(has_overlap.sum(), row.member, dtype=object)
        results.append(
            (
                member_a,
                names[other_indices[has_overlap]],
                *_compute_moments(row.means, other_values[:, has_overlap]),
            )
        )
    columns = zip(
        ("member_a", "member_b", *_MOMENTS), map(np.concatenate, zip(*results))
    )
    return pd.DataFrame({"cohort": cohort, **dict(columns)})


def _compute_moments(
    member_values: np.ndarray, other_values: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Compute ``_MOMENTS`` of ``member_values`` with each ``other_values`` column, over that column's non-NaN rows."""
    mask = ~np.isnan(other_values)
    shared_counts = mask.sum(0, dtype=float)

    def compute_stats(values: np.ndarray) -> tuple[np.ndarray, ...]:
        mean = values.sum(0, where=mask) / shared_counts
        deviations = np.where(mask, values - mean, 0.0)
        min_max = values.min(0, where=mask, initial=np.inf), values.max(
            0, where=mask, initial=-np.inf
        )
        return deviations, mean, (deviations * deviations).sum(0), *min_max

    with np.errstate(invalid="ignore", over="ignore"):
        (deviations_a, *stats_a), (deviations_b, *stats_b) = compute_stats(
            np.broadcast_to(member_values[:, None], other_values.shape)
        ), compute_stats(other_values)
        return shared_counts, (deviations_a * deviations_b).sum(0), *stats_a, *stats_b
