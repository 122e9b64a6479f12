"""Find near-duplicate vectors with a subspace similarity join based on the pigeonhole principle.

For unit vectors, cosine similarity of at least ``t`` means a squared distance of at most ``2 - 2t``. The vectors are
randomly rotated and split into blocks of a few dimensions, and each block gets a proportional share of that bound. A
similar pair must be within the bound in at least one block, so the union of the per-block range joins misses no pair.

Each range join is partitioned by a grid: a vector is assigned to its primary cell (``resident``) and replicated to the
higher-numbered cells within its radius. Rotated coordinates are quantised to integers, with the radius widened to
compensate, so that all tasks agree exactly on the first block in which a pair is a candidate. The pair is verified only
in that block, using the original vectors. Tasks return link counts and spanning star graphs, never the full pair list.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from functools import cached_property
from statistics import NormalDist

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import monotonically_increasing_id

from millwatch.functions import exprs
from millwatch.llm.tiles import explode_tile_pairs, with_tiles
from millwatch.operators.components import find_component_roots, union_components
from millwatch.operators.lookup import salted_left_join
from millwatch.workspace import Materializer, scratch, spread, stored

# The norm of a rotated vector in integer units. Up to this scale, float32 computes distances exactly.
_QUANTISATION_SCALE = 2000
_PAIRS_PER_BATCH = 2**20
_CELLS_PER_TILE = 4

_IS_VALID_EMBEDDING = "forall(embedding, x -> coalesce(abs(x) < double('inf'), false)) AND exists(embedding, x -> x != 0)"
_CELL_ASSIGNMENT_SCHEMA = """point BIGINT, copies BIGINT, codes ARRAY<SMALLINT>,
    cells ARRAY<STRUCT<block: INT, cell: BIGINT, resident: BOOLEAN>>"""


def find_near_duplicate_vectors(
    vectors: DataFrame,
    threshold: float = 0.95,
    block_dims: int = 8,
    cell_rows: int = 8192,
    seed: int = 0,
) -> DataFrame:
    """Group ``vectors`` (``vec_id``, ``embedding``) into connected components of near-duplicates.

    Returns ``vec_id``, ``n_links``, ``component_id`` and ``kept`` for each input row. Two rows are linked if their
    double-precision cosine similarity is at least ``threshold``. ``n_links`` counts a row's direct neighbours,
    ``component_id`` is the minimum id in its component, and ``kept`` is true if that is the row's own id.

    Vectors that are null or zero, or contain a null or non-finite element, have no links. Vectors of different
    dimensions are never linked. Duplicate rows count as separate vectors, and a row with a null id counts as a
    neighbour but never supplies the component id.

    The other options affect only performance. The grid is sized for about ``cell_rows`` vectors per cell.
    """
    digest_expr = "named_struct('high', xxhash64(embedding), 'low', xxhash64(size(embedding), embedding))"
    hashed_df = vectors.selectExpr(
        "vec_id",
        "embedding",
        f"IF({_IS_VALID_EMBEDDING}, {digest_expr}, NULL) AS digest",
    )
    with scratch(vectors.sparkSession) as materialize:
        points = materialize(
            hashed_df.filter("digest IS NOT NULL")
            .groupBy("digest")
            .agg(
                *exprs(
                    "first(embedding) AS embedding",
                    "count(*) AS copies",
                    "min(vec_id) AS first_id",
                )
            )
            .withColumn("point", monotonically_increasing_id())
        )
        grids = _build_grids(points, threshold, block_dims, cell_rows, seed)
        edges = materialize(
            _range_join_cells(points, grids, cell_rows * _CELLS_PER_TILE, materialize)
        )
        roots = find_component_roots(
            edges.filter("point != root").select("point", "root")
        ).toDF("point", "root")
        members = materialize(
            points.join(
                edges.groupBy("point").agg(*exprs("sum(links) AS links")),
                "point",
                "left",
            )
            .join(roots, "point", "left")
            .selectExpr(
                "digest",
                "first_id",
                "copies - 1 + nvl(links, 0) AS n_links",
                "nvl(root, point) AS root",
            )
        )
        component_ids = members.groupBy("root").agg(
            *exprs("min(first_id) AS component_id")
        )
        components = stored(
            salted_left_join(members, component_ids, "root", row_id="digest").drop(
                "root", "first_id"
            )
        )
    return salted_left_join(
        hashed_df.drop("embedding"), components, "digest", row_id="vec_id"
    ).selectExpr(
        "vec_id",
        "coalesce(n_links, 0L) AS n_links",
        "coalesce(component_id, vec_id) AS component_id",
        "vec_id <=> coalesce(component_id, vec_id) AS kept",
    )


@dataclass(frozen=True)
class _Grid:
    """The rotation, blocks and cells for vectors of one dimensionality. ``mean`` is the mean of their unit vectors."""

    mean: tuple[float, ...]
    cells: int
    threshold: float
    block_dims: int
    seed: int

    @cached_property
    def rotation(self) -> np.ndarray:
        return np.linalg.qr(
            np.random.default_rng(self.seed).normal(size=(len(self.mean),) * 2)
        )[0]

    @cached_property
    def blocks(self) -> list[tuple[np.ndarray, int]]:
        """Each block's axes and squared radius. Quantisation changes the difference along an axis by less than one."""
        dims = len(self.mean)
        sq_radius_per_axis = (
            _QUANTISATION_SCALE * np.sqrt(max(2 - 2 * self.threshold, 0) / dims) + 1
        ) ** 2
        block_axes = np.array_split(np.arange(dims), -(-dims // self.block_dims))
        return [(axes, int(sq_radius_per_axis * len(axes)) + 1) for axes in block_axes]

    def codes(self, vectors: np.ndarray) -> np.ndarray:
        unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
        return np.rint(unit_vectors @ self.rotation * _QUANTISATION_SCALE).astype(
            np.int16
        )

    def walls(self, axes: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
        """Yield each partitioned axis of a block with its bin edges, at normal quantiles of the rotated coordinate."""
        bins_per_axis = np.ones(len(axes), int)
        while bins_per_axis.prod() < self.cells:
            bins_per_axis[bins_per_axis.argmin()] += 1
        centre = np.array(self.mean) @ self.rotation
        stddev = np.sqrt(
            max(1 - centre @ centre, 1 - self.threshold, 1e-6) / len(centre)
        )
        for axis, num_bins in zip(
            axes[bins_per_axis > 1], bins_per_axis[bins_per_axis > 1]
        ):
            inner_edges = NormalDist(
                centre[axis] * _QUANTISATION_SCALE, stddev * _QUANTISATION_SCALE
            ).quantiles(num_bins)
            yield axis, np.array([-np.inf, *np.rint(inner_edges), np.inf])

    def placements(self, codes: np.ndarray) -> Iterator[tuple[np.ndarray, ...]]:
        """Assign each row to its primary cell and every higher-numbered cell within its radius.

        Yields, per block, arrays of row index, block, cell and whether the cell is the row's primary cell.
        """
        for block, (axes, sq_radius) in enumerate(self.blocks):
            row = np.arange(len(codes))
            primary_cell = np.zeros_like(row)
            cell = np.zeros_like(row)
            sq_dist = np.zeros(len(row))
            for axis, bin_edges in self.walls(axes):
                coords = codes[row, axis][:, None]
                bin_sq_dist = (
                    sq_dist[:, None]
                    + (np.clip(coords, bin_edges[:-1], bin_edges[1:]) - coords) ** 2
                )
                parent, bin_idx = np.nonzero(bin_sq_dist <= sq_radius)
                row = row[parent]
                cell = cell[parent] * len(bin_edges) + bin_idx
                sq_dist = bin_sq_dist[parent, bin_idx]
                primary_cell = (
                    primary_cell * len(bin_edges)
                    + np.searchsorted(bin_edges, codes[:, axis], side="right")
                    - 1
                )
            mask = cell >= primary_cell[row]
            yield row[mask], np.full(mask.sum(), block, np.int32), cell[mask], (
                cell == primary_cell[row]
            )[mask]

    def factors(self, codes: np.ndarray, block: int) -> tuple[np.ndarray, np.ndarray]:
        """Return matrices such that ``left[i] @ right[j] >= 0`` iff rows i and j are within the block's radius."""
        axes, sq_radius = self.blocks[block]
        coords = codes[:, axes].astype(np.float32)
        half_sq_norms = (coords * coords).sum(1, keepdims=True) / 2
        ones = np.ones((len(coords), 1), np.float32)
        return np.hstack([coords, ones, sq_radius / 2 - half_sq_norms]), np.hstack(
            [coords, -half_sq_norms, ones]
        )


def _build_grids(
    points: DataFrame, threshold: float, block_dims: int, cell_rows: int, seed: int
) -> dict[int, _Grid]:
    """Build one grid per vector dimensionality, centred on the mean of all its unit vectors."""
    norm_expr = "aggregate(embedding, 0D, (length, x) -> hypot(length, x)) AS norm"
    means = (
        points.selectExpr("embedding", norm_expr)
        .selectExpr(
            "size(embedding) AS dims", "norm", "posexplode(embedding) AS (axis, x)"
        )
        .groupBy("dims", "axis")
        .agg(*exprs("avg(x / norm) AS mean", "count(*) AS count"))
        .groupBy("dims", "count")
        .agg(*exprs("sort_array(collect_list(struct(axis, mean))).mean"))
    )
    return {
        dims: _Grid(tuple(mean), -(-count // cell_rows), threshold, block_dims, seed)
        for dims, count, mean in means.collect()
    }


def _range_join_cells(
    points: DataFrame,
    grids: Mapping[int, _Grid],
    tile_rows: int,
    materialize: Materializer,
) -> DataFrame:
    """Range-join each cell, returning each linked ``point`` with its local ``links`` count and component ``root``."""
    assignments = points.select("point", "copies", "embedding").mapInArrow(
        lambda batches: (
            assigned for batch in batches for assigned in _place(batch, grids)
        ),
        f"{_CELL_ASSIGNMENT_SCHEMA}, embedding {points.schema['embedding'].dataType.simpleString()}",
    )
    entries = materialize(assignments).selectExpr(
        "* EXCEPT (cells)", "size(codes) AS dims", "inline(cells)"
    )
    group_keys = ["dims", "block", "cell", "low", "high"]
    return (
        spread(
            explode_tile_pairs(
                with_tiles(entries, group_keys[:3], "point", tile_rows, materialize)
            ),
            *group_keys,
        )
        .groupBy(*group_keys)
        .applyInArrow(
            lambda cell: _join_cell(cell, grids),
            "point BIGINT, root BIGINT, links BIGINT",
        )
    )


def _to_matrix(lists: pa.ListArray) -> np.ndarray:
    return lists.flatten().to_numpy().reshape(len(lists), -1)


def _to_scaled_doubles(embeddings: pa.ListArray) -> np.ndarray:
    """Return float64 vectors, each scaled losslessly by a power of two to avoid overflow or underflow when squared."""
    vectors = _to_matrix(embeddings).astype(np.float64)
    return np.ldexp(vectors, -np.frexp(np.abs(vectors).max(1, keepdims=True))[1])


def _place(
    batch: pa.RecordBatch, grids: Mapping[int, _Grid]
) -> Iterator[pa.RecordBatch]:
    lengths = batch["embedding"].value_lengths().to_numpy()
    for dims in np.unique(lengths):
        rows = batch.filter(lengths == dims)
        grid = grids[dims]
        codes = grid.codes(_to_scaled_doubles(rows["embedding"]))
        row_idx, *fields = map(np.concatenate, zip(*grid.placements(codes)))
        cells = pa.StructArray.from_arrays(fields, ["block", "cell", "resident"]).take(
            np.argsort(row_idx, kind="stable")
        )
        yield pa.record_batch(
            {
                "point": rows["point"],
                "copies": rows["copies"],
                "codes": pa.ListArray.from_arrays(
                    np.arange(len(rows) + 1) * dims, codes.ravel()
                ),
                "cells": pa.ListArray.from_arrays(
                    np.append(0, np.bincount(row_idx).cumsum()), cells
                ),
                "embedding": rows["embedding"],
            }
        )


def _iter_comparison_blocks(
    tile: np.ndarray, is_primary: np.ndarray, low: int, high: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield bounded batches of row indices covering the pairs across two tiles that have at least one primary row."""
    for query_tile, candidate_tile in {(low, high), (high, low)}:
        queries = np.flatnonzero(is_primary & (tile == query_tile))
        candidates = np.flatnonzero(tile == candidate_tile)
        batch_size = max(_PAIRS_PER_BATCH // max(len(candidates), 1), 1)
        for start in range(0, len(queries), batch_size):
            yield queries[start : start + batch_size], candidates[
                np.searchsorted(candidates, queries[start]) :
            ]


def _join_cell(cell: pa.Table, grids: Mapping[int, _Grid]) -> pa.Table:
    """Range-join one tile pair of a cell and verify the candidate pairs not covered by an earlier block."""
    dims, block, low, high = (
        cell[name][0].as_py() for name in ("dims", "block", "low", "high")
    )
    # Sort primary rows before replicas, so each pair to compare is a primary row and a later row.
    rows = cell.sort_by([("resident", "descending")]).combine_chunks().to_batches()[0]
    point, copies, tile, is_primary = (
        np.asarray(rows[name]) for name in ("point", "copies", "tile", "resident")
    )
    grid = grids[dims]
    vectors = _to_scaled_doubles(rows["embedding"])
    norms = np.linalg.norm(vectors, axis=1)
    *prev_factors, (left, right) = (
        grid.factors(_to_matrix(rows["codes"]), i) for i in range(block + 1)
    )

    links = np.zeros(len(rows), np.int64)
    root = np.arange(len(rows))
    for queries, candidates in _iter_comparison_blocks(tile, is_primary, low, high):
        is_match = left[queries] @ right[candidates].T >= 0
        row_mask = is_match.any(1)
        col_mask = is_match.any(0)
        queries = queries[row_mask]
        candidates = candidates[col_mask]
        is_match = is_match[:, col_mask][row_mask]
        is_match &= queries[:, None] < candidates
        for prev_left, prev_right in prev_factors:
            is_match &= prev_left[queries] @ prev_right[candidates].T < 0
        is_match &= (
            vectors[queries]
            @ vectors[candidates].T
            / np.outer(norms[queries], norms[candidates])
            >= grid.threshold
        )
        links[queries] += is_match @ copies[candidates]
        links[candidates] += copies[queries] @ is_match
        query_idx, candidate_idx = np.nonzero(
            is_match & (root[queries, None] != root[candidates])
        )
        union_components(root, queries[query_idx], candidates[candidate_idx])
    return pa.table({"point": point, "root": point[root], "links": links}).filter(
        links > 0
    )
