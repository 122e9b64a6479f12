"""Exact, skew-tolerant window functions over groups of any size.

``Window.partitionBy(sensor)`` sorts each sensor in one task, and one sensor can hold a third of all rows. This module
range-partitions large groups into blocks of consecutive rows, each of which is its own window partition. Anything a
block needs from the rest of its group (a few neighbouring rows, or running totals) is added as context rows, which are
dropped after the window is evaluated. Rows are shuffled once, and results do not depend on the block boundaries.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import Literal, NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr, xxhash64

from millwatch.functions import exprs
from millwatch.workspace import cached, estimate_size_bytes, materialize

# Average number of rows per block. Once MAX_CUTS boundaries are reached, all blocks grow evenly instead.
BLOCK_ROWS = 50_000
MAX_CUTS = 2**17 - 1
# Groups with fewer boundaries than this are not split, as it would not be worth the extra pass.
_MIN_CUTS = 3
# Oversampling factor: using only every nth sampled row as a boundary evens out the block sizes.
_DRAWS_PER_CUT = 8
# Assumed row size. Sampling is skipped if the input is no larger than one block of such rows.
_ROW_BYTES = 40

# An aggregate function that can also merge its own partial results, and its SQL argument.
AggregateSpec = tuple[Literal["sum", "min", "max"], str]


class WindowFrame(NamedTuple):
    """Named SQL aggregates over row offsets ``start`` to ``end``, where 0 is the current row and -1 the previous."""

    start: int
    end: int
    aggregates: Mapping[str, str]


class OrderedGroups:
    """Rows of ``df`` grouped by ``group_keys`` and sorted ascending by ``order``.

    Null keys are grouped together, and empty ``group_keys`` give a single group. ``order`` must be unique within a
    group. The input is read up to three times, so materialize it if it costs more than a scan.

    ``blocks`` is the input plus ``_block``, which increases with the sort order, and ``_split``, true in split groups.
    """

    def __init__(self, df: DataFrame, group_keys: Sequence[str], order: Sequence[str]):
        self.keys = list(group_keys)
        self.order = list(order)
        # Sensor IDs share a common prefix, so a leading hash lets Spark's prefix sort distinguish the blocks.
        self._partition = ["_tag", *group_keys, "_block"]
        group_hash = f"xxhash64({', '.join(group_keys)})" if group_keys else "0L"
        keyed = df.selectExpr(
            "*", f"{group_hash} AS _group", f"struct({', '.join(order)}) AS _place"
        )
        fits_one_block = estimate_size_bytes(df) <= BLOCK_ROWS * _ROW_BYTES
        boundaries, max_boundaries = (
            (None, 0) if fits_one_block else _sample_block_boundaries(keyed)
        )
        self.has_cuts = max_boundaries > 0
        if self.has_cuts:
            self.blocks = _assign_blocks(keyed, boundaries, max_boundaries).select(
                *df.columns, "_split", "_block"
            )
        else:
            self.blocks = df.selectExpr("*", "false AS _split", "0 AS _block")

    def sliding(self, *frames: WindowFrame) -> DataFrame:
        """Add aggregates over fixed-size sliding window frames."""
        max_preceding = -min(frame.start for frame in frames)
        max_following = max(frame.end for frame in frames)
        context_dfs = []
        if self.has_cuts and max_preceding > 0:
            context_dfs.append(self._edge_rows(max_preceding, step=1))
        if self.has_cuts and max_following > 0:
            context_dfs.append(self._edge_rows(max_following, step=-1))
        window = _window(self._partition, self.order)
        window_exprs = [
            f"{aggregate} OVER ({window} ROWS BETWEEN {_frame_bound_sql(frame.start)} AND {_frame_bound_sql(frame.end)}) AS {name}"
            for frame in frames
            for name, aggregate in frame.aggregates.items()
        ]
        return self._evaluate(window_exprs, context_dfs)

    def cumulative(
        self,
        running: Mapping[str, AggregateSpec],
        overall: Mapping[str, AggregateSpec] | None = None,
    ) -> DataFrame:
        """Add ``running`` aggregates up to and including each row, and ``overall`` aggregates over its whole group."""
        overall = overall or {}
        partition_keys = self._partition
        running_window = f"{_window(partition_keys, ['_context DESC', *self.order])} ROWS UNBOUNDED PRECEDING"
        window_exprs = []
        for name, (function, argument) in running.items():
            seeded_argument = (
                f"IF(_context, _{name}, {argument})" if self.has_cuts else argument
            )
            window_exprs.append(
                f"{function}({seeded_argument}) OVER ({running_window}) AS {name}"
            )
        for name, (function, argument) in overall.items():
            total = f"{function}({argument}) OVER ({_window(partition_keys)})"
            if self.has_cuts:
                total = (
                    f"coalesce(max(_{name}) OVER ({_window(partition_keys)}), {total})"
                )
            window_exprs.append(f"{total} AS {name}")
        return self._evaluate(
            window_exprs, [self.block_totals(running, overall)] if self.has_cuts else []
        )

    def block_totals(
        self,
        preceding: Mapping[str, AggregateSpec],
        overall: Mapping[str, AggregateSpec],
    ) -> DataFrame:
        """Return one row per block of each split group, with aggregates (``_<name>``) over preceding or all blocks."""
        specs = {**preceding, **overall}
        partial_aggregates = [
            f"{function}({argument}) AS _{name}"
            for name, (function, argument) in specs.items()
        ]
        preceding_window = f"{_window(self.keys, ['_block'])} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
        # These windows process one row per block, so at most MAX_CUTS + 1 rows per group.
        return (
            self.blocks.filter("_split")
            .groupBy(*self.keys, "_block")
            .agg(*exprs(*partial_aggregates))
            .selectExpr(
                *self.keys,
                "_block",
                *(
                    f"{spec[0]}(_{name}) OVER ({preceding_window}) AS _{name}"
                    for name, spec in preceding.items()
                ),
                *(
                    f"{spec[0]}(_{name}) OVER ({_window(self.keys)}) AS _{name}"
                    for name, spec in overall.items()
                ),
            )
        )

    def _edge_rows(self, count: int, step: int) -> DataFrame:
        """Replicate each block's last (``step`` 1) or first (-1) rows to the later or earlier blocks that need them."""
        rank_direction, lead_direction, bound_fn = (
            ("DESC", "ASC", "max") if step > 0 else ("ASC", "DESC", "min")
        )
        boundary_rows = take_first_n_per_group(
            self.blocks.filter("_split"),
            [*self.keys, "_block"],
            [f"{name} {rank_direction}" for name in self.order],
            count,
        )
        # A row is in the frames of the next `count` rows, which can span several blocks if blocks are small.
        lead_window = _window(
            self.keys, [f"{name} {lead_direction}" for name in self.order]
        )
        furthest_block = f"coalesce(lead(_block, {count}) OVER ({lead_window}), {bound_fn}(_block) OVER ({_window(self.keys)}))"
        return (
            boundary_rows.selectExpr("*", f"{furthest_block} AS _reach")
            .filter("_reach != _block")
            .selectExpr(
                "* EXCEPT (_block, _reach)",
                f"explode(sequence(_block + {step}, _reach)) AS _block",
            )
        )

    def _evaluate(
        self, columns: Sequence[str], context_dfs: Sequence[DataFrame]
    ) -> DataFrame:
        input_columns = [
            name for name in self.blocks.columns if name not in ("_block", "_split")
        ]
        df = self.blocks.selectExpr("*", "false AS _context")
        for context_df in context_dfs:
            df = df.unionByName(
                context_df.selectExpr("*", "true AS _context"), allowMissingColumns=True
            )
        hashed = df.selectExpr(
            "*", f"xxhash64({', '.join([*self.keys, '_block'])}) AS _tag"
        )
        return (
            hashed.selectExpr(*input_columns, *columns, "_context")
            .filter("NOT _context")
            .drop("_context")
        )


def take_first_n_per_group(
    df: DataFrame,
    group_keys: Sequence[str],
    order: Sequence[str],
    count: int,
    rank_column: str | None = None,
) -> DataFrame:
    """Return the first ``count`` rows of each group, with the row number in ``rank_column`` if given.

    For a ``count`` up to 1000, Spark also applies the limit before the shuffle, so no task receives a whole hot group.
    """
    column_name = rank_column or "_rank"
    ranked = df.selectExpr(
        "*", f"row_number() OVER ({_window(group_keys, order)}) AS {column_name}"
    )
    return ranked.filter(f"{column_name} <= {count}").drop("_rank")


def _sample_block_boundaries(keyed: DataFrame) -> tuple[DataFrame, int]:
    """Return sampled, sorted boundaries (``_cuts``) for each large ``_group``, and the maximum count in any group.

    There are at most MAX_CUTS in total. They are materialized, so every pass and task retry uses the same boundaries.
    """
    samples_per_block = min(_DRAWS_PER_CUT, BLOCK_ROWS)
    boundaries_sql = f"filter(sort_array(collect_list(_place)), (_, index) -> pmod(index + 1, {samples_per_block}) = 0)"
    boundaries = (
        keyed.select("_group", "_place")
        .sample(samples_per_block / BLOCK_ROWS, seed=0)
        .orderBy(xxhash64("_group", "_place"))
        .limit(samples_per_block * MAX_CUTS)
        .groupBy("_group")
        .agg(
            *exprs(
                f"{boundaries_sql} AS _cuts",
                f"count(*) DIV {samples_per_block} AS _count",
            )
        )
        .filter(f"_count >= {_MIN_CUTS}")
    )
    with cached(boundaries):
        max_boundaries = max(
            (count for (count,) in boundaries.select("_count").collect()), default=0
        )
        return (
            materialize(boundaries.drop("_count"))
            if max_boundaries
            else boundaries.limit(0)
        ), max_boundaries


def _assign_blocks(
    keyed: DataFrame, boundaries: DataFrame, max_boundaries: int
) -> DataFrame:
    """Set each row's ``_block`` to the number of its group's boundaries at or before it.

    The binary search is unrolled into one projection per step. That keeps it in the join's generated code, which
    reads a group's boundaries in place instead of copying them into each row.
    """
    joined = keyed.join(broadcast(boundaries), "_group", "left")
    df = joined.selectExpr("*", "_cuts IS NOT NULL AS _split", "0 AS _block")
    for stride in (2**power for power in reversed(range(max_boundaries.bit_length()))):
        reached_boundary = f"try_element_at(_cuts, _block + {stride}) <= _place"
        df = df.withColumn(
            "_block", expr(f"_block + IF({reached_boundary}, {stride}, 0)")
        )
    return df


def _window(partition_keys: Sequence[str], order: Sequence[str] = ()) -> str:
    clauses = {"PARTITION BY": partition_keys, "ORDER BY": order}
    return " ".join(
        f"{clause} {', '.join(columns)}"
        for clause, columns in clauses.items()
        if columns
    )


def _frame_bound_sql(offset: int) -> str:
    return (
        "CURRENT ROW"
        if offset == 0
        else f"{-offset} PRECEDING" if offset < 0 else f"{offset} FOLLOWING"
    )
