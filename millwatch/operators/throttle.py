"""Throttle alerts to at most one per sensor and alert level in each cooldown period.

Each decision depends on the previous one, so a continuously alerting sensor would bottleneck on a single task. To
handle this skew, its alerts are split into blocks. First, each block computes its last sent alert for every possible
first sent alert. Next, pointer-jumping joins find the last alert sent before each block. Finally, all blocks are
throttled in parallel. In a dense alert storm nearly every alert could be the first one sent, so these candidates stay
distributed as rows and are never collected per throttle key.
"""

from __future__ import annotations

from collections.abc import Iterator
from datetime import timedelta

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from millwatch.functions import exprs
from millwatch.functions.clock import epoch_micros, from_instant
from millwatch.operators.lookup import salted_left_join
from millwatch.operators.ordered import OrderedGroups
from millwatch.workspace import Materializer, materialize, scratch

THROTTLE_KEY = ("sensor_id", "alert_level")

_BLOCK_KEY = (*THROTTLE_KEY, "_block")
_BLOCK_SCHEMA = "sensor_id STRING, alert_level STRING, _block INT"


def throttle(alerts: DataFrame, cooldown: timedelta) -> DataFrame:
    """Mark deduplicated alerts as sent or suppressed, in ``message_id`` order.

    An alert is sent if ``cooldown`` has elapsed since the last sent one. ``covered_by`` is the id of that last sent
    alert for a suppressed alert, and the alert's own id otherwise. ``alerts`` is scanned multiple times.
    """
    cooldown_micros = cooldown // timedelta(microseconds=1)
    if cooldown_micros <= 0:
        raise ValueError(f"The waiting time must be positive, not {cooldown}.")
    timestamped = alerts.selectExpr(
        *THROTTLE_KEY, "message_id", f"{epoch_micros('received_at')} AS time"
    )
    groups = OrderedGroups(timestamped, THROTTLE_KEY, ["message_id"])
    rows = groups.blocks.selectExpr("* EXCEPT (_split)", "true AS own")
    if groups.has_cuts:
        rows = rows.unionByName(
            _find_last_sent_before_blocks(groups, cooldown_micros).selectExpr(
                "*", "false AS own"
            )
        )

    def throttle_blocks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for blocks in batches:
            last_sent_ids = [
                ids[_find_last_sent_indices(times, cooldown_micros)]
                for ids, times in zip(blocks.message_id, blocks.time)
            ]
            yield blocks.assign(covered_by=pd.Series(last_sent_ids, dtype=object))

    array_schema = "message_id ARRAY<BIGINT>, time ARRAY<BIGINT>, own ARRAY<BOOLEAN>, covered_by ARRAY<BIGINT>"
    return (
        _collect_block_arrays(rows, "time", "own")
        .mapInPandas(throttle_blocks, f"{_BLOCK_SCHEMA}, {array_schema}")
        .selectExpr(
            *THROTTLE_KEY, "inline(arrays_zip(message_id, time, own, covered_by))"
        )
        .where("own")
        .selectExpr(
            "message_id",
            *THROTTLE_KEY,
            f"{from_instant('timestamp_micros(time)')} AS received_at",
            "message_id = covered_by AS is_sent",
            "covered_by",
        )
    )


def _collect_block_arrays(rows: DataFrame, *columns: str) -> DataFrame:
    """Aggregate to one row per block, with ``message_id`` and ``columns`` as arrays sorted by ``message_id``."""
    names = ("message_id", *columns)
    collected = rows.groupBy(*_BLOCK_KEY).agg(
        *exprs(f"sort_array(collect_list(struct({', '.join(names)}))) AS alerts")
    )
    return collected.select(*_BLOCK_KEY, *(f"alerts.{name}" for name in names))


def _find_next_sent_indices(
    times: np.ndarray, cooldown_micros: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the running max of ``times`` and, for each alert, the index of the next alert that would be sent."""
    running_max = np.maximum.accumulate(times)
    return running_max, np.searchsorted(running_max, running_max + cooldown_micros)


def _find_last_sent_indices(times: np.ndarray, cooldown_micros: int) -> np.ndarray:
    """Return the index of the last sent alert at or before each alert, assuming the first alert is sent."""
    _, next_sent = _find_next_sent_indices(times, cooldown_micros)
    last_sent = np.empty(len(times), dtype=np.int64)
    sent_index = 0
    while sent_index < len(times):
        last_sent[sent_index : next_sent[sent_index]] = sent_index
        sent_index = next_sent[sent_index]
    return last_sent


def _find_last_sent_before_blocks(
    groups: OrderedGroups, cooldown_micros: int
) -> DataFrame:
    """Find the last alert sent before each block of a split group, excluding the group's first block."""
    with scratch(groups.blocks.sparkSession) as materializer:
        blocks = materializer(groups.block_totals({"latest": ("max", "time")}, {}))
        outcomes = materializer(
            _compute_block_outcomes(
                _collect_block_arrays(groups.blocks.where("_split"), "time").join(
                    blocks, list(_BLOCK_KEY)
                ),
                cooldown_micros,
            )
        )
        start_nodes = outcomes.where("is_first").select(*THROTTLE_KEY, "ending")
        last_sent = _traverse_transitions(
            start_nodes,
            materializer(_build_transitions(outcomes, cooldown_micros)),
            materializer,
        ).select("*", "ending._block")
        # This window processes only one row per block.
        preceding_window = f"PARTITION BY {', '.join(THROTTLE_KEY)} ORDER BY _block ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
        return materialize(
            blocks.join(last_sent, list(_BLOCK_KEY), "left")
            .selectExpr(*_BLOCK_KEY, f"max(ending) OVER ({preceding_window}) AS sent")
            .where("sent IS NOT NULL")
            .select(*_BLOCK_KEY, "sent.message_id", "sent.time")
        )


def _compute_block_outcomes(block_arrays: DataFrame, cooldown_micros: int) -> DataFrame:
    """Map each possible first send time in a block (``opening``) to the resulting last sent alert (``ending``).

    The first block of a group has a single outcome, flagged with ``is_first``.
    """

    def compute_outcomes(
        ids: np.ndarray, times: np.ndarray, min_expiry: int, max_expiry: int
    ) -> tuple[np.ndarray, ...]:
        running_max, next_sent = _find_next_sent_indices(times, cooldown_micros)
        last_sent = np.where(next_sent < len(times), next_sent, np.arange(len(times)))
        while (last_sent != last_sent[last_sent]).any():
            last_sent = last_sent[last_sent]
        start, end = np.searchsorted(running_max, [min_expiry, max_expiry])
        first_send_times, offsets = np.unique(
            running_max[start : end + 1], return_index=True
        )
        outcome_indices = last_sent[start + offsets]
        return first_send_times, ids[outcome_indices], times[outcome_indices]

    def summarise_blocks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for blocks in batches:
            outcomes = list(
                map(
                    compute_outcomes,
                    blocks.message_id,
                    blocks.time,
                    blocks.earliest,
                    blocks.due,
                )
            )
            yield blocks[[*_BLOCK_KEY, "is_first"]].join(
                pd.DataFrame(outcomes, columns=["opening", "message_id", "time"])
            )

    array_schema = "opening ARRAY<BIGINT>, message_id ARRAY<BIGINT>, time ARRAY<BIGINT>"
    return (
        # A cooldown carried into a block expires after the latest preceding alert, at most `cooldown_micros` later.
        block_arrays.selectExpr(
            "* EXCEPT (_latest)",
            "_latest IS NULL AS is_first",
            "coalesce(_latest + 1, time[0]) AS earliest",
            f"coalesce(_latest + {cooldown_micros}, time[0]) AS due",
        )
        .mapInPandas(
            summarise_blocks, f"{_BLOCK_SCHEMA}, is_first BOOLEAN, {array_schema}"
        )
        .selectExpr(
            *_BLOCK_KEY, "is_first", "inline(arrays_zip(opening, message_id, time))"
        )
        .selectExpr(
            *THROTTLE_KEY,
            "is_first",
            "opening",
            "struct(_block, message_id, time) AS ending",
        )
    )


def _build_transitions(outcomes: DataFrame, cooldown_micros: int) -> DataFrame:
    """Link each ``ending`` to ``next``, the outcome of the first ``opening`` at or after its cooldown expiry, if any."""
    first_sends = outcomes.selectExpr(
        *THROTTLE_KEY, "ending", "-opening AS countdown", "false AS is_due"
    )
    expiries = outcomes.selectExpr(
        *THROTTLE_KEY,
        "ending",
        f"-(ending.time + {cooldown_micros}) AS countdown",
        "true AS is_due",
    )
    return (
        OrderedGroups(
            first_sends.union(expiries.distinct()),
            THROTTLE_KEY,
            ["countdown", "is_due"],
        )
        .cumulative({"nearest": ("max", "IF(is_due, NULL, struct(countdown, ending))")})
        .where("is_due AND nearest IS NOT NULL")
        .selectExpr(*THROTTLE_KEY, "ending", "nearest.ending AS next")
    )


def _traverse_transitions(
    start_nodes: DataFrame, edges: DataFrame, materializer: Materializer
) -> DataFrame:
    """Return every ``ending`` reachable from ``start_nodes``.

    Each iteration joins consecutive edges (pointer jumping), so n blocks need about log2(n) iterations.
    """
    join_key = [*THROTTLE_KEY, "ending"]
    visited = start_nodes
    while not (
        frontier := materializer(
            edges.join(visited, join_key, "semi").selectExpr(
                *THROTTLE_KEY, "next AS ending"
            )
        )
    ).isEmpty():
        visited = visited.union(frontier)
        # Salt the join: every node in an alert storm can point to the same successor, making it a hot key.
        next_edges = edges.selectExpr(*THROTTLE_KEY, "ending AS next", "next AS beyond")
        joined = salted_left_join(
            edges, next_edges, *THROTTLE_KEY, "next", row_id="ending"
        )
        edges = materializer(
            joined.where("beyond IS NOT NULL").selectExpr(*join_key, "beyond AS next")
        )
    return visited
