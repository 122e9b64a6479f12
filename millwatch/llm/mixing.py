"""Temperature-based source mixing, implemented with block permutations and per-source token budgets.

A source's weight is its token share raised to an exponent: 1 keeps the natural distribution, and 0 makes it uniform.
Its documents are hashed into blocks, and each epoch uses a different permutation of the blocks. The source contributes
full epochs followed by one partial epoch, up to its budget. A document's position in an epoch is computed from its
hash, so the texts need no sort or shuffle.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    lit,
    regexp_count,
    struct,
    xxhash64,
)

from millwatch.functions import exprs, unique_column_name
from millwatch.operators.lookup import lookup
from millwatch.operators.ordered import OrderedGroups
from millwatch.workspace import Materializer, scratch, stored

# Bit width of a position in an epoch: the block rank in the high bits, the offset within the block in the low bits.
_POSITION_BITS = 52
_MAX_BLOCK_BITS = 30


class Temperature(NamedTuple):
    """Sampling parameters: a source of ``n`` tokens gets ``n ** exponent / normaliser`` of the token ``budget``."""

    exponent: float
    normaliser: float
    budget: float


def mix_sources(
    docs: DataFrame,
    budget: int | None = None,
    target_entropy: float | None = None,
    max_epochs: float = 4.0,
    tokens: Column | None = None,
    block_tokens: int = 100_000,
    seed: int = 0,
) -> DataFrame:
    """Build the training mix, emitting each row of ``docs`` once per epoch of its ``source`` that samples it, if any.

    See ``solve_temperature`` for the first three options. ``tokens`` is the document length (default: word count).
    Adds ``n_tokens``, ``source_weight``, ``epoch`` (zero-based) and ``mix_order`` (0 to 1). Any contiguous range of
    ``mix_order`` has roughly the target weights. Each source's total is within half a document of its budget.

    A null source is treated as its own source. Documents without tokens are dropped. Rows with the same id and text
    all count, and are sampled together. The result depends on ``seed`` but not on how the input is partitioned.
    """
    token_count = (
        regexp_count("text", lit(r"\S+")) if tokens is None else tokens
    ).cast("long")
    doc_hash = xxhash64(lit(seed), "doc_id", "text")
    with scratch(docs.sparkSession) as store:
        doc_sizes = store(
            docs.select(
                struct("source").alias("origin"),
                doc_hash.alias("lot"),
                token_count.alias("tokens"),
            )
        )
        doc_sizes = doc_sizes.filter("tokens > 0")
        source_sizes = store(
            doc_sizes.groupBy("origin").agg(*exprs("sum(tokens) AS size"))
        )
        # n distinct sizes need n * (n + 1) / 2 tokens, which bounds this collect regardless of the number of sources.
        temperature = solve_temperature(
            source_sizes.groupBy("size").count().collect(),
            budget,
            target_entropy,
            max_epochs,
        )
        plans = stored(
            _add_final_epoch_cutoffs(
                doc_sizes,
                _build_sampling_plans(source_sizes, temperature, block_tokens, seed),
                store,
            )
        )

    source_col, plan_col, hash_col = (
        unique_column_name(docs, stem) for stem in ("origin", "plan", "lot")
    )
    keyed = docs.withColumns(
        {source_col: struct("source"), hash_col: doc_hash, "n_tokens": token_count}
    )
    position = _shuffle_position(plan_col, hash_col, "epoch")
    epoch_span = 2**_POSITION_BITS
    return (
        lookup(keyed, plans.toDF(source_col, plan_col), source_col, how="inner")
        .withColumn("source_weight", col(plan_col).weight)
        .withColumn(
            "epoch",
            expr(
                f"explode(IF(n_tokens > 0, sequence(0, {plan_col}.whole_epochs), NULL))"
            ),
        )
        .filter(f"epoch < {plan_col}.whole_epochs OR {position} < {plan_col}.cut")
        .withColumn(
            "mix_order",
            expr(
                f"(epoch + {position} / {epoch_span}) / ({plan_col}.whole_epochs + {plan_col}.cut / {epoch_span})"
            ),
        )
        .drop(source_col, plan_col, hash_col)
    )


def solve_temperature(
    size_counts: Sequence[tuple[int, int]],
    budget: int | None,
    target_entropy: float | None,
    max_epochs: float,
) -> Temperature:
    """Find the exponent by bisection, given ``size_counts`` as (token count, number of sources of that size) pairs.

    ``target_entropy`` is the entropy of the weights in bits, by default halfway between the natural and uniform
    entropies. The limit of ``max_epochs`` passes over any source takes precedence over it. ``budget`` is the number of
    tokens to sample; it defaults to the corpus size and is capped at ``max_epochs`` times that size.
    """
    if not size_counts:
        return Temperature(1.0, 1.0, 0.0)
    tokens, source_counts = np.array(sorted(size_counts), float).T
    total_tokens = float(tokens @ source_counts)
    effective_budget = min(
        total_tokens if budget is None else budget, max_epochs * total_tokens
    )

    def weights(exponent: float) -> np.ndarray:
        return tokens**exponent / (tokens**exponent @ source_counts)

    def entropy(exponent: float) -> float:
        return -(weights(exponent) * np.log2(weights(exponent))) @ source_counts

    def is_feasible(exponent: float) -> bool:
        return (
            entropy(exponent) <= target
            and (effective_budget * weights(exponent) / tokens).max() <= max_epochs
        )

    target = (entropy(0) + entropy(1)) / 2 if target_entropy is None else target_entropy
    exponent = _bisect_unit_interval(is_feasible)
    return Temperature(
        exponent, float(tokens**exponent @ source_counts), float(effective_budget)
    )


def _bisect_unit_interval(predicate: Callable[[float], bool]) -> float:
    """Return the smallest value in [0, 1] that satisfies a monotonic ``predicate``, or 1 if none does."""
    low, high = 0.0, 1.0
    while high - low > 1e-14:
        middle = (low + high) / 2
        low, high = (low, middle) if predicate(middle) else (middle, high)
    return high


def _build_sampling_plans(
    source_sizes: DataFrame, temperature: Temperature, block_tokens: int, seed: int
) -> DataFrame:
    """Build each source's ``plan``: weight, full epoch count, partial-epoch token budget and block parameters."""
    weight = f"pow(size, {temperature.exponent!r}D) / {temperature.normaliser!r}D"
    budget = f"CAST(round({weight} * {temperature.budget!r}D) AS BIGINT)"
    return source_sizes.selectExpr(
        "origin",
        f"""struct(
            {weight} AS weight,
            CAST({budget} DIV size AS INT) AS whole_epochs,
            {budget} % size AS remainder,
            CAST(least(ceil(log2(greatest(size / {block_tokens}, 1))), {_MAX_BLOCK_BITS}) AS INT) AS block_bits,
            xxhash64({seed}L, origin) AS key
        ) AS plan""",
    )


def _block_rank(plan_col: str, hash_col: str, epoch_col: str) -> str:
    """Return SQL for the rank of a document's block in an epoch. Odd multipliers and xor-shifts permute the blocks."""
    mask = f"(shiftleft(1L, {plan_col}.block_bits) - 1)"
    rank = f"({hash_col} & {mask})"
    for step in range(2):
        key = f"xxhash64({plan_col}.key, {epoch_col}, {step})"
        rank = f"(({rank} * (({key} >>> 33) | 1) + ({key} & {mask})) & {mask})"
        rank = f"({rank} ^ ({rank} >> (({plan_col}.block_bits >> 1) + 1)))"
    return rank


def _shuffle_position(plan_col: str, hash_col: str, epoch_col: str) -> str:
    offset_bits = f"({_POSITION_BITS} - {plan_col}.block_bits)"
    return f"(shiftleft({_block_rank(plan_col, hash_col, epoch_col)}, {offset_bits}) | ({hash_col} >>> (64 - {offset_bits})))"


def _add_final_epoch_cutoffs(
    doc_sizes: DataFrame, plans: DataFrame, store: Materializer
) -> DataFrame:
    """Add ``cut``, the position where each plan's budget runs out, by finding the block and then the offset in it."""
    offset_bits = f"({_POSITION_BITS} - plan.block_bits)"
    doc_positions = (
        lookup(doc_sizes, plans, "origin", how="inner")
        .selectExpr(
            "*", f"{_shuffle_position('plan', 'lot', 'plan.whole_epochs')} AS position"
        )
        .selectExpr(
            "origin",
            "plan.remainder",
            "tokens",
            "position",
            f"position >> {offset_bits} << {offset_bits} AS block",
        )
    )
    blocks = store(
        doc_positions.groupBy("origin", "remainder", "block").agg(
            *exprs("sum(tokens) AS tokens")
        )
    )
    cutoff_blocks = store(
        OrderedGroups(blocks, ["origin"], ["block"])
        .cumulative({"spent": ("sum", "tokens")})
        .filter("spent - tokens < remainder AND remainder <= spent")
        .selectExpr("origin", "block", "remainder - spent + tokens AS room")
    )
    within_budget = (
        "sum(tokens) OVER (PARTITION BY origin ORDER BY position) - tokens / 2 <= room"
    )
    cutoffs = (
        lookup(doc_positions, cutoff_blocks, "origin", "block", how="inner")
        .groupBy("origin", "block", "room", "position")
        .agg(*exprs("sum(tokens) AS tokens"))
        .selectExpr("origin", f"IF({within_budget}, position + 1, block) AS cut")
        .groupBy("origin")
        .agg(*exprs("max(cut) AS cut"))
    )
    plan = col("plan").withField("cut", coalesce("cut", lit(0)))
    return plans.join(cutoffs, "origin", "left").select("origin", plan.alias("plan"))
