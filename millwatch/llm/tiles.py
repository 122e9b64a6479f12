"""Split skewed buckets into tiles to distribute their pairwise comparisons across tasks."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from millwatch.functions import exprs
from millwatch.operators.lookup import lookup
from millwatch.workspace import Materializer


def with_tiles(
    df: DataFrame,
    bucket_cols: Sequence[str],
    id_col: str,
    tile_rows: int,
    store: Materializer,
) -> DataFrame:
    """Hash-partition each bucket into ``tiles`` tiles of up to about ``tile_rows`` rows, adding each row's ``tile``."""
    tile_counts = df.groupBy(*bucket_cols).agg(
        *exprs(f"CAST(ceil(count(*) / {tile_rows}) AS INT) AS tiles")
    )
    with_counts = lookup(
        df, store(tile_counts.filter("tiles > 1")), *bucket_cols
    ).fillna({"tiles": 1})
    return with_counts.selectExpr(
        "*",
        f"CAST(pmod(xxhash64({id_col}, {', '.join(bucket_cols)}), tiles) AS INT) AS tile",
    )


def explode_tile_pairs(tiled: DataFrame) -> DataFrame:
    """Replicate each row to every tile pair ``low`` <= ``high`` that includes its own tile.

    Any two rows in a bucket then share the pair formed by their tiles. Single-tile buckets are not replicated.
    """
    replicated = tiled.selectExpr("*", "explode(sequence(0, tiles - 1)) AS other")
    return replicated.selectExpr(
        "* EXCEPT (tiles, other)",
        "least(tile, other) AS low",
        "greatest(tile, other) AS high",
    )
