"""Broadcast and salted joins against lookup tables with one row per join key."""

from __future__ import annotations

from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, lit, pmod, xxhash64

from millwatch.functions import unique_column_name
from millwatch.workspace import get_shuffle_partitions, coalesce_if_small

BROADCAST_BYTES = 64 * 1024 * 1024
SALTS = 16

_MEASURED_BYTES: WeakKeyDictionary[DataFrame, int] = WeakKeyDictionary()


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether ``df``, uncompressed, is small enough to broadcast. The size is measured once and cached."""
    if df not in _MEASURED_BYTES:
        size_df = coalesce_if_small(df).selectExpr(
            "coalesce(sum(octet_length(to_json(struct(*)))), 0)"
        )
        _MEASURED_BYTES[df] = size_df.first()[0]
    return _MEASURED_BYTES[df] <= BROADCAST_BYTES


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint if ``df`` fits, otherwise leave it to be shuffled. Use only for joins without hot keys."""
    return broadcast(df) if fits_broadcast(df) else df


def lookup(
    df: DataFrame, lookup_df: DataFrame, *join_keys: str, how: str = "left"
) -> DataFrame:
    """Join ``df`` (batch or streaming) to ``lookup_df`` with a left, inner, semi or anti join.

    ``lookup_df`` is measured first, so materialize it if it is expensive. A small table is broadcast, so ``df`` is not
    shuffled. A large one is joined on salted keys, which spreads a hot key over several partitions; adaptive query
    execution splits those further by their actual size. The salt is a hash of the whole row, so that task retries
    partition rows deterministically. Identical rows share a salt, so keep a unique ID column or aggregate them first.
    """
    if fits_broadcast(lookup_df):
        return df.join(broadcast(lookup_df), list(join_keys), how)
    salt_column = unique_column_name(df, "salt")
    quoted_names = {name: f"`{name.replace('`', '``')}`" for name in df.columns}
    hash_columns = [
        quoted_names[name]
        for name, dtype in df.dtypes
        if "variant" not in dtype and "map<" not in dtype
    ]
    salted_df = df.withColumn(salt_column, pmod(F.hash(*hash_columns), lit(SALTS)))
    replicated_df = lookup_df.selectExpr(
        "*", f"explode(sequence(0, {SALTS - 1})) AS {salt_column}"
    )
    return salted_df.join(
        replicated_df.hint("merge"), [*join_keys, salt_column], how
    ).drop(salt_column)


def salted_left_join(
    df: DataFrame, lookup_df: DataFrame, *join_keys: str, row_id: str
) -> DataFrame:
    """Left-join ``df`` to a ``lookup_df`` of similar size, salting the join keys to handle skew.

    Hashing ``row_id`` spreads the rows of a hot key over all partitions, and each lookup row is replicated only for
    the salts that occur with its key. ``df`` is read twice.
    """
    salt_column = unique_column_name(df, "salt")
    salted_df = df.withColumn(
        salt_column,
        pmod(xxhash64(row_id), lit(get_shuffle_partitions(df.sparkSession))),
    )
    replicated_df = (
        salted_df.select(*join_keys, salt_column)
        .distinct()
        .join(lookup_df, list(join_keys))
    )
    return salted_df.join(replicated_df, [*join_keys, salt_column], "left").drop(
        salt_column
    )
