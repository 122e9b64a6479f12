"""Near-duplicate detection with SimHash fingerprints and covering locality-sensitive hashing (Pagh, SODA 2016).

Each hash table applies one bit mask to the fingerprint. For any set of ``radius`` bits, at least one mask clears them
all, so two fingerprints within that Hamming distance always collide and there are no false negatives.
"""

from __future__ import annotations

import random
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, explode, expr, lit

from millwatch.functions import exprs, unique_column_name
from millwatch.llm.batches import apply_batch_kernel
from millwatch.llm.corpus import document_key
from millwatch.llm.tiles import explode_tile_pairs, with_tiles
from millwatch.operators.components import find_component_roots, union_components
from millwatch.operators.lookup import broadcast_if_small, salted_left_join
from millwatch.workspace import Materializer, scratch, get_shuffle_partitions, stored

SHINGLE_SEED = 42
TILE_FINGERPRINTS = 1024
# Most buckets hold a single fingerprint, so they are batched into shards of about this many rows.
_SHARD_ROWS = 250_000
_SHINGLES_AT_ONCE = 60_000


def find_near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 4, radius: int = 4
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` (16 hex digits), ``component_id`` and ``kept`` for each row of ``docs``.

    Documents are linked if their fingerprints differ in at most ``radius`` bits. ``component_id`` is the smallest id in
    the connected component, null only if all its ids are null, and ``kept`` marks the document with that id. Null and
    empty texts have a fingerprint of zero and are linked like any other. Duplicate rows get the same result.
    """
    return _with_canonical_document(docs, shingle_words, radius).selectExpr(
        "document.doc_id",
        "lower(lpad(hex(fingerprint), 16, '0')) AS fingerprint",
        "keeper.doc_id AS component_id",
        "document = keeper AS kept",
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 4, radius: int = 4
) -> DataFrame:
    """Keep exactly one row of ``docs`` per ``find_near_duplicate_groups`` group, even with duplicate rows or ids.

    The join uses only the keys of documents with rows to drop. The texts are not shuffled if those can be broadcast.
    """
    key_col = unique_column_name(docs, "document")
    members = _with_canonical_document(docs, shingle_words, radius)
    row_counts = members.groupBy(
        col("document").alias(key_col), expr("document = keeper AS kept")
    ).count()
    duplicates = stored(row_counts.filter("NOT kept OR count > 1"))
    keyed = docs.withColumn(key_col, document_key())
    repeated_keys = duplicates.filter("kept").select(key_col)
    result = keyed.join(broadcast_if_small(duplicates.select(key_col)), key_col, "anti")
    if not repeated_keys.isEmpty():
        result = result.union(
            keyed.join(
                broadcast_if_small(repeated_keys), key_col, "semi"
            ).dropDuplicates([key_col])
        )
    return result.drop(key_col)


def fingerprint(text: bytes | None, shingle_words: int) -> int:
    """Return the SimHash as a signed integer: the bits that are set in over half of the shingles' XXH64 hashes.

    Words are split on ASCII whitespace, with A-Z lower-cased. A text shorter than a shingle counts as one shingle.
    """
    words = (text or b"").lower().split()
    width = min(shingle_words, len(words))
    shingles = map(
        b" ".join, zip(*(islice(words, start, None) for start in range(width)))
    )
    hashes = map(xxhash.xxh64_intdigest, shingles, repeat(SHINGLE_SEED))
    bit_counts, n_shingles = np.zeros(64, np.int64), 0
    while (batch := np.fromiter(islice(hashes, _SHINGLES_AT_ONCE), "<u8")).size:
        bit_counts += (
            np.unpackbits(batch.view(np.uint8)).reshape(-1, 64).sum(0, np.uint16)
        )
        n_shingles += batch.size
    return int.from_bytes(
        np.packbits(2 * bit_counts > n_shingles).tobytes(), "little", signed=True
    )


def build_covering_masks(radius: int) -> list[int]:
    """Build ``2 ** (radius + 1) - 1`` masks as signed integers, each with about half its bits set.

    Each bit gets a non-zero label of ``radius + 1`` bits, and mask ``v`` keeps the bits whose label has an odd dot
    product with ``v``. For any ``radius`` labels, some non-zero ``v`` is orthogonal to all, so its mask clears them.
    """
    if not 0 <= radius <= 10:
        raise ValueError(
            "The radius must be between 0 and 10, since the tables double with each bit."
        )
    vectors = range(1, 2 ** (radius + 1))
    labels = np.resize(random.Random(radius).sample(vectors, len(vectors)), 64)
    return [
        int(np.packbits(np.bitwise_count(labels & vector) & 1).view(np.int64)[0])
        for vector in vectors
    ]


def cluster_fingerprints(
    fingerprints: DataFrame, radius: int, store: Materializer
) -> DataFrame:
    """Cluster distinct ``fingerprints``, mapping each non-root ``node`` to ``root``, the minimum of its component."""
    masks = build_covering_masks(radius)
    with_masks = fingerprints.select("fingerprint", explode(lit(masks)).alias("mask"))
    bucketed = with_masks.selectExpr(
        "fingerprint", "xxhash64(mask, fingerprint & mask) AS bucket"
    )
    n_shards = max(
        8 * get_shuffle_partitions(bucketed.sparkSession),
        fingerprints.count() * len(masks) // _SHARD_ROWS,
    )
    edges = (
        explode_tile_pairs(
            with_tiles(bucketed, ["bucket"], "fingerprint", TILE_FINGERPRINTS, store)
        )
        .selectExpr("fingerprint", "xxhash64(bucket, low, high) AS cell")
        .selectExpr(
            "fingerprint",
            "CAST(cell >> 32 AS INT) AS cell",
            f"pmod(cell, {n_shards}) AS shard",
        )
        .groupBy("shard")
        .applyInArrow(
            lambda shard: _link_cells(shard, radius), "node BIGINT, root BIGINT"
        )
    )
    return find_component_roots(edges.distinct())


def _with_canonical_document(
    docs: DataFrame, shingle_words: int, radius: int
) -> DataFrame:
    """Return each row's ``document`` key, ``fingerprint`` and ``keeper``, the key of its group's canonical document."""

    def kernel(texts: pa.Array) -> list[list[int]]:
        return [[fingerprint(text, shingle_words) for text in texts.to_pylist()]]

    hashed = apply_batch_kernel(
        docs, lambda: kernel, "fingerprint BIGINT", col("text").cast("binary")
    )
    doc_fingerprints = stored(
        hashed.select(document_key().alias("document"), "fingerprint")
    )
    min_document = (
        "min(struct(document.doc_id IS NULL AS unnamed, document)) AS earliest"
    )
    with scratch(docs.sparkSession) as store:
        fingerprints = store(
            doc_fingerprints.groupBy("fingerprint").agg(*exprs(min_document))
        )
        roots = cluster_fingerprints(fingerprints, radius, store).withColumnRenamed(
            "node", "fingerprint"
        )
        components = fingerprints.join(roots, "fingerprint", "left").withColumn(
            "root", coalesce("root", "fingerprint")
        )
        canonical_docs = components.groupBy("root").agg(
            *exprs("min(earliest).document AS keeper")
        )
        canonical_lookup = stored(
            salted_left_join(
                components, canonical_docs, "root", row_id="fingerprint"
            ).select("fingerprint", "keeper")
        )
    return salted_left_join(
        doc_fingerprints, canonical_lookup, "fingerprint", row_id="document"
    )


def _link_cells(shard: pa.Table, radius: int) -> pa.Table:
    """Compare fingerprints pairwise within each cell, and return the connected components as node-to-root edges."""
    cells = shard["cell"].to_numpy()
    order = np.argsort(cells)
    collisions = np.flatnonzero(np.diff(cells[order]) == 0)
    order = order[np.union1d(collisions, collisions + 1)]
    cells = cells[order]
    bits = shard["fingerprint"].to_numpy()[order].view(np.uint64)
    fingerprints, node = np.unique(bits.view(np.int64), return_inverse=True)
    root = np.arange(len(fingerprints))
    # Iteration k compares every row with the row k positions later in the same cell.
    left = right = np.arange(len(cells))
    cell_end = np.searchsorted(cells, cells, side="right")
    while (has_next := right + 1 < cell_end[left]).any():
        left, right = left[has_next], right[has_next] + 1
        within_radius = np.bitwise_count(bits[left] ^ bits[right]) <= radius
        union_components(root, node[left[within_radius]], node[right[within_radius]])
    non_root = root != np.arange(len(fingerprints))
    return pa.table(
        {"node": fingerprints[non_root], "root": fingerprints[root[non_root]]}
    )
