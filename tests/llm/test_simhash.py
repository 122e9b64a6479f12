"""Tests for SimHash grouping, checked against reference fingerprints and a brute-force pairwise comparison."""

import itertools
import random
import re

import numpy as np
import pytest
import xxhash

from millwatch.llm import simhash
from millwatch.llm.corpus import read_corpus_table
from millwatch.llm.queries import simhash_duplicates
from millwatch.workspace import stored
from tests.compare import assert_rows_equal
from tests.llm import build


def compute_reference_fingerprint(text):
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = (
        [" ".join(words[i : i + 4]) for i in range(max(len(words) - 3, 1))]
        if words
        else []
    )
    hashes = [
        xxhash.xxh64(shingle.encode(), seed=42).intdigest() for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def deduplicate_brute_force(docs):
    fingerprints = {
        doc_id: compute_reference_fingerprint(text) for doc_id, text in docs
    }
    edges = [
        (a, b)
        for a, b in itertools.combinations(fingerprints, 2)
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= 4
    ]
    component_ids = build.find_connected_components(fingerprints, edges)
    return [
        (doc_id, f"{bits:016x}", component_ids[doc_id], component_ids[doc_id] == doc_id)
        for doc_id, bits in fingerprints.items()
    ]


@pytest.mark.parametrize("radius", [1, 2, 3, 4])
def test_masks_cover_every_combination_of_differing_bits(radius):
    bit_positions = np.array(list(itertools.combinations(range(64), radius)), np.uint64)
    differences = (np.uint64(1) << bit_positions).sum(1)
    masks = np.array(simhash.build_covering_masks(radius)).view(np.uint64)
    assert np.any([differences & mask == 0 for mask in masks], axis=0).all()
    assert np.bitwise_count(masks).min() >= 32


@pytest.mark.parametrize("tile", [3, 1024])
def test_chained_and_dense_clusters_match_connected_components(
    spark, monkeypatch, tile
):
    monkeypatch.setattr(simhash, "TILE_FINGERPRINTS", tile)
    rng, fingerprints = random.Random(tile), []
    for _ in range(400):
        base = (
            rng.choice([fingerprints[0], fingerprints[-1]])
            if len(fingerprints) % 50
            else rng.getrandbits(64)
        )
        fingerprints.append(
            base
            ^ sum(
                1 << bit for bit in rng.sample(range(64), rng.choice([1, 3, 4, 4, 5]))
            )
        )
    signed = {bits: (bits ^ 2**63) - 2**63 for bits in fingerprints}
    edges = [
        (signed[a], signed[b])
        for a, b in itertools.combinations(signed, 2)
        if (a ^ b).bit_count() <= 4
    ]
    clusters_df = simhash.cluster_fingerprints(
        build.table(spark, "fingerprint BIGINT", zip(signed.values())), 4, stored
    )
    assert_rows_equal(
        clusters_df,
        [
            pair
            for pair in build.find_connected_components(signed.values(), edges).items()
            if pair[0] != pair[1]
        ],
    )


def test_query_matches_brute_force(spark, small_capture_dir):
    docs = (
        read_corpus_table(spark, small_capture_dir, "documents")
        .select("doc_id", "text")
        .collect()
    )
    assert_rows_equal(
        simhash_duplicates(spark, small_capture_dir), deduplicate_brute_force(docs)
    )


def test_handles_short_blank_and_long_texts(spark):
    long_text = build.generate_text(random.Random(1), 70_000)
    texts = [
        None,
        "",
        " \t\n",
        "One",
        "one",
        "É a\u00a0b\x1cc",
        "é a b c",
        "a b c d e",
        "A\x0bb\rC  d\te",
        long_text,
    ]
    texts.append(f"{long_text} end")
    assert_rows_equal(
        simhash.find_near_duplicate_groups(build.make_documents_df(spark, *texts)),
        deduplicate_brute_force(enumerate(texts)),
    )


def test_keeps_one_row_per_group_with_duplicate_rows_and_ids(spark):
    rows = [
        (None, "a"),
        (5, "a"),
        (5, "a"),
        (5, "A"),
        (7, "a"),
        (5, "b"),
        (None, "c"),
        (None, "c"),
        (1, None),
        (2, ""),
    ]
    deduped_df = simhash.drop_near_duplicates(
        build.with_conflicting_columns(build.documents(spark, rows))
    )
    assert_rows_equal(
        deduped_df.selectExpr("doc_id", "lower(text)"),
        [(5, "a"), (5, "b"), (None, "c"), (1, None)],
    )
    build.assert_extra_columns_preserved(deduped_df)
