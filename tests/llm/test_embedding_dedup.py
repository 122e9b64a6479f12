"""Tests comparing the pigeonhole similarity join with brute-force pairwise cosine similarity."""

import math

import numpy as np
import pytest

from millwatch.llm import queries_sql
from millwatch.llm.embedding_dedup import find_near_duplicate_vectors
from millwatch.llm.queries import embedding_duplicates
from tests.compare import assert_matches_sql, assert_rows_equal
from tests.llm import build


def generate_clustered_vectors(dims, count=500, offset=0.0):
    """Generate random walks with steps near the threshold angle. A third of the vectors cluster around the first."""
    rng = np.random.default_rng(dims)
    vectors = rng.normal(offset, size=(count, dims))
    for i in range(1, count):
        if i % 10:
            base_vector = vectors[0 if i % 3 == 0 else i - 1]
            step = (
                rng.normal(size=dims)
                / math.sqrt(dims)
                * rng.choice([0, 0.2, 0.32, 0.34])
            )
            vectors[i] = base_vector + step * np.linalg.norm(base_vector)
    return vectors.astype(np.float32)


def make_embeddings_df(spark, vectors):
    return build.table(
        spark, "vec_id BIGINT, embedding ARRAY<FLOAT>", enumerate(vectors.tolist())
    )


@pytest.mark.parametrize(
    ("dims", "offset", "threshold", "cell_rows"),
    [(64, 0, 0.95, 8192), (64, 0, 0.95, 20), (21, 2, 0.9, 5), (3, 0, 0.99, 8)],
)
def test_neighbor_counts_and_components_match_brute_force_for_any_grid(
    spark, dims, offset, threshold, cell_rows
):
    vectors = generate_clustered_vectors(dims, 120 if cell_rows == 5 else 500, offset)
    unit_vectors = vectors.astype(float) / np.linalg.norm(
        vectors.astype(float), axis=1, keepdims=True
    )
    adjacency = unit_vectors @ unit_vectors.T >= threshold
    components = build.find_connected_components(
        range(len(vectors)), np.argwhere(adjacency).tolist()
    )
    expected = [
        (vec_id, int(adjacency[vec_id].sum()) - 1, root, root == vec_id)
        for vec_id, root in components.items()
    ]
    assert_rows_equal(
        find_near_duplicate_vectors(
            make_embeddings_df(spark, vectors), threshold, cell_rows=cell_rows
        ),
        expected,
    )


def test_query_matches_reference_sql(spark, tmp_path):
    make_embeddings_df(spark, generate_clustered_vectors(16, 150)).write.parquet(
        str(tmp_path / "embeddings.parquet")
    )
    assert_matches_sql(
        embedding_duplicates(spark, str(tmp_path)),
        queries_sql.EMBEDDING_DUPLICATES,
        str(tmp_path),
    )


def test_handles_edge_case_rows(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, -math.inf],
    ] * 2
    valid_rows = [
        (20, [1e-300, 1e-300]),
        (21, [1e300, 1e300]),
        (21, [1e300, 1e300]),
        (None, [1.0, 1.1]),
    ]
    valid_rows += [(22, [-1.0, -1.0]), (23, [1.0, 1.0, 0.0]), (24, [2.0]), (25, [3.0])]
    embeddings_df = build.table(
        spark,
        "vec_id BIGINT, embedding ARRAY<DOUBLE>",
        [*enumerate(invalid_vectors), *valid_rows],
    )
    expected = [(vec_id, 0, vec_id, True) for vec_id in [*range(12), 22, 23]] + [
        (24, 1, 24, True),
        (25, 1, 24, False),
    ]
    expected += [(vec_id, 3, 20, vec_id == 20) for vec_id in (20, 21, 21, None)]
    assert_rows_equal(
        find_near_duplicate_vectors(build.with_conflicting_columns(embeddings_df)),
        expected,
    )
