"""Tests for top-k vector search against a brute-force inner product baseline."""

import numpy as np
import pytest

from carelake.llm.m_tree import MTree
from carelake.llm.vector_search import VectorIndex
from tests.compare import rows
from tests.llm.corpora import with_conflicting_columns
from tests.tables import make_df


def exact_top_k_ids(vectors: np.ndarray, queries: np.ndarray, k: int) -> np.ndarray:
    return np.argsort(-(queries @ vectors.T), axis=1, kind="stable")[:, :k]


def make_vector_df(spark, records):
    return with_conflicting_columns(
        make_df(spark, "vec_id bigint, vector array<bigint>", records)
    )


@pytest.mark.parametrize("largest", [1, 100, 10**9])
@pytest.mark.parametrize("page_size", [2, 5, 64])
def test_m_tree_is_exact_with_ties_duplicates_and_large_values(largest, page_size):
    vectors = np.random.default_rng(1).integers(-largest, largest + 1, (900, 4))
    vectors[::3], vectors[1] = vectors[0], 0
    neighbors, _ = MTree.build(np.arange(900), vectors, page_size).search(
        vectors[:40], 5
    )
    assert (neighbors.ids == exact_top_k_ids(vectors, vectors[:40], 5)).all()


def test_pruning_skips_most_inner_products_on_clustered_vectors():
    rng = np.random.default_rng(2)
    vectors = rng.integers(-500, 500, (40, 16)).repeat(100, axis=0) + rng.integers(
        -9, 9, (4_000, 16)
    )
    neighbors, num_products = MTree.build(np.arange(4_000), vectors, 16).search(
        vectors[::50], 5
    )
    assert (neighbors.ids == exact_top_k_ids(vectors, vectors[::50], 5)).all()
    assert num_products < 0.3 * 4_000 * 80


def test_top_k_is_exact_across_shards_and_query_blocks(spark):
    vectors = np.random.default_rng(3).integers(-3, 4, (300, 6))
    vectors_df = make_vector_df(spark, enumerate(vectors.tolist()))
    index = VectorIndex.build(vectors_df, shard_rows=40, page_size=4)
    actual = rows(
        index.top_k(vectors_df.where("vec_id < 30"), k=3, skip_own=False, block_rows=8)
    )
    assert [row[2] for row in actual] == exact_top_k_ids(
        vectors, vectors[:30], 3
    ).ravel().tolist()


def test_top_k_handles_duplicate_ids_ragged_vectors_and_invalid_rows(spark):
    records = [(1, [2, 1]), (1, [2, 1]), (1, [3, 0]), (2, [5]), (3, [])]
    vectors_df = make_vector_df(
        spark, [*records, (None, [9]), (4, None), (5, [None]), (6, [2**40])]
    )
    assert rows(
        VectorIndex.build(vectors_df).top_k(vectors_df.where("vec_id <> 2"))
    ) == [
        (1, 1, 2, 10),
        (1, 2, 3, 0),
        (3, 1, 1, 0),
        (3, 2, 2, 0),
    ]
