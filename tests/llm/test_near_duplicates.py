"""Tests for near-duplicate detection against a brute-force pairwise comparison."""

from itertools import combinations
from random import Random

import pytest

from carelake.llm import near_duplicates as operator
from carelake.llm.lsh_forest import LshForest
from carelake.llm.near_duplicates import drop_near_duplicates, find_near_duplicates
from tests.compare import rows
from tests.llm.corpora import documents, generate_text, words
from tests.tables import make_df


def apply_random_edits(rng: Random, text: str, num_edits: int) -> str:
    tokens = text.split()
    for _ in range(num_edits):
        tokens[rng.randrange(len(tokens))] = generate_text(rng, 1)
    return " ".join(tokens)


def brute_force_clusters(texts: list[str]) -> list[tuple]:
    shingles = [
        {tuple(tokens[start : start + 5]) for start in range(max(len(tokens) - 4, 1))}
        - {()}
        for tokens in map(words, texts)
    ]
    labels = list(range(len(texts)))
    for a, b in combinations(range(len(texts)), 2):
        if (
            labels[a] != labels[b]
            and shingles[a]
            and 100 * len(shingles[a] & shingles[b])
            >= 80 * len(shingles[a] | shingles[b])
        ):
            low, high = sorted((labels[a], labels[b]))
            labels = [low if label == high else label for label in labels]
    return [
        (doc_id, len(shingles[doc_id]), label, doc_id == label)
        for doc_id, label in enumerate(labels)
    ]


def generate_edge_cases(rng: Random) -> list[str]:
    """Generate edited copies and shared passages around the threshold, an edit chain, and an exactly 80% similar pair."""
    original = generate_text(rng, 140)
    passage = generate_text(rng, 90)
    edit_chain = [generate_text(rng, 150)]
    for _ in range(15):
        edit_chain.append(apply_random_edits(rng, edit_chain[-1], 3))
    unique_words = [f"w{index}" for index in range(105)]
    texts = [
        *(apply_random_edits(rng, original, rng.randint(1, 4)) for _ in range(120)),
        *(f"{passage} {generate_text(rng, rng.randint(8, 25))}" for _ in range(120)),
        *edit_chain,
        *[edit_chain[0].upper()] * 30,
        *(" ".join(unique_words[:length]) for length in (104, 84, 67)),
        *(generate_text(rng, rng.randint(0, 40)) for _ in range(30)),
    ]
    return rng.sample(texts, len(texts))


@pytest.mark.parametrize(("seed", "leaf_size"), [(1, 8), (2, 2)])
def test_clusters_match_brute_force(spark, seed, leaf_size):
    texts = generate_edge_cases(Random(seed))
    clusters_df = find_near_duplicates(
        documents(spark, enumerate(texts)).repartition(3),
        forest=LshForest(leaf_size=leaf_size),
    )
    assert rows(clusters_df) == brute_force_clusters(texts)


def test_clusters_match_brute_force_without_broadcast(spark, small_slices):
    texts = generate_edge_cases(Random(3))[:120]
    assert rows(
        find_near_duplicates(documents(spark, enumerate(texts)))
    ) == brute_force_clusters(texts)


def test_large_groups_need_few_comparisons_per_document(spark, monkeypatch):
    pair_counts = []
    original_confirmed = operator._confirmed

    def count_and_confirm_pairs(pairs, similarity):
        pair_counts.append(pairs.count())
        return original_confirmed(pairs, similarity)

    monkeypatch.setattr(operator, "_confirmed", count_and_confirm_pairs)
    rng = Random(4)
    original = generate_text(rng, 200)
    passage = generate_text(rng, 140)
    texts = [apply_random_edits(rng, original, 1) for _ in range(1_500)] + [
        f"{passage} {generate_text(rng, 30)}" for _ in range(1_500)
    ]
    assert (
        find_near_duplicates(documents(spark, enumerate(texts))).where("kept").count()
        == 1_501
    )
    assert sum(pair_counts) < 3 * len(texts)


def test_nodes_sharing_a_root_are_paired_or_both_flagged_as_overflow(spark):
    session, rng = spark.newSession(), Random(5)
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    signatures = [
        [1_000 * tree + rng.randrange(80) for tree in range(3)] for _ in range(150)
    ]
    nodes_df = make_df(
        session,
        "node bigint, size bigint, signature array<bigint>",
        zip(range(150), [9] * 150, signatures),
    )
    candidate_pairs = {
        (a, b)
        for a, b, _ in rows(LshForest(trees=3, leaf_size=4).neighbours(nodes_df, 80))
    }
    shared_root_pairs = {
        (a, b)
        for a, b in combinations(range(150), 2)
        if set(signatures[a]) & set(signatures[b])
    }
    overflow_nodes = {a for a, b in candidate_pairs if a == b}
    assert {(a, b) for a, b in candidate_pairs if a < b} < shared_root_pairs
    assert all({a, b} <= overflow_nodes for a, b in shared_root_pairs - candidate_pairs)
    assert len(overflow_nodes) < 100


def test_deduplication_keeps_one_row_per_cluster_and_preserves_columns(spark):
    records = [
        (3, "a b"),
        (3, "a b"),
        (4, "A  B"),
        (5, None),
        (6, None),
        (7, "c"),
        (7, "d"),
        *[(None, "a b")] * 2,
    ]
    docs = documents(spark, records)
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert rows(deduplicated_df.select("doc_id", "kept")) == [
        (doc_id, "theirs") for doc_id in (None, None, 3, 5, 6, 7)
    ]
