"""Test similarity searches against brute-force pairwise comparison."""

import string
from collections import defaultdict
from itertools import combinations
from random import Random

import pytest
from pyspark.sql import functions as F

from carelake.marts.diagnoses import similar_patients
from carelake.operators import similarity
from carelake.operators.frames import union_by_name
from carelake.operators.similarity import find_similar_texts, find_nearest_sets
from carelake.operators.skew import many_to_many_join
from tests.compare import rows
from tests.tables import make_df, read_records


def edit_distance(left: str, right: str) -> int:
    costs = list(range(len(right) + 1))
    for i, left_char in enumerate(left, 1):
        prev_costs, costs = costs, [i]
        for j, right_char in enumerate(right):
            costs.append(
                min(
                    prev_costs[j] + (left_char != right_char),
                    prev_costs[j + 1] + 1,
                    costs[-1] + 1,
                )
            )
    return costs[-1]


def jaccard(left: set, right: set) -> float:
    return len(left & right) / len(left | right)


def validate_and_score_neighbours(results: list[tuple], sets: dict[str, set]) -> float:
    """Validate neighbour scores and ranks, and return total similarity as a fraction of the exact top-5 total."""
    neighbours = defaultdict(list)
    for set_id, neighbour_id, rank, score in results:
        assert set_id != neighbour_id
        assert 0 < score == pytest.approx(jaccard(sets[set_id], sets[neighbour_id]))
        neighbours[set_id].append((-score, neighbour_id, rank))
    for matches in neighbours.values():
        assert [rank for _, _, rank in sorted(matches)] == [1, 2, 3, 4, 5][
            : len({row[1] for row in matches})
        ]
    top_scores = (
        sorted(
            jaccard(sets[set_id], sets[other_id])
            for other_id in sets
            if other_id != set_id
        )[-5:]
        for set_id in sets
    )
    return sum(row[3] for row in results) / sum(map(sum, top_scores))


def search(spark, sets: dict[str, set]) -> list[tuple]:
    records = [(set_id, sorted(items)) for set_id, items in sets.items()]
    return rows(
        find_nearest_sets(make_df(spark, "owner string, items array<int>", records), 5)
    )


@pytest.mark.parametrize("texts_per_signature", [1, 32])
def test_find_similar_texts_returns_every_pair_within_two_edits(
    spark, monkeypatch, texts_per_signature
):
    monkeypatch.setattr(similarity, "_TEXTS_PER_SIGNATURE", texts_per_signature)
    rng, alphabet = Random(1), "abc😀"

    def add_typos(text: str) -> str:
        for _ in range(rng.randint(0, 2)):
            position = rng.randint(0, len(text))
            text = (
                text[:position]
                + rng.choice(["", *alphabet])
                + text[position + rng.randint(0, 1) :]
            )
        return text

    base_texts = ["".join(rng.choices(alphabet, k=length)) for length in range(16)]
    records = [
        (rng.choice("xxy"), add_typos(rng.choice(base_texts)), index % 250)
        for index in range(280)
    ]
    expected = {}
    for (block, text, record_id), (other_block, other_text, other_id) in combinations(
        records, 2
    ):
        if (
            block == other_block
            and record_id != other_id
            and abs(len(text) - len(other_text)) <= 2
        ):
            pair = min(record_id, other_id), max(record_id, other_id)
            expected[pair] = min(edit_distance(text, other_text), expected.get(pair, 3))

    result_df = find_similar_texts(
        make_df(spark, "block string, name string, id int", records),
        ["block"],
        "name",
        "id",
    )
    assert rows(result_df) == sorted(
        (*pair, distance) for pair, distance in expected.items() if distance <= 2
    )


def test_long_common_prefix_does_not_cause_all_pairs_comparison(spark):
    rng = Random(4)
    names = [
        "unidentified patient " + "".join(rng.choices(string.ascii_lowercase, k=8))
        for _ in range(20_000)
    ]
    texts_df = make_df(spark, "block int, text string", [(1, name) for name in names])
    assert union_by_name(
        similarity._generate_candidate_pairs(texts_df, ["block"])
    ).count() < 300 * len(names)


def test_many_to_many_join_distributes_hot_key_across_partitions(spark):
    left_df, right_df = (
        spark.range(6_000).selectExpr("int(id < 5999) AS key", f"id AS {name}")
        for name in "ab"
    )
    partition_sizes = [
        size
        for _, size in rows(
            many_to_many_join(left_df, right_df, ["key"])
            .groupBy(F.spark_partition_id())
            .count()
        )
    ]
    assert max(partition_sizes) < sum(partition_sizes) / 2
    assert sum(partition_sizes) == 5_999**2 + 1


def test_find_nearest_sets_is_exact_for_small_sets_with_many_duplicates(
    spark, any_slices
):
    rng = Random(2)
    sets = {
        f"p{n}": (
            {1, 2, 3} if n % 3 == 0 else set(rng.sample(range(14), rng.randint(1, 6)))
        )
        for n in range(150)
    }
    sets["loner"] = {98, 99}
    assert validate_and_score_neighbours(search(spark, sets), sets) == pytest.approx(1)


def test_find_nearest_sets_is_near_optimal_for_large_sets(spark):
    rng = Random(3)
    weights = [1 / rank for rank in range(1, 81)]
    sets = {
        f"p{n}": set(rng.choices(range(80), weights, k=rng.randint(4, 18)))
        for n in range(600)
    }
    sets["everything"] = set(range(80))
    assert validate_and_score_neighbours(search(spark, sets), sets) >= 0.95


@pytest.mark.parametrize("tables", ["large_sample_dir", "awkward_dir"])
def test_similar_patients_is_near_optimal(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    codes_by_patient = defaultdict(set)
    for row in read_records(data_dir, "conditions"):
        if row["patient"] is not None and row["code"] is not None:
            codes_by_patient[row["patient"]].add(row["code"])
    eligible_patients = {
        patient: codes for patient, codes in codes_by_patient.items() if len(codes) >= 3
    }
    assert (
        validate_and_score_neighbours(
            rows(similar_patients(spark, data_dir)), eligible_patients
        )
        >= 0.95
    )
