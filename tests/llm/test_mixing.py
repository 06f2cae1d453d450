"""Tests for data mixing against Python references for budget redistribution and weighted sampling."""

import math
from collections import Counter
from random import Random

import pytest
from pyspark.sql import functions as F

from carelake.llm.mixing import DataMixture, weights_by_position, weights_by_name
from carelake.llm.queries import source_mix
from tests.compare import rows
from tests.llm.corpora import generate_text, with_conflicting_columns, words
from tests.tables import make_df, read_records

COLUMNS = "doc_id bigint, source string, text string, worth double"


def reference_redistributed_targets(source_sizes: Counter) -> dict:
    sorted_sources = sorted(source_sizes, key=lambda name: (name is None, name or ""))
    weights, capped = {
        name: (5, 2, 1)[position % 3] for position, name in enumerate(sorted_sources)
    }, {}
    while True:
        uncapped = {
            name: weight for name, weight in weights.items() if name not in capped
        }
        budget_per_weight = (1.5 * source_sizes.total() - sum(capped.values())) / sum(
            uncapped.values()
        )
        newly_capped = {
            name: 2 * source_sizes[name]
            for name, weight in uncapped.items()
            if budget_per_weight * weight > 2 * source_sizes[name]
        }
        if not newly_capped:
            return capped | {
                name: budget_per_weight * weight for name, weight in uncapped.items()
            }
        capped |= newly_capped


@pytest.mark.parametrize("tables", ["sample_dir", "odd_corpus"])
def test_sampled_source_sizes_are_within_half_a_document_of_targets(
    spark, request, tables, any_slices
):
    data_dir = request.getfixturevalue(tables)
    docs = {
        row["doc_id"]: (row["source"], len(words(row["text"])))
        for row in read_records(data_dir, "documents")
    }
    source_sizes, sampled_sizes = Counter(), Counter()
    for source, size in docs.values():
        source_sizes[source] += size
    targets = reference_redistributed_targets(source_sizes)
    actual = source_mix(spark, data_dir).collect()
    assert {row.doc_id: (row.source, row.size) for row in actual} == docs
    for row in actual:
        assert (row.source_size, row.target) == (
            source_sizes[row.source],
            pytest.approx(targets[row.source]),
        )
        assert row.taken in (0, row.size, 2 * row.size)
        sampled_sizes[row.source] += row.taken
    for source, target in targets.items():
        assert (
            abs(sampled_sizes[source] - target)
            <= max(size for name, size in docs.values() if name == source) / 2
        )


def test_partial_epoch_selects_lowest_sampling_keys(spark):
    rng = Random(1)
    records = [
        (n, "web", generate_text(rng, rng.randint(1, 30)), rng.choice([1.0, 8.0]))
        for n in range(900)
    ]
    docs = make_df(spark, COLUMNS, records)
    mixture = DataMixture(
        docs.repartition(5),
        weights_by_position([1]),
        budget_ratio=2.3,
        max_epochs=4,
        quality=F.col("worth"),
        seed=7,
    )
    copies = dict(rows(mixture.report().select("doc_id", "copies")))

    hashes = dict(rows(docs.select("doc_id", F.xxhash64(F.lit(7), "doc_id", "text"))))
    remaining_budget = 0.3 * sum(len(words(row[2])) for row in records)
    for doc_id, _, text, _ in sorted(
        records, key=lambda row: -math.log(hashes[row[0]] % 2**64 / 2**64) / row[3]
    ):
        assert copies[doc_id] == 2 + (len(words(text)) / 2 < remaining_budget)
        remaining_budget -= len(words(text))
    extra_copies_by_quality = Counter(
        quality for doc_id, _, _, quality in records if copies[doc_id] == 3
    )
    assert extra_copies_by_quality[8] > 4 * extra_copies_by_quality[1]
    assert Counter(row.doc_id for row in mixture.documents().collect()) == copies


def test_handles_edge_case_rows_and_preserves_extra_columns(spark):
    records = [(1, "a", "x y", None)] * 2 + [
        (None, "a", None, float("nan")),
        (2, "b", "x", -1.0),
        (3, None, "x", 0.0),
    ]
    docs = with_conflicting_columns(make_df(spark, COLUMNS, records))
    mixed_df = DataMixture(
        docs, weights_by_name({"a": 1}), quality=F.col("worth")
    ).documents()
    assert mixed_df.columns == docs.columns
    assert (
        rows(mixed_df.select("doc_id", "key"))
        == [(None, "theirs")] * 2 + [(1, "theirs")] * 4
    )
