"""Tests for exact deduplication, including hash collisions."""

import pytest

from carelake.llm.exact_duplicates import drop_exact_duplicates, find_exact_duplicates
from tests.compare import rows
from tests.llm.corpora import documents


@pytest.mark.parametrize("hash_bytes", [0, 1, 16])
def test_hash_collisions_do_not_cause_false_duplicates(spark, any_slices, hash_bytes):
    texts = [
        "copied often" if doc_id % 3 == 0 else f"text {doc_id % 100}"
        for doc_id in range(150)
    ]
    result_df = find_exact_duplicates(
        documents(spark, enumerate(texts)).repartition(4), hash_bytes=hash_bytes
    )
    assert rows(result_df.drop("digest")) == [
        (doc_id, texts.index(text), texts.count(text), doc_id == texts.index(text))
        for doc_id, text in enumerate(texts)
    ]


def test_handles_nulls_and_duplicate_rows(spark):
    records = [
        (None, "a"),
        (7, "a"),
        (None, "b"),
        (None, "b"),
        (2, None),
        (1, ""),
        (3, "c"),
        (3, "c"),
        (3, "d"),
    ]
    assert rows(find_exact_duplicates(documents(spark, records)).drop("digest")) == [
        *[(None, None, 2, True)] * 2,
        (None, 7, 2, False),
        (1, 1, 2, True),
        (2, 1, 2, False),
        (3, 3, 1, True),
        *[(3, 3, 2, True)] * 2,
        (7, 7, 2, True),
    ]


def test_drops_duplicates_and_preserves_input_columns(spark):
    deduplicated_df = drop_exact_duplicates(
        documents(spark, [(2, "a"), (1, "a"), (1, "a"), (3, None), (None, "a")])
    )
    assert rows(deduplicated_df.select("doc_id", "kept")) == [
        (None, "theirs"),
        (1, "theirs"),
        (3, "theirs"),
    ]
