"""Tests for single-batch and incremental removal of repeated lines."""

import pytest

from carelake.llm.line_runs import LineRunStore
from carelake.llm.repeated_lines import clean_batch, drop_repeated_lines
from tests.compare import rows
from tests.llm.corpora import documents


@pytest.mark.parametrize("batches", [1, 5])
def test_line_is_counted_once_per_document(spark, any_slices, batches):
    boilerplate_records = [(n, f"Menu \nown {n}\n\n\tMENU") for n in range(20)]
    docs = documents(
        spark,
        [
            *boilerplate_records,
            (None, "menu"),
            (30, None),
            (31, "often\n" * 9),
            *[(32, "resent")] * 4,
        ],
    )
    cleaned_df = drop_repeated_lines(
        docs.withColumn("n_lines", docs.text),
        min_documents=3,
        batches=batches,
        fanout=2,
    )
    assert rows(cleaned_df.select("line", "lines", "hash").distinct()) == [
        ("theirs",) * 3
    ]
    assert rows(cleaned_df.select("doc_id", "text", "n_lines", "n_dropped")) == [
        (None, "", 1, 1),
        *((n, f"own {n}\n", 4, 2) for n in range(20)),
        (30, "", 1, 0),
        (31, "often\n" * 9, 10, 0),
        *[(32, "resent", 1, 0)] * 4,
    ]


def test_line_counts_persist_across_batches_restarts_and_compactions(spark, tmp_path):
    def process_batch(batch_id: int) -> str:
        store = LineRunStore(spark, str(tmp_path), min_documents=3, fanout=2)
        return (
            clean_batch(
                store,
                batch_id,
                documents(spark, [(batch_id, f"footer\nnews {batch_id}")]),
            )
            .first()
            .text
        )

    cleaned_texts = [process_batch(batch_id) for batch_id in (0, 1, 1, 2, 3, 4)]
    assert cleaned_texts == [
        "footer\nnews 0",
        "footer\nnews 1",
        "footer\nnews 1",
        "news 2",
        "news 3",
        "news 4",
    ]
    store = LineRunStore(spark, str(tmp_path), min_documents=3, fanout=2)
    assert store.live_runs() == [(0, 4), (4, 1)]
    assert len(store.retired_folders()) == 6
    assert spark.read.parquet(f"{tmp_path}/run-4-1").count() == 1
    with pytest.raises(ValueError, match="before batch 5"):
        process_batch(6)
