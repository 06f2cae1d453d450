"""Tests for each stage of the corpus pipeline."""

from collections import Counter
from random import Random

import pytest

from carelake.llm.corpus import SCHEMAS
from carelake.workspace import stored
from corpus_pipeline import STAGES, run
from tests.llm.corpora import EDGE_CASE_TEXTS, with_conflicting_columns, words
from tests.tables import make_df, read_records


def collect_stage_outputs(spark, records: list[dict], data_dir: str) -> list[list]:
    docs = with_conflicting_columns(make_df(spark, SCHEMAS["documents"], records))
    stage_outputs = []
    input_dtypes = docs.dtypes
    for _, stage in STAGES:
        assert docs.dtypes == input_dtypes
        docs = stored(stage(spark, docs, data_dir))
        stage_outputs.append(docs.collect())
    return stage_outputs


def test_each_stage_processes_previous_stage_output(spark, sample_dir):
    records, rng = read_records(sample_dir, "documents"), Random(1)
    high_quality_ids = {
        row["doc_id"] for row in read_records(sample_dir, "labels") if row["quality"]
    }
    vocabulary = [
        word
        for row in records
        if row["doc_id"] in high_quality_ids
        for word in row["text"].split()
    ]
    generated_texts = [" ".join(rng.choices(vocabulary, k=300)) for _ in range(13)]
    # Inject synthetic spam, near duplicates and a boilerplate copyright notice.
    injected = {
        -1: "BUY!! NOW!! " * 90,
        -2: f"{generated_texts[0]} the end",
        -3: generated_texts[0],
    }
    injected |= {
        -10 - n: f"{generated_texts[n]}\nAll rights reserved." for n in range(1, 13)
    }
    records += [
        {"doc_id": doc_id, "text": text, "source": "planted"}
        for doc_id, text in injected.items()
    ]

    *stage_outputs, segments = collect_stage_outputs(spark, records, sample_dir)
    filtered, cleaned, deduplicated, mixed = (
        {row.doc_id: row.text for row in output} for output in stage_outputs
    )
    assert set(injected) - set(filtered) == {-1}
    assert len(high_quality_ids - set(filtered)) <= 1
    assert cleaned[-11] == generated_texts[1]
    assert all(row.n_chars == len(row.text) for row in stage_outputs[1])
    assert set(injected) - set(deduplicated) == {-1, -2}
    assert set(mixed) < set(deduplicated) < set(cleaned) <= set(filtered)
    mixed_word_count = sum(len(words(row.text)) for row in stage_outputs[3])
    assert mixed_word_count == pytest.approx(
        1.5 * sum(len(words(text)) for text in deduplicated.values()), rel=0.02
    )
    assert Counter(
        segment.doc_id for segment in segments if segment.start == 0
    ) == Counter(row.doc_id for row in stage_outputs[3])


def test_every_stage_handles_edge_case_and_duplicate_rows(spark, empty_corpus):
    records = [
        {"doc_id": doc_id, "text": text} for doc_id, text in enumerate(EDGE_CASE_TEXTS)
    ]
    stage_outputs = collect_stage_outputs(
        spark, [*records, *records[4:9], {}], empty_corpus
    )
    assert list(map(len, stage_outputs[:3])) == [22, 22, 15]


def test_empty_corpus_produces_empty_output(spark, empty_corpus):
    assert run(spark, empty_corpus).count() == 0
