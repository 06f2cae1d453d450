"""Tests for the language model on held-out text, and for its unigram baseline against a Python reference."""

import math
import re
import time
import tracemalloc
import zlib
from collections import Counter
from collections.abc import Iterator
from dataclasses import replace
from itertools import product
from pathlib import Path
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame, PandasCogroupedOps

from carelake.llm import context_mixing, context_odds, context_runs, context_table
from carelake.llm.context_mixing import (
    CellCounts,
    Mixer,
    SegmentBatch,
    iter_segment_batches,
)
from carelake.llm.language_model import LanguageModel
from carelake.llm.queries import language_model_scores
from carelake.llm.texts import TextBuffer
from tests.compare import rows
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, generate_text, words
from tests.tables import read_records


def reference_unigram_scores(
    train_texts: list[str | None], texts: list[str | None]
) -> list[tuple]:
    counts = Counter(token for text in train_texts for token in [*words(text), None])
    smoothed_total = counts.total() + 0.1 * (len(counts) + 1)
    counts_per_text = (
        [counts[token] for token in [*words(text), None]] for text in texts
    )
    return [
        (
            len(token_counts),
            sum(map(bool, token_counts)),
            pytest.approx(
                sum(
                    math.log10((count + 0.1) / smoothed_total) for count in token_counts
                )
            ),
        )
        for token_counts in counts_per_text
    ]


def split_into_pieces(texts: list[str | None]) -> list[SegmentBatch]:
    return list(
        iter_segment_batches(TextBuffer.of(pa.array(texts, pa.string())).lowered())
    )


@pytest.fixture(scope="module")
def small_model():
    (batch,) = split_into_pieces([generate_text(Random(1), 20_000)])
    counts = CellCounts.of(batch.cells())
    return (
        Mixer.untrained().after_reading(batch, counts.predictor(leave_one_out=True)),
        counts.predictor(),
    )


def test_segment_batches_cover_every_word():
    actual = b"".join(
        batch.data[batch.real].tobytes() for batch in split_into_pieces(EDGE_CASE_TEXTS)
    )
    assert actual.decode() == "".join(
        " ".join(words(text)) + "\n" for text in EDGE_CASE_TEXTS
    )


@pytest.mark.parametrize("length", [1, 700])
def test_next_byte_probabilities_sum_to_one(small_model, length):
    mixer, *predictors = small_model
    prefix = generate_text(Random(2), 200).encode()[:length]

    def bit_cost(text: bytes) -> float:
        data = np.frombuffer(text.ljust(1024, b"\n"), np.uint8)
        valid_mask = np.arange(1024) < len(text)
        return mixer.bits(
            SegmentBatch(
                data, valid_mask, np.array([len(text)]), np.array([0, 4]), np.array([0])
            ),
            *predictors,
        )[0]

    assert sum(
        2 ** (bit_cost(prefix) - bit_cost(prefix + bytes([byte])))
        for byte in range(256)
    ) == pytest.approx(1, abs=1e-4)


def test_mixer_adapts_to_out_of_distribution_text(small_model):
    mixer, *predictors = small_model
    short_cost, long_cost = (
        mixer.bits(split_into_pieces(["hat nor sea gin " * repeats])[0], *predictors)[0]
        / repeats
        for repeats in (15, 900)
    )
    assert long_cost < 0.8 * short_cost


def test_scores_reflect_training_counts_and_are_independent_of_other_rows(
    spark, any_slices
):
    train_texts = [
        *EDGE_CASE_TEXTS[:-1],
        *["the cat sat on the mat"] * 30,
        generate_text(Random(3), 300),
    ]
    texts = ["the cat sat on the mat", "mat the on sat cat the", *EDGE_CASE_TEXTS]
    model = LanguageModel.fit(
        documents(spark, ((None, text) for text in train_texts)), max_common_tokens=8
    )
    docs = documents(spark, enumerate(texts))
    scored_df = model.score(docs)
    assert [
        row[1:]
        for row in rows(scored_df.select("doc_id", "n_tokens", "n_known", "base_score"))
    ] == reference_unigram_scores(train_texts, texts)
    scores = rows(scored_df.select("doc_id", "score"))
    assert 0 > scores[0][1] > scores[1][1]
    assert rows(
        model.score(docs.union(docs).repartition(3)).select("doc_id", "score")
    ) == sorted(scores * 2)


@pytest.mark.parametrize("leave_one_out", [False, True])
def test_log_odds_match_reference_counts(leave_one_out):
    def extract_bit_contexts(text: str) -> list[tuple]:
        data = f"{text}\n".encode()
        contexts_by_kind = [[], [], [], []]
        for position, byte in enumerate(data):
            history = b"\n" * 4 + data[:position]
            prefix_words = tuple(data[:position].split(b" "))
            for kind, context in enumerate(
                [history[-2:], history[-4:], prefix_words[-1:], prefix_words[-2:]]
            ):
                contexts_by_kind[kind] += [
                    (kind, context, (256 + byte) >> shift) for shift in range(7, -1, -1)
                ]
        return sum(contexts_by_kind, [])

    train_text = generate_text(Random(4), 600)
    held_out_text = generate_text(Random(5), 200)
    counts = Counter(extract_bit_contexts(train_text))
    expected_odds = [
        (max(counts[kind, context, bits] - leave_one_out, 0) + 0.4)
        / (counts[kind, context, bits ^ 1] + 0.4)
        for kind, context, bits in extract_bit_contexts(held_out_text)
    ]
    predict = CellCounts.of(split_into_pieces([train_text])[0].cells()).predictor(
        leave_one_out
    )
    actual = predict(split_into_pieces([held_out_text])[0].cells()).view(np.int8)
    assert (
        actual.tolist() == np.rint(16 * np.log(expected_odds)).clip(-127, 127).tolist()
    )


def test_unseen_contexts_get_no_counts_from_large_corpus(spark):
    # Synthetic random letters give about a million distinct contexts.
    rng = Random(6)
    train_texts = [
        "".join(rng.choices("abcdefghijklmnopqrstuvwxyz   ", k=10_000))
        for _ in range(60)
    ]
    model = replace(
        LanguageModel.fit(documents(spark, enumerate(train_texts))),
        mixer=Mixer.untrained(),
    )
    digits = "".join(rng.choices("0123456789", k=200))
    short_row, long_row = rows(
        model.score(documents(spark, enumerate([digits[:100], digits]))).select(
            "doc_id", "score"
        )
    )
    assert short_row[1] - long_row[1] == pytest.approx(800 * math.log10(2))


def test_scores_from_joined_counts_match_in_memory_counts(spark):
    train_texts = [generate_text(Random(seed), 400) for seed in range(20)]
    texts = [train_texts[0], generate_text(Random(99), 400), *EDGE_CASE_TEXTS]
    model = LanguageModel.fit(
        documents(spark, enumerate(train_texts)).repartition(3), max_common_cells=500
    )
    counts = CellCounts.sum(
        [CellCounts.of(batch.cells()) for batch in split_into_pieces(train_texts)]
    )
    assert (
        0
        < np.count_nonzero(counts.times >= model.contexts.common_from)
        <= 500
        < len(counts.cells)
    )
    expected_bits = [
        sum(
            model.mixer.bits(batch, counts.predictor()).sum()
            for batch in split_into_pieces([text])
        )
        for text in texts
    ]
    actual = rows(
        model.score(documents(spark, enumerate(texts))).select("doc_id", "score")
    )
    assert [-score / math.log10(2) for _, score in actual] == pytest.approx(
        expected_bits, rel=1e-9
    )


@pytest.mark.parametrize("leave_one_out", [False, True])
def test_joined_odds_are_exact_for_shared_prefixes_and_split_words(
    spark, leave_one_out
):
    # The synthetic words share long prefixes, contain null bytes, or are split at a segment boundary.
    def generate_shared_prefix_text(rng: Random) -> str:
        prefixes = ["", "a", "abcde", "abcdeabcdeabcdea", "\0\0\0\0\0\0", "é" * 9]
        return " ".join(
            rng.choice(prefixes) + "".join(rng.choices("ac\0ÿ", k=rng.randrange(5)))
            for _ in range(3_000)
        )

    def build_odds_table(
        chunk: pa.Table, batches_with_odds: Iterator[tuple[SegmentBatch, np.ndarray]]
    ) -> pa.Table:
        cells, odds = zip(
            *(
                (batch.cells(), odds[:, batch.real].ravel())
                for batch, odds in batches_with_odds
            ),
            strict=True,
        )
        return pa.table(
            {
                "cell": np.concatenate(cells).view(np.int64),
                "odds": np.concatenate(odds).view(np.int64),
            }
        )

    train_texts = [
        *(generate_shared_prefix_text(Random(seed)) for seed in range(6)),
        "x" * 15_990 + " onlycuthere",
        "solitary",
        "z " * 3_000,
    ]
    texts = [
        *train_texts,
        generate_shared_prefix_text(Random(99)),
        "onlycuthere solitude solitary! solit",
    ]
    table = context_table.ContextTable.of(
        documents(spark, enumerate(train_texts)), max_common=0
    )
    docs = documents(spark, enumerate(texts)).select("text")
    actual = table.read(
        docs, build_odds_table, "cell long, odds long", leave_one_out
    ).toArrow()
    cells, odds = (column.to_numpy().view(np.uint64) for column in actual.columns)
    counts = CellCounts.sum(
        [CellCounts.of(batch.cells()) for batch in split_into_pieces(train_texts)]
    )
    assert len(cells) == sum(len(batch.cells()) for batch in split_into_pieces(texts))
    assert np.array_equal(odds, counts.predictor(leave_one_out)(cells))


def test_join_output_is_compact_for_words_with_unique_prefixes(spark, monkeypatch):
    # Synthetic random letters keep any two words from sharing a long prefix.
    train_texts = [
        " ".join("".join(rng.choices("abcd", k=200)) for _ in range(50))
        for rng in map(Random, range(20))
    ]
    docs = documents(spark, enumerate(train_texts)).select("text")
    output_sizes = []
    original_apply = PandasCogroupedOps.applyInArrow

    def apply_and_record_size(*args) -> DataFrame:
        joined_df = original_apply(*args)
        output_sizes.append(joined_df.toArrow().nbytes)
        return joined_df

    monkeypatch.setattr(PandasCogroupedOps, "applyInArrow", apply_and_record_size)
    table = context_table.ContextTable.of(docs, max_common=5_000)
    table.read(docs, lambda chunk, _: chunk.select(["copies"]), "copies long")
    assert 0 < output_sizes[0] < 3 * sum(map(len, train_texts))


def test_scoring_leaves_no_temp_files_for_common_cells(spark):
    temp_dir = Path(spark.sparkContext._temp_dir)
    docs = documents(spark, [(1, generate_text(Random(9), 200))])
    files_before = set(temp_dir.iterdir())
    scored_df = LanguageModel.fit(docs).score(docs)
    assert (set(temp_dir.iterdir()) - files_before, scored_df.count()) == (set(), 1)


def test_scoring_leaves_no_temp_files_for_large_vocabulary(spark):
    # A synthetic sequence of numbers gives many distinct words.
    docs = documents(spark, [(1, " ".join(map(str, range(100_000))))])
    temp_dir = Path(spark.sparkContext._temp_dir)
    files_before = set(temp_dir.iterdir())
    scored_df = LanguageModel.fit(docs).score(docs)
    assert (
        set(temp_dir.iterdir()) - files_before,
        rows(scored_df.select("n_known")),
    ) == (set(), [(100_001,)])


@pytest.mark.parametrize("leave_one_out", [False, True])
def test_shared_branch_points_are_computed_once(monkeypatch, leave_one_out):
    # Synthetic vocabulary: all 256 four-letter words over a-d, with counts from 1 to 256.
    letters = np.array(list(product(b"abcd", repeat=4)), np.uint8)
    train_tails = context_runs.Tails(
        letters[:, 0].astype(np.uint64), np.full(256, 3), letters[:, 1:].ravel()
    )
    original_highest_bits = context_odds._highest_bits

    def compute_deltas_and_count_branches(copies: int) -> tuple[list[int], int]:
        branch_keys = []
        query_tails = context_runs.Tails.joined([train_tails] * copies)
        monkeypatch.setattr(
            context_odds,
            "_highest_bits",
            lambda keys: branch_keys.extend(keys) or original_highest_bits(keys),
        )
        return context_odds.compute_odds_deltas(
            query_tails, train_tails, np.arange(1, 257), leave_one_out
        ).tolist(), len(branch_keys)

    deltas, branch_count = compute_deltas_and_count_branches(1)
    assert (branch_count, compute_deltas_and_count_branches(20)) == (
        255,
        (deltas * 20, 255),
    )


def test_training_peak_memory_is_bounded():
    batch = split_into_pieces([generate_text(Random(10), 80_000)])[0]
    odds = batch.odds(np.zeros_like)
    mixer = Mixer.untrained()
    tracemalloc.start()
    try:
        mixer = mixer.after_reading(batch, odds)
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert mixer.outcomes.sum() == 8 * batch.lengths.sum()
    assert peak_bytes < 24 * len(batch.data)


def test_single_stream_blocks_are_batched_without_changing_training_result(monkeypatch):
    (batch,) = split_into_pieces([generate_text(Random(7), 5_000)])
    blocks = batch.block_bounds[-1:]
    predict = CellCounts.of(batch.cells()).predictor(leave_one_out=True)
    assert (
        len(list(context_mixing._iter_block_batches(np.array([0]), blocks)))
        < blocks[0] / 10
    )
    batched_mixer = Mixer.untrained().after_reading(batch, predict)
    monkeypatch.setattr(context_mixing, "_BLOCKS_PER_STEP", 1)
    unbatched_mixer = Mixer.untrained().after_reading(batch, predict)
    assert np.array_equal(batched_mixer.weights, unbatched_mixer.weights)
    assert np.array_equal(batched_mixer.outcomes, unbatched_mixer.outcomes)


@pytest.mark.parametrize("size", [0, 1, 2, 5_000])
def test_cell_index_finds_exactly_the_indexed_cells(size):
    cells = np.unique(
        np.append(
            split_into_pieces([generate_text(Random(8), 3_000)])[0].cells(),
            np.array([0, 2**64 - 1], np.uint64),
        )
    )
    cells = np.random.default_rng(0).permutation(cells)
    ranks = context_runs.CellIndex.of(cells[:size]).ranks(cells)
    assert (sorted(ranks[:size]), set(ranks[size:])) == (list(range(size)), {-1})


def test_context_table_disk_usage_is_bounded_by_corpus_size(
    spark, tmp_path, monkeypatch
):
    # Synthetic random letters make repeated word bigrams rare.
    train_texts = [
        " ".join("".join(rng.choices("abcd", k=7)) for _ in range(2_000))
        for rng in map(Random, range(40))
    ]
    monkeypatch.setattr("carelake.workspace.shared_folder", lambda _: str(tmp_path))
    context_table.ContextTable.of(
        documents(spark, enumerate(train_texts)), max_common=5_000
    )
    assert (
        0
        < sum(file.stat().st_size for file in tmp_path.rglob("*.parquet"))
        < 2.5 * sum(map(len, train_texts))
    )


def test_multi_pass_read_preserves_scores_and_cleans_up_shuffles_and_tables(
    spark, monkeypatch
):
    def list_shuffle_files() -> set[Path]:
        local_dirs = (
            spark.sparkContext._jsc.sc()
            .env()
            .blockManager()
            .diskBlockManager()
            .localDirsString()
        )
        return {
            file
            for local_dir in local_dirs
            for file in Path(local_dir).rglob("shuffle_*.data")
        }

    docs = documents(
        spark, ((seed, generate_text(Random(seed), 200)) for seed in range(30))
    )
    single_pass_scores = rows(LanguageModel.fit(docs).score(docs))
    monkeypatch.setattr(context_table, "_TEXT_BYTES_PER_PASS", 1_000)
    files_before = list_shuffle_files()
    tables_before = spark.catalog.listTables()
    model = LanguageModel.fit(docs, max_common_cells=0)
    deadline = time.monotonic() + 10
    while list_shuffle_files() - files_before and time.monotonic() < deadline:
        time.sleep(0.1)
    assert (list_shuffle_files() - files_before, spark.catalog.listTables()) == (
        set(),
        tables_before,
    )
    assert rows(model.score(docs)) == single_pass_scores


@pytest.mark.parametrize(("times", "text_shuffles"), [(1, 1), (3, 2)])
def test_deduplication_adds_shuffle_only_when_most_text_is_duplicated(
    spark, monkeypatch, times, text_shuffles
):
    edge_cases = [
        (None, None),
        (None, None),
        (None, ""),
        (1, None),
        (1, "a"),
        (1, "a"),
        (1, "A"),
        (2, "a"),
        (None, "a"),
    ]
    records = [*enumerate(EDGE_CASE_TEXTS), *edge_cases] * times
    plans = []
    original_stored = context_table.stored

    def store_and_record_plan(df: DataFrame) -> DataFrame:
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return original_stored(df)

    monkeypatch.setattr(context_table, "stored", store_and_record_plan)
    docs = documents(spark, records).select("doc_id", "text").repartition(3)
    table = context_table.ContextTable.of(docs, max_common=0)
    columns = ["doc_id", "text", "copies"]
    result_df = table.read(
        docs,
        lambda chunk, _: chunk.select(columns),
        "doc_id long, text string, copies long",
    )
    assert Counter(rows(result_df)) == Counter(
        (*record, copies) for record, copies in Counter(records).items()
    )

    shuffle_keys = {
        re.sub(r"#\w+", "", key)
        for key in re.findall(r"Exchange hashpartitioning\((.*), \d+\)", plans[0])
    }
    assert len(shuffle_keys - {"bucket"}) == text_shuffles
    assert ("HashAggregate" in plans[0]) == (text_shuffles == 2)


def test_hot_text_is_emitted_once_per_task():
    # Each synthetic batch has 2 MB of distinct texts, followed by duplicates of one hot text.
    texts = [
        [*(f"{batch_id} {n}".ljust(1_000) for n in range(2_000)), *["hot"] * 500]
        for batch_id in range(4)
    ]
    batches = [
        pa.record_batch({"text": batch_texts, "copies": [1] * len(batch_texts)})
        for batch_texts in texts
    ]
    emitted = pa.Table.from_batches(
        context_table._deduplicate_within_task([batches[0][:0], *batches])
    ).to_pydict()
    assert sorted(zip(emitted["text"], emitted["copies"], strict=True)) == sorted(
        Counter(sum(texts, [])).items()
    )


def test_deduplication_buffers_only_part_of_large_batch():
    batch = pa.record_batch(
        {"text": [str(n).ljust(1_000) for n in range(20_000)], "copies": [1] * 20_000}
    )
    baseline_bytes = pa.total_allocated_bytes()
    peak_bytes = max(
        pa.total_allocated_bytes() - baseline_bytes
        for _ in context_table._deduplicate_within_task([batch])
    )
    assert peak_bytes < batch.nbytes / 2


def test_mixer_trains_on_every_text_in_large_corpus(spark):
    train_texts = [
        " ".join(Random(seed).choices("abcdefgh", k=6_000)) for seed in range(200)
    ]
    model = LanguageModel.fit(documents(spark, enumerate(train_texts)))
    assert model.vocabulary.total > 1_200_000
    assert model.mixer.outcomes.sum() == 8 * sum(len(text) + 1 for text in train_texts)


def test_empty_training_set_gives_eight_bits_per_byte(spark):
    model = LanguageModel.fit(documents(spark, []))
    scored_df = model.score(documents(spark, [(None, "ab c")])).select(
        "doc_id", "bits_per_byte", "score", "base_score"
    )
    assert rows(scored_df) == [(None, 8, pytest.approx(-40 * math.log10(2)), 0)]


def test_held_out_documents_are_scored_but_excluded_from_training(spark, sample_dir):
    texts = dict(
        sorted(
            (row["doc_id"], row["text"])
            for row in read_records(sample_dir, "documents")
        )
    )
    train_texts = [
        text for doc_id, text in texts.items() if zlib.crc32(str(doc_id).encode()) % 10
    ]
    actual = language_model_scores(spark, sample_dir).orderBy("doc_id").collect()
    assert [
        (row.n_tokens, row.n_known, row.base_score) for row in actual
    ] == reference_unigram_scores(train_texts, texts.values())
    assert {row.train_tokens for row in actual} == {
        sum(row.n_tokens for row in actual if not row.held_out)
    }
    train_median, held_out_median = (
        np.median([row.bits_per_byte for row in actual if row.held_out == is_held_out])
        for is_held_out in (0, 1)
    )
    assert train_median < held_out_median < 2.6
