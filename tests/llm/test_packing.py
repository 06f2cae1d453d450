"""Tests that sequence packing round-trips token IDs exactly and respects all sequence limits."""

import os
import zlib
from collections import defaultdict
from itertools import accumulate
from pathlib import Path
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from carelake.llm.packing import (
    SequenceLimits,
    pack_examples,
    pack_conversations,
    build_padded_sequences,
    place_by_dot_product,
    build_instruction_examples,
)
from carelake.llm.queries import packed_documents, packed_replies
from carelake.llm.tokens import Encoder, read_vocabulary
from tests.compare import rows
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, generate_text
from tests.tables import make_df, read_records


def make_reference_encoder(vocabulary: str):
    tokenizer = Tokenizer.from_str(vocabulary)
    tokenizer.encode_special_tokens = True
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.fixture(scope="module")
def ids_of():
    return make_reference_encoder(read_vocabulary())


def group_and_assert_contiguous(
    segments: list[dict], group_key: str, offset_key: str
) -> list[list[dict]]:
    """Group segments by key and assert that each group's offsets are contiguous from 0."""
    groups = defaultdict(list)
    for segment in sorted(segments, key=lambda segment: segment[offset_key]):
        groups[segment[group_key]].append(segment)
    for group in groups.values():
        assert [segment[offset_key] for segment in group] == [
            0,
            *accumulate(segment["length"] for segment in group[:-1]),
        ]
    return list(groups.values())


def loads(segments: list[dict]) -> np.ndarray:
    sequences = group_and_assert_contiguous(segments, "sequence_id", "offset")
    return np.array(
        [
            np.sum(
                [
                    (segment["length"], 1, segment["loss_tokens"])
                    for segment in sequence
                ],
                axis=0,
            )
            for sequence in sequences
        ]
    )


@pytest.mark.parametrize("file", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_token_ids_match_reference_tokenizer_for_any_whitespace(file):
    rng = Random(1)
    alphabet = [
        "a",
        "é",
        "’",
        "«",
        "7",
        "'s",
        ".",
        ",",
        *" " * 3,
        *"\n\t\x1c\x85\xa0   　",
    ]
    texts = [
        None,
        *("".join(rng.choices(alphabet, k=rng.randint(0, 12))) for _ in range(3_000)),
    ]
    vocabulary = read_vocabulary(str(Path(os.environ["TOKENIZER_DIR"], file)))
    actual = Encoder(vocabulary).encode(pa.array(texts))
    assert [ids.tolist() for ids in actual] == list(
        map(make_reference_encoder(vocabulary), texts)
    )


def test_edge_case_and_duplicate_rows_round_trip(spark, ids_of):
    records = [
        *enumerate(EDGE_CASE_TEXTS),
        (5, "one"),
        (5, "another text"),
        (None, "no id"),
    ]
    segments = (
        pack_examples(documents(spark, records).repartition(3)).toArrow().to_pylist()
    )
    assert (loads(segments) <= SequenceLimits()).all()
    reconstructed = [
        (
            str(group[0]["doc_id"]),
            np.frombuffer(
                b"".join(segment["ids"] for segment in group), "<u4"
            ).tolist(),
        )
        for group in group_and_assert_contiguous(segments, "example_id", "start")
    ]
    assert sorted(reconstructed) == sorted(
        (str(doc_id), [*ids_of(text), 1]) for doc_id, text in records
    )


def test_documents_are_packed_with_little_padding(spark, sample_dir, ids_of):
    segments = packed_documents(spark, sample_dir).toArrow().to_pylist()
    ids_by_doc = {
        row["doc_id"]: np.array([*ids_of(row["text"]), 1], "<u4")
        for row in read_records(sample_dir, "documents")
    }
    for group in group_and_assert_contiguous(segments, "doc_id", "start"):
        expected_ids = ids_by_doc.pop(group[0]["doc_id"])
        assert (
            len(expected_ids)
            == group[0]["doc_tokens"]
            == sum(segment["length"] for segment in group)
        )
        assert all(
            segment["ids_crc32"]
            == zlib.crc32(expected_ids[segment["start"] :][: segment["length"]])
            for segment in group
        )
    assert not ids_by_doc
    assert (
        0.99 * 2048
        < loads(segments)[:, 0].mean()
        <= loads(segments)[:, 0].max()
        <= 2048
    )


def test_packing_is_independent_of_row_order_within_partition(spark):
    rng = Random(3)
    records = [
        (index % 90, generate_text(rng, rng.randint(0, 900))) for index in range(100)
    ]
    forward_result, reversed_result = (
        rows(pack_examples(documents(spark, ordered_records).coalesce(1)))
        for ordered_records in (records, records[::-1])
    )
    assert forward_result == reversed_result


def test_each_limit_is_reached_and_none_exceeded(spark, ids_of):
    rng = Random(2)
    limits = SequenceLimits(tokens=120, segments=4, loss_tokens=60)
    records = [
        (
            n,
            *(
                generate_text(rng, rng.choice([0, 2, 9, max_words]))
                for max_words in (70, 40)
            ),
        )
        for n in range(300)
    ]
    examples_df = make_df(spark, "doc_id int, question string, text string", records)
    segments = (
        pack_examples(examples_df, limits, prompt="question").toArrow().to_pylist()
    )
    assert tuple(loads(segments).max(axis=0)) == limits
    for group in group_and_assert_contiguous(segments, "doc_id", "start"):
        _, question, answer = records[group[0]["doc_id"]]
        loss_mask = "".join(
            "-" * (segment["length"] - segment["loss_tokens"])
            + "+" * segment["loss_tokens"]
            for segment in group
        )
        assert loss_mask == "-" * len(ids_of(question)) + "+" * (
            len(ids_of(answer)) + 1
        )


def test_bin_packing_prefers_fit_to_remaining_capacity_over_length():
    # The first item uses no loss tokens, so the third fits the remaining capacity better than the longer second.
    demands = np.array([(70, 1, 0), (30, 1, 1), (29, 1, 29), (60, 1, 25)])
    bins, offsets = place_by_dot_product(
        demands, SequenceLimits(tokens=100, segments=4, loss_tokens=50)
    )
    assert bins[0] == bins[2] != bins[1] == bins[3]
    assert sorted(offsets[[1, 3]]) == [0, 60]


def test_sequences_are_padded_unless_their_length_is_a_power_of_two(spark, ids_of):
    packed_df = pack_examples(
        documents(spark, [(1, "a b c"), (2, "a b c d")]), SequenceLimits(8, 8, 8)
    )
    actual = rows(
        build_padded_sequences(packed_df, tokens=8, pad_id=9).select(
            "padding", "ids", "lengths"
        )
    )
    assert [
        (padding, np.frombuffer(ids, "<u4").tolist(), lengths)
        for padding, ids, lengths in actual
    ] == [
        (0, [*ids_of("a b c"), 1], [4]),
        (3, [*ids_of("a b c d"), 1, 9, 9, 9], [5]),
    ]


def test_instruction_examples_use_previous_turn_as_prompt(spark):
    # The chat turns are synthetic.
    reply = (1, 1, "assistant", "hello")
    turns = [
        (1, 0, "user", "hi"),
        reply,
        reply,
        (1, 2, None, None),
        (2, None, "assistant", None),
    ]
    examples_df = build_instruction_examples(
        make_df(spark, "conv_id bigint, turn bigint, role string, text string", turns)
    )
    assert rows(examples_df) == [(1, "hi", "hello"), (2, None, "")]


@pytest.mark.parametrize("tables", ["sample_dir", "odd_corpus"])
def test_packed_replies_respect_sequence_limits(spark, request, tables):
    segments = (
        packed_replies(spark, request.getfixturevalue(tables)).toArrow().to_pylist()
    )
    assert (loads(segments) <= (2048, 16, 1280)).all()


def test_packed_replies_include_every_turn(spark, sample_dir, ids_of):
    records = read_records(sample_dir, "conversations")
    ids_by_conversation = defaultdict(list)
    for conv_id, _, text, _ in sorted(
        {(row["conv_id"], row["turn"], row["text"], row["role"]) for row in records}
    ):
        ids_by_conversation[conv_id] += [*ids_of(text), 1]
    for group in group_and_assert_contiguous(
        packed_replies(spark, sample_dir).toArrow().to_pylist(), "doc_id", "start"
    ):
        expected_ids = np.array(ids_by_conversation.pop(group[0]["doc_id"]), "<u4")
        assert (
            len(expected_ids)
            == group[0]["doc_tokens"]
            == sum(segment["length"] for segment in group)
        )
        assert all(
            segment["ids_crc32"]
            == zlib.crc32(expected_ids[segment["start"] :][: segment["length"]])
            for segment in group
        )
    assert not ids_by_conversation


def test_conversations_round_trip_with_loss_on_assistant_turns(
    spark, ids_of, any_slices
):
    # The chat turns are synthetic.
    rng = Random(4)
    limits = SequenceLimits(tokens=500, segments=4, loss_tokens=200)
    roles = ["system", *["user", "assistant"] * 40, None]
    conversations = {
        1: [(role, generate_text(rng, 500)) for role in roles],
        2: [(role, "hi") for role in roles[:5]],
    }
    conversations[None] = [("assistant", None)]
    turns = [
        (conv_id, turn_index, *turn)
        for conv_id, conversation in conversations.items()
        for turn_index, turn in enumerate(conversation)
    ]
    turns_df = make_df(
        spark,
        "conv_id bigint, turn bigint, role string, text string",
        turns[::-1] + turns[:3],
    )
    packed_df = pack_conversations(turns_df, limits)
    segments = packed_df.toArrow().to_pylist()
    assert (loads(segments) <= limits).all()
    assert len({segment["example_id"] for segment in segments}) > len(conversations)
    for group in group_and_assert_contiguous(segments, "doc_id", "start"):
        conversation = conversations.pop(group[0]["doc_id"])
        ids, loss_mask = (
            b"".join(segment[column] for segment in group)
            for column in ("ids", "loss_mask")
        )
        expected = [
            (token, role == "assistant")
            for role, text in conversation
            for token in [*ids_of(text), 1]
        ]
        assert (
            list(zip(np.frombuffer(ids, "<u4").tolist(), loss_mask, strict=True))
            == expected
        )
        assert {segment["doc_tokens"] for segment in group} == {len(expected)}
        assert all(
            segment["loss_tokens"] == sum(segment["loss_mask"]) for segment in group
        )
    assert not conversations
    sequences = {
        row.sequence_id: row
        for row in build_padded_sequences(packed_df, tokens=500).collect()
    }
    for group in group_and_assert_contiguous(segments, "sequence_id", "offset"):
        sequence = sequences[group[0]["sequence_id"]]
        assert sequence.loss_mask == b"".join(
            segment["loss_mask"] for segment in group
        ) + bytes(sequence.padding)
