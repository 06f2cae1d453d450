"""Tests for byte-level word hashing and shingling against a Python reference."""

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from carelake.llm.texts import TextBuffer, chunks, build_shingle_sets
from tests.llm.corpora import words

TEXTS = st.lists(
    st.none() | st.text("aAbé\0 \n\v\xa0", max_size=40) | st.text("ab", max_size=30),
    min_size=1,
)


def first_occurrence_indices(values: list) -> list[int]:
    return [values.index(value) for value in values]


@given(TEXTS)
@settings(deadline=None, database=None)
def test_word_hashes_are_equal_iff_words_are_equal(texts):
    hashes = (
        TextBuffer.of(pa.array(["cut off", *texts], pa.string())[1:])
        .lowered()
        .word_hashes()
    )
    assert hashes.sizes.tolist() == [len(words(text)) for text in texts]
    assert first_occurrence_indices(hashes.values.tolist()) == first_occurrence_indices(
        [word for text in texts for word in words(text)]
    )


@given(TEXTS, st.integers(1, 5))
@settings(deadline=None, database=None)
def test_shingles_are_distinct_and_do_not_cross_text_boundaries(texts, width):
    shingle_sets = build_shingle_sets(
        TextBuffer.of(pa.array(texts, pa.string())).lowered().word_hashes(), width
    )
    for size, tokens in zip(shingle_sets.sizes, map(words, texts), strict=True):
        assert size == len(
            {
                tuple(tokens[start : start + width])
                for start in range(max(len(tokens) - width + 1, 1))
            }
            - {()}
        )


def test_chunking_preserves_rows_and_order():
    texts = ["a" * 5_000, None, *["b" * 300] * 20, "c" * 5_000]
    text_chunks = [
        chunk["text"].to_pylist()
        for chunk in chunks([pa.record_batch({"text": texts})], 1_000)
    ]
    assert sum(text_chunks, []) == texts
    assert max(map(len, text_chunks)) <= 3
