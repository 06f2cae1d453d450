"""Encode texts as token IDs using a pretrained tokenizer."""

from __future__ import annotations

import os
from itertools import batched, chain, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer, pre_tokenizers

from carelake.llm.texts import (
    RaggedArray,
    from_byte_buffer,
    lengths_to_offsets,
    to_byte_buffer,
    in_range,
    is_space,
)

_DEFAULT_TOKENIZER_FILE = "byte_bpe_50k.json"
_WORD_CACHE_SIZE = 600_000
_WORDS_PER_CALL = 500
_TOKEN_ID_DTYPE = np.dtype("<u4")


def read_vocabulary(path: str | None = None) -> str:
    """Read a ``tokenizers`` file. Defaults to the byte-level BPE tokenizer in ``$TOKENIZER_DIR``."""
    return Path(
        path or Path(os.environ["TOKENIZER_DIR"], _DEFAULT_TOKENIZER_FILE)
    ).read_text(encoding="utf-8")


class Encoder:
    """Caching tokenizer wrapper that produces identical IDs. Special tokens are encoded as plain text, null as empty.

    A byte-level tokenizer never merges a word with the whitespace or punctuation that follows it. Texts are
    therefore split at those boundaries and each distinct word is encoded only once, which is several times faster.
    Other tokenizers fall back to encoding whole texts.
    """

    def __init__(self, vocabulary: str):
        self._tokenizer = tokenizer = Tokenizer.from_str(vocabulary)
        tokenizer.encode_special_tokens = True
        tokenizer.no_truncation()
        tokenizer.no_padding()
        pre_tokenizer = tokenizer.pre_tokenizer
        self._by_word = (
            isinstance(pre_tokenizer, pre_tokenizers.ByteLevel)
            and pre_tokenizer.use_regex
            and not pre_tokenizer.add_prefix_space
            and tokenizer.normalizer is None
        )
        tokens = map(tokenizer.id_to_token, range(tokenizer.get_vocab_size()))
        self._token_bytes = np.array([len(token or "") for token in tokens])
        self._known: dict[bytes, bytes] = {}

    def encode(self, texts: pa.Array) -> RaggedArray:
        if not self._by_word:
            ids = [self._ids([text or ""]) for text in texts.to_pylist()]
            return RaggedArray(
                np.fromiter(chain.from_iterable(ids), _TOKEN_ID_DTYPE),
                lengths_to_offsets([*map(len, ids)]),
            )

        data, text_offsets = to_byte_buffer(texts)
        word_offsets = _find_word_boundaries(data, text_offsets)
        words = from_byte_buffer(data, word_offsets).dictionary_encode()
        distinct_words = words.dictionary.to_numpy(zero_copy_only=False)
        if len(self._known) > _WORD_CACHE_SIZE:
            self._known.clear()
        for uncached_words in batched(
            [word for word in distinct_words if word not in self._known],
            _WORDS_PER_CALL,
        ):
            self._learn(uncached_words)
        ids, id_offsets = to_byte_buffer(
            pa.array([self._known[word] for word in distinct_words], pa.binary()).take(
                words.indices
            )
        )
        return RaggedArray(
            ids.view(_TOKEN_ID_DTYPE),
            id_offsets[np.searchsorted(word_offsets, text_offsets)]
            // _TOKEN_ID_DTYPE.itemsize,
        )

    def _learn(self, words: tuple[bytes, ...]) -> None:
        """Encode ``words`` and cache their token IDs.

        Words with leading but no trailing whitespace can be joined into one text, as the tokenizer splits them again.
        """
        joinable, standalone = [], []
        for word in words:
            (
                joinable
                if word[:1].isspace() and 0x20 < word[-1] < 0x80
                else standalone
            ).append(word)
        words = (*joinable, *standalone)
        ids = np.array(
            self._ids([part.decode() for part in (b"".join(joinable), *standalone)]),
            _TOKEN_ID_DTYPE,
        )
        offsets = (
            np.searchsorted(
                lengths_to_offsets(self._token_bytes[ids]),
                lengths_to_offsets([*map(len, words)]),
            )
            * _TOKEN_ID_DTYPE.itemsize
        )
        id_bytes = ids.tobytes()
        self._known.update(
            zip(
                words,
                (id_bytes[start:stop] for start, stop in pairwise(offsets.tolist())),
                strict=True,
            )
        )

    def _ids(self, parts: list[str]) -> list[int]:
        return self._tokenizer.encode_batch_fast(
            [parts], is_pretokenized=True, add_special_tokens=False
        )[0].ids


def _find_word_boundaries(data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
    """Return the offsets of text boundaries, whitespace after non-whitespace, and periods or commas after a-z."""
    is_non_space = data > 0x20
    # Non-ASCII whitespace is a two-byte sequence starting with C2 or a three-byte sequence starting with E1, E2 or E3.
    is_non_space[1:] &= data[:-1] != 0xC2
    is_non_space[2:] &= (data[:-2] < 0xE1) | (data[:-2] > 0xE3)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_period_or_comma = (data == ord(".")) | (data == ord(","))
    is_boundary[1:-1] = (is_non_space[:-1] & is_space(data[1:])) | (
        in_range(data[:-1], "a", "z") & is_period_or_comma[1:]
    )
    is_boundary[text_offsets] = True
    return np.flatnonzero(is_boundary)
