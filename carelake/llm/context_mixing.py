"""Bit-level text prediction with logistic context mixing (Mahoney, 2005), vectorised across texts.

Each predictor estimates the log-odds of the next bit from the counts of the bytes that followed its context. A mixer
takes their weighted sum, using weights selected by a gate and updated online. A probability map then calibrates the
mixer's estimate against observed outcomes.

A cell is a 64-bit key with a 56-bit context hash in the high bits and a byte in the low bits, so sorting makes each
context's cells contiguous. All log-odds refer to the observed bit, so one cell lookup serves eight predictions.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np

from carelake.llm.texts import (
    TextBuffer,
    lengths_to_offsets,
    slice_by_size,
    is_space,
    concat_ranges,
    mix64,
)

CONTEXTS = ("two bytes", "four bytes", "word so far", "word before and word so far")
_SPACE, _END = 0x20, 0x0A
# Weights are updated after each block and reset for each segment of a long text.
_BLOCK_BYTES = 256
_SEGMENT_BYTES = 16_000
_PIECE_BYTES = 1 << 18
_HISTORY_BYTES = 4
_BLOCKS_PER_STEP = 16
# The gate selects weights by bit position within the byte and by byte position within the word (0, 1-2 or 3+).
_GATES = 3
_COUNT_PRIOR, _INPUT_UNIT = 0.4, 1 / 16
_LEARNING_RATE, _LARGEST_CORRECTION = 0.002, 0.03
# Quantisation levels for the mixer's log-odds.
_LEVEL_UNIT, _TOP_LEVEL = 1 / 8, 96
_LEVEL_CHANCES = 1 / (1 + np.exp(-_LEVEL_UNIT * np.arange(-_TOP_LEVEL, _TOP_LEVEL + 1)))
_LEVEL_ERRORS = (1 - _LEVEL_CHANCES).astype(np.float32)
_MAP_PRIOR = 100
_PADDING_ROW = np.uint16(256)
_BYTE = np.uint64(0xFF)
_EACH_BYTE = np.uint64(0x0101010101010101)
CONTEXT_SEEDS = mix64(np.arange(1, len(CONTEXTS) + 1, dtype=np.uint64))

# Maps each cell to the log-odds of its eight bits, packed as int8 values into one uint64.
Predictor = Callable[[np.ndarray], np.ndarray]
# A predictor, or its precomputed output for every byte of a batch, one row per context. Odds for padding are ignored.
Odds = Predictor | np.ndarray


def _at(table: np.ndarray, indices: np.ndarray) -> np.ndarray:
    """Return ``table[indices]`` without a bounds check. The indices must be in range."""
    return table.take(indices, mode="clip")


def hash_word_bytes(positions: np.ndarray, data: np.ndarray) -> np.ndarray:
    """Return each byte's contribution to the word-prefix hash, given its position in the word."""
    return mix64((positions + 1).astype(np.uint64) << 8 | data)


def compute_cell_keys(contexts: np.ndarray, data: np.ndarray) -> np.ndarray:
    """Combine contexts and bytes into cell keys. ``contexts`` must already have their ``CONTEXT_SEEDS`` added."""
    return mix64(contexts) & ~_BYTE | data


@dataclass(frozen=True)
class SegmentBatch:
    """A batch of text segments, each padded to whole blocks with enough end markers to reset every context."""

    data: np.ndarray
    real: np.ndarray
    lengths: np.ndarray
    block_bounds: np.ndarray
    text_numbers: np.ndarray

    @classmethod
    def joined(cls, batches: Sequence[SegmentBatch]) -> SegmentBatch:
        fields = (
            (
                batch.data,
                batch.real,
                batch.lengths,
                np.diff(batch.block_bounds),
                batch.text_numbers,
            )
            for batch in batches
        )
        data, valid_mask, lengths, block_counts, text_indices = map(
            np.concatenate, zip(*fields, strict=True)
        )
        return cls(
            data, valid_mask, lengths, lengths_to_offsets(block_counts), text_indices
        )

    def five_bytes(self) -> np.ndarray:
        """Pack the 5-gram ending at each byte, little-endian. Padding repeats the first, so it adds no new value."""
        padded = np.pad(self.data, _HISTORY_BYTES, constant_values=_END)
        ngrams = np.ndarray(len(self.data), "<u8", padded, strides=(1,)) & 0xFFFFFFFFFF
        ngrams[~self.real] = ngrams[0]
        return ngrams

    def word_spans(self) -> tuple[np.ndarray, np.ndarray]:
        """Return each word's start and stop offsets, including its trailing space or end marker but not padding."""
        is_word_end = self._ends_word() | ~np.roll(self.real, -1)
        return (
            np.flatnonzero(self.real & np.roll(is_word_end, 1)),
            np.flatnonzero(self.real & is_word_end) + 1,
        )

    def gates(self) -> np.ndarray:
        """Return the gate index of each byte. Padding gets the sentinel ``_GATES``, which selects no gate."""
        in_word_lag1, in_word_lag2, in_word_lag3 = (
            np.roll(~self._ends_word(), lag).view(np.uint8) for lag in (1, 2, 3)
        )
        return np.where(
            self.real,
            in_word_lag1 + (in_word_lag1 & in_word_lag2 & in_word_lag3),
            _GATES,
        )

    def contexts(self) -> list[np.ndarray]:
        """Return an array of per-byte context hashes for each of ``CONTEXTS``."""
        padded = np.concatenate([np.full(_HISTORY_BYTES, _END, np.uint8), self.data])
        history = np.ndarray(len(self.data), "<u4", padded, strides=(1,)).copy()
        stops = np.flatnonzero(self._ends_word()) + 1
        lengths = np.diff(stops, prepend=0)
        starts = (stops - lengths).astype(np.int32)
        word_indices = np.repeat(np.arange(len(stops)), lengths)
        positions = np.arange(len(word_indices), dtype=np.int32) - _at(
            starts, word_indices
        )
        byte_hashes = hash_word_bytes(positions, self.data) * (self.data != _END)
        prefix_sums = np.cumsum(byte_hashes, dtype=np.uint64) - byte_hashes
        word_start_sums = _at(prefix_sums, starts)
        prefix_hashes = prefix_sums - _at(word_start_sums, word_indices)
        prev_word_hashes = _at(
            mix64(np.diff(word_start_sums, prepend=np.uint64(0))), word_indices
        )
        return [history >> 16, history, prefix_hashes, prefix_hashes + prev_word_hashes]

    def cells(self) -> np.ndarray:
        """Return the cell keys of the non-padding bytes, concatenated in ``CONTEXTS`` order."""
        data = self.data[self.real]
        context_seed_pairs = zip(self.contexts(), CONTEXT_SEEDS, strict=True)
        return np.concatenate(
            [
                compute_cell_keys(context[self.real] + seed, data)
                for context, seed in context_seed_pairs
            ]
        )

    def odds(self, predict: Predictor) -> np.ndarray:
        odds = np.zeros((len(CONTEXTS), len(self.data)), np.uint64)
        odds[:, self.real] = predict(self.cells()).reshape(len(CONTEXTS), -1)
        return odds

    def _ends_word(self) -> np.ndarray:
        return (self.data == _SPACE) | (self.data == _END)


def iter_segment_batches(texts: TextBuffer) -> Iterator[SegmentBatch]:
    """Yield segment batches from lower-cased texts, each normalised to single-spaced words and an end marker."""
    starts, stops = texts.word_spans()
    word_bounds = np.searchsorted(starts, texts.bounds)
    text_ends = texts.bounds[1:] - 1
    space_mask = is_space(texts.data)
    keep_mask = ~space_mask
    data = np.where(space_mask, np.uint8(_SPACE), texts.data)
    keep_mask[np.delete(stops, word_bounds[word_bounds > 0] - 1)] = True
    keep_mask[text_ends], data[text_ends] = True, _END
    data = data[keep_mask]

    text_lengths = np.diff(np.flatnonzero(data == _END), prepend=-1)
    segment_counts = -(-text_lengths // _SEGMENT_BYTES)
    text_indices = np.repeat(np.arange(len(text_lengths)), segment_counts)
    lengths = np.minimum(
        text_lengths[text_indices] - concat_ranges(0, segment_counts) * _SEGMENT_BYTES,
        _SEGMENT_BYTES,
    )
    offsets = lengths_to_offsets(lengths)
    block_counts = -(-(lengths + _HISTORY_BYTES) // _BLOCK_BYTES)
    for batch_slice in slice_by_size(block_counts, _PIECE_BYTES // _BLOCK_BYTES):
        run_lengths = np.column_stack(
            [
                lengths[batch_slice],
                block_counts[batch_slice] * _BLOCK_BYTES - lengths[batch_slice],
            ]
        )
        valid_mask = np.repeat(
            np.tile([True, False], len(run_lengths)), run_lengths.ravel()
        )
        padded = np.full(len(valid_mask), _END, np.uint8)
        padded[valid_mask] = data[
            offsets[batch_slice.start] : offsets[batch_slice.stop]
        ]
        yield SegmentBatch(
            padded,
            valid_mask,
            lengths[batch_slice],
            lengths_to_offsets(block_counts[batch_slice]),
            text_indices[batch_slice],
        )


def _fast_argsort(cells: np.ndarray) -> np.ndarray:
    """Argsort at nearly the speed of ``sort`` by presorting keys in which the index replaces part of the hash."""
    index_bits = len(cells).bit_length()
    keys = (cells >> index_bits & ~_BYTE | cells & _BYTE) << index_bits | np.arange(
        len(cells), dtype=np.uint64
    )
    approx_order = (np.sort(keys) & (1 << index_bits) - 1).view(np.int64)
    return approx_order[np.argsort(cells[approx_order], kind="stable")]


def log_odds(counts: np.ndarray, other: np.ndarray | int) -> np.ndarray:
    """Return smoothed int8 log-odds for bits observed ``counts`` times, against ``other`` for the opposite bit."""
    ratio = (np.maximum(counts, 0) + _COUNT_PRIOR) / (other + _COUNT_PRIOR)
    return np.clip(np.rint(np.log(ratio) / _INPUT_UNIT), -127, 127).astype(np.int8)


@dataclass(frozen=True)
class CellCounts:
    """Distinct cell keys in ascending order (``cells``) and their occurrence counts (``times``)."""

    cells: np.ndarray
    times: np.ndarray

    @classmethod
    def of(cls, cells: np.ndarray) -> CellCounts:
        return cls(*np.unique(cells, return_counts=True))

    @classmethod
    def sum(cls, partial_counts: Sequence[CellCounts]) -> CellCounts:
        """Sum partial counts by cell key. The inputs may be unsorted and contain duplicate keys."""
        cells = np.concatenate(
            [np.empty(0, np.uint64), *(part.cells for part in partial_counts)]
        )
        counts = np.concatenate(
            [np.empty(0, np.int64), *(part.times for part in partial_counts)]
        )
        order = _fast_argsort(cells)
        cells = cells[order]
        run_starts = np.flatnonzero(np.diff(cells, prepend=~cells[:1]))
        return cls(cells[run_starts], np.add.reduceat(counts[order], run_starts))

    def context_starts(self, cells: np.ndarray) -> np.ndarray:
        """Return the start index of each cell's context, or its insertion point if the context is absent."""
        return np.searchsorted(self.cells, cells & ~_BYTE)

    def predictor(self, leave_one_out: bool = False) -> Predictor:
        """Build a predictor. Each context present must have all of its cells; unseen contexts give zero log-odds.

        With ``leave_one_out``, each observed bit's count is reduced by one, so training text is scored like new text.
        """
        if not len(self.cells):
            return np.zeros_like
        cum_counts = lengths_to_offsets(self.times)

        def compute_bit_odds(cells: np.ndarray, starts: np.ndarray) -> np.ndarray:
            odds = np.empty((len(cells), 8), np.int8)
            low = cum_counts[starts]
            high = cum_counts[np.searchsorted(self.cells, cells | _BYTE, "right")]
            for bit, shift in enumerate(range(7, -1, -1)):
                middle = cum_counts[
                    np.searchsorted(self.cells, (cells >> shift | 1) << shift)
                ]
                is_one = (cells >> shift & 1).astype(bool)
                totals = high - low
                low = np.where(is_one, middle, low)
                high = np.where(is_one, high, middle)
                odds[:, bit] = log_odds(
                    high - low - leave_one_out, totals - (high - low)
                )
            return odds.view(np.uint64).ravel()

        def predict(cells: np.ndarray) -> np.ndarray:
            starts = self.context_starts(cells)
            odds = np.zeros_like(cells)
            first_diff, second_diff = (
                self.cells.take(starts + offset, mode="clip") ^ cells
                for offset in (0, 1)
            )
            # Most rare contexts are deterministic (only ever followed by this byte), so all its bits have equal odds.
            is_deterministic = (first_diff == 0) & (second_diff > _BYTE)
            odds[is_deterministic] = (
                log_odds(
                    self.times[starts[is_deterministic]] - leave_one_out, 0
                ).astype(np.uint64)
                * _EACH_BYTE
            )
            has_other_bytes = (first_diff <= _BYTE) & ~is_deterministic
            odds[has_other_bytes] = compute_bit_odds(
                cells[has_other_bytes], starts[has_other_bytes]
            )
            return odds

        return predict


@dataclass(frozen=True)
class Mixer:
    """The initial mixing ``weights`` for each text, and the ``outcomes`` that calibrate the probability map.

    ``outcomes`` is a histogram of the log-odds level predicted for each observed bit, grouped by the previous byte.
    """

    weights: np.ndarray
    outcomes: np.ndarray

    @classmethod
    def untrained(cls) -> Mixer:
        weights = np.full((8 * len(CONTEXTS), _GATES), 1 / len(CONTEXTS), np.float32)
        return cls(weights, np.zeros((256, len(_LEVEL_CHANCES)), np.int64))

    def after_reading(self, batch: SegmentBatch, odds: Odds) -> Mixer:
        """Return a copy of the mixer trained on the whole batch as a single stream."""
        weights = self.weights[None].copy()
        outcomes = _with_padding_row(self.outcomes)
        for _, map_indices in _read(batch, odds, batch.block_bounds[[0, -1]], weights):
            np.add.at(outcomes.ravel(), map_indices.ravel(), 1)
        return Mixer(weights[0], outcomes[:-1])

    def bits(self, batch: SegmentBatch, odds: Odds) -> np.ndarray:
        """Return each segment's code length in bits. Each is scored independently on its own copy of the weights."""
        weights = np.repeat(self.weights[None], len(batch.lengths), axis=0)
        byte_costs = np.empty((batch.block_bounds[-1], _BLOCK_BYTES), np.float32)
        for block_indices, map_indices in _read(
            batch, odds, batch.block_bounds, weights
        ):
            byte_costs[block_indices] = _at(self._costs, map_indices).sum(axis=2)
        return np.add.reduceat(
            byte_costs.ravel(), batch.block_bounds[:-1] * _BLOCK_BYTES, dtype=np.float64
        )

    @cached_property
    def _costs(self) -> np.ndarray:
        calibrated_probs = (self.outcomes + _MAP_PRIOR * _LEVEL_CHANCES) / (
            self.outcomes + self.outcomes[:, ::-1] + _MAP_PRIOR
        )
        return _with_padding_row(-np.log2(calibrated_probs).astype(np.float32))


def _with_padding_row(table: np.ndarray) -> np.ndarray:
    """Append a row of zeros to a probability-map table, for padding bits to index into."""
    return np.concatenate([table, np.zeros_like(table[:1])])


def _read(
    batch: SegmentBatch, odds: Odds, bounds: np.ndarray, weights: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Mix streams in lockstep, updating ``weights``. Yield block indices and per-bit probability-map indices."""
    num_blocks = len(batch.data) // _BLOCK_BYTES
    packed_odds = (batch.odds(odds) if callable(odds) else odds).reshape(
        -1, _BLOCK_BYTES
    )
    context_offsets = num_blocks * np.arange(len(CONTEXTS))
    gate_masks = (
        batch.gates().reshape(num_blocks, 1, -1)
        == np.arange(_GATES, dtype=np.uint8)[:, None]
    )
    map_offsets = np.where(batch.real, np.roll(batch.data, 1), _PADDING_ROW).reshape(
        num_blocks, 1, -1
    ) * len(_LEVEL_CHANCES)

    longest_first = np.argsort(-np.diff(bounds), kind="stable")
    for streams, block_indices in _iter_block_batches(
        bounds[longest_first], np.diff(bounds)[longest_first]
    ):
        bit_odds = (
            packed_odds.take(block_indices[..., None] + context_offsets, axis=0)
            .view(np.int8)
            .reshape(-1, _BLOCK_BYTES, 8)
            .mT
        )
        inputs = bit_odds.astype(np.float32, order="C").reshape(
            *block_indices.shape, len(CONTEXTS), -1
        )
        levels = _mix_blocks(
            inputs,
            gate_masks.take(block_indices, axis=0).astype(np.float32),
            weights[streams],
        )
        yield block_indices, levels.reshape(
            *block_indices.shape, 8, -1
        ) + map_offsets.take(block_indices, axis=0)


def _mix_blocks(
    blocks: np.ndarray, gates: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    """Return each bit's log-odds level for consecutive stream blocks. Updates ``weights`` and overwrites ``blocks``."""
    levels = np.empty((*blocks.shape[:2], 8 * _BLOCK_BYTES), np.float32)
    for inputs, gate_mask, scaled_mask, block_levels in zip(
        blocks, gates, gates * (_INPUT_UNIT / _LEVEL_UNIT), levels, strict=True
    ):
        active_weights = weights @ scaled_mask
        np.einsum(
            "scb,scb->sb",
            active_weights.reshape(inputs.shape),
            inputs,
            out=block_levels,
        )
        block_levels += _TOP_LEVEL + 0.5
        inputs *= _LEVEL_ERRORS.take(block_levels.astype(np.intp), mode="clip")[:, None]
        update = inputs.reshape(active_weights.shape) @ gate_mask.mT
        update *= _INPUT_UNIT * _LEARNING_RATE
        weights += np.minimum(
            np.maximum(update, -_LARGEST_CORRECTION), _LARGEST_CORRECTION
        )
    return levels.clip(0, 2 * _TOP_LEVEL, out=levels).astype(np.uint16)


def _iter_block_batches(
    firsts: np.ndarray, lengths: np.ndarray
) -> Iterator[tuple[slice, np.ndarray]]:
    """Yield (stream slice, block indices) batches that fit in the CPU cache. Streams must be sorted longest first.

    The block indices have one column per stream. As streams finish, the rest advance by more blocks per step.
    """
    blocks_done = 0
    while num_active := np.count_nonzero(lengths > blocks_done):
        block_offsets = np.arange(
            blocks_done,
            min(
                blocks_done + max(_BLOCKS_PER_STEP // num_active, 1),
                lengths[num_active - 1],
            ),
        )
        for start in range(0, num_active, _BLOCKS_PER_STEP):
            streams = slice(start, min(start + _BLOCKS_PER_STEP, num_active))
            yield streams, firsts[streams] + block_offsets[:, None]
        blocks_done += len(block_offsets)
