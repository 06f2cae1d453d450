"""Compact encoding of cells (context and next-byte pairs) for shuffling and storage.

Within a word, each context is derived from the previous context and byte. A run of cells can therefore be encoded as
one hash plus its bytes, instead of one hash per cell. Cell frequencies never increase along a run, so each run
consists of a prefix of common cells followed by a tail of rare cells.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from carelake.llm.context_mixing import (
    CONTEXT_SEEDS,
    CONTEXTS,
    CellCounts,
    SegmentBatch,
    compute_cell_keys,
    hash_word_bytes,
    iter_segment_batches,
)
from carelake.llm.texts import (
    HASH_MULTIPLIER,
    TextBuffer,
    from_byte_buffer,
    lengths_to_offsets,
    to_byte_buffer,
    concat_ranges,
    mix64,
)

PACKED_INTS_SCHEMA = "struct<masks: binary, bytes: binary>"
PACKED_INTS_ARROW_TYPE = pa.struct({"masks": pa.binary(), "bytes": pa.binary()})
TAIL_COLUMNS = f"firsts binary, lengths {PACKED_INTS_SCHEMA}, data binary"
_INVERSE_MULTIPLIER = np.uint64(pow(int(HASH_MULTIPLIER), -1, 1 << 64))


def numbers(column: pa.Array | pa.ChunkedArray, kind: type = np.uint64) -> np.ndarray:
    """Concatenate the values of a binary column into one NumPy array of dtype ``kind``."""
    chunks = column.chunks if isinstance(column, pa.ChunkedArray) else [column]
    return np.concatenate(
        [
            np.empty(0, np.uint8),
            *(to_byte_buffer(chunk)[0] for chunk in chunks if len(chunk)),
        ]
    ).view(kind)


def factorize(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return an integer code for each value, and the unique values in order of first appearance."""
    # pandas is twice as fast on evenly distributed values when the initial hash table fits in the CPU cache.
    codes, uniques = pd.factorize(
        values.view(np.uint64) * HASH_MULTIPLIER, size_hint=min(len(values), 1 << 17)
    )
    return codes, (uniques * _INVERSE_MULTIPLIER).view(values.dtype)


def pack_ints(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Encode 64-bit integers as a ``PACKED_INTS_SCHEMA`` column: the nonzero bytes plus one bitmask per integer."""
    data = values.view(np.uint8)
    masks = np.packbits(is_nonzero := data != 0)
    nonzero_bytes = from_byte_buffer(
        data.compress(is_nonzero), lengths_to_offsets(np.bitwise_count(masks))[offsets]
    )
    return pa.StructArray.from_arrays(
        [from_byte_buffer(masks, offsets), nonzero_bytes], PACKED_INTS_ARROW_TYPE.names
    )


def unpack_ints(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    masks, nonzero_bytes = (
        numbers(pc.struct_field(column, name), np.uint8)
        for name in PACKED_INTS_ARROW_TYPE.names
    )
    data = np.unpackbits(masks)
    data[np.flatnonzero(data.view(bool))] = nonzero_bytes
    return data.view(np.int64)


def _expand_runs_to_cells(
    contexts: np.ndarray, lengths: np.ndarray, data: np.ndarray
) -> np.ndarray:
    """Decode runs into cell keys, given their initial ``contexts`` and concatenated bytes."""
    prefix_sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(hash_word_bytes(concat_ranges(0, lengths), data), out=prefix_sums[1:])
    return compute_cell_keys(
        prefix_sums[:-1]
        + np.repeat(contexts - prefix_sums[lengths_to_offsets(lengths)[:-1]], lengths),
        data,
    )


@dataclass(frozen=True)
class Tails:
    """A batch of tails, stored as the first cell of each tail and the concatenated remaining bytes."""

    firsts: np.ndarray
    lengths: np.ndarray
    data: np.ndarray

    @classmethod
    def from_rows(cls, rows: pa.RecordBatch | pa.Table) -> Tails:
        return cls(
            numbers(rows["firsts"]),
            unpack_ints(rows["lengths"]),
            numbers(rows["data"], np.uint8),
        )

    @classmethod
    def joined(cls, parts: Sequence[Tails]) -> Tails:
        return cls(
            *map(
                np.concatenate,
                zip(
                    *((part.firsts, part.lengths, part.data) for part in parts),
                    strict=True,
                ),
            )
        )

    @cached_property
    def bounds(self) -> np.ndarray:
        return lengths_to_offsets(self.lengths)

    def to_columns(self, row_offsets: np.ndarray) -> dict[str, pa.Array]:
        """Serialize to ``TAIL_COLUMNS``, with one row for the tails between each pair of consecutive offsets."""
        data = from_byte_buffer(self.data, self.bounds[row_offsets])
        return {
            "firsts": from_byte_buffer(self.firsts, row_offsets),
            "lengths": pack_ints(self.lengths, row_offsets),
            "data": data,
        }

    def take(self, indices: np.ndarray) -> Tails:
        lengths = self.lengths[indices]
        return Tails(
            self.firsts[indices],
            lengths,
            self.data[concat_ranges(self.bounds[indices], lengths)],
        )

    def hashes(self) -> np.ndarray:
        return mix64(self.firsts) + TextBuffer(self.data, self.bounds).hashes(
            self.bounds[:-1], self.bounds[1:]
        )


@dataclass(frozen=True)
class CellIndex:
    """An index over a fixed set of cells too large for the CPU cache. A lookup takes about two memory reads.

    ``keys`` is sorted ascending. Each key is a cell multiplied by an odd constant, which distributes keys evenly,
    even for cells with the same context.
    """

    keys: np.ndarray

    @classmethod
    def of(cls, cells: np.ndarray) -> CellIndex:
        return cls(np.sort(cells * HASH_MULTIPLIER))

    def ranks(self, cells: np.ndarray) -> np.ndarray:
        """Return the position of each cell in ``keys``, or -1 if it is not found."""
        if not len(self.keys):
            return np.full(len(cells), -1)
        keys = cells * HASH_MULTIPLIER
        ranks = self._first_ranks.take(self._leading_bits(keys), mode="clip").astype(
            np.int64
        )
        probed_keys = self.keys.take(ranks, mode="clip")
        pending = np.flatnonzero((probed_keys < keys) & (keys <= self.keys[-1]))
        while len(pending):
            ranks[pending] = next_ranks = ranks[pending] + 1
            probed_keys[pending] = next_keys = self.keys[next_ranks]
            pending = pending.compress(next_keys < keys[pending])
        ranks[np.flatnonzero(probed_keys != keys)] = -1
        return ranks

    def _leading_bits(self, keys: np.ndarray) -> np.ndarray:
        return (keys >> 63 - len(self.keys).bit_length()).view(np.int64)

    @cached_property
    def _first_ranks(self) -> np.ndarray:
        """Map each bit prefix to the rank of the first key with an equal or greater prefix."""
        gaps = np.diff(self._leading_bits(self.keys), prepend=-1)
        return np.repeat(np.arange(len(gaps), dtype=np.int32), gaps)


@dataclass(frozen=True)
class SplitRuns:
    """The runs of a batch of texts, each split before its first rare cell.

    For each position within a run, ``common`` holds the ids of the runs with a common cell there and the ranks of
    those cells. ``tails`` holds the suffixes of the runs in ``tail_runs``, sorted by the high 32 bits of their first
    cells.
    """

    common: list[tuple[np.ndarray, np.ndarray]]
    tail_runs: np.ndarray
    tails: Tails


class DistinctRuns:
    """The deduplicated runs of a batch of texts, covering the same cells as its segment batches.

    Each word yields two runs: one for the word alone and one conditioned on the previous word. Byte-level contexts
    yield single-byte runs.
    """

    def __init__(self, texts: pa.Array):
        self._pieces = list(iter_segment_batches(TextBuffer.of(texts).lowered()))
        combined = SegmentBatch.joined(self._pieces)
        self._real = combined.real
        self._five_at, fivegrams = factorize(combined.five_bytes())
        self._three_of, trigrams = factorize(fivegrams >> 16)

        self._word_starts, stops = combined.word_spans()
        starts = self._word_starts
        self._word_at, words = factorize(
            TextBuffer(combined.data, lengths_to_offsets([len(combined.data)])).hashes(
                starts, stops
            )
        )
        representative_idx = np.empty(len(words), np.int64)
        representative_idx[self._word_at] = np.arange(len(starts))
        lengths = (stops - starts)[representative_idx]
        word_bytes = combined.data[concat_ranges(starts[representative_idx], lengths)]
        offsets = lengths_to_offsets(lengths)[:-1]

        # The first word of a segment has no predecessor, so use a sentinel with the last id and a hash of zero.
        hashes = np.append(
            mix64(
                np.add.reduceat(
                    hash_word_bytes(concat_ranges(0, lengths), word_bytes), offsets
                )
            ),
            np.uint64(0),
        )
        prev_word_ids = np.where(
            starts == np.roll(stops, 1), np.roll(self._word_at, 1), len(words)
        )
        self._pair_at, word_pairs = factorize(
            prev_word_ids * len(words) + self._word_at
        )
        first_ids, second_ids = np.divmod(word_pairs, len(words))

        contexts = [
            trigrams & 0xFFFF,
            fivegrams & 0xFFFFFFFF,
            np.zeros_like(words),
            hashes[first_ids],
        ]
        num_byte_runs = len(trigrams) + len(fivegrams)
        self._kinds = lengths_to_offsets([len(group) for group in contexts])
        self._contexts = np.concatenate(
            [group + seed for group, seed in zip(contexts, CONTEXT_SEEDS, strict=True)]
        )
        self._data = np.concatenate(
            [
                (trigrams >> 16).astype(np.uint8),
                (fivegrams >> 32).astype(np.uint8),
                word_bytes,
            ]
        )
        self._starts = np.concatenate(
            [
                np.arange(num_byte_runs),
                num_byte_runs + offsets,
                num_byte_runs + offsets[second_ids],
            ]
        )
        self._lengths = np.concatenate(
            [np.ones(num_byte_runs, np.int64), lengths, lengths[second_ids]]
        )

    def counts(self) -> CellCounts:
        cells = _expand_runs_to_cells(
            self._contexts,
            self._lengths,
            self._data[concat_ranges(self._starts, self._lengths)],
        )
        return CellCounts.sum(
            [CellCounts(cells, np.repeat(self.times(), self._lengths))]
        )

    def times(self) -> np.ndarray:
        """Return the number of occurrences of each run."""
        fivegram_counts = np.bincount(self._five_at[self._real])
        trigram_counts = np.bincount(self._three_of, fivegram_counts).astype(np.int64)
        return np.concatenate(
            [
                trigram_counts,
                fivegram_counts,
                np.bincount(self._word_at),
                np.bincount(self._pair_at),
            ]
        )

    def split(self, common_index: CellIndex) -> SplitRuns:
        run_ids = np.arange(len(self._contexts))
        contexts = self._contexts
        common_matches = []
        tail_run_ids = []
        first_cells = np.empty_like(contexts)
        split_positions = np.empty_like(run_ids)
        while len(run_ids):
            position = len(common_matches)
            data = self._data[position:].take(self._starts.take(run_ids))
            cells = compute_cell_keys(contexts, data)
            ranks = common_index.ranks(cells)
            hits = np.flatnonzero(ranks >= 0)
            misses = np.flatnonzero(ranks < 0)
            run_ids, rare_run_ids = run_ids.take(hits), run_ids.take(misses)
            first_cells[rare_run_ids], split_positions[rare_run_ids] = (
                cells.take(misses),
                position,
            )
            common_matches.append((run_ids, ranks.take(hits)))
            tail_run_ids.append(rare_run_ids)
            unfinished = np.flatnonzero(self._lengths.take(run_ids) > position + 1)
            run_ids = run_ids.take(unfinished)
            hits = hits.take(unfinished)
            byte_hashes = hash_word_bytes(
                np.array([position]), np.arange(256, dtype=np.uint8)
            )
            contexts = contexts.take(hits) + byte_hashes.take(data.take(hits))

        run_ids = np.concatenate(tail_run_ids)
        # The run id in the low bits breaks ties, so the sort order is deterministic across machines.
        sort_keys = np.sort(first_cells[run_ids] >> 32 << 32 | run_ids.view(np.uint64))
        run_ids = (sort_keys & 0xFFFFFFFF).view(np.int64)
        starts = self._starts[run_ids] + split_positions[run_ids] + 1
        lengths = self._lengths[run_ids] - split_positions[run_ids] - 1
        return SplitRuns(
            common_matches,
            run_ids,
            Tails(
                first_cells[run_ids],
                lengths,
                self._data[concat_ranges(starts, lengths)],
            ),
        )

    def predicted(
        self, split: SplitRuns, common_odds: np.ndarray, tail_odds: np.ndarray
    ) -> Iterator[tuple[SegmentBatch, np.ndarray]]:
        """Yield each segment batch with its per-byte odds, given the odds of all common cells and of the tail cells."""
        offsets = lengths_to_offsets(self._lengths)
        odds = np.empty(offsets[-1], np.uint64)
        for position, (run_ids, ranks) in enumerate(split.common):
            odds[position:][offsets.take(run_ids)] = common_odds.take(ranks)
        tail_sizes = split.tails.lengths + 1
        odds[concat_ranges(offsets[split.tail_runs + 1] - tail_sizes, tail_sizes)] = (
            tail_odds
        )

        odds_by_fivegram = [odds[self._three_of], odds[self._kinds[1] :]]
        start = 0
        for batch in self._pieces:
            stop = start + len(batch.data)
            batch_odds = np.empty((len(CONTEXTS), len(batch.data)), np.uint64)
            for context_type, table in enumerate(odds_by_fivegram):
                table.take(
                    self._five_at[start:stop], out=batch_odds[context_type], mode="clip"
                )
            word_slice = slice(*np.searchsorted(self._word_starts, [start, stop]))
            padded_lengths = np.diff(self._word_starts[word_slice], append=stop)
            for context_type, run_ids in enumerate(
                [self._word_at, self._pair_at], len(odds_by_fivegram)
            ):
                odds.take(
                    concat_ranges(
                        offsets[self._kinds[context_type] + run_ids[word_slice]],
                        padded_lengths,
                    ),
                    out=batch_odds[context_type],
                    mode="clip",
                )
            yield batch, batch_odds
            start = stop
