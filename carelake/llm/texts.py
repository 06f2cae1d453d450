"""Vectorized word splitting and hashing over the raw bytes of an Arrow column."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

CHUNK_BYTES = 1 << 20
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_ROW_OVERHEAD_BYTES = 128
_REUSED_BYTES = 30 << 20
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def chunks(
    batches: Iterable[pa.RecordBatch],
    chunk_bytes: int = CHUNK_BYTES,
    columns: Sequence[str] = ("text",),
) -> Iterator[pa.RecordBatch]:
    """Split batches on row boundaries into chunks of about ``chunk_bytes`` in ``columns``, to bound memory use."""
    # Freeing a large block first makes the C allocator reuse memory across chunks instead of requesting it from the OS.
    np.empty(_REUSED_BYTES, np.uint8)
    for batch in batches:
        lengths = sum(
            pc.binary_length(batch[name]).fill_null(0).to_numpy().astype(np.int64)
            for name in columns
        )
        for row_slice in slice_by_size(lengths + _ROW_OVERHEAD_BYTES, chunk_bytes):
            yield batch[row_slice]


def apply_in_chunks(func: Callable[[pa.Array], pa.Array], texts: pa.Array) -> pa.Array:
    """Apply ``func``, which returns one value per text, to each chunk and concatenate the results."""
    return pa.concat_arrays(
        [func(chunk["text"]) for chunk in chunks([pa.record_batch({"text": texts})])]
    )


def slice_by_size(sizes: np.ndarray, target_size: int) -> list[slice]:
    """Return consecutive slices of ``sizes`` that each sum to less than ``target_size``, excluding their first item."""
    starts = np.flatnonzero(np.diff(np.cumsum(sizes) // target_size, prepend=-1))
    return [
        slice(start, stop) for start, stop in pairwise([*starts.tolist(), len(sizes)])
    ]


def to_byte_buffer(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and value offsets of a string or binary column. Null is treated as empty."""
    column = column.cast(pa.large_binary()).fill_null(b"")
    _, offset_buffer, data = column.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64, len(column) + 1, column.offset * 8)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def from_byte_buffer(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary column from data of any item size and its offsets. The inverse of ``to_byte_buffer``."""
    offset_buffer = pa.py_buffer((offsets * data.itemsize).astype(np.int64))
    column = pa.Array.from_buffers(
        pa.large_binary(), len(offsets) - 1, [None, offset_buffer, pa.py_buffer(data)]
    )
    return column.cast(pa.binary())


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the end offset of the last segment."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each pair of start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def mix64(values: np.ndarray) -> np.ndarray:
    """Mix 64-bit values with the SplitMix64 finalizer, so each input bit affects all output bits."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def is_space(data: np.ndarray) -> np.ndarray:
    """Return a mask of ASCII whitespace: space and the five control characters from tab to carriage return."""
    return (data == 0x20) | in_range(data, "\t", "\r")


def in_range(data: np.ndarray, first: str, last: str) -> np.ndarray:
    return (data >= ord(first)) & (data <= ord(last))


def find_true_runs(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and exclusive stop index of each run of true values."""
    edges = np.flatnonzero(np.diff(mask, prepend=False, append=False))
    return edges[::2], edges[1::2]


@dataclass(frozen=True)
class RaggedArray:
    """One variable-length list per text, stored as flat ``values`` with offsets in ``bounds``."""

    values: np.ndarray
    bounds: np.ndarray

    def __iter__(self) -> Iterator[np.ndarray]:
        return (
            self.values[start:stop] for start, stop in pairwise(self.bounds.tolist())
        )

    @property
    def sizes(self) -> np.ndarray:
        return np.diff(self.bounds)

    def reduce(self, operation: np.ufunc) -> np.ndarray:
        """Reduce each list with ``operation``, such as ``np.add`` or ``np.minimum``. Empty lists give 0."""
        non_empty = self.sizes > 0
        reduced = operation.reduceat(self.values, self.bounds[:-1][non_empty])
        result = np.zeros(len(non_empty), reduced.dtype)
        result[non_empty] = reduced
        return result

    def where(self, mask: np.ndarray) -> RaggedArray:
        indices = np.flatnonzero(mask)
        return RaggedArray(self.values[indices], np.searchsorted(indices, self.bounds))

    def distinct(self) -> RaggedArray:
        """Return each list's distinct values in ascending order."""
        sorted_lists = RaggedArray(self.values.copy(), self.bounds)
        for values in sorted_lists:
            values.sort()
        is_first = np.ones(len(self.values) + 1, bool)
        is_first[1:-1] = sorted_lists.values[1:] != sorted_lists.values[:-1]
        is_first[self.bounds] = True
        return sorted_lists.where(is_first[:-1])

    def to_arrow(self) -> pa.ListArray:
        """Convert to an Arrow list array, reinterpreting unsigned hashes as signed longs for Spark."""
        values = (
            self.values.view(np.int64)
            if self.values.dtype == np.uint64
            else self.values
        )
        return pa.ListArray.from_arrays(pa.array(self.bounds, pa.int32()), values)


@dataclass(frozen=True)
class TextBuffer:
    """Concatenated UTF-8 texts. A line feed is appended to each so that no word spans two texts."""

    data: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, column: pa.Array) -> TextBuffer:
        """Build a buffer from an Arrow column. Null is treated as empty."""
        return cls(
            *to_byte_buffer(
                pc.binary_join_element_wise(
                    column.cast(pa.string()).fill_null(""), "", "\n"
                )
            )
        )

    def lowered(self) -> TextBuffer:
        """Return a copy with ASCII letters lowercased and all other bytes unchanged."""
        return TextBuffer(
            self.data | (in_range(self.data, "A", "Z").view(np.uint8) << 5), self.bounds
        )

    def by_text(self, byte_offsets: np.ndarray, values: np.ndarray) -> RaggedArray:
        """Group values by the text that contains their byte offset. ``byte_offsets`` must be in ascending order."""
        return RaggedArray(values, np.searchsorted(byte_offsets, self.bounds))

    def word_spans(self) -> tuple[np.ndarray, np.ndarray]:
        return find_true_runs(~is_space(self.data))

    def word_hashes(self) -> RaggedArray:
        starts, stops = self.word_spans()
        return self.by_text(starts, self.hashes(starts, stops))

    def hashes(self, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
        """Compute a 64-bit hash over all bytes of each span, in eight-byte blocks."""
        padded = np.concatenate([self.data, np.zeros(8, np.uint8)])
        uint64_windows = np.ndarray(len(self.data) + 1, "<u8", padded, strides=(1,))

        def hash_block(start: np.ndarray, stop: np.ndarray) -> np.ndarray:
            return mix64(
                uint64_windows[start] & _LOW_BYTE_MASKS[np.minimum(stop - start, 8)]
            )

        lengths = stops - starts
        hashes = hash_block(starts, stops) + lengths.astype(np.uint64) * HASH_MULTIPLIER
        long_spans = np.flatnonzero(lengths > 8)
        extra_block_counts = (lengths[long_spans] - 1) // 8
        span_idx = np.repeat(long_spans, extra_block_counts)
        block_idx = concat_ranges(1, extra_block_counts)
        extra_hashes = mix64(
            hash_block(starts[span_idx] + 8 * block_idx, stops[span_idx])
            + block_idx.astype(np.uint64)
        )
        hashes[long_spans] += RaggedArray(
            extra_hashes, lengths_to_offsets(extra_block_counts)
        ).reduce(np.add)
        return hashes


def build_shingle_sets(word_hashes: RaggedArray, shingle_size: int) -> RaggedArray:
    """Return the distinct hashes of each text's shingles of ``shingle_size`` consecutive words.

    A text with fewer words has a single shingle containing all of them. A text with no words has no shingles.
    """
    word_counts = word_hashes.sizes
    starts = lengths_to_offsets(word_counts + shingle_size)
    padded = np.zeros(starts[-1] + shingle_size, np.uint64)
    padded[concat_ranges(starts[:-1], word_counts)] = word_hashes.values
    hashes = np.zeros(starts[-1], np.uint64)
    for offset in range(shingle_size):
        hashes = (hashes ^ (hashes >> 29)) * HASH_MULTIPLIER + padded[
            offset : offset + len(hashes)
        ]
    shingle_counts = np.maximum(
        word_counts - shingle_size + 1, np.minimum(word_counts, 1)
    )
    return RaggedArray(
        hashes[concat_ranges(starts[:-1], shingle_counts)],
        lengths_to_offsets(shingle_counts),
    ).distinct()
