"""Compute the log-odds of query tails directly from the counts of reference tails.

Once sorted, the reference tails that share a prefix with a query are contiguous. The query's odds change only at a
branch point, a bit where some of them diverge from it. Branch points are far fewer than bits, so only they are visited
and only the deltas are sent.
"""

from __future__ import annotations

from functools import cache

import numpy as np

from carelake.llm.context_mixing import log_odds
from carelake.llm.context_runs import Tails
from carelake.llm.texts import lengths_to_offsets, concat_ranges

# Each byte in a key is prefixed with a presence bit, which distinguishes it from the end of a tail.
_SYMBOL_BITS, _MOST_SYMBOLS = 9, 5
_PRESENT = np.int16(0x100)
# Indexed by a branch point's offset from the end of its key: whether it is a presence bit, and the offset in text bits.
_IS_END = np.arange(_SYMBOL_BITS * _MOST_SYMBOLS) % _SYMBOL_BITS == 8
_LATER_BITS = np.arange(len(_IS_END)) - np.cumsum(_IS_END)
_FEW_RIVALS = 128
_BYTE = np.uint64(0xFF)
_EACH_BYTE = np.uint64(0x0101010101010101)
# Log-odds by count, for a bit whose opposite was never observed. The values saturate within this range.
_UNCONTESTED = log_odds(np.arange(1 << 11), 0)


def compute_odds_deltas(
    queries: Tails, references: Tails, times: np.ndarray, leave_one_out: bool
) -> np.ndarray:
    """Return the XOR deltas between the log-odds of consecutive bits, for each cell of ``queries`` in tail order.

    ``times`` holds the counts of ``references``, which must include every tail that starts in their contexts. Unseen
    contexts give zero log-odds.
    """
    traversal = _TailTraversal(queries, references, times, leave_one_out)
    if len(times):
        traversal.follow_all()
    return traversal.changes.view(np.uint64)


def odds_from_deltas(changes: np.ndarray, tails: Tails) -> np.ndarray:
    """Decode the output of ``compute_odds_deltas`` into the log-odds of every cell of ``tails``."""
    offsets = lengths_to_offsets(tails.lengths + 1)
    odds = changes.astype(np.uint64)
    if len(odds) != offsets[-1]:
        raise ValueError("The texts changed while they were read")
    for shift in (8, 16, 32):
        odds ^= odds << shift
    carry = np.zeros(len(odds) + 1, np.uint8)
    np.bitwise_xor.accumulate(odds.view(np.uint8)[7::8], out=carry[1:])
    odds ^= (
        carry[:-1] ^ np.repeat(carry[offsets[:-1]], tails.lengths + 1)
    ) * _EACH_BYTE
    return odds


class _TailTraversal:
    """Vectorised traversal of all query tails. ``query_ids`` index the queries and ``ref_ids`` the reference tails."""

    def __init__(
        self, queries: Tails, references: Tails, times: np.ndarray, leave_one_out: bool
    ):
        self._asked = queries
        self._counted = references
        self._times = times
        self._left_out = int(leave_one_out)
        bit_offsets = 8 * lengths_to_offsets(queries.lengths + 1)
        self._first_bits = bit_offsets[:-1]
        self._last_bits = bit_offsets[1:] - 1
        self.changes = np.zeros(bit_offsets[-1], np.int8)

    def follow_all(self) -> None:
        queries, references = self._asked, self._counted
        query_ids = np.argsort(queries.firsts)
        ref_ids = np.argsort(references.firsts, kind="stable")
        # A tail's first cell holds the byte at position -1, just before its remaining bytes.
        query_keys = queries.firsts[query_ids]
        ref_keys = references.firsts[ref_ids]
        positions = range(-1, 0)
        single_matches = []
        group_starts, group_ids = _find_runs(query_keys | _BYTE)
        low = np.searchsorted(ref_keys, query_keys[group_starts] & ~_BYTE)
        high = np.searchsorted(ref_keys, query_keys[group_starts] | _BYTE, "right")
        cum_counts = lengths_to_offsets(self._times[ref_ids])
        self.changes[self._first_bits[query_ids]] = _lookup_deterministic_odds(
            cum_counts[high] - cum_counts[low], self._left_out
        )[group_ids]
        while len(query_ids):
            key_starts, key_ids = _find_runs(query_keys)
            deltas, low, high = self._narrow(
                query_keys[key_starts],
                key_ids[group_starts],
                ref_keys,
                cum_counts,
                low,
                high,
                len(positions),
            )
            lengths = queries.lengths[query_ids]
            low = low[key_ids]
            high = high[key_ids]
            sizes = np.minimum(lengths - positions.start, deltas.shape[1])
            cell_indices = concat_ranges(
                self._first_bits[query_ids] // 8 + (positions.start + 1), sizes
            )
            self.changes.view(np.uint64)[cell_indices] ^= deltas.take(
                concat_ranges(key_ids * deltas.shape[1], sizes)
            )

            depth = positions.stop
            num_candidates = (high - low) * (lengths > depth)
            single = np.flatnonzero(num_candidates == 1)
            multiple = np.flatnonzero(num_candidates > 1)
            single_matches.append(
                (query_ids[single], ref_ids[low[single]], np.full(len(single), depth))
            )
            query_ids = query_ids[multiple]
            low = low[multiple]
            high = high[multiple]

            # Group tails by common prefix. The group ID forms the high bits of the sort keys for their next bytes.
            group_starts, group_ids = _find_runs(low)
            sizes = high[group_starts] - low[group_starts]
            ref_ids = ref_ids[concat_ranges(low[group_starts], sizes)]
            offsets = lengths_to_offsets(sizes)
            positions = range(
                depth,
                depth
                + min((63 - len(sizes).bit_length()) // _SYMBOL_BITS, _MOST_SYMBOLS),
            )
            query_ids, query_keys = _sort_by_next_bytes(
                queries, query_ids, group_ids, positions
            )
            ref_ids, ref_keys = _sort_by_next_bytes(
                references, ref_ids, np.repeat(np.arange(len(sizes)), sizes), positions
            )
            low = offsets[:-1]
            high = offsets[1:]
            cum_counts = lengths_to_offsets(self._times[ref_ids])
        if single_matches:
            self._compare(*map(np.concatenate, zip(*single_matches, strict=True)))

    def _narrow(
        self,
        query_keys: np.ndarray,
        start: np.ndarray,
        ref_keys: np.ndarray,
        cum_counts: np.ndarray,
        low: np.ndarray,
        high: np.ndarray,
        symbols: int,
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each distinct query key's deltas (for its bytes and the next) and its matching range in ``ref_keys``.

        The query keys from one ``start`` to the next form a group, with candidates ``ref_keys[low:high]``. A group is
        split at each bit where its keys or candidates differ, so each branch point is computed once for all tails
        that pass through it.
        """
        stop, (match_low, match_high) = np.append(start[1:], len(query_keys)), np.zeros(
            (2, len(query_keys)), np.int64
        )
        # Difference array: write each delta only at its group's boundaries. A cumulative XOR fills in the keys between.
        boundary_deltas = np.zeros((len(query_keys) + 1, symbols + 1), np.uint64)
        delta_pair_view = np.ndarray(
            boundary_deltas.nbytes - 1, "<u2", boundary_deltas, strides=(1,)
        )
        while len(start):
            min_key = np.minimum(
                ref_keys.take(low, mode="clip"), query_keys.take(start)
            )
            max_key = np.maximum(
                ref_keys.take(high - 1, mode="clip"), query_keys.take(stop - 1)
            )
            matched, branching = np.flatnonzero(min_key == max_key), np.flatnonzero(
                (min_key != max_key) & (low < high)
            )
            match_low[start[matched]], match_high[start[matched]] = (
                low[matched],
                high[matched],
            )
            start, stop, low, high, min_key, max_key = (
                values[branching]
                for values in (start, stop, low, high, min_key, max_key)
            )

            shift = _highest_bits(min_key ^ max_key)
            totals = cum_counts[high] - cum_counts[low]
            split_key = max_key & (-1 << shift).view(max_key.dtype)
            query_split = np.searchsorted(query_keys, split_key)
            ref_split = np.searchsorted(ref_keys, split_key)
            non_empty = np.flatnonzero(
                np.column_stack([start < query_split, query_split < stop])
            )
            (start, stop), (low, high) = _select_half_ranges(
                start, query_split, stop, non_empty
            ), _select_half_ranges(low, ref_split, high, non_empty)

            shift = shift[non_empty >> 1]
            totals = totals[non_empty >> 1]
            bit_indices = 8 * symbols - 1 - _LATER_BITS[shift]
            deltas = self._fork(shift, totals, cum_counts[high] - cum_counts[low])
            for boundary in (start, stop):
                delta_pair_view[
                    boundary * boundary_deltas.strides[0] + bit_indices
                ] ^= deltas
        return np.bitwise_xor.accumulate(boundary_deltas), match_low, match_high

    def _compare(
        self, query_ids: np.ndarray, ref_ids: np.ndarray, depths: np.ndarray
    ) -> None:
        """Apply deltas for queries with one candidate left. Each branches at most once more, at the first mismatch."""
        queries, references = self._asked, self._counted
        min_lengths = np.minimum(
            queries.lengths[query_ids], references.lengths[ref_ids]
        )
        query_bytes = queries.data[
            concat_ranges(queries.bounds[query_ids] + depths, min_lengths - depths)
        ]
        differences = np.append(
            query_bytes
            ^ references.data[
                concat_ranges(references.bounds[ref_ids] + depths, min_lengths - depths)
            ],
            _PRESENT,
        )
        offsets = lengths_to_offsets(min_lengths - depths)
        mismatches = np.flatnonzero(differences != 0)
        first_mismatch = mismatches[np.searchsorted(mismatches, offsets[:-1])]
        prefix_lengths = np.minimum(depths + first_mismatch - offsets[:-1], min_lengths)
        branching = np.flatnonzero(prefix_lengths < queries.lengths[query_ids])
        query_ids, ref_ids, first_mismatch, prefix_lengths, min_lengths = (
            values[branching]
            for values in (
                query_ids,
                ref_ids,
                first_mismatch,
                prefix_lengths,
                min_lengths,
            )
        )
        shift = _highest_bits(
            np.where(
                prefix_lengths < min_lengths, differences[first_mismatch], _PRESENT
            )
        )
        bit_indices = (
            self._first_bits[query_ids]
            + 8 * (prefix_lengths + 1)
            + 7
            - _LATER_BITS[shift]
        )
        tail_ends = self._last_bits[query_ids]
        branch_deltas, next_deltas = (
            self._fork(shift, self._times[ref_ids], np.zeros_like(query_ids))
            .view(np.int8)
            .reshape(-1, 2)
            .T
        )
        self.changes[bit_indices] ^= branch_deltas
        self.changes[np.minimum(bit_indices + 1, tail_ends)] ^= next_deltas * (
            bit_indices < tail_ends
        )

    def _fork(
        self, shift: np.ndarray, totals: np.ndarray, match_counts: np.ndarray
    ) -> np.ndarray:
        """Return ``_compute_branch_deltas`` for branch points ``shift`` bits from the ends of their keys."""
        is_end = _IS_END[shift]
        uncached = np.flatnonzero(totals >= _FEW_RIVALS)
        deltas = _build_small_count_delta_table(self._left_out).take(
            (totals * _FEW_RIVALS + match_counts) * 2 + is_end, mode="clip"
        )
        deltas[uncached] = _compute_branch_deltas(
            totals[uncached], match_counts[uncached], is_end[uncached], self._left_out
        )
        return deltas


def _compute_branch_deltas(
    totals: np.ndarray, match_counts: np.ndarray, is_end: np.ndarray, left_out: int
) -> np.ndarray:
    """Return the deltas at a branch bit and the next as one uint16, where ``match_counts`` of ``totals`` match."""
    prev_odds = _lookup_deterministic_odds(totals, left_out)
    next_odds = _lookup_deterministic_odds(match_counts, left_out)
    # Reference tails that end here do not count towards the opposite bit.
    branch_odds = np.where(
        is_end, next_odds, log_odds(match_counts - left_out, totals - match_counts)
    )
    return (
        np.column_stack([prev_odds ^ branch_odds, branch_odds ^ next_odds])
        .view("<u2")
        .ravel()
    )


@cache
def _build_small_count_delta_table(left_out: int) -> np.ndarray:
    """Precompute ``_compute_branch_deltas`` as a lookup table for the small counts typical of rare contexts."""
    totals, match_counts, is_end = np.indices((_FEW_RIVALS, _FEW_RIVALS, 2)).reshape(
        3, -1
    )
    return _compute_branch_deltas(
        totals, np.minimum(match_counts, totals), is_end, left_out
    )


def _lookup_deterministic_odds(counts: np.ndarray, left_out: int) -> np.ndarray:
    return _UNCONTESTED.take(counts - left_out, mode="clip")


def _find_runs(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index of each run of equal values, and the run ID of each value."""
    is_run_start = np.diff(values, prepend=~values[:1]) != 0
    return np.flatnonzero(is_run_start), np.cumsum(is_run_start) - 1


def _select_half_ranges(
    low: np.ndarray, middle: np.ndarray, high: np.ndarray, half_ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the bounds of the selected half-ranges. The halves of range n have IDs 2n and 2n + 1."""
    bounds = np.column_stack([low, middle, high]).ravel()
    indices = half_ids + (half_ids >> 1)
    return bounds[indices], bounds[1:][indices]


def _highest_bits(values: np.ndarray) -> np.ndarray:
    return np.frexp(values.astype(np.float64))[1].astype(np.int64) - 1


def _sort_by_next_bytes(
    tails: Tails, tail_ids: np.ndarray, keys: np.ndarray, positions: range
) -> tuple[np.ndarray, np.ndarray]:
    """Append each selected tail's bytes at ``positions`` to its key. Return the IDs and new keys, sorted by key."""
    starts = tails.bounds[tail_ids]
    lengths = tails.lengths[tail_ids]
    for position in positions:
        keys = keys << _SYMBOL_BITS
        if position < len(tails.data):
            keys |= (tails.data[position:].take(starts, mode="clip") | _PRESENT) * (
                lengths > position
            )
    order = np.argsort(keys)
    return tail_ids[order], keys[order]
