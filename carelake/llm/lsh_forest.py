"""An LSH forest over MinHash signatures (Bawa, Condie and Ganesan, 2005), using sorted labels instead of tries.

A label is a sequence of MinHash digits. Two sets match on each digit with probability equal to their Jaccard
similarity. Each tree reads the signature at a different offset, and sorting its labels makes those with the longest
common prefix adjacent. A set's leaf is its shortest prefix of at least four digits that is shared by at most
``leaf_size`` sets, so the forest is shallow in sparse regions and deep in dense ones.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carelake.llm.texts import RaggedArray

# A label has a root of four 16-bit digits and a branch of eight 8-bit digits. Each part is packed into one long.
ROOT_DIGITS = 4
_ALTERNATE_BYTE_MASK = 0x00FF00FF00FF00FF


@dataclass(frozen=True)
class LshForest:
    """Generates candidate pairs of similar sets.

    Sets with similarity s share no root with probability ``(1 - s**4) ** trees``: by default 3e-6 at s = 0.8.
    """

    trees: int = 24
    leaf_size: int = 8
    seed: int = 0

    def signatures(self, sets: RaggedArray) -> RaggedArray:
        """Compute each set's MinHash signature, packed as one root per tree."""
        multipliers = np.random.default_rng(self.seed).integers(
            2**32, size=self.trees * ROOT_DIGITS, dtype=np.uint32
        )
        hashes = (sets.values >> 32).astype(np.uint32)
        min_hashes = np.column_stack(
            [
                RaggedArray(hashes * factor, sets.bounds).reduce(np.minimum)
                for factor in multipliers | 1
            ]
        )
        digits = (min_hashes ^ (min_hashes >> 16)).astype(np.uint16)
        return RaggedArray(
            digits.ravel().view(np.int64), np.arange(len(digits) + 1) * self.trees
        )

    def neighbours(self, nodes: DataFrame, min_percent: int) -> DataFrame:
        """Return candidate pairs ``(a, b, digits)`` from ``(node, size, signature)`` rows.

        Candidates are nodes in the same leaf or with adjacent labels under one root, unless their set sizes rule out
        a similarity of ``min_percent``. ``digits`` is their common prefix length, summed over all trees.

        A self-pair flags an overflow (``crowded``) node: one of its roots has multiple leaves or may span a partition
        boundary. Two nodes that share a root are therefore either candidates or both overflow nodes.
        Labels are range-partitioned, so even a heavily skewed root is spread across tasks.
        """

        def root_at_offset(offset: int) -> Column:
            return F.col("signature")[(F.col("tree") + offset) % self.trees]

        branch = (
            root_at_offset(1)
            .bitwiseAND(_ALTERNATE_BYTE_MASK)
            .bitwiseOR(root_at_offset(2).bitwiseAND(~_ALTERNATE_BYTE_MASK))
        )
        sort_keys = ["root", "branch", "node"]
        return (
            nodes.select(
                "node",
                "size",
                "signature",
                F.posexplode("signature").alias("tree", "root"),
            )
            .select("root", branch.alias("branch"), "node", "size")
            .repartitionByRange(*sort_keys)
            .sortWithinPartitions(*sort_keys)
            .mapInArrow(
                lambda batches: self._scan(batches, min_percent),
                "a bigint, b bigint, digits bigint",
            )
            .groupBy("a", "b")
            .agg(F.sum("digits").alias("digits"))
        )

    def _scan(
        self, batches: Iterable[pa.RecordBatch], min_percent: int
    ) -> Iterator[pa.RecordBatch]:
        carryover = np.empty((4, 0), np.int64)
        first_root = None
        for batch in batches:
            labels = np.hstack(
                [carryover, [column.to_numpy() for column in batch.columns]]
            )
            roots, branches, nodes, sizes = labels
            first_root = roots[0] if first_root is None else first_root
            prefix_lengths = self._common_digits(roots, branches)
            depths = self._leaf_depths(prefix_lengths[-1], len(roots))
            for offset, digits in enumerate(prefix_lengths[:-1], start=1):
                left = np.flatnonzero(
                    digits >= (ROOT_DIGITS if offset == 1 else depths[: len(digits)])
                )
                smaller, larger = np.sort([sizes[left], sizes[left + offset]], axis=0)
                left = left[100 * smaller >= min_percent * larger]
                yield _build_pair_batch(nodes[left], nodes[left + offset], digits[left])
            yield _build_overflow_batch(
                nodes[(depths > ROOT_DIGITS) | (roots == first_root)]
            )
            carryover = labels[:, roots == roots[-1]][:, -self.leaf_size - 1 :]
        yield _build_overflow_batch(carryover[2])

    def _common_digits(
        self, roots: np.ndarray, branches: np.ndarray
    ) -> list[np.ndarray]:
        """Return each label's common prefix length with the labels 1, 2, ... ``leaf_size`` positions after it."""
        diff_bits = (branches[1:] ^ branches[:-1]).view(np.uint64)
        branch_prefix_lengths = sum(
            diff_bits >> shift == 0 for shift in range(0, 64, 8)
        )
        prefix_lengths = [
            np.where(roots[1:] == roots[:-1], ROOT_DIGITS + branch_prefix_lengths, 0)
        ]
        while len(prefix_lengths) < self.leaf_size:
            prefix_lengths.append(
                np.minimum(
                    prefix_lengths[-1][:-1], prefix_lengths[0][len(prefix_lengths) :]
                )
            )
        return prefix_lengths

    def _leaf_depths(self, prefix_lengths: np.ndarray, num_labels: int) -> np.ndarray:
        """Return each label's leaf depth: one digit past the longest prefix it shares with ``leaf_size`` others."""
        depths = np.full(num_labels, ROOT_DIGITS)
        for offset in range(self.leaf_size + 1):
            window = depths[offset : offset + len(prefix_lengths)]
            np.maximum(window, prefix_lengths + 1, out=window)
        return depths


def _build_pair_batch(
    left: np.ndarray, right: np.ndarray, digits: np.ndarray
) -> pa.RecordBatch:
    return pa.record_batch(
        {"a": np.minimum(left, right), "b": np.maximum(left, right), "digits": digits}
    )


def _build_overflow_batch(nodes: np.ndarray) -> pa.RecordBatch:
    return _build_pair_batch(nodes, nodes, np.zeros_like(nodes))
