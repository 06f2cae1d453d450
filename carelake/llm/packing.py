"""Pack examples into training sequences, subject to limits on tokens, segments and loss tokens.

This is vector bin packing with the dot-product heuristic (Panigrahy, Talwar, Uyeda and Wieder, 2011). Each task
tokenizes and packs its own partition in pools of a few megabytes, so packing needs no shuffle.
Only conversation turns are shuffled, to sort them.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carelake.functions.text import ColumnOrName
from carelake.llm.corpus import null_to_empty, limit_arrow_batch_size
from carelake.llm.texts import (
    RaggedArray,
    from_byte_buffer,
    lengths_to_offsets,
    to_byte_buffer,
    chunks,
)
from carelake.llm.tokens import Encoder, read_vocabulary
from carelake.operators.ordered import OrderedGroups, nearest_non_null, total

_POOL_BYTES = 8 * 1024 * 1024
_SEGMENT_TOKENS = 1 << 16
_ID_BYTES = 4
_PIECE_COLUMNS = """
    example_id bigint, start bigint, length bigint, loss_tokens bigint, doc_tokens bigint,
    sequence_id bigint, offset bigint, ids binary"""


class SequenceLimits(NamedTuple):
    """Capacity limits for one packed sequence."""

    tokens: int = 2048
    segments: int = 128
    loss_tokens: int = 2048


def pack_examples(
    examples: DataFrame,
    limits: SequenceLimits = SequenceLimits(),
    prompt: ColumnOrName | None = None,
    eos_id: int = 1,
    tokenizer_file: str | None = None,
) -> DataFrame:
    """Tokenize and pack ``examples`` (``doc_id``, ``text``), returning one row per piece with its sequence position.

    Each example is encoded as its ``prompt`` tokens, its text tokens and ``eos_id``. Prompt tokens are excluded from
    the loss. An example is split only if it exceeds a limit on its own. A piece holds ``length`` of the example's
    ``doc_tokens`` tokens beginning at ``start``, stored in ``ids`` as little-endian 32-bit integers, and its last
    ``loss_tokens`` tokens contribute to the loss. It is placed at ``offset`` in sequence ``sequence_id``, with no
    gaps between pieces.

    A null text or prompt is treated as empty. Every row is packed, including rows with null or duplicate ids;
    ``example_id`` uniquely identifies each input row. Sequences are deterministic across task retries. Other columns
    are ignored; empty input produces empty output.
    """
    if min(limits) < 1:
        raise ValueError("Every limit must be at least 1")
    limit_arrow_batch_size(examples.sparkSession)
    vocabulary = read_vocabulary(tokenizer_file)

    def pack_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, next_sequence_id = Encoder(vocabulary), 0
        for pool in chunks(batches, _POOL_BYTES, ("prompt", "text")):
            pieces = _pack_pool(pool, encoder, limits, eos_id, next_sequence_id)
            next_sequence_id = pc.max(pieces["sequence_id"]).as_py() + 1
            yield pieces

    prompt_col = F.lit("") if prompt is None else null_to_empty(prompt)
    return (
        examples.select("doc_id", prompt_col.alias("prompt"), "text")
        .sortWithinPartitions("doc_id", "text", "prompt")
        .withColumn("example_id", F.monotonically_increasing_id())
        .mapInArrow(
            pack_partition,
            f"doc_id {examples.schema['doc_id'].dataType.simpleString()}, {_PIECE_COLUMNS}",
        )
        # Make sequence ids globally unique using the partition id, which example_id stores above its lowest 33 bits.
        .withColumn(
            "sequence_id",
            F.expr("shiftleft(shiftright(example_id, 33), 33) + sequence_id"),
        )
    )


def pack_conversations(
    turns: DataFrame,
    limits: SequenceLimits = SequenceLimits(),
    role: str = "assistant",
    eos_id: int = 1,
    tokenizer_file: str | None = None,
) -> DataFrame:
    """Pack ``(conv_id, turn, role, text)`` rows like ``pack_examples``, treating each conversation as an example.

    ``conv_id`` becomes ``doc_id``. Turns are tokenized and concatenated in order, each followed by ``eos_id``. Only
    turns from ``role`` contribute to the loss, so each piece also has a ``loss_mask`` with one byte (0 or 1) per
    token. A conversation that exceeds a limit is split into consecutive pieces. A very long conversation is packed
    across several tasks, in segments that each have their own ``example_id``.

    Null text is treated as empty. Rows are deduplicated, and ties on ``turn`` are broken by text.
    """
    if min(limits) < 1:
        raise ValueError("Every limit must be at least 1")
    limit_arrow_batch_size(turns.sparkSession)
    vocabulary = read_vocabulary(tokenizer_file)
    eos_bytes = F.lit(eos_id.to_bytes(_ID_BYTES, "little"))

    def encode_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = None
        for chunk in chunks(batches):
            encoder = encoder or Encoder(vocabulary)
            ids = encoder.encode(chunk["text"])
            yield chunk.append_column("ids", from_byte_buffer(ids.values, ids.bounds))

    def pack_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        next_sequence_id = 0
        for pool in chunks(batches, _POOL_BYTES, ("ids",)):
            pieces = _pack_segments(pool, limits, next_sequence_id)
            next_sequence_id = pc.max(pieces["sequence_id"]).as_py() + 1
            yield pieces

    turns = turns.select(
        F.col("conv_id").alias("doc_id"), "turn", "role", null_to_empty().alias("text")
    )
    encoded = (
        turns.mapInArrow(
            encode_partition, turns.schema.toNullable().add("ids", "binary")
        )
        .distinct()
        .withColumn("ids", F.concat("ids", eos_bytes))
        .withColumn("size", F.expr(f"length(ids) div {_ID_BYTES}"))
    )
    ordered = OrderedGroups(turns, ["doc_id"], ["turn", "text", "role"])
    loss_flag = F.when(F.col("role") == role, "\1").otherwise("\0")
    segments = (
        ordered.after(
            ordered.before(encoded, earlier=total("size")), later=total("size")
        )
        .withColumn(
            "loss_mask", F.repeat(loss_flag, F.col("size").cast("int")).cast("binary")
        )
        .groupBy("doc_id", F.expr(f"earlier div {_SEGMENT_TOKENS}").alias("stretch"))
        .agg(
            F.min("earlier").alias("start"),
            F.expr("max(earlier + size + later) AS doc_tokens"),
            F.sort_array(F.collect_list(F.struct("earlier", "ids", "loss_mask"))).alias(
                "turns"
            ),
        )
    )
    concatenated_cols = {
        name: F.unhex(
            F.array_join(F.transform(f"turns.{name}", lambda part: F.hex(part)), "")
        )
        for name in ("ids", "loss_mask")
    }
    schema = f"doc_id {turns.schema['doc_id'].dataType.simpleString()}, {_PIECE_COLUMNS}, loss_mask binary"
    return (
        segments.withColumns(concatenated_cols)
        .drop("turns")
        .sortWithinPartitions("doc_id", "start")
        .withColumn("example_id", F.monotonically_increasing_id())
        .mapInArrow(pack_partition, schema)
        .withColumn(
            "sequence_id",
            F.expr("shiftleft(shiftright(example_id, 33), 33) + sequence_id"),
        )
    )


def build_padded_sequences(
    pieces: DataFrame, tokens: int = 2048, pad_id: int = 0
) -> DataFrame:
    """Return one row per sequence, with its ``ids`` and per-segment ``lengths`` and ``loss_tokens`` for masking.

    A sequence is padded to ``tokens`` unless its length is a power of two, which already fits a smaller batch shape.
    If the pieces have a ``loss_mask``, so does the sequence, with padding excluded from the loss.
    """
    used_tokens = F.col("used")
    padding = F.when(F.bit_count(used_tokens) == 1, 0).otherwise(tokens - used_tokens)
    token_ids = F.aggregate(
        "parts.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
    )
    pad_bytes = F.lit(pad_id.to_bytes(_ID_BYTES, "little"))
    mask_cols = ["loss_mask"] if "loss_mask" in pieces.columns else []
    parts = F.sort_array(
        F.collect_list(F.struct("offset", "length", "loss_tokens", "ids", *mask_cols))
    )
    mask = F.aggregate(
        "parts.loss_mask", F.lit(b""), lambda acc, flags: F.concat(acc, flags)
    )
    return (
        pieces.groupBy("sequence_id")
        .agg(parts.alias("parts"), F.sum("length").alias("used"))
        .select(
            "sequence_id",
            F.rpad(
                token_ids, ((used_tokens + padding) * _ID_BYTES).cast("int"), pad_bytes
            ).alias("ids"),
            F.col("parts.length").alias("lengths"),
            "parts.loss_tokens",
            padding.alias("padding"),
            *(
                F.rpad(mask, (used_tokens + padding).cast("int"), F.lit(b"\0")).alias(
                    name
                )
                for name in mask_cols
            ),
        )
    )


def build_instruction_examples(turns: DataFrame, role: str = "assistant") -> DataFrame:
    """Build an instruction example for each turn from ``role``, using the previous turn as its prompt.

    ``turns`` has columns ``(conv_id, turn, role, text)``, and ``conv_id`` becomes ``doc_id``. Rows are deduplicated,
    and ties on ``turn`` are broken by text.
    """
    turns = turns.select("conv_id", "turn", "role", null_to_empty().alias("text"))
    ordered = OrderedGroups(turns, ["conv_id"], ["turn", "text", "role"])
    with_prompt = ordered.before(turns.distinct(), prompt=nearest_non_null("text"))
    return with_prompt.where(F.col("role") == role).select(
        F.col("conv_id").alias("doc_id"), "prompt", "text"
    )


def place_by_dot_product(
    demands: np.ndarray, limits: SequenceLimits
) -> tuple[np.ndarray, np.ndarray]:
    """Return the bin and token offset for each row of ``demands``. No row may exceed the limits.

    Bins are filled one at a time. Among the items that fit, the one whose demand has the largest dot product with
    the remaining capacity is placed next, which favours the dimensions with the most free space. Both vectors are
    normalized by the limits, and each dimension is weighted by its scarcity. Identical items are scored once.
    """
    unique_demands, demand_indices = np.unique(demands, axis=0, return_inverse=True)
    pending: list[list[int]] = [[] for _ in unique_demands]
    for item, demand_idx in enumerate(demand_indices.tolist()):
        pending[demand_idx].append(item)

    capacity = np.array(limits)
    dimension_weights = demands.mean(axis=0) / capacity
    weighted_demands = unique_demands * dimension_weights / capacity**2
    required = unique_demands.T.copy()
    bins, offsets = np.empty((2, len(demands)), np.int64)
    bin_id, remaining = 0, capacity
    for _ in range(len(demands)):
        while not (fits := (required <= remaining[:, None]).all(axis=0)).any():
            bin_id, remaining = bin_id + 1, capacity
        demand_idx = np.argmax((weighted_demands @ remaining) * fits)
        item = pending[demand_idx].pop()
        bins[item], offsets[item] = bin_id, limits.tokens - remaining[0]
        remaining = remaining - unique_demands[demand_idx]
        if not pending[demand_idx]:
            required[:, demand_idx] = capacity + 1
    return bins, offsets


def _pack_pool(
    pool: pa.RecordBatch,
    encoder: Encoder,
    limits: SequenceLimits,
    eos_id: int,
    first_sequence_id: int,
) -> pa.RecordBatch:
    prompts = encoder.encode(pool["prompt"])
    texts = encoder.encode(pool["text"])
    total_sizes = prompts.sizes + texts.sizes + 1
    rows, starts, lengths, loss_tokens = np.array(
        list(_split_examples(prompts.sizes, total_sizes, limits))
    ).T
    bins, offsets = place_by_dot_product(
        np.column_stack([lengths, np.ones_like(lengths), loss_tokens]), limits
    )
    return pa.record_batch(
        {
            "doc_id": pool["doc_id"].take(rows),
            "example_id": pool["example_id"].take(rows),
            "start": starts,
            "length": lengths,
            "loss_tokens": loss_tokens,
            "doc_tokens": total_sizes[rows],
            "sequence_id": first_sequence_id + bins,
            "offset": offsets,
            "ids": from_byte_buffer(
                _serialize_examples(prompts, texts, eos_id),
                lengths_to_offsets(lengths) * _ID_BYTES,
            ),
        }
    )


def _split_examples(
    prompt_sizes: np.ndarray, total_sizes: np.ndarray, limits: SequenceLimits
) -> Iterator[tuple[int, int, int, int]]:
    """Split each example into the fewest pieces that fit the limits, yielding ``(row, start, length, loss_tokens)``."""
    for row, (prompt_size, total_size) in enumerate(
        zip(prompt_sizes.tolist(), total_sizes.tolist(), strict=True)
    ):
        start = 0
        while start < total_size:
            loss_start = max(start, prompt_size)
            stop = min(
                total_size, start + limits.tokens, loss_start + limits.loss_tokens
            )
            yield row, start, stop - start, max(stop - loss_start, 0)
            start = stop


def _pack_segments(
    pool: pa.RecordBatch, limits: SequenceLimits, first_sequence_id: int
) -> pa.RecordBatch:
    mask, bounds = to_byte_buffer(pool["loss_mask"])
    mask_cumsum = lengths_to_offsets(mask)
    split_points = [0]
    for end in bounds[1:].tolist():
        while (start := split_points[-1]) < end:
            loss_limit_end = (
                np.searchsorted(
                    mask_cumsum, mask_cumsum[start] + limits.loss_tokens, "right"
                )
                - 1
            )
            split_points.append(min(end, start + limits.tokens, loss_limit_end))
    split_points = np.array(split_points)
    rows = np.searchsorted(bounds, split_points[1:]) - 1
    lengths = np.diff(split_points)
    loss_tokens = np.diff(mask_cumsum[split_points])
    bins, offsets = place_by_dot_product(
        np.column_stack([lengths, np.ones_like(lengths), loss_tokens]), limits
    )
    return pa.record_batch(
        {
            "doc_id": pool["doc_id"].take(rows),
            "example_id": pool["example_id"].take(rows),
            "start": pool["start"].to_numpy()[rows] + split_points[:-1] - bounds[rows],
            "length": lengths,
            "loss_tokens": loss_tokens,
            "doc_tokens": pool["doc_tokens"].take(rows),
            "sequence_id": first_sequence_id + bins,
            "offset": offsets,
            "ids": from_byte_buffer(
                to_byte_buffer(pool["ids"])[0], split_points * _ID_BYTES
            ),
            "loss_mask": from_byte_buffer(mask, split_points),
        }
    )


def _serialize_examples(
    prompts: RaggedArray, texts: RaggedArray, eos_id: int
) -> np.ndarray:
    parts = (from_byte_buffer(ids.values, ids.bounds) for ids in (prompts, texts))
    return to_byte_buffer(
        pc.binary_join_element_wise(*parts, eos_id.to_bytes(_ID_BYTES, "little"), b"")
    )[0]
