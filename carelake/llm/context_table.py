"""Count every context in a corpus and look up the resulting predictions for texts.

The counts are stored in a table of unbounded size, bucketed by hash, with more buckets for larger corpora. Only the
most frequent cells are broadcast. The rest are looked up with a join: each shard of texts (the ``share`` column)
requests its rare cells from the buckets, and the responses are shuffled back to it. Rare cells are shuffled as run
tails, one row per bucket. Tails are bucketed by their first context. Tails that have any later context in common land
in the same bucket, so no context is split across buckets.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from carelake.llm.context_mixing import CellCounts, SegmentBatch
from carelake.llm.context_odds import compute_odds_deltas, odds_from_deltas
from carelake.llm.context_runs import (
    PACKED_INTS_SCHEMA,
    PACKED_INTS_ARROW_TYPE,
    TAIL_COLUMNS,
    CellIndex,
    DistinctRuns,
    Tails,
    factorize,
    numbers,
    pack_ints,
    unpack_ints,
)
from carelake.llm.corpus import null_to_empty
from carelake.llm.texts import (
    from_byte_buffer,
    lengths_to_offsets,
    to_byte_buffer,
    chunks,
)
from carelake.operators.frames import union_by_name
from carelake.workspace import (
    sort_based_aggregation,
    releasing_broadcast,
    eager_shuffle_cleanup,
    stored,
    materialize_bucketed,
)

_TEXT_BYTES_PER_BUCKET = 1 << 22
_FEWEST_BUCKET_BITS = 6
_BUCKETS_PER_TASK = 8
_TEXT_BYTES_PER_SHARE, _FEWEST_SHARES = 1 << 20, 8
_TEXT_BYTES_PER_PASS, _MOST_PASSES = 1 << 26, 4
_TEXT_BYTES_TO_FIND_COMMON = 1 << 24
_RUNS_PER_ROW = 1 << 9
_RUNS_SUMMED_TOGETHER = 1 << 19
_COUNT_COLUMNS = f"bucket bigint, {TAIL_COLUMNS}, times {PACKED_INTS_SCHEMA}, common_times {PACKED_INTS_SCHEMA}"
_COMMON_COLUMNS = ("common_cells", "odds", "odds_leaving_one_out")
_ANSWER_COLUMNS = f"share bigint, bucket bigint, changes {PACKED_INTS_SCHEMA}"

# Maps a shard's rows and the (segment batch, odds) pairs of its texts to output rows.
Reader = Callable[[pa.Table, Iterator[tuple[SegmentBatch, np.ndarray]]], pa.Table]
# Tails and their occurrence counts.
_TailCounts = tuple[Tails, np.ndarray]


@dataclass(frozen=True)
class _CommonCells:
    """An index of the common cells, with their ``odds`` ordered by rank."""

    index: CellIndex
    odds: np.ndarray


@dataclass(frozen=True)
class ContextTable:
    """Bucketed context counts. Each bucket in ``counts`` has rows of tails, plus one row of common cells and odds.

    A cell is common if it occurs at least ``common_from`` times in a sample of the texts. This only affects how it is
    looked up: every cell is counted over the full corpus.
    """

    counts: DataFrame
    bucket_bits: int
    common_from: int

    @classmethod
    def of(cls, docs: DataFrame, max_common: int) -> ContextTable:
        """Count all cells in ``text``. ``max_common`` limits the broadcast size and does not affect predictions."""
        spark = docs.sparkSession
        texts = docs.select("text")
        total_bytes = texts.agg(F.sum(_text_bytes())).first()[0] or 0
        bucket_bits = max(
            (total_bytes // _TEXT_BYTES_PER_BUCKET).bit_length(), _FEWEST_BUCKET_BITS
        )
        sample = texts.sample(
            min(_TEXT_BYTES_TO_FIND_COMMON / max(total_bytes, 1), 1.0), seed=0
        )
        cells, min_common_count = _find_most_frequent_cells(sample, max_common)
        common_bc = spark.sparkContext.broadcast(cells)
        common_offsets = np.searchsorted(
            _get_bucket_ids(cells, bucket_bits), np.arange(2**bucket_bits + 1)
        )

        def count_partition(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            index = CellIndex.of(common_bc.value)
            common_counts = np.zeros(len(common_bc.value), np.int64)

            def count_chunk(chunk: pa.RecordBatch) -> _TailCounts:
                distinct_runs = DistinctRuns(chunk["text"])
                split = distinct_runs.split(index)
                run_counts = distinct_runs.times()
                for run_ids, ranks in split.common:
                    np.add.at(common_counts, ranks, run_counts[run_ids])
                return split.tails, run_counts[split.tail_runs]

            for tails, tail_counts in map(
                _merge_tail_counts,
                _chunk_tail_counts(map(count_chunk, chunks(batches))),
            ):
                buckets, offsets = _get_bucket_bounds(tails.firsts, bucket_bits)
                yield _build_count_batch(
                    buckets,
                    **tails.to_columns(offsets),
                    times=pack_ints(tail_counts, offsets),
                )
            if common_counts.any():
                counts_by_bucket = pack_ints(
                    common_counts[index.ranks(common_bc.value)], common_offsets
                )
                yield _build_count_batch(
                    np.arange(2**bucket_bits), common_times=counts_by_bucket
                )

        def aggregate_bucket(
            bucket: int, batches: Iterable[pa.RecordBatch]
        ) -> Iterator[pa.RecordBatch]:
            common_cells = common_bc.value[
                common_offsets[bucket] : common_offsets[bucket + 1]
            ]
            common_counts = np.zeros(len(common_cells), np.int64)
            merged = []

            def accumulate_batch(rows: pa.RecordBatch) -> _TailCounts:
                if len(common_cells):
                    common_counts[:] += (
                        unpack_ints(rows["common_times"])
                        .reshape(-1, len(common_cells))
                        .sum(axis=0)
                    )
                return Tails.from_rows(rows), unpack_ints(rows["times"])

            for chunk in _chunk_tail_counts(map(accumulate_batch, batches)):
                merged = [_merge_tail_counts(merged + chunk)]
            tails, tail_counts = merged[0]
            offsets = np.append(
                np.arange(0, len(tail_counts), _RUNS_PER_ROW), len(tail_counts)
            )
            columns = tails.to_columns(offsets) | {
                "times": pack_ints(tail_counts, offsets)
            }
            yield _build_count_batch(
                np.full(len(offsets) - 1, bucket), *_COMMON_COLUMNS, **columns
            )

            # Any cell with the same context as a common cell is either common itself or the first cell of a tail.
            context_counts = CellCounts.sum(
                [
                    CellCounts(common_cells, common_counts),
                    CellCounts(tails.firsts, tail_counts),
                ]
            )
            values = [
                common_cells,
                *(
                    context_counts.predictor(leave_one_out)(common_cells)
                    for leave_one_out in (False, True)
                ),
            ]
            offsets = lengths_to_offsets([len(common_cells)])
            columns = {
                name: from_byte_buffer(array, offsets)
                for name, array in zip(_COMMON_COLUMNS, values, strict=True)
            }
            yield _build_count_batch(
                np.array([bucket]),
                *_COMMON_COLUMNS,
                common_times=pack_ints(common_counts, offsets),
                **columns,
            )

        def aggregate_partition(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for bucket, bucket_batches in _group_by_bucket(batches):
                yield from aggregate_bucket(bucket, bucket_batches)

        num_partitions = max(
            2**bucket_bits // _BUCKETS_PER_TASK,
            2 * spark.sparkContext.defaultParallelism,
        )
        partial_counts = (
            texts.mapInArrow(count_partition, _COUNT_COLUMNS)
            .repartition(num_partitions, "bucket")
            .sortWithinPartitions("bucket")
        )
        total_counts = partial_counts.mapInArrow(
            aggregate_partition,
            _COUNT_COLUMNS + "".join(f", {name} binary" for name in _COMMON_COLUMNS),
        )
        with releasing_broadcast(common_bc):
            return cls(
                materialize_bucketed(total_counts, "bucket", num_partitions),
                bucket_bits,
                min_common_count,
            )

    def read(
        self, docs: DataFrame, reader: Reader, schema: str, leave_one_out: bool = False
    ) -> DataFrame:
        """Deduplicate ``docs``, adding a ``copies`` count, and apply ``reader`` to shards of about 1 MB of ``text``.

        Shard assignment and row order depend on a row hash, not on the input partitioning. Lookup requests and
        responses are several times larger than the texts, so a large corpus is processed in multiple passes, each of
        which frees its disk space before the next.
        """
        spark = docs.sparkSession
        bucket_bits = self.bucket_bits
        common_bc = spark.sparkContext.broadcast(self._common(leave_one_out))

        def build_requests(share: pa.Table) -> pa.Table:
            tails = (
                DistinctRuns(_sort_shard(share)["text"].combine_chunks())
                .split(common_bc.value.index)
                .tails
            )
            buckets, offsets = _get_bucket_bounds(tails.firsts, bucket_bits)
            shard_ids = pa.repeat(share["share"][0], len(buckets))
            return pa.table(
                {"share": shard_ids, "bucket": buckets, **tails.to_columns(offsets)}
            )

        def build_responses(bucket_counts: pa.Table, requests: pa.Table) -> pa.Table:
            tails = Tails.from_rows(requests)
            deltas = compute_odds_deltas(
                tails, *_read_bucket_counts(bucket_counts), leave_one_out
            )
            offsets = (
                to_byte_buffer(requests["firsts"].combine_chunks())[1] // 8
                if len(requests)
                else lengths_to_offsets([])
            )
            deltas_by_shard = pack_ints(deltas, offsets + tails.bounds[offsets])
            return pa.table(
                {
                    "share": requests["share"],
                    "bucket": requests["bucket"],
                    "changes": deltas_by_shard,
                }
            )

        def process_shard(share: pa.Table, responses: pa.Table) -> pa.Table:
            share = _sort_shard(share)
            responses = responses.sort_by("bucket")
            distinct_runs = DistinctRuns(share["text"].combine_chunks())
            split = distinct_runs.split(common_bc.value.index)
            tail_odds = odds_from_deltas(unpack_ints(responses["changes"]), split.tails)
            return reader(
                share, distinct_runs.predicted(split, common_bc.value.odds, tail_odds)
            )

        def run_pass(pass_docs: DataFrame) -> DataFrame:
            shards = pass_docs.groupBy("share")
            requests = shards.applyInArrow(
                build_requests, f"share bigint, bucket bigint, {TAIL_COLUMNS}"
            ).groupBy("bucket")
            counts = self.counts.drop("odds", "odds_leaving_one_out").groupBy("bucket")
            responses = counts.cogroup(requests).applyInArrow(
                build_responses, _ANSWER_COLUMNS
            )
            return stored(
                shards.cogroup(responses.groupBy("share")).applyInArrow(
                    process_shard, schema
                )
            )

        with eager_shuffle_cleanup(spark), sort_based_aggregation(
            spark
        ), releasing_broadcast(common_bc):
            hashed_docs = docs.withColumn("place", F.xxhash64(*docs.columns))
            distinct_bytes, total_bytes = _text_sizes(hashed_docs)
            num_shards = max(distinct_bytes // _TEXT_BYTES_PER_SHARE, _FEWEST_SHARES)
            num_passes = min(distinct_bytes // _TEXT_BYTES_PER_PASS + 1, _MOST_PASSES)
            sharded_docs = hashed_docs.withColumn(
                "share", F.pmod("place", F.lit(num_shards))
            )
            # Shards are fetched twice, so an extra shuffle to deduplicate pays off if over half the text is duplicated.
            deduplicate = (
                _deduplicate_before_sharding
                if total_bytes > 2 * distinct_bytes
                else _deduplicate_within_shards
            )
            pass_inputs = (
                deduplicate(sharded_docs.where(F.col("share") % num_passes == pass_idx))
                for pass_idx in range(num_passes)
            )
            return union_by_name(map(run_pass, pass_inputs))

    def _common(self, leave_one_out: bool) -> _CommonCells:
        common_rows = self.counts.select(
            "common_cells", "odds_leaving_one_out" if leave_one_out else "odds"
        ).dropna()
        cells, odds = map(numbers, common_rows.toArrow().columns)
        index = CellIndex.of(cells)
        odds_by_rank = np.empty_like(odds)
        odds_by_rank[index.ranks(cells)] = odds
        return _CommonCells(index, odds_by_rank)


def _find_most_frequent_cells(
    texts: DataFrame, max_cells: int
) -> tuple[np.ndarray, int]:
    """Return up to ``max_cells`` cells, sorted by key, and the count at or above which every cell is included."""
    max_per_bucket = max_cells >> _FEWEST_BUCKET_BITS

    def count_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in chunks(batches):
            counts = DistinctRuns(chunk["text"]).counts()
            buckets, offsets = _get_bucket_bounds(counts.cells, _FEWEST_BUCKET_BITS)
            columns = [
                from_byte_buffer(values, offsets)
                for values in (counts.cells, counts.times)
            ]
            yield pa.record_batch([buckets, *columns], ["bucket", "cells", "times"])

    def select_top_cells(rows: pa.Table) -> pa.Table:
        counts = CellCounts.sum(
            [CellCounts(numbers(rows["cells"]), numbers(rows["times"], np.int64))]
        )
        min_count = np.sort(counts.times)[::-1][max_per_bucket:].max(initial=0) + 1
        is_frequent = counts.times >= min_count
        offsets = np.array([0, np.count_nonzero(is_frequent)])
        columns = [
            from_byte_buffer(values[is_frequent], offsets)
            for values in (counts.cells, counts.times)
        ]
        return pa.table([pa.array([min_count]), *columns], ["least", "cells", "times"])

    partial_counts = texts.mapInArrow(
        count_partition, "bucket bigint, cells binary, times binary"
    ).groupBy("bucket")
    top_cells = partial_counts.applyInArrow(
        select_top_cells, "least bigint, cells binary, times binary"
    ).toArrow()
    min_count = max(top_cells["least"].to_pylist(), default=1)
    return (
        np.sort(
            numbers(top_cells["cells"])[
                numbers(top_cells["times"], np.int64) >= min_count
            ]
        ),
        min_count,
    )


def _text_bytes() -> Column:
    return F.octet_length(null_to_empty()) + 1


def _text_sizes(hashed_docs: DataFrame) -> tuple[int, int]:
    """Return the text size in bytes of the distinct rows and of all rows."""
    observation = Observation()
    sizes = hashed_docs.select("place", _text_bytes().alias("size")).observe(
        observation, F.sum("size").alias("size")
    )
    distinct_bytes = sizes.distinct().agg(F.sum("size")).first()[0]
    return (distinct_bytes, observation.get["size"]) if distinct_bytes else (0, 0)


def _deduplicate_before_sharding(rows: DataFrame) -> DataFrame:
    """Return the distinct rows with a ``copies`` count. The result is not yet partitioned by shard."""
    return rows.groupBy(*rows.columns).agg(F.count("*").alias("copies"))


def _deduplicate_within_shards(rows: DataFrame) -> DataFrame:
    """Return the distinct rows with a ``copies`` count, partitioned by shard.

    Duplicates belong to the same shard, so a single shuffle both partitions and deduplicates. Shards are sorted anyway,
    so taking the first row of each duplicate group needs no extra memory under ``sort_based_aggregation``.
    """
    keys = ["share", *rows.drop("share", "place").columns]
    with_counts = rows.selectExpr("*", "1L AS copies")
    partitioned = (
        with_counts.mapInArrow(_deduplicate_within_task, with_counts.schema)
        .repartition("share")
        .sortWithinPartitions(keys)
    )
    return partitioned.groupBy(keys).agg(
        F.first("place").alias("place"), F.sum("copies").alias("copies")
    )


def _deduplicate_within_task(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Combine duplicate rows map-side, summing ``copies`` within each chunk.

    The most frequent rows carry over to the next chunk, so a heavily duplicated text is emitted once per task.
    Spark's own partial aggregation would require a shuffle on all columns rather than on the shard alone.
    """
    carryover = []
    for chunk in chunks(batches):
        grouped = pa.Table.from_batches([*carryover, chunk]).group_by(
            chunk.schema.names[:-1], use_threads=False
        )
        merged = pa.table(
            grouped.aggregate([("copies", "sum")]).columns, schema=chunk.schema
        )
        sorted_chunks = list(
            chunks(merged.sort_by([("copies", "descending")]).to_batches())
        )
        carryover = sorted_chunks[:1]
        yield from sorted_chunks[1:]
    yield from carryover
    # Later tasks on this worker use NumPy, which cannot reuse memory held by Arrow's pool.
    pa.default_memory_pool().release_unused()


def _sort_shard(share: pa.Table) -> pa.Table:
    return share.sort_by([("place", "ascending"), ("text", "ascending")])


def _read_bucket_counts(bucket: pa.Table) -> _TailCounts:
    """Return all counts in a bucket, representing its common cells as tails with no remaining bytes."""
    cells = numbers(bucket["common_cells"])
    common_tails = Tails(cells, np.zeros(len(cells), np.int64), np.empty(0, np.uint8))
    counts = np.concatenate(
        [unpack_ints(bucket["times"]), unpack_ints(bucket["common_times"])]
    )
    return Tails.joined([Tails.from_rows(bucket), common_tails]), counts


def _build_count_batch(
    buckets: np.ndarray, *extra_columns: str, **columns: pa.Array
) -> pa.RecordBatch:
    """Build a record batch of ``_COUNT_COLUMNS`` and ``extra_columns``, filling missing columns with nulls."""
    column_types = dict(
        firsts=pa.binary(), lengths=PACKED_INTS_ARROW_TYPE, data=pa.binary()
    )
    column_types |= dict(
        times=PACKED_INTS_ARROW_TYPE, common_times=PACKED_INTS_ARROW_TYPE
    ) | dict.fromkeys(extra_columns, pa.binary())
    null_columns = {
        name: pa.nulls(len(buckets), arrow_type)
        for name, arrow_type in column_types.items()
    }
    return pa.record_batch({"bucket": buckets} | null_columns | columns)


def _get_bucket_ids(cells: np.ndarray, bucket_bits: int) -> np.ndarray:
    return (cells >> (64 - bucket_bits)).view(np.int64)


def _get_bucket_bounds(
    cells: np.ndarray, bucket_bits: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct bucket ids and their offsets in ``cells``, which must be sorted by bucket."""
    buckets = _get_bucket_ids(cells, bucket_bits)
    starts = np.flatnonzero(np.diff(buckets, prepend=-1))
    return buckets[starts], np.append(starts, len(cells))


def _merge_tail_counts(parts: list[_TailCounts]) -> _TailCounts:
    """Deduplicate tails and sum their counts. The result is sorted by first cell."""
    tails = Tails.joined([tails for tails, _ in parts])
    codes, uniques = factorize(tails.hashes())
    representative_idx, totals = np.zeros((2, len(uniques)), np.int64)
    representative_idx[codes] = np.arange(len(codes))
    np.add.at(totals, codes, np.concatenate([counts for _, counts in parts]))
    order = np.argsort(tails.firsts[representative_idx])
    return tails.take(representative_idx[order]), totals[order]


def _chunk_tail_counts(parts: Iterable[_TailCounts]) -> Iterator[list[_TailCounts]]:
    """Group consecutive parts into chunks small enough to bound memory usage."""
    buffer, num_runs = [], 0
    for tails, counts in parts:
        buffer.append((tails, counts))
        num_runs += len(counts)
        if num_runs >= _RUNS_SUMMED_TOGETHER:
            yield buffer
            buffer, num_runs = [], 0
    if buffer:
        yield buffer


def _group_by_bucket(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[int, Iterator[pa.RecordBatch]]]:
    """Group rows into ``(bucket, batches)`` pairs. The input must be sorted by bucket."""
    slices = (
        batch[start:stop]
        for batch in batches
        for start, stop in pairwise(
            np.flatnonzero(np.diff(batch["bucket"].to_numpy(), prepend=-1, append=-1))
        )
    )
    return groupby(slices, lambda rows: rows["bucket"][0].as_py())
