"""Skew-tolerant running aggregates over ordered groups that may be too large for a single task.

A window partitioned by patient sends all rows for a hot key, such as a placeholder patient ID, to one task.
This module range-partitions large groups into slices using sampled boundaries. Each slice gets its own window,
and one row of partial aggregates per slice propagates results across boundaries. Smaller groups are not split.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from carelake.functions.text import ColumnOrName, column
from carelake.operators.frames import unique_name
from carelake.operators.skew import sample_for_slicing
from carelake.workspace import checkpoint, checkpoint_with_metric


@dataclass(frozen=True)
class RunningAggregate:
    """An aggregate whose partial results over consecutive slices can be combined."""

    value: Column
    aggregate: Callable[[Column], Column]
    combine: Callable[[Column, Column], Column]
    depends_on_order: bool = False

    def over(self, window: WindowSpec) -> Column:
        return self.aggregate(self.value).over(window)


def total(value: ColumnOrName) -> RunningAggregate:
    """Return a running sum that is 0 over an empty window."""
    return RunningAggregate(
        column(value),
        F.sum,
        lambda local, prefix: F.coalesce(local + prefix, local, prefix, F.lit(0)),
    )


def running_max(value: ColumnOrName) -> RunningAggregate:
    return RunningAggregate(column(value), F.max, F.greatest)


def nearest_non_null(value: ColumnOrName) -> RunningAggregate:
    """Return an aggregate for the nearest non-null value, equivalent to ``lag`` or ``lead`` ignoring nulls."""
    return RunningAggregate(
        column(value),
        lambda values: F.last(values, ignorenulls=True),
        F.coalesce,
        depends_on_order=True,
    )


class OrderedGroups:
    """Computes running aggregates over rows grouped by ``keys`` and sorted by ``order`` ascending, nulls first.

    Slice boundaries are sampled from ``like``, which must have those columns with roughly the same distribution
    as the data to aggregate; the raw scan before deduplication is a cheap choice. Pass its row count as ``size``
    if known. Rows that tie on ``order`` share a slice and have nondeterministic order, so drop exact duplicates first.

    Results may include a helper column that lets the next scan reuse the shuffle.
    """

    def __init__(
        self,
        like: DataFrame,
        keys: Sequence[str],
        order: Sequence[str],
        size: int | None = None,
    ):
        self._keys, self._order = list(keys), list(order)
        self._slice = unique_name("slice")
        self._cuts, self._most_cuts = self._find_cuts(like, size)

    def before(self, df: DataFrame, **aggregates: RunningAggregate) -> DataFrame:
        """Add a column for each aggregate over the group's preceding rows, excluding the current row."""
        return self._scan(df, aggregates, backwards=False)

    def after(self, df: DataFrame, **aggregates: RunningAggregate) -> DataFrame:
        """Add a column for each aggregate over the group's following rows, excluding the current row."""
        return self._scan(df, aggregates, backwards=True)

    def _find_cuts(
        self, like: DataFrame, size: int | None
    ) -> tuple[DataFrame | None, int]:
        keys_df = like.select(
            F.struct(*self._keys).alias("_group"),
            F.struct(*self._order).alias("_place"),
        )
        sampling_result = sample_for_slicing(keys_df, size)
        if sampling_result is None:
            return None, 0
        sample, samples_per_slice = sampling_result
        boundaries = (
            sample.withColumn(
                "_rank",
                F.row_number().over(Window.partitionBy("_group").orderBy("_place")),
            )
            .where(F.col("_rank") % samples_per_slice == 0)
            .groupBy("_group")
            .agg(F.sort_array(F.collect_set("_place")).alias("_cuts"))
        )
        return checkpoint_with_metric(
            boundaries, F.coalesce(F.max(F.size("_cuts")), F.lit(0))
        )

    def _with_slice(self, df: DataFrame) -> DataFrame:
        """Assign each row a slice index by binary search over its group's boundaries; null for unsplit groups."""
        if self._slice in df.columns:
            return df
        slice_index = F.col(self._slice)
        sort_key = F.struct(*self._order)
        df = df.join(
            F.broadcast(self._cuts), F.struct(*self._keys) == F.col("_group"), "left"
        )
        df = df.withColumn(self._slice, F.when(F.isnotnull("_cuts"), 0))
        for bit in reversed(range(self._most_cuts.bit_length())):
            candidate_index = slice_index + 2**bit
            df = df.withColumn(
                self._slice,
                F.when(
                    F.get("_cuts", candidate_index - 1) < sort_key, candidate_index
                ).otherwise(slice_index),
            )
        # Checkpoint because both the windows and the partial aggregates read this DataFrame.
        return checkpoint(df.drop("_group", "_cuts"))

    def _scan(
        self, df: DataFrame, aggregates: dict[str, RunningAggregate], backwards: bool
    ) -> DataFrame:
        if not self._most_cuts:
            window, null_prefix = _preceding_window(
                self._keys, self._order, backwards
            ), F.lit(None)
            return df.withColumns(
                {
                    name: agg.combine(agg.over(window), null_prefix)
                    for name, agg in aggregates.items()
                }
            )

        df = self._with_slice(df)
        slice_keys = [*self._keys, self._slice]
        window = _preceding_window(slice_keys, self._order, backwards)
        prefix_aggregates = F.broadcast(self._carried(df, aggregates, backwards))
        return (
            df.withColumns({name: agg.over(window) for name, agg in aggregates.items()})
            .join(
                prefix_aggregates, F.struct(*slice_keys) == F.col("_carried_to"), "left"
            )
            .withColumns(
                {
                    name: agg.combine(F.col(name), F.col("_carried")[name])
                    for name, agg in aggregates.items()
                }
            )
            .drop("_carried_to", "_carried")
        )

    def _carried(
        self, df: DataFrame, aggregates: dict[str, RunningAggregate], backwards: bool
    ) -> DataFrame:
        """For each slice of a split group, aggregate all preceding slices. Returns at most two rows per boundary."""

        def aggregate_slice(agg: RunningAggregate) -> Column:
            if not agg.depends_on_order:
                return agg.aggregate(agg.value)
            sort_key = F.when(agg.value.isNotNull(), F.struct(*self._order))
            return (F.min_by if backwards else F.max_by)(agg.value, sort_key)

        window = _preceding_window(self._keys, [self._slice], backwards)
        prefix_exprs = (
            agg.aggregate(F.col(name)).over(window).alias(name)
            for name, agg in aggregates.items()
        )
        return (
            df.where(F.isnotnull(self._slice))
            .groupBy(*self._keys, self._slice)
            .agg(
                *(aggregate_slice(agg).alias(name) for name, agg in aggregates.items())
            )
            .select(
                F.struct(*self._keys, self._slice).alias("_carried_to"),
                F.struct(*prefix_exprs).alias("_carried"),
            )
        )


def _preceding_window(keys: list[str], order: list[str], backwards: bool) -> WindowSpec:
    direction = F.desc if backwards else F.asc
    return (
        Window.partitionBy(*keys)
        .orderBy(*map(direction, order))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
