"""Temporal joins and aggregations that avoid a per-key Cartesian product.

Each one merges its inputs into a single timeline per key and sweeps it once with running aggregates.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from carelake.operators.frames import known, union_by_name
from carelake.operators.ordered import OrderedGroups, nearest_non_null, total
from carelake.operators.skew import lookup_join
from carelake.workspace import checkpoint, checkpoint_with_count, checkpoint_with_metric


def as_of_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    left_time: str,
    right_time: str,
    tie_breaker: str,
    forward: bool = False,
    strict: bool = False,
    match: str = "match",
) -> DataFrame:
    """Return the distinct rows of ``left``, each with the closest row of ``right`` in the struct ``match``.

    By default, match the latest row at or before the left time, with ties going to the highest ``tie_breaker``.
    With ``forward``, match the earliest row at or after it, with ties going to the lowest. ``strict`` excludes
    equal times. Rows with a null key or time never match. The time columns can be of any orderable type.
    """
    right_sorts_first = forward == strict
    left_events = left.select(
        *keys,
        F.col(left_time).alias("_time"),
        F.lit(right_sorts_first).alias("_side"),
        F.struct("*").alias("_left"),
    )
    right_events = known(right, *keys, right_time).select(
        *keys,
        F.col(right_time).alias("_time"),
        F.lit(not right_sorts_first).alias("_side"),
        F.col(tie_breaker).alias("_tie"),
        F.struct("*").alias("_right"),
    )
    # The hash lets left rows with the same key and time be split across slices.
    timeline = union_by_name([left_events, right_events]).withColumn(
        "_spread", F.xxhash64("_left")
    )
    groups = OrderedGroups(timeline, keys, ["_time", "_side", "_tie", "_spread"])
    filled_df = (groups.after if forward else groups.before)(
        timeline.distinct(), _match=nearest_non_null("_right")
    )
    matched_row = F.when(F.isnotnull("_time"), F.col("_match"))
    return filled_df.where(F.isnotnull("_left")).select(
        "_left.*", matched_row.alias(match)
    )


def with_trailing_totals(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    value: str,
    window_micros: int,
    like: DataFrame | None = None,
) -> DataFrame:
    """Add ``trailing_count``, ``trailing_sum`` and ``trailing_last`` of ``value``.

    The window covers strictly earlier rows of the same key, up to ``window_micros`` back. Each row emits one
    entry and one exit event, so unlike a sliding window frame, the cost does not grow with the number of rows
    in the window. Timestamps must be non-null and unique per key. Sums are exact for decimals.
    """

    def build_timeline(source_df: DataFrame) -> DataFrame:
        events = source_df.withColumn("_step", F.explode(F.array(F.lit(1), F.lit(-1))))
        return events.withColumn(
            "_at",
            F.unix_micros(time_col) + F.when(is_entry, 0).otherwise(window_micros + 1),
        )

    is_entry = F.col("_step") == 1
    groups = OrderedGroups(
        build_timeline(df if like is None else like), keys, ["_at", "_step"]
    )
    running_totals = groups.before(
        build_timeline(df),
        trailing_count=total("_step"),
        trailing_sum=total(F.when(is_entry, F.col(value)).otherwise(-F.col(value))),
        trailing_last=nearest_non_null(F.when(is_entry, F.col(value))),
    )
    last_value = F.when(F.col("trailing_count") > 0, F.col("trailing_last")).alias(
        "trailing_last"
    )
    return running_totals.where(is_entry).select(
        *df.columns, "trailing_count", "trailing_sum", last_value
    )


def find_covering_intervals(points: DataFrame, intervals: DataFrame) -> DataFrame:
    """Find the closed intervals ``(key, id, start, stop)`` that contain each distinct point ``(key, at)``.

    Returns ``key``, ``at``, the point's row count as ``copies``, the number of ``intervals`` containing it, and
    the ``id`` of the one that started last, with ties going to the smallest id. No input value may be null.

    A sweep line counts the active intervals and numbers each key's points, which turns an interval into a
    range of point indices. As in a segment tree, a range is covered by two aligned blocks per power
    of two and a point lies in one, so the cost is O(n log n) even if all intervals contain all points.
    """
    start_event, point_event, stop_event = 0, 1, 2
    endpoints = F.array(
        F.struct(F.col("start").alias("at"), F.lit(start_event).alias("event")),
        F.struct(F.col("stop").alias("at"), F.lit(stop_event).alias("event")),
    )
    candidate_intervals = lookup_join(
        intervals.where("start <= stop"),
        points.select("key").distinct(),
        ["key"],
        "inner",
    )
    timeline = union_by_name(
        [
            candidate_intervals.select("key", "id", "start", F.inline(endpoints)),
            points.select("key", "at", F.lit(point_event).alias("event")),
        ]
    )
    is_point = F.col("event") == point_event
    events, event_count = checkpoint_with_count(
        timeline.groupBy(*timeline.columns).agg(F.count("*").alias("copies"))
    )
    groups = OrderedGroups(events, ["key"], ["at", "event", "id"], event_count)
    active_delta = point_event - F.col("event")
    running_totals = checkpoint(
        groups.before(
            events, number=total(is_point.cast("int")), intervals=total(active_delta)
        )
    )
    interval_blocks = (
        running_totals.where(~is_point)
        .groupBy("key", "id", "start")
        .agg(F.min("number").alias("low"), F.max("number").alias("high"))
        .where("high > low")
        .withColumn(
            "level",
            F.explode(
                F.sequence(F.lit(0), F.ceil(F.log2(F.expr("high - low"))).cast("int"))
            ),
        )
        .withColumns(
            {
                "first": F.expr("shiftright(low - 1, level) + 1"),
                "last": F.expr("shiftright(high, level) - 1"),
            }
        )
        .where("first <= last")
        .withColumn("block", F.explode(F.array("first", "last")))
        .groupBy("key", "level", "block")
        .agg(
            F.min(F.struct((-F.unix_micros("start")).alias("earliness"), "id")).alias(
                "best"
            )
        )
    )
    blocks, max_level = checkpoint_with_metric(
        interval_blocks, F.coalesce(F.max("level"), F.lit(0))
    )
    point_blocks = (
        running_totals.where(is_point)
        .select("key", "at", "copies", "intervals", "number")
        .withColumn(
            "level",
            F.explode(
                F.sequence(
                    F.lit(0), F.when(F.col("intervals") > 0, max_level).otherwise(0)
                )
            ),
        )
        .withColumn("block", F.expr("shiftright(number, level)"))
    )
    return (
        lookup_join(point_blocks, blocks, ["key", "level", "block"])
        .groupBy("key", "at", "copies", "intervals")
        .agg(F.min("best")["id"].alias("id"))
    )


def merge_day_spans(spans: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge overlapping or adjacent ``(first_day, last_day)`` spans for each key.

    ``gap_days`` counts the uncovered days before a merged span and is null for a key's first span. Spans are
    pre-aggregated to one per start day, so the number of calendar days bounds each window partition.
    """
    window = Window.partitionBy(*keys).orderBy("first_day")
    max_previous_end = F.max("last_day").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    gap = F.when(F.col("_idle") > 0, F.col("_idle"))
    return (
        spans.groupBy(*keys, "first_day")
        .agg(F.max("last_day").alias("last_day"))
        .withColumn("_idle", F.datediff("first_day", max_previous_end) - 1)
        .withColumn("_span", F.count(gap).over(window))
        .groupBy(*keys, "_span")
        .agg(
            F.min("first_day").alias("first_day"),
            F.max("last_day").alias("last_day"),
            F.max(gap).alias("gap_days"),
        )
        .drop("_span")
    )
