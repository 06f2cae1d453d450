"""Compare the generic operators with brute-force implementations on skewed data."""

import math
from collections import Counter
from datetime import date, timedelta
from fractions import Fraction
from random import Random

import pytest
from pyspark.sql import functions as F

from carelake.functions.dates import MICROS_PER_HOUR
from carelake.operators.distributions import (
    compute_distribution,
    exact_quantile,
    compute_histogram,
    rank_values,
)
from carelake.operators.ordered import (
    OrderedGroups,
    running_max,
    nearest_non_null,
    total,
)
from carelake.operators.skew import lookup_join
from carelake.operators.temporal import (
    as_of_join,
    find_covering_intervals,
    merge_day_spans,
    with_trailing_totals,
)
from tests.compare import rows
from tests.tables import at, make_df

KEYS = ["hot"] * 6 + ["a", "b", "c", None]


def timestamp_at_hour(hour: int):
    return at("2024-01-01") + timedelta(hours=hour)


def test_running_aggregates_in_both_directions(spark, any_slices):
    rng = Random(1)
    records = [
        (rng.choice(KEYS), index, rng.choice([None, None, rng.randint(-9, 9)]))
        for index in range(300)
    ]
    df = make_df(spark, "key string, place int, value int", records)
    groups = OrderedGroups(df, ["key"], ["place"])
    preceding_df = groups.before(
        df,
        so_far=total("value"),
        peak=running_max("value"),
        previous=nearest_non_null("value"),
    )
    result_df = groups.after(
        preceding_df, to_come=total("value"), following=nearest_non_null("value")
    )

    expected = []
    for key, index, _ in records:
        before = [
            value
            for other_key, _, value in records[:index]
            if other_key == key and value is not None
        ]
        after = [
            value
            for other_key, _, value in records[index + 1 :]
            if other_key == key and value is not None
        ]
        previous = next(reversed(before), None)
        following = next(iter(after), None)
        expected.append(
            (
                index,
                sum(before),
                max(before, default=None),
                previous,
                sum(after),
                following,
            )
        )
    assert (
        rows(
            result_df.select(
                "place", "so_far", "peak", "previous", "to_come", "following"
            )
        )
        == expected
    )


def test_hot_key_is_split_into_slices_near_target_size(spark, small_slices):
    df = spark.range(600).withColumn("key", F.lit("hot"))
    result_df = OrderedGroups(df, ["key"], ["id"]).before(df, earlier=total(F.lit(1)))
    (slice_col,) = set(result_df.columns) - {"id", "key", "earlier"}
    assert max(size for _, size in rows(result_df.groupBy(slice_col).count())) <= 24


@pytest.mark.parametrize("how", ["left", "inner"])
@pytest.mark.parametrize("dimension_rows", [5, 40])
def test_lookup_join_matches_standard_join(spark, small_slices, how, dimension_rows):
    rng = Random(2)
    fact_df = make_df(
        spark,
        "key int, n int",
        [(rng.choice([0, 0, None, n % 60]), n // 50) for n in range(400)],
    )
    dimension_df = make_df(
        spark,
        "key int, label string",
        [(key, f"label {key}") for key in range(dimension_rows)],
    )
    assert rows(lookup_join(fact_df, dimension_df, ["key"], how)) == rows(
        fact_df.join(dimension_df, "key", how)
    )


def test_lookup_join_distributes_duplicate_hot_key_rows_across_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.carelake.rowsPerSlice", "50")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.enabled", "false")
    duplicates_df = session.range(0, 2000, numPartitions=20).select(
        F.lit(0).cast("bigint").alias("id")
    )
    partition_sizes_df = (
        lookup_join(duplicates_df, session.range(100), ["id"])
        .groupBy(F.spark_partition_id())
        .count()
    )
    assert max(size for _, size in rows(partition_sizes_df)) <= 1000


@pytest.mark.parametrize("forward", [False, True])
@pytest.mark.parametrize("strict", [False, True])
def test_as_of_join(spark, small_slices, forward, strict):
    rng = Random(3)
    left, right = (
        [(n, rng.choice(KEYS), rng.choice([None, *range(12)])) for n in range(80)]
        for _ in "lr"
    )
    input_dfs = (
        make_df(spark, "n int, key string, time int", side)
        for side in (left + left[:9], right)
    )
    result_df = as_of_join(
        *input_dfs, ["key"], "time", "time", "n", forward=forward, strict=strict
    )

    def find_nearest_match(key, time):
        direction = 1 if forward else -1
        candidates = [
            (n, right_time)
            for n, right_key, right_time in right
            if right_key == key and None not in (key, time, right_time)
        ]
        ranked = [
            ((right_time - time) * direction, n * direction, n)
            for n, right_time in candidates
        ]
        return min((rank for rank in ranked if rank[0] >= strict), default=[None])[-1]

    assert rows(result_df.select("n", F.col("match.n").alias("partner"))) == [
        (n, find_nearest_match(*rest)) for n, *rest in left
    ]


def test_trailing_totals_include_window_start_and_exclude_current_row(
    spark, any_slices
):
    rng = Random(4)
    records = [
        (rng.choice(KEYS), timestamp_at_hour(n), rng.randint(-5, 50))
        for n in range(150)
    ]
    df = make_df(spark, "key string, time timestamp, value int", records)
    result_df = with_trailing_totals(df, ["key"], "time", "value", 10 * MICROS_PER_HOUR)

    expected = []
    for n, (key, time, _) in enumerate(records):
        window = [
            value
            for other_key, _, value in records[max(n - 10, 0) : n]
            if other_key == key
        ]
        expected.append((time, len(window), sum(window), next(reversed(window), None)))
    assert (
        rows(
            result_df.select("time", "trailing_count", "trailing_sum", "trailing_last")
        )
        == expected
    )


def test_find_covering_intervals_handles_nested_and_adjacent_intervals(
    spark, any_slices
):
    rng, keys = Random(5), KEYS[:-1]
    points = [
        (rng.choice(keys), timestamp_at_hour(rng.randrange(130))) for _ in range(250)
    ]
    start_hours = [rng.randrange(100) for _ in range(70)]
    intervals = [
        (
            rng.choice(keys),
            n,
            timestamp_at_hour(h),
            timestamp_at_hour(h + rng.choice([-1, 0, 1, 3, 25])),
        )
        for n, h in enumerate(start_hours)
    ]
    result_df = find_covering_intervals(
        make_df(spark, "key string, at timestamp", points),
        make_df(
            spark, "key string, id int, start timestamp, stop timestamp", intervals
        ),
    )

    expected = []
    for (key, time), point_count in sorted(Counter(points).items()):
        matches = [
            (time - start, n)
            for other_key, n, start, stop in intervals
            if other_key == key and start <= time <= stop
        ]
        expected.append(
            (key, time, point_count, len(matches), min(matches, default=[None])[-1])
        )
    assert rows(result_df) == expected


def test_overlapping_and_adjacent_day_spans_are_merged(spark):
    def make_date(day: int) -> date:
        return date(2024, 1, day)

    spans = [
        ("k", make_date(first), make_date(last))
        for first, last in [(1, 9), (1, 2), (3, 4), (10, 11), (14, 14), (14, 14)]
    ]
    merged_df = merge_day_spans(
        make_df(spark, "key string, first_day date, last_day date", spans), ["key"]
    )
    assert rows(merged_df) == [
        ("k", make_date(1), make_date(11), None),
        ("k", make_date(14), make_date(14), 2),
    ]


def test_exact_quantiles(spark, any_slices):
    rng = Random(6)
    quantiles = [Fraction(1, 4), Fraction(1, 2), Fraction(95, 100)]
    records = [
        (rng.choice(KEYS[:-1]), rng.choice([None, 7, rng.randrange(200)]))
        for _ in range(400)
    ]
    ranked_df = rank_values(
        make_df(spark, "key string, value int", records), ["key"], "value"
    )
    result_df = ranked_df.groupBy("key").agg(
        *(exact_quantile("value", quantile) for quantile in quantiles)
    )

    expected = []
    for key in sorted(set(KEYS[:-1])):
        values = sorted(
            value
            for other_key, value in records
            if other_key == key and value is not None
        )
        expected.append(
            (
                key,
                *(
                    values[math.ceil(quantile * len(values)) - 1]
                    for quantile in quantiles
                ),
            )
        )
    assert rows(result_df) == expected


def test_distribution_keeps_null_as_a_group(spark):
    df = make_df(spark, "gender string", zip(["F", "F", "M", None]))
    assert rows(compute_distribution(df, "gender")) == [
        (None, 1, 0.25),
        ("F", 2, 0.5),
        ("M", 1, 0.25),
    ]


@pytest.mark.parametrize(
    ("values", "bins"),
    [
        ([7, 7, None], [(7, 8, 2)]),
        ([0, 19], [(0, 1, 1), (19, 20, 1)]),
        ([0, 20], [(0, 2, 1), (20, 22, 1)]),
        ([-1, 95], [(-10, 0, 1), (90, 100, 1)]),
        ([None], []),
    ],
)
def test_histogram_uses_smallest_bin_width_that_fits(spark, values, bins):
    assert (
        rows(compute_histogram(make_df(spark, "age int", zip(values)), "age")) == bins
    )
