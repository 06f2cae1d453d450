"""Tests that sketch-based estimates stay within their documented error bounds."""

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from random import Random

import pytest

from carelake.marts.observations import summarise_readings
from carelake.marts.utilization import approx_active_patients
from carelake.quality.profiles import find_frequent_values
from carelake.sources.lake import read_lake
from tests.compare import rows
from tests.tables import make_df, table, write_tables


def test_compact_sketches_estimate_distinct_patients_at_every_grouping_level(
    spark, tmp_path
):
    rng = Random(1)
    visits = [
        (f"p{rng.randrange(40_000)}", rng.choice("aab"), rng.choice([2023, 2024]))
        for _ in range(60_000)
    ]
    visits += [("", "c", 2024), ("", "c", 2024), (None, "d", 2024)]
    patients_by_group = defaultdict(set)
    for patient, org, year in visits[:-1]:
        for group in [
            ("organization_year", org, year),
            ("organization", org, None),
            ("year", None, year),
        ]:
            patients_by_group[group].add(patient)
        patients_by_group["all", None, None].add(patient)

    records = [
        {"patient": patient, "organization": org, "start_time": f"{year}-12-31"}
        for patient, org, year in visits
    ]
    estimates_df = approx_active_patients(
        spark, write_tables(tmp_path, encounters=records), f"{tmp_path}/sketches"
    )
    exact_counts = {
        group: len(patients) for group, patients in patients_by_group.items()
    }
    assert {row[:3]: row[3] for row in rows(estimates_df)} == pytest.approx(
        exact_counts, rel=0.05
    )
    assert (
        max(len(row[-1]) for row in rows(read_lake(spark, f"{tmp_path}/sketches")))
        < 17_000
    )


def test_reading_percentile_rank_error_is_within_half_a_percent(spark):
    rng = Random(2)
    values = {
        "many": sorted(round(rng.lognormvariate(3, 1), 3) for _ in range(30_000)),
        "one": [5.0],
    }
    readings = [(code, str(value)) for code in values for value in values[code]] + [
        ("one", "NaN"),
        ("none", "<1"),
    ]
    rng.shuffle(readings)
    records = [
        {"code": code, "units": "u", "value_text": text} for code, text in readings
    ]

    actual = rows(summarise_readings(table(spark, "observations", records)))
    assert [row[0] for row in actual] == list(values)
    for code, _, count, min_value, *estimates, max_value in actual:
        assert (count, min_value, max_value) == (
            len(values[code]),
            values[code][0],
            values[code][-1],
        )
        for quantile, estimate in zip([0.025, 0.5, 0.975], estimates, strict=True):
            assert bisect_left(values[code], estimate) <= (quantile + 0.005) * count + 1
            assert (
                bisect_right(values[code], estimate) >= (quantile - 0.005) * count - 1
            )


def test_finds_frequent_values_in_high_cardinality_column(spark):
    counts = Counter(
        {"placeholder": 30_000, "": 500, "just too rare": 399, None: 5_000}
    )
    values = [*counts.elements(), *map(str, range(69_101))]
    Random(3).shuffle(values)
    actual = rows(
        find_frequent_values(make_df(spark, "id string", zip(values)), {"ids": "id"})
    )
    assert [(value, total) for _, value, _, total in actual] == [
        ("", 100_000),
        ("placeholder", 100_000),
    ]
    assert all(abs(estimate - counts[value]) <= 100 for _, value, estimate, _ in actual)
