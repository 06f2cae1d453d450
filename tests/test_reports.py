"""Test demographic metrics and data quality checks on datasets small enough to verify by hand."""

import pytest

from carelake.ingest.patients import LAKE_SCHEMA
from carelake.quality.checks import (
    ChecksFailed,
    ColumnType,
    NotNull,
    Unique,
    find_duplicates,
    enforce_checks,
    run_checks,
)
from carelake.reports.demographics import build_dashboard
from carelake.sources.lake import write_lake
from tests.compare import rows
from tests.examples import EXPECTED_LAKE_ROWS
from tests.tables import make_df

CHECKS = [
    Unique("patient_id"),
    NotNull("patient_id"),
    NotNull("RACE"),
    ColumnType("birth_date", "date"),
]


def stored(spark, lake_dir, records) -> str:
    write_lake(make_df(spark, LAKE_SCHEMA, records), str(lake_dir))
    return str(lake_dir)


def test_dashboard_counts_every_row(spark, tmp_path):
    dashboard = build_dashboard(spark, stored(spark, tmp_path, EXPECTED_LAKE_ROWS))
    assert rows(dashboard.figures) == [
        *(
            ("age", label, 1, None, None)
            for label in ("-5..0", "0..5", "20..25", "40..45", "70..75")
        ),
        ("average_age", "mean", 28.2, None, "28.2"),
        ("gender", None, 1, 1 / 6, None),
        ("gender", "F", 3, 3 / 6, None),
        ("gender", "M", 2, 2 / 6, None),
        ("total", "patients", 6, None, None),
    ]
    assert [row.age for row in dashboard.preview.collect()] == [44, 24, None, 74, 0, -1]


def test_dashboard_uses_as_of_year(spark, tmp_path):
    dashboard = build_dashboard(
        spark, stored(spark, tmp_path, EXPECTED_LAKE_ROWS), as_of_year=2030
    )
    assert rows(dashboard.figures.where("section = 'average_age'").select("shown")) == [
        ("34.2",)
    ]


def test_dashboard_reports_zero_for_empty_table_and_raises_for_missing_table(
    spark, tmp_path
):
    with pytest.raises(FileNotFoundError):
        build_dashboard(spark, str(tmp_path))
    dashboard = build_dashboard(spark, stored(spark, tmp_path, []))
    assert rows(dashboard.figures) == [
        ("average_age", "mean", None, None, None),
        ("total", "patients", 0, None, None),
    ]


def test_run_checks_continues_after_first_failure(spark):
    patients_df = make_df(
        spark, LAKE_SCHEMA, EXPECTED_LAKE_ROWS + EXPECTED_LAKE_ROWS[:1]
    )
    assert rows(find_duplicates(patients_df, "patient_id")) == [("010", 2)]
    assert rows(run_checks(patients_df, CHECKS)) == [
        ("column_type", "birth_date", 0, True),
        ("not_null", "RACE", 0, True),
        ("not_null", "patient_id", 2, False),
        ("unique", "patient_id", 1, False),
    ]


def test_enforce_checks_reports_all_failures_and_accepts_empty_table(spark):
    enforce_checks(make_df(spark, LAKE_SCHEMA, []), CHECKS)
    with pytest.raises(
        ChecksFailed, match=r"unique\(patient_id\).*not_null\(patient_id\)"
    ):
        enforce_checks(make_df(spark, LAKE_SCHEMA, EXPECTED_LAKE_ROWS), CHECKS)
