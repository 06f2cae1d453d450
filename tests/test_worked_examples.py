"""Test models against hand-calculated results. Each input includes a boundary case, a tie, a null and a duplicate."""

import math
from datetime import date
from decimal import Decimal

import pytest
from pytest import approx

from carelake.plans.models import find_models
from carelake.sources.lake import read_lake
from tests.compare import rows
from tests.tables import at, write_tables

day = date.fromisoformat


@pytest.fixture
def run(spark, tmp_path):
    """Return a function that runs a model on (column names, *rows) tables, duplicating each table's first row."""

    def run_model(name: str, *model_args, **tables: tuple) -> list[tuple]:
        records = {
            table: [
                dict(zip(columns.split(), row, strict=True))
                for row in (table_rows[0], *table_rows)
            ]
            for table, (columns, *table_rows) in tables.items()
        }
        return rows(
            find_models()[name](spark, write_tables(tmp_path, **records), *model_args)
        )

    return run_model


def test_mortality_rates(run):
    patients = (
        "id birthdate deathdate gender",
        ("turns 70", "1952-12-31", "2022-01-10", "F"),
        ("same day", "1952-01-01", "2022-01-10", "F"),
        ("same day", None, "2021-05-05", "M"),
        ("newborn", "2024-12-31", None, None),
        ("died before", "1950-01-01", "2020-12-31", "M"),
        ("never born", None, "2022-01-01", "M"),
    )
    assert run("mortality_rates", patients=patients) == [
        (2021, 60, "F", 730, 0, 0),
        (2022, 70, "F", 20, 2, 36_525),
        (2024, 0, None, 1, 0, 0),
    ]


def test_survival_after_diagnosis(run):
    death_dates = {
        "a": "2024-01-11",
        "b": "2024-12-31",
        "c": "2025-01-01",
        "d": "2024-01-21",
        "e": None,
    }
    patients = ("id deathdate", *death_dates.items())
    diagnosis_dates = {
        "a": "2024-01-01",
        "b": "2024-12-21",
        "c": "2024-12-21",
        "d": "2024-01-01",
        "e": "2024-01-01",
    }
    conditions = (
        "patient code start_date",
        *((patient, "X", start) for patient, start in diagnosis_dates.items()),
        ("a", "X", "2024-01-05"),
        ("a", "X", None),
        ("a", "after death", "2024-01-12"),
    )
    assert run(
        "survival_after_diagnosis", patients=patients, conditions=conditions
    ) == [
        ("X", 10, 5, 2, approx(3 / 5)),
        ("X", 20, 2, 1, approx(3 / 10)),
    ]


def test_condition_prevalence(run):
    patients = (
        "id birthdate deathdate",
        ("a", "1984-12-31", None),
        ("b", "1975-01-01", "2025-01-01"),
        ("c", "1975-01-01", None),
        ("thirty-nine", "1985-01-01", None),
        ("dead", "1980-01-01", "2024-12-31"),
    )
    conditions = (
        "patient code start_date stop_date",
        ("a", "X", "2024-12-31", None),
        ("b", "X", "2024-12-31", "2024-12-31"),
        ("c", "X", "2020-01-01", "2024-12-30"),
        ("thirty-nine", "X", None, None),
        ("dead", "X", "2020-01-01", None),
    )
    assert run("condition_prevalence", patients=patients, conditions=conditions) == [
        ("X", 40, 2, 3, approx(2 / 3))
    ]


def test_condition_incidence(run):
    patients = (
        "id birthdate deathdate",
        ("a", "2023-12-31", None),
        ("b", "1980-01-01", "2024-01-01"),
        ("undated", "1980-01-01", None),
        ("earlier", "1980-01-01", None),
        ("too young", "2024-01-01", None),
    )
    conditions = (
        "patient code start_date",
        *(
            (patient, "X", "2024-01-01")
            for patient in ("a", "b", "earlier", "too young")
        ),
        ("earlier", "X", "2023-12-31"),
        ("undated", "X", None),
    )
    assert run("condition_incidence", patients=patients, conditions=conditions) == [
        ("X", 2, 3, approx(2 / 3))
    ]


def test_inpatient_census(run):
    encounters = (
        "id encounter_class organization start_time stop_time",
        ("two nights", "inpatient", "h", "2024-03-01 23:59:59", "2024-03-03 00:00"),
        ("no night", "inpatient", "h", "2024-03-03 00:00", "2024-03-03 00:00"),
        ("from before", "inpatient", "h", "2020-12-30", "2021-01-02"),
        ("open", "inpatient", "h", "2024-03-01", None),
        ("nowhere", "inpatient", None, "2024-03-01", "2024-03-02"),
    )
    assert run("inpatient_census", encounters=encounters) == [
        ("h", day("2021-01-01"), 0, 0, 1),
        ("h", day("2021-01-02"), 0, 1, 0),
        ("h", day("2024-03-01"), 1, 0, 1),
        ("h", day("2024-03-02"), 0, 0, 1),
        ("h", day("2024-03-03"), 1, 2, 0),
    ]


def test_top_cost_patients(run):
    encounters = (
        "id patient payer start_time payer_coverage",
        ("first", "z", "p", "2024-01-01 00:00", "50"),
        ("last", "z", "p", "2024-12-31 23:59:59", "30"),
        ("unknown", "z", "p", "2024-06-01", None),
        ("refund", "y", "p", "2024-06-01", "-5"),
        *((f"e{i}", f"tied {i:02}", "p", "2024-06-01", "1") for i in range(20)),
    )
    result = run("top_cost_patients", encounters=encounters)
    assert (len(result), result[0], result[-1]) == (
        20,
        ("p", 2024, 1, "z", Decimal(80), 2, approx(0.8), approx(0.8)),
        ("p", 2024, 20, "tied 18", Decimal(1), 1, approx(0.01), approx(0.99)),
    )


SUPPLIES = (
    "patient code start_date stop_date",
    ("a", "A", "2024-01-01", "2024-01-10"),
    ("a", "A", "2024-01-05", "2024-01-20"),
    ("a", "B", "2024-01-01", "2024-01-20"),
    ("a", "C", "2024-01-20", "2024-01-25"),
    ("a", "D", "2024-01-01", None),
    ("b", "A", "2024-01-01", "2024-01-03"),
    ("b", "B", "2024-01-02", "2024-01-09"),
    ("b", "C", "2024-01-10", "2024-01-12"),
)


def test_concurrent_medications(run):
    assert run("concurrent_medications", medications=SUPPLIES) == [
        ("A", "B", 2, 22, 20),
        ("A", "C", 1, 1, 1),
        ("B", "C", 1, 1, 1),
    ]


def test_polypharmacy(run):
    assert run("polypharmacy", medications=SUPPLIES) == [("a", day("2024-01-20"), 1, 3)]


def test_treatment_pathways(run):
    diagnosis_dates = {
        "a": "2024-01-01",
        "b": "2024-01-02",
        "untreated": "2024-01-01",
        "undated": None,
    }
    conditions = (
        "patient code start_date",
        *((patient, "CX001", start) for patient, start in diagnosis_dates.items()),
    )
    assert run("treatment_pathways", conditions=conditions, medications=SUPPLIES) == [
        ("", 1, approx(1 / 3)),
        ("A > B > D", 1, approx(1 / 3)),
        ("B > C", 1, approx(1 / 3)),
    ]


def test_continuity_of_care(run):
    visits = [
        ("a", "y"),
        ("a", "y"),
        ("a", "x"),
        ("a", "x"),
        ("a", None),
        ("two", "x"),
        ("two", "x"),
        ("one", "x"),
    ]
    encounters = (
        "id encounter_class patient organization",
        *((f"e{i}", "wellness", *visit) for i, visit in enumerate(visits)),
        ("urgent", "emergency", "a", "y"),
    )
    assert run("continuity_of_care", encounters=encounters) == [
        ("a", 4, 2, "x", 0.5, approx(1 / 3)),
        ("two", 2, 1, "x", 1, 1),
    ]


def test_payer_periods(run):
    encounters = (
        "id patient payer start_time payer_coverage",
        ("1", "a", "old", "2024-01-01", "10"),
        ("2", "a", None, "2024-02-01", "99"),
        ("4", "a", "new", "2024-03-01", None),
        ("3", "a", "old", "2024-03-01", "5"),
        ("5", "a", "old", "2024-03-01 00:00:00.000001", "1"),
    )
    assert run("payer_periods", encounters=encounters) == [
        ("a", 1, "old", at("2024-01-01"), at("2024-03-01"), 2, 15),
        ("a", 2, "new", at("2024-03-01"), at("2024-03-01"), 1, 0),
        ("a", 3, "old", *[at("2024-03-01 00:00:00.000001")] * 2, 1, 1),
    ]


def test_feed_volume_anomalies(run):
    def build_feed(day_29_count: int) -> tuple:
        """Build a feed with a baseline of 25 rows a day, counting the duplicate. Four standard deviations = 20 rows."""
        baseline = [
            (f"2024-03-{day_of_month:02} 23:59:59", None)
            for day_of_month in range(1, 29)
            for _ in range(25)
        ]
        return (
            "received_at patient",
            *baseline[1:],
            *[("2024-03-29", None)] * day_29_count,
            ("2024-03-31", None),
        )

    result = run(
        "feed_volume_anomalies", encounters=build_feed(45), observations=build_feed(46)
    )
    assert [
        (source, dt.day, count, status)
        for source, dt, count, _, status in result
        if 28 <= dt.day <= 30
    ] == [
        ("encounters", 28, 25, "unknown"),
        ("encounters", 29, 45, "normal"),
        ("encounters", 30, 0, "low"),
        ("observations", 28, 25, "unknown"),
        ("observations", 29, 46, "high"),
        ("observations", 30, 0, "low"),
    ]


def test_patient_history(run):
    updates = (
        "update_id id change_kind changed_at last_name",
        (1, "a", "upsert", "2024-01-01", None),
        (2, "a", "upsert", "2024-02-01", None),
        (4, "a", "upsert", "2024-03-01", "Wins"),
        (3, "a", "upsert", "2024-03-01", "Loses"),
        (5, "a", "delete", "2024-04-01", None),
        (6, "a", "upsert", "2024-05-01", "Wins"),
        (7, None, "upsert", "2024-05-01", "Nobody"),
    )
    assert [
        (row[1], row[4], *row[7:])
        for row in run("patient_history", patient_updates=updates)
    ] == [
        (1, None, at("2024-01-01"), at("2024-03-01"), False),
        (2, "Wins", at("2024-03-01"), at("2024-04-01"), False),
        (3, "Wins", at("2024-05-01"), None, True),
    ]


def test_hospital_scorecard(run):
    patients = (
        "id birthdate deathdate",
        ("30 days", "1954-12-31", "2024-01-31"),
        ("31 days", "1945-01-01", "2024-02-01"),
    )
    encounters = (
        "id encounter_class organization patient start_time stop_time total_claim_cost",
        ("1", "inpatient", "x", "30 days", "2024-01-01", "2024-01-04", "100"),
        ("2", "inpatient", "y", "31 days", "2024-01-01", "2024-01-02", "0"),
        ("after death", "inpatient", "y", "31 days", "2024-02-02", "2024-02-03", None),
    )
    assert run("hospital_scorecard", patients=patients, encounters=encounters) == [
        ("x", "cost", 1, 100, 100, 1),
        ("x", "death", 1, 1, 0.5, 2),
        ("x", "stay_days", 1, 3, 2, 1.5),
        ("y", "death", 1, 0, 0.5, 0),
        ("y", "stay_days", 1, 1, 2, 0.5),
    ]


def test_drug_safety_signals(run):
    onsets = [
        *["2024-12-27"] * 12,
        "2024-12-28",
        "2024-06-30",
        "2024-01-02",
        "2024-01-01",
        None,
    ]
    medications = (
        "patient code start_date",
        *((f"p{i}", "drug", "2024-06-30") for i in range(len(onsets))),
        ("too late", "drug", "2024-07-01"),
    )
    conditions = (
        "patient code start_date",
        *((f"p{i}", "rash", onset) for i, onset in enumerate(onsets)),
    )
    lower_bound = 12.5 / 1.5 * math.exp(-1.96 * math.sqrt(1 / 12.5 + 1 / 1.5))
    assert run(
        "drug_safety_signals", medications=medications, conditions=conditions
    ) == [("drug", "rash", 17, 1, 12, approx(12.5 / 1.5), approx(lower_bound), True)]


def test_patient_record_merge(spark, run, tmp_path):
    patients = (
        "id ssn passport birthdate first_name last_name",
        ("c", "1", None, "1900-01-01", "Zoe", "Roy"),
        ("b", "1", "2", "1900-01-01", "Ann", "Wu"),
        ("a", None, "2", "1980-03-15", "", "Wu"),
        ("alone", "999-000-000000", None, "1980", None, None),
    )
    conditions = ("patient", ("c",), ("a",), ("stranger",), (None,))
    for _ in range(2):
        assert run(
            "patient_record_merge",
            f"{tmp_path}/lake",
            patients=patients,
            conditions=conditions,
        ) == [
            ("a", 3, "1980-03-15", "Ann", "Wu", None, None, 3, 2),
            ("alone", 1, None, None, None, None, None, 0, 0),
        ]
    remapped_df = read_lake(spark, f"{tmp_path}/lake/conditions").select(
        "patient", "original_patient"
    )
    assert rows(remapped_df) == [
        (None, None),
        ("a", "a"),
        ("a", "c"),
        ("a", "c"),
        ("stranger", "stranger"),
    ]
