"""Test the research data model for completeness, key uniqueness and referential integrity."""

import pytest

from carelake.functions.sql import DEDUPLICATED_PATIENTS
from carelake.marts.research import (
    SOURCE_TABLES,
    research_model_export,
    build_research_tables,
)
from carelake.sources.lake import read_lake
from carelake.sources.tables import SCHEMAS
from tests.compare import rows, fetch_sql_rows
from tests.tables import table

KNOWN_BIRTH_DATE_FILTER = (
    f"patient IN (SELECT patient FROM {DEDUPLICATED_PATIENTS} WHERE born IS NOT NULL)"
)


@pytest.fixture(scope="module")
def exported(spark, awkward_dir, tmp_path_factory) -> dict[str, list[dict]]:
    lake_dir = str(tmp_path_factory.mktemp("research"))
    summary_df = research_model_export(spark, awkward_dir, lake_dir)
    tables = {
        name: read_lake(spark, f"{lake_dir}/{name}").toArrow().to_pylist()
        for name in SOURCE_TABLES
    }
    assert dict(rows(summary_df.select("table_name", "row_count"))) == {
        name: len(tables[name]) for name in SOURCE_TABLES
    }
    return tables


@pytest.mark.parametrize("name", SOURCE_TABLES)
def test_primary_keys_are_unique_and_foreign_keys_are_valid(exported, name):
    primary_key = "person_id" if name == "death" else f"{name}_id"
    assert (
        0
        < len(exported[name])
        == len({row[primary_key] for row in exported[name]} - {None})
    )
    for parent in ("person", "visit_occurrence", "care_site"):
        foreign_keys = {row.get(f"{parent}_id") for row in exported[name]} - {None}
        assert foreign_keys <= {row[f"{parent}_id"] for row in exported[parent]}


@pytest.mark.parametrize(
    ("name", "dated_by"),
    [
        ("visit_occurrence", "start_time"),
        ("condition_occurrence", "start_date"),
        ("drug_exposure", "start_date"),
    ],
)
def test_every_dated_event_of_a_person_is_exported_once(
    exported, awkward_dir, name, dated_by
):
    events_sql = f"SELECT DISTINCT * FROM {SOURCE_TABLES[name]} WHERE {dated_by} IS NOT NULL AND {KNOWN_BIRTH_DATE_FILTER}"
    assert len(exported[name]) == len(fetch_sql_rows(events_sql, awkward_dir))


def test_event_maps_to_concept_valid_on_event_date(spark):
    mappings = [
        ("CX001", "condition", 41, None, None, "2022-06-30"),
        *[("CX001", "condition", 43, None, "2022-01-01", "2022-12-31")] * 2,
        ("CX001", "condition", 44, None, "2022-01-01", "2022-12-31"),
        ("CX001", "billing", 7, None, "2022-06-01", None),
    ]
    event_dates = ["2021-12-31", "2022-01-01", "2022-12-31", "2023-01-01"]
    records = {
        "patients": [{"id": "p", "birthdate": "1980-01-01"}],
        "conditions": [
            {"patient": "p", "code": code, "start_date": event_date}
            for event_date in event_dates
            for code in ("CX001", "CX002")
        ],
    }
    raw_tables = {name: table(spark, name, records.get(name, [])) for name in SCHEMAS}
    conditions_df = build_research_tables(
        raw_tables, table(spark, "concept_map", mappings)
    )["condition_occurrence"]
    actual = rows(
        conditions_df.select(
            "condition_source_value", "condition_start_date", "condition_concept_id"
        )
    )
    assert [concept_id for _, _, concept_id in actual] == [41, 43, 43, 0, 0, 0, 0, 0]
