"""Tests for flattening FHIR bundles and handling malformed documents."""

import json
from datetime import date
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from carelake.fhir import patients as patient_models
from carelake.fhir.bulk import export_resources
from carelake.fhir.bundles import (
    MAX_NESTING,
    RAW_JSON,
    explode_entries,
    register_resources_function,
    resources,
    filter_stored_resources,
)
from carelake.fhir.clinical import (
    stage_documents,
    staged_encounters,
    stage_medication_requests,
)
from carelake.fhir.entries import route_bundles, split_by_type
from carelake.fhir.export import build_bundle_pages, fhir_bundle_export
from carelake.fhir.patients import (
    build_staging_model,
    publish_current_patients,
    publish_staged_patients,
    register_staging_view,
    staged_patients,
)
from carelake.fhir.references import check_reference_integrity
from carelake.quality.checks import ChecksFailed, NotNull
from carelake.sources.lake import read_lake
from tests.compare import rows
from tests.examples import BUNDLES, patient
from tests.tables import bundle, make_bundle_records, make_df, table

# Synthetic malformed documents, mapped to their expected quarantine reasons.
MALFORMED_BUNDLE_REASONS = {
    " \n": "blank",
    BUNDLES[0][:-1]: "not_json",
    BUNDLES[0] + " and more": "not_json",
    BUNDLES[0] + ",1]": "not_json",
    "[]": "not_object",
    '{"entry":{"a":1}}': "entry_not_array",
}


def bundles(spark, *documents):
    return table(spark, "fhir_bundles", make_bundle_records(*documents))


def test_explode_entries_returns_one_row_per_entry(spark):
    actual = rows(
        explode_entries(bundles(spark, *BUNDLES)).select("bundle_id", "entry_index")
    )
    assert actual == [(0, 0), (0, 1), (1, 0), (1, 1), (2, 0), (3, 0), (3, 1), (3, 2)]


def test_patient_staging_extracts_by_position_and_keeps_raw_dates(spark):
    assert rows(staged_patients(bundles(spark, *BUNDLES))) == [
        (None, None, None, None, None),
        ("p1", "1980-02-30", "Rivera", None, None),
        ("p1", "1980-03-15", "Rivera", "Ana", "female"),
        ("p2", "1990", None, None, "male"),
    ]


def test_staging_view_is_typed_and_replaces_previous_definition(spark):
    register_staging_view(bundles(spark, BUNDLES[0]))
    register_staging_view(bundles(spark, *BUNDLES))
    assert rows(spark.sql("SELECT birth_date FROM stg_fhir_patients")) == [
        (None,)
    ] * 3 + [(date(1980, 3, 15),)]


def test_full_resources_are_extracted_from_any_column(spark):
    resources_df = resources(
        make_df(spark, "`the text` string", zip(BUNDLES)),
        "the text",
        "Encounter",
        "Pat'ient",
    )
    ((resource_id, content),) = rows(
        resources_df.select("resource_id", F.to_json("resource_content"))
    )
    assert (resource_id, json.loads(content)) == (
        "e1",
        json.loads(BUNDLES[0])["entry"][1]["resource"],
    )


@pytest.mark.parametrize("document", ["{bad", '{"entry":{"a":1}}'])
def test_strict_mode_raises_only_on_malformed_bundles(spark, document):
    assert (
        resources(bundles(spark, *BUNDLES), RAW_JSON, "Patient", strict=True).count()
        == 4
    )
    with pytest.raises(Exception, match="Unreadable bundle"):
        resources(bundles(spark, document), RAW_JSON, "Patient", strict=True).count()


def test_sql_table_function_extracts_resources(spark):
    register_resources_function(spark)
    bundles(spark, *BUNDLES, *MALFORMED_BUNDLE_REASONS).createOrReplaceTempView(
        "documents"
    )
    query = "SELECT r.resource_id FROM documents, LATERAL fhir_resources(raw_json_data, {}) r"
    assert rows(spark.sql(query.format("'Patient'"))) == [
        (None,),
        ("p1",),
        ("p1",),
        ("p2",),
    ]
    assert rows(spark.sql(query.format('"Pat\'ient"'))) == []
    with pytest.raises(Exception, match="Unreadable bundle"):
        rows(spark.sql(query.format("'Patient', strict => true")))


def test_catalog_table_reflects_latest_successful_build(
    spark, tmp_path, crash_before_publishing
):
    reader_session = spark.newSession()
    for num_bundles, num_patients in ((1, 1), (4, 4)):
        build_staging_model(bundles(spark, *BUNDLES[:num_bundles]), str(tmp_path))
        assert reader_session.table("stg_fhir_patients").count() == num_patients
    crash_before_publishing("stg_fhir_patients")
    with pytest.raises(OSError, match="simulated crash"):
        build_staging_model(bundles(spark), str(tmp_path))
    assert reader_session.table("stg_fhir_patients").count() == 4


def make_nested_bundle(depth: int) -> str:
    return bundle(patient(id="deep", extension="here")).replace(
        '"here"', "[" * depth + "]" * depth
    )


def test_staging_handles_long_strings_and_deep_nesting(spark, tmp_path):
    note = {
        "resourceType": "DocumentReference",
        "id": "note",
        "description": "x" * 25_000_000,
    }
    bundles_df = bundles(
        spark,
        bundle(note, patient(id="wordy")),
        make_nested_bundle(1_100),
        make_nested_bundle(100_000)[:-1],
    )
    assert rows(stage_documents(bundles_df).select(F.length("description"))) == [
        (25_000_000,)
    ]
    assert rows(
        publish_staged_patients(bundles_df, str(tmp_path)).read().select("patient_id")
    ) == [("deep",), ("wordy",)]
    assert rows(
        read_lake(spark, f"{tmp_path}/unreadable_bundles").select("bundle_id")
    ) == [(2,)]


def test_valid_json_over_nesting_limit_raises_with_bundle_id(spark):
    assert (
        staged_patients(bundles(spark, make_nested_bundle(MAX_NESTING - 10))).count()
        == 1
    )
    with pytest.raises(Exception, match="Bundle 1 is valid JSON, but"):
        staged_patients(bundles(spark, BUNDLES[0], make_nested_bundle(100_000))).count()


def test_bulk_export_preserves_numeric_literals_deduplicates_and_quarantines(
    spark, tmp_path
):
    observation = '{"id":1.50,"note":"a \\"2.0\\",","resourceType":"Observation","values":[7.10,-1e2,0]}'
    documents = [
        f'{{"entry": [{{"resource": {observation}}}]}}',
        *BUNDLES,
        '{"entry": [{"resource": {"id": 01}}]}',
    ]
    export_table = export_resources(bundles(spark, *documents), str(tmp_path))
    assert rows(export_table.read(partitions=["Observation"]).select("value")) == [
        (observation,)
    ]
    assert export_table.read().count() == 5
    quarantined_df = read_lake(spark, f"{tmp_path}/set_aside").drop("value")
    assert rows(quarantined_df) == [
        (4, 0, "no_id"),
        (4, 1, "no_type"),
        (4, 2, "no_type"),
    ]


def test_bulk_export_writes_plain_directory_per_resource_type(spark, tmp_path):
    export_resources(bundles(spark, "{}"), str(tmp_path))
    assert read_lake(spark, f"{tmp_path}/resources").count() == 0
    for _ in range(2):
        export_resources(
            bundles(spark, bundle(patient(id="p1"), patient(id="p2"))), str(tmp_path)
        )
    assert spark.read.text(f"{tmp_path}/resources/resource_type=Patient").count() == 2
    assert (
        rows(read_lake(spark, f"{tmp_path}/resources").select("resource_type"))
        == [("Patient",)] * 2
    )


def test_staging_quarantines_malformed_bundles(spark, tmp_path):
    for _ in range(2):
        staged_table = publish_staged_patients(
            bundles(spark, *MALFORMED_BUNDLE_REASONS, *BUNDLES), str(tmp_path)
        )
    quarantined_df = read_lake(spark, f"{tmp_path}/unreadable_bundles").select(
        "bundle_id", RAW_JSON, "reason"
    )
    assert rows(quarantined_df) == [
        (index, *case) for index, case in enumerate(MALFORMED_BUNDLE_REASONS.items())
    ]
    assert staged_table.read().count() == 4


def test_each_bundle_is_routed_to_exactly_one_partition(spark, tmp_path):
    documents = [*MALFORMED_BUNDLE_REASONS, *BUNDLES]
    routed_table = route_bundles(bundles(spark, *documents), str(tmp_path))
    assert rows(routed_table.read().select("bundle_id", RAW_JSON)) == list(
        enumerate(documents)
    )
    assert rows(routed_table.read(partitions=["accepted"]).select(RAW_JSON)) == sorted(
        zip(BUNDLES[:4])
    )


def test_split_by_type_is_idempotent_and_filterable_by_type(spark, tmp_path):
    for _ in range(2):
        resources_table = split_by_type(bundles(spark, *BUNDLES), str(tmp_path))
    assert resources_table.read().count() == 8
    for resource_type, ids in {
        "Encounter": [("e1",)],
        "patient": [("x",)],
        "Claim": [],
    }.items():
        assert (
            rows(
                filter_stored_resources(resources_table.read(), resource_type).select(
                    "resource_id"
                )
            )
            == ids
        )


def test_current_patients_are_published_only_if_checks_pass(
    spark, tmp_path, monkeypatch
):
    newer_version = patient(
        id="p1", gender="other", meta={"lastUpdated": "2024-03-01T10:00:00Z"}
    )
    late_older_version = patient(
        id="p1", gender="male", meta={"lastUpdated": "2024-03-01T11:00:00+02:00"}
    )
    bundles_df = bundles(
        spark, bundle(newer_version, patient(id="")), bundle(late_older_version)
    )
    current_table = publish_current_patients(bundles_df, str(tmp_path))
    assert read_lake(spark, f"{tmp_path}/patients_without_id").count() == 1

    monkeypatch.setattr(patient_models, "STAGING_CHECKS", [NotNull("birth_date")])
    with pytest.raises(ChecksFailed):
        publish_current_patients(bundles(spark, *BUNDLES), str(tmp_path))
    assert rows(current_table.read().select("patient_id", "gender", "copies")) == [
        ("p1", "other", 2)
    ]


def test_references_are_resolved_within_large_bundle(spark):
    entries = []
    for key in map(str, range(20_000)):
        medication = {
            "resourceType": "Medication",
            "id": key,
            "code": {"coding": [{"code": key}]},
        }
        references = {
            "medicationReference": {"reference": f"urn:uuid:{key}"},
            "subject": {"reference": f"x/{key}"},
        }
        entries.append(
            {"resource": {"resourceType": "MedicationRequest", "id": key, **references}}
        )
        entries.append({"fullUrl": f"urn:uuid:{key}", "resource": medication})
    large_bundle_df = bundles(spark, json.dumps({"entry": entries}))
    assert (
        stage_medication_requests(large_bundle_df)
        .where("drug_code = request_id")
        .count()
        == 20_000
    )
    assert rows(
        check_reference_integrity(large_bundle_df).select(
            "field", "same_bundle", "dangling"
        )
    ) == [
        ("medicationReference", 20_000, 0),
        ("subject", 0, 20_000),
    ]


def test_encounters_round_trip_through_paginated_export(spark, any_slices):
    records = [
        {"id": f"e{n:02}", "patient": "busy", "start_time": f"2024-01-01 00:00:{n:02}"}
        for n in range(40)
    ]
    patients_df = table(
        spark, "patients", [{"id": "busy", "first_name": 'A "B"'}, {"id": "idle"}]
    )
    encounters_df = table(spark, "encounters", records)
    pages_df = build_bundle_pages(
        patients_df, encounters_df.union(encounters_df), page_size=20
    ).withColumn("bundle_id", F.col("page_no"))
    assert rows(pages_df.select("patient_id", "page_no", "entries")) == [
        ("busy", 1, 21),
        ("busy", 2, 21),
        ("idle", 1, 1),
    ]
    staged_df = staged_encounters(pages_df).select(
        "encounter_id", "patient_id", "start_time"
    )
    assert rows(staged_df) == rows(encounters_df.select("id", "patient", "start_time"))


def test_bundle_export_writes_one_document_per_line(spark, awkward_dir, tmp_path):
    pages_df = fhir_bundle_export(spark, awkward_dir, str(tmp_path))
    lines = [
        line
        for file in Path(tmp_path).rglob("part-*")
        for line in file.read_text().splitlines()
    ]
    assert sorted(zip(lines)) == rows(pages_df.select(RAW_JSON))
