"""Test the physical plan properties that determine job performance on large tables."""

import re

import pytest

from carelake.fhir import clinical
from carelake.fhir.conformance import find_violations
from carelake.fhir.patients import labelled_details, staged_patients
from carelake.ingest.deliveries import scan_files
from carelake.ingest.patients import patient_projection
from carelake.maintenance.changes import get_latest_changes
from carelake.marts.observations import latest_vitals
from carelake.marts.population import blood_sugar_care_gaps
from carelake.quality.consistency import check_accepted_values
from carelake.quality.staging import quality_report
from carelake.reports.demographics import average_age, fhir_age_pyramid, patient_preview
from carelake.sources.tables import read_table, read_tables

STAGING_MODELS = [
    staged_patients,
    labelled_details,
    clinical.staged_encounters,
    clinical.staged_conditions,
    clinical.staged_observations,
    clinical.staged_claim_lines,
]


@pytest.fixture
def plan(capsys):
    def explain(df) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize("model", STAGING_MODELS, ids=lambda model: model.__name__)
def test_bundles_are_parsed_once_in_the_jvm_and_not_shuffled(
    spark, sample_dir, plan, model
):
    plan_text = plan(model(read_table(spark, sample_dir, "fhir_bundles")))
    assert plan_text.count("parseJson") == 1
    assert not re.search(r"\bExchange|Python|Arrow", plan_text)


def test_validation_scans_once_without_a_shuffle(spark, sample_dir, plan):
    plan_text = plan(
        find_violations(
            *read_tables(spark, sample_dir, "fhir_bundles", "fhir_elements")
        )
    )
    assert plan_text.count("ReadSchema") == 1
    assert "Exchange" not in plan_text


def test_medication_requests_are_parsed_once_and_shuffled_only_by_bundle_id(
    spark, sample_dir, plan
):
    plan_text = plan(
        clinical.stage_medication_requests(
            read_table(spark, sample_dir, "fhir_bundles")
        )
    )
    assert (
        plan_text.count("parseJson")
        == plan_text.count("hashpartitioning(")
        == plan_text.count("hashpartitioning(bundle_id")
        == 1
    )
    assert not re.search("Python|Arrow|Join", plan_text)


@pytest.mark.parametrize(
    "model", [quality_report, fhir_age_pyramid, check_accepted_values]
)
def test_metrics_with_shared_counts_reuse_exchange(spark, sample_dir, plan, model):
    result_df = model(spark, sample_dir)
    result_df.collect()
    assert "ReusedExchange" in plan(result_df)


def test_patient_loads_are_not_shuffled(spark, sample_dir, plan):
    assert "Exchange" not in plan(patient_projection(spark, sample_dir))
    assert "Exchange" not in plan(
        scan_files(read_table(spark, sample_dir, "patient_files"))
    )


def test_average_age_prunes_unused_columns(spark, sample_dir, plan):
    assert "ReadSchema: struct<birthdate:string>" in plan(
        average_age(spark, sample_dir)
    )


def test_preview_avoids_global_sort(spark, sample_dir, plan):
    assert "TakeOrderedAndProject" in plan(patient_preview(spark, sample_dir))


def test_code_and_time_filters_are_pushed_down(spark, sample_dir, plan):
    assert "In(code, [OB101" in plan(latest_vitals(spark, sample_dir))
    pushed_filters = " ".join(
        re.findall("PushedFilters: .*", plan(blood_sugar_care_gaps(spark, sample_dir)))
    )
    for predicate in (
        "EqualTo(code,CX001)",
        "EqualTo(code,OB201)",
        "GreaterThanOrEqual(observed_at",
    ):
        assert predicate in pushed_filters


def test_latest_changes_are_partially_deduplicated_before_shuffle(
    spark, sample_dir, plan
):
    assert "row_number(), 1, Partial" in plan(
        get_latest_changes(read_table(spark, sample_dir, "patient_updates"))
    )
