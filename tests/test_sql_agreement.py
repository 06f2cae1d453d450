"""Test that every model with a reference SQL query matches its rows, column names and types."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from carelake.fhir import sql as fhir_sql
from carelake.identity import sql as identity_sql
from carelake.ingest import sql as ingest_sql
from carelake.maintenance import sql as maintenance_sql
from carelake.marts import sql as marts_sql
from carelake.plans.models import find_models
from carelake.quality import sql as quality_sql
from carelake.reports import sql as reports_sql
from carelake.workspace import run_concurrently
from tests.compare import assert_matches_sql, fetch_sql_rows

MODELS = find_models()

STATEMENTS = {
    "csv_scan": ingest_sql.CSV_SCAN,
    "csv_schema_inference": ingest_sql.CSV_SCHEMA_INFERENCE,
    "ingest_with_quarantine": ingest_sql.INGEST_WITH_QUARANTINE,
    "landing_file_audit": ingest_sql.LANDING_FILE_AUDIT,
    "birth_dates": ingest_sql.BIRTH_DATES,
    "full_names": ingest_sql.FULL_NAMES,
    "lake_write": ingest_sql.LAKE_WRITE,
    "patient_projection": ingest_sql.PATIENT_PROJECTION,
    "fhir_bulk_export": fhir_sql.FHIR_BULK_EXPORT,
    "fhir_staging_layer": fhir_sql.FHIR_STAGING_LAYER,
    "fhir_claim_lines": fhir_sql.FHIR_CLAIM_LINES,
    "fhir_conditions": fhir_sql.FHIR_CONDITIONS,
    "fhir_documents": fhir_sql.FHIR_DOCUMENTS,
    "fhir_encounters": fhir_sql.FHIR_ENCOUNTERS,
    "fhir_medication_requests": fhir_sql.FHIR_MEDICATION_REQUESTS,
    "fhir_observations": fhir_sql.FHIR_OBSERVATIONS,
    "bundle_quarantine": fhir_sql.BUNDLE_QUARANTINE,
    "entry_unnest": fhir_sql.ENTRY_UNNEST,
    "fhir_resources": fhir_sql.FHIR_RESOURCES,
    "fhir_split_by_type": fhir_sql.FHIR_SPLIT_BY_TYPE,
    "patient_addresses": fhir_sql.PATIENT_ADDRESSES,
    "patient_versions": fhir_sql.PATIENT_VERSIONS,
    "resource_projection": fhir_sql.RESOURCE_PROJECTION,
    "resource_type_filter": fhir_sql.RESOURCE_TYPE_FILTER,
    "fhir_bundle_export": fhir_sql.FHIR_BUNDLE_EXPORT,
    "fhir_path_profile": fhir_sql.FHIR_PATH_PROFILE,
    "fhir_current_patients": fhir_sql.FHIR_CURRENT_PATIENTS,
    "fhir_patient_details": fhir_sql.FHIR_PATIENT_DETAILS,
    "fhir_patients": fhir_sql.FHIR_PATIENTS,
    "primary_names": fhir_sql.PRIMARY_NAMES,
    "staging_view": fhir_sql.STAGING_VIEW,
    "fhir_reference_integrity": fhir_sql.FHIR_REFERENCE_INTEGRITY,
    "check_accepted_values": quality_sql.CHECK_ACCEPTED_VALUES,
    "check_relationships": quality_sql.CHECK_RELATIONSHIPS,
    "csv_fhir_reconciliation": quality_sql.CSV_FHIR_RECONCILIATION,
    "encounter_reconciliation": quality_sql.ENCOUNTER_RECONCILIATION,
    "encounter_rule_violations": quality_sql.ENCOUNTER_RULE_VIOLATIONS,
    "birth_date_audit": quality_sql.BIRTH_DATE_AUDIT,
    "observation_outliers": quality_sql.OBSERVATION_OUTLIERS,
    "patient_column_profile": quality_sql.PATIENT_COLUMN_PROFILE,
    "source_freshness": quality_sql.SOURCE_FRESHNESS,
    "check_column_type": quality_sql.CHECK_COLUMN_TYPE,
    "check_not_null": quality_sql.CHECK_NOT_NULL,
    "check_unique": quality_sql.CHECK_UNIQUE,
    "quality_report": quality_sql.QUALITY_REPORT,
    "feed_volume_anomalies": quality_sql.FEED_VOLUME_ANOMALIES,
    "repeated_row_audit": quality_sql.REPEATED_ROW_AUDIT,
    "age_histogram": reports_sql.AGE_HISTOGRAM,
    "average_age": reports_sql.AVERAGE_AGE,
    "average_age_text": reports_sql.AVERAGE_AGE_TEXT,
    "birth_years": reports_sql.BIRTH_YEARS,
    "demographics_cube": reports_sql.DEMOGRAPHICS_CUBE,
    "demographics_report": reports_sql.DEMOGRAPHICS_REPORT,
    "fhir_age_pyramid": reports_sql.FHIR_AGE_PYRAMID,
    "gender_distribution": reports_sql.GENDER_DISTRIBUTION,
    "patient_ages": reports_sql.PATIENT_AGES,
    "patient_preview": reports_sql.PATIENT_PREVIEW,
    "total_patients": reports_sql.TOTAL_PATIENTS,
    "encounter_patient_as_of": maintenance_sql.ENCOUNTER_PATIENT_AS_OF,
    "patient_history": maintenance_sql.PATIENT_HISTORY,
    "patient_snapshot_diff": maintenance_sql.PATIENT_SNAPSHOT_DIFF,
    "deidentified_patients": maintenance_sql.DEIDENTIFIED_PATIENTS,
    "continuity_of_care": marts_sql.CONTINUITY_OF_CARE,
    "discharge_follow_up": marts_sql.DISCHARGE_FOLLOW_UP,
    "frequent_emergency_visitors": marts_sql.FREQUENT_EMERGENCY_VISITORS,
    "payer_periods": marts_sql.PAYER_PERIODS,
    "encounter_cost_mart": marts_sql.ENCOUNTER_COST_MART,
    "top_cost_patients": marts_sql.TOP_COST_PATIENTS,
    "comorbidity_pairs": marts_sql.COMORBIDITY_PAIRS,
    "frequent_condition_sets": marts_sql.FREQUENT_CONDITION_SETS,
    "concurrent_medications": marts_sql.CONCURRENT_MEDICATIONS,
    "medication_adherence": marts_sql.MEDICATION_ADHERENCE,
    "polypharmacy": marts_sql.POLYPHARMACY,
    "treatment_pathways": marts_sql.TREATMENT_PATHWAYS,
    "latest_vitals": marts_sql.LATEST_VITALS,
    "observation_encounter_matching": marts_sql.OBSERVATION_ENCOUNTER_MATCHING,
    "observations_current": marts_sql.OBSERVATIONS_CURRENT,
    "vital_rolling_baseline": marts_sql.VITAL_ROLLING_BASELINE,
    "blood_sugar_care_gaps": marts_sql.BLOOD_SUGAR_CARE_GAPS,
    "condition_incidence": marts_sql.CONDITION_INCIDENCE,
    "condition_prevalence": marts_sql.CONDITION_PREVALENCE,
    "mortality_rates": marts_sql.MORTALITY_RATES,
    "patient_summary": marts_sql.PATIENT_SUMMARY,
    "stratified_patient_sample": marts_sql.STRATIFIED_PATIENT_SAMPLE,
    "survival_after_diagnosis": marts_sql.SURVIVAL_AFTER_DIAGNOSIS,
    "care_episodes": marts_sql.CARE_EPISODES,
    "inpatient_census": marts_sql.INPATIENT_CENSUS,
    "readmissions_30_day": marts_sql.READMISSIONS_30_DAY,
    "hospital_scorecard": marts_sql.HOSPITAL_SCORECARD,
    "drug_safety_signals": marts_sql.DRUG_SAFETY_SIGNALS,
    "patient_record_merge": identity_sql.PATIENT_RECORD_MERGE,
    "fuzzy_duplicate_patients": identity_sql.FUZZY_DUPLICATE_PATIENTS,
    "patient_identity_clusters": identity_sql.PATIENT_IDENTITY_CLUSTERS,
    "patient_link_resolution": identity_sql.PATIENT_LINK_RESOLUTION,
}

# Models that use the skew-handling operators.
SLICED_MODELS = """
    care_episodes deidentified_patients encounter_cost_mart encounter_patient_as_of encounter_rule_violations
    fhir_bundle_export fuzzy_duplicate_patients landing_file_audit observation_encounter_matching observation_outliers
    patient_history patient_identity_clusters patient_link_resolution readmissions_30_day source_freshness
    stratified_patient_sample vital_rolling_baseline discharge_follow_up frequent_emergency_visitors payer_periods
    hospital_scorecard patient_record_merge
""".split()

# These models return results through a named table or view in the session catalog, so their runs cannot overlap.
CATALOG_MODELS = ("table_replace", "staging_view")


@pytest.mark.parametrize("name", STATEMENTS)
def test_model_matches_reference_sql(spark, sample_dir, awkward_dir, empty_dir, name):
    def compare_with_sql(data_dir: str) -> None:
        assert_matches_sql(MODELS[name](spark, data_dir), STATEMENTS[name], data_dir)

    with ThreadPoolExecutor(1 if name in CATALOG_MODELS else 3) as pool:
        list(pool.map(compare_with_sql, [sample_dir, awkward_dir, empty_dir]))


@pytest.mark.parametrize("name", STATEMENTS)
def test_reference_sql_returns_rows_on_edge_case_tables(awkward_dir, name):
    assert fetch_sql_rows(STATEMENTS[name], awkward_dir)


@pytest.mark.parametrize("name", SLICED_MODELS)
def test_splitting_hot_keys_preserves_results(spark, small_slices, awkward_dir, name):
    assert_matches_sql(MODELS[name](spark, awkward_dir), STATEMENTS[name], awkward_dir)


@pytest.mark.parametrize("name", [name for name in MODELS if name not in STATEMENTS])
def test_model_without_sql_has_same_schema_on_edge_case_and_empty_tables(
    spark, awkward_dir, empty_dir, name
):
    edge_case_result, empty_result = run_concurrently(
        spark,
        lambda data_dir: MODELS[name](spark, data_dir).toArrow(),
        [awkward_dir, empty_dir],
    )
    assert (edge_case_result.schema.names, edge_case_result.schema.types) == (
        empty_result.schema.names,
        empty_result.schema.types,
    )
