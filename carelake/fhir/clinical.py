"""Typed staging tables for clinical and billing resources, each built in one pass over the bundles with no joins."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from carelake.fhir.bundles import (
    ENTRY_KEY,
    first,
    read_bundle_table,
    extract_reference_id,
    extract_resources,
)
from carelake.functions.dates import instant, real_day
from carelake.functions.json import json_number

_REFERENCE_SCHEMA = "struct<reference: string>"
_CONCEPT_SCHEMA = "struct<coding: array<struct<system: string, code: string, display: string>>, text: string>"
_MONEY_SCHEMA = "struct<value: variant>"
_MEASUREMENT_FIELDS = f"""code: {_CONCEPT_SCHEMA}, valueQuantity: struct<value: variant, unit: string>,
    valueString: string, valueCodeableConcept: struct<text: string>"""
_AMOUNT_TYPE = "decimal(18,2)"
_AMOUNT_TOTAL_TYPE = "decimal(28,2)"


def _reference_id_column(field: str, alias: str) -> Column:
    return extract_reference_id(f"resource.{field}.reference").alias(alias)


def _explode_with_position(
    resources_df: DataFrame, array_col: str, position_col: str
) -> DataFrame:
    """Explode an array into ``element`` rows with 1-based positions. Null or empty arrays yield one row at 0."""
    exploded_df = resources_df.select(
        "*", F.posexplode_outer(array_col).alias(position_col, "element")
    )
    return exploded_df.withColumn(
        position_col, F.coalesce(F.col(position_col) + 1, F.lit(0))
    )


def staged_encounters(bundles: DataFrame) -> DataFrame:
    """Flatten Encounters. Timestamps need seconds and a UTC offset to be unambiguous, and are null otherwise."""
    fields = f"""status: string, class: struct<code: string>, type: array<{_CONCEPT_SCHEMA}>,
        subject: {_REFERENCE_SCHEMA}, serviceProvider: {_REFERENCE_SCHEMA}, period: struct<start: string, end: string>"""
    return extract_resources(bundles, "Encounter", fields).select(
        *ENTRY_KEY,
        F.col("resource.id").alias("encounter_id"),
        _reference_id_column("subject", "patient_id"),
        _reference_id_column("serviceProvider", "organization_id"),
        "resource.status",
        F.col("resource.class.code").alias("class_code"),
        first(first("resource.type")["coding"])["code"].alias("type_code"),
        instant("resource.period.start").alias("start_time"),
        instant("resource.period.end").alias("stop_time"),
    )


def staged_conditions(bundles: DataFrame) -> DataFrame:
    """Flatten Conditions. Onset and abatement keep the sender's local date, ignoring any UTC offset."""
    fields = f"""clinicalStatus: {_CONCEPT_SCHEMA}, code: {_CONCEPT_SCHEMA}, subject: {_REFERENCE_SCHEMA}, encounter: {_REFERENCE_SCHEMA},
        onsetDateTime: string, abatementDateTime: string"""
    codings_df = _explode_with_position(
        extract_resources(bundles, "Condition", fields),
        "resource.code.coding",
        "coding_no",
    )
    return codings_df.select(
        *ENTRY_KEY,
        "coding_no",
        F.col("resource.id").alias("condition_id"),
        _reference_id_column("subject", "patient_id"),
        _reference_id_column("encounter", "encounter_id"),
        first("resource.clinicalStatus.coding")["code"].alias("clinical_status"),
        F.col("element.system").alias("code_system"),
        "element.code",
        F.expr("if(coding_no = 0, resource.code.text, element.display) AS display"),
        real_day(F.substring("resource.onsetDateTime", 1, 10)).alias("onset_date"),
        real_day(F.substring("resource.abatementDateTime", 1, 10)).alias(
            "abatement_date"
        ),
    )


def staged_observations(bundles: DataFrame) -> DataFrame:
    """Flatten Observations. Only JSON numbers populate ``value_number``, and rows without a value are kept."""
    fields = f"""subject: {_REFERENCE_SCHEMA}, encounter: {_REFERENCE_SCHEMA}, effectiveDateTime: string,
        {_MEASUREMENT_FIELDS}, component: array<struct<{_MEASUREMENT_FIELDS}>>"""

    def get_measurement_field(path: str) -> Column:
        return F.expr(f"if(component_no = 0, resource.{path}, element.{path})")

    measurements_df = _explode_with_position(
        extract_resources(bundles, "Observation", fields),
        "resource.component",
        "component_no",
    )
    return measurements_df.select(
        *ENTRY_KEY,
        "component_no",
        F.col("resource.id").alias("observation_id"),
        _reference_id_column("subject", "patient_id"),
        _reference_id_column("encounter", "encounter_id"),
        instant("resource.effectiveDateTime").alias("observed_at"),
        first(get_measurement_field("code.coding"))["code"].alias("code"),
        json_number(get_measurement_field("valueQuantity.value")).alias("value_number"),
        get_measurement_field("valueQuantity.unit").alias("unit"),
        F.coalesce(
            get_measurement_field("valueString"),
            get_measurement_field("valueCodeableConcept.text"),
        ).alias("value_text"),
    )


def stage_medication_requests(bundles: DataFrame) -> DataFrame:
    """Flatten MedicationRequests and resolve their Medication references.

    The lookup window is partitioned by bundle and URL, so no window partition is larger than one bundle.
    """
    fields = f"""status: string, subject: {_REFERENCE_SCHEMA}, code: {_CONCEPT_SCHEMA},
        medicationCodeableConcept: variant, medicationReference: {_REFERENCE_SCHEMA}"""
    is_medication = F.col("resource.resourceType") == "Medication"
    medication_candidate = F.when(
        is_medication & F.isnotnull("url"), F.struct("entry_index", "resource.code")
    )
    requests_df = (
        extract_resources(bundles, ["MedicationRequest", "Medication"], fields)
        .withColumn(
            "url",
            F.when(is_medication, F.col("fullUrl")).otherwise(
                F.col("resource.medicationReference.reference")
            ),
        )
        .withColumn(
            "drug",
            F.min(medication_candidate).over(Window.partitionBy("bundle_id", "url")),
        )
        .where(~is_medication)
    )
    inline_concept = F.col("resource.medicationCodeableConcept")
    referenced_concept = F.col("drug.code")
    is_inline = inline_concept.isNotNull() & ~F.is_variant_null(inline_concept)
    concept = F.when(
        is_inline, F.try_variant_get(inline_concept, "$", _CONCEPT_SCHEMA)
    ).otherwise(referenced_concept)
    drug_source = (
        F.when(is_inline, "inline")
        .when(F.isnotnull("drug"), "reference")
        .otherwise("unresolved")
    )
    return requests_df.withColumn("coding", first(concept["coding"])).select(
        *ENTRY_KEY,
        F.col("resource.id").alias("request_id"),
        _reference_id_column("subject", "patient_id"),
        "resource.status",
        F.col("coding.code").alias("drug_code"),
        F.col("coding.display").alias("drug_name"),
        drug_source.alias("drug_source"),
    )


def staged_claim_lines(bundles: DataFrame) -> DataFrame:
    """Flatten Claims into line items.

    Amounts are rounded to cents, half away from zero. A claim without items yields one row with ``line_no`` 0.
    """
    fields = f"patient: {_REFERENCE_SCHEMA}, total: {_MONEY_SCHEMA}, item: array<struct<productOrService: {_CONCEPT_SCHEMA}, net: {_MONEY_SCHEMA}>>"
    zero = F.lit(0).cast(_AMOUNT_TOTAL_TYPE)

    def add_net_amount(acc: Column, item: Column) -> Column:
        return (
            acc + F.coalesce(json_number(item["net"]["value"], _AMOUNT_TYPE), zero)
        ).cast(_AMOUNT_TOTAL_TYPE)

    claims_df = extract_resources(bundles, "Claim", fields).withColumns(
        {
            "claim_total": json_number("resource.total.value", _AMOUNT_TYPE),
            "explained": F.coalesce(
                F.aggregate("resource.item", zero, add_net_amount), zero
            ),
        }
    )
    return _explode_with_position(claims_df, "resource.item", "line_no").select(
        *ENTRY_KEY,
        "line_no",
        F.col("resource.id").alias("claim_id"),
        _reference_id_column("patient", "patient_id"),
        first("element.productOrService.coding")["code"].alias("service_code"),
        json_number("element.net.value", _AMOUNT_TYPE).alias("net_amount"),
        "claim_total",
        (F.col("claim_total") - F.col("explained"))
        .cast(_AMOUNT_TOTAL_TYPE)
        .alias("unexplained"),
    )


def stage_documents(bundles: DataFrame) -> DataFrame:
    """Flatten DocumentReferences. Note text is never truncated."""
    fields = f"status: string, subject: {_REFERENCE_SCHEMA}, encounter: {_REFERENCE_SCHEMA}, description: string"
    return extract_resources(bundles, "DocumentReference", fields).select(
        *ENTRY_KEY,
        F.col("resource.id").alias("document_id"),
        _reference_id_column("subject", "patient_id"),
        _reference_id_column("encounter", "encounter_id"),
        "resource.status",
        "resource.description",
    )


def fhir_encounters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per Encounter, with ids extracted from references and timestamps in UTC."""
    return staged_encounters(read_bundle_table(spark, data_dir))


def fhir_conditions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per Condition coding; an uncoded diagnosis yields one row with its free text."""
    return staged_conditions(read_bundle_table(spark, data_dir))


def fhir_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per Observation component, or one for the Observation itself if it has no components."""
    return staged_observations(read_bundle_table(spark, data_dir))


def fhir_medication_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per prescription, with its drug given inline or resolved from a Medication in the same bundle."""
    return stage_medication_requests(read_bundle_table(spark, data_dir))


def fhir_claim_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per claim line, with decimal amounts and the claim total minus the sum of its lines."""
    return staged_claim_lines(read_bundle_table(spark, data_dir))


def fhir_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per clinical note (DocumentReference), with its patient, encounter and full text."""
    return stage_documents(read_bundle_table(spark, data_dir))
