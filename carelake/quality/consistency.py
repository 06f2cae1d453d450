"""Consistency checks: referential integrity, accepted values, business rules and cross-source reconciliation."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carelake.fhir.bundles import read_bundle_table
from carelake.fhir.clinical import staged_encounters
from carelake.fhir.patients import staged_patients
from carelake.functions.dates import utc_day
from carelake.functions.text import has_conflicting_values, empty_to_null, is_non_empty
from carelake.marts.entities import people
from carelake.operators.frames import matching_labels, union_by_name
from carelake.operators.skew import lookup_join
from carelake.quality.checks import ForeignKey, count_orphans, find_unaccepted_values
from carelake.sources.tables import read_table, read_tables

_EVENT_TABLES = ("observations", "conditions", "medications")

FOREIGN_KEYS = (
    *(
        ForeignKey(table, "patient", "patients")
        for table in ("encounters", *_EVENT_TABLES)
    ),
    *(ForeignKey(table, "encounter", "encounters") for table in _EVENT_TABLES),
    *(ForeignKey(table, "payer", "payers") for table in ("encounters", "medications")),
    ForeignKey("encounters", "organization", "organizations"),
)

# The accepted values for each coded column.
ACCEPTED_VALUES = {
    ("patients", "gender"): ("F", "M"),
    ("patients", "race"): ("white", "black", "asian", "native", "hawaiian", "other"),
    ("encounters", "encounter_class"): (
        "wellness",
        "ambulatory",
        "outpatient",
        "urgentcare",
        "emergency",
        "inpatient",
        "virtual",
        "home",
    ),
    ("fhir_patients", "gender"): ("female", "male", "other", "unknown"),
}

# The FHIR gender for each gender code of the CSV export.
FHIR_GENDERS = {"F": "female", "M": "male", "U": "unknown"}


def check_relationships(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check referential integrity by counting the orphaned rows for every foreign key."""
    table_names = {name for key in FOREIGN_KEYS for name in (key.table, key.parent)}
    return count_orphans(
        {name: read_table(spark, data_dir, name) for name in table_names}, FOREIGN_KEYS
    )


def check_accepted_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return coded values not in ``ACCEPTED_VALUES``. Matching is case- and whitespace-sensitive; nulls pass."""
    sources = {
        name: read_table(spark, data_dir, name) for name in ("patients", "encounters")
    }
    sources["fhir_patients"] = staged_patients(read_bundle_table(spark, data_dir))
    return union_by_name(
        find_unaccepted_values(sources[source], column, accepted).select(
            F.lit(source).alias("source"), F.lit(column).alias("column_name"), "*"
        )
        for (source, column), accepted in ACCEPTED_VALUES.items()
    )


def find_rule_violations(encounters: DataFrame, patients: DataFrame) -> DataFrame:
    """Return one row per encounter and violated rule. A comparison with a null operand is not a violation.

    Deduplication runs last, so only the few violations are shuffled.
    """
    start_date = utc_day("start_time")
    rules = {
        "stop_before_start": F.expr("stop_time < start_time"),
        "before_birth": start_date < F.col("born"),
        "after_death": start_date > F.col("died"),
        "negative_cost": F.expr("total_claim_cost < 0"),
        "over_covered": F.expr("payer_coverage > total_claim_cost"),
    }
    enriched_df = lookup_join(
        encounters, people(patients).select("patient", "born", "died"), ["patient"]
    )
    violated_rule = F.explode(matching_labels(rules)).alias("rule")
    return enriched_df.select(
        F.col("id").alias("encounter_id"), violated_rule, "patient"
    ).distinct()


def encounter_rule_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find encounters that have invalid times or amounts, or that start outside the patient's lifetime."""
    return find_rule_violations(*read_tables(spark, data_dir, "encounters", "patients"))


def reconcile(
    csv_df: DataFrame, fhir_df: DataFrame, key: str, fields: Sequence[str]
) -> DataFrame:
    """Return the CSV and FHIR row counts, field conflict flags and status for each non-empty ``key``.

    Each input must contain the key followed by the fields, as strings. A union and one aggregation replace a join.
    """
    conflicts = {
        f"{field}_conflict": has_conflicting_values(empty_to_null(field))
        for field in fields
    }
    status = (
        F.when(F.col("fhir_rows") == 0, "csv_only")
        .when(F.col("csv_rows") == 0, "fhir_only")
        .when(F.expr(" OR ".join(conflicts)), "conflict")
        .otherwise("agree")
    )
    return (
        union_by_name(
            [
                csv_df.toDF(key, *fields).withColumn("is_csv", F.lit(True)),
                fhir_df.toDF(key, *fields),
            ]
        )
        .where(is_non_empty(key))
        .groupBy(key)
        .agg(
            F.count("is_csv").alias("csv_rows"),
            F.count_if(F.isnull("is_csv")).alias("fhir_rows"),
            *(conflict.alias(name) for name, conflict in conflicts.items()),
        )
        .withColumn("status", status)
    )


def csv_fhir_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile patients between the CSV export and the FHIR bundles to find missing records and conflicts."""
    csv_df = read_table(spark, data_dir, "patients").replace(
        FHIR_GENDERS, subset=["gender"]
    )
    return reconcile(
        csv_df.select("id", "birthdate", "last_name", "gender"),
        staged_patients(read_bundle_table(spark, data_dir)).drop("first_name"),
        "patient_id",
        ("birth", "name", "gender"),
    )


def encounter_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile encounters between the CSV export and the FHIR bundles, comparing patient, provider and start time."""
    start_seconds = F.unix_seconds("start_time").cast("string")
    fhir_df = staged_encounters(read_bundle_table(spark, data_dir))
    return reconcile(
        read_table(spark, data_dir, "encounters").select(
            "id", "patient", "organization", start_seconds
        ),
        fhir_df.select("encounter_id", "patient_id", "organization_id", start_seconds),
        "encounter_id",
        ("patient", "organization", "start"),
    )
