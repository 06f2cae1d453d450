"""Data quality checks for the staged patient model, and queries that return the failing rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carelake.fhir.bundles import ENTRY_KEY, read_bundle_table
from carelake.fhir.patients import STAGING_CHECKS, staged_patients
from carelake.functions.dates import real_day
from carelake.operators.frames import known, union_by_name
from carelake.quality.checks import get_declared_type, null_rows, run_checks


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the staging checks on both model variants: ``text`` (string birth dates) and ``typed``."""
    bundles = read_bundle_table(spark, data_dir)
    return union_by_name(
        run_checks(staged_patients(bundles, typed), STAGING_CHECKS).select(
            F.lit(model).alias("model"), "*"
        )
        for model, typed in (("text", False), ("typed", True))
    )


def check_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return duplicate staged patient ids with their row count, distinct bundle count and lowest bundle id."""
    patients = staged_patients(read_bundle_table(spark, data_dir), keep=["bundle_id"])
    return (
        known(patients, "patient_id")
        .groupBy("patient_id")
        .agg(
            F.count("*").alias("n"),
            F.count_distinct("bundle_id").alias("bundles"),
            F.min("bundle_id").alias("first_bundle_id"),
        )
        .where("n > 1")
    )


def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return staged patients with a null id, including the source bundle and sender for traceability."""
    patients = staged_patients(
        read_bundle_table(spark, data_dir), keep=[*ENTRY_KEY, "sender"]
    )
    return null_rows(patients, "patient_id").drop("patient_id")


def check_column_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether the text model's ``birth_date`` is a date column, and count values that cannot be converted."""
    patients = staged_patients(read_bundle_table(spark, data_dir))
    actual_type = get_declared_type(patients, "birth_date")
    return patients.agg(
        F.lit("birth_date").alias("column_name"),
        F.lit("date").alias("expected"),
        F.lit(actual_type).alias("actual"),
        F.lit(actual_type == "date").alias("passed"),
        (F.count("birth_date") - F.count(real_day("birth_date"))).alias(
            "unconvertible"
        ),
    )
