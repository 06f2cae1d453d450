"""Build all staging tables in one run.

Parsing the bundles dominates the cost of each model, so they are partitioned by resource type first and
each model reads only the resources of its own type.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carelake.fhir import clinical
from carelake.fhir.bundles import read_bundle_table
from carelake.fhir.entries import split_by_type
from carelake.fhir.patients import STAGING_NAME, labelled_details, staged_patients
from carelake.operators.frames import union_by_name
from carelake.sources.lake import publish_all
from carelake.workspace import new_scratch_path


def publish_staging_layer(bundles: DataFrame, lake: str) -> dict[str, DataFrame]:
    """Overwrite ``resources`` and every ``stg_fhir_*`` table under ``lake``, and return the staging tables by name."""
    resources = split_by_type(bundles, f"{lake}/resources").read()
    models = {
        STAGING_NAME: staged_patients(resources, typed=True),
        "stg_fhir_patient_details": labelled_details(resources).drop("resource"),
        "stg_fhir_encounters": clinical.staged_encounters(resources),
        "stg_fhir_conditions": clinical.staged_conditions(resources),
        "stg_fhir_observations": clinical.staged_observations(resources),
        "stg_fhir_claim_lines": clinical.staged_claim_lines(resources),
        "stg_fhir_documents": clinical.stage_documents(resources),
        "stg_fhir_medication_requests": clinical.stage_medication_requests(resources),
    }
    return publish_all(models, lake)


def fhir_staging_layer(
    spark: SparkSession, data_dir: str, lake: str | None = None
) -> DataFrame:
    """Publish all staging tables in one run and return the row count and distinct patient count of each."""
    tables = publish_staging_layer(
        read_bundle_table(spark, data_dir), lake or new_scratch_path(spark, "staging")
    )
    metrics = F.count("*").alias("row_count"), F.count_distinct("patient_id").alias(
        "patients"
    )
    return union_by_name(
        df.agg(F.lit(name).alias("table_name"), *metrics) for name, df in tables.items()
    )
