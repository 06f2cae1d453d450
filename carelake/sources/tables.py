"""Schemas and readers for the raw input tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from carelake.operators.frames import repartition_across_cores
from carelake.sources.files import FileSystem
from carelake.sources.lake import read_lake

SCHEMAS = {
    "patients": """
        id string, birthdate string, deathdate string, ssn string, drivers string, passport string,
        first_name string, last_name string, marital string, race string, ethnicity string, gender string,
        address string, city string, state_code string, zip string, income string""",
    "patient_files": "file_id bigint, file_name string, arrived_at timestamp, csv_text string",
    "patient_updates": """
        update_id bigint, changed_at timestamp, received_at timestamp, change_kind string,
        id string, birthdate string, first_name string, last_name string, gender string, race string""",
    "fhir_bundles": "bundle_id bigint, sender string, received_at timestamp, raw_json_data string",
    "encounters": """
        id string, start_time timestamp, stop_time timestamp, patient string, organization string, payer string,
        encounter_class string, code string, description string, base_cost decimal(12,2),
        total_claim_cost decimal(12,2), payer_coverage decimal(12,2), received_at timestamp""",
    "observations": """
        observed_at timestamp, patient string, encounter string, category string, code string,
        description string, value_text string, units string, received_at timestamp""",
    "conditions": "start_date date, stop_date date, patient string, encounter string, code string, description string",
    "medications": """
        start_date date, stop_date date, patient string, payer string, encounter string, code string,
        description string, dispenses int, total_cost decimal(12,2)""",
    "organizations": "id string, org_name string, city string, state_code string, zip string",
    "payers": "id string, payer_name string, ownership string",
    "concept_map": """
        source_code string, domain string, concept_id bigint, concept_name string, valid_from date, valid_to date""",
    "fhir_elements": """
        element string, data_type string, repeats boolean, required boolean, pattern string,
        allowed array<string>, needs array<string>, excludes array<string>""",
    "partner_bundles": "bundle_id bigint, sender string, received_at timestamp, raw_json_data string",
}

# Spark's default minimum file split size.
_MIN_SPLIT_BYTES = 4 * 1024 * 1024


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a raw table from the file or directory ``<name>.parquet``, falling back to the lake table ``<name>``."""
    path = f"{data_dir}/{name}.parquet"
    if FileSystem(spark, path).exists(path):
        return spark.read.schema(SCHEMAS[name]).parquet(path)
    return read_lake(spark, f"{data_dir}/{name}")


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, data_dir, name) for name in names]


def read_documents(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a raw table of documents with enough partitions to parse them on all cores.

    Documents compress about tenfold and are expensive to parse, so a table too small to be split
    across the cores is repartitioned first. Larger tables are not shuffled.
    """
    df = read_table(spark, data_dir, name)
    path = f"{data_dir}/{name}.parquet"
    num_cores = spark.sparkContext.defaultParallelism
    fs = FileSystem(spark, path)
    if fs.exists(path) and fs.size(path) < _MIN_SPLIT_BYTES * num_cores / 2:
        return repartition_across_cores(df, df.columns[0])
    return df
