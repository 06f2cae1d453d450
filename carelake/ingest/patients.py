"""The five-column patient table and its daily full refresh from the CSV export."""

from __future__ import annotations

import threading
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carelake.functions.dates import parse_date
from carelake.functions.text import ColumnOrName, empty_to_null, full_name
from carelake.sources.csv_exports import read_export
from carelake.sources.files import wait_for_files
from carelake.sources.lake import publish, read_lake, replace_table, write_lake
from carelake.sources.object_store import configure_object_store
from carelake.sources.plain_table import PLAIN_FORMATS, PlainTable
from carelake.sources.tables import read_table

RAW_TABLE_NAME = "raw_patients"
WAIT_SECONDS = 600
LAKE_SCHEMA = (
    "patient_id string, birth_date date, full_name string, GENDER string, RACE string"
)

# Maps each column of the patients table to its CSV export header.
EXPORT_HEADERS = {
    "id": "Id",
    "birthdate": "BIRTHDATE",
    "deathdate": "DEATHDATE",
    "ssn": "SSN",
    "drivers": "DRIVERS",
    "passport": "PASSPORT",
    "first_name": "FIRST",
    "last_name": "LAST",
    "marital": "MARITAL",
    "race": "RACE",
    "ethnicity": "ETHNICITY",
    "gender": "GENDER",
    "address": "ADDRESS",
    "city": "CITY",
    "state_code": "STATE",
    "zip": "ZIP",
    "income": "INCOME",
}
REQUIRED_HEADERS = {
    name: EXPORT_HEADERS[name]
    for name in ("id", "birthdate", "first_name", "last_name", "gender", "race")
}
_RAW_TABLE_LOCK = threading.Lock()


def normalize_patients(
    patients: DataFrame, strict: bool = False, keep: Sequence[ColumnOrName] = ()
) -> DataFrame:
    """Project every row to the five lake columns, followed by the ``keep`` columns.

    Empty strings become null, and nothing is trimmed, recoded or deduplicated. An invalid birth date
    becomes null, or fails the job if ``strict`` is set.
    """
    return patients.select(
        empty_to_null("id").alias("patient_id"),
        parse_date(empty_to_null("birthdate"), strict).alias("birth_date"),
        full_name(empty_to_null("first_name"), empty_to_null("last_name")).alias(
            "full_name"
        ),
        empty_to_null("gender").alias("GENDER"),
        empty_to_null("race").alias("RACE"),
        *keep,
    )


def refresh_patients(
    spark: SparkSession,
    export_path: str,
    target: str,
    table_format: str = "parquet",
    table_name: str = RAW_TABLE_NAME,
    wait_seconds: float = WAIT_SECONDS,
) -> DataFrame:
    """Overwrite the patient table at ``target`` from the CSV export and register it as ``table_name`` for SQL.

    The job waits for the export to land and fails on a missing column, malformed quoting or an invalid birth date.
    A failed run leaves the existing table and its registration unchanged, so it is safe to retry.
    """
    configure_object_store(spark)
    wait_for_files(spark, export_path, wait_seconds)
    raw_df = read_export(spark, export_path, list(REQUIRED_HEADERS.values())).toDF(
        *REQUIRED_HEADERS
    )
    return publish_patients(
        normalize_patients(raw_df, strict=True), target, table_format, table_name
    )


def publish_patients(
    patients: DataFrame,
    target: str,
    table_format: str = "parquet",
    table_name: str = RAW_TABLE_NAME,
) -> DataFrame:
    """Overwrite the patient table at ``target``, register it as ``table_name`` and read it back."""
    spark = patients.sparkSession
    if table_format in PLAIN_FORMATS:
        table = PlainTable(spark, target, table_format).replace(patients)
        table.register(table_name)
        return table.read()
    write_lake(patients, target, table_format)
    loaded_df = read_lake(spark, target, table_format)
    loaded_df.createOrReplaceTempView(table_name)
    return loaded_df


def patient_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project the raw patients table to the five lake columns."""
    return normalize_patients(read_table(spark, data_dir, "patients"))


def birth_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each row's raw birth date alongside the parsed date stored in the lake."""
    patients = normalize_patients(
        read_table(spark, data_dir, "patients"), keep=["birthdate"]
    )
    return patients.select("patient_id", "birthdate", "birth_date")


def full_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each row's raw first and last names alongside the full name stored in the lake."""
    patients = normalize_patients(
        read_table(spark, data_dir, "patients"), keep=["first_name", "last_name"]
    )
    return patients.select("patient_id", "first_name", "last_name", "full_name")


def table_replace(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Replace ``raw_patients`` in the catalog with the five lake columns and read it back by name."""
    # Replacing a view is not atomic in Spark, so serialize concurrent jobs that use this name.
    with _RAW_TABLE_LOCK:
        replace_table(patient_projection(spark, data_dir), RAW_TABLE_NAME, location)
        return spark.table(RAW_TABLE_NAME)


def lake_scan(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Publish the patient lake table from the raw patients table and read it back by path."""
    return publish(patient_projection(spark, data_dir), target, "patients")


def lake_write(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Publish the patient lake table and return its row count and per-column non-null counts."""
    published_df = lake_scan(spark, data_dir, target)
    non_null_counts = (
        F.count(name).alias(f"{name.lower()}_filled") for name in published_df.columns
    )
    return published_df.agg(F.count("*").alias("row_count"), *non_null_counts)
