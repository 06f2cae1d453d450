"""Shared definitions of patients, inpatient stays, readings and diagnoses used by the marts."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carelake.functions.dates import real_day
from carelake.functions.text import empty_to_null, is_numeric_reading, is_non_empty
from carelake.operators.frames import known

MEASURE_KEY = ["code", "units"]


def people(patients: DataFrame) -> DataFrame:
    """Deduplicate patients to one row per non-empty id, aliased as ``patient``.

    Conflicts resolve to the earliest valid birth date (``born``), the latest valid death date (``died``)
    and the minimum non-empty value of each demographic column. Spark prunes unused columns.
    """
    demographics = (
        F.min(empty_to_null(name)).alias(name)
        for name in ("gender", "race", "ethnicity", "zip")
    )
    return (
        patients.where(is_non_empty("id"))
        .groupBy(F.col("id").alias("patient"))
        .agg(
            F.min(real_day("birthdate")).alias("born"),
            F.max(real_day("deathdate")).alias("died"),
            *demographics,
        )
    )


def deduplicate_encounters(encounters: DataFrame, *columns: str | Column) -> DataFrame:
    """Select ``id`` and the given columns once per encounter. Assumes rows sharing an id are duplicates."""
    return encounters.select("id", *columns).distinct()


def filter_inpatient_encounters(encounters: DataFrame) -> DataFrame:
    """Return inpatient encounters with valid start and stop times, without deduplicating."""
    return encounters.where("encounter_class = 'inpatient' AND stop_time >= start_time")


def readings(observations: DataFrame, value_type: str = "double") -> DataFrame:
    """Return numeric observations that have a code and units, with the parsed number as ``value``."""
    numeric_observations = known(observations, *MEASURE_KEY).where(
        is_numeric_reading("value_text")
    )
    return numeric_observations.withColumn(
        "value", F.col("value_text").try_cast(value_type)
    )


def filter_active_conditions(conditions: DataFrame, as_of: date) -> DataFrame:
    """Return conditions active on ``as_of``, treating start and stop dates as inclusive."""
    return conditions.where(
        (F.col("start_date") <= as_of)
        & (F.isnull("stop_date") | (F.col("stop_date") >= as_of))
    )


def count_codes_per_patient(df: DataFrame, output_col: str) -> DataFrame:
    """Count distinct codes per patient as ``output_col``."""
    return df.groupBy("patient").agg(F.count_distinct("code").alias(output_col))
