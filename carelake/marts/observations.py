"""Observation marts: deduplicated records, latest vitals, baselines, percentiles and encounter matching."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carelake.functions.dates import MICROS_PER_DAY
from carelake.functions.text import (
    READING_DECIMAL_TYPE,
    has_conflicting_values,
    reading,
)
from carelake.marts.entities import MEASURE_KEY, readings
from carelake.operators.frames import known
from carelake.operators.temporal import find_covering_intervals, with_trailing_totals
from carelake.sources.lake import publish_all
from carelake.sources.tables import read_table, read_tables
from carelake.workspace import new_scratch_path

# Each vital sign's code and the conversion factors from accepted units to its reporting unit.
VITALS = {
    "height_cm": ("OB101", {"cm": 1.0}),
    "weight_kg": ("OB102", {"kg": 1.0, "lb": 0.45359237}),
    "upper_pressure": ("OB103", {"mmHg": 1.0}),
    "lower_pressure": ("OB104", {"mmHg": 1.0}),
    "pulse": ("OB105", {"/min": 1.0}),
}

_OBSERVATION_KEY = ("patient", "code", "observed_at")

# The relative rank error of percentile_approx is at most 1 / accuracy.
_QUANTILE_ACCURACY = 1_000


def deduplicate_observations(observations: DataFrame) -> DataFrame:
    """Keep the last received record per patient, code and timestamp, with a delivery count and correction flag."""
    return (
        known(observations, *_OBSERVATION_KEY)
        .groupBy(*_OBSERVATION_KEY)
        .agg(
            F.max(F.struct("received_at", "value_text", "units", "encounter")).alias(
                "last"
            ),
            F.count("*").alias("deliveries"),
            has_conflicting_values("value_text").alias("corrected"),
        )
        .select(
            *_OBSERVATION_KEY,
            "last.encounter",
            "last.value_text",
            reading("last.value_text").alias("value_number"),
            "last.units",
            "last.received_at",
            "deliveries",
            "corrected",
        )
    )


def observations_current(
    spark: SparkSession, data_dir: str, lake: str | None = None
) -> DataFrame:
    """Publish deduplicated observations under ``lake`` and quarantine rows with a null patient, code or timestamp."""
    observations = read_table(spark, data_dir, "observations")
    outputs = {
        "observations_current": deduplicate_observations(observations),
        "observations_without_key": observations.where(
            " OR ".join(f"{name} IS NULL" for name in _OBSERVATION_KEY)
        ),
    }
    return publish_all(outputs, lake or new_scratch_path(spark, "observations"))[
        "observations_current"
    ]


def get_latest_vitals(observations: DataFrame) -> DataFrame:
    """Return each patient's latest positive reading of each vital sign. Corrections supersede the original value."""
    conversion_factor = F.coalesce(
        *(
            F.when((F.col("code") == code) & (F.col("units") == unit), factor)
            for code, unit_factors in VITALS.values()
            for unit, factor in unit_factors.items()
        )
    )
    timestamped_value = F.struct(
        "observed_at", "received_at", (F.col("value") * F.col("factor")).alias("value")
    )
    latest_values = (
        F.max(F.when(F.col("code") == code, timestamped_value))["value"].alias(name)
        for name, (code, _) in VITALS.items()
    )
    return (
        readings(
            observations.where(
                F.col("code").isin([code for code, _ in VITALS.values()])
            )
        )
        .withColumn("factor", conversion_factor)
        .where(
            "patient IS NOT NULL AND observed_at IS NOT NULL AND factor IS NOT NULL AND value > 0"
        )
        .groupBy("patient")
        .agg(*latest_values, F.max("observed_at").alias("last_observed"))
        .selectExpr(
            "patient",
            *VITALS,
            "weight_kg / pow(height_cm / 100, 2) AS bmi",
            "last_observed",
        )
    )


def latest_vitals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each patient's latest height, weight, blood pressure and pulse in standard units, with BMI."""
    return get_latest_vitals(read_table(spark, data_dir, "observations"))


def compute_rolling_baselines(
    observations: DataFrame, lookback_days: int = 90
) -> DataFrame:
    """Return each vital sign reading with the count, mean and latest of its prior values within ``lookback_days``.

    Corrections are applied first, and the baseline includes only strictly earlier readings.
    """
    series_keys = ["patient", *MEASURE_KEY]
    vitals = known(
        observations.where("category = 'vital-signs'"), "patient", "observed_at"
    )
    corrected_readings = (
        readings(vitals, READING_DECIMAL_TYPE)
        .groupBy(*series_keys, "observed_at")
        .agg(F.max(F.struct("received_at", "value"))["value"].alias("value"))
    )
    return with_trailing_totals(
        corrected_readings,
        series_keys,
        "observed_at",
        "value",
        lookback_days * MICROS_PER_DAY,
        like=vitals,
    ).selectExpr(
        *series_keys,
        "observed_at",
        "double(value) AS value",
        "trailing_count AS baseline_count",
        "try_divide(double(trailing_sum), trailing_count) AS baseline_mean",
        "double(trailing_last) AS previous_value",
    )


def vital_rolling_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each vital sign reading with the patient's baseline over the preceding 90 days."""
    return compute_rolling_baselines(read_table(spark, data_dir, "observations"))


def summarise_readings(observations: DataFrame) -> DataFrame:
    """Compute the exact count, min and max per code and unit, plus three quantiles from a mergeable sketch."""
    quantiles = {"p025": 0.025, "p500": 0.5, "p975": 0.975}
    estimates = F.percentile_approx(
        "value", list(quantiles.values()), _QUANTILE_ACCURACY
    )
    return (
        readings(observations)
        .groupBy(*MEASURE_KEY)
        .agg(
            F.count("*").alias("readings"),
            F.min("value").alias("min_value"),
            *(estimates[index].alias(name) for index, name in enumerate(quantiles)),
            F.max("value").alias("max_value"),
        )
    )


def approx_reading_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each measure's median and central 95% range over all readings."""
    return summarise_readings(read_table(spark, data_dir, "observations"))


def match_to_encounters(observations: DataFrame, encounters: DataFrame) -> DataFrame:
    """Match unassigned observations to the patient's most recently started encounter covering their timestamp."""
    unassigned = known(
        observations.where("encounter IS NULL"), "patient", "observed_at"
    )
    points = unassigned.selectExpr("patient AS key", "observed_at AS at")
    intervals = known(encounters, "patient").selectExpr(
        "patient AS key", "id", "start_time AS start", "stop_time AS stop"
    )
    return find_covering_intervals(points, intervals).toDF(
        "patient", "observed_at", "readings", "candidates", "encounter_id"
    )


def observation_encounter_matching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign observations with a null encounter to the patient's encounter active at that time."""
    return match_to_encounters(
        *read_tables(spark, data_dir, "observations", "encounters")
    )
