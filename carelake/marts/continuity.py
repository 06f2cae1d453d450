"""Continuity of care marts: post-discharge follow-up, emergency utilization, provider continuity and coverage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carelake.functions.dates import MICROS_PER_DAY, SECONDS_PER_DAY, seconds_between
from carelake.functions.text import sum_money
from carelake.marts.entities import deduplicate_encounters, filter_inpatient_encounters
from carelake.operators.frames import known
from carelake.operators.ordered import OrderedGroups, nearest_non_null, total
from carelake.operators.temporal import as_of_join, with_trailing_totals
from carelake.sources.tables import read_table

# Encounter classes that count as planned, non-inpatient care.
ROUTINE_CLASSES = ("wellness", "ambulatory", "outpatient", "virtual", "home")


def filter_routine_encounters(encounters: DataFrame) -> DataFrame:
    return encounters.where(F.col("encounter_class").isin(*ROUTINE_CLASSES))


def find_follow_ups(encounters: DataFrame, within_days: int = 14) -> DataFrame:
    """Join each inpatient stay to the patient's first routine visit that starts strictly after discharge."""
    stays = known(filter_inpatient_encounters(encounters), "patient").select(
        "id", "patient", "organization", "stop_time"
    )
    visits = filter_routine_encounters(encounters).select("id", "patient", "start_time")
    gap_seconds = seconds_between("stop_time", "match.start_time")
    return as_of_join(
        stays,
        visits,
        ["patient"],
        "stop_time",
        "start_time",
        "id",
        forward=True,
        strict=True,
    ).select(
        F.col("id").alias("encounter_id"),
        "patient",
        "organization",
        F.col("match.id").alias("follow_up_id"),
        gap_seconds.alias("gap_seconds"),
        F.coalesce(gap_seconds <= within_days * SECONDS_PER_DAY, F.lit(False)).alias(
            "timely"
        ),
    )


def discharge_follow_up(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag each inpatient stay that was followed by a routine visit within two weeks of discharge."""
    return find_follow_ups(read_table(spark, data_dir, "encounters"))


def find_frequent_emergency_patients(
    encounters: DataFrame, min_visits: int = 3, window_days: int = 365
) -> DataFrame:
    """Return patients with at least ``min_visits`` emergency visits within ``window_days``, deduplicated by start time."""
    emergency_encounters = known(
        encounters.where("encounter_class = 'emergency'"), "patient", "start_time"
    )
    visits = emergency_encounters.select(
        "patient", "start_time", F.lit(1).alias("visit")
    ).distinct()
    visits_in_window = F.col("trailing_count") + 1
    return (
        with_trailing_totals(
            visits,
            ["patient"],
            "start_time",
            "visit",
            window_days * MICROS_PER_DAY,
            like=emergency_encounters,
        )
        .groupBy("patient")
        .agg(
            F.count("*").alias("visits"),
            F.max(visits_in_window).alias("peak_visits"),
            F.min(F.when(visits_in_window >= min_visits, F.col("start_time"))).alias(
                "frequent_since"
            ),
        )
        .where(F.isnotnull("frequent_since"))
    )


def frequent_emergency_visitors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return patients with at least three emergency visits within a year, as candidates for case management."""
    return find_frequent_emergency_patients(read_table(spark, data_dir, "encounters"))


def compute_provider_continuity(encounters: DataFrame) -> DataFrame:
    """Compute the usual provider and visit concentration for each patient with two or more routine visits.

    ``continuity`` is the probability that two of the visits were to the same provider (Bice and Boxerman, 1977).
    """
    return (
        deduplicate_encounters(
            known(filter_routine_encounters(encounters), "patient", "organization"),
            "patient",
            "organization",
        )
        .groupBy("patient", "organization")
        .count()
        .groupBy("patient")
        .agg(
            F.expr("sum(count) AS visits"),
            F.expr("count(*) AS providers"),
            F.expr("min(struct(-count, organization)).organization AS usual_provider"),
            F.expr("max(count) / sum(count) AS usual_share"),
            F.expr(
                "try_divide(sum(count * (count - 1D)), sum(count) * (sum(count) - 1D)) AS continuity"
            ),
        )
        .where("visits >= 2")
    )


def continuity_of_care(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how concentrated each patient's routine visits are among providers."""
    return compute_provider_continuity(read_table(spark, data_dir, "encounters"))


def build_coverage_periods(encounters: DataFrame) -> DataFrame:
    """Group each patient's consecutive encounters with the same payer into numbered coverage periods."""
    visits = known(encounters, "patient", "payer", "start_time").select(
        "id", "patient", "payer", "start_time", "payer_coverage"
    )
    timeline = OrderedGroups(visits, ["patient"], ["start_time", "id"])
    with_previous_payer = timeline.before(
        visits.distinct(), previous=nearest_non_null("payer")
    )
    is_period_start = F.expr("int(NOT previous <=> payer)")
    return (
        timeline.before(with_previous_payer, opened=total(is_period_start))
        .groupBy(
            "patient",
            (F.col("opened") + is_period_start).cast("int").alias("period_no"),
            "payer",
        )
        .agg(
            F.min("start_time").alias("first_visit"),
            F.max("start_time").alias("last_visit"),
            F.count("*").alias("encounters"),
            sum_money("payer_coverage").alias("covered"),
        )
    )


def payer_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconstruct each patient's coverage periods from the encounters, showing when the payer changed."""
    return build_coverage_periods(read_table(spark, data_dir, "encounters"))
