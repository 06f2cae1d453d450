"""Healthcare utilization marts: readmissions, episodes, bed occupancy, patient flow and active patients."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from carelake.functions.dates import (
    SECONDS_PER_DAY,
    MICROS_PER_HOUR,
    REPORT_DAY,
    seconds_between,
    utc_day,
    utc_year,
)
from carelake.functions.text import sum_money
from carelake.marts.entities import deduplicate_encounters, filter_inpatient_encounters
from carelake.operators.frames import known
from carelake.operators.graph import page_rank
from carelake.operators.ordered import (
    OrderedGroups,
    running_max,
    nearest_non_null,
    total,
)
from carelake.operators.skew import lookup_join
from carelake.operators.temporal import as_of_join
from carelake.sources.lake import publish
from carelake.sources.tables import read_table, read_tables
from carelake.workspace import checkpoint

READMISSION_DAYS = 30
CENSUS_START = date(2021, 1, 1)

# 2^14 registers per sketch: about 16 kB, with a standard error under 1%.
_SKETCH_BITS = 14


def with_next_stay(encounters: DataFrame) -> DataFrame:
    """Join each inpatient stay to the patient's first admission strictly after discharge, as the ``next`` struct."""
    inpatient_encounters = known(filter_inpatient_encounters(encounters), "patient")
    stays = inpatient_encounters.select(
        "id", "patient", "organization", "start_time", "stop_time"
    )
    admissions = inpatient_encounters.select("id", "patient", "start_time")
    return as_of_join(
        stays,
        admissions,
        ["patient"],
        "stop_time",
        "start_time",
        "id",
        forward=True,
        strict=True,
        match="next",
    )


def find_readmissions(
    encounters: DataFrame, within_days: int = READMISSION_DAYS
) -> DataFrame:
    """Return each stay with a readmission flag and the gap to the next admission in whole seconds.

    Stays that start at or before the discharge time never count as the next admission.
    """
    gap_seconds = seconds_between("stop_time", "next.start_time")
    return with_next_stay(encounters).select(
        F.col("id").alias("encounter_id"),
        "patient",
        "organization",
        F.col("next.id").alias("next_encounter_id"),
        gap_seconds.alias("gap_seconds"),
        F.coalesce(gap_seconds <= within_days * SECONDS_PER_DAY, F.lit(False)).alias(
            "readmitted"
        ),
    )


def readmissions_30_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag each inpatient stay that was followed by another admission within 30 days."""
    return find_readmissions(read_table(spark, data_dir, "encounters"))


def build_episodes(encounters: DataFrame, max_gap_hours: int = 24) -> DataFrame:
    """Sessionize each patient's encounters into episodes.

    A new episode begins when an encounter starts more than ``max_gap_hours`` after all earlier ones have ended.
    """
    end_time = F.greatest("start_time", "stop_time").alias("end")
    visits = known(encounters, "patient", "start_time").select(
        "id", "patient", "organization", "total_claim_cost", "start_time", end_time
    )
    patient_groups = OrderedGroups(visits, ["patient"], ["start_time", "id"])
    gap_micros = F.unix_micros("start_time") - F.unix_micros("busy_until")
    flagged_visits = patient_groups.before(
        visits.distinct(), busy_until=running_max("end")
    ).withColumn(
        "opens", F.when(gap_micros <= max_gap_hours * MICROS_PER_HOUR, 0).otherwise(1)
    )
    return (
        patient_groups.before(flagged_visits, opened=total("opens"))
        .groupBy("patient", F.expr("int(opened + opens)").alias("episode_no"))
        .agg(
            F.min("start_time").alias("episode_start"),
            F.max("end").alias("episode_end"),
            F.count("*").alias("encounters"),
            F.count_distinct("organization").alias("organizations"),
            sum_money("total_claim_cost").alias("total_cost"),
        )
    )


def care_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge each patient's overlapping or closely spaced encounters into episodes of care."""
    return build_episodes(read_table(spark, data_dir, "encounters"))


def compute_daily_census(
    encounters: DataFrame, start_date: date = CENSUS_START, end_date: date = REPORT_DAY
) -> DataFrame:
    """Compute daily admissions, discharges and occupancy per organization.

    Occupancy is a running sum of daily deltas, so a long stay costs no more to process than a short one.
    """
    stays = deduplicate_encounters(
        known(filter_inpatient_encounters(encounters), "organization"),
        "organization",
        utc_day("start_time").alias("admitted"),
        utc_day("stop_time").alias("discharged"),
    )
    window = Window.partitionBy("organization").orderBy("day")
    daily_changes = (
        stays.selectExpr(
            "organization",
            "stack(2, admitted, 1, 0, discharged, 0, 1) AS (day, admissions, discharges)",
        )
        .groupBy("organization", "day")
        .agg(
            F.sum("admissions").alias("admissions"),
            F.sum("discharges").alias("discharges"),
        )
        .withColumn("occupied", F.sum(F.expr("admissions - discharges")).over(window))
    )
    unchanged_until = F.when(
        F.col("occupied") > 0, F.date_sub(F.lead("day").over(window), 1)
    ).otherwise(F.col("day"))
    return (
        daily_changes.withColumn("since", F.greatest("day", F.lit(start_date)))
        .withColumn("until", F.least(unchanged_until, F.lit(end_date)))
        .where("since <= until")
        .withColumn("census_date", F.explode(F.sequence("since", "until")))
        .selectExpr(
            "organization",
            "census_date",
            "if(census_date = day, admissions, 0) AS admissions",
            "if(census_date = day, discharges, 0) AS discharges",
            "occupied",
        )
    )


def inpatient_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each hospital's daily admissions, discharges and occupancy at midnight UTC, omitting all-zero days."""
    return compute_daily_census(read_table(spark, data_dir, "encounters"))


def count_patient_transitions(
    encounters: DataFrame, organizations: DataFrame
) -> DataFrame:
    """Count transitions from a ``source`` to a ``target`` organization between a patient's consecutive encounters."""
    valid_encounters = known(encounters, "patient", "start_time").select(
        "id", "patient", "organization", "start_time"
    )
    visits = lookup_join(
        valid_encounters,
        organizations.selectExpr("id AS organization"),
        ["organization"],
        "inner",
    )
    return (
        OrderedGroups(valid_encounters, ["patient"], ["start_time", "id"])
        .before(visits.distinct(), source=nearest_non_null("organization"))
        .where("source <> organization")
        .groupBy("source", F.col("organization").alias("target"))
        .agg(F.count("*").alias("weight"))
    )


def rank_providers(encounters: DataFrame, organizations: DataFrame) -> DataFrame:
    """Return each organization's inbound and outbound transition counts and PageRank ``score``. Scores sum to 1."""
    transitions = checkpoint(count_patient_transitions(encounters, organizations))
    weighted_degrees = (
        transitions.selectExpr(
            "stack(2, target, weight, 0L, source, 0L, weight) AS (node, arriving, leaving)"
        )
        .groupBy("node")
        .agg(F.sum("arriving").alias("moves_in"), F.sum("leaving").alias("moves_out"))
    )
    return (
        page_rank(organizations.selectExpr("id AS node"), transitions)
        .join(weighted_degrees, "node", "left")
        .fillna(0)
        .selectExpr("node AS organization", "moves_in", "moves_out", "score")
    )


def referral_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank care providers by PageRank on the graph of patient transitions between organizations."""
    return rank_providers(*read_tables(spark, data_dir, "encounters", "organizations"))


def patient_sketches(encounters: DataFrame) -> DataFrame:
    """Build a HyperLogLog sketch of distinct patients per organization and UTC year."""
    # Hash first so that empty strings are counted; the sketch would otherwise skip them.
    sketch = F.hll_sketch_agg(F.xxhash64("patient"), _SKETCH_BITS)
    return (
        known(encounters, "patient", "organization", "start_time")
        .groupBy("organization", utc_year("start_time").alias("calendar_year"))
        .agg(sketch.alias("sketch"))
    )


def estimate_active_patients(sketches: DataFrame) -> DataFrame:
    """Merge sketches to estimate distinct patients per organization and year, per organization, per year and overall."""
    grouping_level = F.get(
        F.lit(["organization_year", "organization", "year", "all"]),
        F.grouping_id().cast("int"),
    )
    return (
        sketches.cube("organization", "calendar_year")
        .agg(
            grouping_level.alias("level"),
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("patients"),
        )
        .select("level", "organization", "calendar_year", "patients")
    )


def approx_active_patients(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Publish a sketch per organization and year, then use them to estimate active patients at every grouping level."""
    sketches = patient_sketches(read_table(spark, data_dir, "encounters"))
    return estimate_active_patients(publish(sketches, target, "patient_sketches"))
