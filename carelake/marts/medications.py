"""Medication marts derived from supply dates: adherence, concurrent use, polypharmacy and treatment pathways."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from carelake.marts.population import HIGH_BLOOD_SUGAR
from carelake.operators.frames import known, share_of_total, top_per_key
from carelake.operators.temporal import merge_day_spans
from carelake.sources.tables import read_table, read_tables

_BIN_DAYS = 128


def build_treatment_spans(medications: DataFrame) -> DataFrame:
    """Merge supplies into continuous treatment spans per patient and drug, with inclusive bounds."""
    supplies = known(medications, "patient", "code").where("stop_date >= start_date")
    supply_spans = supplies.selectExpr(
        "patient", "code", "start_date AS first_day", "stop_date AS last_day"
    )
    return merge_day_spans(supply_spans, ["patient", "code"])


def compute_adherence(medications: DataFrame) -> DataFrame:
    """Compute days covered and coverage gaps per patient and drug. Overlapping supply days count once."""
    days_covered = F.sum(F.datediff("last_day", "first_day") + 1)
    first_day = F.min("first_day")
    last_day = F.max("last_day")
    return (
        build_treatment_spans(medications)
        .groupBy("patient", "code")
        .agg(
            first_day.alias("first_day"),
            last_day.alias("last_day"),
            days_covered.cast("int").alias("days_covered"),
            (days_covered / (F.datediff(last_day, first_day) + 1)).alias("coverage"),
            F.count("gap_days").cast("int").alias("gaps"),
            F.coalesce(F.max("gap_days"), F.lit(0)).alias("longest_gap"),
        )
    )


def medication_adherence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the proportion of days covered and supply gaps for each patient and drug."""
    return compute_adherence(read_table(spark, data_dir, "medications"))


def find_drug_overlaps(medications: DataFrame) -> DataFrame:
    """Count patients and overlapping treatment days per drug pair using a binned range join.

    Two spans overlap if and only if one starts within the other, so they are joined on that start's time bin.
    Merging supplies first leaves only a few spans per drug in each bin, regardless of a patient's row count.
    """

    def to_time_bin(date_col: str) -> Column:
        return F.floor(F.unix_date(date_col) / _BIN_DAYS)

    spans = build_treatment_spans(medications).select(
        "patient", "code", "first_day", "last_day"
    )
    # Cap the explode at the latest start date: stop dates can be centuries away, and later bins cannot match.
    max_start_date = medications.agg(F.max("start_date")).scalar()
    bins = F.sequence(to_time_bin("first_day"), to_time_bin("until"))
    active_spans = spans.withColumn(
        "until", F.least("last_day", max_start_date)
    ).withColumn("bin", F.explode(bins))
    added_spans = spans.toDF(
        "patient", "added_code", "added_on", "added_until"
    ).withColumn("bin", to_time_bin("added_on"))
    drug_pair = F.least("code", "added_code").alias("code_a"), F.greatest(
        "code", "added_code"
    ).alias("code_b")
    return (
        active_spans.join(added_spans, ["patient", "bin"])
        .where(
            "added_on <= last_day AND (added_on > first_day OR added_on = first_day AND added_code > code)"
        )
        .groupBy("patient", *drug_pair)
        .agg(
            F.sum(F.datediff(F.least("last_day", "added_until"), "added_on") + 1).alias(
                "days"
            )
        )
        .groupBy("code_a", "code_b")
        .agg(
            F.count("*").alias("patients"),
            F.sum("days").alias("shared_days"),
            F.max("days").cast("int").alias("max_shared_days"),
        )
    )


def concurrent_medications(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report pairs of drugs taken concurrently, for drug interaction screening."""
    return find_drug_overlaps(read_table(spark, data_dir, "medications"))


def find_polypharmacy_patients(medications: DataFrame, min_drugs: int = 3) -> DataFrame:
    """Find patients on at least ``min_drugs`` concurrent drugs, with the first date, total days and peak drug count.

    Starts and stops are pre-aggregated by day, so each patient's window partition has at most one row per date.
    """
    patient_window = Window.partitionBy("patient").orderBy("day")
    return (
        build_treatment_spans(medications)
        .selectExpr(
            "patient",
            "stack(2, first_day, 1, date_add(last_day, 1), -1) AS (day, change)",
        )
        .groupBy("patient", "day")
        .agg(F.sum("change").alias("change"))
        .withColumns(
            {
                "drugs": F.sum("change").over(patient_window),
                "days": F.datediff(F.lead("day").over(patient_window), "day"),
            }
        )
        .where(F.col("drugs") >= min_drugs)
        .groupBy("patient")
        .agg(
            F.min("day").alias("first_day"),
            F.sum("days").alias("days"),
            F.max("drugs").alias("peak_drugs"),
        )
    )


def polypharmacy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report patients who took three or more drugs concurrently, as candidates for a medication review."""
    return find_polypharmacy_patients(read_table(spark, data_dir, "medications"))


def count_treatment_pathways(
    conditions: DataFrame, medications: DataFrame, diagnosis: str, max_steps: int = 3
) -> DataFrame:
    """Count patients by the sequence of their first ``max_steps`` drugs on or after their first ``diagnosis``.

    Drugs started on the same day are ordered by code. Untreated patients have an empty string as their pathway.
    """
    diagnoses = known(
        conditions.where(F.col("code") == diagnosis), "patient", "start_date"
    )
    cohort = diagnoses.groupBy("patient").agg(F.min("start_date").alias("diagnosed_on"))
    supplies = (
        known(medications, "code").select("patient", "code", "start_date").distinct()
    )
    drug_starts = (
        supplies.join(cohort, "patient")
        .where("start_date >= diagnosed_on")
        .groupBy("patient", "code")
        .agg(F.min("start_date").alias("started_on"))
    )
    ordered_codes = F.sort_array(F.collect_list(F.struct("place", "code")))["code"]
    pathway_counts = (
        cohort.join(
            top_per_key(drug_starts, ["patient"], ["started_on", "code"], max_steps),
            "patient",
            "left",
        )
        .groupBy("patient")
        .agg(F.array_join(ordered_codes, " > ").alias("pathway"))
        .groupBy("pathway")
        .agg(F.count("*").alias("patients"))
    )
    return pathway_counts.withColumn(
        "share", share_of_total(pathway_counts, "patients")
    )


def treatment_pathways(
    spark: SparkSession, data_dir: str, diagnosis: str = HIGH_BLOOD_SUGAR
) -> DataFrame:
    """Report the frequency of each sequence of first, second and third drugs following a diagnosis."""
    return count_treatment_pathways(
        *read_tables(spark, data_dir, "conditions", "medications"), diagnosis
    )
