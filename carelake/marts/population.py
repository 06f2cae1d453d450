"""Population marts: patient summary, prevalence, incidence, mortality, survival, care gaps and sampling."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from carelake.functions.dates import (
    REPORT_DAY,
    REPORT_YEAR,
    age,
    bin_start,
    utc_midnight,
)
from carelake.functions.text import empty_to_null, sum_money, is_non_empty
from carelake.marts.entities import (
    filter_active_conditions,
    count_codes_per_patient,
    deduplicate_encounters,
    people,
    readings,
)
from carelake.operators.frames import known
from carelake.operators.ordered import OrderedGroups, total
from carelake.sources.lake import publish
from carelake.sources.tables import read_table, read_tables

FIRST_YEAR = 2021

# Diagnosis and follow-up test codes for chronic high blood sugar, and the threshold above which control is poor.
HIGH_BLOOD_SUGAR = "CX001"
BLOOD_SUGAR_TEST = "OB201"
POOR_CONTROL_PERCENT = 7


def summarise_patients(
    patients: DataFrame,
    encounters: DataFrame,
    conditions: DataFrame,
    medications: DataFrame,
    observations: DataFrame,
) -> DataFrame:
    """Build one summary row per patient. Each table is aggregated by patient before joining to avoid skew."""
    encounter_stats = (
        deduplicate_encounters(
            encounters, "patient", "encounter_class", "total_claim_cost", "start_time"
        )
        .groupBy("patient")
        .agg(
            F.count("*").alias("encounters"),
            F.count_if(F.col("encounter_class") == "inpatient").alias(
                "inpatient_stays"
            ),
            sum_money("total_claim_cost").alias("total_cost"),
            F.min("start_time").alias("first_visit"),
            F.max("start_time").alias("last_visit"),
        )
    )
    reading_counts = observations.groupBy("patient").agg(
        F.count_distinct("code", "observed_at").alias("readings")
    )
    return (
        people(patients)
        .select("patient", age("born").alias("age"))
        .join(encounter_stats, "patient", "left")
        .join(count_codes_per_patient(conditions, "condition_codes"), "patient", "left")
        .join(count_codes_per_patient(medications, "drug_codes"), "patient", "left")
        .join(reading_counts, "patient", "left")
        .fillna(
            0,
            [
                "encounters",
                "inpatient_stays",
                "total_cost",
                "condition_codes",
                "drug_codes",
                "readings",
            ],
        )
        .withColumnRenamed("patient", "patient_id")
    )


def patient_summary(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Publish each patient's age, care utilisation and counts of diagnoses, drugs and readings."""
    tables = read_tables(
        spark,
        data_dir,
        "patients",
        "encounters",
        "conditions",
        "medications",
        "observations",
    )
    return publish(summarise_patients(*tables), target, "patient_summary")


def compute_prevalence(
    patients: DataFrame, conditions: DataFrame, as_of: date = REPORT_DAY
) -> DataFrame:
    """Compute point prevalence per code and age band among patients alive on ``as_of``."""
    living_patients = (
        people(patients)
        .where((F.col("born") <= as_of) & (F.isnull("died") | (F.col("died") > as_of)))
        .select("patient", bin_start(age("born", as_of.year), 10).alias("age_band"))
    )
    cases = (
        known(filter_active_conditions(conditions, as_of), "code")
        .select("patient", "code")
        .distinct()
    )
    return (
        cases.join(living_patients, "patient")
        .groupBy("code", "age_band")
        .agg(F.count("*").alias("cases"))
        .join(
            living_patients.groupBy("age_band").agg(F.count("*").alias("population")),
            "age_band",
        )
        .selectExpr(
            "code",
            "age_band",
            "cases",
            "population",
            "cases / population AS prevalence",
        )
    )


def condition_prevalence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each condition's prevalence among living patients at the end of the report year, by ten-year age band."""
    return compute_prevalence(*read_tables(spark, data_dir, "patients", "conditions"))


def incidence(
    patients: DataFrame, conditions: DataFrame, year: int = REPORT_YEAR
) -> DataFrame:
    """Compute each code's incidence in ``year`` among patients alive and not yet diagnosed when the year began."""
    living_patients = people(patients).where(
        (F.year("born") < year) & (F.isnull("died") | (F.year("died") >= year))
    )
    onsets = (
        known(conditions, "code")
        .groupBy("patient", "code")
        .agg(F.year(F.min("start_date")).alias("onset"))
    )
    at_risk = living_patients.agg(F.count("*")).scalar() - F.col("earlier_cases")
    return (
        onsets.join(living_patients, "patient")
        .groupBy("code")
        .agg(
            F.count_if(F.col("onset") == year).alias("new_cases"),
            F.count_if(F.col("onset") < year).alias("earlier_cases"),
        )
        .where("new_cases > 0")
        .select("code", "new_cases", at_risk.alias("at_risk"))
        .withColumn("incidence", F.col("new_cases") / F.col("at_risk"))
    )


def condition_incidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the proportion of at-risk patients first diagnosed with each condition in the report year."""
    return incidence(*read_tables(spark, data_dir, "patients", "conditions"))


def compute_mortality(
    patients: DataFrame, first_year: int = FIRST_YEAR, last_year: int = REPORT_YEAR
) -> DataFrame:
    """Compute person-days, deaths and mortality rates by calendar year, age band and gender.

    Person-days include both the birth and death dates. Patients whose death date precedes birth are excluded.
    """
    alive_from = F.expr("greatest(born, make_date(calendar_year, 1, 1))")
    alive_until = F.expr("least(died, make_date(calendar_year, 12, 31))")
    return (
        people(patients)
        .where("born <= coalesce(died, born)")
        .withColumn(
            "calendar_year", F.explode(F.sequence(F.lit(first_year), F.lit(last_year)))
        )
        .withColumn("days", F.datediff(alive_until, alive_from) + 1)
        .where("days > 0")
        .groupBy(
            "calendar_year",
            bin_start(age("born", F.col("calendar_year")), 10).alias("age_band"),
            "gender",
        )
        .agg(
            F.sum("days").alias("person_days"),
            F.count_if(F.year("died") == F.col("calendar_year")).alias("deaths"),
        )
        .withColumn("rate", 1000 * F.col("deaths") * 365.25 / F.col("person_days"))
    )


def mortality_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report deaths per 1,000 person-years by calendar year, age band and gender."""
    return compute_mortality(read_table(spark, data_dir, "patients"))


def compute_survival_curves(
    patients: DataFrame, conditions: DataFrame, censor_date: date = REPORT_DAY
) -> DataFrame:
    """Compute Kaplan-Meier survival per code at each follow-up duration with a death, censoring at ``censor_date``.

    Patients are pre-aggregated by code and duration, so each window partition has at most one row per follow-up day.
    """
    first_diagnoses = (
        known(conditions, "code", "start_date")
        .groupBy("patient", "code")
        .agg(F.min("start_date").alias("entered"))
    )
    follow_up_days = F.datediff(F.least("died", F.lit(censor_date)), "entered")
    code_window = Window.partitionBy("code")
    return (
        first_diagnoses.join(people(patients), "patient")
        .groupBy("code", follow_up_days.alias("days"))
        .agg(
            F.count("*").alias("leaving"),
            F.count_if(F.col("died") <= censor_date).alias("deaths"),
        )
        .where("days >= 0")
        .select(
            "code",
            "days",
            F.sum("leaving").over(code_window.orderBy(F.desc("days"))).alias("at_risk"),
            "deaths",
        )
        .where("deaths > 0")
        .withColumn(
            "survival",
            F.product(F.expr("1 - deaths / at_risk")).over(code_window.orderBy("days")),
        )
    )


def survival_after_diagnosis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report Kaplan-Meier survival from the first diagnosis of each condition, right-censoring living patients."""
    return compute_survival_curves(
        *read_tables(spark, data_dir, "patients", "conditions")
    )


def blood_sugar_control(
    patients: DataFrame,
    conditions: DataFrame,
    observations: DataFrame,
    year: int = REPORT_YEAR,
) -> DataFrame:
    """Classify the high blood sugar cohort at the end of ``year`` by each patient's latest test that year.

    Patients with any non-empty death date are excluded, even if it is malformed.
    """
    living_patients = (
        patients.where(is_non_empty("id"))
        .groupBy(F.col("id").alias("patient"))
        .agg(F.count(empty_to_null("deathdate")).alias("death_notices"))
        .where("death_notices = 0")
    )
    cohort = (
        filter_active_conditions(conditions, date(year, 12, 31))
        .where(F.col("code") == HIGH_BLOOD_SUGAR)
        .groupBy("patient")
        .agg(F.min("start_date").alias("diagnosed_on"))
    )
    observed_at = F.col("observed_at")
    latest_tests = (
        readings(
            observations.where(
                (F.col("code") == BLOOD_SUGAR_TEST) & (F.col("units") == "%")
            )
        )
        .where(
            (observed_at >= utc_midnight(date(year, 1, 1)))
            & (observed_at < utc_midnight(date(year + 1, 1, 1)))
        )
        .groupBy("patient")
        .agg(F.max(F.struct("observed_at", "received_at", "value")).alias("test"))
    )
    is_poorly_controlled = F.col("test.value") > POOR_CONTROL_PERCENT
    return (
        cohort.join(living_patients, "patient", "semi")
        .join(latest_tests, "patient", "left")
        .select(
            F.col("patient").alias("patient_id"),
            "diagnosed_on",
            F.col("test.observed_at").alias("tested_at"),
            "test.value",
            F.when(F.isnull("test"), "untested")
            .when(is_poorly_controlled, "poor")
            .otherwise("controlled")
            .alias("status"),
        )
    )


def blood_sugar_care_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the control status of living patients with chronic high blood sugar, based on the year's latest test."""
    return blood_sugar_control(
        *read_tables(spark, data_dir, "patients", "conditions", "observations")
    )


def stratified_sample(
    patients: DataFrame, downsample_factor: int = 10, seed: int = 42
) -> DataFrame:
    """Sample ``1 / downsample_factor`` of each gender and race stratum, rounded up, by lowest seeded SHA-256 hash."""
    strata_cols = ["gender", "race"]
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), "patient"), 256).alias("digest")
    patient_strata = patients.select(
        F.col("id").alias("patient"),
        *(empty_to_null(name).alias(name) for name in strata_cols),
    )
    groups = OrderedGroups(
        patient_strata.select(*strata_cols, digest), strata_cols, ["digest"]
    )
    ranked = groups.before(
        people(patients).select("patient", *strata_cols, digest), ahead=total(F.lit(1))
    )
    return (
        groups.after(ranked, behind=total(F.lit(1)))
        .withColumn("stratum_size", F.expr("ahead + 1 + behind"))
        .withColumn("drawn", F.ceil(F.col("stratum_size") / downsample_factor))
        .where("ahead < drawn")
        .selectExpr(
            "patient AS patient_id",
            *strata_cols,
            "stratum_size",
            "stratum_size / drawn AS weight",
        )
    )


def stratified_patient_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draw a deterministic 10% sample stratified by gender and race, with weights that sum to the population size."""
    return stratified_sample(read_table(spark, data_dir, "patients"))
