"""Compare patients treated with a drug to untreated controls using propensity score matching.

This is a landmark design. Covariates are measured before the exposure year, treatment is a prescription
that starts in that year, and outcomes are measured in the following year among patients alive at its start.
Untreated patients have no prescription for the drug before the outcome year.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F

from carelake.functions.dates import REPORT_YEAR, age, utc_year
from carelake.learning.common import fit_logistic, log_odds, sigmoid
from carelake.marts.entities import deduplicate_encounters, people
from carelake.marts.population import HIGH_BLOOD_SUGAR
from carelake.operators.frames import known
from carelake.operators.ordered import OrderedGroups, nearest_non_null
from carelake.sources.plain_table import PlainTable
from carelake.sources.tables import read_tables
from carelake.workspace import checkpoint, new_scratch_path

COVARIATES = (
    "age",
    "female",
    "indicated",
    "log_visits",
    "log_stays",
    "log_diagnoses",
    "log_other_drugs",
)
OUTCOMES = ("admitted", "died", "visits", "cost")

# Maximum score distance for a match, in standard deviations (Austin, 2011).
CALIPER = 0.2


@dataclass(frozen=True)
class Study:
    """Study parameters: the drug, its indication and the exposure year."""

    drug: str = "RX001"
    indication: str = HIGH_BLOOD_SUGAR
    exposure_year: int = REPORT_YEAR - 1


BLOOD_SUGAR_STUDY = Study()


def build_study_population(
    patients: DataFrame,
    encounters: DataFrame,
    conditions: DataFrame,
    medications: DataFrame,
    study: Study,
) -> DataFrame:
    """Return one row per eligible patient with the ``treated`` flag, covariates and outcomes.

    The indication is assessed through the end of the exposure year, since it is often diagnosed on the day
    of the first prescription.
    """
    year = study.exposure_year
    in_baseline = F.col("year") < year
    in_follow_up = F.col("year") == year + 1
    is_inpatient = F.col("encounter_class") == "inpatient"
    is_study_drug = F.col("code") == study.drug

    def group_history_by_patient(df: DataFrame) -> GroupedData:
        return (
            df.withColumn("year", F.year("start_date"))
            .where(F.col("year") <= year)
            .groupBy("patient")
        )

    visits = deduplicate_encounters(
        encounters,
        "patient",
        "encounter_class",
        "total_claim_cost",
        utc_year("start_time").alias("year"),
    )
    utilization = visits.groupBy("patient").agg(
        F.log1p(F.count_if(in_baseline)).alias("log_visits"),
        F.log1p(F.count_if(in_baseline & is_inpatient)).alias("log_stays"),
        F.bool_or(in_follow_up & is_inpatient).alias("admitted"),
        F.count_if(in_follow_up).alias("visits"),
        F.sum(F.when(in_follow_up, F.col("total_claim_cost"))).alias("cost"),
    )
    diagnosis_features = group_history_by_patient(conditions).agg(
        F.bool_or(F.col("code") == study.indication).alias("indicated"),
        F.log1p(F.count_distinct(F.when(in_baseline, F.col("code")))).alias(
            "log_diagnoses"
        ),
    )
    medication_features = group_history_by_patient(medications).agg(
        F.max(F.when(is_study_drug, F.col("year"))).alias("last_supplied"),
        F.log1p(
            F.count_distinct(F.when(in_baseline & ~is_study_drug, F.col("code")))
        ).alias("log_other_drugs"),
    )
    numeric_exprs = (
        f"coalesce(double({name}), 0) AS {name}" for name in (*COVARIATES, *OUTCOMES)
    )
    return (
        people(patients)
        .where((F.year("born") < year) & (F.isnull("died") | (F.year("died") > year)))
        .select(
            "patient",
            age("born", year).alias("age"),
            (F.upper("gender") == "F").alias("female"),
            (F.year("died") == year + 1).alias("died"),
        )
        .join(utilization, "patient", "left")
        .join(diagnosis_features, "patient", "left")
        .join(medication_features, "patient", "left")
        .where(F.isnull("last_supplied") | (F.col("last_supplied") == year))
        .selectExpr("patient", "last_supplied IS NOT NULL AS treated", *numeric_exprs)
    )


def match_on_propensity(population: DataFrame, model: DataFrame) -> DataFrame:
    """Return each treated patient as a ``subject`` struct with the nearest ``control``, or null if unmatched.

    Matching is exact on indication, within the caliper and with replacement. When sorted by score, the nearest
    control is either the preceding or the following one, which avoids a pairwise search.
    """
    # Break ties with a tiny per-patient jitter so that matches are spread across controls with the same score.
    scored_df = population.withColumn(
        "score", log_odds(model) + F.xxhash64("patient") / 2.0**93
    )
    caliper = CALIPER * (scored_df.agg(F.stddev_pop("score")).first()[0] or 0.0) + 1e-6
    subjects = scored_df.select(
        "treated", "indicated", "score", F.struct("*").alias("subject")
    )
    nearest_control = nearest_non_null(F.when(~F.col("treated"), F.col("subject")))
    by_score = OrderedGroups(subjects, ["indicated"], ["score"])
    return (
        by_score.after(
            by_score.before(subjects, below=nearest_control), above=nearest_control
        )
        .where("treated")
        .withColumn(
            "control",
            F.expr(
                "if(above IS NULL OR score - below.score <= above.score - score, below, above)"
            ),
        )
        .select(
            "subject",
            F.when(
                F.expr("abs(control.score - score)") <= caliper, F.col("control")
            ).alias("control"),
        )
    )


def matched_cohort(population: DataFrame, study_dir: str | None = None) -> DataFrame:
    """Fit the propensity model, match patients and save the ``model`` and ``pairs`` tables under ``study_dir``."""
    spark = population.sparkSession
    output_dir = study_dir or new_scratch_path(spark, "matched_cohort")
    model = (
        PlainTable(spark, f"{output_dir}/model")
        .replace(fit_logistic(population, COVARIATES, "treated"))
        .read()
    )
    return (
        PlainTable(spark, f"{output_dir}/pairs")
        .replace(match_on_propensity(population, model))
        .read()
    )


def compare_groups(population: DataFrame, pairs: DataFrame) -> DataFrame:
    """Return the matched group means and the difference before and after matching for each outcome and covariate.

    For a covariate, a ``standardised_difference`` below about 0.1 indicates good balance.
    The standard error accounts for controls that are matched more than once.
    """

    def group_by_measure(df: DataFrame, *extra_cols: str) -> GroupedData:
        long_df = df.unpivot(
            ["treated", *extra_cols], [*OUTCOMES, *COVARIATES], "measure", "value"
        )
        arms_df = long_df.selectExpr(
            "*",
            "if(treated, value, NULL) AS on_drug",
            "if(treated, NULL, value) AS off_drug",
        )
        return arms_df.groupBy("measure")

    matched_patients = (
        known(pairs, "control")
        .select(F.inline(F.array("subject", "control")))
        .drop("score")
    )
    weighted_df = matched_patients.groupBy(*matched_patients.columns).agg(
        F.count("*").cast("double").alias("uses")
    )
    variance_sql = "var_samp(on_drug) * count(on_drug) + var_samp(off_drug) * sum(if(treated, 0, uses * uses))"
    matched_stats = group_by_measure(weighted_df, "uses").agg(
        F.expr("count(on_drug) AS pairs"),
        F.expr("count(off_drug) AS distinct_controls"),
        F.expr("avg(on_drug) AS treated_mean"),
        F.expr("sum(off_drug * uses) / count(on_drug) AS control_mean"),
        F.expr(f"sqrt({variance_sql}) / count(on_drug) AS standard_error"),
    )
    unmatched_stats = group_by_measure(population).agg(
        F.expr("count(on_drug) AS treated_patients"),
        F.expr("avg(on_drug) - avg(off_drug) AS unmatched_difference"),
        F.expr("sqrt((var_pop(on_drug) + var_pop(off_drug)) / 2) AS spread"),
    )
    return (
        unmatched_stats.join(matched_stats, "measure", "left")
        .fillna(0, ["pairs", "distinct_controls"])
        .withColumn(
            "kind",
            F.when(F.col("measure").isin(*OUTCOMES), "outcome").otherwise("covariate"),
        )
        .selectExpr(
            "kind",
            "measure",
            "treated_patients",
            "pairs",
            "distinct_controls",
            "treated_mean",
            "control_mean",
            "treated_mean - control_mean AS difference",
            "standard_error",
            "try_divide(treated_mean - control_mean, spread) AS standardised_difference",
            "unmatched_difference",
        )
    )


def propensity_matched_cohort(
    spark: SparkSession,
    data_dir: str,
    study: Study = BLOOD_SUGAR_STUDY,
    study_dir: str | None = None,
) -> DataFrame:
    """Compare admissions, deaths, visits and cost between treated patients and their matched controls."""
    population = _read_population(spark, data_dir, study)
    return compare_groups(population, matched_cohort(population, study_dir))


def propensity_matched_pairs(
    spark: SparkSession,
    data_dir: str,
    study: Study = BLOOD_SUGAR_STUDY,
    study_dir: str | None = None,
) -> DataFrame:
    """Return each treated patient and their matched control, if any, with propensity scores and outcomes for both."""
    columns = []
    for role, prefix in (("subject", ""), ("control", "control_")):
        columns.append(F.col(f"{role}.patient").alias(f"{prefix}patient"))
        columns.append(sigmoid(F.col(f"{role}.score")).alias(f"{prefix}propensity"))
        columns.extend(
            F.col(f"{role}.{name}").alias(prefix + name) for name in OUTCOMES
        )
    return matched_cohort(_read_population(spark, data_dir, study), study_dir).select(
        *columns
    )


def _read_population(spark: SparkSession, data_dir: str, study: Study) -> DataFrame:
    tables = read_tables(
        spark, data_dir, "patients", "encounters", "conditions", "medications"
    )
    return checkpoint(build_study_population(*tables, study))
