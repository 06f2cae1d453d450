"""Patient outcome marts: case-mix-adjusted hospital outcomes and drug safety signals."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carelake.functions.dates import MICROS_PER_DAY, age, bin_start, utc_day
from carelake.marts.entities import (
    deduplicate_encounters,
    filter_inpatient_encounters,
    people,
)
from carelake.operators.frames import known
from carelake.operators.skew import lookup_join
from carelake.sources.tables import read_tables
from carelake.workspace import stored, materialize_with_metrics

DEATH_WITHIN_DAYS = 30
LAST_ADMISSION = date(2024, 12, 1)
NEW_USE_PERIOD = (date(2021, 7, 1), date(2024, 6, 30))
_Z_SCORE_95 = 1.96


def compute_case_mix_adjusted_outcomes(
    encounters: DataFrame, patients: DataFrame, admission_cutoff: date = LAST_ADMISSION
) -> DataFrame:
    """Compute ``observed`` and ``expected`` 30-day deaths, length of stay and cost per hospital.

    A stay's expected value is the mean over all stays with the same encounter code and ten-year age band.
    Only admissions within the patient's lifetime are included, up to ``admission_cutoff`` to allow for follow-up.
    The cost measure includes only positive costs.
    """
    inpatient_encounters = known(
        filter_inpatient_encounters(encounters), "organization", "patient"
    )
    length_of_stay = (
        (F.unix_micros("stop_time") - F.unix_micros("start_time")) / MICROS_PER_DAY
    ).alias("days")
    stays = deduplicate_encounters(
        inpatient_encounters,
        "patient",
        "organization",
        "code",
        "total_claim_cost",
        utc_day("start_time").alias("admitted"),
        length_of_stay,
    )
    unpivot_expr = f"""stack(3,
        'death', if(datediff(died, admitted) <= {DEATH_WITHIN_DAYS}, 1D, 0D),
        'stay_days', days,
        'cost', if(total_claim_cost > 0, double(total_claim_cost), NULL)) AS (measure, value)"""
    stratum = F.struct(
        "measure",
        "code",
        bin_start(age("born", F.year("admitted")), 10).alias("age_band"),
    )
    hospital_strata, row_count = materialize_with_metrics(
        lookup_join(
            stays,
            people(patients).select("patient", "born", "died"),
            ["patient"],
            "inner",
            like=inpatient_encounters,
        )
        .where(
            F.col("admitted").between(
                F.col("born"), F.least("died", F.lit(admission_cutoff))
            )
        )
        .selectExpr("*", unpivot_expr)
        .where("value IS NOT NULL")
        .groupBy("organization", stratum.alias("stratum"))
        .agg(F.count("*").alias("stays"), F.sum("value").alias("observed")),
        F.count("*"),
    )
    stratum_means = hospital_strata.groupBy("stratum").agg(
        F.expr("sum(observed) / sum(stays) AS mean")
    )
    return (
        lookup_join(hospital_strata, stratum_means, ["stratum"], size=row_count)
        .groupBy("organization", "stratum.measure")
        .agg(
            *map(
                F.expr,
                (
                    "sum(stays) AS stays",
                    "sum(observed) AS observed",
                    "sum(stays * mean) AS expected",
                ),
            )
        )
        .withColumn("ratio", F.try_divide("observed", "expected"))
    )


def hospital_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each hospital's mortality, length of stay and cost with the values expected for its case mix."""
    return compute_case_mix_adjusted_outcomes(
        *read_tables(spark, data_dir, "encounters", "patients")
    )


def compute_sequence_symmetry(
    medications: DataFrame,
    conditions: DataFrame,
    window_days: int = 180,
    period: tuple[date, date] = NEW_USE_PERIOD,
) -> DataFrame:
    """Run a sequence symmetry analysis for each drug and condition.

    Compares the number of new users first diagnosed within ``window_days`` after and before starting the drug.
    Under the null hypothesis, both orders are equally likely (Hallas, 1996). ``signal`` flags ratios whose 95%
    confidence interval lies above 1. Both sides are aggregated to first occurrences before the join, so the
    number of distinct codes bounds the fan-out per patient.
    """

    def get_first_occurrences(
        df: DataFrame, code_alias: str, date_alias: str
    ) -> DataFrame:
        valid_events = known(df, "patient", "code", "start_date")
        return valid_events.groupBy("patient", F.col("code").alias(code_alias)).agg(
            F.min("start_date").alias(date_alias)
        )

    drug_starts = stored(
        get_first_occurrences(medications, "drug_code", "started").where(
            F.col("started").between(*period)
        )
    )
    days_to_diagnosis = F.datediff("diagnosed", "started")
    smoothed_after = F.col("cases_after") + 0.5
    smoothed_before = F.col("cases_before") + 0.5
    return (
        drug_starts.join(
            get_first_occurrences(conditions, "condition_code", "diagnosed"), "patient"
        )
        .where(F.abs(days_to_diagnosis).between(1, window_days))
        .groupBy("drug_code", "condition_code")
        .agg(
            F.count_if(days_to_diagnosis < 0).alias("cases_before"),
            F.count_if(days_to_diagnosis > 0).alias("cases_after"),
        )
        .join(
            drug_starts.groupBy("drug_code").agg(F.count("*").alias("new_users")),
            "drug_code",
        )
        .select(
            "drug_code", "condition_code", "new_users", "cases_before", "cases_after"
        )
        .withColumn("ratio", smoothed_after / smoothed_before)
        .withColumn(
            "lower_bound",
            F.col("ratio")
            * F.exp(-_Z_SCORE_95 * F.sqrt(1 / smoothed_after + 1 / smoothed_before)),
        )
        .withColumn("signal", F.col("lower_bound") > 1)
    )


def drug_safety_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Screen each drug for side effects: diagnoses more frequent shortly after initiation than shortly before."""
    return compute_sequence_symmetry(
        *read_tables(spark, data_dir, "medications", "conditions")
    )
