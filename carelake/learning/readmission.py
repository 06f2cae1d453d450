"""Predict 30-day readmission risk at discharge."""

from __future__ import annotations

import logging
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carelake.functions.dates import (
    MICROS_PER_DAY,
    age,
    hours_between,
    utc_midnight,
    utc_year,
)
from carelake.learning.common import fit_logistic, log_odds, sigmoid, time_split
from carelake.marts.entities import filter_inpatient_encounters, people
from carelake.marts.utilization import READMISSION_DAYS, with_next_stay
from carelake.operators.ordered import OrderedGroups, nearest_non_null
from carelake.operators.skew import lookup_join
from carelake.sources.plain_table import PlainTable
from carelake.sources.tables import read_tables
from carelake.workspace import checkpoint, new_scratch_path

log = logging.getLogger(__name__)

FEATURES = ("log_hours", "age", "recent_admission")

# Later stays are right-censored: their 30-day follow-up window is incomplete.
OUTCOMES_KNOWN_BEFORE = date(2024, 12, 1)
_DEFAULT_AGE = 50


def build_labelled_stays(
    encounters: DataFrame,
    patients: DataFrame,
    cutoff_date: date = OUTCOMES_KNOWN_BEFORE,
) -> DataFrame:
    """Return each stay's readmission label and the features available at discharge.

    ``recent_admission`` decays exponentially from 1 towards 0 with the time since the patient's previous admission.
    """
    window_micros = READMISSION_DAYS * MICROS_PER_DAY
    inpatient_df = filter_inpatient_encounters(encounters)
    stays = OrderedGroups(inpatient_df, ["patient"], ["start_time", "id"]).before(
        with_next_stay(encounters), previous_start=nearest_non_null("start_time")
    )
    micros_since_previous = F.unix_micros("start_time") - F.unix_micros(
        "previous_start"
    )
    micros_until_next = F.unix_micros("next.start_time") - F.unix_micros("stop_time")
    return (
        lookup_join(
            stays,
            people(patients).select("patient", "born"),
            ["patient"],
            like=inpatient_df,
        )
        .where(F.col("stop_time") < utc_midnight(cutoff_date))
        .select(
            F.col("id").alias("encounter_id"),
            time_split("stop_time"),
            F.coalesce(micros_until_next <= window_micros, F.lit(False)).alias(
                "readmitted"
            ),
            F.log1p(hours_between("start_time", "stop_time")).alias("log_hours"),
            F.coalesce(age("born", utc_year("stop_time")), F.lit(_DEFAULT_AGE)).alias(
                "age"
            ),
            F.coalesce(F.exp(-micros_since_previous / window_micros), F.lit(0.0)).alias(
                "recent_admission"
            ),
        )
    )


def score_readmission_risk(
    encounters: DataFrame, patients: DataFrame, model_dir: str
) -> DataFrame:
    """Fit on the training split, save ``coefficients`` and test ``metrics`` to ``model_dir``, and score both splits."""
    spark = encounters.sparkSession
    stays = checkpoint(build_labelled_stays(encounters, patients))
    model = fit_logistic(stays.where("split = 'train'"), FEATURES, "readmitted")
    saved_model = PlainTable(spark, f"{model_dir}/coefficients").replace(model).read()
    scored_df = stays.select(
        "encounter_id",
        "split",
        "readmitted",
        sigmoid(log_odds(saved_model)).alias("risk"),
    )
    metrics = scored_df.where("split = 'test'").selectExpr(
        "count(*) AS test_stays",
        "-avg(ln(greatest(if(readmitted, risk, 1 - risk), 1e-15))) AS log_loss",
    )
    log.info(
        "Readmission model: %s",
        PlainTable(spark, f"{model_dir}/metrics").replace(metrics).read().first(),
    )
    return scored_df


def readmission_risk_model(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Train a readmission risk model on historical stays and score every labelled stay."""
    tables = read_tables(spark, data_dir, "encounters", "patients")
    return score_readmission_risk(
        *tables, model_dir or new_scratch_path(spark, "readmission_model")
    )
