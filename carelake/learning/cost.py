"""Predict the expected cost of an encounter to help identify billing outliers.

Log cost is modelled as a linear function of log duration per encounter type, plus a provider effect.
Both components are fitted with grouped aggregations and stored as tables, so the parameters for all
encounter types and providers do not have to fit on one machine.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carelake.functions.dates import hours_between
from carelake.learning.common import time_split
from carelake.marts.entities import deduplicate_encounters
from carelake.operators.skew import lookup_join
from carelake.sources.plain_table import PlainTable
from carelake.sources.tables import read_table
from carelake.workspace import checkpoint, new_scratch_path

log = logging.getLogger(__name__)

# Ridge penalties that shrink the slopes and provider effects of small groups towards zero.
_SLOPE_PENALTY = 2.0
_PROVIDER_PENALTY = 1.0


def get_billed_encounters(encounters: DataFrame) -> DataFrame:
    """Return deduplicated encounters with a positive cost and a non-negative duration.

    ``kind`` and ``provider`` are wrapped in structs to make them null-safe join keys.
    """
    return deduplicate_encounters(
        encounters.where("total_claim_cost > 0 AND stop_time >= start_time"),
        time_split("start_time"),
        F.col("total_claim_cost").alias("actual_cost"),
        F.struct("code").alias("kind"),
        F.struct("organization").alias("provider"),
        F.log1p(hours_between("start_time", "stop_time")).alias("length"),
    ).withColumn("log_cost", F.ln("actual_cost"))


class CostModel:
    """Encounter cost model, persisted as the ``kinds`` and ``providers`` tables under ``model_dir``."""

    def __init__(self, spark: SparkSession, model_dir: str):
        self._kinds = PlainTable(spark, f"{model_dir}/kinds")
        self._providers = PlainTable(spark, f"{model_dir}/providers")

    def fit(self, claims: DataFrame) -> CostModel:
        """Fit and overwrite both tables. The rollup's grand total is the fallback for unseen encounter types."""
        slope = F.regr_sxy("log_cost", "length") / (
            F.regr_sxx("log_cost", "length") + _SLOPE_PENALTY
        )
        self._kinds.replace(
            claims.rollup("kind").agg(
                F.avg("log_cost").alias("usual_log_cost"),
                F.avg("length").alias("usual_length"),
                F.min("length").alias("shortest"),
                F.max("length").alias("longest"),
                slope.alias("slope"),
            )
        )
        provider_effect = F.sum(F.expr("log_cost - log_price")) / (
            F.count("*") + _PROVIDER_PENALTY
        )
        self._providers.replace(
            self._priced(claims)
            .groupBy("provider")
            .agg(provider_effect.alias("price_level"))
        )
        return self

    def predict(self, claims: DataFrame) -> DataFrame:
        """Add ``expected_cost``, which is null if the training data was empty."""
        joined_df = lookup_join(
            self._priced(claims), self._providers.read(), ["provider"], like=claims
        )
        return joined_df.select(
            *claims.columns,
            F.expr("exp(log_price + coalesce(price_level, 0)) AS expected_cost"),
        )

    def _priced(self, claims: DataFrame) -> DataFrame:
        type_params = self._kinds.read()
        global_mean = (
            type_params.where("kind IS NULL").agg(F.max("usual_log_cost")).scalar()
        )
        prediction = F.expr(
            "usual_log_cost + slope * (least(greatest(length, shortest), longest) - usual_length)"
        )
        return lookup_join(claims, type_params, ["kind"]).withColumn(
            "log_price", F.coalesce(prediction, global_mean)
        )


def score_costs(encounters: DataFrame, model_dir: str) -> DataFrame:
    """Fit on the training split, save the model and test ``metrics`` under ``model_dir``, and score both splits."""
    spark = encounters.sparkSession
    claims = checkpoint(get_billed_encounters(encounters))
    scored_df = (
        CostModel(spark, model_dir).fit(claims.where("split = 'train'")).predict(claims)
    )
    metrics = scored_df.where("split = 'test'").selectExpr(
        "count(*) AS test_encounters",
        "sqrt(avg(pow(ln(expected_cost) - log_cost, 2))) AS log_error",
    )
    log.info(
        "Cost model: %s",
        PlainTable(spark, f"{model_dir}/metrics").replace(metrics).read().first(),
    )
    return scored_df.selectExpr(
        "id AS encounter_id", "split", "actual_cost", "expected_cost"
    )


def encounter_cost_model(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Train a cost model on encounter type, provider and duration, and return expected and actual costs."""
    return score_costs(
        read_table(spark, data_dir, "encounters"),
        model_dir or new_scratch_path(spark, "cost_model"),
    )
