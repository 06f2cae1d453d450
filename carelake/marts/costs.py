"""Encounter cost and payer spending marts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from carelake.functions.dates import utc_month, utc_year
from carelake.functions.text import sum_money
from carelake.marts.entities import deduplicate_encounters
from carelake.operators.frames import known, top_per_key
from carelake.operators.skew import lookup_join
from carelake.sources.lake import publish
from carelake.sources.tables import read_table, read_tables


def aggregate_monthly_costs(
    encounters: DataFrame, organizations: DataFrame, payers: DataFrame
) -> DataFrame:
    """Aggregate costs by month, state and payer. Null keys form their own group, so no encounter is dropped."""
    month = utc_month("start_time").alias("start_month")
    claim_columns = ("payer", "patient", "total_claim_cost", "payer_coverage")
    with_state = lookup_join(
        encounters,
        organizations.selectExpr("id AS organization", "state_code"),
        ["organization"],
    )
    aggregations = {
        "encounters": F.count("*"),
        "patients": F.count_distinct("patient"),
        "billed": sum_money("total_claim_cost"),
        "covered": sum_money("payer_coverage"),
        "patient_share": sum_money(F.expr("total_claim_cost - payer_coverage")),
    }
    return (
        deduplicate_encounters(with_state, month, "state_code", *claim_columns)
        .groupBy("start_month", "state_code", "payer")
        .agg(*(expr.alias(name) for name, expr in aggregations.items()))
        .join(payers.selectExpr("id AS payer", "payer_name"), "payer", "left")
        .select("start_month", "state_code", "payer", "payer_name", *aggregations)
    )


def encounter_cost_mart(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Publish the monthly mart of encounter volume and cost by provider state and payer."""
    tables = read_tables(spark, data_dir, "encounters", "organizations", "payers")
    return publish(aggregate_monthly_costs(*tables), target, "encounter_costs")


def rank_patients_by_cost(encounters: DataFrame, top_n: int = 20) -> DataFrame:
    """Return the ``top_n`` patients by amount paid for each payer and year.

    Shares are relative to the payer's spending that year on all patients with a positive total, not only those returned.
    """
    keys = ["payer", "calendar_year"]
    covered_encounters = known(
        encounters, "patient", "payer", "start_time", "payer_coverage"
    )
    year = utc_year("start_time").alias("calendar_year")
    patient_totals = (
        deduplicate_encounters(
            covered_encounters, "payer", year, "patient", "payer_coverage"
        )
        .groupBy(*keys, "patient")
        .agg(
            sum_money("payer_coverage").alias("paid"), F.count("*").alias("encounters")
        )
        .where("paid > 0")
    )
    payer_totals = patient_totals.groupBy(*keys).agg(
        F.sum("paid").cast("double").alias("budget")
    )
    cumulative_paid = F.sum("paid").over(Window.partitionBy(*keys).orderBy("place"))
    return (
        top_per_key(patient_totals, keys, [F.desc("paid"), "patient"], top_n)
        .join(payer_totals, keys)
        .withColumns(
            {
                "share": F.col("paid") / F.col("budget"),
                "cumulative_share": cumulative_paid / F.col("budget"),
            }
        )
        .select(
            *keys, "place", "patient", "paid", "encounters", "share", "cumulative_share"
        )
    )


def top_cost_patients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each payer's 20 highest-cost patients per year, with their share of its spending."""
    return rank_patients_by_cost(read_table(spark, data_dir, "encounters"))
