"""Incremental loads into a month-partitioned encounter table, handling late-arriving and duplicate rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carelake.functions.dates import utc_month_label
from carelake.functions.text import sum_money
from carelake.operators.frames import collect_distinct_values
from carelake.sources.lake import Batch, LakeTable


def merge_encounter_load(encounters: DataFrame, target: str, load: Batch) -> DataFrame:
    """Insert the encounters whose id is not yet in the table, partitioned by ``start_month``, and return them.

    Rows with the same id are exact duplicates, so only the load's months are scanned and no file is rewritten.
    The load is committed together with its rows. To recover from an interrupted run, replay all loads:
    committed ones are skipped.
    """
    table = LakeTable(encounters.sparkSession, target, partition_by="start_month")
    load_id = F.lit(f"{load.source}#{load.number}")
    incoming = encounters.withColumns(
        {"load": load_id, "start_month": utc_month_label("start_time")}
    )
    months = collect_distinct_values(incoming, "start_month")
    new_rows = incoming.distinct()
    if table.exists():
        # Avoid an anti join: Spark would push it below the distinct and send all duplicates of an id to one task.
        existing_ids = table.read(partitions=months).select(
            "id", F.lit(True).alias("held")
        )
        new_rows = new_rows.join(existing_ids, "id", "left").where("held IS NULL")
    table.append(
        new_rows.select(*incoming.columns).hint("rebalance", "start_month"), load
    )
    return table.read(partitions=months).where(F.col("load") == load_id)


def summarise_monthly_loads(encounters: DataFrame) -> DataFrame:
    """Return the encounter count, total cost, number of loads and latest arrival time for each month."""
    return encounters.groupBy("start_month").agg(
        F.count("*").alias("encounters"),
        sum_money("total_claim_cost").alias("total_cost"),
        F.count_distinct("load").cast("int").alias("loads"),
        F.max("received_at").alias("last_received"),
    )
