"""Maintain daily metrics from the encounter feed, updating them for late-arriving rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from carelake.functions.dates import MICROS_PER_DAY, utc_day
from carelake.functions.text import sum_money
from carelake.maintenance.incremental import merge_encounter_load
from carelake.operators.frames import known, union_by_name
from carelake.sources.lake import Batch, LakeTable
from carelake.streaming.feeds import start

LATE_AFTER_DAYS = 7


def count_daily_encounters(
    encounters: DataFrame, folder: str, every: str | None = None
) -> StreamingQuery:
    """Keep encounters and cost per UTC day and class in ``<folder>/daily``, and set ``undated_encounters`` aside.

    A copy may come any time later, so the ids cannot be held as state that expires. They are kept in the
    month-partitioned table ``encounters``, and each batch adds the figures of the encounters that were new to it.
    """

    def process_batch(batch_df: DataFrame, batch: Batch) -> None:
        spark = batch_df.sparkSession
        LakeTable(spark, f"{folder}/undated_encounters").append(
            batch_df.where("start_time IS NULL"), batch
        )
        projected_df = batch_df.select(
            "id", "start_time", "encounter_class", "total_claim_cost", "received_at"
        )
        batch_metrics = aggregate_daily_metrics(
            merge_encounter_load(
                known(projected_df, "start_time"), f"{folder}/encounters", batch
            )
        )
        daily_table = LakeTable(spark, f"{folder}/daily").create(
            batch_metrics.schema.toDDL()
        )
        count_exprs = (
            F.sum(name).alias(name) for name in ("encounters", "late_encounters")
        )
        by_day = union_by_name([daily_table.read(), batch_metrics]).groupBy(
            "start_date", "encounter_class"
        )
        daily_table.replace(
            by_day.agg(*count_exprs, sum_money("total_cost").alias("total_cost")), batch
        )

    return start(encounters, process_batch, folder, every)


def aggregate_daily_metrics(encounters: DataFrame) -> DataFrame:
    """Compute the encounter count, late-arrival count and total cost per UTC day and encounter class."""
    is_late = (
        F.unix_micros("received_at") - F.unix_micros("start_time")
        > LATE_AFTER_DAYS * MICROS_PER_DAY
    )
    return encounters.groupBy(
        utc_day("start_time").alias("start_date"), "encounter_class"
    ).agg(
        F.count("*").alias("encounters"),
        F.count_if(is_late).alias("late_encounters"),
        sum_money("total_claim_cost").alias("total_cost"),
    )
