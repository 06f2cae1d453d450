"""Alerts for sustained high pulse, evaluated in event-time order."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from carelake.functions.dates import MICROS_PER_HOUR
from carelake.functions.text import reading
from carelake.operators.frames import known, union_by_name
from carelake.operators.ordered import (
    OrderedGroups,
    running_max,
    nearest_non_null,
    total,
)
from carelake.operators.skew import lookup_join
from carelake.sources.lake import Batch, LakeTable
from carelake.streaming.feeds import start
from carelake.workspace import checkpoint

PULSE_CODE = "OB105"
HIGH_PULSE_THRESHOLD = 100
MIN_READINGS_PER_ALERT = 3
MAX_GAP_MICROS = 48 * MICROS_PER_HOUR


def extract_pulse_readings(observations: DataFrame) -> DataFrame:
    """Return ``(patient, observed_at, value)`` for each numeric pulse reading."""
    pulses = observations.where(F.col("code") == PULSE_CODE)
    readings = pulses.select(
        "patient", "observed_at", reading("value_text").alias("value")
    )
    return known(readings, *readings.columns)


def find_high_pulse_runs(readings: DataFrame) -> DataFrame:
    """Return one row per run of three or more consecutive high readings, each within 48 hours of the previous one."""
    timeline = OrderedGroups(readings, ["patient"], ["observed_at"])
    deduplicated = readings.groupBy("patient", "observed_at").agg(
        F.max("value").alias("value")
    )
    gap_micros = F.unix_micros("observed_at") - F.unix_micros("previous.observed_at")
    continues_run = (F.col("previous.value") > HIGH_PULSE_THRESHOLD) & (
        gap_micros <= MAX_GAP_MICROS
    )
    high_readings = (
        timeline.before(
            deduplicated,
            previous=nearest_non_null(F.struct("observed_at", "value")),
            position=total(F.lit(1)),
        )
        .where(F.col("value") > HIGH_PULSE_THRESHOLD)
        .withColumn(
            "opens_at", F.when(continues_run, None).otherwise(F.col("position"))
        )
    )
    alert_time = F.when(
        F.col("position") - F.col("run") == MIN_READINGS_PER_ALERT - 1,
        F.col("observed_at"),
    )
    return (
        timeline.before(high_readings, opened_at=running_max("opens_at"))
        .withColumn("run", F.coalesce("opens_at", "opened_at"))
        .groupBy("patient", "run")
        .agg(
            F.min("observed_at").alias("run_start"),
            F.max(alert_time).alias("alert_at"),
            F.max("observed_at").alias("run_end"),
            F.count("*").alias("readings"),
            F.max("value").alias("peak"),
        )
        .where(F.col("readings") >= MIN_READINGS_PER_ALERT)
        .drop("run")
    )


def keep_pulse_alerts(
    observations: DataFrame, folder: str, every: str | None = None
) -> StreamingQuery:
    """Incrementally maintain ``<folder>/alerts`` to match ``find_high_pulse_runs`` over all readings received.

    A reading can arrive arbitrarily late and create, extend, split or cancel an alert. All pulse readings are
    therefore stored in the ``readings`` table, and each batch recomputes only the time range it can affect.
    """

    def process_batch(batch_df: DataFrame, batch: Batch) -> None:
        spark = batch_df.sparkSession
        history = LakeTable(spark, f"{folder}/readings").append(batch_df, batch).read()
        alerts_table = LakeTable(spark, f"{folder}/alerts")
        updated_alerts = (
            update_alerts(alerts_table.read(), history, batch_df)
            if alerts_table.exists()
            else find_high_pulse_runs(history)
        )
        alerts_table.replace(updated_alerts.hint("rebalance"), batch)

    return start(extract_pulse_readings(observations), process_batch, folder, every)


def update_alerts(
    alerts: DataFrame, history: DataFrame, new_readings: DataFrame
) -> DataFrame:
    """Return ``alerts`` updated for ``new_readings``, which must already be included in ``history``.

    A new reading can only affect runs within one maximum gap of it. Runs too short to alert end within two
    gaps. Longer runs are existing alerts, so the recomputed time range is extended to cover them fully.
    """
    margin_micros = (MIN_READINGS_PER_ALERT - 1) * MAX_GAP_MICROS
    batch_ranges = new_readings.groupBy("patient").agg(
        F.timestamp_micros(F.unix_micros(F.min("observed_at")) - margin_micros).alias(
            "since"
        ),
        F.timestamp_micros(F.unix_micros(F.max("observed_at")) + margin_micros).alias(
            "until"
        ),
    )
    overlaps_range = F.expr("(run_end >= since AND run_start <= until) IS TRUE")
    alerts_with_ranges = lookup_join(alerts, batch_ranges, ["patient"])
    recompute_ranges = checkpoint(
        union_by_name(
            [
                batch_ranges,
                alerts_with_ranges.where(overlaps_range).selectExpr(
                    "patient", "run_start AS since", "run_end AS until"
                ),
            ]
        )
        .groupBy("patient")
        .agg(F.min("since").alias("since"), F.max("until").alias("until"))
    )
    # A literal lower bound enables predicate pushdown, so the scan can skip older files using their statistics.
    earliest_micros = recompute_ranges.agg(F.unix_micros(F.min("since"))).first()[0]
    recent_readings = history.where(
        F.col("observed_at")
        >= F.timestamp_micros(F.lit(earliest_micros).cast("bigint"))
    )
    affected_readings = lookup_join(
        recent_readings, recompute_ranges, ["patient"], "inner"
    ).where("observed_at BETWEEN since AND until")
    recomputed_alerts = find_high_pulse_runs(
        checkpoint(affected_readings.select(*history.columns))
    )
    return union_by_name(
        [
            alerts_with_ranges.where(~overlaps_range).select(*alerts.columns),
            recomputed_alerts,
        ]
    )
