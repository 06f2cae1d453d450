"""Feed delivery checks: daily volume anomalies and duplicate rows."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from carelake.functions.dates import utc_day
from carelake.operators.frames import row_hash, union_by_name
from carelake.sources.tables import read_table

FEEDS = ("encounters", "observations", "patient_updates", "fhir_bundles")
EXPORTS = (
    "patients",
    "patient_updates",
    "encounters",
    "observations",
    "conditions",
    "medications",
)


def compute_daily_volumes(
    feeds: Mapping[str, DataFrame], baseline_days: int = 28, z_threshold: int = 4
) -> DataFrame:
    """Return row counts and their trailing mean per feed and UTC arrival date, including days with no rows.

    A day is ``low`` or ``high`` if its count is more than ``z_threshold`` standard deviations from that mean.
    The variance is floored at the Poisson variance (the mean) to avoid false positives on low-volume feeds.
    """
    arrivals = union_by_name(
        df.select(F.lit(source).alias("source"), "received_at")
        for source, df in feeds.items()
    )
    date_window = Window.partitionBy("source").orderBy("received_date")
    baseline_window = date_window.rowsBetween(-baseline_days, -1)
    gap_end_date = F.coalesce(
        F.date_sub(F.lead("received_date").over(date_window), 1), "received_date"
    )
    deviation = F.col("row_count") - F.col("usual")
    status = (
        F.when(F.col("days_seen") < baseline_days, "unknown")
        .when(
            F.round(
                deviation**2
                - z_threshold**2 * F.greatest("variance", "usual", F.lit(1)),
                6,
            )
            <= 0,
            "normal",
        )
        .when(deviation < 0, "low")
        .otherwise("high")
    )
    return (
        arrivals.groupBy("source", utc_day("received_at").alias("received_date"))
        .count()
        .withColumn("days", F.sequence("received_date", gap_end_date))
        .selectExpr(
            "source", "count", "posexplode(days) AS (days_silent, received_date)"
        )
        .selectExpr(
            "source", "received_date", "if(days_silent = 0, count, 0) AS row_count"
        )
        .withColumns(
            {
                "days_seen": F.count("*").over(baseline_window),
                "usual": F.avg("row_count").over(baseline_window),
                "variance": F.var_pop("row_count").over(baseline_window),
            }
        )
        .select("source", "received_date", "row_count", "usual", status.alias("status"))
    )


def feed_volume_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each feed's rows per day and flag drops and spikes against a trailing four-week baseline."""
    return compute_daily_volumes(
        {name: read_table(spark, data_dir, name) for name in FEEDS}
    )


def count_duplicate_rows(df: DataFrame) -> DataFrame:
    """Return one row with the total row count, the number of extra copies and the maximum copies of any row.

    Rows are grouped by a 128-bit hash to avoid shuffling full rows.
    """
    hash_counts = df.groupBy(
        row_hash(df, seed=0).alias("low"), row_hash(df, seed=1).alias("high")
    ).count()
    return hash_counts.selectExpr(
        "coalesce(sum(count), 0) AS row_count",
        "coalesce(sum(count - 1), 0) AS surplus_rows",
        "coalesce(max(count), 0) AS most_copies",
    )


def repeated_row_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the exact duplicate rows in each export, which inflate counts and sums unless deduplicated."""
    audits = {
        name: count_duplicate_rows(read_table(spark, data_dir, name))
        for name in EXPORTS
    }
    return union_by_name(
        audit.select(F.lit(name).alias("table_name"), "*")
        for name, audit in audits.items()
    )
