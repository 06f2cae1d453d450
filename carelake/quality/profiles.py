"""Source data profiling: missing values, invalid dates, frequent values, outliers and arrival delays."""

from __future__ import annotations

import math
from collections.abc import Mapping
from datetime import date
from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from carelake.fhir.bundles import read_bundle_table
from carelake.fhir.patients import staged_patients
from carelake.functions.dates import (
    SECONDS_PER_DAY,
    DATE_PATTERN,
    PARTIAL_DATE_PATTERN,
    REPORT_DAY,
    real_day,
    seconds_between,
    utc_month,
)
from carelake.functions.text import READING_DECIMAL_TYPE, empty_to_null, full_match
from carelake.marts.entities import MEASURE_KEY, readings
from carelake.operators.distributions import exact_quantile, rank_values
from carelake.operators.frames import create_literal_df, union_by_name
from carelake.operators.skew import lookup_join
from carelake.sources.tables import read_table, read_tables

# The event time column of each feed.
EVENT_TIME_COLUMNS = {
    "encounters": "stop_time",
    "observations": "observed_at",
    "patient_updates": "changed_at",
}

# Key columns that tend to accumulate placeholder values.
KEY_COLUMNS = {
    "observations": ("patient", "encounter"),
    "encounters": ("patient", "organization"),
    "patients": ("ssn",),
}


def profile_date_formats(
    sources: Mapping[str, DataFrame], as_of_date: date = REPORT_DAY
) -> DataFrame:
    """Count date strings by source and validity category. Each source must have a single string column."""
    parsed_date = real_day("text")
    category = (
        F.when(empty_to_null("text").isNull(), "missing")
        .when(parsed_date <= as_of_date, "valid")
        .when(parsed_date > as_of_date, "future")
        .when(full_match("text", PARTIAL_DATE_PATTERN), "partial")
        .when(full_match("text", DATE_PATTERN), "impossible")
        .otherwise("malformed")
    )
    return (
        union_by_name(
            df.toDF("text").withColumn("source", F.lit(source))
            for source, df in sources.items()
        )
        .groupBy("source", category.alias("form"))
        .agg(F.count("*").alias("n"))
        .withColumn("share", F.col("n") / F.sum("n").over(Window.partitionBy("source")))
    )


def birth_date_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many birth dates in each patient source can be cast to a date, and why the rest cannot."""
    patients, updates = read_tables(spark, data_dir, "patients", "patient_updates")
    return profile_date_formats(
        {
            "patients": patients.select("birthdate"),
            "patient_updates": updates.where("change_kind = 'upsert'").select(
                "birthdate"
            ),
            "fhir_bundles": staged_patients(read_bundle_table(spark, data_dir)).select(
                "birth_date"
            ),
        }
    )


def profile_text_columns(df: DataFrame) -> DataFrame:
    """Profile missing values, exact cardinality, lengths and the most frequent value of every column in one scan."""
    counts = (
        df.unpivot([], df.columns, "column_name", "value")
        .groupBy("column_name", "value")
        .count()
    )
    zero_counts = [(name, 0) for name in df.columns]
    zero_counts_df = create_literal_df(
        df.sparkSession, zero_counts, "column_name string, count bigint"
    )
    return (
        union_by_name([counts, zero_counts_df])
        .withColumn("filled", empty_to_null("value"))
        .withColumn(
            "commonness",
            F.when(
                F.isnotnull("filled"),
                F.struct((-F.col("count")).alias("rarity"), "filled"),
            ),
        )
        .groupBy("column_name")
        .agg(
            F.expr("sum(count) AS row_count"),
            F.expr("sum(if(value IS NULL, count, 0)) AS null_count"),
            F.expr("sum(if(value = '', count, 0)) AS empty_count"),
            F.expr("count(filled) AS distinct_count"),
            F.expr(
                "sum(if(startswith(value, ' ') OR endswith(value, ' '), count, 0)) AS padded_count"
            ),
            F.expr("min(length(filled)) AS min_length"),
            F.expr("max(length(filled)) AS max_length"),
            F.expr("min(commonness).filled AS top_value"),
            F.expr("max(if(filled IS NULL, 0, count)) AS top_count"),
        )
    )


def patient_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every column of the patient export."""
    return profile_text_columns(read_table(spark, data_dir, "patients"))


def find_frequent_values(
    df: DataFrame, columns: Mapping[str, str], min_share: float = 0.005
) -> DataFrame:
    """Find values that make up at least ``min_share`` of a column, using one scan and a fixed-size sketch per column.

    ``columns`` maps output labels to column names. The estimation error is less than a tenth of ``min_share``
    of the rows, and the threshold is lowered by that margin, so there are no false negatives.
    """
    threshold = 0.9 * min_share
    top_k = math.ceil(2 / threshold)
    max_items_tracked = math.ceil(40 / min_share)
    sketches = (
        F.struct(
            F.lit(label).alias("source_column"),
            F.expr(
                f"approx_top_k(`{name}`, {top_k}, {max_items_tracked}) FILTER (WHERE `{name}` IS NOT NULL) AS top"
            ),
            F.count(name).alias("n"),
        )
        for label, name in columns.items()
    )
    return (
        df.agg(F.array(*sketches).alias("sketches"))
        .select(F.inline("sketches"))
        .select("source_column", F.inline("top").alias("value", "estimate"), "n")
        .where(F.col("estimate") >= threshold * F.col("n"))
    )


def approx_frequent_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect placeholder IDs and other heavy hitters in the large key columns."""
    return union_by_name(
        find_frequent_values(
            read_table(spark, data_dir, table),
            {f"{table}.{name}": name for name in columns},
        )
        for table, columns in KEY_COLUMNS.items()
    )


def find_outliers(observations: DataFrame, iqr_multiplier: int = 3) -> DataFrame:
    """Return readings more than ``iqr_multiplier`` interquartile ranges outside their measure's exact quartiles."""
    readings_df = readings(observations, READING_DECIMAL_TYPE).select(
        "patient", "observed_at", *MEASURE_KEY, "value"
    )
    q1 = exact_quantile("value", Fraction(1, 4))
    q3 = exact_quantile("value", Fraction(3, 4))
    margin = iqr_multiplier * (q3 - q1)
    fences = (
        rank_values(readings_df, MEASURE_KEY, "value")
        .groupBy(*MEASURE_KEY)
        .agg((q1 - margin).alias("low_fence"), (q3 + margin).alias("high_fence"))
    )
    decimal_cols = (
        F.col(name).cast("decimal(20,6)")
        for name in ("value", "low_fence", "high_fence")
    )
    return (
        lookup_join(readings_df, fences, MEASURE_KEY, "inner", like=observations)
        .where("value < low_fence OR value > high_fence")
        .select("patient", "observed_at", *MEASURE_KEY, *decimal_cols)
    )


def observation_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag outlier readings using the quartiles of each measure and unit."""
    return find_outliers(read_table(spark, data_dir, "observations"))


def compute_arrival_delays(
    feeds: Mapping[str, DataFrame], allowed_lag_seconds: int = SECONDS_PER_DAY
) -> DataFrame:
    """Compute exact ``event_time`` to ``received_at`` lag statistics, in seconds, per feed and arrival month."""
    keys = ["source", "received_month"]
    month = utc_month("received_at")
    lag = seconds_between("event_time", "received_at")
    lags = union_by_name(
        df.select(F.lit(source), month, lag).toDF(*keys, "lag")
        for source, df in feeds.items()
    )
    return (
        rank_values(lags, keys, "lag")
        .groupBy(*keys)
        .agg(
            F.sum("occurrences").alias("row_count"),
            F.sum(F.when(F.isnull("lag"), F.col("occurrences")).otherwise(0)).alias(
                "undated"
            ),
            F.sum(
                F.when(
                    F.col("lag") > allowed_lag_seconds, F.col("occurrences")
                ).otherwise(0)
            ).alias("late"),
            exact_quantile("lag", Fraction(1, 2)).alias("median_lag"),
            exact_quantile("lag", Fraction(95, 100)).alias("p95_lag"),
            F.max("lag").alias("max_lag"),
        )
    )


def source_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each feed's arrival lag and how many rows arrive too late for the daily refresh."""
    feeds = {
        name: read_table(spark, data_dir, name).withColumnRenamed(
            time_col, "event_time"
        )
        for name, time_col in EVENT_TIME_COLUMNS.items()
    }
    return compute_arrival_delays(feeds)
