"""Forecast monthly encounter volume per organization.

An organization's trailing 12-month mean is noisy, so it is shrunk towards its older history, scaled
to the current overall volume. The shrinkage weight is fitted across all organizations by least squares
on a backtest of the months just before the forecast origin. No data from the forecast period is used.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from carelake.functions.dates import utc_month
from carelake.marts.entities import deduplicate_encounters
from carelake.operators.frames import known
from carelake.sources.tables import read_tables
from carelake.workspace import checkpoint

_RECENT_MONTHS = 12
_OLDER_MONTHS = 24
_MEAN_MONTH_DAYS = 365.25 / 12
_MAX_DRIFT_WEIGHT = 0.5


def forecast_volume(
    encounters: DataFrame,
    organizations: DataFrame,
    first_month: date = date(2024, 7, 1),
    horizon: int = 6,
) -> DataFrame:
    """Return ``forecast`` and ``actual`` encounter counts per organization and month, starting at ``first_month``."""
    month_offset = (
        F.months_between(utc_month("start_time"), F.lit(first_month))
        .cast("int")
        .alias("ahead")
    )
    monthly_counts = checkpoint(
        deduplicate_encounters(
            known(encounters, "organization", "start_time"),
            "organization",
            month_offset,
        )
        .groupBy("organization", "ahead")
        .agg(F.count("*").alias("actual"))
    )
    providers = organizations.selectExpr("id AS organization")
    history = monthly_counts.where("ahead < 0").join(providers, "organization", "semi")

    backtest = _estimate_levels(history, origin=-horizon, horizon=horizon)
    shrinkage = (
        backtest.selectExpr(
            "try_divide(sum(drift * (outcome - recent)), sum(drift * drift))"
        ).first()[0]
        or 0.0
    )
    level = F.col("recent") + min(max(shrinkage, 0.0), _MAX_DRIFT_WEIGHT) * F.col(
        "drift"
    )
    month = F.add_months(F.lit(first_month), "ahead")
    forecast = level * F.day(F.last_day(month)) / _MEAN_MONTH_DAYS
    return (
        providers.join(
            _estimate_levels(history, origin=0, horizon=horizon), "organization", "left"
        )
        .withColumn("ahead", F.explode(F.sequence(F.lit(0), F.lit(horizon - 1))))
        .join(monthly_counts, ["organization", "ahead"], "left")
        .select(
            "organization",
            month.alias("forecast_month"),
            "actual",
            forecast.alias("forecast"),
        )
        .fillna(0)
    )


def encounter_volume_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a six-month encounter volume forecast per organization alongside the actual counts."""
    return forecast_volume(*read_tables(spark, data_dir, "encounters", "organizations"))


def _estimate_levels(history: DataFrame, origin: int, horizon: int) -> DataFrame:
    """Compute each organization's mean monthly volumes relative to ``origin``.

    ``recent`` is the trailing mean, ``drift`` is the growth-adjusted older mean minus ``recent``,
    and ``outcome`` is the observed mean over the next ``horizon`` months.
    """

    def monthly_mean(start: int, length: int) -> Column:
        return (
            F.sum(
                F.when(
                    F.col("ahead").between(start, start + length - 1), F.col("actual")
                ).otherwise(0)
            )
            / length
        )

    means = history.groupBy("organization").agg(
        monthly_mean(origin - _RECENT_MONTHS, _RECENT_MONTHS).alias("recent"),
        monthly_mean(origin - _RECENT_MONTHS - _OLDER_MONTHS, _OLDER_MONTHS).alias(
            "older"
        ),
        monthly_mean(origin, horizon).alias("outcome"),
    )
    growth_factor = means.selectExpr("try_divide(sum(recent), sum(older))").scalar()
    return means.withColumn(
        "drift",
        F.coalesce(F.nullifzero("older") * growth_factor - F.col("recent"), F.lit(0.0)),
    )
