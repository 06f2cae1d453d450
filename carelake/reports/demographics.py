"""Patient count and age metrics. All rows are counted, including duplicates and rows without an id."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from carelake.fhir.bundles import read_bundle_table
from carelake.fhir.patients import staged_patients
from carelake.functions.dates import REPORT_YEAR, age, bin_start, stated_year
from carelake.functions.text import one_decimal
from carelake.ingest.patients import patient_projection
from carelake.operators.distributions import compute_distribution, compute_histogram
from carelake.operators.frames import share_of_total, union_by_name
from carelake.sources.lake import publish_all, read_lake, write_lake
from carelake.workspace import checkpoint, new_scratch_path

PREVIEW_ROWS = 100
AGE_BINS = 20


@dataclass(frozen=True)
class Dashboard:
    figures: DataFrame
    preview: DataFrame


def with_ages(patients: DataFrame, as_of_year: int = REPORT_YEAR) -> DataFrame:
    """Add ``birth_year`` and ``age`` columns derived from ``birth_date``."""
    return patients.withColumns(
        {"birth_year": F.year("birth_date"), "age": age("birth_date", as_of_year)}
    )


def read_patients(
    spark: SparkSession,
    location: str,
    as_of_year: int = REPORT_YEAR,
    table_format: str = "parquet",
) -> DataFrame:
    """Read the patient lake table and add ages. Only the location is needed, so a moved table is still readable."""
    return with_ages(read_lake(spark, location, table_format), as_of_year)


def compute_summary_metrics(
    patients: DataFrame, as_of_year: int = REPORT_YEAR
) -> DataFrame:
    """Return one row with ``total_patients`` and the ``average_age`` of patients with a birth date."""
    return patients.agg(
        F.count("*").alias("total_patients"),
        F.avg(age("birth_date", as_of_year)).alias("average_age"),
    )


def figures(patients: DataFrame, as_of_year: int = REPORT_YEAR) -> DataFrame:
    """Return the patient total, average age, gender distribution and age histogram as rows of one DataFrame.

    All sections are derived from counts by gender and age, so the input is scanned only once.
    """
    counts = checkpoint(
        patients.groupBy("gender", age("birth_date", as_of_year).alias("age")).count()
    )
    total = F.coalesce(F.sum("count"), F.lit(0)).cast("double")
    mean = F.expr("sum(age * count) / sum(if(age IS NULL, NULL, count))")
    sections = {
        "total": counts.agg(F.lit("patients").alias("label"), total.alias("value")),
        "average_age": counts.agg(
            F.lit("mean").alias("label"),
            mean.alias("value"),
            one_decimal(mean).alias("shown"),
        ),
        "gender": compute_distribution(counts, "gender", "count").selectExpr(
            "gender AS label", "double(n) AS value", "share"
        ),
        "age": compute_histogram(counts, "age", AGE_BINS, "count").selectExpr(
            "concat(bin_start, '..', bin_end) AS label", "double(n) AS value"
        ),
    }
    combined_df = union_by_name(
        df.withColumn("section", F.lit(section)) for section, df in sections.items()
    )
    return combined_df.select("section", "label", "value", "share", "shown")


def preview(
    patients: DataFrame, num_rows: int = PREVIEW_ROWS, as_of_year: int = REPORT_YEAR
) -> DataFrame:
    """Return the first ``num_rows`` rows with ages, sorted by all columns so the result is deterministic."""
    preview_df = patients.orderBy(*map(F.asc_nulls_last, patients.columns)).limit(
        num_rows
    )
    return preview_df.withColumn("age", age("birth_date", as_of_year))


def build_dashboard(
    spark: SparkSession,
    location: str,
    as_of_year: int = REPORT_YEAR,
    table_format: str = "parquet",
) -> Dashboard:
    """Build the dashboard metrics and preview from the patient table at ``location``. Raises if it is missing."""
    patients = read_lake(spark, location, table_format)
    return Dashboard(
        figures(patients, as_of_year), preview(patients, as_of_year=as_of_year)
    )


def publish_dashboard(
    spark: SparkSession, lake_path: str, as_of_year: int = REPORT_YEAR
) -> Dashboard:
    """Publish the dashboard for ``<lake_path>/patients`` as sibling tables ``report_figures`` and ``report_preview``."""
    dashboard = build_dashboard(spark, f"{lake_path}/patients", as_of_year)
    return Dashboard(
        *publish_all(
            {"report_figures": dashboard.figures, "report_preview": dashboard.preview},
            lake_path,
        ).values()
    )


def demographics_report(
    spark: SparkSession,
    data_dir: str,
    as_of_year: int = REPORT_YEAR,
    lake_path: str | None = None,
) -> DataFrame:
    """Publish the patient table and its dashboard: total, average age, gender distribution, age histogram and preview."""
    lake_path = lake_path or new_scratch_path(spark, "demographics")
    write_lake(patient_projection(spark, data_dir), f"{lake_path}/patients")
    return publish_dashboard(spark, lake_path, as_of_year).figures


def patient_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dashboard's 100-row preview."""
    return preview(patient_projection(spark, data_dir))


def total_patients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of patient rows."""
    return compute_summary_metrics(patient_projection(spark, data_dir)).select(
        "total_patients"
    )


def average_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the unrounded mean age, or null if no patient has a birth date."""
    return compute_summary_metrics(patient_projection(spark, data_dir)).select(
        "average_age"
    )


def average_age_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean age formatted to one decimal place for the dashboard."""
    return average_age(spark, data_dir).select(
        one_decimal("average_age").alias("shown")
    )


def gender_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and share of each raw gender value, including null."""
    return compute_distribution(patient_projection(spark, data_dir), "GENDER")


def age_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count patients per age bin, using at most 20 bins with a round-number width."""
    return compute_histogram(patient_ages(spark, data_dir), "age", AGE_BINS)


def birth_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the birth year for each patient row."""
    return with_ages(patient_projection(spark, data_dir)).select(
        "patient_id", "birth_date", "birth_year"
    )


def patient_ages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the age for each patient row as of the report year."""
    return with_ages(patient_projection(spark, data_dir)).select(
        "patient_id", "birth_date", "age"
    )


def cube(patients: DataFrame, as_of_year: int = REPORT_YEAR) -> DataFrame:
    """Compute the count, mean age and share for every combination of gender, race and ten-year age band.

    ``level`` is the grouping id, which distinguishes subtotals from null values: it adds 4 if gender is rolled up,
    2 for race and 1 for age band. Pre-aggregating makes the cube's 8x expansion apply to groups, not patient rows.
    """
    aggregated_df = (
        with_ages(patients, as_of_year)
        .groupBy(
            F.col("GENDER").alias("gender"),
            F.col("RACE").alias("race"),
            bin_start("age", 10).alias("age_band"),
        )
        .agg(
            F.count("*").alias("rows"),
            F.sum("age").alias("years"),
            F.count("age").alias("dated"),
        )
    )
    return (
        aggregated_df.cube("gender", "race", "age_band")
        .agg(
            F.grouping_id().cast("int").alias("level"),
            F.sum("rows").alias("patients"),
            F.try_divide(F.sum("years"), F.sum("dated")).alias("average_age"),
        )
        .select("level", "gender", "race", "age_band", "patients", "average_age")
        .withColumn("share", F.col("patients") / patients.agg(F.count("*")).scalar())
    )


def demographics_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Precompute the dashboard's count and average age for every filter on gender, race and age band."""
    return cube(patient_projection(spark, data_dir))


def build_age_pyramid(staged_df: DataFrame, as_of_year: int = REPORT_YEAR) -> DataFrame:
    """Count staged patients by gender and five-year age band, accepting partial birth dates (year or year-month)."""
    age_band = bin_start(as_of_year - stated_year("birth_date"), 5).alias("age_band")
    counts = staged_df.groupBy("gender", age_band).agg(F.count("*").alias("patients"))
    share_of_gender = F.col("patients") / F.sum("patients").over(
        Window.partitionBy("gender")
    )
    return counts.withColumns(
        {
            "share": share_of_total(counts, "patients"),
            "share_of_gender": share_of_gender,
        }
    )


def fhir_age_pyramid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the age distribution by gender for patients in the FHIR bundles."""
    return build_age_pyramid(staged_patients(read_bundle_table(spark, data_dir)))
