"""Process the patient change feed. No watermark is used, so updates are never dropped for arriving late."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from carelake.functions.dates import REPORT_YEAR
from carelake.ingest.patients import normalize_patients
from carelake.maintenance.changes import PatientMergeTable, is_valid_update
from carelake.operators.frames import union_by_name
from carelake.operators.skew import lookup_join
from carelake.sources.lake import Batch, LakeTable
from carelake.streaming.feeds import start
from carelake.workspace import checkpoint_with_metric

_SUM_COLUMNS = ("patients", "dated_patients", "birth_years")


def merge_arriving_updates(
    updates: DataFrame, folder: str, every: str | None = None
) -> StreamingQuery:
    """Merge each batch into the ``PatientMergeTable`` at ``<folder>/patients``. Invalid rows go to ``unusable_updates``."""

    def process_batch(batch_df: DataFrame, batch: Batch) -> None:
        spark = batch_df.sparkSession
        LakeTable(spark, f"{folder}/unusable_updates").append(
            batch_df.where(~is_valid_update()), batch
        )
        PatientMergeTable(spark, f"{folder}/patients").merge(batch_df)

    return start(updates, process_batch, folder, every)


def keep_demographics_live(
    patients: DataFrame,
    updates: DataFrame,
    folder: str,
    every: str | None = None,
    as_of_year: int = REPORT_YEAR,
) -> StreamingQuery:
    """Maintain count, share and average age per gender in ``<folder>/figures``, seeded from the ``patients`` export.

    Metrics are updated incrementally: each batch subtracts the superseded rows and adds the new ones.
    They are committed before the population table is updated, so a batch replayed after a failure
    can still find the rows it needs to subtract.
    """
    metrics_table = LakeTable(patients.sparkSession, f"{folder}/figures")
    population = PatientMergeTable(patients.sparkSession, f"{folder}/population")

    def publish_metrics(contributions: list[DataFrame], batch: Batch | None) -> None:
        by_gender = (
            union_by_name(contributions)
            .groupBy("gender")
            .agg(*(F.sum(name).alias(name) for name in _SUM_COLUMNS))
        )
        gender_totals, total_patients = checkpoint_with_metric(
            by_gender.where("patients > 0"), F.sum("patients")
        )
        derived_columns = {
            "share": F.col("patients") / total_patients,
            "average_age": as_of_year - F.try_divide("birth_years", "dated_patients"),
        }
        metrics_table.replace(gender_totals.withColumns(derived_columns), batch)

    def process_batch(batch_df: DataFrame, batch: Batch) -> None:
        changes = population.news(batch_df)
        changed_ids = changes.select("patient_id")
        superseded = lookup_join(
            population.read(),
            changed_ids,
            ["patient_id"],
            "inner",
            like=population.table.read(),
        )
        publish_metrics(
            [
                metrics_table.read(),
                _compute_deltas(changes.where("NOT deleted"), 1),
                _compute_deltas(superseded, -1),
            ],
            batch,
        )
        population.apply(changes)

    if not population.table.exists():
        publish_metrics([_compute_deltas(normalize_patients(patients), 1)], None)
        population.load(patients)
    return start(updates, process_batch, folder, every)


def _compute_deltas(patients: DataFrame, sign: int) -> DataFrame:
    return patients.selectExpr(
        "GENDER AS gender",
        f"{sign}L AS patients",
        f"{sign}L * int(birth_date IS NOT NULL) AS dated_patients",
        f"{sign}L * coalesce(year(birth_date), 0) AS birth_years",
    )
