"""Stage and validate FHIR bundles as they arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from carelake.fhir.bundles import ENTRY_KEY, parse_bundles, build_resource_schema
from carelake.fhir.patients import staging
from carelake.operators.frames import known, union_by_name
from carelake.sources.lake import Batch, LakeTable
from carelake.streaming.feeds import start, start_stateful
from carelake.workspace import stored

_COUNT_COLUMNS = ("bundles", "unusable", "patients", "null_ids")
_SCORECARD_SCHEMA = f"sender string, {', '.join(f'{name} bigint' for name in _COUNT_COLUMNS)}, repeated_ids bigint, passed boolean"


def stage_arriving_patients(
    bundles: DataFrame, folder: str, every: str | None = None
) -> StreamingQuery:
    """Append typed Patient rows to ``<folder>/patients``. Damaged documents go to ``unreadable_bundles``."""

    def process_batch(batch_df: DataFrame, batch: Batch) -> None:
        lineage_columns = [*ENTRY_KEY, "received_at"]
        with staging(
            batch_df,
            f"{folder}/unreadable_bundles",
            typed=True,
            keep=lineage_columns,
            batch=batch,
        ) as patients:
            LakeTable(batch_df.sparkSession, f"{folder}/patients").append(
                patients, batch
            )

    return start(bundles, process_batch, folder, every)


def monitor_senders(
    bundles: DataFrame, folder: str, every: str | None = None
) -> StreamingQuery:
    """Publish per-sender counts and patient ID check results to ``<folder>/scorecard`` after every batch.

    State is keyed by sender and patient ID, which spreads a large sender across all partitions to avoid skew.
    A batch updates state only for its own IDs, regardless of how many were seen before. Each duplicate ID is
    recorded once in ``repeated_ids``.
    """

    def process_batch(updated_counts: DataFrame, batch: Batch) -> None:
        spark = updated_counts.sparkSession
        scorecard_table = LakeTable(spark, f"{folder}/scorecard").create(
            _SCORECARD_SCHEMA
        )
        duplicates_table = LakeTable(spark, f"{folder}/repeated_ids").create(
            "sender string, patient_id string"
        )
        totals_and_duplicates = stored(
            updated_counts.where("patient_id IS NULL OR patients > 1")
        )
        duplicate_ids = known(totals_and_duplicates, "patient_id").select(
            "sender", "patient_id"
        )
        duplicates_table.append(duplicate_ids.subtract(duplicates_table.read()), batch)
        totals = union_by_name(
            [scorecard_table.read(), totals_and_duplicates.where("patient_id IS NULL")]
        ).select("sender", *_COUNT_COLUMNS)
        scorecard_table.replace(
            _build_scorecard(totals, duplicates_table.read()), batch
        )

    counts = (
        _extract_counts_and_patient_ids(bundles)
        .groupBy("sender", "patient_id")
        .agg(*(F.sum(name).alias(name) for name in _COUNT_COLUMNS))
    )
    return start_stateful(counts, process_batch, folder, every)


def _extract_counts_and_patient_ids(bundles: DataFrame) -> DataFrame:
    """Explode each bundle into one totals row with a null ``patient_id`` and one row per Patient that has an ID."""
    patients = F.filter(
        "entry_list.resource", lambda resource: resource["resourceType"] == "Patient"
    )
    return (
        parse_bundles(bundles, build_resource_schema())
        .select("sender", "defect", F.coalesce(patients["id"], F.array()).alias("ids"))
        .selectExpr("*", "size(ids) AS sent", "size(array_compact(ids)) AS identified")
        .selectExpr(
            "*", "explode(array_prepend(array_compact(ids), NULL)) AS patient_id"
        )
        .selectExpr(
            "sender",
            "patient_id",
            "int(patient_id IS NULL) AS bundles",
            "int(patient_id IS NULL AND defect IS NOT NULL) AS unusable",
            "if(patient_id IS NULL, sent, 1) AS patients",
            "if(patient_id IS NULL, sent - identified, 0) AS null_ids",
        )
    )


def _build_scorecard(totals: DataFrame, duplicate_ids: DataFrame) -> DataFrame:
    """Build one scorecard row per sender. Totals never decrease, so the maximum is the latest value."""
    return (
        union_by_name([totals, duplicate_ids])
        .groupBy("sender")
        .agg(
            *(F.max(name).alias(name) for name in _COUNT_COLUMNS),
            F.count("patient_id").alias("repeated_ids"),
        )
        .withColumn("passed", F.expr("null_ids = 0 AND repeated_ids = 0"))
    )
