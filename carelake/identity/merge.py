"""Merge duplicate patient registrations into golden records and remap their clinical history to the master ID."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carelake.functions.dates import real_day
from carelake.functions.text import empty_to_null, is_non_empty
from carelake.identity.registrations import UNKNOWN_BIRTHDATE, master_index
from carelake.operators.frames import union_by_name
from carelake.operators.skew import Dimension, lookup_join
from carelake.quality.checks import ChecksFailed
from carelake.sources.lake import publish
from carelake.sources.plain_table import PlainTable
from carelake.sources.tables import read_table
from carelake.workspace import new_scratch_path, run_concurrently

HISTORY_TABLES = ("encounters", "observations", "conditions", "medications")
_DEMOGRAPHIC_COLUMNS = ["birthdate", "first_name", "last_name", "gender", "race"]


def build_golden_records(patients: DataFrame, patient_index: DataFrame) -> DataFrame:
    """Return one row per master ID with each attribute's most frequent non-null value across its patient IDs.

    ``patient_index`` is the output of ``master_index``. Ties are broken by the smallest value.
    """
    has_valid_birthdate = real_day("birthdate").isNotNull() & (
        F.col("birthdate") != UNKNOWN_BIRTHDATE
    )
    cleaned_cols = {name: empty_to_null(name) for name in _DEMOGRAPHIC_COLUMNS} | {
        "birthdate": F.when(has_valid_birthdate, F.col("birthdate"))
    }
    sort_key = F.struct(F.isnull("value"), -F.col("count"), "value")
    return (
        patients.where(is_non_empty("id"))
        .withColumns(cleaned_cols)
        .unpivot(
            F.col("id").alias("patient_id"), _DEMOGRAPHIC_COLUMNS, "trait", "value"
        )
        .distinct()
        .join(patient_index, "patient_id")
        .groupBy("master_id", "registrations", "trait", "value")
        .count()
        .groupBy("master_id", "registrations")
        .agg(
            *(
                F.min(F.when(F.col("trait") == name, sort_key))["value"].alias(name)
                for name in _DEMOGRAPHIC_COLUMNS
            )
        )
    )


def merge_records(
    patients: DataFrame, history_dfs: Mapping[str, DataFrame], lake: str
) -> DataFrame:
    """Overwrite ``master_index``, ``golden_patients`` and each table in ``history_dfs`` under ``lake``.

    In the history tables, ``patient`` is remapped to the master ID and ``original_patient`` holds the source ID;
    unmatched IDs are left unchanged. Each one is published only if its row count is unchanged. Returns the
    golden records with their total and remapped clinical row counts.
    """
    spark = patients.sparkSession
    patient_index = publish(
        master_index(patients), f"{lake}/master_index", "master_index"
    )
    golden_records = publish(
        build_golden_records(patients, patient_index),
        f"{lake}/golden_patients",
        "golden_patients",
    )
    id_mapping = Dimension.of(
        patient_index.where("patient_id <> master_id").selectExpr(
            "patient_id AS patient", "master_id"
        )
    )

    def rewrite_table(table_name: str) -> DataFrame:
        source_df = history_dfs[table_name]
        source_count = history_dfs[table_name].count()

        def validate_row_count(written_df: DataFrame) -> None:
            if (written_count := written_df.count()) != source_count:
                raise ChecksFailed(
                    f"{table_name} had {source_count} rows, but {written_count} were written"
                )

        remapped_df = lookup_join(
            source_df, id_mapping, ["patient"], size=source_count
        ).withColumns(
            {
                "patient": F.coalesce("master_id", "patient"),
                "original_patient": F.col("patient"),
            }
        )
        table = PlainTable(spark, f"{lake}/{table_name}")
        return table.replace(
            remapped_df.select(*source_df.columns, "original_patient"),
            validate_row_count,
        ).read()

    row_counts = (
        union_by_name(
            df.select("patient", "original_patient")
            for df in run_concurrently(spark, rewrite_table, history_dfs)
        )
        .groupBy(F.col("patient").alias("master_id"))
        .agg(
            F.expr("count(*) AS clinical_rows"),
            F.expr("count_if(patient <> original_patient) AS moved_rows"),
        )
    )
    return golden_records.join(row_counts, "master_id", "left").fillna(
        0, ["clinical_rows", "moved_rows"]
    )


def patient_record_merge(
    spark: SparkSession, data_dir: str, lake: str | None = None
) -> DataFrame:
    """Merge each person's registrations into one golden record and remap their clinical history to the master ID."""
    history_dfs = {name: read_table(spark, data_dir, name) for name in HISTORY_TABLES}
    return merge_records(
        read_table(spark, data_dir, "patients"),
        history_dfs,
        lake or new_scratch_path(spark, "merged_records"),
    )
