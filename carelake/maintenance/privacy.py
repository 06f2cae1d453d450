"""Patient erasure requests and de-identified data releases."""

from __future__ import annotations

import logging
from collections.abc import Mapping

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from carelake.functions.dates import age, bin_start
from carelake.maintenance.changes import get_latest_changes
from carelake.marts.entities import people
from carelake.operators.frames import create_literal_df
from carelake.operators.skew import lookup_join
from carelake.quality.checks import ChecksFailed
from carelake.sources.lake import LakeTable, find_tables, open_table, publish
from carelake.sources.plain_table import PlainTable
from carelake.sources.tables import read_table
from carelake.workspace import checkpoint, checkpoint_with_count, run_concurrently

log = logging.getLogger(__name__)

# The patient id column of each table that contains patient data.
PATIENT_COLUMNS = {
    "patients": "id",
    "encounters": "patient",
    "observations": "patient",
    "conditions": "patient",
    "medications": "patient",
}
_PATIENT_ID_NAMES = ["patient_id", "patient", "master_id", "person_source_value"]

MIN_GROUP_SIZE = 5
OLDEST_AGE_BAND = 90
EXAMPLE_SECRET = "example"


def find_patient_columns(spark: SparkSession, lake: str) -> dict[str, str]:
    """Search ``lake`` recursively and map each table that has a patient id column to that column."""
    patient_columns = {}
    for table_name in find_tables(spark, lake):
        columns = open_table(spark, f"{lake}/{table_name}").read().columns
        # In the patient export and its change feed, the id column is the patient id.
        id_names = (
            [*_PATIENT_ID_NAMES, "id"] if "birthdate" in columns else _PATIENT_ID_NAMES
        )
        if candidates := [name for name in id_names if name in columns]:
            patient_columns[table_name] = candidates[0]
    return patient_columns


def erase_patients(
    updates: DataFrame, lake: str, patient_columns: Mapping[str, str] = PATIENT_COLUMNS
) -> DataFrame:
    """Erase patients whose latest update is a delete from the tables under ``lake``; return one audit row per table.

    A table is rewritten only where it contains such a patient, and is then read back to verify that none
    remain. Its earlier versions become unreadable, by location or by catalog name; purge its ``retired_folders``
    to physically delete their files. The job is idempotent: a rerun completes an interrupted run and otherwise
    removes nothing.
    """
    spark = updates.sparkSession
    deletes = get_latest_changes(updates).where("change_kind = 'delete'")
    erased_ids = checkpoint(deletes.select("id", F.lit(True).alias("erased")))
    audit_rows = run_concurrently(
        spark,
        lambda name: (
            name,
            *_erase_from_table(
                open_table(spark, f"{lake}/{name}"), patient_columns[name], erased_ids
            ),
        ),
        patient_columns,
    )
    schema = "table_name string, rows_before bigint, rows_removed bigint, rows_after bigint, patients_removed bigint"
    return create_literal_df(spark, audit_rows, schema)


def _erase_from_table(
    table: LakeTable | PlainTable, id_column: str, erased_ids: DataFrame
) -> tuple[int, int, int, int]:
    erased_ids = erased_ids.withColumnRenamed("id", id_column)
    is_versioned = isinstance(table, LakeTable)
    partition_by = table.latest().partition_by if is_versioned else None

    def collect_stats() -> Row:
        """Return the table's row count, the number of patients to erase, and the partitions that contain them."""
        partition = (F.col(partition_by) if partition_by else F.lit(0)).alias(
            "partition"
        )
        return (
            table.read()
            .groupBy(id_column, partition)
            .count()
            .join(erased_ids, id_column, "left")
            .selectExpr(
                "coalesce(sum(count), 0) AS rows",
                f"count(DISTINCT if(erased, `{id_column}`, NULL)) AS patients",
                "collect_set(if(erased, partition, NULL)) AS partitions",
            )
            .first()
        )

    before = after = collect_stats()
    if before.patients:
        df = table.read(partitions=before.partitions) if partition_by else table.read()
        retained = (
            lookup_join(df, erased_ids, [id_column])
            .where("erased IS NULL")
            .select(*df.columns)
        )
        if partition_by:
            table.replace_partitions(retained, before.partitions)
        else:
            table.replace(retained)
        after = collect_stats()
        if after.patients:
            raise ChecksFailed(
                f"{after.patients} erased patient(s) can still be read from {table.location}"
            )
    if is_versioned:
        table.end_history()
    return before.rows, before.rows - after.rows, after.rows, before.patients


def deidentify(
    patients: DataFrame, secret: str, min_group_size: int = MIN_GROUP_SIZE
) -> DataFrame:
    """Return one row per patient with a keyed pseudonym and generalized quasi-identifiers.

    The quasi-identifiers are suppressed if fewer than ``min_group_size`` patients share the same combination.
    """
    age_band = F.when(
        F.isnotnull("born"), F.least(bin_start(age("born"), 10), F.lit(OLDEST_AGE_BAND))
    )
    quasi_identifiers = F.struct(
        age_band.alias("age_band"), "gender", F.substring("zip", 1, 1).alias("zip_area")
    )
    token = F.sha2(F.concat(F.lit(f"{secret}:"), "patient"), 256)
    generalized, num_patients = checkpoint_with_count(
        people(patients).select(
            token.alias("patient_token"), quasi_identifiers.alias("traits")
        )
    )
    small_groups = (
        generalized.groupBy("traits").count().where(F.col("count") < min_group_size)
    )
    return (
        lookup_join(generalized, small_groups, ["traits"], size=num_patients)
        .selectExpr(
            "patient_token",
            "if(count IS NULL, traits, NULL) AS released",
            "count IS NOT NULL AS suppressed",
        )
        .select("patient_token", "released.*", "suppressed")
    )


def deidentified_patients(
    spark: SparkSession,
    data_dir: str,
    secret: str = EXAMPLE_SECRET,
    target: str | None = None,
) -> DataFrame:
    """Publish a de-identified research table, separate from the identified tables. A real release needs its own secret."""
    if secret == EXAMPLE_SECRET:
        log.warning(
            "This release uses the example secret, so anyone who knows an id can find its pseudonym"
        )
    return publish(
        deidentify(read_table(spark, data_dir, "patients"), secret),
        target,
        "research_release",
    )
