"""Patient change data capture (CDC): merges, history, snapshots and point-in-time lookups.

Updates are ordered by ``changed_at`` and then ``update_id``, never by arrival time, so late-arriving
and duplicate updates give the same results as in-order delivery.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from carelake.functions.dates import utc_midnight
from carelake.ingest.patients import LAKE_SCHEMA, normalize_patients
from carelake.operators.frames import (
    first_per_key,
    known,
    matching_labels,
    union_by_name,
)
from carelake.operators.ordered import OrderedGroups, nearest_non_null, total
from carelake.operators.skew import lookup_join
from carelake.operators.temporal import as_of_join
from carelake.sources.lake import LakeTable, publish
from carelake.sources.tables import read_table, read_tables
from carelake.workspace import checkpoint, new_scratch_path

STATE_COLUMNS = ("birthdate", "first_name", "last_name", "gender", "race")

_STORED_SCHEMA = f"{LAKE_SCHEMA}, update_id bigint, changed_at timestamp, deleted boolean, layer string"
_RECENT_LAYER_RATIO = 0.1


def is_valid_update() -> Column:
    """Return whether an update has a patient id and is an upsert or a delete. Never null, so it is safe to negate."""
    return F.expr(
        "id IS NOT NULL AND id <> '' AND change_kind IS NOT NULL AND change_kind IN ('upsert', 'delete')"
    )


def get_latest_changes(updates: DataFrame) -> DataFrame:
    """Return the latest valid update for each id, which may be a delete."""
    return first_per_key(
        updates.where(is_valid_update()),
        ["id"],
        [F.desc("changed_at"), F.desc("update_id")],
    )


class PatientMergeTable:
    """A merge-on-read patient lake table that supports upserts and deletes.

    Updated ids are spread across the table, so a merge would rewrite nearly all of it under any partitioning.
    Instead, changes accumulate in a small ``recent`` partition that overrides ``base``, and the full table is
    rewritten only once ``recent`` reaches a tenth of the size of ``base``. Deletes are stored as tombstones,
    so an older, late-arriving upsert cannot restore a deleted patient.
    """

    def __init__(self, spark: SparkSession, location: str):
        self.table = LakeTable(spark, location, partition_by="layer")

    def read(self) -> DataFrame:
        """Return the five lake columns, plus the ``update_id`` and ``changed_at`` of each row's last update, if any."""
        base = self._layer("base")
        recent = self._layer("recent")
        merged = _upsert_rows(base, recent) if recent.inputFiles() else base
        return merged.where("NOT deleted").drop("deleted")

    def load(self, patients: DataFrame) -> PatientMergeTable:
        """Replace the table with a full export. Any update supersedes these rows."""
        null_cdc_columns = {
            "update_id": F.lit(None).cast("bigint"),
            "changed_at": F.lit(None).cast("timestamp"),
        }
        base = _to_stored_rows(
            patients.withColumns(null_cdc_columns | {"change_kind": F.lit("upsert")})
        )
        self.table.replace(base.withColumn("layer", F.lit("base")))
        return self

    def merge(self, updates: DataFrame) -> PatientMergeTable:
        return self.apply(self.news(updates))

    def news(self, updates: DataFrame) -> DataFrame:
        """Return the pending row or tombstone for each id, excluding updates that are already applied or superseded."""
        latest_changes = _to_stored_rows(get_latest_changes(updates))
        applied = known(self.table.create(_STORED_SCHEMA).read(), "update_id")
        incoming = latest_changes.selectExpr(
            "patient_id", "struct(changed_at, update_id) AS offered"
        )
        stale = lookup_join(applied, incoming, ["patient_id"], "inner").where(
            "struct(changed_at, update_id) >= offered"
        )
        return checkpoint(latest_changes.join(stale, "patient_id", "anti"))

    def apply(self, changes: DataFrame) -> PatientMergeTable:
        if changes.isEmpty():
            return self
        layer_sizes = {
            layer: sum(folder.size for folder in folders)
            for layer, folders in self.table.folders_by_partition().items()
        }
        recent = union_by_name(
            [self._layer("recent").join(changes, "patient_id", "anti"), changes]
        )
        if layer_sizes.get("recent", 0) < _RECENT_LAYER_RATIO * layer_sizes.get(
            "base", 0
        ):
            self.table.replace_partitions(
                recent.withColumn("layer", F.lit("recent")).hint("rebalance"),
                ["recent"],
            )
        else:
            merged = _upsert_rows(self._layer("base"), recent)
            self.table.replace(
                merged.withColumn("layer", F.lit("base")).hint("rebalance")
            )
        return self

    def _layer(self, name: str) -> DataFrame:
        return self.table.read(partitions=[name]).drop("layer")


def _to_stored_rows(updates: DataFrame) -> DataFrame:
    is_deleted = (F.col("change_kind") == "delete").alias("deleted")
    return normalize_patients(updates, keep=["update_id", "changed_at", is_deleted])


def _upsert_rows(existing: DataFrame, updates: DataFrame) -> DataFrame:
    """Upsert ``updates``, which must have one row per patient, into ``existing``."""
    flagged = lookup_join(
        existing,
        updates.select("patient_id", F.lit(True).alias("overridden")),
        ["patient_id"],
    )
    return union_by_name(
        [flagged.where("overridden IS NULL").drop("overridden"), updates]
    )


def build_state_history(updates: DataFrame) -> DataFrame:
    """Build SCD Type 2 history. Consecutive upserts with the same state form one version, and a delete closes it."""
    valid_updates = updates.where(is_valid_update())
    timeline = OrderedGroups(valid_updates, ["id"], ["changed_at"])
    changes = first_per_key(
        valid_updates, ["id", "changed_at"], [F.desc("update_id")]
    ).select("id", "changed_at", F.struct("change_kind", *STATE_COLUMNS).alias("state"))
    is_upsert = F.col("state.change_kind") == "upsert"
    transitions = timeline.before(changes, previous=nearest_non_null("state")).where(
        "NOT previous <=> state"
    )
    numbered = timeline.before(
        transitions, earlier_versions=total(is_upsert.cast("int"))
    )
    return (
        timeline.after(numbered, valid_to=nearest_non_null("changed_at"))
        .where(is_upsert)
        .selectExpr(
            "id AS patient_id",
            "int(earlier_versions + 1) AS version",
            *(f"state.{name}" for name in STATE_COLUMNS),
            "changed_at AS valid_from",
            "valid_to",
            "valid_to IS NULL AS is_current",
        )
    )


def patient_history(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Publish an SCD Type 2 patient dimension with the validity period of every state."""
    return publish(
        build_state_history(read_table(spark, data_dir, "patient_updates")),
        target,
        "patient_history",
    )


def build_snapshot(updates: DataFrame) -> DataFrame:
    """Return the latest state and ``update_id`` of each patient, excluding deleted patients."""
    latest_upserts = get_latest_changes(updates).where("change_kind = 'upsert'")
    return latest_upserts.selectExpr("id AS patient_id", "update_id", *STATE_COLUMNS)


def diff_snapshots(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return the patients added, removed or changed between two snapshots, ignoring updates that change no values."""
    changed_columns = matching_labels(
        {name: F.expr(f"NOT old.{name} <=> new.{name}") for name in STATE_COLUMNS}
    )
    change_type = (
        F.when(F.isnull("old"), "added")
        .when(F.isnull("new"), "removed")
        .when(F.size("differing") > 0, "changed")
    )
    return (
        old.select("patient_id", F.struct("*").alias("old"))
        .join(
            new.select("patient_id", F.struct("*").alias("new")), "patient_id", "full"
        )
        .withColumn("differing", changed_columns)
        .withColumn("change_type", change_type)
        .where("change_type IS NOT NULL")
        .selectExpr(
            "patient_id",
            "change_type",
            "if(change_type = 'changed', array_join(differing, ','), NULL) AS changed_columns",
            "old.update_id AS old_update_id",
            "new.update_id AS new_update_id",
        )
    )


def patient_snapshot_diff(
    spark: SparkSession,
    data_dir: str,
    cutoff: date = date(2024, 7, 1),
    target: str | None = None,
) -> DataFrame:
    """Publish a patient snapshot from the updates received before ``cutoff``, then a current one, and diff the two."""
    updates = read_table(spark, data_dir, "patient_updates")
    table = LakeTable(spark, target or new_scratch_path(spark, "patient_snapshots"))
    old_version = (
        table.replace(
            build_snapshot(updates.where(F.col("received_at") < utc_midnight(cutoff)))
        )
        .latest()
        .number
    )
    table.replace(build_snapshot(updates))
    return diff_snapshots(table.read(version=old_version), table.read())


def with_patient_as_of(encounters: DataFrame, updates: DataFrame) -> DataFrame:
    """Join each encounter to the patient's latest update at or before its start time.

    ``status`` is ``known`` for an upsert, ``deleted`` for a delete, or ``none`` if no update matches.
    """
    attribute_columns = ("last_name", "gender", "race")
    visits = encounters.select("id", "patient", "start_time")
    changes = updates.where(is_valid_update()).selectExpr(
        "id AS patient", "changed_at", "update_id", "change_kind", *attribute_columns
    )
    return as_of_join(
        visits,
        changes,
        ["patient"],
        "start_time",
        "changed_at",
        "update_id",
        match="change",
    ).selectExpr(
        "id AS encounter_id",
        "patient",
        "CASE change.change_kind WHEN 'upsert' THEN 'known' WHEN 'delete' THEN 'deleted' ELSE 'none' END AS status",
        "change.update_id",
        *(
            f"if(change.change_kind = 'upsert', change.{name}, NULL) AS {name}"
            for name in attribute_columns
        ),
    )


def encounter_patient_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each encounter with the patient's attributes as of its start time, without leaking later changes."""
    return with_patient_as_of(
        *read_tables(spark, data_dir, "encounters", "patient_updates")
    )
