"""Tests for merges, incremental loads, compaction, erasure and de-identification, including reruns and crashes."""

import hashlib

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from carelake.functions.sql import MERGED_PATIENTS
from carelake.maintenance.changes import PatientMergeTable
from carelake.maintenance.compaction import compact, require_same_rows
from carelake.maintenance.incremental import merge_encounter_load
from carelake.maintenance.privacy import deidentify, erase_patients
from carelake.quality.checks import ChecksFailed
from carelake.sources.lake import Batch, LakeTable
from carelake.sources.tables import read_table, read_tables
from tests.compare import rows, fetch_sql_rows
from tests.tables import make_df, table


def changes(spark, *kinds_and_ids):
    records = (
        {
            "update_id": update_id,
            "changed_at": "2024-01-01",
            "change_kind": kind,
            "id": patient_id,
        }
        for update_id, (kind, patient_id) in enumerate(kinds_and_ids)
    )
    return table(spark, "patient_updates", records)


def test_change_feed_merge_is_order_independent_and_idempotent(
    spark, any_slices, awkward_dir, tmp_path
):
    patients, updates = read_tables(spark, awkward_dir, "patients", "patient_updates")
    target = PatientMergeTable(spark, str(tmp_path)).load(patients)
    target.merge(updates.where("update_id >= 40")).merge(
        updates.where("update_id < 50")
    )
    assert rows(target.read().drop("changed_at")) == fetch_sql_rows(
        f"FROM {MERGED_PATIENTS}", awkward_dir
    )
    assert target.table.latest() == target.merge(updates).table.latest()


def test_merge_defers_base_rewrite_until_deltas_accumulate(
    spark, tmp_path, crash_before_publishing
):
    ids = [hashlib.sha256(bytes(i)).hexdigest() for i in range(2000)]
    target = PatientMergeTable(spark, f"{tmp_path}/patients").load(
        table(spark, "patients", [{"id": patient_id} for patient_id in ids])
    )
    base_dirs = target.table.folders_by_partition()["base"]

    def delete_and_count(*patient_ids: str) -> int:
        return (
            target.merge(
                changes(spark, *(("delete", patient_id) for patient_id in patient_ids))
            )
            .read()
            .count()
        )

    crash_before_publishing("patients")
    with pytest.raises(OSError, match="simulated crash"):
        delete_and_count(ids[0])
    assert (
        target.read().count(),
        delete_and_count(ids[0]),
        delete_and_count(*ids[:1000]),
    ) == (2000, 1999, 1000)
    assert target.table.folders_by_partition()["base"] == base_dirs
    assert delete_and_count(ids[-1]) == 999
    assert list(target.table.folders_by_partition()) == ["base"]


def test_incremental_loads_match_full_load_and_resume_after_crash(
    spark, awkward_dir, tmp_path, crash_before_publishing
):
    encounters = read_table(spark, awkward_dir, "encounters")
    target = LakeTable(spark, f"{tmp_path}/encounters")
    batches = [
        encounters.where(predicate)
        for predicate in ("id < 'e2'", "id > 'e15'", "id < 'e2'")
    ]

    def merge_batches(num_batches: int) -> None:
        for batch_id, batch_df in enumerate(batches[:num_batches]):
            merge_encounter_load(batch_df, target.location, Batch("delivery", batch_id))

    merge_batches(1)
    initial_dirs = set(target.latest().folders)
    crash_before_publishing("encounters")
    with pytest.raises(OSError, match="simulated crash"):
        merge_batches(3)
    merge_batches(3)
    assert rows(target.read().select(*encounters.columns)) == rows(
        encounters.distinct()
    )
    assert target.latest().number == 3
    assert initial_dirs < set(target.latest().folders)


@pytest.mark.parametrize(
    ("partition_by", "report"),
    [("year", [(2023, 3, 1), (2024, 3, 1)]), (None, [(3, 1)])],
)
def test_compaction_merges_files_and_preserves_rows(
    spark, tmp_path, crash_before_publishing, partition_by, report
):
    fragmented_table = LakeTable(spark, f"{tmp_path}/readings", partition_by)
    for _ in range(3):
        fragmented_table.append(
            make_df(
                spark, "year int, value string", [(2023, "a"), (2024, None)]
            ).coalesce(1)
        )
    original_rows = rows(fragmented_table.read())
    crash_before_publishing("readings")
    with pytest.raises(OSError, match="simulated crash"):
        compact(fragmented_table)
    assert rows(fragmented_table.read()) == original_rows
    assert rows(compact(fragmented_table)) == report
    assert rows(fragmented_table.read()) == original_rows


def test_compaction_respects_target_size_and_skips_well_sized_files(spark, tmp_path):
    def make_incompressible_df(num_rows: int, num_partitions: int):
        return spark.range(0, num_rows, numPartitions=num_partitions).select(
            F.xxhash64("id").alias("noise")
        )

    lake_table = LakeTable(spark, str(tmp_path)).replace(
        make_incompressible_df(40_000, 20)
    )
    assert rows(compact(lake_table, target_file_bytes=100_000)) == [(20, 4)]
    (compacted_dir,) = lake_table.latest().folders
    assert rows(
        compact(
            lake_table.append(make_incompressible_df(30, 3)), target_file_bytes=100_000
        )
    ) == [(7, 5)]
    assert compacted_dir in lake_table.latest().folders


def test_compaction_write_plan_avoids_in_memory_sort(spark, tmp_path, monkeypatch):
    session = spark.newSession()
    original_save = DataFrameWriter.save
    plans = []
    readings = session.range(60, numPartitions=3).selectExpr("id", "id % 2 AS year")
    fragmented_table = LakeTable(session, f"{tmp_path}/readings", "year").replace(
        readings
    )
    readings.write.saveAsTable(
        "same_layout", partitionBy="year", path=f"{tmp_path}/same_layout"
    )

    def explain_and_save(writer: DataFrameWriter, *args, **kwargs) -> None:
        plans.append(
            session.sql(
                "EXPLAIN INSERT INTO same_layout SELECT * FROM {new}", new=writer._df
            ).first()[0]
        )
        original_save(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "save", explain_and_save)
    original_conf = session.conf.getAll
    report = rows(compact(fragmented_table))
    session.sql("DROP TABLE same_layout")
    assert report == [(0, 3, 1), (1, 3, 1)]
    assert [("WriteFiles" in plan, "Sort" in plan) for plan in plans] == [(True, False)]
    assert session.conf.getAll == original_conf


def test_row_verification_detects_swapped_column_values(spark):
    with pytest.raises(ChecksFailed):
        require_same_rows(
            make_df(spark, "a int, b int", [(1, None)]),
            make_df(spark, "a int, b int", [(None, 1)]),
        )


def test_interrupted_erasure_completes_on_rerun(
    spark, tmp_path, crash_before_publishing
):
    records = [
        ("gone", "01"),
        ("gone", "01"),
        ("back", "01"),
        (None, "01"),
        ("GONE", "02"),
    ]
    visits = LakeTable(spark, f"{tmp_path}/visits", "month").replace(
        make_df(spark, "patient string, month string", records)
    )
    people = LakeTable(spark, f"{tmp_path}/people").replace(
        make_df(spark, "id string", zip(["gone", "back"]))
    )
    updates = changes(spark, ("delete", "gone"), ("delete", "back"), ("upsert", "back"))
    key_columns = {"visits": "patient", "people": "id"}
    unaffected_dirs = visits.folders_by_partition()["02"]

    crash_before_publishing("visits")
    with pytest.raises(OSError, match="simulated crash"):
        erase_patients(updates, str(tmp_path), key_columns)
    assert rows(erase_patients(updates, str(tmp_path), key_columns)) == [
        ("people", 1, 0, 1, 0),
        ("visits", 5, 2, 3, 1),
    ]
    assert rows(visits.read()) == [(None, "01"), ("GONE", "02"), ("back", "01")]
    assert visits.folders_by_partition()["02"] == unaffected_dirs
    # Each table has one superseded directory; the crashed write left an extra orphaned one in visits.
    assert (len(visits.retired_folders()), len(people.retired_folders())) == (2, 1)
    for lake_table in (visits, people):
        with pytest.raises(LookupError):
            lake_table.read(version=1)


def test_deidentify_suppresses_rare_quasi_identifiers_and_hashes_ids_with_secret(spark):
    # The secret is a dummy value.
    common_records = [
        {"id": f"p{i}", "birthdate": "1900-01-01", "gender": "F", "zip": "01234"}
        for i in range(5)
    ]
    deidentified = rows(
        deidentify(
            table(spark, "patients", [*common_records, {"id": "rare", "gender": "M"}]),
            "pepper",
        )
    )
    assert (
        hashlib.sha256(b"pepper:p0").hexdigest(),
        90,
        "F",
        "0",
        False,
    ) in deidentified
    assert (
        hashlib.sha256(b"pepper:rare").hexdigest(),
        None,
        None,
        None,
        True,
    ) in deidentified
