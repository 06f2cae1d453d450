"""Tests for lake table publishing, relocation, catalog registration and versioning, and for shared storage."""

from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from carelake.quality.checks import ChecksFailed, Unique, enforce_checks
from carelake.sources.lake import Batch, LakeTable, read_lake, replace_table, write_lake
from carelake.sources.object_store import object_store_settings
from carelake.sources.plain_table import PlainTable
from carelake.workspace import checkpoint_with_count, new_scratch_path, shared_folder
from tests.compare import rows
from tests.tables import make_arrow_table, make_df


def make_failing_df(spark):
    return spark.range(4).select(
        F.when(F.col("id") == 3, F.raise_error("bad row"))
        .otherwise(F.col("id"))
        .alias("id")
    )


def make_monthly_df(spark, *records):
    return make_df(spark, "month string, n int", records)


@pytest.mark.parametrize("table_format", ["parquet", "orc", "json"])
def test_rerun_overwrites_table(spark, tmp_path, table_format):
    for num_rows in (5, 2):
        write_lake(spark.range(num_rows), str(tmp_path), table_format)
    assert rows(read_lake(spark, str(tmp_path))) == [(0,), (1,)]


def test_failed_write_or_audit_preserves_existing_rows(spark, tmp_path):
    table = LakeTable(spark, str(tmp_path)).replace(spark.range(1))
    with pytest.raises(Exception, match="bad row"):
        table.replace(make_failing_df(spark))
    with pytest.raises(ChecksFailed):
        table.replace(
            spark.range(2).union(spark.range(2)),
            audit=lambda df: enforce_checks(df, [Unique("id")]),
        )
    assert rows(table.read()) == [(0,)]


def test_reads_externally_written_directory_without_modifying_it(spark, tmp_path):
    (tmp_path / "theirs").mkdir()
    pq.write_table(
        make_arrow_table("month string, n int", [("01", 1)]), tmp_path / "theirs/000_0"
    )
    pq.write_table(
        make_arrow_table("n int, month string", [(2, "02")]), tmp_path / "theirs/001_0"
    )
    assert rows(read_lake(spark, f"{tmp_path}/theirs").select("month", "n")) == [
        ("01", 1),
        ("02", 2),
    ]
    assert sorted(path.name for path in tmp_path.rglob("*")) == [
        "000_0",
        "001_0",
        "theirs",
    ]


def test_external_reader_sees_only_latest_published_rows(
    spark, tmp_path, crash_before_publishing
):
    location = f"{tmp_path}/numbers"
    for num_rows in (5, 2):
        write_lake(spark.range(num_rows), location)
    with pytest.raises(Exception, match="bad row"):
        write_lake(make_failing_df(spark), location)
    crash_before_publishing("numbers")
    with pytest.raises(OSError, match="simulated crash"):
        write_lake(spark.range(3), location)
    assert sorted(pq.read_table(location)["id"].to_pylist()) == [0, 1]


def test_refuses_to_overwrite_non_table_directory(spark, tmp_path):
    write_lake(spark.range(1), f"{tmp_path}/lake/numbers")
    with pytest.raises(ValueError, match="left alone"):
        write_lake(spark.range(1), f"{tmp_path}/lake")


def test_crash_during_directory_swap_loses_no_data(spark, tmp_path):
    table = PlainTable(spark, f"{tmp_path}/numbers").replace(spark.range(2))
    (tmp_path / "numbers").rename(tmp_path / "_numbers.history/outgoing")
    assert (table.read().count(), table.retired_folders()) == (2, [])
    assert (
        table.replace(table.read().limit(1)).read().count(),
        len(table.retired_folders()),
    ) == (1, 1)


def test_direct_parquet_read_fails_instead_of_mixing_versions(spark, tmp_path):
    LakeTable(spark, str(tmp_path)).replace(spark.range(1)).replace(spark.range(2))
    with pytest.raises(Exception, match="UNABLE_TO_INFER_SCHEMA"):
        spark.read.parquet(str(tmp_path))


def test_relocated_table_preserves_schema_and_rows(spark, tmp_path):
    source_df = make_monthly_df(spark, ("01", 1), ("a/b=c", 2))
    LakeTable(spark, str(tmp_path / "old"), partition_by="month").replace(source_df)
    relocated_df = read_lake(
        spark, str((tmp_path / "old").rename(tmp_path / "new place"))
    )
    assert (relocated_df.dtypes, rows(relocated_df)) == (
        source_df.dtypes,
        rows(source_df),
    )


def test_reading_missing_table_raises(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        read_lake(spark, str(tmp_path))


def test_missing_connector_raises_and_writes_nothing(spark, tmp_path):
    with pytest.raises(Exception, match="DATA_SOURCE_NOT_FOUND"):
        write_lake(spark.range(1), str(tmp_path), "iceberg")
    with pytest.raises(Exception, match="DATA_SOURCE_NOT_FOUND"):
        write_lake(spark.range(1), "by_catalog_name", "iceberg")
    assert not list(tmp_path.iterdir())
    assert not spark.catalog.tableExists("by_catalog_name")


def test_append_skips_replayed_batches(spark, tmp_path):
    table = LakeTable(spark, str(tmp_path)).create("id bigint")
    assert rows(table.read()) == []
    for batch_id in (0, 1, 1, 0):
        table.append(spark.range(batch_id, batch_id + 1), Batch("feed", batch_id))
    assert rows(table.create("id bigint").read()) == [(0,), (1,)]


def test_append_rejects_schema_mismatch(spark, tmp_path):
    table = LakeTable(spark, str(tmp_path)).replace(spark.range(1))
    with pytest.raises(ValueError, match="layout"):
        table.append(make_monthly_df(spark))


def test_partition_overwrite_does_not_rewrite_other_partitions(spark, tmp_path):
    table = LakeTable(spark, str(tmp_path), partition_by="month").replace(
        make_monthly_df(spark, ("a", 1), ("b", 2), ("c", 3))
    )
    unaffected_dirs = table.folders_by_partition()["a"]
    table.replace_partitions(make_monthly_df(spark, ("b", 20)), ["b", "c"])
    assert rows(table.read()) == [("a", 1), ("b", 20)]
    assert table.folders_by_partition()["a"] == unaffected_dirs


def test_time_travel_works_until_history_is_expired(spark, tmp_path):
    table = (
        LakeTable(spark, str(tmp_path)).replace(spark.range(1)).replace(spark.range(2))
    )
    assert (table.read(version=1).count(), table.retired_folders()) == (1, [])
    table.end_history()
    with pytest.raises(LookupError):
        table.read(version=1)
    (retired_dir,) = table.retired_folders()
    assert (spark.read.parquet(retired_dir).count(), table.read().count()) == (1, 2)


def test_catalog_entry_is_updated_only_after_successful_write(spark, tmp_path):
    replace_table(spark.range(1), "named_rows")
    assert spark.table("named_rows").count() == 1
    replace_table(spark.range(2), "named_rows", f"{tmp_path}/it's here")
    with pytest.raises(Exception, match="bad row"):
        replace_table(make_failing_df(spark), "named_rows")
    assert rows(spark.sql("SELECT * FROM named_rows")) == [(0,), (1,)]
    replace_table(make_monthly_df(spark, ("a", 1)), "named_rows")
    assert rows(spark.table("named_rows")) == [("a", 1)]


def test_replace_table_refuses_to_drop_managed_table(spark):
    spark.range(3).write.saveAsTable("somebody_elses")
    with pytest.raises(ValueError, match="left alone"):
        replace_table(spark.range(1), "somebody_elses")
    assert spark.table("somebody_elses").count() == 3


def test_object_store_settings_come_from_the_environment():
    # The endpoint and credentials are dummy values.
    environment = {
        "AWS_ENDPOINT_URL": "http://store.test",
        "AWS_ACCESS_KEY_ID": "k",
        "AWS_SECRET_ACCESS_KEY": "s",
    }
    assert object_store_settings({}) == {}
    assert object_store_settings(environment) == {
        "fs.s3a.endpoint": "http://store.test",
        "fs.s3a.access.key": "k",
        "fs.s3a.secret.key": "s",
        "fs.s3a.path.style.access": "true",
        "fs.s3a.connection.ssl.enabled": "false",
    }


def test_checkpoints_and_scratch_tables_use_configured_directory(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    checkpointed_df, num_rows = checkpoint_with_count(spark.range(7))
    assert (checkpointed_df.count(), num_rows) == (7, 7)
    assert checkpoint_dir in spark.sparkContext.getCheckpointDir()
    assert new_scratch_path(spark, "job").startswith(checkpoint_dir)


def test_cluster_requires_shared_checkpoint_directory():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(SimpleNamespace(sparkContext=context, conf={}))
