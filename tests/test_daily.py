"""End-to-end tests for the daily pipeline and CLI, from landing files to report metrics."""

import pytest

from carelake.cli import main
from carelake.ingest.clinical import CLINICAL_TABLES
from carelake.ingest.patients import EXPORT_HEADERS
from carelake.plans.daily import DailyRun
from carelake.sources.csv_exports import write_export
from carelake.sources.lake import LakeTable, find_tables, open_table, read_lake
from carelake.sources.tables import read_table
from tests.compare import rows
from tests.examples import BUNDLES, EXPORT, patient
from tests.tables import bundle, make_bundle_records, table, write_table

EXPECTED_RUN_METRICS = [
    ("ingest", "rows", 6),
    ("report", "average_age", 28.2),
    ("report", "total_patients", 6),
    ("staging", "rows", 4),
    ("tests", "null_ids", 1),
    ("tests", "repeated_ids", 1),
]


@pytest.fixture
def export(tmp_path):
    (tmp_path / "patients.csv").write_text(EXPORT)
    return tmp_path / "patients.csv"


@pytest.fixture
def daily(spark, tmp_path, export):
    bundles_df = table(spark, "fhir_bundles", make_bundle_records(*BUNDLES))
    return DailyRun(
        spark,
        str(export),
        bundles_df,
        f"{tmp_path}/lake",
        "day-1",
        retry_delay_seconds=0,
    )


@pytest.fixture
def command(spark, capsys):
    """Provide a function that runs a CLI command in the test Spark session and returns its exit code and output."""
    time_zone = spark.conf.get("spark.sql.session.timeZone")

    def run_cli(*args) -> tuple[int, str]:
        exit_code = main(
            ["--conf", f"spark.sql.session.timeZone={time_zone}", *map(str, args)]
        )
        return exit_code, "".join(capsys.readouterr())

    return run_cli


def test_resumed_run_skips_completed_stages(spark, daily, export):
    assert len(rows(daily.run(through="staging"))) == 2
    export.write_text("no longer an export")
    assert rows(daily.run()) == rows(daily.run()) == EXPECTED_RUN_METRICS
    for name in (
        "patients",
        "stg_fhir_patients",
        "test_results",
        "report_figures",
        "report_preview",
    ):
        output_table = open_table(spark, f"{daily.lake}/{name}")
        assert (output_table.exists(), output_table.retired_folders()) == (True, [])
    assert spark.newSession().table("stg_fhir_patients").count() == 4


def test_failed_stage_is_retried(daily, crash_before_publishing):
    crash_before_publishing("stg_fhir_patients")
    assert rows(daily.run()) == EXPECTED_RUN_METRICS


def test_run_aborts_when_stage_fails_twice(spark, daily, export):
    export.write_text(EXPORT.replace("1950-01-01", "1950"))
    with pytest.raises(Exception, match="Not a real yyyy-MM-dd day"):
        daily.run()
    assert not open_table(spark, f"{daily.lake}/stg_fhir_patients").exists()


def test_ingest_then_report(command, export, tmp_path):
    assert command("ingest", export, tmp_path / "patients") == (0, "6 rows loaded\n")
    exit_code, output = command("report", tmp_path / "patients", "--year", 2030)
    assert exit_code == 0
    assert "34.2" in output
    assert "Ana Rivera" in output


@pytest.mark.parametrize(
    ("documents", "status", "message"),
    [(2, 0, "3 tests passed"), (3, 1, "unique(patient_id)")],
)
def test_data_quality_checks_set_exit_code(
    command, tmp_path, documents, status, message
):
    (tmp_path / "landing").mkdir()
    for index, text in enumerate(BUNDLES[:documents]):
        (tmp_path / "landing" / f"{index}.json").write_text(text)
    command("load-bundles", tmp_path / "landing", tmp_path / "lake")
    command("stage", tmp_path / "lake", tmp_path / "lake")
    exit_code, output = command("test", tmp_path / "lake")
    assert exit_code == status
    assert message in output


def test_listed_model_can_be_run_and_published(spark, command, awkward_dir, tmp_path):
    assert "total_patients" in command("models")[1]
    command("run", "total_patients", awkward_dir, "--target", tmp_path)
    assert rows(read_lake(spark, str(tmp_path))) == [(78,)]
    with pytest.raises(SystemExit, match="no model"):
        command("run", "misspelt", awkward_dir)


def test_erase_removes_patient_from_ingested_and_derived_tables(
    spark, command, awkward_dir, tmp_path
):
    landing = f"{tmp_path}/landing"
    lake = f"{tmp_path}/lake"
    write_export(
        read_table(spark, awkward_dir, "patients").withColumnsRenamed(EXPORT_HEADERS),
        f"{landing}/patients",
    )
    for name in CLINICAL_TABLES:
        write_export(read_table(spark, awkward_dir, name), f"{landing}/{name}")
    command("load-exports", landing, lake)
    command("run", "patient_summary", lake, "--target", f"{lake}/summary")

    def find_tables_with_patient() -> list[str]:
        id_cols = {"patients": "id", "encounters": "patient", "summary": "patient_id"}
        return [
            name
            for name in id_cols
            if ("hot",)
            in rows(read_lake(spark, f"{lake}/{name}").select(id_cols[name]))
        ]

    assert find_tables_with_patient() == ["patients", "encounters", "summary"]
    delete_request = {
        "update_id": 1,
        "changed_at": "2024-01-01",
        "change_kind": "delete",
        "id": "hot",
    }
    write_table(
        tmp_path / "patient_updates.parquet", "patient_updates", [delete_request]
    )
    command("erase", tmp_path, lake)
    assert find_tables_with_patient() == []
    assert command("retired", f"{lake}/summary")[1].startswith(
        f"{lake}/_summary.history/"
    )


def test_erase_removes_patient_from_nested_and_catalog_tables(
    spark, command, export, tmp_path
):
    lake = tmp_path / "lake"
    reader_session = spark.newSession()
    (tmp_path / "landing").mkdir()
    (tmp_path / "landing/1.csv").write_text(EXPORT)
    bundle_records = make_bundle_records(bundle(patient(id="007"), patient(id="008")))
    for path in ("feeds/fhir_bundles/1.parquet", "fhir_bundles.parquet"):
        write_table(tmp_path / path, "fhir_bundles", bundle_records)
    command("ingest", export, lake / "patients")
    command("stage", tmp_path, lake)
    command("watch", tmp_path / "landing", lake)
    command("follow", "staged_patients", tmp_path / "feeds", lake)

    def find_tables_with_patient(patient_id: str) -> set[str]:
        tables = {
            f"at {name}": read_lake(spark, f"{lake}/{name}")
            for name in find_tables(spark, str(lake))
        }
        tables |= {
            name: reader_session.table(name)
            for name in ("raw_patients", "stg_fhir_patients")
        }
        return {
            label
            for label, df in tables.items()
            if any(patient_id in row for row in rows(df))
        }

    tables_before = find_tables_with_patient("007")
    assert tables_before >= {
        "raw_patients",
        "stg_fhir_patients",
        "at arrivals/patients",
        "at staged_patients/patients",
    }
    delete_request = {
        "update_id": 1,
        "changed_at": "2024-01-01",
        "change_kind": "delete",
        "id": "007",
    }
    write_table(
        tmp_path / "patient_updates.parquet", "patient_updates", [delete_request]
    )
    assert spark.conf.get("spark.checkpoint.dir") in command("erase", tmp_path, lake)[1]
    assert (find_tables_with_patient("007"), find_tables_with_patient("008")) == (
        set(),
        tables_before,
    )


def test_follow_feed_then_compact(spark, command, tmp_path):
    for index, record in enumerate(make_bundle_records(*BUNDLES[:3])):
        write_table(
            tmp_path / "fhir_bundles" / f"{index}.parquet", "fhir_bundles", [record]
        )
        command("follow", "staged_patients", tmp_path, tmp_path / "lake")
        command("compact", tmp_path / "lake/staged_patients/patients")
    staged_df = read_lake(spark, f"{tmp_path}/lake/staged_patients/patients")
    assert (staged_df.count(), len(staged_df.inputFiles())) == (3, 1)


def test_ingest_retires_previous_table_version_immediately(command, export, tmp_path):
    for num_overwrites in range(2):
        command("ingest", export, tmp_path / "patients")
        assert (
            len(command("retired", tmp_path / "patients")[1].splitlines())
            == num_overwrites
        )


def test_retained_versions_are_retired_only_with_end_history_flag(
    spark, command, tmp_path
):
    LakeTable(spark, f"{tmp_path}/patients").replace(spark.range(1)).replace(
        spark.range(2)
    )
    assert command("retired", tmp_path / "patients") == (0, "")
    assert (
        len(command("retired", tmp_path / "patients", "--end-history")[1].splitlines())
        == 1
    )


def test_missing_table_exits_with_error_message(command, tmp_path):
    assert command("report", tmp_path) == (1, f"Failed: No table at {tmp_path}\n")
