"""Tests for batch ingestion: idempotency, failure handling and quarantine."""

import hashlib
import threading
from collections import Counter

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import DataFrameWriter

from carelake.fhir.patients import staging_view
from carelake.ingest.bundles import load_bundle_files
from carelake.ingest.clinical import load_clinical_exports
from carelake.ingest.deliveries import audit_files, backfill
from carelake.ingest.patients import refresh_patients
from carelake.sources.files import wait_for_files
from carelake.sources.lake import read_lake
from carelake.workspace import settings
from tests.compare import rows
from tests.examples import BUNDLES, EXPORT, HEADER, EXPECTED_LAKE_ROWS
from tests.tables import table

RECORD = "1,1980-03-15,A,B,white,F,01234\n"
PAYER_HEADER = "id,payer_name,ownership\n"

# Synthetic deliveries with deliberate errors.
DELIVERIES = [
    EXPORT,
    f"{HEADER}1,1990-02-30,A,B,white,F,\n2,short\n3,,A,B,white,F,",
    "Id,FIRST,LAST,GENDER\n4,A,B,F\n",
    f'{HEADER}5,,"cut off',
    None,
    EXPORT,
]


def deliveries(spark):
    return table(
        spark,
        "patient_files",
        [{"file_id": n, "csv_text": text} for n, text in enumerate(DELIVERIES)],
    )


@pytest.fixture
def refresh(spark, tmp_path):
    def write_and_refresh(text: str):
        (tmp_path / "patients.csv").write_text(text)
        return refresh_patients(
            spark, str(tmp_path / "patients.csv"), str(tmp_path / "lake")
        )

    return write_and_refresh


def test_refresh_is_idempotent(spark, refresh):
    refresh(EXPORT)
    loaded_df = refresh(EXPORT)
    assert loaded_df.columns == [
        "patient_id",
        "birth_date",
        "full_name",
        "GENDER",
        "RACE",
    ]
    assert rows(loaded_df) == rows(spark.table("raw_patients")) == EXPECTED_LAKE_ROWS


@pytest.mark.parametrize(
    ("text", "complaint"),
    [
        (
            EXPORT.replace("1950-01-01", "1990-02-30"),
            "Not a real yyyy-MM-dd day: 1990-02-30",
        ),
        (EXPORT.replace("1950-01-01", "1990"), "Not a real yyyy-MM-dd day: 1990"),
        (EXPORT.replace("RACE", "OTHER"), "lacks the required column.* RACE"),
        ("", "has no header"),
        (
            f'{HEADER}{RECORD * 9}1,,A,B,white,F,"01234\n{RECORD * 990}',
            "ends inside a quoted cell",
        ),
    ],
    ids=[
        "impossible date",
        "partial date",
        "missing column",
        "empty file",
        "open quote",
    ],
)
def test_failed_refresh_preserves_table_and_can_be_retried(
    spark, tmp_path, refresh, text, complaint
):
    refresh(EXPORT)
    with pytest.raises(Exception, match=complaint):
        refresh(text)
    assert (
        rows(read_lake(spark, str(tmp_path / "lake")))
        == rows(spark.table("raw_patients"))
        == EXPECTED_LAKE_ROWS
    )
    assert rows(refresh(HEADER)) == []


def test_refresh_stores_pre_gregorian_birth_date(refresh):
    assert [
        str(row[1]) for row in rows(refresh(f"{HEADER}1,0198-03-15,A,B,white,F,\n"))
    ] == ["0198-03-15"]


def test_refresh_times_out_when_export_is_missing(spark, tmp_path):
    with pytest.raises(TimeoutError):
        refresh_patients(
            spark,
            str(tmp_path / "absent.csv"),
            str(tmp_path / "lake"),
            wait_seconds=0.1,
        )


def test_wait_for_files_returns_when_export_arrives(spark, tmp_path):
    export_path = tmp_path / "late.csv"
    threading.Timer(0.3, export_path.write_text, [EXPORT]).start()
    wait_for_files(spark, str(export_path), timeout_seconds=30, poll_seconds=0.05)
    assert export_path.exists()


def test_wait_for_files_times_out_while_write_is_in_progress(spark, tmp_path):
    (tmp_path / "part-0.csv").write_text(EXPORT)
    (tmp_path / "_temporary").mkdir()
    with pytest.raises(TimeoutError):
        wait_for_files(spark, str(tmp_path), timeout_seconds=0)


def test_clinical_load_returns_control_totals_and_preserves_table_on_failure(
    spark, tmp_path
):
    export_path = tmp_path / "conditions.csv"
    lake_dir = str(tmp_path / "lake")
    header = "code,start_date,stop_date,patient,encounter,description\n"
    export_path.write_text(header + "CX001,1970-01-03,,007,,é😀\n" * 2)
    totals = {
        row[1]: row[2:]
        for row in rows(
            load_clinical_exports(spark, str(tmp_path), lake_dir, ["conditions"])
        )
    }
    assert (totals["start_date"], totals["stop_date"], totals["description"]) == (
        (2, 0, 4),
        (2, 2, 0),
        (2, 0, 4),
    )

    export_path.write_text(f"{header}CX001,soon,,007,,\n")
    with pytest.raises(Exception, match="Column start_date"):
        load_clinical_exports(spark, str(tmp_path), lake_dir, ["conditions"])
    assert read_lake(spark, f"{lake_dir}/conditions").count() == 2


@pytest.fixture
def load_payers(spark, tmp_path):
    def write_and_load(text: str) -> list[tuple]:
        (tmp_path / "payers.csv").write_text(text, newline="")
        load_clinical_exports(spark, str(tmp_path), str(tmp_path / "lake"), ["payers"])
        return rows(read_lake(spark, str(tmp_path / "lake" / "payers")))

    return write_and_load


@pytest.mark.parametrize("first_name", ["one line", '"two\nlines"'])
def test_clinical_load_avoids_rescanning_export(spark, load_payers, first_name):
    def get_bytes_read() -> int:
        return sum(
            stats.getBytesRead()
            for stats in spark._jvm.org.apache.hadoop.fs.FileSystem.getAllStatistics()
        )

    text = f"{PAYER_HEADER}0,{first_name},\n" + f"1,{'a' * 1_000},\n" * 3_000
    bytes_before = get_bytes_read()
    assert len(load_payers(text)) == 3_001
    assert len(text) <= get_bytes_read() - bytes_before < 1.5 * len(text)


@pytest.mark.parametrize(
    ("records", "loaded"),
    [
        ("", []),
        (
            ',,\n\n1,"", b \n1,"", b \r\n',
            [(None, None, None), ("1", None, " b "), ("1", None, " b ")],
        ),
        ('1,"a\n2,b,c\n",d\n3,e,f', [("1", "a\n2,b,c\n", "d"), ("3", "e", "f")]),
        (f'1,"a\n{PAYER_HEADER}",b\n', [("1", f"a\n{PAYER_HEADER}", "b")]),
        (
            f"1,a,b\n{PAYER_HEADER}",
            [("1", "a", "b"), ("id", "payer_name", "ownership")],
        ),
    ],
    ids=[
        "no records",
        "nulls and copies",
        "record in a cell",
        "header in a cell",
        "header repeats",
    ],
)
def test_clinical_load_preserves_edge_case_records(load_payers, records, loaded):
    assert Counter(load_payers(PAYER_HEADER + records)) == Counter(loaded)


def test_clinical_load_reads_multiline_field_across_input_splits(spark, load_payers):
    name = "a line of a long name\n" * 50
    with settings(spark, {"spark.sql.files.maxPartitionBytes": 173}):
        assert load_payers(f'{PAYER_HEADER}1,"{name}",\n2,short,') == [
            ("1", name, None),
            ("2", "short", None),
        ]


@pytest.mark.parametrize(
    ("text", "complaint"),
    [
        (f'{PAYER_HEADER}2,"cut off', "ends inside a quoted cell"),
        ('id,payer_name,ownership,no"te\n2,a,b,c\n', "ends inside a quoted cell"),
        (f'{PAYER_HEADER}2,"closed" early,b\n', "has broken quoting"),
        (f"{PAYER_HEADER}2,short\n", "MALFORMED"),
    ],
    ids=["open quote", "open quote in the header", "stray quote", "missing cell"],
)
def test_malformed_clinical_export_is_not_published(
    spark, tmp_path, load_payers, text, complaint
):
    # The malformed inputs are synthetic.
    original_rows = load_payers(f"{PAYER_HEADER}1,a,b\n")
    with pytest.raises(Exception, match=complaint):
        load_payers(text)
    assert rows(read_lake(spark, str(tmp_path / "lake" / "payers"))) == original_rows


def test_clinical_load_does_not_retry_errors_unrelated_to_input(
    load_payers, monkeypatch
):
    attempts = []

    def raise_cancellation(*args, **_):
        attempts.append(args)
        raise PySparkException("simulated cancellation")

    monkeypatch.setattr(DataFrameWriter, "save", raise_cancellation)
    with pytest.raises(PySparkException, match="simulated cancellation"):
        load_payers(f"{PAYER_HEADER}1,a,b\n")
    assert len(attempts) == 1


def test_bundle_files_are_loaded_byte_for_byte_and_can_be_staged(spark, tmp_path):
    documents = {
        "1": BUNDLES[0].replace(", ", ",\r\n  ").encode(),
        "2": "not JSON é\n".encode(),
        "named": b"{}",
    }
    (tmp_path / "landing").mkdir()
    for name, content in documents.items():
        (tmp_path / "landing" / f"{name}.json").write_bytes(content)
    manifest = rows(
        load_bundle_files(
            spark, str(tmp_path / "landing"), str(tmp_path / "fhir_bundles")
        )
    )
    assert {row[1:] for row in manifest} == {
        (len(raw), hashlib.sha256(raw).hexdigest()) for raw in documents.values()
    }
    assert {1, 2} < {row[0] for row in manifest} - {None}
    assert rows(staging_view(spark, str(tmp_path)).select("patient_id")) == [("p1",)]


def test_loaded_bundles_are_readable_as_plain_parquet(spark, tmp_path):
    (tmp_path / "landing").mkdir()
    for bundle_id in range(2):
        (tmp_path / "landing" / f"{bundle_id}.json").write_text("{}")
        load_bundle_files(spark, str(tmp_path / "landing"), str(tmp_path / "raw"))
    assert rows(spark.read.parquet(str(tmp_path / "raw")).select("bundle_id")) == [
        (0,),
        (1,),
    ]


def test_bundle_files_are_packed_into_partitions_by_size(spark, tmp_path):
    (tmp_path / "landing").mkdir()
    for bundle_id, size in enumerate([300_000] * 30 + [10] * 300):
        (tmp_path / "landing" / f"{bundle_id}.json").write_text("{}".ljust(size))
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", 1_000_000)
    assert (
        load_bundle_files(
            session, str(tmp_path / "landing"), str(tmp_path / "raw")
        ).count()
        == 330
    )
    loaded_df = spark.read.parquet(str(tmp_path / "raw")).selectExpr(
        "_metadata.file_name", "length(raw_json_data)"
    )
    partition_sizes = [size for _, size in rows(loaded_df.groupBy("file_name").sum())]
    assert max(partition_sizes) <= 1_000_000
    assert len(partition_sizes) < 20


def test_audit_reports_first_error_per_file(spark):
    assert rows(audit_files(deliveries(spark))) == [
        (0, "ok", 6, None, None),
        (1, "cell_count", 3, None, None),
        (2, "missing_column", 1, "BIRTHDATE,RACE", None),
        (3, "broken_quoting", None, None, None),
        (4, "empty", None, None, None),
        (5, "ok", 6, None, 0),
    ]


def test_backfill_quarantines_invalid_records_and_is_idempotent(spark, tmp_path):
    for _ in range(2):
        backfill(deliveries(spark), str(tmp_path))
    assert read_lake(spark, f"{tmp_path}/patients").count() == 13
    assert rows(read_lake(spark, f"{tmp_path}/quarantined_records").drop("header")) == [
        (1, 1, "bad_date", ["1", "1990-02-30", "A", "B", "white", "F", ""]),
        (1, 2, "cell_count", ["2", "short"]),
        (2, 1, "missing_column", ["4", "A", "B", "F"]),
    ]
    unreadable_df = read_lake(spark, f"{tmp_path}/unreadable_files")
    assert rows(unreadable_df.select("file_id", "reason")) == [
        (3, "broken_quoting"),
        (4, "empty"),
    ]


def test_audit_reads_every_record_of_large_file(spark):
    text = (
        HEADER
        + '1,1980-03-15,"A ""B""",C,white,F,\n' * 20_000
        + "2,never,A,B,white,F,\n"
    )
    files_df = table(spark, "patient_files", [{"file_id": 1, "csv_text": text}])
    assert rows(audit_files(files_df)) == [(1, "bad_date", 20_001, None, None)]
