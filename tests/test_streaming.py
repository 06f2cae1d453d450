"""Test that each streaming job matches its batch equivalent after crashing between table writes and restarting."""

from collections import Counter
from datetime import timedelta
from functools import partial
from itertools import groupby
from random import Random

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.streaming import DataStreamWriter

from carelake.fhir.bundles import ENTRY_KEY
from carelake.fhir.patients import staged_patients
from carelake.functions.sql import LAKE_COLUMNS, LATEST_UPDATES, MERGED_PATIENTS
from carelake.maintenance.changes import PatientMergeTable, is_valid_update
from carelake.sources.lake import read_lake
from carelake.sources.tables import read_table
from carelake.streaming.alerts import keep_pulse_alerts
from carelake.streaming.arrivals import ingest_arrivals
from carelake.streaming.bundles import monitor_senders, stage_arriving_patients
from carelake.streaming.encounters import (
    count_daily_encounters,
    aggregate_daily_metrics,
)
from carelake.streaming.feeds import read_feed
from carelake.streaming.patients import keep_demographics_live, merge_arriving_updates
from carelake.streaming.readings import ReadingEncounterJoin
from tests.compare import assert_matches_sql, rows
from tests.examples import BUNDLES, EXPORT, EXPECTED_LAKE_ROWS
from tests.tables import at, make_bundle_records, read_records, write_table


@pytest.fixture
def replay(spark, tmp_path, monkeypatch, crash_before_publishing):
    """Return a function that randomly splits records into three batches and crashes the job twice in the second.

    The first crash occurs before the ``crash_at`` table is published, and the second after all tables are published.
    """
    original_foreach_batch = DataStreamWriter.foreachBatch

    def foreach_batch_with_crash(
        writer: DataStreamWriter, process_batch
    ) -> DataStreamWriter:
        def process_and_crash(batch_df, batch_id: int) -> None:
            process_batch(batch_df, batch_id)
            raise OSError("simulated crash")

        return original_foreach_batch(writer, process_and_crash)

    def run(job, table_name: str, records: list[dict], crash_at: str) -> str:
        shuffled_records = Random(1).sample(records, len(records))
        job_dir = f"{tmp_path}/job"
        for batch_index in range(3):
            write_table(
                tmp_path / "feed" / f"{batch_index}.parquet",
                table_name,
                shuffled_records[batch_index::3],
            )
            stream_df = read_feed(spark, f"{tmp_path}/feed", table_name)
            if batch_index == 1:
                crash_before_publishing(crash_at)
                with pytest.raises(StreamingQueryException, match="simulated crash"):
                    job(stream_df, job_dir).awaitTermination()
                with monkeypatch.context() as patch, pytest.raises(
                    StreamingQueryException, match="simulated crash"
                ):
                    patch.setattr(
                        DataStreamWriter, "foreachBatch", foreach_batch_with_crash
                    )
                    job(stream_df, job_dir).awaitTermination()
            job(stream_df, job_dir).awaitTermination()
        return job_dir

    return run


def test_incoming_files_are_loaded_or_rejected_exactly_once(
    spark, tmp_path, crash_before_publishing
):
    landing_dir = tmp_path / "landing zone"
    job_dir = f"{tmp_path}/job"
    landing_dir.mkdir()

    def run_ingestion() -> tuple[list, list]:
        ingest_arrivals(spark, str(landing_dir), job_dir).awaitTermination()
        return tuple(
            rows(read_lake(spark, f"{job_dir}/{name}").drop("path"))
            for name in ("patients", "refused_files")
        )

    assert run_ingestion() == ([], [])
    (landing_dir / "day 1%.csv").write_text(EXPORT)
    assert (
        run_ingestion()
        == run_ingestion()
        == ([(*row, "day 1%.csv") for row in EXPECTED_LAKE_ROWS], [])
    )

    (landing_dir / "empty.csv").touch()
    assert run_ingestion()[1] == [("empty.csv", "empty")]

    (landing_dir / "resent.csv").write_text(EXPORT)
    (landing_dir / "bad.csv").write_text(EXPORT.replace("1950-01-01", "1950"))
    crash_before_publishing("refused_files")
    with pytest.raises(StreamingQueryException, match="simulated crash"):
        run_ingestion()
    loaded_rows, rejected_files = run_ingestion()
    assert Counter(row[-1] for row in loaded_rows) == {"day 1%.csv": 6, "resent.csv": 6}
    assert rejected_files == [("bad.csv", "bad_date"), ("empty.csv", "empty")]


def test_backlog_is_processed_in_batches_that_each_reject_their_empty_files(
    spark, tmp_path
):
    (tmp_path / "landing").mkdir()
    for index in range(22):
        (tmp_path / "landing" / f"a+{index} é.csv").write_text(EXPORT * (index % 2))
    ingest_arrivals(
        spark, f"{tmp_path}/landing", f"{tmp_path}/job", max_batch_bytes=len(EXPORT) + 9
    ).awaitTermination()
    assert len(list((tmp_path / "job/checkpoint/commits").glob("[0-9]*"))) == 11
    assert read_lake(spark, f"{tmp_path}/job/patients").count() == 11 * len(
        EXPECTED_LAKE_ROWS
    )
    rejected_df = read_lake(spark, f"{tmp_path}/job/refused_files").drop("path")
    assert rows(rejected_df) == sorted(
        (f"a+{index} é.csv", "empty") for index in range(0, 22, 2)
    )


def test_running_stream_ingests_new_files(spark, tmp_path):
    (tmp_path / "landing").mkdir()
    query = ingest_arrivals(
        spark, f"{tmp_path}/landing", f"{tmp_path}/job", every="100 milliseconds"
    )
    try:
        for file_number in (1, 2):
            (tmp_path / "draft").write_text(EXPORT)
            (tmp_path / "draft").rename(tmp_path / "landing" / f"{file_number}.csv")
            # Wait twice: the first call may return after a poll that started before the file arrived.
            query.processAllAvailable()
            query.processAllAvailable()
            assert read_lake(
                spark, f"{tmp_path}/job/patients"
            ).count() == file_number * len(EXPECTED_LAKE_ROWS)
    finally:
        query.stop()


def test_bundles_are_staged_or_quarantined_exactly_once(spark, replay, awkward_dir):
    job_dir = replay(
        stage_arriving_patients,
        "fhir_bundles",
        read_records(awkward_dir, "fhir_bundles"),
        "patients",
    )
    expected_df = staged_patients(
        read_table(spark, awkward_dir, "fhir_bundles"),
        True,
        [*ENTRY_KEY, "received_at"],
    )
    assert rows(read_lake(spark, f"{job_dir}/patients")) == rows(expected_df)
    reason_counts_df = (
        read_lake(spark, f"{job_dir}/unreadable_bundles").groupBy("reason").count()
    )
    assert rows(reason_counts_df) == [
        ("blank", 2),
        ("entry_not_array", 1),
        ("not_json", 4),
        ("not_object", 3),
    ]


def test_scorecard_detects_duplicate_ids_across_batches(spark, replay):
    senders = ["a", "a", "a", None, None, "b", "b", "b", "a"]
    records = make_bundle_records(*BUNDLES, BUNDLES[0], BUNDLES[0])
    feed_records = [
        record | {"sender": sender}
        for record, sender in zip(records, senders, strict=True)
    ]
    assert rows(
        read_lake(
            spark,
            f"{replay(monitor_senders, 'fhir_bundles', feed_records, 'scorecard')}/scorecard",
        )
    ) == [
        (None, 2, 1, 1, 1, 0, False),
        ("a", 4, 0, 4, 0, 1, False),
        ("b", 3, 2, 1, 0, 0, True),
    ]


def test_late_updates_do_not_overwrite_newer_rows_or_restore_deleted_rows(
    spark, replay, awkward_dir
):
    job_dir = replay(
        merge_arriving_updates,
        "patient_updates",
        read_records(awkward_dir, "patient_updates"),
        "patients",
    )
    expected_sql = f"SELECT {LAKE_COLUMNS}, update_id, changed_at FROM {LATEST_UPDATES} WHERE change_kind = 'upsert'"
    assert_matches_sql(
        PatientMergeTable(spark, f"{job_dir}/patients").read(),
        expected_sql,
        awkward_dir,
    )
    updates_df = read_table(spark, awkward_dir, "patient_updates")
    quarantined_df = read_lake(spark, f"{job_dir}/unusable_updates")
    assert rows(quarantined_df.union(updates_df.where(is_valid_update()))) == rows(
        updates_df
    )


@pytest.mark.parametrize("crash_at", ["figures", "population"])
def test_live_demographics_retract_superseded_values(
    spark, replay, awkward_dir, crash_at
):
    job = partial(keep_demographics_live, read_table(spark, awkward_dir, "patients"))
    job_dir = replay(
        job, "patient_updates", read_records(awkward_dir, "patient_updates"), crash_at
    )
    expected_sql = f"""
        SELECT gender AS gender, count(*) AS patients, 2024 - avg(year(birth_date)) AS average_age
        FROM {MERGED_PATIENTS} GROUP BY 1"""
    metrics_df = read_lake(spark, f"{job_dir}/figures").select(
        "gender", "patients", "average_age"
    )
    assert_matches_sql(metrics_df, expected_sql, awkward_dir)


@pytest.mark.parametrize("crash_at", ["encounters", "daily"])
def test_daily_metrics_count_each_encounter_once(spark, replay, awkward_dir, crash_at):
    job_dir = replay(
        count_daily_encounters,
        "encounters",
        read_records(awkward_dir, "encounters"),
        crash_at,
    )
    encounters_df = read_table(spark, awkward_dir, "encounters")
    expected_df = aggregate_daily_metrics(
        encounters_df.where("start_time IS NOT NULL").distinct()
    )
    assert rows(read_lake(spark, f"{job_dir}/daily")) == rows(expected_df)
    assert rows(read_lake(spark, f"{job_dir}/undated_encounters")) == rows(
        encounters_df.where("start_time IS NULL")
    )


def test_late_pulse_readings_create_extend_split_and_cancel_alerts(spark, replay):
    rng = Random(2)
    readings = []
    time = at("2024-01-01")
    for _ in range(500):
        time += timedelta(hours=rng.choice([0, 1, 1, 1, 8, 24, 48]))
        readings.append(
            (rng.choice("aaabc"), time, rng.choice([100, 101, 120, 130, 140]))
        )

    runs = []
    for _, tied_readings in groupby(sorted(readings), key=lambda reading: reading[:2]):
        patient, time, value = reading = max(tied_readings)
        previous = runs[-1][-1] if runs else None
        if (
            previous
            and previous[0] == patient
            and min(previous[2], value) > 100
            and time - previous[1] <= timedelta(hours=48)
        ):
            runs[-1].append(reading)
        else:
            runs.append([reading])
    alert_runs = [list(zip(*run, strict=True)) for run in runs if len(run) >= 3]
    expected = [
        (patients[0], times[0], times[2], times[-1], len(times), max(values))
        for patients, times, values in alert_runs
    ]

    records = [
        {
            "patient": patient_id,
            "observed_at": observed_at,
            "code": "OB105",
            "value_text": str(bpm),
        }
        for patient_id, observed_at, bpm in readings
    ]
    assert (
        rows(
            read_lake(
                spark,
                f"{replay(keep_pulse_alerts, 'observations', records, 'alerts')}/alerts",
            )
        )
        == expected
    )


def test_unmatched_readings_are_buffered_for_one_week(
    spark, tmp_path, crash_before_publishing
):
    stream_join = ReadingEncounterJoin(spark, f"{tmp_path}/job")

    def ingest_batch(
        received_at: str, reading_encounter_ids: list, encounter_ids: list
    ) -> None:
        feeds = {
            "observations": [
                {"encounter": encounter_id, "received_at": received_at}
                for encounter_id in reading_encounter_ids
            ],
            "encounters": [
                {"id": encounter_id, "organization": "o1", "received_at": received_at}
                for encounter_id in encounter_ids
            ],
        }
        for name, records in feeds.items():
            write_table(tmp_path / name / f"{received_at}.parquet", name, records)
        stream_join.follow(
            *(read_feed(spark, f"{tmp_path}/{name}", name) for name in feeds)
        ).awaitTermination()

    def get_resolved_rows() -> list[tuple]:
        return rows(
            stream_join.settled().select("encounter", "matched", "organization")
        )

    ingest_batch(
        "2024-01-28", ["after", "after", "never", None], ["before", "before", "stale"]
    )
    assert get_resolved_rows() == []

    crash_before_publishing("readings")
    with pytest.raises(StreamingQueryException, match="simulated crash"):
        ingest_batch("2024-02-04", ["before"], ["after"])
    ingest_batch("2024-02-20", ["stale", "last"], ["other"])
    matched = [("after", True, "o1"), ("after", True, "o1"), ("before", True, "o1")]
    assert get_resolved_rows() == [*matched, ("never", False, None)]
    assert rows(stream_join.waiting().select("encounter")) == [("last",), ("stale",)]

    stream_join.close()
    assert get_resolved_rows() == [
        *matched,
        ("last", False, None),
        ("never", False, None),
        ("stale", False, None),
    ]
    assert stream_join.waiting().isEmpty()

    ingest_batch("2024-01-30", [], ["never"])
    assert get_resolved_rows() == [
        *matched,
        ("last", False, None),
        ("never", True, "o1"),
        ("stale", False, None),
    ]
    assert stream_join.waiting().isEmpty()
