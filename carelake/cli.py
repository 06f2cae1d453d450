"""Load, test and analyse patient records with Spark."""

from __future__ import annotations

import argparse
import logging
import sys
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from carelake.fhir.patients import STAGING_CHECKS, STAGING_NAME, build_staging_model
from carelake.functions.dates import REPORT_YEAR
from carelake.ingest.bundles import load_bundle_files
from carelake.ingest.clinical import CLINICAL_TABLES, load_clinical_exports
from carelake.ingest.patients import WAIT_SECONDS, refresh_patients
from carelake.maintenance.compaction import compact
from carelake.maintenance.privacy import erase_patients, find_patient_columns
from carelake.plans.daily import DailyRun
from carelake.plans.models import find_models
from carelake.quality.checks import ChecksFailed, enforce_checks
from carelake.reports.demographics import PREVIEW_ROWS, build_dashboard
from carelake.sources.lake import LakeTable, open_table, publish, read_lake
from carelake.sources.object_store import configure_object_store
from carelake.sources.tables import read_table
from carelake.streaming.alerts import keep_pulse_alerts
from carelake.streaming.arrivals import ingest_arrivals
from carelake.streaming.bundles import monitor_senders, stage_arriving_patients
from carelake.streaming.encounters import count_daily_encounters
from carelake.streaming.feeds import read_feed
from carelake.streaming.patients import keep_demographics_live, merge_arriving_updates
from carelake.streaming.readings import ReadingEncounterJoin
from carelake.workspace import shared_folder

SESSION_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}

# Single-source streaming jobs: stream name -> (job, source table).
_STREAMING_JOBS = {
    "staged_patients": (stage_arriving_patients, "fhir_bundles"),
    "sender_scorecard": (monitor_senders, "fhir_bundles"),
    "current_patients": (merge_arriving_updates, "patient_updates"),
    "daily_encounters": (count_daily_encounters, "encounters"),
    "pulse_alerts": (keep_pulse_alerts, "observations"),
}


def _parse_key_value(text: str) -> tuple[str, str]:
    key, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"expected key=value, not {text}")
    return key, value


_ARGUMENTS = {
    "export": {"help": "the patient CSV file, or a folder of them"},
    "landing": {"help": "the folder in which the files land"},
    "table": {"help": "the location of the lake table"},
    "lake": {"help": "the folder that holds the lake tables"},
    "data_dir": {"help": "the folder that holds the raw tables"},
    "run_id": {"help": "names the run; give it again to resume"},
    "name": {"help": "a name that the command 'models' lists"},
    "stream": {"choices": list(_STREAMING_JOBS)},
    "feeds": {
        "help": "the folder with a subfolder of arriving Parquet files per table"
    },
    "--close": {
        "action": "store_true",
        "help": "the feeds have ended: report waiting readings as unmatched",
    },
    "--end-history": {
        "action": "store_true",
        "help": "first make all versions but the newest unreadable",
    },
    "--target": {"help": "publish the result as a lake table here"},
    "--option": {
        "action": "append",
        "default": [],
        "type": _parse_key_value,
        "help": "a text parameter, as name=value",
    },
    "--table-format": {"default": "parquet", "help": "parquet, orc, iceberg or delta"},
    "--wait-seconds": {
        "type": float,
        "default": WAIT_SECONDS,
        "help": "how long to wait for the export",
    },
    "--year": {
        "type": int,
        "default": REPORT_YEAR,
        "help": "the year in which ages are counted",
    },
    "--every": {
        "help": "keep running, with a batch at this interval, such as '1 minute'"
    },
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run a CLI command. Return exit code 1 if input data is missing or fails its quality checks."""
    options = vars(_build_parser().parse_args(argv))
    command = options.pop("command")
    spark_conf = dict(options.pop("conf"))
    if command is _list_models:
        _list_models()
        return 0
    logging.basicConfig(format="%(asctime)s %(name)s %(message)s")
    logging.getLogger("carelake").setLevel(logging.INFO)
    spark = (
        SparkSession.builder.appName("carelake")
        .config(map=SESSION_DEFAULTS | spark_conf)
        .getOrCreate()
    )
    configure_object_store(spark)
    try:
        command(spark, **options)
    except (ChecksFailed, FileNotFoundError, TimeoutError) as exc:
        print(f"Failed: {exc}", file=sys.stderr)
        return 1
    return 0


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="carelake", description=__doc__)
    parser.add_argument(
        "--conf",
        action="append",
        default=[],
        type=_parse_key_value,
        help="a Spark setting: key=value",
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(name: str, command: Callable, *arguments: str) -> None:
        subparser = subparsers.add_parser(
            name, help=command.__doc__, description=command.__doc__
        )
        subparser.set_defaults(command=command)
        for argument in arguments:
            subparser.add_argument(argument, **_ARGUMENTS[argument])

    add_command(
        "ingest", _ingest, "export", "table", "--table-format", "--wait-seconds"
    )
    add_command("watch", _watch_patient_files, "landing", "lake", "--every")
    add_command("follow", _run_stream, "stream", "feeds", "lake", "--every")
    add_command(
        "follow-demographics",
        _stream_demographics,
        "data_dir",
        "feeds",
        "lake",
        "--every",
        "--year",
    )
    add_command(
        "follow-readings", _stream_readings, "feeds", "lake", "--every", "--close"
    )
    add_command("load-exports", _load_exports, "landing", "data_dir")
    add_command("load-bundles", _load_bundles, "landing", "data_dir")
    add_command("stage", _stage_patients, "data_dir", "lake")
    add_command("test", _test, "lake")
    add_command("report", _report, "table", "--year", "--table-format")
    add_command(
        "daily",
        _run_daily_pipeline,
        "export",
        "data_dir",
        "lake",
        "run_id",
        "--year",
        "--wait-seconds",
    )
    add_command("compact", _compact, "table")
    add_command("erase", _erase_deleted_patients, "data_dir", "lake")
    add_command("retired", _list_obsolete_folders, "table", "--end-history")
    add_command("models", _list_models)
    add_command("run", _run_model, "name", "data_dir", "--target", "--option")
    return parser


def _show_preview(df: DataFrame) -> None:
    df.show(PREVIEW_ROWS, truncate=60)


def _ingest(
    spark: SparkSession, export: str, table: str, table_format: str, wait_seconds: float
) -> None:
    """Overwrite the patient table with the CSV export."""
    print(
        f"{refresh_patients(spark, export, table, table_format, wait_seconds=wait_seconds).count()} rows loaded"
    )


def _watch_patient_files(
    spark: SparkSession, landing: str, lake: str, every: str | None
) -> None:
    """Append each new patient CSV file to <lake>/arrivals/patients exactly once."""
    ingest_arrivals(spark, landing, f"{lake}/arrivals", every).awaitTermination()


def _run_stream(
    spark: SparkSession, stream: str, feeds: str, lake: str, every: str | None
) -> None:
    """Run a streaming job that updates the tables under <lake>/<stream> from a feed."""
    job, table = _STREAMING_JOBS[stream]
    job(
        read_feed(spark, f"{feeds}/{table}", table), f"{lake}/{stream}", every
    ).awaitTermination()


def _stream_demographics(
    spark: SparkSession,
    data_dir: str,
    feeds: str,
    lake: str,
    every: str | None,
    year: int,
) -> None:
    """Keep <lake>/demographics/figures up to date from the change feed."""
    patients = read_table(spark, data_dir, "patients")
    updates = read_feed(spark, f"{feeds}/patient_updates", "patient_updates")
    keep_demographics_live(
        patients, updates, f"{lake}/demographics", every, year
    ).awaitTermination()


def _stream_readings(
    spark: SparkSession, feeds: str, lake: str, every: str | None, close: bool
) -> None:
    """Join the observation and encounter streams and write to <lake>/joined/readings."""
    stream_join = ReadingEncounterJoin(spark, f"{lake}/joined")
    observations, encounters = (
        read_feed(spark, f"{feeds}/{table}", table)
        for table in ("observations", "encounters")
    )
    stream_join.follow(observations, encounters, every).awaitTermination()
    if close:
        stream_join.close()


def _load_exports(spark: SparkSession, landing: str, data_dir: str) -> None:
    """Overwrite the raw patient and clinical tables with their CSV exports and show control totals."""
    _show_preview(
        load_clinical_exports(spark, landing, data_dir, ["patients", *CLINICAL_TABLES])
    )


def _load_bundles(spark: SparkSession, landing: str, data_dir: str) -> None:
    """Overwrite the raw fhir_bundles table from a folder of JSON files."""
    print(
        f"{load_bundle_files(spark, landing, f'{data_dir}/fhir_bundles').count()} documents loaded"
    )


def _stage_patients(spark: SparkSession, data_dir: str, lake: str) -> None:
    """Flatten the bundles into the patient staging table and register it in the catalog."""
    staged_df = build_staging_model(read_table(spark, data_dir, "fhir_bundles"), lake)
    print(f"{staged_df.count()} patients staged")


def _test(spark: SparkSession, lake: str) -> None:
    """Run the data quality checks on the patient staging table."""
    enforce_checks(read_lake(spark, f"{lake}/{STAGING_NAME}"), STAGING_CHECKS)
    print(f"{len(STAGING_CHECKS)} tests passed")


def _report(spark: SparkSession, table: str, year: int, table_format: str) -> None:
    """Show demographic metrics and a preview of the patient table."""
    dashboard = build_dashboard(spark, table, year, table_format)
    _show_preview(dashboard.figures)
    _show_preview(dashboard.preview)


def _run_daily_pipeline(
    spark: SparkSession,
    export: str,
    data_dir: str,
    lake: str,
    run_id: str,
    year: int,
    wait_seconds: float,
) -> None:
    """Ingest, stage, test and report, skipping stages already completed for this run id."""
    _show_preview(
        DailyRun(
            spark,
            export,
            read_table(spark, data_dir, "fhir_bundles"),
            lake,
            run_id,
            year,
            wait_seconds,
        ).run()
    )


def _compact(spark: SparkSession, table: str) -> None:
    """Compact the small files of a table that receives streaming or batch appends."""
    if not isinstance(lake_table := open_table(spark, table), LakeTable):
        raise SystemExit(
            f"There is no table at {table} that is added to, so there is nothing to merge"
        )
    _show_preview(compact(lake_table))


def _erase_deleted_patients(spark: SparkSession, data_dir: str, lake: str) -> None:
    """Erase patients deleted in the change feed from every lake table that contains patient ids."""
    patient_columns = find_patient_columns(spark, lake)
    _show_preview(
        erase_patients(
            read_table(spark, data_dir, "patient_updates"), lake, patient_columns
        )
    )
    obsolete_folders = [
        folder
        for name in patient_columns
        for folder in open_table(spark, f"{lake}/{name}").retired_folders()
    ]
    print(
        "Copies may remain here until a retention job removes them:",
        *obsolete_folders,
        shared_folder(spark),
        sep="\n",
    )


def _list_obsolete_folders(spark: SparkSession, table: str, end_history: bool) -> None:
    """List a table's obsolete folders for a retention job to delete."""
    lake_table = open_table(spark, table)
    if end_history and isinstance(lake_table, LakeTable):
        lake_table.end_history()
    for folder in lake_table.retired_folders():
        print(folder)


def _list_models() -> None:
    """List the models that can be run by name."""
    for name, model in find_models().items():
        print(f"{name:32}{model.__doc__.splitlines()[0]}")


def _run_model(
    spark: SparkSession,
    name: str,
    data_dir: str,
    target: str | None,
    option: list[tuple[str, str]],
) -> None:
    """Run a model on the raw tables and preview the result."""
    if not (model := find_models().get(name)):
        raise SystemExit(f"There is no model {name}; 'carelake models' lists them")
    result_df = model(spark, data_dir, **dict(option))
    _show_preview(publish(result_df, target, name) if target else result_df)
