"""Resumable daily pipeline: ingest, stage, test and report."""

from __future__ import annotations

import logging
import time
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carelake.fhir.patients import STAGING_CHECKS, STAGING_NAME, build_staging_model
from carelake.functions.dates import REPORT_YEAR
from carelake.ingest.patients import WAIT_SECONDS, refresh_patients
from carelake.quality.checks import run_checks
from carelake.reports.demographics import publish_dashboard
from carelake.sources.lake import Batch, LakeTable
from carelake.sources.plain_table import PlainTable

log = logging.getLogger(__name__)

STAGES = ("ingest", "staging", "tests", "report")


@dataclass(frozen=True)
class DailyRun:
    """A pipeline run that loads a patient CSV ``export`` and raw ``bundles`` into tables under ``lake``.

    Each completed stage appends its metrics to the table ``runs/<run_id>``. Rerunning with the same ``run_id``
    skips the stages recorded there. Failed data tests are reported but do not stop the run.
    """

    spark: SparkSession
    export: str
    bundles: DataFrame
    lake: str
    run_id: str
    as_of_year: int = REPORT_YEAR
    wait_seconds: float = WAIT_SECONDS
    retry_delay_seconds: float = 300

    def run(self, through: str = STAGES[-1]) -> DataFrame:
        """Run pending stages up to and including ``through``, and return the run log as ``(stage, metric, value)``."""
        run_log = LakeTable(self.spark, f"{self.lake}/runs/{self.run_id}")
        jobs = (self._ingest, self._stage_patients, self._test, self._report)
        for stage, job in zip(STAGES[: STAGES.index(through) + 1], jobs, strict=False):
            if run_log.latest().holds(Batch(stage)):
                continue
            metrics = self._with_one_retry(stage, job)
            metric_rows = metrics.withColumn("stage", F.lit(stage)).unpivot(
                "stage", metrics.columns, "metric", "value"
            )
            run_log.append(
                metric_rows.withColumn("value", F.col("value").cast("double")),
                Batch(stage),
            )
        return run_log.read()

    def _with_one_retry(self, stage: str, job: Callable[[], DataFrame]) -> DataFrame:
        try:
            return job()
        except Exception:
            log.exception(
                "Stage %s of run %s failed; trying once more", stage, self.run_id
            )
            time.sleep(self.retry_delay_seconds)
            return job()

    def _ingest(self) -> DataFrame:
        patients = refresh_patients(
            self.spark,
            self.export,
            f"{self.lake}/patients",
            wait_seconds=self.wait_seconds,
        )
        return patients.agg(F.count("*").alias("rows"))

    def _stage_patients(self) -> DataFrame:
        return build_staging_model(self.bundles, self.lake).agg(
            F.count("*").alias("rows")
        )

    def _test(self) -> DataFrame:
        results = self._table("test_results").replace(
            run_checks(self._table(STAGING_NAME).read(), STAGING_CHECKS)
        )
        return results.read().selectExpr(
            "sum(failures) FILTER (WHERE check_name = 'unique') AS repeated_ids",
            "sum(failures) FILTER (WHERE check_name = 'not_null') AS null_ids",
        )

    def _report(self) -> DataFrame:
        return publish_dashboard(
            self.spark, self.lake, self.as_of_year
        ).figures.selectExpr(
            "max(value) FILTER (WHERE section = 'total') AS total_patients",
            "max(value) FILTER (WHERE section = 'average_age') AS average_age",
        )

    def _table(self, name: str) -> PlainTable:
        return PlainTable(self.spark, f"{self.lake}/{name}")
