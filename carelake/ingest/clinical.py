"""Load the clinical CSV exports into typed lake tables."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from carelake.ingest.patients import EXPORT_HEADERS
from carelake.operators.frames import union_by_name
from carelake.sources.csv_exports import read_typed_export
from carelake.sources.csv_records import (
    SingleLineAssumption,
    load_with_multiline_fallback,
)
from carelake.sources.files import FileSystem
from carelake.sources.lake import publish
from carelake.sources.tables import SCHEMAS
from carelake.workspace import run_concurrently

CLINICAL_TABLES = (
    "encounters",
    "observations",
    "conditions",
    "medications",
    "organizations",
    "payers",
)
_CONTROL_TOTAL_TYPE = "decimal(38,2)"


def load_clinical_exports(
    spark: SparkSession,
    landing_dir: str,
    lake_dir: str,
    tables: Sequence[str] = CLINICAL_TABLES,
) -> DataFrame:
    """Overwrite each ``<lake_dir>/<table>`` from ``<landing_dir>/<table>[.csv]`` and return the control totals.

    A missing column, malformed quoting or a type mismatch fails that table's load and leaves its previous
    contents readable. ``tables`` may include ``patients``, which is loaded with all export columns.
    """
    fs = FileSystem(spark, landing_dir)

    def load_table(table: str) -> DataFrame:
        path = f"{landing_dir}/{table}"
        path = path if fs.exists(path) else f"{path}.csv"
        headers = list(EXPORT_HEADERS.values()) if table == "patients" else None

        def read_and_publish(assumption: SingleLineAssumption) -> DataFrame:
            export_df = read_typed_export(
                spark, path, SCHEMAS[table], headers, assumption
            )
            return publish(export_df, f"{lake_dir}/{table}", table, assumption.audit)

        return load_with_multiline_fallback(read_and_publish)

    return compute_control_totals(
        dict(zip(tables, run_concurrently(spark, load_table, tables), strict=True))
    )


def compute_control_totals(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Compute each column's row count, null count and sum for reconciliation with the source system.

    Strings are summed by length, dates as epoch days and timestamps as whole epoch seconds.
    """
    return union_by_name(
        df.agg(
            F.array(*(_column_totals(name, dtype) for name, dtype in df.dtypes)).alias(
                "columns"
            )
        ).select(F.lit(table).alias("table_name"), F.inline("columns"))
        for table, df in tables.items()
    )


def _column_totals(name: str, dtype: str) -> Column:
    conversion_func = {
        "string": "length",
        "date": "unix_date",
        "timestamp": "unix_seconds",
    }.get(dtype, "")
    total = F.sum(F.expr(f"{conversion_func}(`{name}`)").cast("decimal(18,2)"))
    return F.struct(
        F.lit(name).alias("column_name"),
        F.expr("count(*) AS row_count"),
        F.expr(f"count(*) - count(`{name}`) AS null_count"),
        F.coalesce(total, F.lit(0)).cast(_CONTROL_TOTAL_TYPE).alias("control_total"),
    )
