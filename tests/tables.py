"""Helpers for building small raw tables from dictionaries. Omitted columns default to null."""

from __future__ import annotations

import json
from collections.abc import Iterable
from datetime import UTC, date, datetime
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from carelake.sources.tables import SCHEMAS


def at(text: str) -> datetime:
    return datetime.fromisoformat(text).replace(tzinfo=UTC)


def make_arrow_table(schema_ddl: str, records: Iterable[dict | tuple]) -> pa.Table:
    """Build an Arrow table from records. Dates, UTC timestamps and decimals may be passed as strings."""
    schema = to_arrow_schema(StructType.fromDDL(schema_ddl))
    parsers = {"timestamp": at, "date32": date.fromisoformat, "decimal128": Decimal}

    def parse_value(name: str, value):
        type_name = str(schema.field(name).type).replace("(", "[").partition("[")[0]
        return (
            parsers[type_name](value)
            if isinstance(value, str) and type_name in parsers
            else value
        )

    row_items = (
        row.items() if isinstance(row, dict) else zip(schema.names, row, strict=True)
        for row in records
    )
    return pa.Table.from_pylist(
        [{name: parse_value(name, value) for name, value in row} for row in row_items],
        schema,
    )


def make_df(
    spark: SparkSession, schema_ddl: str, records: Iterable[dict | tuple]
) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(schema_ddl, records))


def table(spark: SparkSession, name: str, records: Iterable[dict]) -> DataFrame:
    return make_df(spark, SCHEMAS[name], records)


def write_table(path: Path, name: str, records: Iterable[dict]) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(make_arrow_table(SCHEMAS[name], records), path)


def write_tables(data_dir: Path, **tables: Iterable[dict]) -> str:
    """Write every raw table to `data_dir` as Parquet and return the directory. Omitted tables are written empty."""
    for name in SCHEMAS:
        write_table(data_dir / f"{name}.parquet", name, tables.get(name, []))
    return str(data_dir)


def read_records(data_dir: str, name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def bundle(*resources) -> str:
    return json.dumps(
        {
            "resourceType": "Bundle",
            "entry": [{"resource": resource} for resource in resources],
        }
    )


def make_bundle_records(*documents: str | None) -> list[dict]:
    return [
        {"bundle_id": bundle_id, "received_at": "2024-01-01", "raw_json_data": text}
        for bundle_id, text in enumerate(documents)
    ]
