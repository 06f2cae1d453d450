"""Read and write CSV exports, resolving columns by header name and preserving values exactly."""

from __future__ import annotations

import csv
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DateType,
    DecimalType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from carelake.functions.dates import instant, require_parsed, real_day
from carelake.functions.text import empty_to_null, full_match
from carelake.operators.frames import union_by_name
from carelake.sources.csv_records import SingleLineAssumption, read_records
from carelake.sources.files import DataFile, FileSystem

# RFC 4180. Spark's defaults would escape quotes with a backslash and trim cells when writing.
_DIALECT_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
_STRICT_OPTIONS = {
    "multiLine": True,
    "enforceSchema": False,
    "mode": "FAILFAST",
    "columnPruning": False,
}
_SEPARATORS = ",;|\t"
_HEADER_READERS = 32


def read_csv(
    spark: SparkSession,
    path: str | list[str],
    infer_schema: bool = True,
    schema: str | None = None,
    **options,
) -> DataFrame:
    """Read CSV files that share a header, inferring column types unless ``infer_schema`` is false.

    Multiline mode limits each file to a single task, and Spark tolerates some malformed quoting.
    Use this for exploration. Loads use ``read_export``, which is strict and splits large files.
    """
    return spark.read.options(**(_DIALECT_OPTIONS | _STRICT_OPTIONS | options)).csv(
        path, schema=schema, inferSchema=infer_schema
    )


def read_export(
    spark: SparkSession,
    path: str,
    columns: Sequence[str],
    guess: SingleLineAssumption | None = None,
) -> DataFrame:
    """Read the given columns of an export as strings, converting empty cells to null.

    An export is a file or a directory of files. Their headers may differ in order, case, delimiter and
    extra columns, but a file missing any of ``columns`` raises before any row is read. Malformed quoting
    and records with the wrong number of cells also fail the job. Large files are read in parallel.
    """
    dfs = []
    for header_line, files in _group_files_by_header(spark, path).items():
        sep = max(_SEPARATORS, key=header_line.count)
        header = [
            name.lower() for name in next(csv.reader([header_line], delimiter=sep))
        ]
        if missing := [name for name in columns if name.lower() not in header]:
            raise ValueError(
                f"{files[0].path} lacks the required column(s) {', '.join(missing)}"
            )
        positional_schema = ", ".join(
            f"cell_{index} string" for index in range(len(header))
        )
        records = read_records(
            spark, [file.path for file in files], header_line, sep, guess
        )
        parsed = F.from_csv(
            "record",
            positional_schema,
            _DIALECT_OPTIONS | {"mode": "FAILFAST", "sep": sep},
        )
        cells_df = records.select(F.inline(F.array(parsed)))
        dfs.append(
            cells_df.select(
                *(
                    empty_to_null(f"cell_{header.index(name.lower())}")
                    for name in columns
                )
            )
        )
    return union_by_name(df.toDF(*columns) for df in dfs)


def read_typed_export(
    spark: SparkSession,
    path: str,
    schema: str,
    headers: Sequence[str] | None = None,
    guess: SingleLineAssumption | None = None,
) -> DataFrame:
    """Read an export and cast it to ``schema``. The source ``headers`` default to the schema's field names.

    A value that cannot be cast fails the job. Timestamps must include seconds and either ``Z`` or a UTC offset.
    """
    target_schema = StructType.fromDDL(schema)
    raw_df = read_export(spark, path, headers or target_schema.names, guess).toDF(
        *target_schema.names
    )
    return raw_df.withColumns(
        {
            field.name: _cast_column(field)
            for field in target_schema
            if field.dataType != StringType()
        }
    )


def write_export(df: DataFrame, output_dir: str) -> None:
    """Write a new export that round-trips through ``read_typed_export``."""
    timestamp_options = {
        "timeZone": "UTC",
        "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    }
    df.write.options(**_DIALECT_OPTIONS, **timestamp_options, quoteAll=True).csv(
        output_dir
    )


def _cast_column(field: StructField) -> Column:
    text = F.col(field.name)
    data_type = field.dataType
    if isinstance(data_type, DateType):
        value = real_day(text)
    elif isinstance(data_type, TimestampType):
        value = instant(F.replace(text, F.lit(" "), F.lit("T")))
    elif isinstance(data_type, DecimalType):
        fits_scale = full_match(
            text, rf"[+-]?[0-9]*(\.[0-9]{{0,{data_type.scale}}}0*)?"
        )
        value = F.when(fits_scale, text.try_cast(data_type))
    else:
        value = text.try_cast(data_type)
    return require_parsed(
        value,
        text,
        f"Column {field.name} holds a value that is not a {data_type.simpleString()}",
    )


def _group_files_by_header(spark: SparkSession, path: str) -> dict[str, list[DataFile]]:
    fs = FileSystem(spark, path)
    files = [file for file in fs.data_files(path) if file.size]
    if not files:
        raise ValueError(f"The export at {path} has no header")
    files_by_header: dict[str, list[DataFile]] = {}
    with ThreadPoolExecutor(_HEADER_READERS) as pool:
        for file, header_line in zip(
            files, pool.map(fs.first_line, (file.path for file in files)), strict=True
        ):
            files_by_header.setdefault(header_line, []).append(file)
    return files_by_header
