"""Read, audit and backfill delivered patient files, which may have differing headers and malformed data."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from carelake.functions.dates import real_day
from carelake.functions.text import full_match, is_non_empty
from carelake.ingest.patients import (
    EXPORT_HEADERS,
    REQUIRED_HEADERS,
    normalize_patients,
)
from carelake.operators.frames import union_by_name
from carelake.operators.skew import lookup_join
from carelake.sources.csv_documents import cell, cells_of, explode_records, split_files
from carelake.sources.lake import publish_all
from carelake.sources.tables import read_documents
from carelake.workspace import cached, checkpoint_with_count, new_scratch_path

_INTEGER_PATTERN = r"-?(0|[1-9][0-9]{0,17})"


def _missing_headers() -> Column:
    required = F.lit(list(REQUIRED_HEADERS.values()))
    return F.filter(required, lambda name: ~F.array_contains("header", F.upper(name)))


def _has_invalid_birth_date(cells: Column | str) -> Column:
    birth_date = cell(REQUIRED_HEADERS["birthdate"], cells)
    return birth_date.isNotNull() & real_day(birth_date).isNull()


def _unreadable_reason() -> Column:
    return F.when(F.col("broken_quoting"), "broken_quoting").when(
        F.isnull("header"), "empty"
    )


def validate_files(files: DataFrame) -> DataFrame:
    """Return the ``split_files`` output with a file-level ``status``: ``ok`` or the first failed check."""
    status = (
        _unreadable_reason()
        .when(F.size(_missing_headers()) > 0, "missing_column")
        .when(
            F.exists("_cells", lambda cells: F.size(cells) != F.size("header")),
            "cell_count",
        )
        .when(F.exists("_cells", _has_invalid_birth_date), "bad_date")
        .otherwise("ok")
    )
    parsed_df = split_files(files).withColumn(
        "_cells", F.transform("records", cells_of)
    )
    return parsed_df.withColumn("status", status).drop("_cells")


def to_lake_rows(records: DataFrame, keep: list[str]) -> DataFrame:
    """Project ``explode_records`` output to the five lake columns, followed by the ``keep`` columns."""
    raw_df = records.select(
        *keep, *(cell(header).alias(name) for name, header in REQUIRED_HEADERS.items())
    )
    return normalize_patients(raw_df, keep=keep)


def scan_files(files: DataFrame) -> DataFrame:
    """Return records whose cell count matches their file's header, mapped to the export columns by name."""
    export_cols = (cell(header).alias(name) for name, header in EXPORT_HEADERS.items())
    return (
        explode_records(split_files(files))
        .where("fit")
        .select("file_id", "record_no", *export_cols)
    )


def csv_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all delivered patient files into one table of raw strings, aligning their differing headers."""
    return scan_files(read_documents(spark, data_dir, "patient_files"))


def profile_schema_drift(files: DataFrame) -> DataFrame:
    """Return the file count and first and last arrival times per column name and inferred type.

    The inferred type is the narrowest that fits all of a column's non-empty cells. Values with leading
    zeros are treated as strings, since a numeric type would drop the zeros.
    """
    non_empty_values = F.col("filled")
    inferred_type = (
        F.when(F.size(non_empty_values) == 0, "empty")
        .when(
            F.forall(non_empty_values, lambda text: full_match(text, "(?i)true|false")),
            "boolean",
        )
        .when(
            F.forall(non_empty_values, lambda text: full_match(text, _INTEGER_PATTERN)),
            "bigint",
        )
        .when(
            F.forall(
                non_empty_values,
                lambda text: full_match(text, rf"{_INTEGER_PATTERN}(\.[0-9]+)?"),
            ),
            "double",
        )
        .when(
            F.forall(non_empty_values, lambda text: real_day(text).isNotNull()), "date"
        )
        .otherwise("string")
    )

    def extract_column_values(name: Column, position: Column) -> Column:
        values = F.array_remove(F.transform("rows", lambda cells: cells[position]), "")
        is_first = F.array_position("header", name) == position + 1
        return F.struct(
            name.alias("column_name"),
            is_first.alias("is_first"),
            values.alias("filled"),
        )

    well_formed_rows = F.filter(
        F.transform("records", cells_of),
        lambda cells: F.size(cells) == F.size("header"),
    )
    return (
        split_files(files)
        .select(
            "arrived_at", "header", F.explode(F.array(well_formed_rows)).alias("rows")
        )
        .select("arrived_at", F.inline(F.transform("header", extract_column_values)))
        .where("is_first")
        .groupBy("column_name", inferred_type.alias("inferred_type"))
        .agg(
            F.count("*").alias("files"),
            F.min("arrived_at").alias("first_arrival"),
            F.max("arrived_at").alias("last_arrival"),
        )
    )


def csv_schema_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each delivered file's schema and report schema drift across deliveries."""
    return profile_schema_drift(read_documents(spark, data_dir, "patient_files"))


def audit_files(files: DataFrame) -> DataFrame:
    """Each file's status, record count and missing columns, and the earlier file that it is a copy of."""
    hashed_df = files.withColumn(
        "digest", F.when(is_non_empty("csv_text"), F.sha2("csv_text", 256))
    )
    validated_df = validate_files(hashed_df).select(
        "file_id",
        "status",
        F.array_size("records").cast("bigint").alias("records"),
        F.when(
            F.col("status") == "missing_column", F.array_join(_missing_headers(), ",")
        ).alias("missing_columns"),
        "digest",
    )
    audit_df, file_count = checkpoint_with_count(validated_df)
    originals = audit_df.groupBy("digest").agg(
        F.min("file_id").alias("original"), F.count("*").alias("copies")
    )
    return (
        lookup_join(
            audit_df, originals.where("copies > 1"), ["digest"], size=file_count
        )
        .withColumn("copy_of", F.nullif("original", "file_id"))
        .drop(*originals.columns)
    )


def landing_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each delivered file's validation status and whether it duplicates an earlier delivery."""
    return audit_files(read_documents(spark, data_dir, "patient_files"))


def backfill(files: DataFrame, lake_dir: str) -> DataFrame:
    """Load valid records, quarantine invalid ones and return every record's ``outcome``.

    Reruns are idempotent because three tables under ``lake_dir`` are overwritten: ``patients``,
    ``quarantined_records`` (each record's header, cells and rejection reason) and ``unreadable_files``.
    """
    key_cols = ["file_id", "record_no"]
    outcome = (
        F.when(F.col("lacks_column"), "missing_column")
        .when(~F.col("fit"), "cell_count")
        .when(_has_invalid_birth_date("cells"), "bad_date")
        .otherwise("loaded")
    )
    with cached(
        split_files(files).withColumn("lacks_column", F.size(_missing_headers()) > 0)
    ) as parsed_df:
        records = explode_records(parsed_df).withColumn("outcome", outcome)
        outputs = {
            "patients": to_lake_rows(records.where("outcome = 'loaded'"), key_cols),
            "quarantined_records": records.where("outcome <> 'loaded'").select(
                *key_cols, "outcome", "header", "cells"
            ),
            "unreadable_files": parsed_df.where(F.isnull("header")).select(
                "file_id",
                "file_name",
                "arrived_at",
                _unreadable_reason().alias("reason"),
            ),
        }
        loaded, quarantined, _ = publish_all(outputs, lake_dir).values()
    return union_by_name(
        [
            quarantined.select(*key_cols, "outcome"),
            loaded.withColumn("outcome", F.lit("loaded")),
        ]
    )


def ingest_with_quarantine(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Backfill all delivered files, quarantining invalid records instead of failing on the first error."""
    return backfill(
        read_documents(spark, data_dir, "patient_files"),
        lake_dir or new_scratch_path(spark, "backfill"),
    )
