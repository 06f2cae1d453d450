"""FHIR Bulk Data export: NDJSON with one resource per line, partitioned by resource type."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from carelake.fhir.bundles import (
    ENTRY_KEY,
    RAW_JSON,
    RESOURCE_TYPE_PATTERN,
    explode_entries,
    read_bundle_table,
    build_resource_schema,
)
from carelake.functions.dates import instant
from carelake.functions.json import extract_json_text
from carelake.functions.text import full_match
from carelake.operators.frames import first_per_key
from carelake.sources.lake import LakeTable, write_lake
from carelake.sources.plain_table import PlainTable
from carelake.workspace import new_scratch_path, stored

# Anchored at the end of the previous match. Group 1 captures non-numeric text, including entire string literals;
# group 2 captures the next numeric value.
_NEXT_NUMBER_PATTERN = (
    r'\G((?:"(?:[^"\\]++|\\.)*+"|[^"0-9-]++)*+)'
    r"(-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?(?:[eE][+-]?[0-9]++)?)(?=\s*+[,\]}])"
)


def to_ndjson_lines(bundles: DataFrame) -> DataFrame:
    """Serialize each entry's resource to a JSON line in ``value``, with a ``reason`` if it cannot be exported.

    Decimal precision is significant in FHIR (7.10 differs from 7.1), so numbers are wrapped in marker-prefixed
    strings to preserve their digits through Spark's parser.
    """
    number_marker = uuid.uuid4().hex

    def extract_unmarked_text(path: str) -> Column:
        return F.replace(extract_json_text("resource", path), F.lit(number_marker))

    marked_df = bundles.withColumn(
        RAW_JSON,
        F.regexp_replace(RAW_JSON, _NEXT_NUMBER_PATTERN, f'$1"{number_marker}$2"'),
    )
    reject_reason = F.when(
        ~full_match(F.coalesce("resource_type", F.lit("")), RESOURCE_TYPE_PATTERN),
        "no_type",
    )
    return (
        explode_entries(marked_df)
        .select(
            *ENTRY_KEY,
            "received_at",
            extract_unmarked_text("$.resourceType").alias("resource_type"),
            extract_unmarked_text("$.id").alias("id"),
            instant(extract_json_text("resource", "$.meta.lastUpdated")).alias(
                "updated_at"
            ),
            F.regexp_replace(
                F.to_json("resource"), f'"{number_marker}([^"]*)"', "$1"
            ).alias("value"),
        )
        .withColumn(
            "reason", reject_reason.when(F.coalesce("id", F.lit("")) == "", "no_id")
        )
    )


def export_resources(bundles: DataFrame, target: str) -> PlainTable | LakeTable:
    """Overwrite ``<target>/resources`` with each resource's latest version and ``set_aside`` with rejected rows.

    Versions are ranked by ``meta.lastUpdated``, ``received_at`` and ``bundle_id`` descending, then by lowest entry
    index. Every resource is either exported, superseded or rejected. The output is a plain folder unless a
    versioned table already exists at that location.
    """
    lines_df = stored(to_ndjson_lines(bundles))
    write_lake(
        lines_df.where("reason IS NOT NULL").select(*ENTRY_KEY, "reason", "value"),
        f"{target}/set_aside",
    )
    latest_first = [
        *map(F.desc, ("updated_at", "received_at", "bundle_id")),
        "entry_index",
    ]
    latest_df = first_per_key(
        lines_df.where("reason IS NULL"), ["resource_type", "id"], latest_first
    )
    spark = bundles.sparkSession
    location = f"{target}/resources"
    table_cls = LakeTable if LakeTable(spark, location).exists() else PlainTable
    export_table = table_cls(
        spark, location, file_format="text", partition_by="resource_type"
    )
    return export_table.replace(latest_df.select("value", "resource_type"))


def ndjson_to_bundles(lines_df: DataFrame) -> DataFrame:
    """Wrap each NDJSON line, as read by ``spark.read.text``, in a single-entry bundle for the staging models."""
    bundle_json = F.concat(F.lit('{"entry":[{"resource":'), "value", F.lit("}]}"))
    return lines_df.select(
        F.xxhash64("value").alias("bundle_id"), bundle_json.alias(RAW_JSON)
    )


def fhir_bulk_export(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Export the latest version of each resource as NDJSON by type, then read it back and return an index."""
    lines_df = export_resources(
        read_bundle_table(spark, data_dir),
        target or new_scratch_path(spark, "bulk_export"),
    ).read()
    return explode_entries(
        ndjson_to_bundles(lines_df),
        build_resource_schema("meta: struct<lastUpdated: string>"),
    ).selectExpr(
        "resource.resourceType AS resource_type",
        "resource.id AS resource_id",
        "resource.meta.lastUpdated AS last_updated",
    )
