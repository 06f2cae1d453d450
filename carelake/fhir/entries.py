"""Jobs that process bundle entries of any resource type."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carelake.fhir.bundles import (
    ENTRY_KEY,
    RAW_JSON,
    resource_type_partition,
    explode_entries,
    parse_bundles,
    read_bundle_table,
    register_resources_function,
    build_resource_schema,
    resources,
    extract_resources,
)
from carelake.functions.json import extract_json, extract_json_text
from carelake.functions.text import empty_to_null
from carelake.sources.lake import LakeTable
from carelake.workspace import new_scratch_path


def route_bundles(bundles: DataFrame, target: str) -> LakeTable:
    """Write every document unchanged, with a ``route`` of ``accepted`` or ``quarantined`` and any failure ``reason``.

    Both routes are partitions of one table and are published together, so each bundle lands in exactly one.
    """
    routed = parse_bundles(bundles).select(
        *bundles.columns,
        F.col("defect").alias("reason"),
        F.when(F.isnull("defect"), "accepted").otherwise("quarantined").alias("route"),
    )
    return LakeTable(bundles.sparkSession, target, partition_by="route").replace(routed)


def bundle_quarantine(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Validate the raw bundles and return those quarantined for producing no rows, with the reason."""
    routed = route_bundles(
        read_bundle_table(spark, data_dir),
        target or new_scratch_path(spark, "screened_bundles"),
    )
    size_bytes = F.coalesce(F.octet_length(RAW_JSON), F.lit(0)).cast("bigint")
    return routed.read(partitions=["quarantined"]).select(
        "bundle_id", "sender", "received_at", "reason", size_bytes.alias("size_bytes")
    )


def split_by_type(bundles: DataFrame, target: str) -> LakeTable:
    """Overwrite the table at ``target`` with every entry's full resource, partitioned by resource type.

    The staging models accept this table as input in place of the bundles.
    """
    entries = explode_entries(bundles).select(
        "*",
        empty_to_null(extract_json_text("resource", "$.resourceType")).alias(
            "resource_type"
        ),
        extract_json_text("resource", "$.id").alias("resource_id"),
    )
    table = LakeTable(bundles.sparkSession, target, partition_by="data_set")
    return table.replace(
        entries.withColumn("data_set", resource_type_partition("resource_type"))
    )


def fhir_split_by_type(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Split the bundles into one dataset per resource type and return summary counts for each type."""
    entries = split_by_type(
        read_bundle_table(spark, data_dir),
        target or new_scratch_path(spark, "resources"),
    ).read()
    return entries.groupBy("resource_type").agg(
        F.count("*").alias("entries"),
        F.count_distinct("bundle_id").alias("bundles"),
        F.count_distinct("resource_id").alias("distinct_ids"),
        F.count_if(F.isnull("resource_id")).alias("null_ids"),
    )


def fhir_resources(
    spark: SparkSession,
    data_dir: str,
    resource_types: Sequence[str] = ("Encounter", "Organization", "Pat'ient"),
) -> DataFrame:
    """Return all resources of the requested types as JSON strings. Quotes in type names are matched literally.

    Also registers the same operation as the SQL table function ``fhir_resources``.
    """
    register_resources_function(spark)
    resources_df = resources(
        read_bundle_table(spark, data_dir), RAW_JSON, *resource_types
    )
    content = F.to_json("resource_content").alias("resource_content")
    return resources_df.select(*ENTRY_KEY, "resource_type", "resource_id", content)


def entry_unnest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per bundle entry, including entries without a resource."""
    entries = explode_entries(
        read_bundle_table(spark, data_dir), build_resource_schema()
    )
    return entries.selectExpr(
        *ENTRY_KEY, "fullUrl AS full_url", "resource.resourceType AS resource_type"
    )


def resource_type_filter(
    spark: SparkSession, data_dir: str, resource_type: str = "Patient"
) -> DataFrame:
    """Return the key and full URL of each entry whose type exactly matches ``resource_type``."""
    entries = extract_resources(read_bundle_table(spark, data_dir), resource_type, "")
    return entries.selectExpr(*ENTRY_KEY, "fullUrl AS full_url")


def resource_projection(
    spark: SparkSession, data_dir: str, resource_type: str = "Observation"
) -> DataFrame:
    """Return the id, status and top-level field count of each resource of the given type."""
    resources_df = resources(
        read_bundle_table(spark, data_dir), RAW_JSON, resource_type
    )
    return resources_df.select(
        *ENTRY_KEY,
        "resource_id",
        extract_json_text("resource_content", "$.status").alias("status"),
        F.size(
            F.try_variant_get("resource_content", "$", "map<string, boolean>")
        ).alias("fields"),
    )


def patient_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the first address of each Patient resource as a JSON subtree and flatten it into columns."""
    patients = resources(read_bundle_table(spark, data_dir), RAW_JSON, "Patient")
    paths = {
        "line": "$.line[0]",
        "city": "$.city",
        "state_code": "$.state",
        "zip": "$.postalCode",
    }
    return patients.withColumn(
        "address", extract_json("resource_content", "$.address[0]")
    ).select(
        *ENTRY_KEY,
        F.col("resource_id").alias("patient_id"),
        *(
            extract_json_text("address", path).alias(name)
            for name, path in paths.items()
        ),
    )


def patient_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the version metadata and active flag of each Patient resource as strings."""
    patients = resources(read_bundle_table(spark, data_dir), RAW_JSON, "Patient")
    paths = {
        "version_id": "$.meta.versionId",
        "last_updated": "$.meta.lastUpdated",
        "active": "$.active",
    }
    return patients.select(
        *ENTRY_KEY,
        F.col("resource_id").alias("patient_id"),
        *(
            extract_json_text("resource_content", path).alias(name)
            for name, path in paths.items()
        ),
    )
