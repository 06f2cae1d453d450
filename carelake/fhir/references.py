"""Referential integrity checks for FHIR resources."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from carelake.fhir.bundles import explode_entries, read_bundle_table
from carelake.functions.json import json_string
from carelake.functions.text import empty_to_null

REFERENCE_FIELDS = (
    "subject",
    "patient",
    "encounter",
    "serviceProvider",
    "medicationReference",
)


def check_reference_integrity(bundles: DataFrame) -> DataFrame:
    """Count same-bundle, cross-bundle and dangling references per resource type and field.

    A resource can be referenced as ``urn:uuid:ID`` or ``Type/ID``. References and their targets are
    pre-aggregated by reference string, first per bundle and then overall. Each window partition then holds
    one row per resource type and field, plus one for the target, which avoids skew from hot keys such as
    the placeholder patient.
    """
    fields_ddl = ", ".join(
        f"{field}: struct<reference: string>" for field in REFERENCE_FIELDS
    )
    resource_id = empty_to_null("resource.id")
    target_keys = [
        F.concat(F.lit("urn:uuid:"), resource_id),
        F.concat("own_type", F.lit("/"), resource_id),
    ]
    targets_and_references = F.array(
        *(
            _build_reference_struct(target_key, F.lit(None), None)
            for target_key in target_keys
        ),
        *(
            _build_reference_struct(
                F.col(f"resource.{field}.reference"), F.col("own_type"), field
            )
            for field in REFERENCE_FIELDS
        ),
    )
    is_target = F.isnull("field")
    is_dangling = ~F.col("answered")
    return (
        explode_entries(
            bundles, f"struct<resourceType: variant, id: string, {fields_ddl}>"
        )
        .withColumn("own_type", json_string("resource.resourceType"))
        .select(
            "bundle_id",
            F.inline(F.when(F.isnotnull("own_type"), targets_and_references)),
        )
        .where(F.isnotnull("text"))
        .repartition("text", "bundle_id")
        .groupBy("text", "bundle_id", "resource_type", "field")
        .count()
        .withColumn(
            "answered",
            F.bool_or(is_target).over(Window.partitionBy("text", "bundle_id")),
        )
        .groupBy("text", "resource_type", "field")
        .agg(
            F.sum("count").alias("total"),
            F.sum(F.expr("if(answered, count, 0)")).alias("same_bundle"),
        )
        .withColumn("answered", F.bool_or(is_target).over(Window.partitionBy("text")))
        .where(~is_target)
        .groupBy("resource_type", "field")
        .agg(
            F.sum("total").alias("total"),
            F.sum("same_bundle").alias("same_bundle"),
            F.sum(F.expr("if(answered, total - same_bundle, 0)")).alias("other_bundle"),
            F.sum(F.expr("if(answered, 0, total)")).alias("dangling"),
            F.count_if(is_dangling).alias("missing_targets"),
        )
    )


def fhir_reference_integrity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each reference resolves to a resource, in the same bundle or in any other."""
    return check_reference_integrity(read_bundle_table(spark, data_dir))


def _build_reference_struct(
    text: Column, resource_type: Column, field: str | None
) -> Column:
    return F.struct(
        text.alias("text"),
        resource_type.alias("resource_type"),
        F.lit(field).alias("field"),
    )
