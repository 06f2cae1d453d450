"""Rule-based identity resolution using shared identity documents, 'replaced-by' links and fuzzy name matching."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carelake.fhir.bundles import (
    read_bundle_table,
    extract_reference_id,
    extract_resources,
)
from carelake.functions.dates import real_day
from carelake.functions.text import full_name, is_non_empty
from carelake.operators.frames import known
from carelake.operators.graph import connected_components, resolve_chains
from carelake.operators.similarity import find_similar_texts
from carelake.operators.skew import lookup_join
from carelake.sources.tables import read_table
from carelake.workspace import checkpoint

ID_DOCUMENT_COLUMNS = ["ssn", "drivers", "passport"]

# Placeholders entered at registration when the value is unknown.
UNKNOWN_SSN = "999-000-000000"
UNKNOWN_BIRTHDATE = "1900-01-01"


def build_document_edges(records: DataFrame, id_col: str) -> DataFrame:
    """Build edges ``(a, b)`` from the smallest ID with each identity document to the other IDs that share it.

    This star topology yields the same connected components as linking all pairs, with only one edge per ID.
    """
    documents = records.unpivot(
        id_col, ID_DOCUMENT_COLUMNS, "document", "number"
    ).where(
        is_non_empty("number")
        & ((F.col("document") != "ssn") | (F.col("number") != UNKNOWN_SSN))
    )
    document_stats = documents.groupBy("document", "number").agg(
        F.min(id_col).alias("a"), F.count("*").alias("holders")
    )
    shared_documents = lookup_join(
        documents, document_stats.where("holders > 1"), ["document", "number"], "inner"
    )
    return shared_documents.select("a", F.col(id_col).alias("b")).where("a <> b")


def master_index(patients: DataFrame) -> DataFrame:
    """Map each patient ID to the smallest ID in its cluster (``master_id``) and the cluster size (``registrations``)."""
    patients_with_id = patients.where(is_non_empty("id"))
    components = connected_components(build_document_edges(patients_with_id, "id"))
    component_stats = components.groupBy("component").agg(
        F.min("node").alias("smallest"), F.count("*").alias("size")
    )
    return (
        patients_with_id.selectExpr("id AS node")
        .distinct()
        .join(lookup_join(components, component_stats, ["component"]), "node", "left")
        .selectExpr(
            "node AS patient_id",
            "coalesce(smallest, node) AS master_id",
            "coalesce(size, 1) AS registrations",
        )
    )


def patient_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster registrations that are linked, directly or transitively, by shared identity documents."""
    return master_index(read_table(spark, data_dir, "patients"))


def resolve_surviving_records(bundles: DataFrame) -> DataFrame:
    """Resolve each Patient ID's 'replaced-by' chain, following the smallest target ID when there are several."""
    patients = extract_resources(
        bundles,
        "Patient",
        "link: array<struct<type: string, other: struct<reference: string>>>",
    )
    target_ids = F.transform(
        "resource.link",
        lambda link: F.when(
            link["type"] == "replaced-by",
            extract_reference_id(link["other"]["reference"]),
        ),
    )
    records = checkpoint(
        patients.where(is_non_empty("resource.id"))
        .groupBy(F.col("resource.id").alias("node"))
        .agg(F.min(F.array_min(F.array_remove(target_ids, ""))).alias("successor"))
    )
    existing_ids = records.selectExpr("node AS last", "true AS on_record")
    chains = lookup_join(
        resolve_chains(known(records, "successor")), existing_ids, ["last"]
    )
    status = (
        F.when(F.isnull("successor"), "current")
        .when(F.isnull("last"), "loop")
        .when(F.col("on_record"), "replaced")
        .otherwise("dangling")
    )
    return records.join(chains, "node", "left").select(
        F.col("node").alias("patient_id"),
        status.alias("status"),
        F.expr("if(successor IS NULL, node, last) AS final_id"),
        F.expr("int(if(successor IS NULL, 0, hops)) AS hops"),
    )


def patient_link_resolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve Patient links to the surviving record, flagging cycles and dangling references."""
    return resolve_surviving_records(read_bundle_table(spark, data_dir))


def find_probable_duplicates(patients: DataFrame) -> DataFrame:
    """Return ID pairs with the same valid birth date and zip, and names within a case-insensitive edit distance of 2."""
    eligible_patients = (
        patients.where(
            "id <> '' AND first_name <> '' AND last_name <> '' AND zip <> ''"
        )
        .where(
            real_day("birthdate").isNotNull()
            & (F.col("birthdate") != UNKNOWN_BIRTHDATE)
        )
        .withColumn(
            "name",
            full_name(F.lower(F.trim("first_name")), F.lower(F.trim("last_name"))),
        )
    )
    return find_similar_texts(
        eligible_patients, ["birthdate", "zip"], "name", "id"
    ).toDF("id_a", "id_b", "distance")


def fuzzy_duplicate_patients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of probable duplicate registrations using fuzzy name matching."""
    return find_probable_duplicates(read_table(spark, data_dir, "patients"))
