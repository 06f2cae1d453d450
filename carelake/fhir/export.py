"""Export the patient and encounter tables as FHIR bundles."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from carelake.fhir.bundles import RAW_JSON
from carelake.functions.text import empty_to_null, is_non_empty
from carelake.operators.frames import union_by_name
from carelake.operators.ordered import OrderedGroups, nearest_non_null, total
from carelake.sources.lake import LakeTable
from carelake.sources.tables import read_tables
from carelake.workspace import checkpoint, new_scratch_path

ENCOUNTERS_PER_PAGE = 1_000
_JSON_OPTIONS = {
    "ignoreNullFields": "true",
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss'Z'",
}


def build_bundle_pages(
    patients: DataFrame, encounters: DataFrame, page_size: int = ENCOUNTERS_PER_PAGE
) -> DataFrame:
    """Build one bundle per patient and page: the Patient, then up to ``page_size`` encounters ordered by id.

    Pagination bounds the size of every document and aggregation group. The patient row sorts before its
    encounters, so a single pass numbers the encounters and forward-fills the Patient entry without a join.
    """
    demographics = [
        F.min(empty_to_null(name)).alias(name)
        for name in ("birthdate", "last_name", "first_name")
    ]
    patient_df = (
        patients.where(is_non_empty("id"))
        .groupBy(F.col("id").alias("patient_id"))
        .agg(*demographics)
        .select("patient_id", _build_patient_entry().alias("person"))
    )
    visits = encounters.where(is_non_empty("patient")).selectExpr(
        "patient AS patient_id", "id", "start_time"
    )
    numbered = OrderedGroups(visits, ["patient_id"], ["id"]).before(
        union_by_name([patient_df, visits.distinct()]),
        earlier=total(F.isnotnull("id").cast("int")),
        owner=nearest_non_null("person"),
    )
    pages = (
        numbered.withColumn("person", F.coalesce("person", "owner"))
        .where(F.isnotnull("person"))
        .groupBy(
            "patient_id",
            (F.floor(F.col("earlier") / page_size) + 1).cast("int").alias("page_no"),
            "person",
        )
        .agg(
            F.sort_array(
                F.collect_list(F.when(F.isnotnull("id"), F.struct("id", "start_time")))
            ).alias("visits")
        )
    )
    entries = F.concat_ws(",", "person", F.transform("visits", _build_encounter_entry))
    bundle_json = F.concat(
        F.lit('{"resourceType":"Bundle","type":"collection","entry":['),
        entries,
        F.lit("]}"),
    )
    return pages.select(
        "patient_id",
        "page_no",
        (F.size("visits") + 1).alias("entries"),
        bundle_json.alias(RAW_JSON),
    )


def fhir_bundle_export(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Write the patients and their encounters as newline-delimited JSON bundles and return the pages."""
    pages = checkpoint(
        build_bundle_pages(*read_tables(spark, data_dir, "patients", "encounters"))
    )
    LakeTable(
        spark, target or new_scratch_path(spark, "bundle_export"), file_format="text"
    ).replace(pages.select(RAW_JSON))
    return pages


def _build_patient_entry() -> Column:
    given = F.when(F.isnotnull("first_name"), F.array("first_name"))
    name = F.array(F.struct(F.col("last_name").alias("family"), given.alias("given")))
    return _entry(
        "Patient",
        F.col("patient_id").alias("id"),
        F.col("birthdate").alias("birthDate"),
        F.when(F.coalesce("last_name", "first_name").isNotNull(), name).alias("name"),
    )


def _build_encounter_entry(visit: Column) -> Column:
    start = visit["start_time"]
    return _entry(
        "Encounter",
        visit["id"].alias("id"),
        F.struct(F.concat(F.lit("Patient/"), "patient_id").alias("reference")).alias(
            "subject"
        ),
        F.when(start.isNotNull(), F.struct(start.alias("start"))).alias("period"),
    )


def _entry(resource_type: str, *fields: Column) -> Column:
    resource = F.struct(F.lit(resource_type).alias("resourceType"), *fields)
    return F.to_json(F.struct(resource.alias("resource")), _JSON_OPTIONS)
