"""Patient resources: the staging model, the latest record per patient and demographic details."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from carelake.fhir.bundles import (
    ENTRY_KEY,
    RAW_JSON,
    first,
    is_unreadable,
    filter_by_resource_type,
    parse_bundles,
    read_bundle_table,
    build_resource_schema,
    extract_resources,
    unnest_entries,
)
from carelake.functions.dates import instant, real_day
from carelake.functions.text import is_non_empty
from carelake.quality.checks import ColumnType, NotNull, Unique, enforce_checks
from carelake.sources.lake import Batch, LakeTable
from carelake.sources.plain_table import PlainTable
from carelake.workspace import cached, new_scratch_path

STAGING_NAME = "stg_fhir_patients"
STAGING_CHECKS = (
    Unique("patient_id"),
    NotNull("patient_id"),
    ColumnType("birth_date", "date"),
)

_NAMES = "name: array<struct<use: string, family: string, given: array<string>>>"
_STAGED_FIELDS = (
    f"birthDate: string, gender: string, meta: struct<lastUpdated: string>, {_NAMES}"
)
_DETAIL_FIELDS = f"""{_STAGED_FIELDS}, deceasedDateTime: string,
    extension: array<struct<url: string, extension: array<struct<valueString: string>>>>,
    identifier: array<struct<system: string, value: string>>,
    address: array<struct<city: string, postalCode: string>>"""


def staged_patients(
    bundles: DataFrame, typed: bool = False, keep: Sequence[str] = ()
) -> DataFrame:
    """Return the ``keep`` columns followed by five staging columns for each Patient resource, without deduplicating.

    ``birth_date`` is the raw string or, if ``typed``, a date that is null unless the string is a valid calendar date.
    """
    return _select_staging_columns(
        extract_resources(bundles, "Patient", _STAGED_FIELDS), typed, keep
    )


def _select_staging_columns(
    patients: DataFrame, typed: bool, keep: Sequence[str]
) -> DataFrame:
    birth_date = F.col("resource.birthDate")
    name = first("resource.name")
    return patients.select(
        *keep,
        F.col("resource.id").alias("patient_id"),
        (real_day(birth_date) if typed else birth_date).alias("birth_date"),
        name["family"].alias("last_name"),
        first(name["given"]).alias("first_name"),
        "resource.gender",
    )


@contextmanager
def staging(
    bundles: DataFrame,
    quarantine: str,
    typed: bool = False,
    keep: Sequence[str] = (),
    batch: Batch | None = None,
) -> Iterator[DataFrame]:
    """Write unparseable documents unchanged to the ``quarantine`` table, then yield the ``staged_patients`` rows.

    The quarantine table is appended to if ``batch`` is given and overwritten otherwise. Both outputs share
    a single parse, from which only the Patient entries and the malformed JSON are cached.
    """
    # Null out other entries instead of removing them, to preserve each patient's entry index.
    patients = F.transform(
        "entry_list",
        lambda entry: F.when(entry["resource"]["resourceType"] == "Patient", entry),
    )
    parsed = parse_bundles(bundles, build_resource_schema(_STAGED_FIELDS)).withColumns(
        {"entry_list": patients, RAW_JSON: F.when(is_unreadable(), F.col(RAW_JSON))}
    )
    with cached(parsed):
        unreadable = parsed.where(F.isnotnull(RAW_JSON)).select(
            *bundles.columns, F.col("defect").alias("reason")
        )
        quarantine_table = LakeTable(bundles.sparkSession, quarantine)
        (quarantine_table.append if batch else quarantine_table.replace)(
            unreadable, batch
        )
        yield _select_staging_columns(
            filter_by_resource_type(unnest_entries(parsed), "Patient"), typed, keep
        )


def publish_staged_patients(
    bundles: DataFrame, lake: str, typed: bool = False
) -> PlainTable:
    """Replace ``stg_fhir_patients`` and ``unreadable_bundles`` under ``lake``, and return the former."""
    with staging(bundles, f"{lake}/unreadable_bundles", typed) as patients:
        return PlainTable(bundles.sparkSession, f"{lake}/{STAGING_NAME}").replace(
            patients
        )


def build_staging_model(bundles: DataFrame, lake: str) -> DataFrame:
    """Publish the typed staging model under ``lake`` and in the catalog, so later sessions see its latest build."""
    table = publish_staged_patients(bundles, lake, typed=True)
    table.register(STAGING_NAME)
    return table.read()


def fhir_patients(
    spark: SparkSession, data_dir: str, lake: str | None = None
) -> DataFrame:
    """Flatten the bundles into the patient staging table, quarantining unparseable documents."""
    return publish_staged_patients(
        read_bundle_table(spark, data_dir), lake or new_scratch_path(spark, "staging")
    ).read()


def register_staging_view(bundles: DataFrame, name: str = STAGING_NAME) -> None:
    """Create or replace a temporary view of the typed staging model."""
    staged_patients(bundles, typed=True).createOrReplaceTempView(name)


def staging_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the typed staging model as a temporary view and query it with Spark SQL."""
    register_staging_view(read_bundle_table(spark, data_dir))
    return spark.sql(f"SELECT * FROM {STAGING_NAME}")


def primary_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each Patient resource's first listed name and its ``use``. Staging selects the name by position only."""
    patients = staged_patients(
        read_bundle_table(spark, data_dir), keep=[*ENTRY_KEY, "resource.name"]
    )
    return patients.select(
        *ENTRY_KEY, "last_name", "first_name", first("name")["use"].alias("name_use")
    )


def publish_current_patients(bundles: DataFrame, lake: str) -> PlainTable:
    """Overwrite ``current_patients`` under ``lake`` with the latest resource per id, if the quality checks pass.

    Versions are ordered by the sender's ``meta.lastUpdated``, so a late-arriving old version never replaces
    a newer one. Ties are broken by arrival time, bundle id and then lowest entry index. Resources without
    an id are written to ``patients_without_id``.
    """
    spark = bundles.sparkSession
    versions = staged_patients(
        bundles,
        typed=True,
        keep=[*ENTRY_KEY, "received_at", "resource.meta.lastUpdated"],
    )
    sort_key = F.struct(
        instant("lastUpdated"), "received_at", "bundle_id", -F.col("entry_index")
    )
    attributes = F.struct(
        "birth_date", "last_name", "first_name", "gender", "bundle_id"
    )
    with cached(versions):
        PlainTable(spark, f"{lake}/patients_without_id").replace(
            versions.where("coalesce(patient_id, '') = ''")
        )
        current = (
            versions.where(is_non_empty("patient_id"))
            .groupBy("patient_id")
            .agg(
                F.max_by(attributes, sort_key).alias("newest"),
                F.count("*").alias("copies"),
            )
            .select("patient_id", "newest.*", "copies")
        )
        table = PlainTable(spark, f"{lake}/current_patients")
        return table.replace(
            current, audit=lambda df: enforce_checks(df, STAGING_CHECKS)
        )


def fhir_current_patients(
    spark: SparkSession, data_dir: str, lake: str | None = None
) -> DataFrame:
    """Deduplicate resent and updated Patient resources, returning the latest record for each patient."""
    return publish_current_patients(
        read_bundle_table(spark, data_dir), lake or new_scratch_path(spark, "staging")
    ).read()


def labelled_details(bundles: DataFrame) -> DataFrame:
    """Return each Patient ``resource`` with details looked up by ``use``, ``url`` or ``system`` instead of position."""

    def find_first(field: str, predicate: Callable[[Column], Column]) -> Column:
        return first(F.filter(f"resource.{field}", predicate))

    def get_extension_value(suffix: str) -> Column:
        extension = find_first(
            "extension", lambda item: item["url"].endswith(f"/{suffix}")
        )
        return first(extension["extension"])["valueString"]

    def get_identifier_value(suffix: str) -> Column:
        return find_first(
            "identifier", lambda item: item["system"].endswith(f"/{suffix}")
        )["value"]

    official_name = F.coalesce(
        find_first("name", lambda name: name["use"] == "official"),
        first("resource.name"),
    )
    given_names = F.array_compact("official.given")
    address = first("resource.address")
    return (
        extract_resources(bundles, "Patient", _DETAIL_FIELDS)
        .withColumn("official", official_name)
        .select(
            *ENTRY_KEY,
            F.col("resource.id").alias("patient_id"),
            F.col("official.family").alias("last_name"),
            F.when(F.size(given_names) > 0, F.array_join(given_names, " ")).alias(
                "given_names"
            ),
            *(
                get_extension_value(suffix).alias(suffix)
                for suffix in ("race", "ethnicity")
            ),
            *(
                get_identifier_value(suffix).alias(suffix)
                for suffix in ("ssn", "drivers", "passport")
            ),
            address["city"].alias("city"),
            address["postalCode"].alias("zip"),
            F.isnotnull("resource.deceasedDateTime").alias("deceased"),
            "resource",
        )
    )


def fhir_patient_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the official name, race, ethnicity, identifiers and address of each Patient resource."""
    return labelled_details(read_bundle_table(spark, data_dir)).drop("resource")
