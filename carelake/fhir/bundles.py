"""Parse raw bundle documents and explode them into one row per entry.

No single struct fits all resource types (``name`` is an array for a Patient and a string for an
Organization), so each document is parsed once into a variant. Each model then declares the schema it
needs as a Spark type, and values that do not match the schema are read as null.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from carelake.functions.json import extract_json_text
from carelake.functions.text import ColumnOrName, column, full_match
from carelake.sources.tables import read_documents

RAW_JSON = "raw_json_data"
ENTRY_KEY = ("bundle_id", "entry_index")

# Matches well-formed resource type names, which are also safe as folder names.
RESOURCE_TYPE_PATTERN = "[A-Z][A-Za-z]{0,63}"

# Spark's parser ignores trailing content after the first JSON value. Parsing "[document,hash]"
# and checking that the second element is the hash verifies that the document is exactly one value.
_WITH_CHECKSUM_SQL = "concat('[', {text}, ',', xxhash64({text}), ']')"
# That parser also rejects long strings and deep nesting, so rejected documents fall back to one with relaxed limits.
# Building a variant is recursive, so depth is still capped. A third parser only checks validity, skipping the content.
MAX_NESTING = 2_500
_UNLIMITED = 2**31 - 1
_STRICT_JSON_OPTIONS = (
    "'allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false', "
    f"'maxStringLen', '{_UNLIMITED}', 'maxNumLen', '{_UNLIMITED}', 'maxNestingDepth'"
)
# Only a single JSON value is valid as both an object member and an array element.
_SKIPPED_FIELDS_WRAPPER_SQL = """concat('{{"member":', {text}, ',"element":[', {text}, '],"seal":', xxhash64({text}), '}}')"""
_PARSE_WITH_CHECKSUM_SQL = f"""coalesce(
    try_parse_json({_WITH_CHECKSUM_SQL}),
    get(from_json(concat('[', {_WITH_CHECKSUM_SQL}, ']'), 'array<variant>', map({_STRICT_JSON_OPTIONS}, '{MAX_NESTING}')), 0),
    if(from_json({_SKIPPED_FIELDS_WRAPPER_SQL}, 'seal bigint', map({_STRICT_JSON_OPTIONS}, '{_UNLIMITED}')).seal = xxhash64({{text}}),
        raise_error(concat('Bundle ', {{name}}, ' is valid JSON, but too large or too deeply nested to be read')),
        NULL))"""
_DIGEST_LABEL_SQL = "concat('with SHA-256 ', sha2({text}, 256))"
_CHECKSUM_MATCHES_SQL = "try_variant_get(_sealed, '$[1]', 'bigint') <=> _seal"
_ENTRY_SCHEMA = "struct<fullUrl: string, resource: {shape}>"
_ENTRIES_SQL = f"if({_CHECKSUM_MATCHES_SQL}, try_variant_get(_sealed, '$[0].entry', 'array<{_ENTRY_SCHEMA}>'), NULL)"
_DEFECT_SQL = rf"""CASE
    WHEN NOT {_CHECKSUM_MATCHES_SQL} THEN if({{text}} RLIKE '[^ \t\r\n]', 'not_json', 'blank')
    WHEN size(try_variant_get(_sealed, '$[0].entry', 'array<boolean>')) > 0 THEN NULL
    WHEN try_variant_get(_sealed, '$[0]', 'struct<entry: boolean>') IS NULL THEN 'not_object'
    WHEN try_variant_get(_sealed, '$[0].entry', 'array<boolean>') IS NOT NULL THEN 'no_entries'
    WHEN try_variant_get(_sealed, '$[0].entry', 'string') IS NULL THEN 'no_entries'
    ELSE 'entry_not_array' END"""
_IS_UNREADABLE_SQL = (
    "{text} IS NOT NULL AND defect IS NOT NULL AND defect <> 'no_entries'"
)
_RAISE_UNREADABLE_SQL = "raise_error(concat('Unreadable bundle: ', defect))"


def read_bundle_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_documents(spark, data_dir, "fhir_bundles")


def parse_bundles(
    bundles: DataFrame, resource_schema: str = "variant", json_column: str = RAW_JSON
) -> DataFrame:
    """Parse each document and add ``entry_list`` (``fullUrl`` and ``resource``) and ``defect`` columns.

    ``defect`` is null for a JSON object with a non-empty ``entry`` array. Otherwise it is ``blank``,
    ``not_json``, ``not_object``, ``no_entries`` or ``entry_not_array``. Filtering on either column would
    repeat the parse through predicate pushdown, so explode, write or cache the result first.

    Valid JSON is never flagged as malformed. A document over 128 MiB when parsed, or nested deeper than
    ``MAX_NESTING``, fails the job with an error identifying the bundle. As a side effect, this enables
    ``spark.sql.variant.allowDuplicateKeys`` for the rest of the session.
    """
    _allow_duplicate_json_keys(bundles.sparkSession)
    quoted_column = f"`{json_column}`"
    label_expr = (
        "bundle_id"
        if "bundle_id" in bundles.columns
        else _DIGEST_LABEL_SQL.format(text=quoted_column)
    )
    parsed_df = bundles.selectExpr(
        "*",
        f"{_PARSE_WITH_CHECKSUM_SQL.format(text=quoted_column, name=label_expr)} AS _sealed",
        f"xxhash64({quoted_column}) AS _seal",
    )
    return parsed_df.selectExpr(
        "* EXCEPT (_sealed, _seal)",
        f"{_ENTRIES_SQL.format(shape=resource_schema)} AS entry_list",
        f"{_DEFECT_SQL.format(text=quoted_column)} AS defect",
    )


def is_unreadable(json_column: str = RAW_JSON) -> Column:
    """Return whether a parsed document is malformed. Null documents and bundles without entries are not."""
    return F.expr(_IS_UNREADABLE_SQL.format(text=f"`{json_column}`"))


def unnest_entries(parsed_df: DataFrame) -> DataFrame:
    """Explode ``entry_list`` into rows with a zero-based ``entry_index``, ``fullUrl`` and ``resource``."""
    # With a plain posexplode, Spark would infer a filter on the entries and parse each document three times.
    exploded_df = parsed_df.selectExpr(
        "* EXCEPT (entry_list)", "posexplode_outer(entry_list) AS (entry_index, _entry)"
    )
    return exploded_df.where("entry_index IS NOT NULL").selectExpr(
        "* EXCEPT (_entry)", "_entry.*"
    )


def explode_entries(
    bundles: DataFrame,
    resource_schema: str = "variant",
    json_column: str = RAW_JSON,
    strict: bool = False,
) -> DataFrame:
    """Return one row per entry with the bundle's other columns. Skip unreadable documents, or fail if ``strict``."""
    parsed_df = parse_bundles(bundles, resource_schema, json_column)
    if strict:
        validated_entries = F.when(
            is_unreadable(json_column), F.expr(_RAISE_UNREADABLE_SQL)
        ).otherwise(F.col("entry_list"))
        parsed_df = parsed_df.withColumn("entry_list", validated_entries)
    return unnest_entries(parsed_df.drop(json_column, "defect"))


def extract_resources(
    bundles: DataFrame, resource_type: str | list[str], fields: str
) -> DataFrame:
    """Return entries of the given resource types, with ``resource`` as a struct including ``id`` and ``fields``.

    Accepts either raw bundles or stored resources partitioned by type, which need no parsing.
    """
    resource_schema = build_resource_schema(fields)
    if RAW_JSON in bundles.columns:
        return filter_by_resource_type(
            explode_entries(bundles, resource_schema), resource_type
        )
    return filter_stored_resources(bundles, resource_type).withColumn(
        "resource", F.try_variant_get("resource", "$", resource_schema)
    )


def resource_type_partition(resource_type: ColumnOrName) -> Column:
    """Return the partition value for a resource type. Missing or malformed types map to ``unclassified``."""
    return F.when(
        full_match(resource_type, RESOURCE_TYPE_PATTERN), column(resource_type)
    ).otherwise("unclassified")


def filter_stored_resources(
    resources_df: DataFrame, resource_type: str | list[str]
) -> DataFrame:
    """Filter stored resources to the given types, using partition pruning to skip other types' files."""
    resource_types = (
        [resource_type] if isinstance(resource_type, str) else resource_type
    )
    pruned_df = resources_df.where(
        F.col("data_set").isin(
            [resource_type_partition(F.lit(name)) for name in resource_types]
        )
    )
    return pruned_df.where(F.col("resource_type").isin(resource_types))


def build_resource_schema(fields: str = "") -> str:
    """Build a DDL struct type with ``resourceType``, ``id`` and extra ``fields`` such as ``gender: string``."""
    return f"struct<resourceType: string, id: string{fields and ', '}{fields}>"


def filter_by_resource_type(
    entries_df: DataFrame, resource_type: str | list[str]
) -> DataFrame:
    return entries_df.where(F.col("resource.resourceType").isin(resource_type))


def resources(
    bundles: DataFrame, json_column: str, *resource_types: str, strict: bool = False
) -> DataFrame:
    """Extract complete resources of the requested types from any column of bundle JSON.

    Keeps the other input columns and adds ``entry_index``, ``resource_type``, ``resource_id`` and the
    variant ``resource_content``. Types are matched exactly and are never interpolated into SQL.
    """
    entries_df = explode_entries(bundles, json_column=json_column, strict=strict)
    return (
        entries_df.withColumns(
            {
                "resource_type": extract_json_text("resource", "$.resourceType"),
                "resource_id": extract_json_text("resource", "$.id"),
                "resource_content": F.col("resource"),
            }
        )
        .where(F.col("resource_type").isin(*resource_types))
        .drop("fullUrl", "resource")
    )


def register_resources_function(spark: SparkSession) -> None:
    """Register ``fhir_resources``, the SQL table function equivalent of ``resources``.

    Usage: ``SELECT r.* FROM bundles, LATERAL fhir_resources(document, 'Patient') r``.
    Pass ``strict => true`` to fail on an unreadable document.
    """
    _allow_duplicate_json_keys(spark)
    parse_expr = _PARSE_WITH_CHECKSUM_SQL.format(
        text="document", name=_DIGEST_LABEL_SQL.format(text="document")
    )
    spark.sql(f"""
        CREATE OR REPLACE TEMPORARY FUNCTION
        fhir_resources(document STRING, wanted_type STRING, strict BOOLEAN DEFAULT false)
        RETURNS TABLE (entry_index INT, resource_id STRING, resource_content VARIANT)
        RETURN SELECT entry_index, try_variant_get(entry.resource, '$.id', 'string'), entry.resource
        FROM (
            SELECT {_DEFECT_SQL.format(text="document")} AS defect, {_ENTRIES_SQL.format(shape="variant")} AS entry_list,
                strict AND {_IS_UNREADABLE_SQL.format(text="document")} AS refused
            FROM (SELECT {parse_expr} AS _sealed, xxhash64(document) AS _seal))
        LATERAL VIEW OUTER posexplode(if(refused, {_RAISE_UNREADABLE_SQL}, entry_list)) AS entry_index, entry
        WHERE try_variant_get(entry.resource, '$.resourceType', 'string') = wanted_type
    """)


def first(array_col: ColumnOrName) -> Column:
    """Return the first element of an array, or null instead of an error if it is empty."""
    return F.get(array_col, 0)


def extract_reference_id(reference: ColumnOrName) -> Column:
    """Extract the id after the last ``:`` or ``/`` in a reference such as ``urn:uuid:ID`` or ``Patient/ID``."""
    return F.substring_index(F.substring_index(reference, ":", -1), "/", -1)


def _allow_duplicate_json_keys(spark: SparkSession) -> None:
    """Allow duplicate JSON keys, keeping the last value. By default Spark rejects the whole document."""
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
