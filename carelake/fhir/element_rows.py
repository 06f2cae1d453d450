"""Validate resources by joining their elements to a definitions table of any size.

A Python step flattens each resource into one row per JSON object, without using the definitions. An object's type
is derived from its ``shape``, a hash of its key path. Types are resolved level by level over the distinct shapes
rather than over all objects.
"""

from __future__ import annotations

import hashlib
import json
import re
import sys
from collections.abc import Callable, Iterable, Iterator, Mapping
from itertools import batched

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from carelake.fhir.bundles import RAW_JSON
from carelake.fhir.walking import JSON_TYPES, parse_entry_resources, sanitize_surrogates
from carelake.operators.frames import union_by_name
from carelake.operators.skew import Dimension, lookup_join
from carelake.workspace import stored, materialize_with_metrics

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_RESOURCE_COLUMNS = [
    "bundle_id",
    "sender",
    "entry_index",
    "resource_type",
    "resource_id",
]
_OBJECT_SCHEMA = """
    bundle_id bigint, sender string, entry_index int, resource_type string, resource_id string, lacks string,
    path string, shape string, parent string, via string, in_list boolean, breaks map<string, string>,
    fields array<struct<key: string, listed: boolean, items: array<struct<type: string, empty: boolean, text: string>>>>
"""
_OBJECTS_PER_BATCH = 10_000

# Maps each type to an invariant key and a predicate that is true when an object violates the invariant.
Invariants = Mapping[str, tuple[str, Callable[[dict], bool]]]


def find_violations_by_join(
    bundles: DataFrame, elements: DataFrame, invariants: Invariants
) -> DataFrame:
    """Return the same rows as ``conformance.find_violations`` without collecting the definitions."""
    objects = stored(_extract_objects(bundles, invariants))
    rules = _build_rules_dimension(elements)
    objects = stored(
        lookup_join(objects, _resolve_shape_types(objects, rules), ["shape"])
    )
    typed = objects.where("owner IS NOT NULL").withColumn("keys", F.col("fields.key"))

    required = (
        rules.rows.where("required")
        .groupBy("owner")
        .agg(F.expr("collect_list(struct(key, excludes)) AS due"))
    )
    missing_required = (
        lookup_join(typed.drop("fields"), Dimension.of(required), ["owner"], "inner")
        .select("*", F.inline("due"))
        .where(
            "NOT array_contains(keys, key) AND arrays_overlap(keys, excludes) IS NOT TRUE"
        )
    )
    field_violation = F.expr("""CASE
        WHEN element IS NULL THEN 'unknown_element'
        WHEN (listed OR get(items, 0).type != 'null') AND NOT repeats <=> listed THEN 'cardinality'
        WHEN size(items) = 0 THEN 'empty'
        WHEN arrays_overlap(keys, excludes) THEN 'excludes'
        WHEN size(array_except(needs, keys)) > 0 THEN 'needs' END""")
    fields = typed.select(
        *_RESOURCE_COLUMNS, "path", "owner", "keys", F.inline("fields")
    )
    fields = lookup_join(fields, rules, ["owner", "key"]).withColumn(
        "misplaced", field_violation
    )

    # Match in Python: JVM regex semantics differ, which would make results depend on the number of definitions.
    @F.udf("boolean", useArrow=True)
    def violates_pattern(text: str | None, pattern: str | None) -> bool:
        return bool(text and pattern and not re.fullmatch(pattern, text))

    item_violation = (
        F.when(F.col("item.empty"), "empty")
        .when(F.expr("NOT item.type <=> if(is_object, 'object', data_type)"), "type")
        .when(violates_pattern("item.text", "pattern"), "format")
        .when(
            F.expr(
                "size(allowed) > 0 AND array_contains(allowed, item.text) IS NOT TRUE"
            ),
            "value_list",
        )
    )
    items = (
        fields.where("misplaced IS NULL OR misplaced IN ('needs', 'excludes')")
        .select("*", F.posexplode("items").alias("place", "item"))
        .withColumn("malformed", item_violation)
    )

    def select_violations(
        df: DataFrame, path: str, rule: str, value: str = "string(NULL)"
    ) -> DataFrame:
        results = df.selectExpr(
            *_RESOURCE_COLUMNS,
            f"{path} AS path",
            f"{rule} AS rule",
            f"{value} AS value",
        )
        return results.where("rule IS NOT NULL")

    untyped = objects.where("parent IS NULL AND owner IS NULL")
    key_path = "path || '.' || key"
    return union_by_name(
        [
            select_violations(
                untyped.where("lacks IS NOT NULL"), "lacks", "'required'"
            ),
            select_violations(
                untyped.where("lacks IS NULL"),
                "'resourceType'",
                "'unsupported_type'",
                "resource_type",
            ),
            select_violations(typed, "path", "try_element_at(breaks, owner)"),
            select_violations(missing_required, key_path, "'required'"),
            select_violations(
                fields, key_path, "misplaced", "if(listed, NULL, get(items, 0).text)"
            ),
            select_violations(
                items,
                f"{key_path} || if(listed, '[' || place || ']', '')",
                "malformed",
                "item.text",
            ),
        ]
    )


def _build_rules_dimension(elements: DataFrame) -> Dimension:
    """Build a lookup of definitions by ``owner`` and ``key``.

    ``is_object`` flags elements whose type has its own definitions.
    """
    parts = F.split("element", r"\.", 2)
    rules = elements.withColumns(
        {"owner": parts[0], "key": F.coalesce(F.get(parts, 1), F.lit(""))}
    )
    object_types = Dimension.of(
        rules.selectExpr("owner AS data_type", "true AS is_object").distinct()
    )
    return Dimension.of(
        lookup_join(rules.dropDuplicates(["owner", "key"]), object_types, ["data_type"])
    )


def _resolve_shape_types(objects: DataFrame, rules: Dimension) -> Dimension:
    """Map each ``shape`` reachable through the definitions to its type, in the ``owner`` column."""
    shapes = stored(
        objects.select(
            "shape", "parent", F.col("via").alias("key"), "in_list"
        ).distinct()
    )
    type_edges = stored(
        rules.rows.where("is_object").selectExpr(
            "owner", "key", "repeats AS in_list", "data_type"
        )
    )
    roots = shapes.where("parent IS NULL").selectExpr("shape", "key AS owner")
    level = roots.join(rules.rows.where("key = 'resourceType'"), "owner", "semi")
    levels = []
    while True:
        level, row_count = materialize_with_metrics(
            level.select("shape", "owner"), F.count("*")
        )
        levels.append(level)
        if not row_count:
            return Dimension.of(union_by_name(levels))
        children = shapes.join(level.withColumnRenamed("shape", "parent"), "parent")
        level = children.join(type_edges, ["owner", "key", "in_list"]).selectExpr(
            "shape", "data_type AS owner"
        )


def _extract_objects(bundles: DataFrame, invariants: Invariants) -> DataFrame:
    schema = pa.struct(to_arrow_schema(StructType.fromDDL(_OBJECT_SCHEMA)))

    def flatten_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (
            (bundle_id, sender, index, *row)
            for batch in batches
            for bundle_id, sender, document in zip(
                *(column.to_pylist() for column in batch.columns), strict=True
            )
            for index, resource in enumerate(parse_entry_resources(bundle_id, document))
            for row in _flatten_resource(resource, invariants)
        )
        for chunk in batched(rows, _OBJECTS_PER_BATCH):
            yield pa.RecordBatch.from_struct_array(pa.array(chunk, schema))

    return bundles.select("bundle_id", "sender", RAW_JSON).mapInArrow(
        flatten_batches, _OBJECT_SCHEMA
    )


def _flatten_resource(resource, invariants: Invariants) -> Iterator[tuple]:
    """Yield one row for the resource and for each nested object.

    An object's type is not known yet, so ``breaks`` records the violated invariant for each candidate type.
    """

    def to_text(value) -> str | None:
        return sanitize_surrogates(value) if type(value) is str else None

    root, missing_field = (
        (resource, "resourceType") if type(resource) is dict else ({}, "resource")
    )
    resource_type = root.get("resourceType")
    resource_info = (
        to_text(resource_type),
        to_text(root.get("id")),
        missing_field if resource_type is None else None,
    )
    queue = [(to_text(resource_type), None, to_text(resource_type), False, root)]
    for path, parent, obj_key, in_list, obj in queue:
        shape, fields = (
            hashlib.blake2b(
                json.dumps([parent, obj_key, in_list]).encode(), digest_size=16
            ).hexdigest(),
            [],
        )
        for key, value in obj.items():
            key, is_list = to_text(key), type(value) is list
            items = value if is_list else [value]
            fields.append(
                (
                    key,
                    is_list,
                    [
                        (JSON_TYPES[type(x)], x in (None, "", {}), to_text(x))
                        for x in items
                    ],
                )
            )
            queue += [
                (
                    f"{path}.{key}[{index}]" if is_list else f"{path}.{key}",
                    shape,
                    key,
                    is_list,
                    item,
                )
                for index, item in enumerate(items)
                if type(item) is dict and item
            ]
        violations = [
            (type_name, name)
            for type_name, (name, is_violated) in invariants.items()
            if is_violated(obj)
        ]
        yield *resource_info, path, shape, parent, obj_key, in_list, violations, fields
