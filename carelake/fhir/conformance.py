"""Validate resources against the element definitions in the ``fhir_elements`` table.

Elements are validated at any nesting depth, in a single pass over the bundles and without a shuffle.
If there are too many definitions to ship to every task, they are joined to element rows instead, with the same results.
"""

from __future__ import annotations

import re
import sys
from collections.abc import Iterable, Iterator, Mapping
from datetime import datetime

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from carelake.fhir.bundles import (
    RAW_JSON,
    parse_bundles,
    read_bundle_table,
    build_resource_schema,
)
from carelake.fhir.element_rows import find_violations_by_join
from carelake.fhir.walking import JSON_TYPES, parse_entry_resources, sanitize_surrogates
from carelake.operators.frames import union_by_name
from carelake.operators.skew import get_rows_per_slice
from carelake.sources.tables import read_documents, read_table

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_VIOLATION_SCHEMA = """
    bundle_id bigint, sender string, entry_index int, resource_type string, resource_id string,
    path string, rule string, value string"""

# Type name -> element key -> element definition.
ElementDefinitions = Mapping[str, Mapping[str, dict]]


def find_violations(bundles: DataFrame, elements: DataFrame) -> DataFrame:
    """Return one row per violation, with the element ``path``, the failed ``rule`` and any offending string ``value``.

    The rules are ``unsupported_type``, ``unknown_element``, ``required``, ``needs`` and ``excludes`` (a sibling key
    is required or forbidden), ``cardinality`` (an array where a single value is expected, or vice versa), ``empty``,
    ``type``, ``format``, ``value_list``, and a subset of the FHIR invariants, identified by their keys.
    """
    if elements.count() > get_rows_per_slice(elements.sparkSession):
        return find_violations_by_join(bundles, elements, _INVARIANTS)
    definitions: dict[str, dict[str, dict]] = {}
    for element in elements.toArrow().to_pylist():
        parent_type, _, key = element["element"].partition(".")
        element["pattern"] = element["pattern"] and re.compile(element["pattern"])
        definitions.setdefault(parent_type, {})[key] = element
    required_keys = {
        parent_type: [key for key in type_elements if type_elements[key]["required"]]
        for parent_type, type_elements in definitions.items()
    }
    arrow_schema = to_arrow_schema(StructType.fromDDL(_VIOLATION_SCHEMA))

    def validate_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            violations = [
                (
                    bundle_id,
                    sender,
                    entry_index,
                    *map(_string_or_none, (*_get_resource_key(resource), *violation)),
                )
                for bundle_id, sender, document in zip(
                    *(column.to_pylist() for column in batch.columns), strict=True
                )
                for entry_index, resource in enumerate(
                    parse_entry_resources(bundle_id, document)
                )
                for violation in _validate_resource(
                    resource, definitions, required_keys
                )
            ]
            yield pa.RecordBatch.from_struct_array(
                pa.array(violations, pa.struct(arrow_schema))
            )

    return bundles.select("bundle_id", "sender", RAW_JSON).mapInArrow(
        validate_batches, _VIOLATION_SCHEMA
    )


def fhir_conformance_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate required fields, types, allowed values and invariants for every resource and return the violations."""
    return find_violations(
        read_bundle_table(spark, data_dir), read_table(spark, data_dir, "fhir_elements")
    )


def summarize_sender_conformance(bundles: DataFrame, elements: DataFrame) -> DataFrame:
    """Count bundles, unusable bundles, resources, invalid resources and violations per sender."""
    bundle_counts_df = parse_bundles(bundles, build_resource_schema()).selectExpr(
        "sender",
        "1 AS bundles",
        "int(defect IS NOT NULL) AS unusable_bundles",
        "array_size(entry_list) AS resources",
    )
    violation_counts_df = (
        find_violations(bundles, elements)
        .groupBy("sender", "bundle_id", "entry_index")
        .count()
    )
    counts_df = union_by_name(
        [
            bundle_counts_df,
            violation_counts_df.selectExpr(
                "sender", "1 AS faulty_resources", "count AS violations"
            ),
        ]
    )
    return (
        counts_df.groupBy("sender")
        .agg(
            *(
                F.coalesce(F.sum(name), F.lit(0)).alias(name)
                for name in counts_df.columns[1:]
            )
        )
        .withColumn(
            "conforming_share", 1 - F.try_divide("faulty_resources", "resources")
        )
    )


def partner_conformance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each new sender's conformance rate, used to decide which feeds to accept."""
    partner_bundles = read_documents(spark, data_dir, "partner_bundles")
    return summarize_sender_conformance(
        partner_bundles, read_table(spark, data_dir, "fhir_elements")
    )


def _validate_resource(
    resource, definitions: ElementDefinitions, required_keys: Mapping[str, list[str]]
) -> Iterator[tuple]:
    """Yield ``(path, rule, value)`` for each violation in a resource."""
    resource_type, _ = _get_resource_key(resource)
    if resource_type is None:
        yield "resourceType" if type(resource) is dict else "resource", "required", None
        return
    if type(resource_type) is not str or "resourceType" not in definitions.get(
        resource_type, ()
    ):
        yield "resourceType", "unsupported_type", resource_type
        return
    queue = [(resource_type, resource_type, resource)]
    for path, parent_type, fields in queue:
        type_elements = definitions[parent_type]
        for key in required_keys[parent_type]:
            if key not in fields and fields.keys().isdisjoint(
                type_elements[key]["excludes"] or ()
            ):
                yield f"{path}.{key}", "required", None
        if parent_type in _INVARIANTS and _INVARIANTS[parent_type][1](fields):
            yield path, _INVARIANTS[parent_type][0], None
        for key, value in fields.items():
            element = type_elements.get(key)
            is_list = type(value) is list
            if rule := _check_element_placement(element, value, fields):
                yield f"{path}.{key}", rule, value
                if rule not in ("needs", "excludes"):
                    continue
            for position, item in enumerate(value if is_list else (value,)):
                if (rule := _check_element_value(element, item, definitions)) or type(
                    item
                ) is dict:
                    item_path = (
                        f"{path}.{key}[{position}]" if is_list else f"{path}.{key}"
                    )
                    if rule:
                        yield item_path, rule, item
                    else:
                        queue.append((item_path, element["data_type"], item))


def _check_element_placement(element: dict | None, value, fields: dict) -> str | None:
    if element is None:
        return "unknown_element"
    if value is not None and element["repeats"] != (type(value) is list):
        return "cardinality"
    if value == []:
        return "empty"
    if element["excludes"] and not fields.keys().isdisjoint(element["excludes"]):
        return "excludes"
    return (
        "needs"
        if element["needs"] and not fields.keys() >= set(element["needs"])
        else None
    )


def _check_element_value(
    element: dict, item, definitions: ElementDefinitions
) -> str | None:
    if item in (None, "", {}):
        return "empty"
    if JSON_TYPES[type(item)] != (
        "object" if element["data_type"] in definitions else element["data_type"]
    ):
        return "type"
    if (
        type(item) is str
        and element["pattern"]
        and not element["pattern"].fullmatch(item)
    ):
        return "format"
    return (
        "value_list" if element["allowed"] and item not in element["allowed"] else None
    )


def _get_resource_key(resource) -> tuple:
    return (
        (resource.get("resourceType"), resource.get("id"))
        if type(resource) is dict
        else (None, None)
    )


def _string_or_none(value) -> str | None:
    return sanitize_surrogates(value) if type(value) is str else None


def _ends_before_it_starts(period: dict) -> bool:
    start = period.get("start")
    end = period.get("end")
    if type(start) is not str or type(end) is not str:
        return False
    try:
        return datetime.fromisoformat(start) > datetime.fromisoformat(end)
    except (ValueError, TypeError):
        prefix_length = min(len(start), len(end), len("yyyy-MM-dd"))
        return start[:prefix_length] > end[:prefix_length]


def _is_abated_with_invalid_status(condition: dict) -> bool:
    match condition:
        case {
            "clinicalStatus": {
                "coding": [{"code": "inactive" | "remission" | "resolved"}, *_]
            }
        }:
            return False
    return any(key.startswith("abatement") for key in condition)


# FHIR invariants that element definitions cannot express: type name -> (invariant key, violation predicate).
_INVARIANTS = {
    "Condition": ("con-4", _is_abated_with_invalid_status),
    "Extension": (
        "ext-1",
        lambda fields: not any(
            key.startswith(("value", "extension")) for key in fields
        ),
    ),
    "Organization": (
        "org-1",
        lambda fields: "name" not in fields and "identifier" not in fields,
    ),
    "Period": ("per-1", _ends_before_it_starts),
}
