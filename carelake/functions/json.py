"""Extract JSON values from variant columns. Missing paths and type mismatches return null."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from carelake.functions.text import ColumnOrName


def extract_json(document: ColumnOrName, path: str) -> Column:
    """Extract the value at a path such as ``$.name[0]`` as a variant."""
    return F.try_variant_get(document, path, "variant")


def extract_json_text(document: ColumnOrName, path: str = "$") -> Column:
    """Extract the value at a path as unquoted text, or null for JSON null. Variants normalize numbers: 1.50 to 1.5."""
    return F.try_variant_get(document, path, "string")


def json_string(value: ColumnOrName) -> Column:
    """Return the value of a JSON string, or null for numbers, booleans, objects and arrays."""
    # Strings are the only JSON type that can be cast to binary.
    return F.try_variant_get(value, "$", "binary").cast("string")


def json_number(value: ColumnOrName, as_type: str = "double") -> Column:
    """Cast a JSON number to ``as_type``, returning null on overflow and for strings such as ``"12"``."""
    return F.when(json_type(value) == "number", F.try_variant_get(value, "$", as_type))


def json_type(value: ColumnOrName) -> Column:
    """Return the JSON type (``string``, ``number``, ``boolean``, ``object`` or ``array``), or null for JSON null."""
    first_char = F.substring(extract_json_text(value), 1, 1)
    return (
        F.when(json_string(value).isNotNull(), "string")
        .when(first_char.between("-", "9"), "number")
        .when(first_char.isin("t", "f"), "boolean")
        .when(first_char == "{", "object")
        .when(first_char == "[", "array")
    )
