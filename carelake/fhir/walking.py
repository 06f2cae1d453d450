"""Parse bundles into Python objects for jobs that traverse arbitrarily nested JSON.

Spark has no expression for unbounded recursion, and exploding variants level by level copies each subtree once
per level, which is several times slower than a single traversal of the document.
"""

from __future__ import annotations

import json
import sys

from pyspark import cloudpickle

# Serialize this module with each task so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

JSON_TYPES = {
    str: "string",
    float: "number",
    bool: "boolean",
    type(None): "null",
    list: "array",
    dict: "object",
}


def parse_entry_resources(bundle_id: int, text: str | None) -> list:
    """Return each entry's ``resource`` (``None`` if absent), or ``[]`` if not a JSON object with an entry array."""
    try:
        # int() rejects NaN and Infinity, which Python accepts by default although they are not valid JSON.
        entries = json.loads(text, parse_int=float, parse_constant=int)["entry"]
    except (ValueError, TypeError, KeyError):
        return []
    except RecursionError:
        raise ValueError(
            f"Bundle {bundle_id} is nested too deeply to be read"
        ) from None
    if type(entries) is not list:
        return []
    return [entry.get("resource") if type(entry) is dict else None for entry in entries]


def sanitize_surrogates(text: str) -> str:
    """Replace unpaired surrogates, which JSON escapes allow but UTF-8 cannot encode."""
    return text.encode(errors="replace").decode()
