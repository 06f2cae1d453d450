"""Profile the JSON paths present in resources, for designing models and detecting schema drift."""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carelake.fhir.bundles import RAW_JSON, read_bundle_table
from carelake.fhir.walking import JSON_TYPES, parse_entry_resources, sanitize_surrogates

_PATH_COUNTS_SCHEMA = "resource_type string, path string, json_type string, leaves bigint, resources bigint, first_seen bigint"


def profile_json_paths(bundles: DataFrame) -> DataFrame:
    """Count the leaves under each path, such as ``name[].given[]``, per resource type and JSON type.

    A leaf is a scalar, a null or an empty container. Spark has no expression that recurses to arbitrary
    depth, so each task traverses its documents in Python and emits one row per path and batch.
    """
    return (
        bundles.select("bundle_id", RAW_JSON, F.unix_micros("received_at"))
        .mapInArrow(_make_leaf_counter(), _PATH_COUNTS_SCHEMA)
        .groupBy("resource_type", "path", "json_type")
        .agg(
            F.sum("leaves").alias("leaves"),
            F.sum("resources").alias("resources"),
            F.timestamp_micros(F.min("first_seen")).alias("first_seen"),
        )
    )


def fhir_path_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every path in the bundles with its JSON type, frequency and first-seen timestamp."""
    return profile_json_paths(read_bundle_table(spark, data_dir))


def _make_leaf_counter() -> (
    Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]
):
    """Build the ``mapInArrow`` function as a closure so executors do not need this package installed."""
    column_names = [
        field_ddl.split()[0] for field_ddl in _PATH_COUNTS_SCHEMA.split(", ")
    ]

    def parse_typed_resources(bundle_id: int, raw_json: str | None) -> list[dict]:
        parsed = parse_entry_resources(bundle_id, raw_json)
        return [
            resource
            for resource in parsed
            if type(resource) is dict and type(resource.get("resourceType")) is str
        ]

    def extract_leaves(resource: dict) -> tuple[tuple[str, type], ...]:
        leaves, queue = [], list(resource.items())
        for path, value in queue:
            if value and type(value) is dict:
                queue.extend([(f"{path}.{key}", child) for key, child in value.items()])
            elif value and type(value) is list:
                queue.extend([(f"{path}[]", child) for child in value])
            else:
                leaves.append((path, type(value)))
        return tuple(leaves)

    def count_leaves(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            timestamps_by_shape: dict[tuple, list[int]] = {}
            for bundle_id, raw_json, ts in zip(
                *(column.to_pylist() for column in batch.columns), strict=True
            ):
                for resource in parse_typed_resources(bundle_id, raw_json):
                    timestamps_by_shape.setdefault(
                        (resource["resourceType"], extract_leaves(resource)), []
                    ).append(ts)
            path_stats: dict[tuple, tuple[int, int, int]] = {}
            for (resource_type, shape), timestamps in timestamps_by_shape.items():
                shape_count = len(timestamps)
                min_ts = min(timestamps)
                for (path, value_type), count in Counter(shape).items():
                    key = (
                        sanitize_surrogates(resource_type),
                        sanitize_surrogates(path),
                        JSON_TYPES[value_type],
                    )
                    n_leaves, n_resources, first_ts = path_stats.get(
                        key, (0, 0, min_ts)
                    )
                    path_stats[key] = (
                        n_leaves + count * shape_count,
                        n_resources + shape_count,
                        min(first_ts, min_ts),
                    )
            if path_stats:
                rows = [
                    dict(zip(column_names, key + stats, strict=True))
                    for key, stats in path_stats.items()
                ]
                yield pa.RecordBatch.from_pylist(rows)

    return count_leaves
