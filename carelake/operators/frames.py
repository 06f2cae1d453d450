"""Common DataFrame utilities."""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from carelake.functions.text import ColumnOrName


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def unique_name(label: str) -> str:
    """Generate a temporary column name that will not collide with the caller's columns."""
    return f"_{label}_{uuid.uuid4().int}"


def known(df: DataFrame, *columns: str) -> DataFrame:
    """Drop rows with a null in any of ``columns``. Unlike ``dropna``, this filter is pushed down to the file scan."""
    return df.where(" AND ".join(f"`{name}` IS NOT NULL" for name in columns))


def repartition_across_cores(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition ``df`` across all cores by a high-cardinality key, ahead of an expensive per-row operation.

    Spark sizes tasks by input bytes, so it would otherwise run this work in only a few tasks.
    """
    return df.repartition(df.sparkSession.sparkContext.defaultParallelism, *keys)


def collect_distinct_values(df: DataFrame, column: str) -> list:
    """Collect distinct values to the driver. Use only for low-cardinality columns, such as a partition column."""
    return [row[0] for row in df.select(column).distinct().collect()]


def create_literal_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame of strings, numbers or booleans as a query plan literal, avoiding Python workers."""
    row_type = StructType.fromDDL(schema)
    rows_json = json.dumps(
        [dict(zip(row_type.names, row, strict=True)) for row in rows]
    )
    return spark.range(1, numPartitions=1).select(
        F.inline(F.from_json(F.lit(rows_json), ArrayType(row_type)))
    )


def row_hash(df: DataFrame, seed: int = 0) -> Column:
    """Return a 64-bit hash of all columns. Null indicators are included because Spark's hash skips nulls."""
    return F.xxhash64(F.lit(seed), *df.columns, *map(F.isnull, df.columns))


def share_of_total(counts: DataFrame, count_col: str) -> Column:
    """Divide ``count_col`` by its total over ``counts``, without moving all rows to a single partition."""
    return F.col(count_col) / counts.agg(F.sum(count_col)).scalar()


def top_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[ColumnOrName],
    limit: int,
    rank_col: str = "place",
) -> DataFrame:
    """Return the first ``limit`` rows per key, with a 1-based row number in ``rank_col``.

    Spark also applies the limit map-side, so a hot key shuffles only ``limit`` rows per task.
    """
    ranked = df.withColumn(
        rank_col, F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    )
    return ranked.where(F.col(rank_col) <= limit)


def first_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[ColumnOrName]
) -> DataFrame:
    rank_col = unique_name("place")
    return top_per_key(df, keys, order, 1, rank_col).drop(rank_col)


def matching_labels(conditions: dict[str, Column]) -> Column:
    """Return an array of the labels whose condition is true, preserving input order."""
    return F.array_compact(
        F.array(*(F.when(condition, label) for label, condition in conditions.items()))
    )
