"""Hot key detection and skew-aware joins.

Sampling only affects how work is partitioned. Results do not depend on which rows are sampled.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carelake.operators.frames import row_hash, repartition_across_cores, unique_name
from carelake.workspace import checkpoint_with_count, materialize_with_metrics

ROWS_PER_SLICE_SETTING = "spark.carelake.rowsPerSlice"
DEFAULT_ROWS_PER_SLICE = 100_000
MAX_BROADCAST_BYTES = 32 * 1024 * 1024
MAX_SLICES = 65_536
SAMPLES_PER_SLICE = 32
TILE_ROWS = 256


def get_rows_per_slice(spark: SparkSession) -> int:
    """Return the configured row limit for a single task or a broadcast."""
    return int(spark.conf.get(ROWS_PER_SLICE_SETTING, str(DEFAULT_ROWS_PER_SLICE)))


def sample_for_slicing(
    df: DataFrame, size: int | None = None
) -> tuple[DataFrame, int] | None:
    """Return a sample of ``df`` and the number of sampled rows per slice, or ``None`` if ``df`` fits in one slice.

    Slices grow with the input so that there are at most ``MAX_SLICES``, which bounds the sample
    at about ``MAX_SLICES * SAMPLES_PER_SLICE`` rows. Pass ``size`` if the row count is known.
    """
    size = df.count() if size is None else size
    rows_per_slice = max(get_rows_per_slice(df.sparkSession), -(-size // MAX_SLICES))
    if size <= rows_per_slice:
        return None
    samples_per_slice = min(SAMPLES_PER_SLICE, rows_per_slice)
    return df.sample(samples_per_slice / rows_per_slice, seed=0), samples_per_slice


@dataclass(frozen=True)
class Dimension:
    """A materialized lookup table with size statistics, reusable across joins."""

    rows: DataFrame
    size: int
    small: bool

    @classmethod
    def of(cls, df: DataFrame) -> Dimension:
        row_text = F.struct(*(f"`{name}`" for name in df.columns)).cast("string")
        df, size, text_bytes = materialize_with_metrics(
            df, F.count("*"), F.coalesce(F.sum(F.octet_length(row_text)), F.lit(0))
        )
        return cls(
            df,
            size,
            size <= get_rows_per_slice(df.sparkSession)
            and text_bytes <= MAX_BROADCAST_BYTES,
        )

    @classmethod
    def large(cls, df: DataFrame) -> Dimension:
        """Build a dimension about as large as the fact table. It is never broadcast, so size won't change the plan."""
        return cls(*materialize_with_metrics(df, F.count("*")), small=False)

    def pick(self, *columns: str) -> Dimension:
        """Select columns, each given as ``name`` or ``name AS other_name``."""
        return replace(self, rows=self.rows.selectExpr(*columns))


def lookup_join(
    facts: DataFrame,
    dimension: DataFrame | Dimension,
    on: Sequence[str],
    how: str = "left",
    like: DataFrame | None = None,
    size: int | None = None,
) -> DataFrame:
    """Join ``facts`` (left, inner, semi or anti) to a ``dimension`` that has at most one row per key.

    A dimension measured to be small is broadcast. Otherwise the hot keys, including null, are salted:
    their fact rows are spread over one task per slice, and the dimension row is replicated to each task.
    ``like`` is a cheaper DataFrame to sample, with a key distribution similar to ``facts``, such as its source scan.
    """
    on, is_materialized = list(on), isinstance(dimension, Dimension)
    if is_materialized and dimension.small:
        return facts.join(F.broadcast(dimension.rows), on, how)

    sample_result = sample_for_slicing(
        (facts if like is None else like).select(*on), size
    )
    if sample_result is None:
        return facts.join(dimension.rows if is_materialized else dimension, on, how)

    dimension = dimension if is_materialized else Dimension.of(dimension)
    if dimension.small:
        return facts.join(F.broadcast(dimension.rows), on, how)

    sample_df, samples_per_slice = sample_result
    slice_counts = sample_df.groupBy(F.struct(*on).alias("_hot")).agg(
        F.ceil(F.count("*") / samples_per_slice).alias("_slices")
    )
    hot_keys, hot_key_count = checkpoint_with_count(slice_counts.where("_slices > 1"))
    if not hot_key_count:
        return facts.join(dimension.rows, on, how)

    hot_key_col, slice_count_col, salt_col = map(unique_name, ("hot", "slices", "salt"))

    def add_salt(df: DataFrame, salt_expr: str) -> DataFrame:
        # Each hot key fills a slice, so there are at most MAX_SLICES of them to broadcast.
        tagged_df = df.join(
            F.broadcast(hot_keys.toDF(hot_key_col, slice_count_col)),
            F.struct(*on) == F.col(hot_key_col),
            "left",
        )
        return tagged_df.withColumn(salt_col, F.expr(salt_expr)).drop(
            hot_key_col, slice_count_col
        )

    # Salting by partition ID also spreads exact duplicates and, unlike a random salt, is stable across task retries.
    salted_facts = add_salt(
        facts, f"spark_partition_id() % coalesce({slice_count_col}, 1)"
    )
    replicated_dimension = add_salt(
        dimension.rows, f"explode(sequence(0L, coalesce({slice_count_col}, 1) - 1))"
    )
    return salted_facts.join(replicated_dimension, [*on, salt_col], how).drop(salt_col)


def many_to_many_join(
    left: DataFrame, right: DataFrame, on: Sequence[str]
) -> DataFrame:
    """Inner join two DataFrames that may both have many rows per key, returning all matching pairs.

    A hot key's right rows are hashed into tiles and its left rows replicated to each, so tiles join in parallel.
    """
    on, tile_count_col, tile_col = list(on), unique_name("tiles"), unique_name("tile")
    tile_counts = right.groupBy(*on).agg(
        F.ceil(F.count("*") / TILE_ROWS).alias(tile_count_col)
    )
    hot_keys = Dimension.of(tile_counts.where(F.col(tile_count_col) > 1))
    if not hot_keys.size:
        return left.join(right, on)

    num_tiles = F.coalesce(tile_count_col, F.lit(1))
    replicated_left = lookup_join(
        repartition_across_cores(left, *left.columns), hot_keys, on
    ).withColumn(tile_col, F.explode(F.sequence(F.lit(0), num_tiles - 1)))
    salted_right = lookup_join(right, hot_keys, on).withColumn(
        tile_col, F.pmod(row_hash(right), num_tiles)
    )
    replicated_left, salted_right = (
        repartition_across_cores(side.drop(tile_count_col), *on, tile_col)
        for side in (replicated_left, salted_right)
    )
    return replicated_left.join(salted_right, [*on, tile_col]).drop(tile_col)
