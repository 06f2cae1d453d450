"""Declarative data quality checks for any table."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import ClassVar

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carelake.operators.frames import (
    create_literal_df,
    known,
    share_of_total,
    union_by_name,
)


@dataclass(frozen=True)
class Unique:
    """Uniqueness check that counts one failure per duplicated non-null value."""

    column: str
    name: ClassVar[str] = "unique"


@dataclass(frozen=True)
class NotNull:
    """Not-null check that counts one failure per null. Empty strings pass."""

    column: str
    name: ClassVar[str] = "not_null"


@dataclass(frozen=True)
class ColumnType:
    """Schema check that counts one failure if the column type is not ``expected``. Values are not inspected."""

    column: str
    expected: str
    name: ClassVar[str] = "column_type"


@dataclass(frozen=True)
class ForeignKey:
    """Constraint that every non-null value of ``table.column`` matches an ``id`` in the ``parent`` table."""

    table: str
    column: str
    parent: str


Check = Unique | NotNull | ColumnType


class ChecksFailed(Exception):
    """Raised when a table fails the checks required to publish it."""


def find_duplicates(df: DataFrame, column: str) -> DataFrame:
    """Return each duplicated non-null ``value`` with its count ``n``."""
    counts = (
        known(df, column)
        .groupBy(F.col(column).alias("value"))
        .agg(F.count("*").alias("n"))
    )
    return counts.where("n > 1")


def null_rows(df: DataFrame, column: str) -> DataFrame:
    return df.where(F.isnull(column))


def get_declared_type(df: DataFrame, column: str) -> str:
    return df.schema[column].dataType.simpleString()


def run_checks(df: DataFrame, checks: Sequence[Check]) -> DataFrame:
    """Run all checks and return one row per check with its ``failures``. Checks on the same column share a scan."""
    reports = []
    for column in dict.fromkeys(check.column for check in checks):
        column_checks = [check for check in checks if check.column == column]
        if Unique(column) in column_checks:
            counts = df.groupBy(F.col(column).alias("value")).agg(
                F.count("*").alias("n")
            )
        elif NotNull(column) in column_checks:
            counts = df.select(F.col(column).alias("value"), F.lit(1).alias("n"))
        else:
            counts = df.sparkSession.range(1, numPartitions=1)
        results = (
            F.struct(
                F.lit(check.name).alias("check_name"),
                F.lit(column).alias("column_name"),
                F.expr(_failure_count_sql(check, df)).cast("bigint").alias("failures"),
            )
            for check in column_checks
        )
        reports.append(
            counts.select(F.array(*results).alias("results")).select(
                F.inline("results")
            )
        )
    return union_by_name(reports).withColumn("passed", F.col("failures") == 0)


def _failure_count_sql(check: Check, df: DataFrame) -> str:
    if isinstance(check, Unique):
        return "count_if(value IS NOT NULL AND n > 1)"
    if isinstance(check, NotNull):
        return "coalesce(sum(if(value IS NULL, n, 0)), 0)"
    return "0" if get_declared_type(df, check.column) == check.expected else "1"


def enforce_checks(df: DataFrame, checks: Sequence[Check]) -> None:
    """Raise ``ChecksFailed`` if any check fails, listing every failed check."""
    if failed_checks := run_checks(df, checks).where("NOT passed").collect():
        messages = (
            f"{row.check_name}({row.column_name}): {row.failures} failure(s)"
            for row in failed_checks
        )
        raise ChecksFailed("; ".join(messages))


def find_unaccepted_values(
    df: DataFrame, column: str, accepted: Sequence[str]
) -> DataFrame:
    """Return each non-null ``value`` not in ``accepted``, with its count ``n`` and its ``share`` of all rows."""
    invalid_value = F.when(~F.col(column).isin(*accepted), F.col(column))
    counts = df.groupBy(invalid_value.alias("value")).agg(F.count("*").alias("n"))
    # Referencing the count prevents predicate pushdown below the aggregation, so the total can reuse it.
    return counts.withColumn("share", share_of_total(counts, "n")).where(
        "if(value IS NULL, 0, n) > 0"
    )


def count_orphans(
    tables: Mapping[str, DataFrame], foreign_keys: Sequence[ForeignKey]
) -> DataFrame:
    """Count the null and orphaned rows for each foreign key. Values are aggregated before the join."""
    spark = next(iter(tables.values())).sparkSession
    child_columns = [(key.table, key.column) for key in foreign_keys]
    reports = [
        create_literal_df(
            spark, child_columns, "child_table string, child_column string"
        )
    ]
    for parent in dict.fromkeys(key.parent for key in foreign_keys):
        child_keys = [key for key in foreign_keys if key.parent == parent]
        child_dfs = (
            tables[key.table].select(F.lit(key.table), F.lit(key.column), key.column)
            for key in child_keys
        )
        values = union_by_name(
            df.toDF("child_table", "child_column", "id") for df in child_dfs
        )
        parent_ids = (
            tables[parent].select("id").distinct().withColumn("known", F.lit(True))
        )
        reports.append(
            values.groupBy(*values.columns).count().join(parent_ids, "id", "left")
        )
    is_orphan = "id IS NOT NULL AND known IS NULL"
    return (
        union_by_name(reports)
        .groupBy("child_table", "child_column")
        .agg(
            F.expr("coalesce(sum(count), 0) AS child_rows"),
            F.expr("coalesce(sum(if(id IS NULL, count, 0)), 0) AS null_rows"),
            F.expr(f"sum(if({is_orphan}, count, 0)) AS orphan_rows"),
            F.expr(f"count_if({is_orphan}) AS orphan_values"),
        )
        .withColumn("passed", F.col("orphan_rows") == 0)
    )
