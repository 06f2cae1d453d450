"""Tests for physical plan properties that affect scalability, including the plans of intermediate writes."""

import re

import pytest
from pyspark.sql import DataFrameWriter

from carelake.llm import queries
from carelake.llm.corpus import read_documents
from carelake.llm.mixing import DataMixture, weights_by_position


@pytest.fixture
def plans(capsys, monkeypatch):
    """Return a function that lists the physical plans of all Parquet writes so far, then the given DataFrame's."""
    original_write = DataFrameWriter.parquet

    def explain_and_write(writer: DataFrameWriter, path: str) -> None:
        writer._df.explain()
        original_write(writer, path)

    def collect_plans(df) -> list[str]:
        df.explain()
        return capsys.readouterr().out.split("== Physical Plan ==")[1:]

    monkeypatch.setattr(DataFrameWriter, "parquet", explain_and_write)
    return collect_plans


@pytest.mark.parametrize(
    "name", ["source_mix", "exact_duplicate_groups", "repeated_line_removal"]
)
def test_plans_have_no_python_udfs_or_cross_joins(spark, sample_dir, plans, name):
    physical_plans = plans(getattr(queries, name)(spark, sample_dir))
    assert len(physical_plans) > 3
    assert not re.search(
        "Python|Pandas|Arrow|Cartesian|NestedLoop", "".join(physical_plans)
    )


@pytest.mark.parametrize(
    "name", ["packed_documents", "quality_scores", "toxicity_scores"]
)
def test_final_plan_has_one_arrow_operator_and_no_shuffle(
    spark, sample_dir, plans, name
):
    final_plan = plans(getattr(queries, name)(spark, sample_dir))[-1]
    assert final_plan.count("Arrow") == 1
    assert "Exchange" not in final_plan


def test_mixed_corpus_is_written_without_shuffle(spark, sample_dir, plans):
    mixed_df = DataMixture(
        read_documents(spark, sample_dir), weights_by_position([2, 1])
    ).documents()
    assert not re.search(r"\bExchange", plans(mixed_df)[-1])


def test_batch_is_aggregated_before_joining_stored_runs(spark, sample_dir, plans):
    merge_plans = [
        plan
        for plan in plans(queries.repeated_line_removal(spark, sample_dir))
        if "LeftAnti" in plan
    ]
    assert merge_plans
    assert all(
        plan.index("SortMergeJoin") < plan.index("HashAggregate")
        for plan in merge_plans
    )
