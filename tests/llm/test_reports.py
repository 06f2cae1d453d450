"""Tests for the reports against their reference SQL, and on edge-case and empty tables."""

import pytest

from carelake.llm import queries, sql
from tests.compare import rows
from tests.llm.corpora import assert_matches_sql
from tests.tables import read_records

REPORTS_WITH_SQL = [
    "exact_duplicate_groups",
    "repeated_line_removal",
    "near_duplicate_classes",
    "nearest_embeddings",
]
REPORTS_WITHOUT_SQL = [
    "packed_documents",
    "source_mix",
    "language_model_scores",
    "quality_scores",
    "toxicity_scores",
]


@pytest.mark.parametrize("tables", ["sample_dir", "odd_corpus", "empty_corpus"])
@pytest.mark.parametrize("name", REPORTS_WITH_SQL)
def test_report_matches_reference_sql(spark, request, name, tables):
    data_dir = request.getfixturevalue(tables)
    assert_matches_sql(
        getattr(queries, name)(spark, data_dir), getattr(sql, name.upper()), data_dir
    )


@pytest.mark.parametrize("tables", ["odd_corpus", "empty_corpus"])
@pytest.mark.parametrize("name", REPORTS_WITHOUT_SQL)
def test_report_covers_every_document_without_nulls_or_nans(
    spark, request, name, tables
):
    data_dir = request.getfixturevalue(tables)
    actual = rows(getattr(queries, name)(spark, data_dir).drop("source", "spans"))
    assert {row[0] for row in actual} == {
        row["doc_id"] for row in read_records(data_dir, "documents")
    }
    assert all(value is not None and value == value for row in actual for value in row)
