"""Helpers for building small test corpora. All text is synthetic."""

from __future__ import annotations

import re
import string
from collections.abc import Iterable
from pathlib import Path
from random import Random

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carelake.llm.corpus import SCHEMAS
from tests.compare import assert_tables_equal
from tests.tables import make_arrow_table, make_df

# Column names that the operators use internally.
CONFLICTING_COLUMNS = """
    hash digest content rank id size key group bucket label node a b count score features prompt ids start length
    document line number numbers lines batch row rare gain plan copies keep_id kept text_hash visit history day host
""".split()


def generate_text(rng: Random, num_words: int) -> str:
    syllables = ["an", "er", "on", "th", "ing", "es", "ou", "re", "é", "la", "ti", "mo"]
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(num_words)
    )


EDGE_CASE_TEXTS = [
    None,
    None,
    "",
    " \t\n\v\f\r ",
    "\n",
    "one",
    "ONE ",
    "o n e",
    "one two three",
    "One  two\nthree",
    "Éa éa \N{KELVIN SIGN} İ",
    "éa éa k İ",
    "no\N{NO-BREAK SPACE}break\N{NO-BREAK SPACE}  \x85 \N{EM SPACE} \n\N{IDEOGRAPHIC SPACE}\n\nx\x1f  y",
    "nul\0 nul\0\0 nul 😀😀 日本語 it's <|endoftext|>",
    "x" * 70_000,
    generate_text(Random(0), 60_000),
]


def lowered(text: str | None) -> str:
    return (text or "").translate(
        str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
    )


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", lowered(text))


def documents(spark: SparkSession, records: Iterable[tuple]) -> DataFrame:
    """Build a ``(doc_id, text)`` DataFrame with extra columns that collide with the operators' internal column names."""
    return with_conflicting_columns(
        make_df(spark, "doc_id bigint, text string", records)
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(dict.fromkeys(CONFLICTING_COLUMNS, F.lit("theirs")))


def write_corpus(output_dir: Path, **tables: Iterable[dict]) -> str:
    """Write all corpus tables as Parquet and return the directory path. Omitted tables are written empty."""
    for name, schema in SCHEMAS.items():
        pq.write_table(
            make_arrow_table(schema, tables.get(name, [])),
            output_dir / f"{name}.parquet",
        )
    return str(output_dir)


def assert_matches_sql(df: DataFrame, query: str, data_dir: str) -> None:
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.execute(
                f"CREATE VIEW {name} AS SELECT * FROM '{data_dir}/{name}.parquet'"
            )
        assert_tables_equal(df.toArrow(), pa.table(connection.sql(query)))
