"""Tests that CSV exports are read losslessly, with columns matched by header name."""

import csv
import gzip
from collections import Counter
from random import Random

import pytest

from carelake.sources.csv_exports import (
    read_csv,
    read_export,
    read_typed_export,
    write_export,
)
from carelake.sources.csv_records import (
    SingleLineAssumption,
    load_with_multiline_fallback,
)
from tests.compare import rows
from tests.tables import at, make_df

CELLS = [
    "007",
    " padded ",
    "a,b",
    'say "hi"',
    '"',
    "one\ntwo",
    "one\r\ntwo",
    "\n\n",
    "a\rb",
    "\\",
    "#",
    "é😀",
    None,
]


def write_edge_case_csv(path, line_end: str, values=CELLS) -> Counter:
    rng = Random(1)
    records = [
        (str(i % 150), rng.choice(values), rng.choice(values)) for i in range(200)
    ]
    with path.open("w", newline="", encoding="utf-8-sig") as file:
        csv.writer(file, lineterminator=line_end).writerows(
            [("n", "A", "B"), *records[:99], (), *records[99:]]
        )
    return Counter(records)


@pytest.fixture
def small_splits(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "173")
    session.conf.set("spark.carelake.rowsPerSlice", "40")
    return session


@pytest.fixture(params=["spark", "small_splits"])
def any_splits(request):
    return request.getfixturevalue(request.param)


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_values_are_preserved_for_any_split_size(any_splits, tmp_path, line_end):
    expected = write_edge_case_csv(
        tmp_path / "one.csv", line_end
    ) + write_edge_case_csv(tmp_path / "two.csv", line_end)
    assert (
        Counter(rows(read_export(any_splits, str(tmp_path), ["n", "a", "b"])))
        == expected
    )


def test_large_file_without_multiline_fields_is_split_without_shuffle(
    small_splits, tmp_path
):
    expected = write_edge_case_csv(tmp_path / "one.csv", "\n", CELLS[:5])
    df = read_export(small_splits, str(tmp_path), ["n", "a", "b"])
    assert df.rdd.getNumPartitions() > 10
    assert Counter(rows(df)) == expected


def test_multiline_field_can_span_multiple_splits(small_splits, tmp_path):
    note = "a line of a long note\n" * 50
    (tmp_path / "notes.csv").write_text(f'n,note\n1,"{note}"\n2,short')
    df = read_export(small_splits, str(tmp_path), ["n", "note"])
    assert rows(df) == [("1", note), ("2", "short")]


@pytest.mark.parametrize(
    ("damage", "complaint"),
    [
        ("1\n", "MALFORMED"),
        ("1,2,3\n", "MALFORMED"),
        ('"cut off,2\n', "ends inside a quoted cell"),
        ('1,"cut off', "ends inside a quoted cell"),
        ('1,"never closed\n' + "3,4\n" * 90, "ends inside a quoted cell"),
        ('1,O"Neil\n3,4\n', "ends inside a quoted cell"),
        ('1,O"Neil\n3,D"Arcy\n', "has broken quoting"),
        ('1,"never closed\n3,"nor this\n', "has broken quoting"),
        ('1,"closed" early\n', "has broken quoting"),
    ],
    ids=lambda text: text[:20],
)
def test_malformed_record_raises_for_any_split_size(
    any_splits, tmp_path, damage, complaint
):
    # The malformed records are synthetic.
    (tmp_path / "bad.csv").write_text("a,b\n" + "1,2\n" * 90 + damage)
    with pytest.raises(Exception, match=complaint):
        rows(read_export(any_splits, str(tmp_path), ["a"]))


@pytest.mark.parametrize(
    "piece",
    ['end",2', "middle", "no,number", "wide," * 30_000],
    ids=lambda text: text[:9],
)
def test_field_fragment_triggers_multiline_fallback(spark, tmp_path, piece):
    # These synthetic fragments mimic the line a task reads in isolation when its split starts inside a multiline field.
    (tmp_path / "a.csv").write_text(f"note,n\n{piece}\n")
    single_line_flags = []

    def load(assumption: SingleLineAssumption) -> None:
        single_line_flags.append(assumption.whole)
        if assumption.whole:
            rows(
                read_typed_export(
                    spark, str(tmp_path), "note string, n int", guess=assumption
                )
            )

    load_with_multiline_fallback(load)
    assert single_line_flags == [True, False]


def test_only_first_line_is_treated_as_header(any_splits, tmp_path):
    (tmp_path / "joined.csv").write_text("a,b\n1,2\n" * 50)
    assert Counter(rows(read_export(any_splits, str(tmp_path), ["a"]))) == {
        ("1",): 50,
        ("a",): 49,
    }


def test_columns_are_matched_by_name_across_different_headers(spark, tmp_path):
    (tmp_path / "1.csv").write_text("Id;ZIP\n1;01234\n")
    (tmp_path / "2.csv.gz").write_bytes(
        gzip.compress(b"zip\textra\tID\tId\n02134\tx,y\t2\tignored\n")
    )
    assert rows(read_export(spark, str(tmp_path), ["Id", "ZIP"])) == [
        ("1", "01234"),
        ("2", "02134"),
    ]


def test_read_csv_infers_schema(spark, tmp_path):
    (tmp_path / "a.csv").write_text('n,born,name\n1,1980-03-15,"A ""B"""\n')
    assert read_csv(spark, str(tmp_path)).dtypes == [
        ("n", "int"),
        ("born", "date"),
        ("name", "string"),
    ]


def test_typed_values_round_trip(spark, tmp_path):
    schema_ddl = "text string, day date, time timestamp, amount decimal(12,2), n int"
    records = [
        (value, "0001-01-01", "1969-12-31 23:59:59.999999", "-0.05", -7)
        for value in CELLS
    ]
    source_df = make_df(spark, schema_ddl, [*records, {}])
    write_export(source_df, str(tmp_path / "export"))
    assert rows(read_typed_export(spark, str(tmp_path / "export"), schema_ddl)) == rows(
        source_df
    )


def test_timestamp_accepts_space_separator(spark, tmp_path):
    (tmp_path / "a.csv").write_text("value\n2024-03-01 11:30:00+02:00\n")
    assert rows(read_typed_export(spark, str(tmp_path), "value timestamp")) == [
        (at("2024-03-01 09:30"),)
    ]


@pytest.mark.parametrize(
    ("kind", "cell"),
    [
        ("int", "1.5"),
        ("date", "1990"),
        ("timestamp", "2024-03-01"),
        ("decimal(12,2)", "1.005"),
    ],
)
def test_type_mismatch_raises(spark, tmp_path, kind, cell):
    (tmp_path / "a.csv").write_text(f"value\n{cell}\n")
    with pytest.raises(Exception, match="Column value holds a value that is not a"):
        rows(read_typed_export(spark, str(tmp_path), f"value {kind}"))
