"""Boundary-value tests for column expressions."""

from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from carelake.functions import dates, json, text
from tests.compare import rows
from tests.tables import at, make_df


def evaluate(spark, column_fn, data_type: str, values) -> dict:
    values = list(values)
    results = rows(
        make_df(spark, f"n int, value {data_type}", enumerate(values)).select(
            "n", column_fn(F.col("value"))
        )
    )
    return {values[index]: result for index, result in results}


def with_parsed_json(column_fn):
    return lambda json_col: column_fn(F.parse_json(json_col))


def test_only_valid_full_iso_dates_are_parsed(spark):
    invalid = [
        "1990",
        "1990-05",
        "1990-5-6",
        "1990-02-30",
        "2023-02-29",
        "1990-05-06 x",
        " 1990-05-06",
        "1990-05-06\n",
    ]
    expected = {
        "2024-02-29": date(2024, 2, 29),
        "0001-01-01": date.min,
    } | dict.fromkeys([*invalid, "0000-01-01", None])
    assert evaluate(spark, dates.real_day, "string", expected) == expected


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_parse_date_preserves_null_and_raises_on_invalid_input(spark, ansi):
    session = spark.newSession()
    session.conf.set("spark.sql.ansi.enabled", ansi)
    assert evaluate(session, dates.parse_date, "string", [None]) == {None: None}
    with pytest.raises(Exception, match="Not a real yyyy-MM-dd day: 1990"):
        evaluate(session, dates.parse_date, "string", ["1990"])


def test_instant_requires_seconds_and_utc_offset(spark):
    equivalent = [
        "2024-03-01T09:30:00Z",
        "2024-03-01T11:30:00+02:00",
        "2024-02-29T23:30:00.000-10:00",
    ]
    invalid = [
        "2024-03-01",
        "2024-03-01T09:30Z",
        "2024-03-01T09:30:00",
        "2024-02-30T09:30:00Z",
        "2024-03-01T24:00:00Z",
    ]
    expected = dict.fromkeys(equivalent, at("2024-03-01 09:30")) | dict.fromkeys(
        invalid
    )
    assert evaluate(spark, dates.instant, "string", expected) == expected


def test_year_is_extracted_from_partial_dates(spark):
    expected = {
        "1990": 1990,
        "1990-12": 1990,
        "1990-05-06": 1990,
        "1990-13": None,
        "1990-02-30": None,
        "90": None,
    }
    assert evaluate(spark, dates.stated_year, "string", expected) == expected


def test_utc_day_truncates_timestamps_before_and_after_epoch(spark):
    expected = {
        "2024-12-31 23:59:59.999999": date(2024, 12, 31),
        "1969-12-31 23:59:59.5": date(1969, 12, 31),
    }
    assert evaluate(spark, dates.utc_day, "timestamp", expected) == expected


def test_seconds_between_floors_positive_and_negative_durations(spark):
    expected = {"2024-01-01 00:00:01.9": 1, "2023-12-31 23:59:59.9": -1}
    midnight = dates.utc_midnight(date(2024, 1, 1))
    assert (
        evaluate(
            spark,
            lambda end: dates.seconds_between(midnight, end),
            "timestamp",
            expected,
        )
        == expected
    )


def test_age_uses_birth_year_only_and_can_be_negative(spark):
    expected = {"2000-12-31": 24, "2000-01-01": 24, "2025-06-01": -1, None: None}
    assert evaluate(spark, dates.age, "date", expected) == expected


def test_bin_start_floors_to_multiple_of_width(spark):
    expected = {-11: -20, -1: -10, 0: 0, 9: 0, 10: 10, None: None}
    assert (
        evaluate(spark, lambda value: dates.bin_start(value, 10), "int", expected)
        == expected
    )


def test_full_name_propagates_null_and_preserves_whitespace(spark):
    expected = {" Ana": " Ana Wu", None: None}
    assert (
        evaluate(
            spark,
            lambda first_name: text.full_name(first_name, F.lit("Wu")),
            "string",
            expected,
        )
        == expected
    )


def test_reading_parses_only_plain_decimal_numbers(spark):
    expected = {"-3.25": -3.25, "007": 7.0} | dict.fromkeys(
        ["<0.5", "NaN", "1e3", " 5", "5\n", ".5", "1.1234567", ""]
    )
    assert evaluate(spark, text.reading, "string", expected) == expected


def test_one_decimal_rounds_half_away_from_zero(spark):
    expected = {28.25: "28.3", -0.25: "-0.3", 40.0: "40.0", None: None}
    assert evaluate(spark, text.one_decimal, "double", expected) == expected


def test_extract_json_text_unquotes_values_and_returns_null_for_missing_path(spark):
    expected = {
        r'{"a":["é"]}': "é",
        '{"a":[7]}': "7",
        '{"a":[true]}': "true",
        '{"a":["null"]}': "null",
    }
    expected |= dict.fromkeys(['{"a":[null]}', '{"a":[]}', '{"a":"text"}', "{}"])
    assert (
        evaluate(
            spark,
            with_parsed_json(lambda value: json.extract_json_text(value, "$.a[0]")),
            "string",
            expected,
        )
        == expected
    )


def test_json_extraction_can_be_chained(spark):
    expected = {'{"a":{"b":"x"}}': "x", '{"a":1}': None}
    extract_nested = with_parsed_json(
        lambda value: json.extract_json_text(json.extract_json(value, "$.a"), "$.b")
    )
    assert evaluate(spark, extract_nested, "string", expected) == expected


def test_json_type_identifies_each_type(spark):
    expected = {
        '"12"': "string",
        '""': "string",
        "-1": "number",
        "1e30": "number",
        "false": "boolean",
    }
    expected |= {"{}": "object", "[1]": "array", "null": None}
    assert (
        evaluate(spark, with_parsed_json(json.json_type), "string", expected)
        == expected
    )


def test_json_number_casts_to_decimal_without_floating_point_error(spark):
    expected = {
        "1.005": Decimal("1.01"),
        "-0.125": Decimal("-0.13"),
        '"12"': None,
        "true": None,
        "1e30": None,
    }
    expected["1234567890123456.78"] = Decimal("1234567890123456.78")
    parse_amount = with_parsed_json(
        lambda value: json.json_number(value, "decimal(18,2)")
    )
    assert evaluate(spark, parse_amount, "string", expected) == expected
