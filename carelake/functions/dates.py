"""Strict date parsing, UTC calendar fields and age calculation."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

from carelake.functions.text import ColumnOrName, column, full_match

# Reports use a fixed as-of date instead of the system clock so that reruns are reproducible.
REPORT_YEAR = 2024
REPORT_DAY = date(REPORT_YEAR, 12, 31)

SECONDS_PER_DAY = 86_400
MICROS_PER_SECOND = 1_000_000
MICROS_PER_HOUR = 3_600 * MICROS_PER_SECOND
MICROS_PER_DAY = 24 * MICROS_PER_HOUR

# ISO 8601 patterns for a full date, a partial date (year or year-month), and a time with a UTC offset.
DATE_PATTERN = r"[0-9]{4}-[0-9]{2}-[0-9]{2}"
PARTIAL_DATE_PATTERN = r"[0-9]{4}(-(0[1-9]|1[0-2]))?"
_TIME_PATTERN = (
    r"([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9](\.[0-9]+)?(Z|[+-][0-9]{2}(:?[0-9]{2})?)"
)


def real_day(text: ColumnOrName) -> Column:
    """Parse a valid calendar date in exactly ``yyyy-MM-dd`` format, returning null for anything else.

    A plain cast would accept ``1990`` and ``1990-05-06 junk`` and fill in missing parts with defaults.
    """
    text = column(text)
    return F.when(full_match(text, f"(?!0000){DATE_PATTERN}"), text.try_cast("date"))


def require_parsed(parsed: Column, text: ColumnOrName, error_message: str) -> Column:
    """Return ``parsed``, failing the job if a non-null ``text`` value parsed to null."""
    parse_error = F.raise_error(F.concat(F.lit(f"{error_message}: "), text))
    return F.when(F.isnotnull(text), F.coalesce(parsed, parse_error))


def parse_date(text: ColumnOrName, strict: bool = True) -> Column:
    """Parse a date string, preserving nulls. Invalid dates fail the job if ``strict`` and become null otherwise."""
    parsed_date = real_day(text)
    return (
        require_parsed(parsed_date, text, "Not a real yyyy-MM-dd day")
        if strict
        else parsed_date
    )


def instant(text: ColumnOrName) -> Column:
    """Parse a valid ISO 8601 timestamp with seconds and ``Z`` or an offset, returning null for anything else."""
    text = column(text)
    return F.when(
        full_match(text, f"(?!0000){DATE_PATTERN}T{_TIME_PATTERN}"),
        text.try_cast("timestamp"),
    )


def stated_year(text: ColumnOrName) -> Column:
    """Extract the year from a valid full or partial (``yyyy`` or ``yyyy-MM``) date string."""
    is_valid = full_match(text, PARTIAL_DATE_PATTERN) | real_day(text).isNotNull()
    return F.when(is_valid, F.substring(text, 1, 4).try_cast("int"))


def utc_day(time: ColumnOrName) -> Column:
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(time) / SECONDS_PER_DAY).cast("int")
    )


def utc_month(time: ColumnOrName) -> Column:
    """Return the first day of the UTC month."""
    return F.trunc(utc_day(time), "month")


def utc_month_label(time: ColumnOrName) -> Column:
    """Format the UTC month as a partition value: ``yyyy-MM``, or ``unknown`` for a null timestamp."""
    return F.coalesce(F.date_format(utc_day(time), "yyyy-MM"), F.lit("unknown"))


def utc_year(time: ColumnOrName) -> Column:
    return F.year(utc_day(time))


def utc_midnight(day: date) -> Column:
    """Return midnight UTC on ``day`` as a constant timestamp suitable for predicate pushdown."""
    return F.lit(f"{day.isoformat()}T00:00:00Z").cast("timestamp")


def seconds_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the whole seconds from ``start`` to ``end``, rounded toward negative infinity."""
    return F.unix_seconds(F.timestamp_micros(F.unix_micros(end) - F.unix_micros(start)))


def hours_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    return (F.unix_micros(end) - F.unix_micros(start)) / MICROS_PER_HOUR


def age(born: ColumnOrName, as_of_year: int | Column = REPORT_YEAR) -> Column:
    """Return ``as_of_year`` minus the birth year (negative for later births), ignoring birthday and death date."""
    return F.lit(as_of_year) - F.year(born)


def bin_start(value: ColumnOrName, width: int | Column) -> Column:
    """Round an integer down to a multiple of ``width``, such as the lower bound of an age band."""
    value = column(value)
    return value - F.pmod(value, F.lit(width))
