"""Column expressions for strings, numeric readings and monetary amounts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str

MONEY_TOTAL_TYPE = "decimal(22,2)"
READING_DECIMAL_TYPE = "decimal(18,6)"
_NUMERIC_READING_PATTERN = r"-?[0-9]{1,12}(\.[0-9]{1,6})?"


def column(value: ColumnOrName) -> Column:
    return F.col(value) if isinstance(value, str) else value


def full_match(text: ColumnOrName, pattern: str) -> Column:
    """Check whether the entire string matches ``pattern``. Unlike ``$``, this does not allow a trailing newline."""
    return column(text).rlike(rf"\A(?:{pattern})\z")


def is_non_empty(text: ColumnOrName) -> Column:
    """Return a filter condition that excludes null and empty strings."""
    return column(text) != ""


def empty_to_null(text: ColumnOrName) -> Column:
    return F.nullif(text, F.lit(""))


def full_name(first_name: ColumnOrName, last_name: ColumnOrName) -> Column:
    """Concatenate the first and last name with a space, without trimming. Return null if either is null."""
    return F.concat(first_name, F.lit(" "), last_name)


def is_numeric_reading(text: ColumnOrName) -> Column:
    """Check whether an observation value is a plain number rather than ``<0.5``, ``NaN``, an answer or free text."""
    return full_match(text, _NUMERIC_READING_PATTERN)


def reading(text: ColumnOrName, as_type: str = "double") -> Column:
    """Cast an observation value to ``as_type``, returning null if it is not a plain number."""
    return F.when(is_numeric_reading(text), column(text).try_cast(as_type))


def one_decimal(number: ColumnOrName) -> Column:
    """Format a number to one decimal place for reports, rounding half away from zero."""
    return column(number).cast("decimal(18,1)").cast("string")


def sum_money(amount: ColumnOrName) -> Column:
    """Return the exact sum of a group's non-null amounts, or 0 if there are none."""
    return F.coalesce(F.sum(amount), F.lit(0)).cast(MONEY_TOTAL_TYPE)


def has_conflicting_values(value: ColumnOrName) -> Column:
    """Check whether a group has multiple distinct non-null values, avoiding the extra shuffle of a distinct count."""
    return ~F.min(value).eqNullSafe(F.max(value))
