"""Parse whole CSV files stored in a string column, each with its own header.

Spark's CSV reader applies one schema to all files and silently tolerates malformed quoting. Deliveries
must be validated per file, so their text is split into records and cells with regular expressions.
The format is RFC 4180 with LF or CRLF line endings; blank lines are skipped.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Possessive quantifiers keep matching linear in time and avoid stack overflows on large files.
_QUOTED_CELL_REGEX = r'"(?:[^"]++|"")*+"'
_RECORD_REGEX = r'(?:"[^"]*+"|[^"\r\n]++|\r(?!\n))++'


def has_valid_quoting(text: Column, sep: str = ",") -> Column:
    """Return whether every quote opens a cell, closes a cell or is escaped by doubling inside a quoted cell."""
    return text.rlike(
        rf'\A(?:[^"]++|(?<![^{sep}\n]){_QUOTED_CELL_REGEX}(?=[{sep}]|\r?\n|\z))*+\z'
    )


def split_files(files_df: DataFrame, text_column: str = "csv_text") -> DataFrame:
    """Split each file's text into a header and records, and drop the text column.

    ``header`` holds the uppercased column names and ``records`` the raw text of each data record.
    Both are null if the file is empty or has ``broken_quoting``.
    """
    text = F.ltrim(text_column, F.lit("\N{BYTE ORDER MARK}"))
    lines = F.col("_lines")
    return (
        files_df.withColumn(
            "_lines",
            F.when(
                has_valid_quoting(text),
                F.regexp_extract_all(text, F.lit(_RECORD_REGEX), 0),
            ),
        )
        .withColumns(
            {
                "broken_quoting": F.isnotnull(text_column) & lines.isNull(),
                "header": cells_of(F.upper(F.get(lines, 0))),
                "records": F.when(F.size(lines) > 0, F.slice(lines, 2, F.size(lines))),
            }
        )
        .drop("_lines", text_column)
    )


def explode_records(split_df: DataFrame) -> DataFrame:
    """Explode the output of ``split_files`` into one row per record.

    Adds a 1-based ``record_no``, the parsed ``cells``, and ``fit`` (whether the cell count matches the header).
    """
    return (
        split_df.select(
            "*",
            F.posexplode(F.transform("records", cells_of)).alias("record_no", "cells"),
        )
        .withColumns(
            {
                "record_no": F.col("record_no") + 1,
                "fit": F.size("cells") == F.size("header"),
            }
        )
        .drop("records", "broken_quoting")
    )


def cells_of(record: Column) -> Column:
    """Parse a well-formed CSV record into an array of unquoted cells."""
    raw_cells = F.regexp_extract_all(
        F.concat(record, F.lit(",")), F.lit(f"({_QUOTED_CELL_REGEX}|[^,]*+),"), 1
    )
    return F.when(record.contains('"'), F.transform(raw_cells, _unquote)).otherwise(
        F.split(record, ",")
    )


def cell(column_name: str, cells: Column | str = "cells") -> Column:
    """Return the cell for the first header matching ``column_name``, or null if it is empty or no header matches."""
    position = F.array_position("header", column_name.upper()).cast("int") - 1
    return F.nullif(F.get(cells, position), F.lit(""))


def _unquote(written: Column) -> Column:
    inner_text = F.substring(written, 2, F.length(written) - 2)
    return F.when(
        written.startswith('"'), F.replace(inner_text, F.lit('""'), F.lit('"'))
    ).otherwise(written)
