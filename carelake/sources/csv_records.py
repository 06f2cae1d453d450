"""Strict, parallel CSV record reader with support for multiline cells.

Spark's reader either splits a file and corrupts multiline cells, or reads the whole file in one task. It also loses
rows on malformed quoting. Here every task reads plain lines. Under RFC 4180 a line starts inside a quoted cell if and
only if an odd number of quotes precede it in its file, so a running quote count identifies the lines of each record.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F

from carelake.operators.frames import union_by_name
from carelake.sources.csv_documents import has_valid_quoting
from carelake.workspace import stored

# Spark error classes raised when a fragment of a multiline record is parsed as a complete record.
_BAD_RECORD_ERRORS = (
    "USER_RAISED_EXCEPTION",
    "MALFORMED_RECORD_IN_PARSING",
    "MALFORMED_CSV_RECORD",
)


class _RepeatedHeaderError(Exception):
    """Raised when a data line is identical to the header and can only be distinguished from it by position."""


class SingleLineAssumption:
    """Whether a load assumes one record per line (``whole``), instead of scanning the files to check."""

    def __init__(self, whole: bool):
        self.whole = whole
        self._headers: list[tuple[Observation, int]] = []

    def counting_headers(
        self, lines: DataFrame, matches_header: Column, expected_count: int
    ) -> DataFrame:
        self._headers.append((observation := Observation(), expected_count))
        return lines.observe(observation, F.count_if(matches_header).alias("headers"))

    def audit(self, _written_df: DataFrame) -> None:
        """Reject the written rows if the number of lines skipped as headers differs from the number of files."""
        if any(
            observation.get["headers"] != expected_count
            for observation, expected_count in self._headers
        ):
            raise _RepeatedHeaderError


def load_with_multiline_fallback(
    load_fn: Callable[[SingleLineAssumption], DataFrame],
) -> DataFrame:
    """Run ``load_fn`` assuming one record per line, and retry in multiline mode if that assumption fails.

    ``load_fn`` must read records under the given assumption and publish them only after its ``audit`` passes.
    An export with one record per line is read only once. A multiline cell leaves an unclosed quote, which aborts the
    first attempt before anything is published. The retry merges multiline records, so if it fails the export is invalid.
    """
    try:
        return load_fn(SingleLineAssumption(whole=True))
    except _RepeatedHeaderError:
        pass
    except (Py4JJavaError, PySparkException) as error:
        if not any(error_class in str(error) for error_class in _BAD_RECORD_ERRORS):
            raise
    return load_fn(SingleLineAssumption(whole=False))


def read_records(
    spark: SparkSession,
    paths: Sequence[str],
    header_line: str,
    sep: str,
    assumption: SingleLineAssumption | None = None,
) -> DataFrame:
    """Return the raw text of each ``record`` after the header, without its line ending. Blank lines are skipped.

    The job fails on a quote that neither delimits a cell nor is escaped by doubling, and on a file that ends inside
    a quoted cell. No shuffle is needed if every line is a complete record and none duplicates the header.
    If no ``assumption`` is given, the files are scanned first to check this.
    """
    lines = spark.read.text(list(paths), lineSep="\n").select(
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_block_start").alias("split"),
        F.monotonically_increasing_id().alias("line"),
        F.col("value").alias("text"),
        (
            (F.octet_length("value") - F.octet_length(F.replace("value", F.lit('"'))))
            % 2
        ).alias("toggles"),
    )
    matches_header = F.col("text") == header_line
    if assumption is None:
        is_single_line = lines.agg(
            F.sum("toggles"), F.count_if(matches_header)
        ).first() == (0, len(paths))
    elif is_single_line := assumption.whole and header_line.count('"') % 2 == 0:
        lines = assumption.counting_headers(
            lines.select("file", "text"), matches_header, len(paths)
        )
    if is_single_line:
        records = lines.where(~matches_header).select(
            _validate_line_quoting(F.lit(False), F.lit(False), sep).alias("text")
        )
    else:
        # Materialize the lines so all counts agree; a second scan could use different split boundaries.
        records = _merge_multiline_records(stored(lines), sep)
    record = F.nullif(_strip_carriage_return(F.col("text")), F.lit(""))
    return records.select(F.explode(F.array(record)).alias("record")).where(
        "record IS NOT NULL"
    )


def _merge_multiline_records(lines: DataFrame, sep: str) -> DataFrame:
    """Merge consecutive lines spanned by quoted multiline cells into single records."""
    split_window = Window.partitionBy("split", "file").orderBy("line")
    file_window = Window.partitionBy("file")
    prior_split_toggles = F.sum("toggles").over(file_window.orderBy("split")) - F.col(
        "toggles"
    )
    toggle_offset = F.when(
        F.sum("toggles").over(file_window) % 2 == 0, prior_split_toggles
    )
    split_offsets = (
        lines.groupBy("split", "file")
        .agg(F.sum("toggles").alias("toggles"), F.min("line").alias("first_line"))
        .select(
            "split",
            "file",
            "first_line",
            toggle_offset.otherwise(
                _raise_file_error("ends inside a quoted cell")
            ).alias("carried"),
        )
    )
    starts_in_quotes = F.expr("toggled % 2 = 1")
    ends_in_quotes = F.expr("(toggled + toggles) % 2 = 1")
    validated_df = (
        lines.withColumn(
            "in_split", F.sum("toggles").over(split_window) - F.col("toggles")
        )
        .join(split_offsets, ["split", "file"])
        .where("split > 0 OR line > first_line")
        .withColumn("toggled", F.col("carried") + F.col("in_split"))
        .withColumn(
            "text", _validate_line_quoting(starts_in_quotes, ends_in_quotes, sep)
        )
    )
    sorted_lines = F.sort_array(F.collect_list(F.struct("split", "line", "text")))
    merged_df = (
        validated_df.where(starts_in_quotes | ends_in_quotes)
        .groupBy("file", F.expr("toggled div 2"))
        .agg(F.array_join(sorted_lines["text"], "\n").alias("text"))
    )
    return union_by_name(
        df.select("text")
        for df in (validated_df.where(~(starts_in_quotes | ends_in_quotes)), merged_df)
    )


def _validate_line_quoting(
    starts_in_quotes: Column, ends_in_quotes: Column, sep: str
) -> Column:
    """Return the line's text, or fail the job if its quoting is invalid after balancing the quotes of multiline cells."""
    opening_quote, closing_quote = (
        F.when(in_quotes, '"').otherwise("")
        for in_quotes in (starts_in_quotes, ends_in_quotes)
    )
    is_valid = has_valid_quoting(
        F.concat(opening_quote, "text", closing_quote, F.lit("\n")), sep
    )
    return F.when(is_valid, F.col("text")).otherwise(
        _raise_file_error("has broken quoting")
    )


def _strip_carriage_return(text: Column) -> Column:
    return F.when(text.endswith("\r"), F.left(text, F.length(text) - 1)).otherwise(text)


def _raise_file_error(message: str) -> Column:
    return F.raise_error(F.concat("file", F.lit(f" {message}")))
