"""Point-in-time URL filtering: each capture is checked against the block and allow rules in effect when it was fetched.

A pattern is a host with an optional path, such as ``example.org`` or ``example.org/forum``. It also matches
subdomains and subpaths, comparing whole host labels and path segments. Scheme, user info, port, query, fragment
and host case are ignored.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from carelake.functions.dates import utc_day
from carelake.operators.frames import unique_name
from carelake.operators.skew import Dimension, lookup_join

# In ascending precedence, used to resolve multiple entries for the same pattern and day.
ACTIONS = ["remove", "allow", "block"]
_URL_REGEX = r"^\s*(?:[A-Za-z][A-Za-z0-9+.-]*+://|//)?(?:[^/?#]*@)?(\[[^\]/]*\]|[^/?#:\s]*)[^/?#]*([^?#\s]*)"


def build_validity_intervals(entries: DataFrame) -> DataFrame:
    """Build ``(pattern, valid_from, valid_until, action, category)`` from ``(pattern, listed_on, action, category)``.

    A block or allow entry is valid from its date (inclusive) until the date of the pattern's next entry (exclusive).
    A null ``valid_until`` is open-ended. A remove entry only closes the previous interval. Entries without a host,
    a date or a known action are ignored. Entries are deduplicated per pattern and day, which bounds history size.
    """
    precedence = F.array_position(F.lit(ACTIONS), F.col("action"))
    host, path = _split_url("pattern")
    return (
        entries.where((precedence > 0) & (F.size(host) > 0) & F.isnotnull("listed_on"))
        .groupBy(
            _build_url_pattern(host, path).alias("pattern"),
            F.col("listed_on").alias("valid_from"),
        )
        .agg(F.max(F.struct(precedence, "action", "category")).alias("entry"))
        .withColumn(
            "valid_until",
            F.lead("valid_from").over(
                Window.partitionBy("pattern").orderBy("valid_from")
            ),
        )
        .select(
            "pattern", "valid_from", "valid_until", "entry.action", "entry.category"
        )
        .where("action <> 'remove'")
    )


def evaluate_captures(captures: DataFrame, entries: DataFrame) -> DataFrame:
    """Add a ``blocked`` flag and the matching ``rule``, if any, to ``captures`` (``url``, ``fetched_at``).

    Among the rules that match the URL on the UTC fetch date, the longest host takes precedence, then the longest
    path, so a page can be allowed within a blocked site. A capture without a host or timestamp matches no rule.
    All rows, including duplicates, are preserved, as are all columns other than ``rule`` and ``blocked``.

    To handle skew, captures are first reduced to distinct keys of date and URL, truncated to the maximum pattern
    depth. Each key is evaluated once, even if its host accounts for a third of all captures.
    """
    interval = F.struct("pattern", "action", "category", "valid_from", "valid_until")
    by_pattern = build_validity_intervals(entries).groupBy("pattern")
    histories = Dimension.of(by_pattern.agg(F.collect_list(interval).alias("history")))
    max_depths = histories.rows.agg(
        *(F.coalesce(F.max(F.size(part)), F.lit(0)) for part in _split_url("pattern"))
    )
    max_labels, max_segments = max_depths.first()

    join_key, (host, path) = unique_name("visit"), _split_url("url")
    join_key_expr = F.struct(
        F.slice(host, 1, max_labels).alias("host"),
        F.slice(path, 1, max_segments).alias("path"),
        utc_day("fetched_at").alias("day"),
    )
    captures = captures.drop("rule", "blocked").withColumn(join_key, join_key_expr)
    candidate_patterns = (
        captures.select(join_key)
        .distinct()
        .select(join_key, f"{join_key}.*")
        .where("size(host) > 0")
        .withColumn("labels", F.explode(F.sequence(F.lit(1), F.size("host"))))
        .withColumn("segments", F.explode(F.sequence(F.lit(0), F.size("path"))))
        .withColumn(
            "pattern",
            _build_url_pattern(
                F.slice("host", 1, "labels"), F.slice("path", 1, "segments")
            ),
        )
    )
    active_rule = F.expr(
        "get(filter(history, it -> it.valid_from <= day AND coalesce(day < it.valid_until, true)), 0)"
    )
    matched_rules = (
        lookup_join(candidate_patterns, histories, ["pattern"], "inner")
        .withColumn("rule", active_rule)
        .where("rule IS NOT NULL")
        .groupBy(join_key)
        .agg(F.max_by("rule", F.struct("labels", "segments")).alias("rule"))
    )
    captures_with_rules = lookup_join(
        captures, Dimension.large(matched_rules), [join_key]
    ).drop(join_key)
    return captures_with_rules.withColumn("blocked", F.expr("rule.action <=> 'block'"))


def _split_url(url: str) -> tuple[Column, Column]:
    """Split a URL column into host labels (top-level domain first) and path segments."""
    labels = F.split(F.lower(F.regexp_extract(url, _URL_REGEX, 1)), r"\.")
    segments = F.split(F.regexp_extract(url, _URL_REGEX, 2), "/")
    return F.reverse(F.array_remove(labels, "")), F.array_remove(segments, "")


def _build_url_pattern(host: Column, path: Column) -> Column:
    return F.concat_ws("/", F.array_join(F.reverse(host), "."), path)
