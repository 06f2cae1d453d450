"""Tests for effective-dated URL lists against a per-capture replay of the entries. All sites are fictional."""

from datetime import date
from random import Random

from carelake.llm.url_lists import ACTIONS, evaluate_captures, build_validity_intervals
from tests.compare import rows
from tests.llm.corpora import with_conflicting_columns
from tests.tables import make_df

ENTRIES = [
    ("Bad.test.", "2024-03-01", "block", "spam"),
    ("https://bad.test/", "2024-03-01", "remove", None),
    ("bad.test", "2024-06-01", "remove", None),
    *[("bad.test/help", "2024-04-01", "allow", None)] * 2,
    (None, "2024-01-01", "block", None),
    ("", "2024-01-01", "block", None),
    ("good.test", None, "block", None),
    ("good.test", "2024-01-01", None, None),
]


def entries(spark, records):
    return make_df(
        spark, "pattern string, listed_on date, action string, category string", records
    )


def blocked(spark, captures: list[tuple], list_entries: list[tuple]) -> list[bool]:
    captures_df = make_df(
        spark,
        "n int, url string, fetched_at timestamp",
        [(n, *row) for n, row in enumerate(captures)],
    )
    result_df = evaluate_captures(
        with_conflicting_columns(captures_df.selectExpr("*", "1 AS blocked")),
        entries(spark, list_entries),
    )
    return [
        is_blocked
        for _, is_blocked in rows(
            result_df.where("host = 'theirs'").select("n", "blocked")
        )
    ]


def test_builds_validity_intervals_from_entries(spark):
    assert rows(build_validity_intervals(entries(spark, ENTRIES))) == [
        ("bad.test", date(2024, 3, 1), date(2024, 6, 1), "block", "spam"),
        ("bad.test/help", date(2024, 4, 1), None, "allow", None),
    ]


def test_matching_respects_time_host_and_path_boundaries(spark):
    cases = {
        ("http://bad.test", "2024-02-29 23:59:59"): False,
        ("http://bad.test", "2024-03-01"): True,
        ("http://bad.test", "2024-05-31 23:59:59"): True,
        ("http://bad.test", "2024-06-01"): False,
        ("https://good.test@WWW.Bad.Test.:8080/a?b#c", "2024-05-01"): True,
        ("http://notbad.test/bad.test?u=x@bad.test", "2024-05-01"): False,
        ("http://bad.test/help/me", "2024-03-15"): True,
        ("http://bad.test/help/me", "2024-05-01"): False,
        ("http://bad.test/helper", "2024-05-01"): True,
        ("http://" + "a." * 20_000 + "bad.test" + "/b" * 20_000, "2024-05-01"): True,
        ("http://good.test", "2024-05-01"): False,
        ("http://bad.test", None): False,
        ("", "2024-05-01"): False,
        (None, "2024-05-01"): False,
    }
    assert blocked(spark, list(cases), ENTRIES) == list(cases.values())


def test_handles_empty_captures_or_entries(spark):
    assert blocked(spark, [("bad.test", "2024-05-01")] * 2, []) == [False, False]
    assert blocked(spark, [], ENTRIES) == []


def test_blocked_flags_match_reference_replay(spark, any_slices):
    rng = Random(1)

    def sample_host_path_date() -> tuple[str, str, str]:
        host = rng.choice(["a.test", "a.test", "x.a.test", "y.x.a.test", "b.test"])
        return (
            host,
            rng.choice(["", "", "/p", "/p/q", "/r"]),
            f"2024-01-{rng.randint(1, 12):02}",
        )

    list_entries, captures = [
        (*sample_host_path_date(), rng.choice(ACTIONS)) for _ in range(50)
    ], [sample_host_path_date() for _ in range(200)]
    captures += captures[:1] * 100

    def reference_is_blocked(host: str, path: str, day: str) -> bool:
        action_by_specificity = {}
        for entry_host, entry_path, listed_on, action in sorted(
            list_entries, key=lambda entry: (entry[2], ACTIONS.index(entry[3]))
        ):
            if (
                listed_on <= day
                and f".{host}".endswith(f".{entry_host}")
                and f"{path}/".startswith(f"{entry_path}/")
            ):
                action_by_specificity[len(entry_host), len(entry_path)] = action
        return [
            action
            for _, action in sorted(action_by_specificity.items())
            if action != "remove"
        ][-1:] == ["block"]

    urls = [(f"http://{host}{path}", day) for host, path, day in captures]
    patterns = [
        (host + path, day, action, None) for host, path, day, action in list_entries
    ]
    assert blocked(spark, urls, patterns) == [
        reference_is_blocked(*capture) for capture in captures
    ]
