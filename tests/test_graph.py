"""Tests for graph algorithms against pure-Python reference results."""

from collections import Counter, defaultdict
from itertools import pairwise
from random import Random

import pytest

from carelake.marts.utilization import referral_rank
from carelake.operators.graph import connected_components, resolve_chains, page_rank
from tests.compare import rows
from tests.tables import make_df, read_records


def reference_pagerank(nodes: list, edges: Counter, damping: float) -> dict:
    out_weights = Counter()
    for (source, _), weight in edges.items():
        out_weights[source] += weight
    scores = dict.fromkeys(nodes, 1 / len(nodes))
    for _ in range(200):
        contributions = dict.fromkeys(nodes, 0.0)
        for (source, target), weight in edges.items():
            contributions[target] += (
                damping * scores[source] * weight / out_weights[source]
            )
        teleport_mass = (1 - sum(contributions.values())) / len(nodes)
        scores = {
            node: contribution + teleport_mass
            for node, contribution in contributions.items()
        }
    return scores


def test_connected_components_of_chain_star_and_cycle(spark, any_slices):
    chain = Random(1).sample(range(60), 60)
    star = [(100, leaf) for leaf in range(101, 160)]
    edges_df = make_df(
        spark,
        "a int, b int",
        [*pairwise(chain), *star, (200, 201), (201, 200), (300, 300)],
    )
    nodes_by_component = defaultdict(list)
    for node, component in rows(connected_components(edges_df)):
        nodes_by_component[component].append(node)
    assert sorted(nodes_by_component.values()) == [
        list(range(60)),
        list(range(100, 160)),
        [200, 201],
    ]


def test_long_chain_forms_single_component(spark):
    components_df = connected_components(
        spark.range(100_000).selectExpr("id AS a", "id + 1 AS b")
    )
    assert rows(components_df.groupBy("component").count().select("count")) == [
        (100_001,)
    ]


def test_resolve_chains_returns_terminal_node_or_null_for_cycles(spark):
    chain = list(pairwise(range(40)))
    fan_in = [(node, 0) for node in range(100, 130)]
    cyclic_edges = [(200, 201), (201, 202), (202, 201), (300, 300)]
    actual = rows(
        resolve_chains(
            make_df(spark, "node int, successor int", chain + fan_in + cyclic_edges)
        )
    )
    assert actual == [
        *((node, 39, 39 - node) for node, _ in chain),
        *((node, 39, 40) for node, _ in fan_in),
        *((node, None, None) for node, _ in cyclic_edges),
    ]


@pytest.mark.parametrize("steps_per_pass", [3, 8])
def test_page_rank_with_dangling_and_isolated_nodes(spark, steps_per_pass):
    edges = Counter({("a", "b"): 3, ("a", "c"): 1, ("b", "a"): 1, ("b", "d"): 2})
    ranks_df = page_rank(
        make_df(spark, "node string", zip("abcde")),
        make_df(
            spark,
            "source string, target string, weight bigint",
            [(*edge, w) for edge, w in edges.items()],
        ),
        damping=0.5,
        steps_per_pass=steps_per_pass,
    )
    assert dict(rows(ranks_df)) == pytest.approx(
        reference_pagerank(list("abcde"), edges, 0.5), abs=1e-9
    )


@pytest.mark.parametrize("tables", ["sample_dir", "awkward_dir"])
def test_referral_rank_matches_reference_pagerank(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    providers = [row["id"] for row in read_records(data_dir, "organizations")]
    encounters = {
        (row["patient"], row["start_time"], row["id"], row["organization"])
        for row in read_records(data_dir, "encounters")
        if row["patient"] is not None
        and row["start_time"]
        and row["organization"] in providers
    }
    transitions = Counter(
        (a[3], b[3])
        for a, b in pairwise(sorted(encounters))
        if a[0] == b[0] and a[3] != b[3]
    )
    out_counts, in_counts = (
        Counter(endpoints) for endpoints in zip(*transitions.elements(), strict=True)
    )

    actual = rows(referral_rank(spark, data_dir))
    assert [row[:3] for row in actual] == [
        (org, in_counts[org], out_counts[org]) for org in sorted(providers)
    ]
    assert {row[0]: row[3] for row in actual} == pytest.approx(
        reference_pagerank(providers, transitions, 0.85), abs=1e-9
    )
