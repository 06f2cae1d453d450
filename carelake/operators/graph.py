"""Graph algorithms as iterative joins, checkpointed to shared storage for cheap recovery from executor loss."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carelake.operators.skew import Dimension, lookup_join
from carelake.workspace import checkpoint_with_count, materialize_with_metrics

_STEPS_PER_HASH = 2
_EDGES_PER_TASK = 1_000_000


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``(node, component)`` for each non-isolated node in the undirected edge list ``(a, b)``.

    Each component is identified by one of its nodes. Uses randomised contraction (Bögeholz, Brand and
    Todor, 2020): each node merges into the node with the lowest hash among itself and its neighbours.
    Each new hash seed shrinks the graph by a constant factor, even along chains, without building adjacency lists.
    A seed is used for two consecutive iterations, so a whole star contracts into its lowest-hash node.
    """
    edges, edge_count = materialize_with_metrics(_normalize_edges(edges), F.count("*"))
    contractions: list[Dimension] = []
    while edge_count:
        seed = F.lit(len(contractions) // _STEPS_PER_HASH)
        min_endpoint = F.least(
            *(
                F.struct(
                    F.xxhash64(seed, endpoint).alias("hash"),
                    F.col(endpoint).alias("node"),
                )
                for endpoint in "ab"
            )
        )
        contraction = Dimension.of(
            edges.select(
                F.explode(F.array("a", "b")).alias("node"), min_endpoint.alias("lower")
            )
            .groupBy("node")
            .agg(F.min("lower")["node"].alias("component"))
        )
        contractions.append(contraction)
        relabelled = edges
        for endpoint in "ab":
            endpoint_lookup = contraction.pick(
                f"node AS {endpoint}", f"component AS new_{endpoint}"
            )
            relabelled = lookup_join(
                relabelled,
                endpoint_lookup,
                [endpoint],
                "inner",
                like=edges,
                size=edge_count,
            )
        edges, edge_count = materialize_with_metrics(
            _normalize_edges(relabelled.selectExpr("new_a AS a", "new_b AS b")),
            F.count("*"),
        )

    if not contractions:
        return edges.toDF("node", "component")
    labels = contractions.pop()
    for contraction in reversed(contractions):
        label_lookup = labels.pick("node AS component", "component AS final")
        joined = lookup_join(
            contraction.rows, label_lookup, ["component"], size=contraction.size
        )
        labels = Dimension.of(
            joined.select("node", F.coalesce("final", "component").alias("component"))
        )
    return labels.rows


def _normalize_edges(edges: DataFrame) -> DataFrame:
    return (
        edges.where("a <> b")
        .selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
        .distinct()
    )


def resolve_chains(links: DataFrame) -> DataFrame:
    """Resolve ``(node, successor)`` links, one row per node, to the terminal node ``last`` and its distance ``hops``.

    Both are null if the chain leads into a cycle. Uses pointer jumping, so a chain of n links takes
    log n iterations. Once an iteration resolves no new chains, all remaining chains lead into cycles.
    """
    chains, node_count = checkpoint_with_count(
        links.selectExpr("node", "successor AS last", "1L AS hops", "false AS ended")
    )
    unresolved_count = node_count
    while previous_unresolved_count := unresolved_count:
        successors = chains.toDF("last", "onward_last", "onward_hops", "onward_ended")
        extended_chains = lookup_join(
            chains, successors, ["last"], size=node_count
        ).selectExpr(
            "node",
            "coalesce(onward_last, last) AS last",
            "hops + coalesce(onward_hops, 0) AS hops",
            "coalesce(onward_ended, true) AS ended",
        )
        chains, unresolved_count = materialize_with_metrics(
            extended_chains, F.count_if(~F.col("ended"))
        )
        if unresolved_count == previous_unresolved_count:
            break
    return chains.selectExpr(
        "node", "if(ended, last, NULL) AS last", "if(ended, hops, NULL) AS hops"
    )


def page_rank(
    nodes: DataFrame,
    edges: DataFrame,
    damping: float = 0.85,
    tolerance: float = 1e-9,
    steps_per_pass: int = 6,
) -> DataFrame:
    """Compute weighted PageRank ``(node, score)`` over distinct ``(source, target, weight)`` edges among ``nodes``.

    Runs power iteration until the L1 change in scores over a pass is within ``tolerance``. Each pass runs as one
    job, in which the edges are shuffled once and each step shuffles only partial sums. The teleport mass is
    measured after each pass, and ranks are rescaled for the next so that every node receives one unit per step.
    """
    out_weights = Dimension.of(
        edges.groupBy("source").agg(F.sum("weight").alias("leaving"))
    )
    edge_probabilities = lookup_join(edges, out_weights, ["source"]).selectExpr(
        "source", "target", f"{damping}D * weight / leaving"
    )
    # Add zero-weight self-loops so that nodes with no incoming edges are not dropped.
    transitions, edge_count = materialize_with_metrics(
        nodes.selectExpr("node", "node AS target", "0D AS chance").union(
            edge_probabilities
        ),
        F.count("*"),
    )
    initial_state = transitions.groupBy("node").agg(
        (1 - F.sum("chance")).alias("jump_chance"), F.lit(1.0).alias("walkers")
    )
    teleport_mass_expr = F.expr("sum(walkers * jump_chance)")
    state, node_count, total_mass, teleport_mass = materialize_with_metrics(
        initial_state, F.count("*"), F.sum("walkers"), teleport_mass_expr
    )

    # Avoid per-step replanning and codegen, which would dominate the runtime. Fixed partitioning allows shuffle reuse.
    session = nodes.sparkSession.newSession()
    session.conf.set("spark.sql.adaptive.enabled", False)
    session.conf.set("spark.sql.codegen.useIdInClassName", False)
    session.conf.set("spark.sql.shuffle.partitions", 2 + edge_count // _EDGES_PER_TASK)
    transitions = session.read.schema(transitions.schema).parquet(
        *transitions.inputFiles()
    )

    delta = math.inf
    while node_count and delta > tolerance * total_mass:
        ranks = previous_ranks = state.select(
            "node",
            "jump_chance",
            (F.col("walkers") * node_count / teleport_mass).alias("walkers"),
        )
        for _ in range(steps_per_pass):
            contributions = transitions.join(ranks.hint("merge"), "node").groupBy(
                F.col("target").alias("node")
            )
            ranks = contributions.agg(F.expr("1 + sum(walkers * chance) AS walkers"))
        next_state = ranks.join(
            previous_ranks.withColumnRenamed("walkers", "before").hint("merge"), "node"
        )
        metrics = (
            F.expr("sum(abs(walkers - before))"),
            F.sum("walkers"),
            teleport_mass_expr,
        )
        state, delta, total_mass, teleport_mass = materialize_with_metrics(
            next_state, *metrics
        )
    return nodes.join(state, "node").select(
        "node", (F.col("walkers") / total_mass).alias("score")
    )
