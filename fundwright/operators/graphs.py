"""Iterative graph algorithms built from joins and aggregations. Each runs until convergence.

Neighbours are never collected into adjacency lists. Each pass is materialized to shared storage,
so losing an executor requires recomputing at most one pass.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundwright.operators.grouping import aggregate
from fundwright.operators.intermediate import materialize
from fundwright.operators.joins import lookup_join, explode_salts, with_salt
from fundwright.operators.skew import key_hash, key_sample, pieces_of_key

# With a fixed hash seed, any star graph contracts in two passes; reseeding only halves it per pass.
PASSES_PER_HASH = 3
# A multiple of the most common cycle lengths, two and three.
STEPS_PER_PASS = 6
# Capped because each extrapolation slightly increases the error in cycles of other lengths.
MAX_EXTRAPOLATIONS = 2


def connected_components(edges: DataFrame) -> DataFrame:
    """Find the connected components of undirected `edges` (`a`, `b`) as `node` and `component`.

    Each component is labelled with one of its nodes. In each pass, every node is contracted into
    the node with the lowest hash among itself and its neighbours. A new hash seed shrinks the graph
    by a constant factor in expectation, so even a long chain takes few passes (Bögeholz, Brand and
    Todor, "In-database connected component analysis", 2020).
    """
    mappings = []
    while not mappings or not edges.isEmpty():
        neighbours = edges.selectExpr(
            "stack(4, a, b, b, a, a, a, b, b) AS (node, near)"
        )
        representative = (
            f"min_by(near, xxhash64({len(mappings) // PASSES_PER_HASH}, near))"
        )
        mapping = materialize(aggregate(neighbours, ["node"], component=representative))
        mappings.append(mapping)
        mapped = edges.filter("a != b")
        sample = key_sample(edges)
        for side in ("a", "b"):
            mapped = lookup_join(
                mapped, mapping.toDF(side, f"new_{side}"), [side], sample=sample
            )
        contracted = mapped.selectExpr(
            "least(new_a, new_b) AS a", "greatest(new_a, new_b) AS b"
        )
        edges = materialize(contracted.filter("a != b").distinct())

    labels = mappings.pop()
    for mapping in reversed(mappings):
        joined = lookup_join(
            mapping, labels.toDF("component", "later"), ["component"], "left"
        )
        labels = joined.selectExpr("node", "coalesce(later, component) AS component")
    return labels


def trace_roots(nodes: DataFrame) -> DataFrame:
    """Follow each `node`'s `parent` links to its root, returning `node`, `root` and `steps`.

    A node whose parent is null or missing from `nodes` is a root. If a path leads into a cycle,
    `root` and `steps` are null. Pointer jumping doubles the distance covered in each pass, so a
    pass resolves at least one node while any unresolved path has a root. Once a pass makes no
    progress, all remaining paths lead into cycles.
    """
    nodes = materialize(nodes)
    parents = nodes.selectExpr("node AS parent", "true AS has_parent")
    linked = materialize(lookup_join(nodes, parents, ["parent"], "left"))
    paths = linked.filter("has_parent").selectExpr(
        "node", "parent AS reached", "1L AS steps", "false AS settled"
    )
    prev_unresolved = None
    num_unresolved = paths.count()
    while num_unresolved not in (0, prev_unresolved):
        hops = paths.toDF("reached", "next_reached", "next_steps", "next_settled")
        extended = lookup_join(
            paths.filter("NOT settled"), hops, ["reached"], "left"
        ).selectExpr(
            "node",
            "coalesce(next_reached, reached)",
            "steps + coalesce(next_steps, 0)",
            "coalesce(next_settled, true)",
        )
        paths = materialize(paths.filter("settled").union(extended))
        prev_unresolved = num_unresolved
        num_unresolved = paths.filter("NOT settled").count()
    roots = linked.filter("has_parent IS NULL").selectExpr(
        "node", "node AS root", "0L AS steps"
    )
    return roots.union(
        paths.selectExpr(
            "node", "IF(settled, reached, NULL)", "IF(settled, steps, NULL)"
        )
    )


def page_rank(
    edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-8
) -> DataFrame:
    """Compute weighted PageRank over `edges` (`source`, `target`, `weight`) as `node` and `score`.

    Dangling nodes distribute their score across all nodes, and the scores sum to 1. Iteration stops
    when no score's relative change over a multi-step pass exceeds `tolerance`.

    Closed cycles are by far the slowest to converge, as their error decays only by the damping
    factor. When the change decays at that rate, the scores are extrapolated to their limit
    (Haveliwala et al., "Computing PageRank using power extrapolation", 2003).
    """
    edges = edges.select("source", "target", "weight")
    endpoints = edges.selectExpr(
        "stack(2, source, DOUBLE(weight), target, 0D) AS (node, weight)"
    )
    # The links never change, so salt each hub's links across `ways` values once for all steps.
    salts = pieces_of_key(
        key_sample(edges.selectExpr("source AS node")), key_hash(endpoints, ["node"])
    )
    nodes = materialize(
        aggregate(endpoints, ["node"], outgoing="sum(weight)").withColumn("ways", salts)
    )
    shares = lookup_join(
        edges, nodes.toDF("source", "outgoing", "ways"), ["source"]
    ).selectExpr(
        "source AS node", "target", f"{damping}D * weight / outgoing AS share", "ways"
    )
    links = materialize(with_salt(shares, "salt", F.col("ways"), "target").drop("ways"))
    ranks = nodes.selectExpr("*", "1D AS score")
    if ranks.isEmpty():
        return ranks.select("node", "score")

    cycle_decay = damping**STEPS_PER_PASS
    extrapolations = 0
    delta = math.inf
    while delta > tolerance:
        ranks = materialize(_propagate_scores(ranks, links, damping))
        prev_delta = delta
        delta = ranks.selectExpr("max(abs(1 - before / score))").first()[0]
        cycles_dominate = math.isclose(delta / prev_delta, cycle_decay, rel_tol=0.2)
        if (
            cycles_dominate
            and delta > tolerance
            and extrapolations < MAX_EXTRAPOLATIONS
        ):
            limit = f"(score - {cycle_decay}D * before) / {1 - cycle_decay}D"
            ranks = ranks.withColumn("score", F.expr(limit))
            extrapolations = extrapolations + 1
    total = ranks.selectExpr("sum(score)").scalar()
    return ranks.select("node", (F.col("score") / total).alias("score"))


def _propagate_scores(ranks: DataFrame, links: DataFrame, damping: float) -> DataFrame:
    """Run `STEPS_PER_PASS` power iteration steps, keeping the initial scores in `before`.

    Scores are joined to links with a sort-merge join. Without the hint, Spark would broadcast
    whichever side looks small, repeatedly collecting that entire table to the driver.
    """
    # Score not propagated along links is distributed uniformly. Any positive amount converges to
    # the same proportions; this one keeps the total constant, which converges fastest.
    teleport = ranks.selectExpr(
        f"avg(score * IF(outgoing > 0, {1 - damping}D, 1))"
    ).first()[0]
    base = ranks.selectExpr(
        "node", "outgoing", "ways", "score AS before", f"{teleport}D AS score"
    )
    for _ in range(STEPS_PER_PASS):
        scores = explode_salts(ranks, "salt", F.col("ways")).hint("merge")
        contributions = lookup_join(
            links, scores, ["node", "salt"], salted=False
        ).selectExpr("target AS node", "score * share AS score")
        ranks = aggregate(
            base.unionByName(contributions, allowMissingColumns=True),
            ["node"],
            outgoing="max(outgoing)",
            ways="max(ways)",
            score="sum(score)",
            before="max(before)",
        )
    return ranks
