"""Connected components by iterative graph contraction.

The algorithm follows Lacki, Mirrokni and Wlodarczyk, "Connected Components at Scale via Local
Contractions" (2018).
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from pagetide.functions.aggregates import named_exprs
from pagetide.operators.joins import skew_aware_join
from pagetide.workspace import materialize, release


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``node`` and ``component`` for each node linked to another by an edge ``(a, b)``.

    Each component is identified by one of its nodes. In each iteration, every node picks a leader
    from itself and its neighbours, and nodes with the same leader are merged. Leaders are chosen
    by a hash that is reseeded each iteration, which removes a constant fraction of the nodes
    regardless of topology, so the iteration count is logarithmic in the largest component's size.
    High-degree nodes are handled by partial aggregation and salted joins; no task has to hold an
    entire component.
    """
    remaining_edges = materialize(edges.filter("a != b"))
    leader_stack: list[DataFrame] = []
    while not leader_stack or not remaining_edges.isEmpty():
        leaders = materialize(_pick_leaders(remaining_edges, seed=len(leader_stack)))
        leader_stack.append(leaders)
        contracted_edges = materialize(_contract_edges(remaining_edges, leaders))
        release(remaining_edges)
        remaining_edges = contracted_edges
    release(remaining_edges)

    components = leader_stack.pop()
    while leader_stack:
        leader_components = components
        leaders = leader_stack.pop()
        merged = skew_aware_join(
            leaders,
            leader_components.toDF("component", "merged_into"),
            ["component"],
            ["node"],
        )
        components = materialize(
            merged.selectExpr("node", "coalesce(merged_into, component) AS component")
        )
        release(leader_components, leaders)
    return components


def _pick_leaders(edges: DataFrame, seed: int) -> DataFrame:
    ranked_sql = ", ".join(
        f"struct(xxhash64({seed}, {endpoint}) AS rank, {endpoint} AS name)"
        for endpoint in "ab"
    )
    endpoints = edges.selectExpr(
        "explode(array(a, b)) AS node", f"least({ranked_sql}) AS best"
    )
    return endpoints.groupBy("node").agg(*named_exprs(component="min(best).name"))


def _contract_edges(edges: DataFrame, leaders: DataFrame) -> DataFrame:
    with_leader_a = skew_aware_join(
        edges, leaders.toDF("a", "leader_a"), ["a"], ["b"], "inner"
    )
    with_leaders = skew_aware_join(
        with_leader_a, leaders.toDF("b", "leader_b"), ["b"], ["a"], "inner"
    )
    return (
        with_leaders.filter("leader_a != leader_b")
        .selectExpr(
            "least(leader_a, leader_b) AS a", "greatest(leader_a, leader_b) AS b"
        )
        .distinct()
    )
