"""Connected components by iterative graph contraction.

Based on Bögeholz, Brand and Todor, "In-database connected component analysis" (ICDE 2020).
Each node merges into its lowest-ranked neighbour, unless it has the lowest rank itself. Nodes are
initially ranked by value, which contracts a star centred on its smallest node in one iteration. Once
progress stalls, ranks are randomized on each iteration. The graph then shrinks by a constant factor
each time, so even a long chain takes a logarithmic number of increasingly cheap iterations.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from starloom.storage.checkpoints import materialize_to_parquet

_JOINS_PER_CHECKPOINT = 6


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each `node` and its `component` label, given `edges` with endpoints `a` and `b`."""
    edges, edge_count = materialize_to_parquet(edges.select("a", "b"))
    leader_mappings, stalled = [], False
    while edge_count or not leader_mappings:
        leaders, _ = materialize_to_parquet(
            _choose_leaders(edges, seed=len(leader_mappings) if stalled else None)
        )
        leader_mappings.append(leaders)
        edges, remaining_count = materialize_to_parquet(_contract_edges(edges, leaders))
        stalled = stalled or 3 * remaining_count > 2 * edge_count
        edge_count = remaining_count
    return _resolve_final_leaders(leader_mappings)


def _choose_leaders(edges: DataFrame, seed: int | None) -> DataFrame:
    def build_rank_struct(node: str) -> str:
        rank = f"xxhash64({seed}, {node})" if seed else "0"
        return f"named_struct('rank', {rank}, 'node', {node})"

    return (
        edges.selectExpr(
            f"least({build_rank_struct('a')}, {build_rank_struct('b')}) AS best",
            "explode(array(a, b)) AS node",
        )
        .groupBy("node")
        .agg(expr("min(best).node AS leader"))
    )


def _contract_edges(edges: DataFrame, leaders: DataFrame) -> DataFrame:
    return (
        edges.join(leaders.toDF("a", "leader_a"), "a")
        .join(leaders.toDF("b", "leader_b"), "b")
        .where("leader_a != leader_b")
        .selectExpr(
            "least(leader_a, leader_b) AS a", "greatest(leader_a, leader_b) AS b"
        )
        .distinct()
    )


def _resolve_final_leaders(leader_mappings: list[DataFrame]) -> DataFrame:
    """Map each node to its final leader, working back from the last and smallest iteration."""
    components = leader_mappings[-1].toDF("node", "component")
    for join_count, leaders in enumerate(reversed(leader_mappings[:-1]), start=1):
        components = leaders.join(
            components.toDF("leader", "component"), "leader", "left"
        ).selectExpr("node", "coalesce(component, leader) AS component")
        if join_count % _JOINS_PER_CHECKPOINT == 0:
            components, _ = materialize_to_parquet(components)
    return components
