"""Connected components by iterative graph contraction."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartilha.operators.joins import prepare_for_skew_join
from cartilha.session import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each ``node`` in ``edges`` with its ``component``, identified by one member node.

    ``edges`` is a two-column undirected edge list. Each iteration assigns every node to a nearby
    leader and contracts the graph to edges between leaders. The graph shrinks by a large factor
    each time, so few iterations are needed and no component is ever collected into a single task.
    """
    edges = materialize(edges.toDF("node", "other"))
    leader_mappings = [_select_leaders(edges, seed=0)]
    while not (edges := _contract_edges(edges, leader_mappings[-1])).isEmpty():
        leader_mappings.append(_select_leaders(edges, seed=len(leader_mappings)))

    components = leader_mappings.pop()
    for leaders in reversed(leader_mappings):
        components = _propagate_leaders(leaders, components)
    return components.toDF("node", "component")


def _select_leaders(edges: DataFrame, seed: int) -> DataFrame:
    """Map each node to the lowest-hashed of itself and its neighbours, then pointer-jump once."""
    min_endpoint = F.least(
        *[
            F.struct(
                F.xxhash64(endpoint, F.lit(seed)).alias("priority"),
                F.col(endpoint).alias("leader"),
            )
            for endpoint in edges.columns
        ]
    )
    local_leaders = (
        edges.select(
            F.explode(F.array(*edges.columns)).alias("node"),
            min_endpoint.alias("first"),
        )
        .groupBy("node")
        .agg(F.min("first")["leader"].alias("leader"))
    )
    return materialize(
        _propagate_leaders(local_leaders, prepare_for_skew_join(local_leaders))
    )


def _propagate_leaders(leaders: DataFrame, next_leaders: DataFrame) -> DataFrame:
    """Replace each leader with its own leader in ``next_leaders``, if it has one."""
    joined = leaders.join(next_leaders.toDF("leader", "next"), "leader", "left")
    return joined.select("node", F.coalesce("next", "leader").alias("leader"))


def _contract_edges(edges: DataFrame, leaders: DataFrame) -> DataFrame:
    """Map edge endpoints to their leaders, dropping self-loops and duplicate edges."""
    leader_edges = edges.join(leaders.toDF("node", "a"), "node").join(
        leaders.toDF("other", "b"), "other"
    )
    contracted = leader_edges.filter(F.col("a") != F.col("b")).select(
        F.least("a", "b"), F.greatest("a", "b")
    )
    return materialize(contracted.toDF("node", "other").distinct())
