"""Connected components by iterative randomized contraction.

Each iteration maps every node to a representative at most two hops away and rewrites the edges between
representatives. The graph shrinks by a constant factor each time, so even a long chain takes only
logarithmically many iterations, each cheaper than the last.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from reelstar.operators.joins import (
    lookup,
    lookup_pair_attributes,
    checkpoint_with_size,
)
from reelstar.scratch import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Return a `component` label for every `node` of the undirected edges (`node_a`, `node_b`).

    The label is an arbitrary node of the component. Nodes that have only self-loops are omitted.
    """
    contractions = []
    edges = _canonicalize_edges(edges)
    while not edges.isEmpty():
        representatives = _select_representatives(edges, seed=len(contractions))
        contractions.append(representatives)
        contracted = lookup_pair_attributes(edges, "node", representatives)
        edges = _canonicalize_edges(
            contracted.selectExpr("component_a AS node_a", "component_b AS node_b")
        )

    labels = contractions.pop() if contractions else edges.toDF("node", "component")
    for representatives in reversed(contractions):
        resolved = lookup(
            representatives, labels.toDF("component", "final"), ["component"], "left"
        )
        labels = resolved.selectExpr("node", "coalesce(final, component) AS component")
    return labels


def _canonicalize_edges(edges: DataFrame) -> DataFrame:
    ordered = edges.selectExpr(
        "least(node_a, node_b) AS node_a", "greatest(node_a, node_b) AS node_b"
    )
    # A checkpoint would keep its plan's size estimate, which the self-joins raise to a power in every iteration
    # until query planning stalls on the arithmetic. A materialized table reports its actual size.
    return materialize(ordered.where("node_a < node_b").distinct())


def _select_representatives(edges: DataFrame, seed: int) -> DataFrame:
    """Choose a representative for each node, using a pseudorandom ranking of the nodes.

    It is the node's lowest-ranked neighbour or that neighbour's lowest-ranked neighbour, whichever ranks lower.
    """

    def rank_sql(node_col: str) -> str:
        return f"xxhash64({seed}, {node_col})"

    arcs = edges.selectExpr(
        "stack(2, node_a, node_b, node_b, node_a) AS (node, neighbour)"
    )
    one_hop, size = checkpoint_with_size(
        arcs.groupBy("node").agg(
            expr(f"min_by(neighbour, {rank_sql('neighbour')}) AS near")
        )
    )
    two_hop = lookup(one_hop, one_hop.toDF("near", "far"), ["near"], table_bytes=size)
    return two_hop.selectExpr(
        "node", f"IF({rank_sql('near')} < {rank_sql('far')}, near, far) AS component"
    )
