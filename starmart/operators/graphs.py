"""Graph algorithms that traverse paths of any length in a logarithmic number of iterations.

Each iteration is materialized to shared scratch storage, which truncates the query plan and
tolerates executor loss.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.operators.joins import join_salted
from starmart.sources.scratch import IterationMaterializer


def connected_components(edge_list: DataFrame) -> DataFrame:
    """Return ``node, component`` for a two-column undirected edge list.

    A component's ID is its smallest node. That node and any isolated nodes have no row in the
    result, so callers should left join and coalesce the component with the node itself.

    This is the alternating large-star, small-star algorithm of Kiveris et al., "Connected
    Components in MapReduce and Beyond" (2014). A node's neighbours are only aggregated to their
    minimum, so the edges of a high-degree node are never collected in one task.
    """
    edges = edge_list.toDF("a", "b").filter("a != b")
    edges = edges.selectExpr("greatest(a, b) AS node", "least(a, b) AS neighbour")
    materializer = IterationMaterializer("components")
    while True:
        edges = materializer.store(edges.distinct())
        if _is_star_forest(edges):
            return edges.toDF("node", "component")
        edges = _small_star(materializer.store(_large_star(edges)))


def resolve_chains(successors: DataFrame) -> DataFrame:
    """Resolve each node to the end of its chain, returning ``node, last, hops, in_loop``.

    ``successors`` has two columns: a unique node and its successor. A chain ends at a node with no
    successor or a self-loop. ``last`` and ``hops`` are null for nodes in or leading into a cycle.

    Uses pointer jumping, so each iteration doubles the distance covered. A terminating chain has a
    node at every shorter distance from its end, so once an iteration resolves no new nodes, only
    cycles remain.
    """
    edges = successors.toDF("node", "last").filter("node != last")
    materializer = IterationMaterializer("chains")
    paths = materializer.store(edges.selectExpr("*", "1L AS hops", "true AS is_open"))
    num_unresolved = paths.count()
    prev_unresolved = None
    while num_unresolved not in (0, prev_unresolved):
        next_paths = paths.toDF("last", "next_last", "next_hops", "next_is_open")
        extended_paths = paths.join(next_paths, "last", "left").selectExpr(
            "node",
            "coalesce(next_last, last) AS last",
            "hops + coalesce(next_hops, 0) AS hops",
            "coalesce(next_is_open, false) AS is_open",
        )
        paths = materializer.store(extended_paths)
        num_unresolved, prev_unresolved = (
            paths.filter("is_open").count(),
            num_unresolved,
        )
    return paths.selectExpr(
        "node",
        "if(is_open, NULL, last) AS last",
        "if(is_open, NULL, hops) AS hops",
        "is_open AS in_loop",
    )


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    return edges.selectExpr(
        "stack(2, node, neighbour, neighbour, node) AS (node, neighbour)"
    )


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("neighbour").alias("smallest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_neighbours = _min_neighbours(edges).withColumnRenamed("node", "neighbour")
    return join_salted(edges, min_neighbours, "neighbour").selectExpr(
        "node", "coalesce(smallest, neighbour) AS neighbour"
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    return join_salted(edges, _min_neighbours(edges), "node").selectExpr(
        "if(neighbour = smallest, node, neighbour) AS node", "smallest AS neighbour"
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has exactly one neighbour."""
    violates_star = F.expr("count(*) > 1 AND bool_or(neighbour < node) AS is_torn")
    return (
        _symmetrize_edges(edges)
        .groupBy("node")
        .agg(violates_star)
        .filter("is_torn")
        .isEmpty()
    )
