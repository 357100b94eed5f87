"""Connected components using alternating large-star and small-star steps.

Based on Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The number of iterations is
roughly logarithmic in the component size, and the edge count never exceeds that of the input.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallydock.operators.joins import JoinFunction, choose_join_strategy
from tallydock.sources.files import materialize


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("high").agg(F.expr("min(low) AS least"))


def _large_star(edges: DataFrame, join_fn: JoinFunction) -> DataFrame:
    """Replace each edge's lower endpoint with that node's minimum neighbour, if it has a smaller one."""
    min_neighbours = _min_neighbours(edges).withColumnRenamed("high", "low")
    return join_fn(edges, min_neighbours, ["low"], "left").selectExpr(
        "high", "coalesce(least, low) AS low"
    )


def _small_star(edges: DataFrame, join_fn: JoinFunction) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    joined = join_fn(edges, _min_neighbours(edges), ["high"], "inner")
    return joined.selectExpr(
        "IF(low = least, high, low) AS high", "least AS low"
    ).distinct()


def _has_converged(edges: DataFrame) -> bool:
    endpoints = edges.selectExpr("stack(2, high, true, low, false) AS (node, is_high)")
    unconverged = (
        endpoints.groupBy("node")
        .agg(F.expr("bool_or(is_high) AND count(*) > 1 AS unsettled"))
        .where("unsettled")
    )
    return unconverged.isEmpty()


def connected_components(
    edges: DataFrame, broadcast_bytes: int | None = None
) -> DataFrame:
    """Map each ``node`` in a two-column edge list to its ``component``, identified by the component's minimum node.

    The minimum nodes themselves are omitted. ``broadcast_bytes`` overrides the session's broadcast threshold.
    """
    src, dst = edges.columns
    oriented = edges.where(f"{src} <> {dst}").selectExpr(
        f"greatest({src}, {dst}) AS high", f"least({src}, {dst}) AS low"
    )
    current_edges = materialize(oriented.distinct())
    join_fn = choose_join_strategy(current_edges, broadcast_bytes)
    while not _has_converged(current_edges):
        current_edges = materialize(
            _small_star(_large_star(current_edges, join_fn), join_fn)
        )
    return current_edges.toDF("node", "component")
