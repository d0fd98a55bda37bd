"""Connected components by alternating large-star and small-star steps.

Follows Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The number of iterations is
logarithmic rather than linear in path length, and the edge count never grows. Each step is a per-node min
aggregation and a join, so the neighbours of a high-degree node are never collected in a single task.
"""

from pyspark.sql import DataFrame

from shiftbill.frames import join_summary, materialize
from shiftbill.functions.sql import alias_exprs


def _min_parents(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(*alias_exprs(least="min(parent)"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's parent with that parent's minimum parent, if it has one."""
    grandparents = _min_parents(edges).withColumnRenamed("node", "parent")
    return join_summary(edges, grandparents, ["parent"], "left").selectExpr(
        "node", "coalesce(least, parent) AS parent"
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its other parents to its minimum parent."""
    return (
        join_summary(edges, _min_parents(edges), ["node"])
        .selectExpr("if(parent = least, node, parent) AS node", "least AS parent")
        .distinct()
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Check for convergence: every node that has a parent has exactly one edge."""
    return (
        edges.selectExpr(
            "inline(array(struct(node, true AS child), struct(parent AS node, false AS child)))"
        )
        .groupBy("node")
        .agg(*alias_exprs(unsettled="any(child) AND count(*) > 1"))
        .filter("unsettled")
        .isEmpty()
    )


def connected_components(
    edges: DataFrame, src_column: str, dst_column: str
) -> DataFrame:
    """Map each ``node`` to its ``component``, identified by its minimum node. The minimum nodes are omitted."""
    edges = materialize(
        edges.filter(f"{src_column} != {dst_column}")
        .selectExpr(
            f"greatest({src_column}, {dst_column}) AS node",
            f"least({src_column}, {dst_column}) AS parent",
        )
        .distinct()
    )
    while not _is_star_forest(edges):
        edges = materialize(_small_star(_large_star(edges)))
    return edges.withColumnRenamed("parent", "component")
