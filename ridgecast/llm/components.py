"""Distributed connected components for graphs too large for a single machine."""

from pyspark.sql import DataFrame

from ridgecast.functions import aliased_columns
from ridgecast.operators.skew import broadcast_if_small
from ridgecast.session import checkpoint


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Given edges from ``high`` to a smaller ``low``, return one edge from each node to its component's minimum node.

    The minimum node itself gets no row. In each iteration, every node takes its smallest neighbour as parent,
    edges to parents are shortcut to grandparents, and all other edges move to the parents of their endpoints.
    This takes O(log^2 n) iterations at worst (Liu and Tarjan, 2019) and never increases the edge count. Nothing
    is grouped by component, so one huge component causes no more task skew than many small ones.
    """
    while True:
        parents_df = broadcast_if_small(
            edges_df.groupBy("high").agg(*aliased_columns(parent="min(low)"))
        )
        low_parents_df = parents_df.selectExpr("high AS low", "parent AS low_parent")
        endpoints_df = (
            edges_df.join(parents_df, "high")
            .join(low_parents_df, "low", "left")
            .selectExpr(
                "if(low = parent, high, parent) AS one",
                "coalesce(low_parent, low) AS other",
                "low != parent OR low_parent IS NOT NULL AS moved",
            )
        )
        if endpoints_df.filter("moved").isEmpty():
            return parents_df.withColumnRenamed("parent", "low")
        next_edges_df = endpoints_df.filter("one != other").selectExpr(
            "greatest(one, other) AS high", "least(one, other) AS low"
        )
        edges_df = checkpoint(next_edges_df.distinct())
