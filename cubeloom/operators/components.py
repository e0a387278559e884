"""Compute connected components by alternating large-star and small-star steps.

Implements Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The number of
iterations is polylogarithmic in the component size, even for a long chain, and the number of
edges never grows. Neighbours are only aggregated with ``min``, never collected, so a high-degree
node costs no more than any other node.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, struct

from cubeloom.operators.joins import lookup_join
from cubeloom.sources.scratch import materialize


def connected_components(edges: DataFrame, group_keys: Sequence[str] = ()) -> DataFrame:
    """Label each node of undirected ``edges`` (``a``, ``b``) with its smallest reachable node.

    Each group of ``group_keys`` is a separate graph. The result has ``node`` and ``component``
    for every node except the smallest in each component, which is its own label.
    """
    edges = materialize(
        edges.filter("a <> b")
        .selectExpr(*group_keys, "greatest(a, b) AS a", "least(a, b) AS b")
        .distinct()
    )
    while True:
        edges = materialize(_small_star(_large_star(edges, group_keys), group_keys))
        if edges.filter("is_moved").isEmpty():
            return edges.selectExpr(*group_keys, "a AS node", "b AS component")
        edges = edges.drop("is_moved")


def _large_star(edges: DataFrame, group_keys: Sequence[str]) -> DataFrame:
    """Connect each node's larger neighbours to its smallest neighbour. Edges satisfy ``a > b``."""
    return _with_min_neighbour(edges, group_keys, "b", "left").selectExpr(
        *group_keys, "a", "coalesce(lowest, b) AS b", "lowest IS NOT NULL AS is_moved"
    )


def _small_star(edges: DataFrame, group_keys: Sequence[str]) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    return (
        _with_min_neighbour(edges, group_keys, "a", "inner")
        .groupBy(*group_keys, expr("if(b = lowest, a, b) AS a"), "lowest")
        .agg(expr("bool_or(is_moved OR b <> lowest) AS is_moved"))
        .withColumnRenamed("lowest", "b")
    )


def _with_min_neighbour(
    edges: DataFrame, group_keys: Sequence[str], endpoint: str, how: str
) -> DataFrame:
    """Add ``lowest``, the minimum of the smaller neighbours of each edge's ``endpoint``.

    The join key is a struct so that the join does not inherit the aggregation's partitioning.
    Otherwise adaptive execution could not split the edges of a high-degree node across tasks.
    """

    def build_join_key(node_column: str) -> Column:
        return struct(*group_keys, col(node_column).alias("node")).alias("place")

    min_neighbours = (
        edges.groupBy(*group_keys, "a")
        .agg(expr("min(b) AS lowest"))
        .select(build_join_key("a"), "lowest")
    )
    return lookup_join(
        edges.select("*", build_join_key(endpoint)), min_neighbours, ["place"], how
    ).drop("place")
