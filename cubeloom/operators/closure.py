"""Traverse hierarchies of any depth, including those with multiple parents or cycles.

The functions take edges (``dimension``, ``parent``, ``child``, ``weight``), so they can process
several hierarchies in one pass. Each iteration self-joins the paths and doubles the depth covered,
so a hierarchy of depth *d* takes about log2(*d*) iterations. Only edges between inner nodes take
part in the iterations; the far more numerous leaf edges are joined once at the end.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, lit

from cubeloom.operators.frames import union_all
from cubeloom.operators.joins import lookup_join
from cubeloom.sources.scratch import create_local_dataframe, materialize

_PAIR_KEYS = ("dimension", "ancestor", "descendant")
_EDGE_AS_PAIR = ("dimension", "parent AS ancestor", "child AS descendant")
_DEPTH_EXPR = "head.depth + tail.depth AS depth"
_FACTOR_EXPR = "head.factor * tail.factor AS factor"
# Most hierarchies converge in two iterations, and each iteration triples the query plan size.
_STEPS_PER_WRITE = 2
_LEVELS_PER_WRITE = 6


def transitive_closure(edges: DataFrame) -> DataFrame:
    """Return all ancestor/descendant pairs with their minimum ``depth``, excluding self-pairs."""
    inner_edges, leaf_edges = _split_inner_and_leaf_edges(edges)
    inner_paths = _shortest_paths(inner_edges).filter("ancestor <> descendant")
    leaf_hops = leaf_edges.selectExpr(*_EDGE_AS_PAIR, "1 AS depth")
    leaf_paths = leaf_hops.unionByName(_join_paths(inner_paths, leaf_hops, _DEPTH_EXPR))
    return inner_paths.unionByName(_aggregate_min_depth(leaf_paths))


def find_cycle_members(edges: DataFrame) -> DataFrame:
    """Return ``dimension`` and ``member`` for every member that is part of a cycle."""
    inner_edges, _ = _split_inner_and_leaf_edges(edges)
    return _self_reachable_members(_shortest_paths(inner_edges))


def subtree(edges: DataFrame, root: str) -> DataFrame:
    """Return ``root`` and every ``member`` reachable from it, traversing only that subtree."""
    adjacency = materialize(edges.selectExpr("parent AS member", "child"))
    reached = create_local_dataframe(
        edges.sparkSession, [(root, True)], "member string, is_new boolean"
    )
    while True:
        levels = [reached.filter("is_new").select("member")]
        for _ in range(_LEVELS_PER_WRITE):
            child_edges = adjacency.join(levels[-1], "member", "left_semi")
            levels.append(child_edges.selectExpr("child AS member"))
        visited = union_all([reached.select("member"), *levels[1:-1]]).selectExpr(
            "*", "false AS new"
        )
        flagged = visited.unionByName(levels[-1].selectExpr("*", "true AS new"))
        reached = materialize(
            flagged.groupBy("member").agg(expr("bool_and(new) AS is_new"))
        )
        if reached.filter("is_new").isEmpty():
            return reached.select("member")


def rollup_factors(
    edges: DataFrame, inner_node_filter: Column | None = None
) -> DataFrame:
    """Compute the ``factor`` by which each leaf ``descendant`` rolls up into each ``ancestor``.

    The factor is the product of the edge weights, summed over all simple paths.
    ``inner_node_filter`` is a predicate on the result columns that also includes inner nodes with
    values of their own. These roll up into their ancestors, and into themselves with factor 1.
    """
    inner_edges, leaf_edges = _split_inner_and_leaf_edges(edges)
    inner_paths = _sum_factors(_weighted_paths(inner_edges.filter("parent <> child")))
    leaf_hops = leaf_edges.selectExpr(*_EDGE_AS_PAIR, "weight AS factor")
    paths = [leaf_hops, _join_paths(inner_paths, leaf_hops, _FACTOR_EXPR)]
    if inner_node_filter is not None:
        self_paths = inner_edges.unionByName(leaf_edges).selectExpr(
            "dimension", "parent AS ancestor", "parent AS descendant", "1D AS factor"
        )
        paths += [
            inner_paths.filter(inner_node_filter),
            self_paths.filter(inner_node_filter).distinct(),
        ]
    return materialize(_sum_factors(union_all(paths)))


def enumerate_paths(roots: DataFrame, edges: DataFrame) -> DataFrame:
    """Return every simple path that starts at one of ``roots`` (``dimension``, ``member``).

    Columns: ``ancestor``, ``descendant``, ``below`` (the members after the root, in order) and
    ``factor`` (the product of the weights). A root must not be the child of any edge.
    """
    inner_edges, leaf_edges = _split_inner_and_leaf_edges(edges)
    edge_exprs = (*_EDGE_AS_PAIR, "array(child) AS below", "weight AS factor")
    concat_exprs = ("concat(head.below, tail.below) AS below", _FACTOR_EXPR)
    is_simple = (
        "NOT arrays_overlap(array_append(head.below, head.ancestor), tail.below)"
    )
    root_paths = roots.selectExpr(
        "dimension",
        "member AS ancestor",
        "member AS descendant",
        "cast(array() AS array<string>) AS below",
        "1D AS factor",
        "true AS is_rooted",
    )
    # After k iterations: rooted paths shorter than 2**k, plus all segments of exactly that length.
    paths = root_paths.unionByName(
        inner_edges.filter("parent <> child").selectExpr(
            *edge_exprs, "false AS is_rooted"
        )
    )
    while True:
        segments = paths.filter("NOT is_rooted")
        extended = _join_paths(
            paths, segments, *concat_exprs, "head.is_rooted", where=is_simple
        )
        paths = materialize(paths.filter("is_rooted").unionByName(extended))
        if paths.filter("NOT is_rooted").isEmpty():
            inner_paths = paths.drop("is_rooted")
            return inner_paths.unionByName(
                _join_paths(
                    inner_paths, leaf_edges.selectExpr(*edge_exprs), *concat_exprs
                )
            )


def _split_inner_and_leaf_edges(edges: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split edges into inner edges, whose child is also a parent, and leaf edges."""
    parents = edges.selectExpr(
        "dimension", "parent AS child", "true AS is_inner"
    ).distinct()
    flagged = materialize(lookup_join(edges, parents, ["dimension", "child"]))
    return (
        flagged.filter("is_inner").drop("is_inner"),
        flagged.filter("is_inner IS NULL").drop("is_inner"),
    )


def _join_paths(
    heads: DataFrame, tails: DataFrame, *columns: str, where: str = "true"
) -> DataFrame:
    """Join each ``head`` path to every ``tail`` path that starts where it ends."""
    join_condition = (
        "head.dimension = tail.dimension AND head.descendant = tail.ancestor"
    )
    return (
        heads.alias("head")
        .join(tails.alias("tail"), expr(f"{join_condition} AND {where}"))
        .selectExpr("head.dimension", "head.ancestor", "tail.descendant", *columns)
    )


def _aggregate_min_depth(paths: DataFrame, *aggregates: str) -> DataFrame:
    return paths.groupBy(*_PAIR_KEYS).agg(
        *map(expr, ("min(depth) AS depth", *aggregates))
    )


def _sum_factors(paths: DataFrame, *extra_keys: str) -> DataFrame:
    return paths.groupBy(*_PAIR_KEYS, *extra_keys).agg(expr("sum(factor) AS factor"))


def _self_reachable_members(paths: DataFrame) -> DataFrame:
    return paths.filter("ancestor = descendant").selectExpr(
        "dimension", "ancestor AS member"
    )


def _double_paths(paths: DataFrame, *columns: str, where: str = "true") -> DataFrame:
    """Given all paths up to some length, return all paths up to twice that length.

    ``is_longest`` flags the maximum-length paths. Only these are extended, so each longer path
    is generated exactly once, and the traversal is complete when none remain.
    """
    extended = _join_paths(
        paths.filter("is_longest"), paths, *columns, "tail.is_longest", where=where
    )
    return paths.withColumn("is_longest", lit(False)).unionByName(extended)


def _shortest_paths(edges: DataFrame) -> DataFrame:
    paths = edges.selectExpr(*_EDGE_AS_PAIR, "1 AS depth", "true AS is_longest")
    while True:
        for _ in range(_STEPS_PER_WRITE):
            paths = _aggregate_min_depth(
                _double_paths(paths, _DEPTH_EXPR), "bool_and(is_longest) AS is_longest"
            )
        paths = materialize(paths)
        if paths.filter("is_longest").isEmpty():
            return paths.drop("is_longest")


def _weighted_paths(edges: DataFrame) -> DataFrame:
    """Sum the weights of all simple paths, aggregating as early as possible.

    Members with multiple parents make the path count grow exponentially, so paths with the same
    endpoints are merged. Only cycle members can be visited twice, so only they are tracked along
    a path. They are not known up front: when a path returns to its starting member, the traversal
    restarts with that member tracked.
    """
    visited_expr = "sort_array(array_union(head.visited, tail.visited)) AS visited"
    is_simple = (
        "NOT arrays_overlap(head.visited, array_remove(tail.visited, tail.ancestor))"
    )
    cycle_members: list[DataFrame] = []
    paths = _edges_to_paths(edges, cycle_members)
    while True:
        for _ in range(_STEPS_PER_WRITE):
            doubled = _double_paths(paths, _FACTOR_EXPR, visited_expr, where=is_simple)
            paths = _sum_factors(doubled, "visited", "is_longest")
        paths = materialize(paths)
        has_cycle, can_extend = paths.selectExpr(
            "any(ancestor = descendant)", "any(is_longest)"
        ).first()
        if has_cycle:
            cycle_members.append(_self_reachable_members(paths))
            paths = materialize(_edges_to_paths(edges, cycle_members))
        elif not can_extend:
            return paths


def _edges_to_paths(edges: DataFrame, cycle_members: list[DataFrame]) -> DataFrame:
    """Convert edges to one-hop paths, recording endpoints on a known cycle in ``visited``."""
    visited_expr = "cast(array() AS array<string>)"
    if cycle_members:
        members = union_all(cycle_members).distinct()
        for endpoint in ("parent", "child"):
            lookup = members.selectExpr(
                "dimension", f"member AS {endpoint}", f"member AS watched_{endpoint}"
            )
            edges = lookup_join(edges, lookup, ["dimension", endpoint])
        visited_expr = "sort_array(array_compact(array(watched_parent, watched_child)))"
    return edges.selectExpr(
        *_EDGE_AS_PAIR,
        "weight AS factor",
        f"{visited_expr} AS visited",
        "true AS is_longest",
    )
