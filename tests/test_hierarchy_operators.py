"""Check hierarchy traversal and connected components against brute-force implementations."""

import math
import random
from collections import defaultdict

import pytest

from cubeloom.operators import closure
from cubeloom.operators.components import connected_components
from cubeloom.sources.scratch import create_local_dataframe
from tests.support import collect_sorted_rows

EDGE_SCHEMA = "dimension string, parent string, child string, weight double"


@pytest.fixture(scope="module")
def graphs() -> list[tuple]:
    """Return the weighted edges of 30 small random graphs, many with cycles and self-loops."""
    rng = random.Random(7)
    edges = {
        (f"g{graph}", f"n{rng.randrange(9)}", f"n{rng.randrange(1, 12)}")
        for graph in range(30)
        for _ in range(rng.randrange(5, 20))
    }
    return [(*edge, rng.choice([1.0, 0.5, -1.0, 2.0])) for edge in sorted(edges)]


def find_simple_paths(edges: list[tuple]) -> list[tuple[str, list[str], float]]:
    paths = [
        (graph, [parent, child], w)
        for graph, parent, child, w in edges
        if parent != child
    ]
    for graph, nodes, weight in paths:
        paths += [
            (graph, [*nodes, child], weight * w)
            for edge_graph, parent, child, w in edges
            if (edge_graph, parent) == (graph, nodes[-1]) and child not in nodes
        ]
    return paths


def test_transitive_closure_returns_minimum_depth(spark, graphs):
    depths = defaultdict(lambda: math.inf)
    for graph, nodes, _ in find_simple_paths(graphs):
        key = (graph, nodes[0], nodes[-1])
        depths[key] = min(depths[key], len(nodes) - 1)
    actual_df = closure.transitive_closure(
        create_local_dataframe(spark, graphs, EDGE_SCHEMA)
    )
    assert collect_sorted_rows(actual_df) == sorted(
        (*key, depth) for key, depth in depths.items()
    )


def test_rollup_factors_sum_weights_over_simple_paths(spark, graphs):
    parents = {edge[:2] for edge in graphs}
    factors = defaultdict(float)
    for graph, nodes, weight in find_simple_paths(graphs):
        if (graph, nodes[-1]) not in parents:
            factors[graph, nodes[0], nodes[-1]] += weight
    actual_df = closure.rollup_factors(
        create_local_dataframe(spark, graphs, EDGE_SCHEMA)
    )
    assert collect_sorted_rows(actual_df) == sorted(
        (*key, factor) for key, factor in factors.items()
    )


def test_enumerates_simple_paths_from_root(spark, graphs):
    roots = sorted({(graph, "n0") for graph, *_ in graphs})
    expected = [(graph, "n0", "n0", [], 1.0) for graph, _ in roots]
    expected += [
        (g, "n0", n[-1], n[1:], w)
        for g, n, w in find_simple_paths(graphs)
        if n[0] == "n0"
    ]
    roots_df = create_local_dataframe(spark, roots, "dimension string, member string")
    assert collect_sorted_rows(
        closure.enumerate_paths(
            roots_df, create_local_dataframe(spark, graphs, EDGE_SCHEMA)
        )
    ) == sorted(expected)


def test_rollup_factors_avoid_exponential_path_enumeration(spark):
    diamond_chain = [
        ("d", parent, child, 1.0)
        for level in range(30)
        for side in "ab"
        for parent, child in (
            (f"{level}", f"{level}{side}"),
            (f"{level}{side}", f"{level + 1}"),
        )
    ]
    actual_df = closure.rollup_factors(
        create_local_dataframe(spark, diamond_chain, EDGE_SCHEMA)
    ).filter("ancestor = '0'")
    assert collect_sorted_rows(actual_df, "descendant", "factor") == [("30", 2.0**30)]


def test_connected_components_on_random_chain_and_star_graphs(spark):
    rng = random.Random(3)
    chain_nodes = rng.sample(range(300), 300)
    edges = [
        ("chain", a, b) for a, b in zip(chain_nodes, chain_nodes[1:], strict=False)
    ]
    edges += [("hub", 500, leaf) for leaf in range(1000)]
    edges += [(f"g{n % 5}", rng.randrange(60), rng.randrange(60)) for n in range(200)]

    components = {
        (graph, node): {node} for graph, *endpoints in edges for node in endpoints
    }
    for graph, a, b in edges:
        merged = components[graph, a] | components[graph, b]
        components |= {(graph, node): merged for node in merged}
    expected = sorted(
        (*key, min(nodes)) for key, nodes in components.items() if key[1] != min(nodes)
    )

    actual_df = connected_components(
        create_local_dataframe(spark, edges, "graph string, a int, b int"), ["graph"]
    )
    assert collect_sorted_rows(actual_df) == expected
