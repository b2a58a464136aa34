"""Tests comparing the graph algorithms with pure-Python reference implementations."""

import random

from cardsift.operators.graph import find_connected_components, resolve_roots
from tests.support import assert_same_rows, make_df


def test_connected_components_on_chain_star_and_random_graphs(spark):
    rng = random.Random(0)
    chain = rng.sample(range(1000, 1300), 300)
    edges = [
        *zip(chain, chain[1:]),
        *((5000, leaf) for leaf in range(4000, 4300)),
        (7, 7),
        (8, 9),
        (9, 8),
    ]
    edges += [(rng.randrange(100, 400), rng.randrange(100, 400)) for _ in range(160)]
    components = {node: {node} for edge in edges for node in edge}
    for left, right in edges:
        merged = components[left] | components[right]
        components.update(dict.fromkeys(merged, merged))
    expected = [
        (node, min(members))
        for node, members in components.items()
        if node != min(members)
    ]
    assert_same_rows(
        find_connected_components(make_df(spark, "a int, b int", edges)), expected
    )


def test_resolve_roots_handles_deep_paths_and_excludes_cycles(spark):
    rng = random.Random(0)
    parents = {node: node - 1 for node in range(1, 300)}
    parents |= {node: rng.randrange(400, 620) for node in range(400, 600)}
    parents |= {700: 700, 701: 700, 800: 801, 801: 802, 802: 800}
    expected = []
    for start in parents:
        node, visited = start, []
        while node in parents and node not in visited:
            visited.append(node)
            node = parents[node]
        if node not in parents:
            expected.append((start, node, len(visited), sum(n % 7 for n in visited)))
    edges = [(node, parent, node % 7) for node, parent in parents.items()]
    assert_same_rows(
        resolve_roots(make_df(spark, "node int, parent int, weight bigint", edges)),
        expected,
    )
