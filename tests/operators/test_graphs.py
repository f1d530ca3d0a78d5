"""Tests of the graph traversals against pure-Python reference implementations."""

import random
from collections import defaultdict
from pathlib import Path

import pytest

from ringback.operators.graphs import (
    connected_components,
    resolve_chains,
    find_nearest_origin,
)
from tests.support.frames import make_df, collect_sorted


def make_mixed_graph() -> list[tuple[int, int]]:
    """Build an edge list with a chain, a star, a self-loop, a duplicate edge and random edges."""
    rng = random.Random(3)
    chain = [(n, n + 1) for n in range(14)]
    star = [(100, n) for n in range(101, 160)]
    random_edges = [
        (rng.randrange(150, 300), rng.randrange(150, 300)) for _ in range(70)
    ]
    return [*chain, *star, *random_edges, (50, 50), (1, 0)]


def distances(edges, start) -> dict[int, int]:
    neighbours = defaultdict(set)
    for a, b in edges:
        neighbours[a].add(b)
        neighbours[b].add(a)
    hops, queue = {start: 0}, [start]
    for node in queue:
        for neighbour in neighbours[node] - hops.keys():
            hops[neighbour] = hops[node] + 1
            queue.append(neighbour)
    return hops


@pytest.mark.usefixtures("no_broadcast")
def test_connected_components_match_breadth_first_search(spark):
    edges, nodes = make_mixed_graph(), range(300)
    components = connected_components(
        make_df(spark, "node int", [(node,) for node in nodes]),
        make_df(spark, "a int, b int", edges),
    )
    reachable = {node: distances(edges, node) for node in nodes}
    assert collect_sorted(components) == [
        (node, min(members), len(members)) for node, members in reachable.items()
    ]


def test_resolve_chains_finds_terminal_nodes_and_returns_null_for_cycles(spark):
    links = {n: n + 1 for n in range(70)} | dict.fromkeys(range(100, 130), 35)
    links |= {200: 201, 201: 200, 202: 200} | {
        300 + n: 300 + (n + 1) % 5 for n in range(5)
    }

    def follow_chain(node):
        for hops in range(1, len(links) + 1):
            node = links[node]
            if node not in links:
                return node, hops
        return None, None

    resolved = resolve_chains(
        make_df(spark, "node int, target int", list(links.items()))
    )
    assert collect_sorted(resolved) == [(node, *follow_chain(node)) for node in links]


@pytest.mark.parametrize("single_steps", [2, 100])
def test_finds_nearest_origin_and_breaks_ties_by_lowest_id(spark, single_steps):
    cycles = [(base + n, base + (n + 1) % 13) for base in (400, 500) for n in range(13)]
    edges = [*make_mixed_graph(), *cycles, (404, 408)]
    seeds = [(0, 9), (14, 2), (14, 5), (120, 7), (130, 6), (400, 3), (999, 1)]
    nearest = {}
    for start, origin in seeds:
        for node, hops in distances(edges, start).items():
            nearest[node] = min(nearest.get(node, (hops, origin)), (hops, origin))

    result = find_nearest_origin(
        make_df(spark, "a int, b int", edges),
        make_df(spark, "node int, origin int", seeds),
        single_steps,
    )
    assert collect_sorted(result, "node", "hops", "origin") == [
        (n, *nearest[n]) for n in sorted(nearest)
    ]


def test_long_chain_with_leaf_at_every_node_converges_in_few_iterations(spark):
    edges = [(n, n + step) for n in range(200) for step in (1, 1000)]
    result = find_nearest_origin(
        make_df(spark, "a int, b int", edges),
        make_df(spark, "node int, origin int", [(0, 0)]),
    )
    assert dict(collect_sorted(result, "node", "hops")) == distances(edges, 0)
    assert len({Path(file).parent for file in result.inputFiles()}) < 20
