"""Graph walks against plain searches."""

from __future__ import annotations

import random

from erpflow.operators.graph import strongly_connected, waves


def plain_groups(edges: set[tuple]) -> dict:
    """The smallest node of each node's component, by reachability."""
    nodes = {n for e in edges for n in e}
    reach = {n: {n} for n in nodes}
    for _ in nodes:
        grown = {n: set().union(r, *(reach[b] for a, b in edges if a in r)) for n, r in reach.items()}
        if grown == reach:
            break
        reach = grown
    return {n: min(m for m in reach[n] if n in reach[m]) for n in nodes}


def plain_waves(edges: set[tuple]) -> dict:
    group = plain_groups(edges)
    level = dict.fromkeys(group.values(), 1)
    for _ in level:
        for a, b in edges:
            if group[a] != group[b]:
                level[group[b]] = max(level[group[b]], level[group[a]] + 1)
    sizes = list(group.values())
    return {n: (level[g], sizes.count(g)) for n, g in group.items()}


def found_waves(spark, edges) -> dict:
    return {r.node: (r.wave, r.group_size) for r in waves(spark.createDataFrame(edges, "src string, dst string")).collect()}


def test_waves_of_random_graphs(spark):
    random.seed(5)
    edges = [(f"n{random.randint(0, 14)}", f"n{random.randint(0, 14)}") for _ in range(18)]
    assert found_waves(spark, edges + edges[:9] + [(None, "n1"), ("lost", None)]) == plain_waves(set(edges))


def test_chains_with_a_cycle_and_a_shortcut(spark):
    """A chain of twelve objects in name order, with a cycle inside and a shortcut past it."""
    names = [f"o{i:02d}" for i in range(12)]
    edges = list(zip(names, names[1:])) + [(names[7], names[4]), (names[2], names[9]), (names[3], names[3])]
    found = found_waves(spark, edges)
    assert found == plain_waves(set(edges))
    assert found[names[11]] == (9, 1) and found[names[5]] == (5, 4)


def test_no_edges(spark):
    none = spark.createDataFrame([], "src string, dst string")
    assert waves(none).collect() == [] and strongly_connected(none).collect() == []
