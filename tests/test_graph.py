"""Connected components against a union-find on random graphs."""

import random

import pytest

from stockledger.operators.graph import connected_components


def _union_find(nodes, edges):
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    comp = {}
    for n in nodes:
        comp.setdefault(find(n), []).append(n)
    return {n: min(members) for members in comp.values() for n in members}


@pytest.mark.parametrize("seed", [1, 2])
def test_components_match_union_find(spark, seed):
    rnd = random.Random(seed)
    nodes = list(range(60))
    edges = [(rnd.randrange(60), rnd.randrange(60)) for _ in range(45)]
    # Long chains check that labels travel far: one with rising ids, and one whose
    # smallest id sits at the end that every other id rises away from.
    edges += [(i, i + 1) for i in range(100, 130)]
    edges += [(i, i + 1) for i in range(1002, 1150)] + [(1150, 1001)]
    nodes += list(range(100, 131)) + list(range(1001, 1151))
    got = connected_components(spark.createDataFrame([(n,) for n in nodes], "id long"),
                               spark.createDataFrame(edges, "src long, dst long"))
    assert {r["id"]: r["component"] for r in got.collect()} == _union_find(nodes, edges)


def test_a_large_group_and_small_ones(spark):
    edges = [(0, n) for n in range(1, 3000)] + [(n, n + 1) for n in range(5000, 5600, 3)]
    got = connected_components(spark.createDataFrame([(7000,)], "id long"),
                               spark.createDataFrame(edges, "src long, dst long"))
    expected = {n: 0 for n in range(3000)} | {n: a for a, b in edges[2999:] for n in (a, b)} | {7000: 7000}
    assert {r["id"]: r["component"] for r in got.collect()} == expected
