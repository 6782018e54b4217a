"""Connected components against a plain union-find on made-up graphs."""

from __future__ import annotations

import random

import pytest

from contrail.operators.components import connected_components


def smallest_reachable(pairs):
    parent = {}

    def root(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in pairs:
        if a is not None and b is not None and a != b:
            low, high = sorted((root(a), root(b)))
            parent[high] = low
    return {x: root(x) for x in parent}


def chain(n):
    names = list(range(n))
    random.Random(3).shuffle(names)
    return list(zip(names, names[1:]))


CASES = {
    "empty": [],
    "odd rows": [(1, 1), (None, 2), (3, None), (5, 4), (4, 5), (4, 5), (5, 6)],
    "shuffled chain of 400": chain(400),
    "hub": [(900, i) for i in range(300)] + [(1000, 1001)],
    "random": [(random.Random(i).randrange(300), random.Random(i + 999).randrange(300)) for i in range(200)],
}


@pytest.mark.parametrize("name", CASES)
def test_matches_union_find(spark, name):
    edges = spark.createDataFrame(CASES[name], "a long, b long")
    rows = connected_components(edges).collect()
    assert {r.node: r.component for r in rows} == smallest_reachable(CASES[name])
    assert len(rows) == len({r.node for r in rows})
