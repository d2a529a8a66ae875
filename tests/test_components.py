"""Connected components against a union-find on made-up graphs."""

from __future__ import annotations

import random

from triplestack.operators.components import connected_components


def union_find(edges):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        a, b = find(a), find(b)
        parent[max(a, b)] = min(a, b)
    return {x: find(x) for x in list(parent)}


def components(spark, edges):
    rows = connected_components(spark.createDataFrame(edges, "src bigint, dst bigint")).collect()
    got = {r["node"]: r["component"] for r in rows}
    assert len(got) == len(rows)
    return got


def test_random_graph_with_a_hub_and_a_long_path(spark):
    rng = random.Random(3)
    path = list(range(1000, 1200))
    rng.shuffle(path)
    edges = [(rng.randrange(300), rng.randrange(300)) for _ in range(150)]
    edges += [(400, i) for i in range(401, 600)] + list(zip(path, path[1:], strict=False))
    proper = [e for e in edges if e[0] != e[1]]
    assert components(spark, edges + edges[:40]) == union_find(proper)


def test_no_edges_self_loops_and_null_ends(spark):
    assert components(spark, []) == {}
    assert components(spark, [(1, 1), (None, 2), (3, None), (5, 4)]) == {4: 4, 5: 4}
