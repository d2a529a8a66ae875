"""Link-graph algorithms and the class hierarchy against brute force on made-up graphs."""

from __future__ import annotations

from collections import deque

import numpy as np
from conftest import lines_frame

from triplestack.operators import graph as G
from triplestack.operators import links as K
from triplestack.sources import triples as S

# Made-up link graph: two components, a cycle, a self-loop and a dangling link.
EDGES = [("a", "b"), ("b", "c"), ("c", "a"), ("c", "d"), ("e", "f"), ("f", "f"), ("d", "zz_external")]
NODES = ["a", "b", "c", "d", "e", "f", "g"]


def graph_facts(spark):
    text = "\n".join(
        [f"<http://ex.org/{s}> <http://ex.org/p> <http://ex.org/{o}> ." for s, o in EDGES]
        + ['<http://ex.org/g> <http://ex.org/label> "lonely" .']
    )
    return G.triples_normalize(S.triples_scan(lines_frame(spark, text)))


def test_components(spark):
    got = {r["subject"]: (r["component"], r["size"]) for r in K.link_components(graph_facts(spark)).collect()}
    n = lambda x: "ex.org/" + x
    assert got[n("a")] == (n("a"), 4) and got[n("d")] == (n("a"), 4)
    assert got[n("f")] == (n("e"), 2)
    assert got[n("g")] == (n("g"), 1)
    assert len(got) == 7


def test_hop_distance(spark):
    got = {r["subject"]: r["hops"] for r in K.link_hop_distance(graph_facts(spark), "ex.org/a").collect()}
    assert got == {"ex.org/a": 0, "ex.org/b": 1, "ex.org/c": 2, "ex.org/d": 3}


def test_pagerank_matches_dense_solution(spark):
    got = {r["subject"].split("/")[-1]: r["rank"] for r in K.resource_rank(graph_facts(spark)).collect()}
    idx = {v: i for i, v in enumerate(NODES)}
    n = len(NODES)
    out = {v: sorted({o for s, o in EDGES if s == v and o in idx and o != v}) for v in NODES}
    m = np.zeros((n, n))
    for v, targets in out.items():
        for t in targets:
            m[idx[t], idx[v]] = 1.0 / len(targets)
        if not targets:
            m[:, idx[v]] = 1.0 / n
    g = 0.85 * m + 0.15 / n
    w, vecs = np.linalg.eig(g)
    pr = np.real(vecs[:, np.argmax(np.real(w))])
    pr = pr / pr.sum()
    for v in NODES:
        assert abs(got[v] - pr[idx[v]]) <= 1e-6 * pr[idx[v]]
    assert abs(sum(got.values()) - 1.0) < 1e-9


# Made-up ontology with a subclass cycle.
ONTOLOGY = "\n".join(
    [
        "<http://ex.org/Park> <http://www.w3.org/2000/01/rdf-schema#subClassOf> <http://ex.org/Place> .",
        "<http://ex.org/Playground> <http://www.w3.org/2000/01/rdf-schema#subClassOf> <http://ex.org/Park> .",
        "<http://ex.org/Agent> <http://www.w3.org/2000/01/rdf-schema#subClassOf> <http://ex.org/Organisation> .",
        "<http://ex.org/Organisation> <http://www.w3.org/2000/01/rdf-schema#subClassOf> <http://ex.org/Agent> .",
        "<http://ex.org/Organisation> <http://www.w3.org/2000/01/rdf-schema#subClassOf> <http://ex.org/Agent> .",
        "<http://ex.org/tag> <http://www.w3.org/2000/01/rdf-schema#domain> <http://ex.org/Place> .",
        "<http://ex.org/tag> <http://www.w3.org/2000/01/rdf-schema#domain> <http://ex.org/Park> .",
        "<http://ex.org/area> <http://www.w3.org/2000/01/rdf-schema#domain> <http://ex.org/Park> .",
        "<http://ex.org/area> <http://www.w3.org/2000/01/rdf-schema#range> <http://www.w3.org/2001/XMLSchema#int> .",
    ]
)


def closure_bruteforce(edges):
    out = {}
    for start in {c for c, _ in edges}:
        seen = {}
        queue = deque([(start, 0)])
        while queue:
            node, d = queue.popleft()
            for c, p in edges:
                if c == node and p not in seen:
                    seen[p] = d + 1
                    queue.append((p, d + 1))
        for anc, d in seen.items():
            out[(start, anc)] = d
    return out
