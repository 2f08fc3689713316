"""Components and hop distances against brute force."""

import collections
import random

import pytest

from pagetrail.operators import traversal as tv
from pagetrail.operators.links import graph_edges
from pagetrail.operators.traversal import hop_distance, link_components
from pagetrail.sources.tables import page_set

from .conftest import graph_files, manifest


def make(spark, seed):
    rng = random.Random(seed)
    ids = sorted(rng.sample(range(200), 50))
    adjacency = {p: [rng.choice(ids) for _ in range(rng.randint(0, 2))] for p in ids}
    # a long chain, to exercise label chains longer than one hop per round
    chain = ids[:12]
    for a, b in zip(chain, chain[1:]):
        adjacency[b] = adjacency.get(b, []) + [a]
    vertices = page_set(manifest(spark, ids))
    return ids, adjacency, vertices, graph_edges(vertices, graph_files(spark, adjacency))


def test_components_match_union_find(spark):
    ids, adjacency, vertices, edges = make(spark, 3)
    parent = {p: p for p in ids}

    def find(x):
        while parent[x] != x:
            x = parent[x]
        return x
    for s, ts in adjacency.items():
        for d in ts:
            a, b = find(s), find(d)
            if a != b:
                parent[max(a, b)] = min(a, b)
    groups = collections.defaultdict(list)
    for p in ids:
        groups[find(p)].append(p)
    want = {p: min(g) for g in groups.values() for p in g}
    got = {r["page_id"]: r["component"] for r in link_components(vertices, edges).collect()}
    assert got == want


def test_hop_distance_matches_bfs(spark):
    ids, adjacency, vertices, edges = make(spark, 4)
    start = ids[5]
    dist = {start: 0}
    queue = collections.deque([start])
    while queue:
        u = queue.popleft()
        for v in adjacency.get(u, []):
            if v not in dist:
                dist[v] = dist[u] + 1
                queue.append(v)
    got = {r["page_id"]: r["hops"] for r in hop_distance(vertices, edges, start).collect()}
    assert got == dist
    assert hop_distance(vertices, edges, 10_000).count() == 0


def plain_bow_tie(pages, links):
    """Components and roles from every page's reach."""
    reach = {p: {p} for p in pages}
    for p in pages:
        waiting = [p]
        while waiting:
            fresh = links.get(waiting.pop(), set()) - reach[p]
            reach[p] |= fresh
            waiting += fresh
    component = {p: min(q for q in reach[p] if p in reach[q]) for p in pages}
    core = min(pages, key=lambda p: (-list(component.values()).count(component[p]), component[p]))
    role = lambda p: ("core" if component[p] == component[core] else "in" if core in reach[p] else
                      "out" if p in reach[core] else "other")
    return sorted((p, component[p], role(p)) for p in pages)


def shapes():
    rng = random.Random(3)
    ids = rng.sample(range(-500, 10 ** 12), 60)
    yield ids, [(rng.choice(ids), rng.choice(ids)) for _ in range(75)]
    # A long cycle with a path into it and one out of it, and a second cycle.
    yield range(90), ([(i, (i + 1) % 50) for i in range(50)] + [(i, i + 1) for i in range(50, 65)] + [(65, 5), (9, 66)]
                      + [(i, i + 1) for i in range(66, 89)] + [(89, 80)])
    yield [4, 2], []


@pytest.mark.parametrize("pages, links", list(shapes()))
def test_bow_tie_equals_the_reach_of_every_page(spark, pages, links):
    targets = {}
    for src, dst in links:
        targets.setdefault(src, set()).add(dst)
    edges = spark.createDataFrame(links + links[:3], "src long, dst long")
    got = tv.bow_tie(spark.createDataFrame([(p,) for p in pages], "page_id long"), edges)
    assert sorted(tuple(r) for r in got.collect()) == plain_bow_tie(pages, targets)
