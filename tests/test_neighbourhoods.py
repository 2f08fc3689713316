"""Reach, cores and triangles against plain Python. The graphs are made up for the
tests; one has a page that is linked with all others."""

import random
from itertools import combinations

import pytest

from pagetrail.operators import neighbourhoods as nb

from .conftest import kept_plans


def graphs():
    rng = random.Random(9)
    hub = [(0, i) if i % 2 else (i, 0) for i in range(1, 60)]
    near = [(rng.randrange(60), rng.randrange(60)) for _ in range(150)]
    return [(range(62), hub + near + near[:20] + [(7, 7)]), (range(30), [(i, i + 1) for i in range(20)] + [(9, 2)]), ([5], [])]


def frames(spark, pages, links):
    return spark.createDataFrame([(p,) for p in pages], "page_id long"), spark.createDataFrame(links, "src long, dst long")


def neighbours(pages, links):
    return {p: {b if a == p else a for a, b in links if p in (a, b) and a != b} for p in pages}


@pytest.mark.parametrize("pages, links", graphs())
def test_cores_equal_repeated_removal(spark, pages, links):
    near, core = neighbours(pages, links), {}
    left = {p: set(n) for p, n in near.items()}
    k = 0
    while left:
        p = min(left, key=lambda p: len(left[p]))
        k = max(k, len(left[p]))
        core[p] = k
        for other in left.pop(p):
            left[other].discard(p)
    got = sorted(tuple(r) for r in nb.link_cores(*frames(spark, pages, links)).collect())
    assert got == [(p, len(near[p]), core[p]) for p in pages]


def test_rounds_of_cores_broadcast_nothing(spark, monkeypatch):
    plans = kept_plans(monkeypatch, nb)
    nb.link_cores(*frames(spark, *graphs()[0]))
    assert len(plans) > 3 and not any("Broadcast" in plan for plan in plans)


@pytest.mark.parametrize("pages, links", graphs())
def test_triangles_equal_all_pairs_of_neighbours(spark, pages, links):
    near, want = neighbours(pages, links), []
    for p in pages:
        n, found = len(near[p]), sum(b in near[a] for a, b in combinations(near[p], 2))
        want.append((p, n, found, found / (n * (n - 1) / 2) if n > 1 else None))
    assert sorted(tuple(r) for r in nb.link_triangles(*frames(spark, pages, links)).collect()) == want


def test_reach_is_near_the_exact_number(spark):
    rng = random.Random(10)
    pages = range(1500)
    links = [(p, rng.randrange(1500)) for p in range(0, 1500, 2) for _ in range(rng.choice([1, 3, 12]))]
    targets = {}
    for a, b in links:
        targets.setdefault(a, set()).add(b)
    reach, exact = {p: {p} for p in pages}, {}
    for step in range(1, 5):
        reach = {p: set().union(reach[p], *(reach[q] for q in targets.get(p, []))) for p in pages}
        exact |= {(p, step): len(r) for p, r in reach.items()}
    got = {(r["page_id"], r["steps"]): r["reached"] for r in nb.page_reach(*frames(spark, pages, links)).collect()}
    assert got.keys() == exact.keys()
    assert max(abs(got[k] - n) / n for k, n in exact.items()) < 0.05
    assert all(got[1, step] == 1 for step in range(1, 5))


def test_reach_is_the_same_in_several_passes(spark, monkeypatch):
    pages, links = range(60), [(p, (p * k + 1) % 60) for p in range(50) for k in (2, 7, 11)]
    once = sorted(tuple(r) for r in nb.page_reach(*frames(spark, pages, links), steps=2).collect())
    plans = kept_plans(monkeypatch, nb)
    passes = nb.page_reach(*frames(spark, pages, links), steps=2, pass_links=60)
    assert sorted(tuple(r) for r in passes.collect()) == once
    # 60 pages with up to 3 links and one to themselves: a table of links, then at least 3 passes in each step.
    assert len(plans) >= 1 + 2 * 3
    assert spark.conf.get("spark.sql.classic.shuffleDependency.fileCleanup.enabled") == "false"
