"""Degree statistics on worked inputs, and the graph reports against
brute-force Python over the same edges."""

import collections
import random

import pytest

from pagetrail.operators import degrees as deg
from pagetrail.operators.links import graph_edges, stored_links
from pagetrail.sources.tables import page_set

from .conftest import graph_files, manifest


def degrees_frame(spark, ins, outs):
    rows = [(i, a, b) for i, (a, b) in enumerate(zip(ins, outs))]
    return spark.createDataFrame(rows, "page_id long, in_degree long, out_degree long")


def test_summary_and_quintiles_four_pages(spark):
    d = degrees_frame(spark, [1, 1, 3, 0], [2, 1, 1, 1])
    summary = {r["direction"]: tuple(r)[1:] for r in deg.degree_summary(d).collect()}
    assert summary == {"in": (4, 0, 3, 1.25, 1.0), "out": (4, 1, 2, 1.25, 1.0)}
    q = {r["direction"]: [round(x, 9) for x in tuple(r)[1:]] for r in deg.degree_quintiles(d).collect()}
    assert q == {"in": [0, 0.6, 1, 1, 1.8, 3], "out": [1, 1, 1, 1, 1.4, 2]}


def test_interpolated_median(spark):
    d = degrees_frame(spark, [1, 2, 3, 10], [0, 0, 0, 0])
    summary = {r["direction"]: r for r in deg.degree_summary(d).collect()}
    assert summary["in"]["median"] == 2.5 and summary["in"]["avg"] == 4.0
    q = {r["direction"]: [round(x, 9) for x in tuple(r)[1:]] for r in deg.degree_quintiles(d).collect()}
    assert q["in"] == [1, 1.6, 2.2, 2.8, 5.8, 10]


def test_empty_input_gives_zeros(spark):
    d = degrees_frame(spark, [], [])
    assert sorted(tuple(r) for r in deg.degree_summary(d).collect()) == [
        ("in", 0, 0, 0, 0.0, 0.0), ("out", 0, 0, 0, 0.0, 0.0)]
    assert sorted(tuple(r) for r in deg.degree_quintiles(d).collect()) == [
        ("in", 0.0, 0.0, 0.0, 0.0, 0.0, 0.0), ("out", 0.0, 0.0, 0.0, 0.0, 0.0, 0.0)]


def test_approx_quintiles_rank_error(spark):
    rng = random.Random(5)
    ins = [rng.randint(0, 50) for _ in range(2000)]
    outs = [rng.randint(0, 9) for _ in range(2000)]
    got = {r["direction"]: tuple(r)[1:] for r in deg.approx_degree_quintiles(degrees_frame(spark, ins, outs)).collect()}
    for direction, values in (("in", ins), ("out", outs)):
        xs = sorted(values)
        n = len(xs)
        assert got[direction][0] == xs[0] and got[direction][-1] == xs[-1]
        for q, v in zip([0.2, 0.4, 0.6, 0.8], got[direction][1:5]):
            target = (n - 1) * q
            ranks = [i for i, x in enumerate(xs) if x == v]
            assert min(abs(i - target) for i in ranks) <= 0.01 * n


@pytest.fixture(scope="module")
def graph(spark):
    rng = random.Random(11)
    ids = sorted(rng.sample(range(1000), 60))
    adjacency = {p: [rng.choice(ids[:5] + ids + [5000]) for _ in range(rng.randint(0, 8))] for p in ids[:-3]}
    adjacency[ids[0]].append(ids[0])
    vertices = page_set(manifest(spark, ids))
    store = graph_files(spark, adjacency)
    edges = graph_edges(vertices, store)
    links = stored_links(vertices, store)
    kept = [(s, d) for s, ts in adjacency.items() for d in ts if d in set(ids)]
    return ids, adjacency, vertices, edges, links, kept


def test_degrees_sum_to_edge_count(graph):
    ids, _, vertices, edges, _, kept = graph
    rows = deg.page_degrees(vertices, edges).collect()
    assert len(rows) == len(ids)
    assert sum(r["in_degree"] for r in rows) == sum(r["out_degree"] for r in rows) == len(kept)
    ins = collections.Counter(d for _, d in kept)
    assert {r["page_id"]: r["in_degree"] for r in rows} == {p: ins.get(p, 0) for p in ids}


def test_adjacency_lists(graph):
    ids, adjacency, vertices, edges, _, _ = graph
    outs = {r["page_id"]: r["targets"] for r in deg.out_adjacency(vertices, edges).collect()}
    assert outs == {p: [d for d in adjacency.get(p, []) if d in set(ids)] for p in ids}
    ins = {r["page_id"]: r["sources"] for r in deg.in_adjacency(vertices, edges).collect()}
    want = collections.defaultdict(list)
    for s, ts in adjacency.items():
        for d in ts:
            if d in set(ids):
                want[d].append(s)
    assert ins == {p: sorted(want.get(p, [])) for p in ids}


def test_pair_reports(graph):
    ids, adjacency, vertices, edges, links, kept = graph
    pairs = collections.Counter(kept)
    assert {(r["src"], r["dst"]): r["links"] for r in deg.repeated_links(edges).collect()} == {
        k: v for k, v in pairs.items() if v > 1}
    recip = {(r["a"], r["b"]): (r["ab_links"], r["ba_links"]) for r in deg.reciprocal_links(edges).collect()}
    assert recip == {(a, b): (n, pairs[(b, a)]) for (a, b), n in pairs.items() if a < b and (b, a) in pairs}
    selfs = {r["page_id"]: r["self_links"] for r in deg.self_links(edges).collect()}
    assert selfs == {a: n for (a, b), n in pairs.items() if a == b}
    broken = {r["page_id"]: (r["broken"], r["links"]) for r in deg.broken_links(links, vertices).collect()}
    assert broken == {s: (sum(d not in set(ids) for d in ts), len(ts)) for s, ts in adjacency.items()
                      if any(d not in set(ids) for d in ts)}


def test_hub_pages_and_histogram(graph):
    ids, _, vertices, edges, _, kept = graph
    ins = collections.Counter(d for _, d in kept)
    srcs = collections.defaultdict(set)
    for s, d in kept:
        srcs[d].add(s)
    order = sorted(ids, key=lambda p: (-ins.get(p, 0), p))[:10]
    hubs = deg.hub_pages(vertices, edges).orderBy("rank").collect()
    assert [(r["rank"], r["page_id"], r["in_degree"], r["sources"]) for r in hubs] == [
        (i + 1, p, ins.get(p, 0), len(srcs.get(p, ()))) for i, p in enumerate(order)]
    hist = {(r["direction"], r["degree"]): r["pages"]
            for r in deg.degree_histogram(deg.page_degrees(vertices, edges)).collect()}
    assert sum(v for (d, _), v in hist.items() if d == "in") == len(ids)
    assert hist == {**{("in", k): v for k, v in collections.Counter(ins.get(p, 0) for p in ids).items()},
                    **{("out", k): v for k, v in collections.Counter(
                        sum(1 for s, _ in kept if s == p) for p in ids).items()}}
