"""Generated corpora: the generator's laws and the render/extract round
trip."""

import collections

from pagetrail.operators import generate as gen
from pagetrail.operators.links import extract_links
from pagetrail.plans import jobs
from pagetrail.sources.tables import page_set

from .conftest import kept_plans, manifest


def test_generated_links_obey_the_laws(spark):
    ids = [3, 5, 8, 100, 101, 102, 5000]
    vertices = page_set(manifest(spark, ids))
    rows = gen.generate_links(vertices, max_refs=6, seed=7).collect()
    by_src = collections.defaultdict(list)
    for r in rows:
        by_src[r["src"]].append((r["pos"], r["dst"]))
    assert set(by_src) == set(ids)
    for links in by_src.values():
        assert sorted(p for p, _ in links) == list(range(len(links)))
        assert 1 <= len(links) <= 5
        assert all(d in ids for _, d in links)


def test_generation_is_deterministic_across_partitionings(spark):
    vertices = page_set(manifest(spark, range(40)))
    first = sorted(tuple(r) for r in gen.generate_links(vertices, 10, 1).collect())
    second = sorted(tuple(r) for r in gen.generate_links(vertices.repartition(5), 10, 1).collect())
    assert first == second
    assert first != sorted(tuple(r) for r in gen.generate_links(vertices, 10, 2).collect())


def test_render_then_extract_returns_the_edges(spark):
    vertices = page_set(manifest(spark, range(25)))
    edges = gen.generate_links(vertices, 8, 0)
    pages = gen.render_pages(vertices, edges)
    back = sorted(tuple(r) for r in extract_links(pages).collect())
    assert back == sorted(tuple(r) for r in edges.collect())
    html = pages.where("page_id = 0").first()["html"]
    assert html.startswith(gen.PAGE_HEADER + gen.FILLER + '<a HREF="') and html.endswith(gen.PAGE_FOOTER)
    assert len(gen.FILLER.encode()) == 450


def test_page_without_edges_is_header_and_footer(spark):
    vertices = page_set(manifest(spark, [1]))
    edges = spark.createDataFrame([], "src long, pos int, dst long")
    assert gen.render_pages(vertices, edges).first()["html"] == gen.PAGE_HEADER + gen.PAGE_FOOTER


def test_the_slots_for_links_are_never_broadcast(spark):
    links = gen.generate_links(page_set(manifest(spark, range(40))), 10, 1)
    assert "Broadcast" not in links._jdf.queryExecution().executedPlan().toString()


def test_a_stored_corpus_is_drawn_without_broadcasting_links(spark, scratch, monkeypatch):
    plans = kept_plans(monkeypatch, jobs)
    pages = jobs.generate_corpus(page_set(manifest(spark, range(12))), scratch, 6)
    assert pages.count() == 12
    assert len(plans) == 1 and "BroadcastHashJoin [idx" not in plans[0]
