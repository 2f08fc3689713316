"""Hub and authority scores against plain Python, on graphs made up for the tests."""

import random

import pytest

from pagetrail.operators.authority import hubs_and_authorities


def scored(pages, links, tol=1e-9, rounds=200):
    authority = hub = {p: 1 / len(pages) for p in pages}

    def share(scores):
        total = sum(scores.values())
        return {p: s / total if total else 0.0 for p, s in scores.items()}

    for k in range(1, rounds + 1):
        new_authority = share({p: sum(hub[a] for a, b in links if b == p) for p in pages})
        new_hub = share({p: sum(new_authority[b] for a, b in links if a == p) for p in pages})
        changes = [sum(abs(new[p] - old[p]) for p in pages) for new, old in ((new_authority, authority), (new_hub, hub))]
        authority, hub = new_authority, new_hub
        if max(changes) <= tol:
            break
    return authority, hub, k


def graph():
    rng = random.Random(4)
    links = [(rng.randrange(30), rng.randrange(30)) for _ in range(90)]
    # Page 0 links to every other one, every other one links to page 1, some twice.
    return links + [(0, p) for p in range(30)] + [(p, 1) for p in range(30)] + links[:9]


@pytest.mark.parametrize("hot", [None, 5])
@pytest.mark.parametrize("pages, links", [(range(32), graph()), (range(4), []), ([7], [(7, 7)]), (range(5), [(0, 1), (2, 3)])])
def test_scores_and_rounds(spark, pages, links, hot):
    authority, hub, rounds = scored(pages, links)
    vertices = spark.createDataFrame([(p,) for p in pages], "page_id long")
    got = hubs_and_authorities(vertices, spark.createDataFrame(links, "src long, dst long"), hot_page_links=hot).collect()
    assert {r["page_id"]: r["authority"] for r in got} == pytest.approx(authority, abs=1e-12)
    assert {r["page_id"]: r["hub"] for r in got} == pytest.approx(hub, abs=1e-12)
    assert {r["iterations"] for r in got} == {rounds} and len(got) == len(pages)


def test_no_pages(spark):
    links = spark.createDataFrame([], "src long, dst long")
    assert hubs_and_authorities(spark.createDataFrame([], "page_id long"), links).collect() == []
