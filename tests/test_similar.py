"""Co-linked pages against a comparison of all pairs, on graphs made up for the tests."""

import random
from itertools import combinations

import pytest

from pagetrail.operators.similar import co_linked_pages, likely_pairs


def graphs():
    rng = random.Random(8)
    # Page 0 links to every page, every page links to page 1, and pages come in groups of six.
    near = [(rng.randrange(60) // 6 * 6 + rng.randrange(9), p) for p in range(60) for _ in range(p % 12)]
    groups = [(q % 70, p) for p in range(60) for q in range(p // 6 * 7, p // 6 * 7 + 9) if rng.random() < 0.6]
    return [near + groups + groups[:40] + [(0, p) for p in range(60)] + [(p, 1) for p in range(70)] + [(5, 5)],
            [(9, 1), (9, 2), (8, 1), (7, 1), (6, 2), (5, 2)], [(1, 1)], []]


@pytest.mark.parametrize("block", [3, 2048])
@pytest.mark.parametrize("links", graphs())
def test_equals_comparing_all_pairs(spark, links, block):
    linkers, want = {}, []
    for src, dst in links:
        linkers.setdefault(dst, set()).add(src)
    for a, b in combinations(sorted(linkers), 2):
        shared, either = len(linkers[a] & linkers[b]), len(linkers[a] | linkers[b])
        if 5 * shared >= either:
            want.append((a, b, shared, either, shared / either))
    got = co_linked_pages(spark.createDataFrame(links, "src long, dst long"), block_pages=block)
    assert sorted(tuple(r) for r in got.collect()) == want


def test_pairs_that_meet_once_by_chance_are_not_counted_in_full(spark):
    # Pages of a 7 x 7 grid; each row, column and diagonal has a linker, so two pages share one at most.
    links = [(x * 7 + y, kind * 7 + line) for x in range(7) for y in range(7)
             for kind, line in enumerate([x, y, (x + y) % 7, (x + 2 * y) % 7])]
    twins = [(page, linker) for page in (100, 101) for linker in range(40, 44)]
    got = likely_pairs(spark.createDataFrame(links + twins, "page_id long, linker long"))
    assert [tuple(r) for r in got.collect()] == [(100, 101, 8)]
