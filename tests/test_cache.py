"""Cache hits against a cache that is run request by request. Requests are made up."""

import datetime as dt
import random

import numpy as np
import pytest

from pagetrail.operators import cache
from pagetrail.sources import stored

from .conftest import T0

SERVED = "request_id string, received_at timestamp, object string"


def hits(objects, size):
    held, found = [], 0
    for name in objects:
        found += name in held
        held = [name, *(x for x in held if x != name)][:size]
    return found


@pytest.mark.parametrize("block", [1, 7, 64, 1 << 20])
def test_every_size_answers_as_many_requests_as_a_real_cache(spark, monkeypatch, block):
    monkeypatch.setattr(stored, "BLOCK_ROWS", block)
    rng = random.Random(block)
    # A third of the requests are for one object, and many share a moment.
    rows = [(f"r{i:03}", T0 + dt.timedelta(seconds=rng.randrange(90)), rng.choice(["hot", *map(str, range(25)), "hot", f"once{i}"]))
            for i in range(200)]
    rows += [(f"s{i}", T0 + dt.timedelta(hours=1, seconds=i), "hot") for i in range(60)]
    objects = [r[2] for r in sorted(rows, key=lambda r: (r[1], r[0]))]
    curve = [0] + [hits(objects, size) for size in range(1, len(set(objects)) + 1)]
    want = [(c, curve[c], curve[c] / len(objects)) for c in range(1, len(curve)) if curve[c] > curve[c - 1]]
    got = cache.cache_hit_curve(spark.createDataFrame(rows, SERVED), block_turns=block)
    assert sorted(tuple(r) for r in got.collect()) == want
    assert want[-1][1] == len(objects) - len(set(objects))


@pytest.mark.parametrize("objects", [[], ["a"], ["a", "b", "c"]])
def test_no_rows_if_nothing_is_served_twice(spark, objects):
    rows = [(str(i), T0, name) for i, name in enumerate(objects)]
    assert cache.cache_hit_curve(spark.createDataFrame(rows, SERVED)).collect() == []


def test_larger_values_before_each_one():
    rng = np.random.default_rng(3)
    for top in (1, 2, 9, 1000):
        values = rng.integers(0, top, 200)
        assert list(cache.larger_before(values)) == [int((values[:i] > v).sum()) for i, v in enumerate(values)]
