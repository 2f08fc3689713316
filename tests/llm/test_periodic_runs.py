"""Periodic runs against a search of every period. All texts are made up for the
tests."""

import hashlib
import random

import numpy as np
import pyarrow as pa
import pytest

from pagetrail.llm import periodic_runs
from pagetrail.llm.periodic_runs import PRIME, _search, describe_runs, transform


def plain_runs(words):
    """Every run, by trying all periods at all places."""
    found = {}
    for period in range(1, len(words) // 2 + 1):
        start = 0
        while start + period < len(words):
            end = start + period
            while end < len(words) and words[end] == words[end - period]:
                end += 1
            if end - start >= max(12, 2 * period):
                found.setdefault((start, end - start), period)
            start = end - period + 1
    return sorted((s, n, p) for (s, n), p in found.items())


def collapse(words, runs):
    return " ".join(w for i, w in enumerate(words) if not any(s + p <= i < s + n for s, n, p in runs))


def made_up(rng):
    n, letters = rng.choice([0, 1, 11, 12, 30, 100, 300]), rng.choice(["a", "ab", "abc", "abcdefghijklmnopq"])
    words = [rng.choice(letters) for _ in range(n)]
    for _ in range(rng.randrange(4)):
        at, period, times = rng.randrange(n + 1), rng.randint(1, 40), rng.uniform(1.5, 6)
        part = words[at:at + period] or ["x"]
        words[at:at] = (part * 7)[:int(len(part) * times)]
    return words


def test_transform_multiplies_polynomials():
    rng = np.random.default_rng(0)
    many = rng.integers(0, PRIME, (9, 4096), np.uint64)
    assert (transform(transform(many), inverse=True) == many).all()
    a, b = rng.integers(0, PRIME, (2, 3, 16), np.uint64)
    got = transform(transform(a) * transform(b) % np.uint64(PRIME), inverse=True)
    want = [[sum(int(x[i]) * int(y[(k - i) % 16]) for i in range(16)) % PRIME for k in range(16)] for x, y in zip(a, b)]
    assert got.tolist() == want


@pytest.mark.parametrize("seed", range(20))
def test_equals_a_search_of_every_period(seed):
    rng = random.Random(seed)
    texts = [made_up(rng) for _ in range(40)]
    for words, got in zip(texts, _search([[w.encode() for w in t] for t in texts])):
        want = plain_runs(words)
        assert [tuple(r.values()) for r in got["runs"]] == want
        assert got["collapsed"] == collapse(words, want)


def test_documents(spark):
    sha = lambda text: hashlib.sha256(text.encode()).hexdigest()
    phrase = " ".join(f"w{i}" for i in range(50_000))
    rows = [(1, None, 5), (2, "", 5), (2, "", 5), (None, "ö b \t" * 8, 5), (4, "to be " * 300_000, 5),
            (5, f"{phrase} {phrase} w0 end", 5)]
    got = describe_runs(spark.createDataFrame(rows, "doc_id long, text string, runs int")).collect()
    found = {r["doc_id"]: tuple(r)[1:] for r in got}
    assert len(got) == 6
    assert found[1] == found[2] == (0, None, None, None, None, sha(""), sha(""))
    assert found[None] == (0, None, None, None, None, sha(""), sha(" ".join(["ö b"] * 8)))
    assert found[4] == (1, 0, 600_000, 2, 300_000_000, sha("0,600000,2\n"), sha("to be"))
    assert found[5] == (1, 0, 100_001, 50_000, 2000, sha("0,100001,50000\n"), sha(phrase + " end"))


def test_long_periods_among_other_texts():
    rng = random.Random(1)
    phrase = [f"w{rng.randrange(900)}".encode() for _ in range(3000)]
    texts = [phrase[:n] for n in (40, 3000)] + [phrase[:n] * 2 + phrase[:5] for n in (6, 63, 500, 3000)] + [[b"a"] * 40_000]
    got = [[tuple(r.values()) for r in found["runs"]] for found in _search(texts)]
    assert got == [[], []] + [[(0, 2 * n + 5, n)] for n in (6, 63, 500, 3000)] + [[(0, 40_000, 1)]]


@pytest.mark.parametrize("limit", [1, 24, 1000])
def test_texts_are_searched_in_groups(monkeypatch, limit):
    monkeypatch.setattr(periodic_runs, "GROUP_WORDS", limit)
    found = periodic_runs._search_all(pa.array(["a b c " * 4, None, "d " * 12, "e f " * 6])).to_pylist()
    assert [[r["period"] for r in x["runs"]] for x in found] == [[3], [], [1], [2]]
    assert periodic_runs._search_all(pa.array([], pa.string())).to_pylist() == []
