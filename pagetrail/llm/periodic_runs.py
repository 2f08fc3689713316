"""Passages that repeat themselves: stretches of a text whose words recur at a
fixed distance, such as a sentence or a table row pasted over and over.

A run is a stretch of at least 12 words, and at least twice its period, that can't
be extended: words one period apart are the same. To find the runs, texts are
cut into blocks of 2, 4, 8, ... words. A run with a period of 2 to 4 times a
block's length holds a whole block and the block's copy one period on. The sum of
squared differences between a block and each place in the window behind it is a
convolution, worked out by a number-theoretic transform, so it is exact; it is zero
where the block recurs. Equal distances of neighbouring blocks are one stretch,
which is then extended word by word."""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from itertools import compress
from math import isqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pagetrail.llm.arrow import limit_text_batches

MIN_WORDS = 12
#: A prime one above a multiple of 2**30, and a primitive root of it.
PRIME, ROOT = 3 * 2 ** 30 + 1, 5
#: Words of several texts searched together, and numbers transformed at once.
GROUP_WORDS, CHUNK = 1 << 17, 1 << 18

RUNS = "array<struct<start: long, length: long, period: long>>"
_RUN = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])
_RESULT = pa.struct([("runs", pa.list_(_RUN)), ("collapsed", pa.string())])


@lru_cache(maxsize=64)
def _roots(half: int, inverse: bool) -> np.ndarray:
    """The first ``half`` powers of a root of unity of order ``2 * half``."""
    root = pow(ROOT, (PRIME - 1) // (2 * half), PRIME)
    root, powers = pow(root, -1, PRIME) if inverse else root, np.ones(1, np.uint64)
    while len(powers) < half:
        powers = np.concatenate([powers, powers * np.uint64(pow(root, len(powers), PRIME)) % np.uint64(PRIME)])
    return powers


def transform(rows: np.ndarray, inverse: bool = False) -> np.ndarray:
    """The number-theoretic transform of every row, modulo ``PRIME``. Transformed
    rows are in bit-reversed order, which the inverse expects."""
    p, n = np.uint64(PRIME), rows.shape[1]
    reduced = lambda x: np.minimum(x, x - p)  # below zero wraps to a large number
    halves = [n >> i for i in range(1, n.bit_length())]
    for half in reversed(halves) if inverse else halves:
        pairs, powers = rows.reshape(len(rows), -1, 2, half), _roots(half, inverse)
        a, b, rows = pairs[:, :, 0], pairs[:, :, 1], np.empty_like(pairs)
        b = b * powers % p if inverse else b
        rows[:, :, 0] = reduced(a + b)
        rows[:, :, 1] = reduced(a + p - b) if inverse else reduced(a + p - b) * powers % p
        rows = rows.reshape(-1, n)
    return rows * np.uint64(pow(n, -1, PRIME)) % p if inverse else rows


def _recurrences(words: np.ndarray, starts: np.ndarray, size: int, low: int, high: int) -> Iterator[np.ndarray]:
    """``(start, distance)`` rows for each block of ``size`` words and each distance
    from ``low`` to ``high`` at which it recurs."""
    p, width, n = np.uint64(PRIME), high - low + size, 4 * size
    count = 1  # digits of a word's number; small enough for sums below the prime
    while (base := isqrt((PRIME - 1) // (count * size))) ** count <= words[-1]:
        count += 1
    for at in range(0, len(starts), max(1, CHUNK // n)):
        chosen = starts[at:at + max(1, CHUNK // n), None]
        blocks = words[chosen + np.arange(size)]
        windows = words[np.minimum(chosen + low + np.arange(width), len(words) - 1)]
        products, squares = np.uint64(0), np.uint64(0)
        for _ in range(count):
            (blocks, a), (windows, b) = np.divmod(blocks, base), np.divmod(windows, base)
            turned, padded = np.zeros((2, len(chosen), n), np.uint64)
            turned[:, -np.arange(size)], padded[:, :width] = a, b
            products = (products + transform(turned) * transform(padded) % p) % p
            sums = np.cumsum(np.pad(b * b, ((0, 0), (1, 0))), axis=1)
            squares = squares + ((a * a).sum(axis=1)[:, None] + sums[:, size:] - sums[:, :-size]).astype(np.uint64)
        both = transform(products, inverse=True)[:, :high - low + 1]
        block, distance = np.nonzero((squares + p + p - both - both) % p == 0)
        yield np.stack([chosen[block, 0], distance + low], axis=1)


def _extend(words: np.ndarray, edges: np.ndarray, distances: np.ndarray, size: int, step: int) -> np.ndarray:
    """How many words from each edge on, fewer than ``size``, equal those a distance
    further. A ``step`` of -1 goes left."""
    found, many = [np.zeros(0, np.int64)], max(1, CHUNK // size)
    for at in range(0, len(edges), many):
        places = np.clip(edges[at:at + many, None] + step * np.arange(size), 0, len(words) - 1)
        same = words[places] == words[np.minimum(places + distances[at:at + many, None], len(words) - 1)]
        same[:, -1] = False
        found.append(same.argmin(axis=1))
    return np.concatenate(found)


def find_runs(words: np.ndarray) -> np.ndarray:
    """``(start, length, period)`` of every run, by start and period. ``words`` are
    numbers from 0 on; the first and the last, which is the greatest, occur once."""
    order = np.argsort(words, kind="stable")
    again = np.full(len(words), len(words))  # distance to the same word's next place
    same = words[order[1:]] == words[order[:-1]]
    again[order[:-1][same]] = np.diff(order)[same]
    runs, size = np.zeros((0, 3), np.int64), 2
    while 3 * size <= len(words):
        low, high = 2 * size - 1 if size > 2 else 1, 4 * size - 2
        again = again[:len(again) // 2 * 2].reshape(-1, 2).max(axis=1)
        # A block recurs within the window only if each of its words does.
        starts = np.nonzero(again <= high)[0] * size
        long = runs[runs[:, 1] >= size + low]
        known = np.zeros(len(starts), bool)
        for start, length, period in long[long[:, 2] <= size]:
            known[slice(*np.searchsorted(starts, [start, start + length - size - high + 1]))] = True
        found = np.concatenate([np.zeros((0, 2), np.int64), *_recurrences(words, starts[~known], size, low, high)])
        # Within a run, blocks recur at multiples of its period: nothing new.
        new = np.ones(len(found), bool)
        for start, length, period in long:
            part = slice(*np.searchsorted(found[:, 0], [start, start + length]))
            new[part] &= (found[part, 1] % period > 0) | (found[part].sum(axis=1) + size > start + length)
        found = found[new]
        found = found[np.lexsort(found.T)]
        starts, distances = found.T
        joined = (np.diff(starts) == size) & (np.diff(distances) == 0)
        first, last = np.append(True, ~joined)[:len(found)], np.append(~joined, True)[:len(found)]
        distances = distances[first]
        begin = starts[first] - _extend(words, starts[first] - 1, distances, size, -1)
        end = starts[last] + size + _extend(words, starts[last] + size, distances, size, 1) + distances
        whole = end - begin >= np.maximum(MIN_WORDS, 2 * distances)
        fresh = np.stack([begin, end - begin, distances], axis=1)[whole]
        runs = np.concatenate([runs, fresh])
        # Of equal stretches the one with the smallest period counts.
        runs = runs[np.lexsort((runs[:, 2], runs[:, 1], runs[:, 0]))]
        runs = runs[np.append(True, np.diff(runs[:, :2], axis=0).any(axis=1))[:len(runs)]]
        size *= 2
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def _search(texts: list[list[bytes]]) -> Iterator[dict]:
    """The runs of each text, and the text without their repetitions."""
    numbers: dict[bytes, int] = {}
    lengths = np.array([len(x) for x in texts], np.int64)
    known = [numbers.setdefault(w, len(numbers)) for x in texts for w in x]
    # A number of its own before each text and at the end keeps texts apart.
    ends = np.append(0, np.cumsum(lengths))
    words = np.insert(np.array(known, np.int64), ends, len(numbers) + np.arange(len(ends)))
    firsts = ends + np.arange(len(ends)) + 1
    runs = find_runs(words)
    covered = np.zeros(len(words) + 1, np.int64)
    np.add.at(covered, runs[:, 0] + runs[:, 2], 1)
    np.add.at(covered, runs[:, 0] + runs[:, 1], -1)
    kept = np.cumsum(covered) == 0
    bounds = np.searchsorted(runs[:, 0], firsts)
    for i, text in enumerate(texts):
        own = runs[bounds[i]:bounds[i + 1]] - [firsts[i], 0, 0]
        left = compress(text, kept[firsts[i]:].tolist()) if len(own) else text
        yield {"runs": [dict(zip(("start", "length", "period"), r)) for r in own.tolist()],
               "collapsed": b" ".join(left).decode()}


def _search_all(texts: pa.Array) -> pa.Array:
    found, waiting, size = [], [], 0
    for text in texts:
        waiting.append((text.as_py() or "").encode().split())  # splits at ASCII white space
        size += len(waiting[-1])
        if size >= GROUP_WORDS:
            found += _search(waiting)
            waiting, size = [], 0
    return pa.array(found + list(_search(waiting)), _RESULT)


def periodic_runs(text: Column | str) -> Column:
    """A struct ``(runs, collapsed)``: the runs of a text by start and period, and its
    words, joined by one space, without those that a run repeats.

    Words end at ASCII white space and are compared as they are. A run's ``start`` is
    the number of its first word, from 0. Null and empty texts have no runs and an
    empty collapsed text. A text is searched whole, however long it is, in memory
    that grows with its number of words."""
    return F.arrow_udf(_search_all, f"struct<runs: {RUNS}, collapsed: string>")(text)


def describe_runs(documents: DataFrame) -> DataFrame:
    """One row per document: ``(doc_id, n_runs, start, length, period, exponent_milli,
    runs_sha256, collapsed_sha256)``. The place and size are those of the longest
    run, of several the first, null without one; ``exponent_milli`` is how often it
    repeats, in thousandths. The digests are of all runs, a line each, and of the
    collapsed text. Repeated rows give repeated results; null ids stay."""
    limit_text_batches(documents.sparkSession)
    found = documents.select("doc_id", periodic_runs("text").alias("found")).select("doc_id", "found.*")
    best = F.array_max(F.transform("runs", lambda r: F.struct(
        r["length"].alias("length"), (-r["start"]).alias("start"), (-r["period"]).alias("period"))))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    return (found.withColumn("best", best).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), (-F.col("best.start")).alias("start"),
        F.col("best.length").alias("length"), (-F.col("best.period")).alias("period"),
        F.floor(1000 * F.col("best.length") / -F.col("best.period")).alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256")))
