"""Exact top-k search by inner product over bit-sliced vectors.

Each component of a block of vectors is quantised to 16 levels and kept as four
bitmaps, its slices, with one bit per vector. A query's components are quantised
likewise. Adding slices with bitmap arithmetic gives the approximate scores of all
vectors of a block at once, again as slices. Going from the highest slice down
finds the best of them. Their exact scores, less the largest error that quantising
can cause, are a bound that few others reach; only those are scored exactly."""

from __future__ import annotations

from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pagetrail.sources.stored import keep

#: Slices of a component, and bits of a query's.
SLICES, WEIGHT_BITS = 4, 4
#: Vectors and queries that a task compares, at 8 MB each for 64 components.
BLOCK_ROWS = QUERY_ROWS = 1 << 14
RESULT = "query_id long, vec_id long, score double"


def finite(vector: Column | str) -> Column:
    """Whether a vector is there and all its components are finite numbers."""
    ordinary = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != F.lit(float("inf")))
    return F.coalesce(F.forall(vector, ordinary), F.lit(False))


def add_slices(columns: list[list[np.ndarray]]) -> list[np.ndarray]:
    """The sum of slices, from its lowest slice up. ``columns[i]`` holds slices that
    count ``2**i``. Three of one column become their sum there and a carry."""
    total, at = [], 0
    while at < len(columns):
        column, carried = list(columns[at]), []
        while len(column) > 1:
            a, b = column.pop(), column.pop()
            either, both = a ^ b, a & b
            if column:
                c = column.pop()
                either, both = either ^ c, both | either & c
            column.insert(0, either)
            carried.append(both)
        if carried:
            columns = [*columns[:at + 1], carried + (columns[at + 1] if at + 1 < len(columns) else []), *columns[at + 2:]]
        total.append(column[0] if column else None)
        at += 1
    return total


class SlicedBlock:
    """A block of vectors, one per row of ``vectors``, with its slices."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        order = np.argsort(ids)
        self.ids, self.vectors = ids[order], vectors[order]
        top, self.largest = (1 << SLICES) - 1, np.abs(vectors).max()
        self.low = self.vectors.min(axis=0)
        self.step = (self.vectors.max(axis=0) - self.low) / top
        codes = np.rint((self.vectors - self.low) / np.where(self.step > 0, self.step, 1)).astype(np.uint8)
        self.reach = np.sqrt(((codes - top / 2) ** 2).sum(axis=1).max())
        self.rounding = np.sqrt(((self.vectors - self.low - codes * self.step) ** 2).sum(axis=1).max())
        self.every = self._pack(np.ones((1, len(ids)), np.uint8))[0]
        self.slices = [self._pack(codes.T >> i & 1) for i in range(SLICES)]
        self.inverted = [~s & self.every for s in self.slices]

    def _pack(self, bits: np.ndarray) -> np.ndarray:
        padded = np.pad(bits, ((0, 0), (0, -bits.shape[1] % 64)))
        return np.ascontiguousarray(np.packbits(padded, axis=1, bitorder="little")).view(np.uint64)

    def _rows(self, bitmap: np.ndarray) -> np.ndarray:
        return np.flatnonzero(np.unpackbits(bitmap.view(np.uint8), bitorder="little"))

    def approximate(self, query: np.ndarray) -> tuple[list[np.ndarray], float, float, float]:
        """Slices of a sum ``s`` per vector, and numbers ``base, unit, error``: a score
        differs from ``base + unit * s`` by at most ``error``."""
        weights, top = query * self.step, (1 << SLICES) - 1
        unit = np.abs(weights).max(initial=0) / ((1 << WEIGHT_BITS) - 1) or 1.0
        whole = np.rint(weights / unit).astype(int)
        columns = [[] for _ in range(SLICES + WEIGHT_BITS - 1)]
        for d in np.flatnonzero(whole):
            # A negative weight counts how far a level is from the highest.
            slices = self.slices if whole[d] > 0 else self.inverted
            for bit in range(WEIGHT_BITS):
                if abs(whole[d]) >> bit & 1:
                    for i in range(SLICES):
                        columns[i + bit].append(slices[i][d])
        left = weights - unit * whole
        base = query @ self.low + top * unit * whole[whole < 0].sum() + top / 2 * left.sum()
        error = np.linalg.norm(left) * self.reach + np.linalg.norm(query) * self.rounding
        total = [np.zeros_like(self.every) if s is None else s for s in add_slices(columns)]
        # Rounding of the numbers themselves.
        slack = 1e-9 * (abs(base) + np.linalg.norm(query) * self.largest * len(query))
        return total, base, unit, error + slack

    def best(self, query: np.ndarray, own_id: int, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and scores of the ``k`` best vectors but the query's own, ties to the
        smaller id."""
        wanted, own = self.every.copy(), np.searchsorted(self.ids, own_id)
        if own < len(self.ids) and self.ids[own] == own_id:
            wanted[own // 64] ^= np.uint64(1) << np.uint64(own % 64)
        total, base, unit, error = self.approximate(query)
        if np.bitwise_count(wanted).sum() > k:
            # From the highest slice down: rows surely among the best, and those still level.
            chosen, level, open_places = np.zeros_like(wanted), wanted, k
            for piece in reversed(total):
                ones = level & piece
                count = int(np.bitwise_count(ones).sum())
                if count > open_places:
                    level = ones
                else:
                    chosen, level, open_places = chosen | ones, level & ~piece, open_places - count
            some = np.concatenate([self._rows(chosen), self._rows(level)[:open_places]])
            bound = (self.vectors[some] @ query).min() - error
            least = min(max(ceil((bound - base) / unit - 1e-6), 0), 1 << len(total))
            above, level = np.zeros_like(wanted), wanted
            for i in range(len(total) - 1, -1, -1):
                if least >> i & 1:
                    level = level & total[i]
                else:
                    above, level = above | level & total[i], level & ~total[i]
            wanted = above | level
        rows = self._rows(wanted)
        scores = self.vectors[rows] @ query
        first = np.lexsort((self.ids[rows], -scores))[:k]
        return self.ids[rows][first], scores[first]


def _numbers(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    vectors = table["vector"].combine_chunks()
    return table["vec_id"].to_numpy(), vectors.flatten().to_numpy().reshape(len(vectors), -1)


def top_k(vectors: DataFrame, queries: DataFrame, k: int = 5) -> DataFrame:
    """``(query_id, rank, vec_id, score)``: for each query the ``k`` vectors with the
    highest inner product, or all if fewer, without the query's own. Ranks begin at 1
    and ties go to the smaller id. Both tables have ``vec_id`` and ``vector``, an array
    of numbers; other columns are ignored.

    Rows without an id, and vectors that are null, empty or hold a null or a number
    that isn't finite, take no part. Of rows with one id the smallest vector counts.
    Only vectors of equal length are compared.

    Each block of vectors meets each group of queries in a task of its own and
    returns ``k`` rows a query, so tasks stay equal however many copies a vector
    has."""
    def usable(rows: DataFrame, name: str) -> DataFrame:
        whole = rows.select(F.col("vec_id").cast("long"), F.col("vector").cast("array<double>")).where(
            F.col("vec_id").isNotNull() & finite("vector") & (F.size("vector") > 0))
        return keep(whole.groupBy("vec_id").agg(F.min("vector").alias("vector")), name)

    def search(rows: pa.Table, asked: pa.Table) -> pa.Table:
        found = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))]
        if len(rows) and len(asked):
            block = SlicedBlock(*_numbers(rows))
            for query_id, query in zip(*_numbers(asked)):
                ids, scores = block.best(query, query_id, k)
                found.append((np.full(len(ids), query_id), ids, scores))
        return pa.table([np.concatenate(x) for x in zip(*found)], ["query_id", "vec_id", "score"])

    vectors, queries = usable(vectors, "vectors"), usable(queries, "query-vectors")
    blocks, groups = (max(1, ceil(t.count() / n)) for t, n in ((vectors, BLOCK_ROWS), (queries, QUERY_ROWS)))
    part = lambda n: F.pmod(F.xxhash64("vec_id"), F.lit(n)).cast("int")
    each = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    length = F.size("vector").alias("length")
    keys = ["length", "block", "group"]
    left = vectors.select("*", length, part(blocks).alias("block"), each(groups).alias("group")).groupBy(*keys)
    right = queries.select("*", length, part(groups).alias("group"), each(blocks).alias("block")).groupBy(*keys)
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (left.cogroup(right).applyInArrow(search, RESULT).withColumn("rank", F.row_number().over(best))
            .where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score"))
