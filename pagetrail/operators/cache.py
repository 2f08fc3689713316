"""How a cache of any size would serve the request log.

A cache that keeps the objects served last answers a request if fewer different
objects than it holds were served since the object's last turn. That number is the
request's distance, counted with the object itself, and all sizes follow from it."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pagetrail.sources.stored import add_previous, keep, number_rows

#: Turns in one block; a task counts within one block at a time.
BLOCK_TURNS = 1 << 20


def larger_before(values: np.ndarray) -> np.ndarray:
    """For each value, how many earlier ones are larger. Two numbers differ first in
    one bit, so each bit counts the pairs that it decides."""
    counts, order = np.zeros(len(values), np.int64), np.arange(len(values))
    for bit in reversed(range(int(values.max(initial=0)).bit_length())):
        # Values with equal higher bits stand together, in their first order.
        ones = (values[order] >> bit) & 1
        higher = values[order] >> (bit + 1)
        starts = np.flatnonzero(np.r_[True, higher[1:] != higher[:-1]])
        seen = np.cumsum(ones) - ones
        seen -= np.repeat(seen[starts], np.diff(np.r_[starts, len(order)]))
        counts[order] += np.where(ones == 0, seen, 0)
        order = order[np.lexsort((ones, higher))]
    return counts


def _count_in_blocks(rows: DataFrame, block: str, value: str, column: str) -> DataFrame:
    """Add how many rows of the same ``block`` have an earlier turn and a larger ``value``."""
    def count(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values("turn")
        return group.assign(**{column: larger_before(group[value].to_numpy())})

    return rows.groupBy(block).applyInPandas(count, T.StructType(rows.schema.fields[:]).add(column, "long"))


def _count_between_blocks(repeats: DataFrame) -> DataFrame:
    """``(turn_block, last_block, outer)``: how many repeats lie in an earlier block of
    turns and a later block of last turns. There are far fewer pairs of blocks than
    requests, and no sum spans more than one row or column of them."""
    cells = keep(repeats.groupBy("turn_block", "last_block").agg(F.count(F.lit(1)).alias("repeats")), "cache-blocks")
    grid = cells.select("turn_block").distinct().withColumn("last_block", F.explode(F.sequence(F.lit(0).cast("long"), "turn_block")))
    before = lambda group, order: Window.partitionBy(group).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    later = F.coalesce(F.sum("repeats").over(before("turn_block", F.desc("last_block"))), F.lit(0))
    outer = F.coalesce(F.sum("later").over(before("last_block", F.col("turn_block"))), F.lit(0))
    return (grid.join(cells, ["turn_block", "last_block"], "left").withColumn("later", later)
            .withColumn("outer", outer).where("repeats is not null").select("turn_block", "last_block", "outer"))


def reuse_distances(served: DataFrame, block_turns: int = BLOCK_TURNS) -> DataFrame:
    """``(turn, distance)`` of each request whose object was served before: the number of
    different objects served since then, itself included. ``served`` has
    ``(request_id, received_at, object)``; turns follow time, then id.

    Between an object's last turn and this one, every request but the repeats of that
    stretch brings another object. Those repeats have an earlier turn than this one and
    a later last turn. They are counted in the same block of last turns, in the same
    block of turns, and between blocks, so no task holds more than one block."""
    turns = keep(number_rows(served.select("received_at", "request_id", "object"), "received_at", "request_id", column="turn")
                 .select("turn", "object"), "cache-turns")
    block = lambda name: F.floor(F.col(name) / block_turns)
    repeats = keep(add_previous(turns, "object", ["turn"], ["turn"]).where("previous is not null")
                   .select("turn", F.col("previous.turn").alias("last"))
                   .select("turn", "last", block("turn").alias("turn_block"), block("last").alias("last_block")), "cache-repeats")
    counted = _count_in_blocks(_count_in_blocks(repeats, "last_block", "last", "inner"), "turn_block", "last_block", "near")
    return (counted.join(_count_between_blocks(repeats), ["turn_block", "last_block"])
            .select("turn", (F.col("turn") - F.col("last") - F.col("inner") - F.col("near") - F.col("outer")).alias("distance")))


def cache_hit_curve(served: DataFrame, block_turns: int = BLOCK_TURNS) -> DataFrame:
    """``(cache_objects, hits, hit_rate)``: the requests answered by a cache of so many
    objects, at each size that answers more than the next smaller one. Objects count
    alike, whatever their bytes. Empty if no object is served twice."""
    # A size answers all requests up to its distance, hence the last one's number.
    numbered = number_rows(reuse_distances(served, block_turns), "distance", "turn", column="number")
    return (numbered.groupBy(F.col("distance").alias("cache_objects")).agg((F.max("number") + 1).alias("hits"))
            .withColumn("hit_rate", F.col("hits") / served.agg(F.count(F.lit(1))).scalar()))
