"""Reproducible shuffle of a table into shards of equal row counts.

Rows are numbered in a fixed order and a Feistel network permutes the
numbers, so that a row's shard and its slot there follow from its number
alone: no random sort, and any reader can compute where a row lies."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pagetrail.sources.stored import number_rows


def permute(position: Column, size: int, seed: int = 0, rounds: int = 6) -> Column:
    """A pseudo-random permutation of the whole numbers below ``size``.

    The network works on pairs (left, right) below (a, b), where a * b is
    the least such product that covers ``size``. Results of ``size`` or more
    are permuted again until they fall below it (cycle walking), which
    keeps the mapping one-to-one. ``rounds`` must be even."""
    a = max(1, math.isqrt(max(size, 1) - 1) + 1)
    b = -(-max(size, 1) // a)

    def one_round(value: Column, k: Column) -> Column:
        # Halves swap places each round, so their sizes do too.
        odd = k % 2 == 1
        left_size = F.when(odd, F.lit(a)).otherwise(F.lit(b)).cast("long")
        right_size = F.when(odd, F.lit(b)).otherwise(F.lit(a)).cast("long")
        right = value % right_size
        left = ((value - right) / right_size).cast("long")
        mixed = F.pmod(F.xxhash64(F.lit(seed), k, right), left_size)
        return right * left_size + (left + mixed) % left_size

    def once(value: Column) -> Column:
        return F.aggregate(F.sequence(F.lit(1), F.lit(rounds)), value.cast("long"), one_round)

    # A walk visits each number from ``size`` on at most once. They are fewer
    # than ``a``, so a walk of 64 steps is as good as impossible where it is
    # not ruled out; it would raise an error rather than repeat a slot.
    steps = F.sequence(F.lit(0), F.lit(min(a * b - size, 64) if size else 0))
    walked = F.aggregate(steps, once(position), lambda v, _: F.when(v < size, v).otherwise(once(v)),
                         lambda v: F.when(v < size, v).otherwise(
                             F.raise_error(F.lit("the permutation did not settle; use another seed")).cast("long")))
    return walked


def shard_documents(documents: DataFrame, shards: int = 40, seed: int = 0) -> DataFrame:
    """Deal documents into ``shards`` shards whose row counts differ by one
    at most: ``(doc_id, size, text_crc32, law, shard, slot, grown_shard)``.

    ``size`` is the text's UTF-8 bytes plus 16, slots run from 0 without
    gaps. Rows are numbered by id, then checksum and size; repeated rows
    each get a slot of their own, null ids come first, and a null text
    counts as empty. The text itself is not shuffled."""
    text = F.coalesce("text", F.lit("")).cast("binary")
    rows = documents.select("doc_id", (F.octet_length(text) + 16).cast("long").alias("size"),
                            F.crc32(text).alias("text_crc32"))
    numbered = number_rows(rows, "doc_id", "text_crc32", "size")
    place = permute(F.col("position"), numbered.count(), seed)
    return (numbered.withColumn("place", place)
            .select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"),
                    (F.col("place") % shards).cast("int").alias("shard"),
                    F.floor(F.col("place") / shards).alias("slot"),
                    F.lit(None).cast("int").alias("grown_shard")))
