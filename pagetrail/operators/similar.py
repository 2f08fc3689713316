"""Pages that belong together because many of the same pages link to them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pagetrail.sources.stored import keep, rank_rows

#: Pages of one linker that are compared with as many others in one group.
BLOCK_PAGES = 2048


def _meeting_pages(marks: DataFrame, block_pages: int) -> DataFrame:
    """Pairs ``(a, b)`` of rows of ``marks`` with the same linker, as structs that begin
    with their size. A linker with many pages has them dealt to blocks, and
    each pair of blocks meets on its own."""
    counts = marks.groupBy("linker").agg(F.ceil(F.count(F.lit(1)) / block_pages).alias("blocks"))
    dealt = keep(marks.join(counts, "linker").withColumn("own", F.pmod(F.xxhash64("page_id"), "blocks")), "dealt-linkers")
    every = F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1))
    first = dealt.select("linker", F.col("own").alias("row"), every.alias("column"), F.struct("size", "page_id", "place").alias("a"))
    second = dealt.select("linker", every.alias("row"), F.col("own").alias("column"), F.struct("size", "page_id", "place").alias("b"))
    return first.join(second, ["linker", "row", "column"]).where("a.page_id < b.page_id").select("a", "b")


def _enough(shared: Column, sizes: Column, part: int) -> Column:
    """Whether ``shared / (sizes - shared)`` is at least ``1 / part``, without division."""
    return shared * (part + 1) >= sizes


def likely_pairs(links: DataFrame, part: int = 5, block_pages: int = BLOCK_PAGES) -> DataFrame:
    """``(small, large, sizes)``: all pairs of pages of whose linkers one in ``part`` may
    link to both, the page with fewer linkers first, and their numbers of linkers added
    up. ``links`` has each ``(page_id, linker)`` once.

    Each page's linkers are put in order, those with the fewest links first. A pair that
    is similar enough shares its first two linkers before the last few of either page, so
    the pages that link to nearly everything seldom bring pairs together. Most pairs meet
    at one linker by chance; only those that meet twice, or need no second one, remain."""
    reach = links.groupBy("linker").agg(F.count(F.lit(1)).alias("reach"))
    counts = keep(links.groupBy("page_id").agg(F.count(F.lit(1)).alias("size")), "linker-counts")
    placed = rank_rows(links.join(reach, "linker"), ["page_id"], ["reach", "linker"], "place").join(counts, "page_id")
    # Beyond this place a page has too few linkers left for its second shared one.
    marks = placed.where(F.col("place") <= F.col("size") - F.ceil(F.col("size") / part) + 1).select("linker", "page_id", "size", "place")
    # The most linkers that a pair can share if this is its first or second.
    most = F.least(F.col("a.size") - F.col("a.place") + 1, F.col("b.size") - F.col("b.place") + 1, "a.size", "b.size")
    return (_meeting_pages(marks, block_pages).where(_enough(most, F.col("a.size") + F.col("b.size"), part))
            .select(F.least("a", "b").alias("small"), F.greatest("a", "b").alias("large"))
            .groupBy(F.col("small.page_id").alias("small"), F.col("large.page_id").alias("large"),
                     (F.col("small.size") + F.col("large.size")).alias("sizes"))
            .agg(F.count(F.lit(1)).alias("met"))
            .where((F.col("met") > 1) | _enough(F.lit(1), F.col("sizes"), part)).drop("met"))


def co_linked_pages(edges: DataFrame, part: int = 5, block_pages: int = BLOCK_PAGES) -> DataFrame:
    """``(a, b, shared, linkers, similarity)``: every pair of pages, ``a < b``, of whose
    linkers at least one in ``part`` links to both. Repeated links count once.

    Only pairs that can share enough linkers are counted in full."""
    links = keep(edges.select(F.col("dst").alias("page_id"), F.col("src").alias("linker")).distinct(), "linkers")
    # The linkers of the page that has fewer are looked up among the other's.
    shared = (likely_pairs(links, part, block_pages).join(links.withColumnRenamed("page_id", "small"), "small")
              .join(links.withColumnRenamed("page_id", "large"), ["large", "linker"])
              .groupBy("small", "large", "sizes").agg(F.count(F.lit(1)).alias("shared")))
    return (shared.where(_enough(F.col("shared"), F.col("sizes"), part))
            .select(F.least("small", "large").alias("a"), F.greatest("small", "large").alias("b"), "shared",
                    (F.col("sizes") - F.col("shared")).alias("linkers"))
            .withColumn("similarity", F.col("shared") / F.col("linkers")))
