"""How a page sits among its neighbours: how much it reaches in a few clicks, how
deep in the densely linked part it lies, and how its neighbours link to each other.

For cores and triangles two different pages are neighbours if a link leads from one
to the other, in either direction and however often."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from functools import reduce

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pagetrail.operators.pagerank import fixed_partitions, rank_partitions
from pagetrail.sources.stored import keep

#: Precision of the sketches: the standard error is 0.8 %.
SKETCH_BITS = 14


#: Links whose sketches are moved at once, at most 16 GB of them, and the most passes for it.
PASS_LINKS, MAX_PASSES = 1_000_000, 16


@contextmanager
def _freed_shuffles(spark: SparkSession) -> Iterator[None]:
    """Have Spark delete the shuffle files of each query as soon as it ends."""
    key = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    saved = spark.conf.get(key)
    spark.conf.set(key, "true")
    try:
        yield
    finally:
        spark.conf.set(key, saved)


def page_reach(vertices: DataFrame, edges: DataFrame, steps: int = 4, pass_links: int = PASS_LINKS) -> DataFrame:
    """``(page_id, steps, reached)``: about how many pages a reader gets to from each
    page with at most 1, 2, ... links, the page itself included.

    Every page has a sketch of the pages it reaches. With each step it takes in the
    sketches of the pages it links to. Sketches of few pages are small and exact, and
    none grows beyond 16 KB, however much a page reaches.

    Each link moves a sketch, far more than the graph itself. So a step takes the pages in
    several passes, and the disk holds the moved sketches of one pass only."""
    # A link to itself keeps what a page has reached so far.
    links = keep(edges.select("src", "dst").union(vertices.select("page_id", "page_id")).distinct(), "reach-links")
    passes = max(1, min(MAX_PASSES, -(-links.count() // pass_links)))
    turn = F.pmod(F.xxhash64("src"), F.lit(passes))
    sketches, reached = vertices.groupBy("page_id").agg(F.hll_sketch_agg("page_id", SKETCH_BITS).alias("sketch")), []
    with _freed_shuffles(links.sparkSession):
        for step in range(1, steps + 1):
            known = sketches.withColumnRenamed("page_id", "dst")
            merged = [links.where(turn == i).join(known, "dst").groupBy(F.col("src").alias("page_id"))
                      .agg(F.hll_union_agg("sketch").alias("sketch")) for i in range(passes)]
            estimate = F.hll_sketch_estimate("sketch").cast("double").alias("reached")
            if step == steps:
                sketches = reduce(DataFrame.union, [keep(part.select("page_id", estimate), "reached") for part in merged])
                estimate = F.col("reached")
            else:
                sketches = reduce(DataFrame.union, [keep(part, "reach-sketches") for part in merged])
            reached.append(sketches.select("page_id", F.lit(step).alias("steps"), estimate))
    return reduce(DataFrame.union, reached)


def _neighbours(edges: DataFrame) -> DataFrame:
    """Both directions ``(page_id, other)`` of each pair of neighbours."""
    pairs = edges.where("src <> dst")
    return keep(pairs.select(F.col("src").alias("page_id"), F.col("dst").alias("other"))
                .union(pairs.select("dst", "src")).distinct(), "neighbours")


def link_cores(vertices: DataFrame, edges: DataFrame) -> DataFrame:
    """``(page_id, neighbours, core)``: the largest k for which the page is in a set of
    pages that all have k neighbours or more within the set.

    A page's core is at first the number of its neighbours. Each round it falls to the
    largest k for which k neighbours have a core of at least k, until none falls.
    Neighbours are counted by core before they are put in order, so a page with very
    many of them is no large group."""
    near = _neighbours(edges)
    cores = keep(near.groupBy("page_id").agg(F.count(F.lit(1)).alias("neighbours")), "neighbour-counts").withColumn(
        "core", F.col("neighbours"))
    spark = near.sparkSession
    parts = rank_partitions(near.count(), spark.sparkContext.defaultParallelism)
    # The pairs stay where they are and only cores come to them. Broadcasting the cores
    # would send all of them through Spark's driver in every round.
    with fixed_partitions(spark, parts):
        placed = near.repartition(parts, "other").persist(StorageLevel.MEMORY_AND_DISK)
        while True:
            levels = cores.select(F.col("page_id").alias("other"), F.col("core").alias("level"))
            seen = (placed.join(levels, "other").select("page_id", "level").repartition(parts, "page_id")
                    .groupBy("page_id", "level").agg(F.count(F.lit(1)).alias("pages")))
            from_above = Window.partitionBy("page_id").orderBy(F.desc("level"))
            supported = F.least("level", F.sum("pages").over(from_above))
            lower = seen.withColumn("supported", supported).groupBy("page_id").agg(F.max("supported").alias("lower"))
            lowered = keep(cores.join(lower, "page_id"), "cores")
            cores = lowered.select("page_id", "neighbours", F.col("lower").alias("core"))
            if lowered.where("lower < core").isEmpty():
                break
        placed.unpersist()
    zero = F.lit(0).cast("long")
    return vertices.join(cores, "page_id", "left").select(
        "page_id", F.coalesce("neighbours", zero).alias("neighbours"), F.coalesce("core", zero).alias("core"))


def link_triangles(vertices: DataFrame, edges: DataFrame) -> DataFrame:
    """``(page_id, neighbours, triangles, clustering)``: sets of three pages that are
    all neighbours, and the share of a page's neighbour pairs that are neighbours
    themselves, null with fewer than two.

    Each pair is kept at the page with fewer neighbours. A page then holds at most
    about the square root of twice the number of pairs, also one that everybody links
    to, and only pairs held by one page are compared."""
    near = _neighbours(edges)
    counts = keep(near.groupBy("page_id").agg(F.count(F.lit(1)).alias("neighbours")), "neighbour-counts")
    size = lambda name: counts.select(F.col("page_id").alias(name), F.struct("neighbours", "page_id").alias(f"{name}_size"))
    held = keep(near.join(size("page_id"), "page_id").join(size("other"), "other").where("page_id_size < other_size")
                .select("page_id", "other", "other_size"), "held-pairs")
    second = held.select("page_id", F.col("other").alias("third"), F.col("other_size").alias("third_size"))
    ends = held.select(F.col("page_id").alias("other"), F.col("other").alias("third"))
    found = (held.join(second, "page_id").where("other_size < third_size").select("page_id", "other", "third")
             .join(ends, ["other", "third"]))
    triangles = (found.select(F.explode(F.array("page_id", "other", "third")).alias("page_id"))
                 .groupBy("page_id").agg(F.count(F.lit(1)).alias("triangles")))
    n, zero = F.col("neighbours"), F.lit(0).cast("long")
    return (vertices.join(counts, "page_id", "left").join(triangles, "page_id", "left")
            .select("page_id", F.coalesce("neighbours", zero).alias("neighbours"), F.coalesce("triangles", zero).alias("triangles"))
            .withColumn("clustering", F.when(n > 1, F.col("triangles") / (n * (n - 1) / 2))))
