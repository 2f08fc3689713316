"""Two scores that support each other: good hubs link to good authorities."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pagetrail.operators import pagerank as pr
from pagetrail.session import shared_dir
from pagetrail.sources.stored import keep

#: Largest sum of changes, for each score, after which the rounds end.
TOLERANCE = 1e-9


def hubs_and_authorities(vertices: DataFrame, edges: DataFrame, tol: float = TOLERANCE, max_iter: int = pr.MAX_ITER,
                         hot_page_links: int | None = None) -> DataFrame:
    """``(page_id, authority, hub, iterations)`` of every page. Repeated links count each
    time. With any link, each score sums to 1; without one, all are 0.

    A round passes hub scores along the links, and the new authorities back. Links are
    stored once by source and once by target. A page with more than ``hot_page_links``
    of them on either side has them spread over several tasks, as in PageRank."""
    spark = vertices.sparkSession
    shared_dir(spark)
    pairs = keep(pr.edge_pairs(edges), "weighted-links")
    pages, links = vertices.count(), pairs.count()
    if pages == 0:
        return spark.createDataFrame([], "page_id long, authority double, hub double, iterations int")
    partitions = pr.rank_partitions(max(pages, links), spark.sparkContext.defaultParallelism)
    # Never so low that the table of hot pages outgrows its bound.
    threshold = max(hot_page_links or pr.hot_source_threshold(links), -(-links // pr.MAX_HOT_SOURCES))
    stored = []

    def store(df: DataFrame) -> DataFrame:
        stored.append(df.persist(StorageLevel.MEMORY_AND_DISK))
        return df

    def placed(ends: DataFrame) -> tuple[DataFrame, DataFrame]:
        fanout = store(pr.source_fanout(ends, threshold))
        return store(pr.placed_edges(ends, partitions, fanout)), fanout

    def passed(scores: DataFrame, side: tuple[DataFrame, DataFrame], name: str) -> DataFrame:
        ends, fanout = side
        return (pr.keyed_ranks(scores, fanout, partitions).join(ends, ["src", "bucket"])
                .groupBy(F.col("dst").alias("page_id")).agg(F.sum(F.col("share") * F.col("repeats")).alias(name)))

    with pr.fixed_partitions(spark, partitions):
        forward = placed(pairs)
        backward = placed(pairs.select(F.col("dst").alias("src"), F.col("src").alias("dst"), "repeats"))
        even = F.lit(1.0 / pages)
        scores = vertices.select("page_id", even.alias("authority"), even.alias("hub"))
        for iterations in range(1, max_iter + 1):
            authority = passed(scores.select("page_id", F.col("hub").alias("share")), forward, "new_authority")
            hub = passed(authority.select("page_id", F.col("new_authority").alias("share")), backward, "new_hub")
            cached = (scores.join(authority, "page_id", "left").join(hub, "page_id", "left")
                      .fillna(0.0, ["new_authority", "new_hub"]).persist(StorageLevel.MEMORY_AND_DISK))
            # The sums fill the cache, from which the round is then written.
            both = cached.checkpoint(eager=False)
            totals = both.agg(F.sum("new_authority"), F.sum("new_hub")).first()
            new = {name: F.col(f"new_{name}") / F.lit(total or 1.0) for name, total in zip(("authority", "hub"), totals)}
            changes = both.agg(*[F.sum(F.abs(score - F.col(name))) for name, score in new.items()]).first()
            cached.unpersist()
            scores = both.select("page_id", *[score.alias(name) for name, score in new.items()])
            if max(changes) <= tol:
                break
    for df in stored:
        df.unpersist()
    return scores.withColumn("iterations", F.lit(iterations))
