"""Synthetic link corpora: random multigraphs over a page set and their
HTML rendering in the generator's page layout.

Draws are hash-based, not from a sequential random stream: a draw is the
first fifteen hex digits of ``md5("{seed}:{src}")`` (out-degree) or
``md5("{seed}:{src}:{pos}")`` (target), read as an integer. The result
depends only on the parameters and the page set, never on partitioning
or task retries, and each page's links are produced in its own task.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pagetrail.session import shared_dir

# Page layout of the generated corpus: header, one filler paragraph before
# every link, the link anchor, and the footer.
PAGE_HEADER = "<!DOCTYPE html>\n<html>\n<body>\n"
PAGE_FOOTER = "</body>\n</html>\n"
FILLER = (
    "This page belongs to a generated corpus and says nothing of its own. It stands in for the text that a\n"
    "visitor would find between two links: a few plain sentences about the weather, the harbour and the old\n"
    "bridge, long enough that a file has the size of a real article. Whoever measures how fast pages are read\n"
    "should see mostly words like these and only now and then a link, since that is how most pages on the web\n"
    "look. Then comes the next one.\n<p>\n"
)
LINK_OPEN = '<a HREF="'
LINK_CLOSE = '.html"> This is a link </a>\n<p>\n'


def _draw(*parts: Column) -> Column:
    key = F.concat_ws(":", *[p.cast("string") for p in parts])
    return F.conv(F.substring(F.md5(key), 1, 15), 16, 10).cast("long")


def indexed_pages(vertices: DataFrame) -> DataFrame:
    """``(idx, page_id)`` numbering the pages 0..N-1 in id order, without
    moving all pages to one task: pages are range-partitioned and sorted,
    each partition's size is counted (one row per partition reaches the
    driver), and an index is the partition's offset plus the row's place
    within it. The result is checkpointed so retries see the same order."""
    spark = vertices.sparkSession
    shared_dir(spark)
    ordered = (vertices.select("page_id").repartitionByRange("page_id").sortWithinPartitions("page_id")
               .select("page_id", F.spark_partition_id().alias("part"),
                       F.monotonically_increasing_id().alias("mono")))
    cached = ordered.persist(StorageLevel.MEMORY_AND_DISK)
    ordered = cached.checkpoint(eager=True)
    cached.unpersist()
    sizes = sorted((r["part"], r["n"]) for r in ordered.groupBy("part").agg(F.count(F.lit(1)).alias("n")).collect())
    offsets, running = {}, 0
    for part, n in sizes:
        offsets[part] = running
        running += n
    offset = F.element_at(F.create_map(*[x for p, o in offsets.items() for x in (F.lit(p), F.lit(o))]),
                          F.col("part")) if offsets else F.lit(0)
    local = F.col("mono") - F.shiftleft(F.col("part").cast("long"), 33)
    return ordered.select((offset + local).alias("idx"), "page_id")


def generate_links(vertices: DataFrame, max_refs: int = 250, seed: int = 0) -> DataFrame:
    """``(src, pos, dst)``: for every page an out-degree uniform on
    ``1..max_refs-1`` and that many targets drawn uniformly from the page
    set with replacement."""
    if max_refs < 2:
        raise ValueError("max_refs must be at least 2")
    pages = indexed_pages(vertices)
    n = pages.count()
    if n == 0:
        return vertices.sparkSession.createDataFrame([], "src long, pos int, dst long")
    seed_col = F.lit(seed)
    degree = F.lit(1) + F.pmod(_draw(seed_col, F.col("page_id")), F.lit(max_refs - 1))
    slots = pages.select(F.col("page_id").alias("src"),
                         F.explode(F.sequence(F.lit(0), (degree - 1).cast("int"))).alias("pos"))
    picks = slots.withColumn("idx", F.pmod(_draw(seed_col, F.col("src"), F.col("pos")), F.lit(n)))
    # Spark takes the exploded slots for as small as the pages and would broadcast them,
    # so the hint names the pages as the side to look up, within each partition.
    return (picks.join(pages.withColumnRenamed("page_id", "dst").hint("shuffle_hash"), "idx")
            .select("src", F.col("pos").cast("int"), "dst"))


def link_lists(vertices: DataFrame, edges: DataFrame) -> DataFrame:
    """``(page_id, links)``: each page's link targets in document order, null if it has none."""
    lists = (edges.groupBy(F.col("src").alias("page_id"))
             .agg(F.array_sort(F.collect_list(F.struct("pos", "dst"))).alias("links")))
    return vertices.join(lists, "page_id", "left").select("page_id", F.col("links.dst").alias("links"))


def page_html(links: Column, filler: str = FILLER) -> Column:
    """The page with these link targets, each link preceded by ``filler``, between the
    fixed header and footer."""
    def anchor(dst):
        return F.concat(F.lit(filler + LINK_OPEN), dst.cast("string"), F.lit(LINK_CLOSE))
    body = F.coalesce(F.array_join(F.transform(links, anchor), ""), F.lit(""))
    return F.concat(F.lit(PAGE_HEADER), body, F.lit(PAGE_FOOTER))


def render_pages(vertices: DataFrame, edges: DataFrame, filler: str = FILLER) -> DataFrame:
    """``(page_id, html)``: every page of ``vertices`` with its links in document order."""
    return link_lists(vertices, edges).select("page_id", page_html(F.col("links"), filler).alias("html"))
