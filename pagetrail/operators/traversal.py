"""Graph traversals over the edge table: weakly and strongly connected
components, the link graph's core and what surrounds it, and breadth-first hop
distances.

All iterate on the driver with one small action per round (a count or a
sum), checkpointing each round's state so that plans stay flat and a lost
executor recomputes at most one round.
"""

from __future__ import annotations

from itertools import count

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pagetrail.session import shared_dir


def _freeze(df: DataFrame, measure=None):
    """Compute ``df`` once and cut it from its lineage. With ``measure`` (an
    aggregate column), return ``(stored, value)``: the aggregate is the one
    action, it fills the cache and the checkpoint is written from it."""
    cached = df.persist(StorageLevel.MEMORY_AND_DISK)
    if measure is None:
        stored = cached.checkpoint(eager=True)
        cached.unpersist()
        return stored
    stored = cached.checkpoint(eager=False)
    value = stored.agg(measure).first()[0]
    cached.unpersist()
    return stored, value


def _least_leading(nodes: DataFrame, links: DataFrame) -> DataFrame:
    """``(node, label)``: the smallest node from which links ``(src, dst)`` lead to
    each of ``nodes``, itself included.

    Each round a node takes the smallest label among itself and the nodes that link
    to it, then the label of the node it names, which leads to it too. So long paths
    take about log(length) rounds. Labels only fall, and the loop ends when their sum
    stays the same. Names are looked up once for each label, and only those that
    changed meet the nodes again, so a label that most nodes share is no hot key."""
    def frozen(labels: DataFrame):
        return _freeze(labels, F.sum(F.col("label").cast("decimal(38,0)")))

    labels, total = frozen(nodes.select("node", F.col("node").alias("label")))
    current = labels
    while True:
        seen = (links.join(current.select(F.col("node").alias("src"), "label"), "src")
                .groupBy(F.col("dst").alias("node")).agg(F.min("label").alias("near")))
        labels, new_total = frozen(current.join(seen, "node", "left").select("node", F.least("label", "near").alias("label")))
        if new_total == total:
            return labels
        total = new_total
        named = labels.select(F.col("label").alias("node")).distinct()
        further = (labels.join(named, "node", "left_semi").where("label < node")
                   .select(F.col("node").alias("label"), F.col("label").alias("far")))
        current = labels.join(further, "label", "left").select("node", F.coalesce("far", "label").alias("label"))


def link_components(vertices: DataFrame, edges: DataFrame) -> DataFrame:
    """``(page_id, component)``: each page's weakly connected component,
    named by its smallest page id; an isolated page is its own component."""
    shared_dir(vertices.sparkSession)
    pairs = edges.where(F.col("src") != F.col("dst")).select("src", "dst")
    # Not pre-partitioned: a hub's rows would then fill one partition that no task
    # split can reach, while a shuffle each round lets adaptive execution split them.
    both = _freeze(pairs.union(pairs.select("dst", "src")).distinct())
    return _least_leading(vertices.select(F.col("page_id").alias("node")), both).select(
        F.col("node").alias("page_id"), F.col("label").alias("component"))


def strong_components(vertices: DataFrame, edges: DataFrame) -> DataFrame:
    """``(page_id, component)``: pages that can all reach each other along links share
    a component, named by its smallest page id.

    A page without a link in or out is alone. The others are put in a random order.
    Each takes the first page that leads to it as its root; a component never spreads
    over two roots. Pages that also lead back to their root are its component. The rest
    goes on with the links that stay within a root, in another order each time, so that
    no numbering of the pages makes many rounds."""
    shared_dir(vertices.sparkSession)
    links = _freeze(edges.where(F.col("src") != F.col("dst")).select("src", "dst").distinct())
    found = vertices.select("page_id", F.col("page_id").alias("component")).where("false")
    for turn in count():
        ends = [links.select(F.col(c).alias("page_id")).distinct() for c in ("src", "dst")]
        pages, left = _freeze(ends[0].join(ends[1], "page_id", "left_semi"), F.count(F.lit(1)))
        if not left:
            break
        # xxhash64 of one number is a permutation, so no two pages share a key.
        key = lambda page: F.xxhash64(page, F.lit(turn))
        for end in ("src", "dst"):
            links = links.join(pages.select(F.col("page_id").alias(end)), end, "left_semi")
        keyed = _freeze(links.select(key("src").alias("src"), key("dst").alias("dst")))
        nodes = pages.select(key("page_id").alias("node"))
        labels = _least_leading(nodes, keyed)
        at = lambda end, name: labels.select(F.col("node").alias(end), F.col("label").alias(name))
        within = _freeze(keyed.join(at("src", "a"), "src").join(at("dst", "b"), "dst").where("a = b").select("src", "dst"))
        back = _least_leading(nodes, within.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
        both = labels.withColumnRenamed("label", "root").join(back, "node")
        marked = _freeze(pages.withColumn("node", key("page_id")).join(both, "node"))
        whole = marked.where("root = label")
        names = whole.groupBy("root").agg(F.min("page_id").alias("component"))
        found = _freeze(found.union(whole.join(names, "root").select("page_id", "component")))
        rest = marked.where("root <> label").select("page_id", "root", "label")
        at = lambda end: rest.select(F.col("page_id").alias(end), F.struct("root", "label").alias(f"{end}_part"))
        links = _freeze(links.join(at("src"), "src").join(at("dst"), "dst").where("src_part = dst_part").select("src", "dst"))
    return vertices.join(found, "page_id", "left").select("page_id", F.coalesce("component", "page_id").alias("component"))


def bow_tie(vertices: DataFrame, edges: DataFrame) -> DataFrame:
    """``(page_id, component, role)``: the shape of the link graph. The ``core`` is the
    largest set of pages that all reach each other (of equal ones that with the
    smallest page id). Pages that lead to it are ``in``, pages that it leads to are
    ``out``, and all others ``other``. ``component`` is as in ``strong_components``."""
    components = _freeze(strong_components(vertices, edges))
    core = (components.groupBy("component").agg(F.count(F.lit(1)).alias("pages"))
            .orderBy(F.desc("pages"), "component").select("component").first())
    if core is None:
        return components.withColumn("role", F.lit("core"))
    # A permutation that makes the core the smallest number of all.
    first = -(1 << 63)
    node = F.col("component").bitwiseXOR(F.lit(core[0])).bitwiseXOR(F.lit(first))
    at = lambda end: components.select(F.col("page_id").alias(end), node.alias(f"{end}_node"))
    links = _freeze(edges.select("src", "dst").join(at("src"), "src").join(at("dst"), "dst").where("src_node <> dst_node")
                    .select(F.col("src_node").alias("src"), F.col("dst_node").alias("dst")).distinct())
    nodes = components.select(node.alias("node")).distinct()
    reached = _least_leading(nodes, links).where(F.col("label") == first).select("node", F.lit(True).alias("reached"))
    leading = (_least_leading(nodes, links.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
               .where(F.col("label") == first).select("node", F.lit(True).alias("leading")))
    role = (F.when(F.col("node") == first, "core").when(F.col("leading"), "in").when(F.col("reached"), "out")
            .otherwise("other"))
    return (components.withColumn("node", node).join(reached, "node", "left").join(leading, "node", "left")
            .select("page_id", "component", role.alias("role")))


def hop_distance(vertices: DataFrame, edges: DataFrame, start: int = 0) -> DataFrame:
    """``(page_id, hops)``: fewest directed edges from ``start`` to every page
    it reaches (``start`` itself at 0). Empty when ``start`` is not listed.

    Breadth-first search: each round joins the frontier to the distinct
    edges (persisted once) and removes pages already reached."""
    shared_dir(vertices.sparkSession)
    origin = vertices.where(F.col("page_id") == F.lit(start)).select("page_id", F.lit(0).alias("hops"))
    reached, found = _freeze(origin, F.count(F.lit(1)))
    if found == 0:
        return reached
    frontier = reached.select("page_id")
    # Distinct edges hash-partitioned by source once: each round shuffles
    # only the frontier to meet them.
    links = edges.select("src", "dst").distinct().repartition("src").persist(StorageLevel.MEMORY_AND_DISK)
    for k in count(1):
        step = (frontier.join(links, frontier["page_id"] == links["src"]).select(F.col("dst").alias("page_id"))
                .distinct().join(reached.select("page_id"), "page_id", "left_anti"))
        frontier, found = _freeze(step, F.count(F.lit(1)))
        if found == 0:
            break
        reached = _freeze(reached.union(frontier.select("page_id", F.lit(k).alias("hops"))))
    links.unpersist()
    return reached
