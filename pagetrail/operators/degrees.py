"""Degree counts, adjacency lists and degree statistics.

Counting is a ``groupBy`` with partial (map-side) aggregation, so hub
pages that receive a large share of links cost one pre-aggregated row per
map task instead of one row per link in the shuffle. Statistics over all
pages use one global aggregation; exact percentiles keep a map of
distinct degree values, which stays small whatever the page count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

QUINTILES = [0.0, 0.2, 0.4, 0.6, 0.8, 1.0]
QUINTILE_NAMES = ["p0", "p20", "p40", "p60", "p80", "p100"]


def out_degree(edges: DataFrame) -> DataFrame:
    """``(page_id, out_degree)`` for pages with at least one edge out."""
    return edges.groupBy(F.col("src").alias("page_id")).agg(F.count(F.lit(1)).alias("out_degree"))


def in_degree(edges: DataFrame) -> DataFrame:
    """``(page_id, in_degree)`` for pages with at least one edge in."""
    return edges.groupBy(F.col("dst").alias("page_id")).agg(F.count(F.lit(1)).alias("in_degree"))


def page_degrees(vertices: DataFrame, edges: DataFrame) -> DataFrame:
    """In- and out-degree of every page, 0 where it has no links. Each edge
    counts once for either end, so the edges are read once."""
    ends = edges.select(F.explode(F.array(
        F.struct(F.col("src").alias("page_id"), F.lit(1).alias("out"), F.lit(0).alias("in")),
        F.struct(F.col("dst").alias("page_id"), F.lit(0).alias("out"), F.lit(1).alias("in")))).alias("end"))
    counts = ends.groupBy("end.page_id").agg(F.sum("end.in").alias("in_degree"), F.sum("end.out").alias("out_degree"))
    return (vertices.join(counts, "page_id", "left")
            .select("page_id",
                    F.coalesce("in_degree", F.lit(0)).alias("in_degree"),
                    F.coalesce("out_degree", F.lit(0)).alias("out_degree")))


def out_adjacency(vertices: DataFrame, edges: DataFrame) -> DataFrame:
    """``(page_id, targets)``: each page's targets in document order."""
    lists = (edges.groupBy(F.col("src").alias("page_id"))
             .agg(F.array_sort(F.collect_list(F.struct("pos", "dst"))).alias("links")))
    return (vertices.join(lists, "page_id", "left")
            .select("page_id", F.coalesce(F.transform("links", lambda x: x["dst"]),
                                          F.array().cast("array<bigint>")).alias("targets")))


def in_adjacency(vertices: DataFrame, edges: DataFrame) -> DataFrame:
    """``(page_id, sources)``: sources of the edges into each page,
    ascending, one entry per edge.

    Repeated ``(src, dst)`` pairs are counted first, so the shuffle that
    groups by target carries one row per distinct pair."""
    pairs = edges.groupBy("dst", "src").agg(F.count(F.lit(1)).alias("n"))
    lists = (pairs.groupBy(F.col("dst").alias("page_id"))
             .agg(F.array_sort(F.collect_list(F.struct("src", "n"))).alias("runs")))
    expanded = F.flatten(F.transform("runs", lambda r: F.array_repeat(r["src"], r["n"].cast("int"))))
    return (vertices.join(lists, "page_id", "left")
            .select("page_id", F.coalesce(expanded, F.array().cast("array<bigint>")).alias("sources")))


def _by_direction(degrees: DataFrame) -> DataFrame:
    return degrees.select(F.explode(F.array(
        F.struct(F.lit("in").alias("direction"), F.col("in_degree").alias("degree")),
        F.struct(F.lit("out").alias("direction"), F.col("out_degree").alias("degree")),
    )).alias("d")).select("d.*")


def degree_summary(degrees: DataFrame) -> DataFrame:
    """Two rows, ``in`` and ``out``: count, min, max, mean and exact median
    over all pages (zeros included). Empty input gives zeros."""
    def stats(c):
        return F.struct(F.count(c).alias("count"),
                        F.coalesce(F.min(c), F.lit(0)).cast("long").alias("min"),
                        F.coalesce(F.max(c), F.lit(0)).cast("long").alias("max"),
                        F.coalesce(F.avg(c), F.lit(0.0)).alias("avg"),
                        F.coalesce(F.percentile(c, F.lit(0.5)), F.lit(0.0)).alias("median"))
    row = degrees.agg(stats(F.col("in_degree")).alias("in_s"), stats(F.col("out_degree")).alias("out_s"))
    return row.select(F.explode(F.array(
        F.struct(F.lit("in").alias("direction"), F.col("in_s.*")),
        F.struct(F.lit("out").alias("direction"), F.col("out_s.*")),
    )).alias("s")).select("s.*")


def _quintile_rows(row: DataFrame, in_col: str, out_col: str, cast: str) -> DataFrame:
    def spread(c):
        return [F.coalesce(F.col(c)[i], F.lit(0)).cast(cast).alias(name)
                for i, name in enumerate(QUINTILE_NAMES)]
    return row.select(F.explode(F.array(
        F.struct(F.lit("in").alias("direction"), *spread(in_col)),
        F.struct(F.lit("out").alias("direction"), *spread(out_col)),
    )).alias("q")).select("q.*")


def degree_quintiles(degrees: DataFrame) -> DataFrame:
    """Exact 0/20/40/60/80/100% cut points, linearly interpolated, per
    direction. Empty input gives zeros."""
    row = degrees.agg(F.percentile("in_degree", F.array(*map(F.lit, QUINTILES))).alias("qi"),
                      F.percentile("out_degree", F.array(*map(F.lit, QUINTILES))).alias("qo"))
    return _quintile_rows(row, "qi", "qo", "double")


def approx_degree_quintiles(degrees: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate quintiles for graphs too large for exact ranks.

    Uses the Greenwald-Khanna sketch behind ``percentile_approx``: each cut
    is an observed degree whose rank is within ``n / accuracy`` of the
    target rank. The 0% and 100% cuts are the exact minimum and maximum."""
    inner = [0.2, 0.4, 0.6, 0.8]

    def cuts(c):
        approx = F.percentile_approx(c, F.array(*map(F.lit, inner)), accuracy)
        return F.concat(F.array(F.min(c)), approx, F.array(F.max(c)))
    row = degrees.agg(cuts("in_degree").alias("qi"), cuts("out_degree").alias("qo"))
    return _quintile_rows(row, "qi", "qo", "long")


def degree_histogram(degrees: DataFrame) -> DataFrame:
    """``(direction, degree, pages)``: how many pages have each degree."""
    return _by_direction(degrees).groupBy("direction", "degree").agg(F.count(F.lit(1)).alias("pages"))


def top_by(df: DataFrame, k: int, highest: str, tie_break: str) -> DataFrame:
    """The ``k`` rows with the largest ``highest`` (ties: smallest
    ``tie_break``, a unique key), numbered from 1 as ``rank``.

    The limit is planned as a bounded top-k (TakeOrderedAndProject); the
    ``k`` survivors are then gathered into one sorted array and numbered by
    position, so no window function and no driver round trip is needed."""
    top = df.orderBy(F.desc(highest), F.asc(tie_break)).limit(k)
    key = F.struct((-F.col(highest)).alias("_first"), F.col(tie_break).alias("_then"),
                   F.struct(*[F.col(c) for c in df.columns]).alias("_row"))
    packed = top.agg(F.array_sort(F.collect_list(key)).alias("_rows"))
    return (packed.select(F.posexplode("_rows").alias("_pos", "_r"))
            .select((F.col("_pos") + 1).alias("rank"), "_r._row.*"))


def hub_pages(vertices: DataFrame, edges: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` pages with most incoming edges (ties: lower id first),
    with the number of distinct pages linking to each."""
    per_pair = edges.groupBy("dst", "src").agg(F.count(F.lit(1)).alias("n"))
    per_dst = per_pair.groupBy(F.col("dst").alias("page_id")).agg(
        F.sum("n").alias("in_degree"), F.count(F.lit(1)).alias("sources"))
    scored = (vertices.join(per_dst, "page_id", "left")
              .select("page_id", F.coalesce("in_degree", F.lit(0)).cast("long").alias("in_degree"),
                      F.coalesce("sources", F.lit(0)).cast("long").alias("sources")))
    return top_by(scored, k, "in_degree", "page_id") \
        .select(F.col("rank").cast("int"), "page_id", "in_degree", "sources")


def dangling_pages(vertices: DataFrame, edges: DataFrame, files_by_id: DataFrame) -> DataFrame:
    """Pages with no edge out, and whether each has a stored file."""
    no_out = vertices.join(edges.select(F.col("src").alias("page_id")).distinct(), "page_id", "left_anti")
    stored = files_by_id.select("page_id").distinct().withColumn("has_file", F.lit(True))
    return (no_out.join(stored, "page_id", "left")
            .select("page_id", F.coalesce("has_file", F.lit(False)).alias("has_file")))


def orphan_pages(vertices: DataFrame, edges: DataFrame) -> DataFrame:
    """Pages that no edge points to (a self-link counts as incoming)."""
    return vertices.join(edges.select(F.col("dst").alias("page_id")).distinct(), "page_id", "left_anti")


def self_links(edges: DataFrame) -> DataFrame:
    """``(page_id, self_links)`` for pages that link to themselves."""
    return (edges.where(F.col("src") == F.col("dst"))
            .groupBy(F.col("src").alias("page_id")).agg(F.count(F.lit(1)).alias("self_links")))


def repeated_links(edges: DataFrame) -> DataFrame:
    """``(src, dst, links, first_pos)`` for pairs linked more than once."""
    return (edges.groupBy("src", "dst")
            .agg(F.count(F.lit(1)).alias("links"), F.min("pos").alias("first_pos"))
            .where(F.col("links") > 1))


def reciprocal_links(edges: DataFrame) -> DataFrame:
    """``(a, b, ab_links, ba_links)`` for pages ``a < b`` linking both ways."""
    pairs = edges.where(F.col("src") != F.col("dst")).groupBy("src", "dst").agg(F.count(F.lit(1)).alias("n"))
    forward = pairs.where(F.col("src") < F.col("dst")).select(
        F.col("src").alias("a"), F.col("dst").alias("b"), F.col("n").alias("ab_links"))
    backward = pairs.where(F.col("src") > F.col("dst")).select(
        F.col("dst").alias("a"), F.col("src").alias("b"), F.col("n").alias("ba_links"))
    return forward.join(backward, ["a", "b"])


def broken_links(links: DataFrame, vertices: DataFrame) -> DataFrame:
    """Per page, links whose target is not a listed page (null targets -
    values beyond 64 bits - included): ``(page_id, broken, links)``."""
    listed = vertices.select(F.col("page_id").alias("dst"), F.lit(True).alias("listed"))
    marked = links.join(listed, "dst", "left")
    return (marked.groupBy(F.col("src").alias("page_id"))
            .agg(F.count_if(F.col("listed").isNull()).alias("broken"), F.count(F.lit(1)).alias("links"))
            .where(F.col("broken") > 0))
