"""Link-graph jobs over the stored corpus.

Every job starts from the same two inputs: the vertex set (distinct
listed page ids) and the edge table (links of listed pages that target
listed pages, repeats and self-links kept).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pagetrail.operators import authority
from pagetrail.operators import degrees as deg
from pagetrail.operators import links as lk
from pagetrail.operators import neighbourhoods as nb
from pagetrail.operators import pagerank as pr
from pagetrail.operators import similar
from pagetrail.operators import traversal as tv
from pagetrail.operators.links import graph_edges, stored_links
from pagetrail.sources import pages as pg
from pagetrail.sources.tables import page_files, page_manifest, page_set


def vertices_of(spark: SparkSession, base_dir: str) -> DataFrame:
    return page_set(page_manifest(spark, base_dir))


def edges_of(spark: SparkSession, base_dir: str) -> tuple[DataFrame, DataFrame]:
    """``(vertices, edges)`` of the stored corpus."""
    vertices = vertices_of(spark, base_dir)
    return vertices, graph_edges(vertices, page_files(spark, base_dir))


def scan_pages(spark: SparkSession, base_dir: str) -> DataFrame:
    return pg.scan_pages(vertices_of(spark, base_dir), page_files(spark, base_dir))


def scan_objects(spark: SparkSession, base_dir: str) -> DataFrame:
    return pg.scan_objects(page_files(spark, base_dir))


def missing_pages(spark: SparkSession, base_dir: str) -> DataFrame:
    return pg.missing_pages(vertices_of(spark, base_dir), page_files(spark, base_dir))


def invalid_pages(spark: SparkSession, base_dir: str) -> DataFrame:
    return pg.invalid_pages(vertices_of(spark, base_dir), page_files(spark, base_dir))


def extract_links(spark: SparkSession, base_dir: str) -> DataFrame:
    return stored_links(vertices_of(spark, base_dir), page_files(spark, base_dir))


def filter_links(spark: SparkSession, base_dir: str) -> DataFrame:
    vertices = vertices_of(spark, base_dir)
    return lk.filter_links(stored_links(vertices, page_files(spark, base_dir)), vertices)


def out_degree(spark: SparkSession, base_dir: str) -> DataFrame:
    return deg.out_degree(edges_of(spark, base_dir)[1])


def in_degree(spark: SparkSession, base_dir: str) -> DataFrame:
    return deg.in_degree(edges_of(spark, base_dir)[1])


def page_degrees(spark: SparkSession, base_dir: str) -> DataFrame:
    return deg.page_degrees(*edges_of(spark, base_dir))


def out_adjacency(spark: SparkSession, base_dir: str) -> DataFrame:
    return deg.out_adjacency(*edges_of(spark, base_dir))


def in_adjacency(spark: SparkSession, base_dir: str) -> DataFrame:
    return deg.in_adjacency(*edges_of(spark, base_dir))


def degree_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    return deg.degree_summary(page_degrees(spark, base_dir))


def degree_quintiles(spark: SparkSession, base_dir: str) -> DataFrame:
    return deg.degree_quintiles(page_degrees(spark, base_dir))


def approx_degree_quintiles(spark: SparkSession, base_dir: str) -> DataFrame:
    return deg.approx_degree_quintiles(page_degrees(spark, base_dir))


def degree_histogram(spark: SparkSession, base_dir: str) -> DataFrame:
    return deg.degree_histogram(page_degrees(spark, base_dir))


def hub_pages(spark: SparkSession, base_dir: str) -> DataFrame:
    return deg.hub_pages(*edges_of(spark, base_dir))


def dangling_pages(spark: SparkSession, base_dir: str) -> DataFrame:
    vertices, edges = edges_of(spark, base_dir)
    return deg.dangling_pages(vertices, edges, pg.files_by_page_id(page_files(spark, base_dir)))


def orphan_pages(spark: SparkSession, base_dir: str) -> DataFrame:
    return deg.orphan_pages(*edges_of(spark, base_dir))


def self_links(spark: SparkSession, base_dir: str) -> DataFrame:
    return deg.self_links(edges_of(spark, base_dir)[1])


def repeated_links(spark: SparkSession, base_dir: str) -> DataFrame:
    return deg.repeated_links(edges_of(spark, base_dir)[1])


def reciprocal_links(spark: SparkSession, base_dir: str) -> DataFrame:
    return deg.reciprocal_links(edges_of(spark, base_dir)[1])


def broken_links(spark: SparkSession, base_dir: str) -> DataFrame:
    vertices = vertices_of(spark, base_dir)
    return deg.broken_links(stored_links(vertices, page_files(spark, base_dir)), vertices)


def pagerank_result(spark: SparkSession, base_dir: str) -> pr.PageRankResult:
    return pr.pagerank(*edges_of(spark, base_dir))


def pagerank(spark: SparkSession, base_dir: str) -> DataFrame:
    result = pagerank_result(spark, base_dir)
    return result.ranks.select("page_id", "score", F.lit(result.iterations).cast("int").alias("iterations"))


def pagerank_step(spark: SparkSession, base_dir: str) -> DataFrame:
    return pr.pagerank_step(*edges_of(spark, base_dir))


def rank_mass(spark: SparkSession, base_dir: str) -> DataFrame:
    return pr.rank_mass(pagerank_result(spark, base_dir))


def pagerank_trace(spark: SparkSession, base_dir: str) -> DataFrame:
    return pr.rank_trace(pagerank_result(spark, base_dir))


def top_pages(spark: SparkSession, base_dir: str) -> DataFrame:
    return pr.top_pages(pagerank_result(spark, base_dir).ranks, 5)


def link_components(spark: SparkSession, base_dir: str) -> DataFrame:
    return tv.link_components(*edges_of(spark, base_dir))


def hop_distance_from_hub(spark: SparkSession, base_dir: str, start: int = 0) -> DataFrame:
    vertices, edges = edges_of(spark, base_dir)
    return tv.hop_distance(vertices, edges, start)


def link_bow_tie(spark: SparkSession, base_dir: str) -> DataFrame:
    return tv.bow_tie(*edges_of(spark, base_dir))


def page_reach(spark: SparkSession, base_dir: str) -> DataFrame:
    return nb.page_reach(*edges_of(spark, base_dir))


def link_cores(spark: SparkSession, base_dir: str) -> DataFrame:
    return nb.link_cores(*edges_of(spark, base_dir))


def link_triangles(spark: SparkSession, base_dir: str) -> DataFrame:
    return nb.link_triangles(*edges_of(spark, base_dir))


def hubs_and_authorities(spark: SparkSession, base_dir: str) -> DataFrame:
    return authority.hubs_and_authorities(*edges_of(spark, base_dir))


def co_linked_pages(spark: SparkSession, base_dir: str) -> DataFrame:
    return similar.co_linked_pages(edges_of(spark, base_dir)[1])
