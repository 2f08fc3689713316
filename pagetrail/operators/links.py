"""Link extraction and the edge table of the link graph.

A link is a case-insensitive match of ``<a``, white space, ``HREF="``,
decimal digits and ``.html"``. It is a plain text search, so links in
comments and scripts count; ``href`` must be the first attribute and
double-quoted. Repeats and self-links are kept: they carry weight in the
degree counts and in PageRank.

Edges are ``(src, pos, dst)``: ``pos`` is the 0-based index of the match
within its page, before any filtering, so it keeps document order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pagetrail.functions.text import WS_CLASS, decimal_digits_to_ascii, decode_utf8
from pagetrail.sources.pages import DEFAULT_PREFIX, files_by_page_id

def _any_case(word: str) -> str:
    """Regex matching ``word`` in any letter case. For the letters of the
    link pattern, Unicode case-insensitive matching pairs each only with
    its ASCII counterpart, so explicit classes are exact - and, unlike the
    (?i) flag, leave the regex engine a literal to scan for."""
    return "".join(f"[{c.lower()}{c.upper()}]" if c.isalpha() else c for c in word)


# The link pattern '<a', white space, 'HREF="', digits, '.html"', ignoring
# case; (?U) gives \s and \d their Unicode meaning.
LINK_PATTERN = ("(?U)<" + _any_case("a") + WS_CLASS + "+" + _any_case("HREF") + '="(\\d+)\\.'
                + _any_case("html") + '"')


def link_targets(html) -> F.Column:
    """Array of link target ids of an HTML text column, in document order.
    A target whose value does not fit a signed 64-bit integer is null."""
    raw = F.regexp_extract_all(html, F.lit(LINK_PATTERN), 1)
    return F.transform(raw, lambda d: decimal_digits_to_ascii(d).try_cast("long"))


def extract_links(pages: DataFrame) -> DataFrame:
    """``(src, pos, dst)`` for every link of every ``(page_id, html)`` row."""
    return (pages.select(F.col("page_id").alias("src"),
                         F.posexplode(link_targets(F.col("html"))).alias("pos", "dst")))


def stored_links(vertices: DataFrame, files: DataFrame, prefix: str = DEFAULT_PREFIX) -> DataFrame:
    """All links of the listed pages, read straight from the object store.

    Decoding and matching run in the scan stage, so page content never
    crosses a shuffle; only the id triples do. The join with distinct page
    ids is an inner one for that reason: Spark moves a semi-join below the
    link extraction, where it would shuffle the content."""
    stored = files_by_page_id(files, prefix)
    links = stored.select(F.col("page_id").alias("src"),
                          F.posexplode(link_targets(decode_utf8(F.col("content")))).alias("pos", "dst"))
    listed = vertices.select(F.col("page_id").alias("src")).distinct()
    return links.join(listed, "src").select("src", "pos", "dst")


def linked_objects(vertices: DataFrame, files: DataFrame, prefix: str = DEFAULT_PREFIX) -> DataFrame:
    """``(object, links, linking_pages)``: every object that listed pages link
    to, stored or not, and even if its number exceeds 64 bits."""
    raw = F.regexp_extract_all(decode_utf8(F.col("content")), F.lit(LINK_PATTERN), 1)
    numbers = F.transform(raw, lambda d: F.regexp_replace(decimal_digits_to_ascii(d), "^0+(?=[0-9])", ""))
    per_page = (files_by_page_id(files, prefix).select("page_id", F.explode(numbers).alias("number"))
                .groupBy("page_id", "number").agg(F.count(F.lit(1)).alias("links")))
    return (per_page.join(vertices.select("page_id").distinct(), "page_id").groupBy("number")
            .agg(F.sum("links").alias("links"), F.count(F.lit(1)).alias("linking_pages"))
            .select(F.concat(F.lit(prefix.strip("/") + "/"), "number", F.lit(".html")).alias("object"),
                    "links", "linking_pages"))


def filter_links(links: DataFrame, vertices: DataFrame) -> DataFrame:
    """Keep links whose target is a listed page; others (unlisted, null or
    too large targets) are dropped before any counting."""
    return links.join(vertices.withColumnRenamed("page_id", "dst"), "dst", "left_semi") \
        .select("src", "pos", "dst")


def graph_edges(vertices: DataFrame, files: DataFrame, prefix: str = DEFAULT_PREFIX) -> DataFrame:
    """The edge table: links of listed pages that target listed pages."""
    return filter_links(stored_links(vertices, files, prefix), vertices)
