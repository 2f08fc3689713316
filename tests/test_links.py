"""Link extraction and the page scans, on made-up pages."""

from pagetrail.operators.links import extract_links, filter_links, stored_links
from pagetrail.sources import pages as pg
from pagetrail.sources.tables import page_set

from .conftest import files, manifest


def links_of(spark, html, n=10):
    vertices = page_set(manifest(spark, range(n)))
    found = stored_links(vertices, files(spark, {"html-pages/0.html": html}))
    kept = filter_links(found, vertices)
    return ([r["dst"] for r in found.orderBy("pos").collect()],
            [r["dst"] for r in kept.orderBy("pos").collect()])




def test_link_pattern_cases(spark):
    assert links_of(spark, '<a HREF="1.html"><a href="1.html">')[1] == [1, 1]
    assert links_of(spark, '<A\nhref="007.html">')[1] == [7]
    assert links_of(spark, '<!-- <a href="5.HTML"> -->')[1] == [5]
    assert links_of(spark, '<a class="x" href="2.html">')[0] == []
    assert links_of(spark, "<a href='3.html'>")[0] == []
    assert links_of(spark, '<a href="/4.html"><a href="6.html#x">')[0] == []
    assert links_of(spark, '<a href="10.html">') == ([10], [])
    assert links_of(spark, '<a href="99999999999999999999.html">') == ([None], [])


def test_unicode_white_space_and_digits(spark):
    # Arabic-Indic digits and a no-break space are matched as Python's re does.
    assert links_of(spark, '<a href="٣.html"> <a\x1chref="4.html">')[1] == [3, 4]
    assert links_of(spark, '<a​href="4.html">')[0] == []


def test_positions_keep_extraction_order(spark):
    vertices = page_set(manifest(spark, range(3)))
    found = stored_links(vertices, files(spark, {"html-pages/1.html": '<a href="2.html"><a href="9.html"><a href="0.html">'}))
    kept = filter_links(found, vertices).orderBy("pos").collect()
    assert [(r["src"], r["pos"], r["dst"]) for r in kept] == [(1, 0, 2), (1, 2, 0)]


def test_extract_links_from_page_rows(spark):
    pages = spark.createDataFrame([(4, '<a href="1.html"><a HREF="2.html">')], "page_id long, html string")
    assert [tuple(r) for r in extract_links(pages).collect()] == [(4, 0, 1), (4, 1, 2)]


def test_only_canonical_file_names_are_pages(spark):
    vertices = page_set(manifest(spark, [7, 8, 9]))
    store = files(spark, {
        "html-pages/7.html": '<a href="8.html">',
        "html-pages/007.html": '<a href="9.html">',
        "html-pages/archive/8.html": '<a href="9.html">',
        "html-pages/8.htm": '<a href="9.html">',
        "html-pages/9.html": b"",
        "html-pages/10.html": '<a href="7.html">',
    })
    scanned = {r["page_id"]: r["html"] for r in pg.scan_pages(vertices, store).collect()}
    assert scanned == {7: '<a href="8.html">', 9: ""}
    assert [r["page_id"] for r in pg.missing_pages(vertices, store).collect()] == [8]
    assert [(r["src"], r["dst"]) for r in stored_links(vertices, store).collect()] == [(7, 8)]


def test_invalid_utf8_is_replaced_and_reported(spark):
    vertices = page_set(manifest(spark, [1, 2, 3]))
    store = files(spark, {"html-pages/1.html": b'a\xffb<a href="2.html">', "html-pages/2.html": b"",
                          "html-pages/3.html": b"ok"})
    scanned = {r["page_id"]: r["html"] for r in pg.scan_pages(vertices, store).collect()}
    assert scanned[1] == b'a\xffb<a href="2.html">'.decode("utf-8", errors="replace")
    problems = {r["page_id"]: (r["problem"], r["size"]) for r in pg.invalid_pages(vertices, store).collect()}
    assert problems == {1: ("bad_utf8", 20), 2: ("empty", 0)}
    ingested = {r["page_id"]: r for r in pg.ingest_pages(vertices, store).collect()}
    assert ingested[1]["valid_utf8"] is False and ingested[3]["valid_utf8"] is True
    assert ingested[2]["html"] == "" and ingested[2]["has_file"]
