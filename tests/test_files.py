"""Page-file export and JSON-lines logs, written to scratch folders."""

import json
import os

from pagetrail.plans import jobs
from pagetrail.sources.tables import page_set

from .conftest import files, manifest


def test_generated_corpus_is_stored_one_file_per_page(spark, scratch):
    vertices = page_set(manifest(spark, [4, 9]))
    out = jobs.generate_corpus(vertices, scratch, max_refs=3, seed=0)
    assert sorted(os.listdir(os.path.join(scratch, "html-pages"))) == ["4.html", "9.html"]
    stored = open(os.path.join(scratch, "html-pages", "4.html"), "rb").read()
    assert stored == bytes(out.where("page_id = 4").first()["content"])


def test_link_analysis_fails_naming_missing_pages(spark):
    vertices = page_set(manifest(spark, [0, 1, 2]))
    store = files(spark, {"html-pages/0.html": '<a href="1.html">', "html-pages/1.html": ""})
    try:
        jobs.link_analysis(vertices, store)
    except jobs.MissingPagesError as err:
        assert str(err).endswith(": 2")
    else:
        raise AssertionError("expected a failure")


def test_link_analysis_row(spark):
    vertices = page_set(manifest(spark, range(4)))
    store = files(spark, {f"html-pages/{p}.html": "".join(f'<a href="{d}.html">' for d in ts)
                          for p, ts in {0: [1, 2], 1: [2], 2: [0], 3: [2]}.items()})
    report = jobs.link_analysis(vertices, store)
    row = report.summary.first()
    assert (row["pages"], row["iterations"]) == (4, 1)
    assert row["in_stats"]["quintiles"] == [0.0, 0.6000000000000001, 1.0, 1.0, 1.8000000000000003, 3.0] or \
        [round(x, 9) for x in row["in_stats"]["quintiles"]] == [0, 0.6, 1, 1, 1.8, 3]
    assert [t["page"] for t in row["top_pages"]] == ["2.html", "0.html", "1.html", "3.html"]
    assert report.total_seconds >= report.rank_seconds >= 0
