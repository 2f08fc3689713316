"""Cases at the edges: odd keys, numbers that are not JSON, long lists of
missing pages, and what a shuffle carries. All inputs are made up."""

import datetime as dt
import re

import pytest
from pagetrail.operators import links as lk
from pagetrail.operators import requests as rq
from pagetrail.operators import traffic as tr
from pagetrail.operators.degrees import in_degree
from pagetrail.plans import jobs
from pagetrail.sources import pages as pg
from pagetrail.sources.tables import page_set

from .conftest import T0, files, graph_files, manifest


def test_key_with_a_final_newline_is_no_page(spark):
    vertices = page_set(manifest(spark, [7, 8]))
    store = files(spark, {"html-pages/7.html": "a", "html-pages/7.html\n": "b", "html-pages/8.html\n": "c"})
    assert [tuple(r) for r in pg.scan_pages(vertices, store).collect()] == [(7, "a")]
    assert [r["page_id"] for r in pg.missing_pages(vertices, store).collect()] == [8]


def test_report_names_every_missing_page(spark):
    with pytest.raises(jobs.MissingPagesError) as error:
        jobs.link_analysis(page_set(manifest(spark, range(150))), files(spark, {"html-pages/3.html": ""}))
    assert re.search(": (.*)", str(error.value))[1].split(", ") == [str(i) for i in range(150) if i != 3]


def test_report_names_the_first_of_very_many_missing_pages(spark):
    with pytest.raises(jobs.MissingPagesError) as error:
        jobs.link_analysis(page_set(manifest(spark, range(5000))), files(spark, {"html-pages/3.html": ""}))
    said = str(error.value)
    assert said.startswith("4999 listed pages") and said.endswith(", 1000 and 3999 more")
    assert spark.read.parquet(re.search("listed in (.*): 0, ", said)[1]).count() == 4999


def test_lenient_report_leaves_missing_pages_out(spark, scratch):
    store = graph_files(spark, {0: [1, 2], 1: [0, 9], 2: []})
    report = jobs.lenient_link_analysis(page_set(manifest(spark, [0, 1, 2, 9])), store, scratch)
    row = report.summary.first()
    assert (row["pages"], row["missing"], row["in_stats"]["max"], row["out_stats"]["avg"]) == (3, 1, 1, 1.0)
    assert [r["page_id"] for r in spark.read.parquet(f"{scratch}/missing").collect()] == [9]


def test_consumer_returns_the_time_that_it_wrote(spark, scratch):
    messages = spark.createDataFrame([("1", T0, b"{}")], "message_id string, publish_time timestamp, data binary")
    audit = jobs.consume_events(messages, scratch)
    assert audit.first()["logged_at"] == audit.first()["logged_at"]


def test_merge_refuses_a_table_of_another_kind(spark, scratch):
    spark.createDataFrame([(1,)], "other long").write.parquet(f"{scratch}/audit")
    messages = spark.createDataFrame([("1", T0, b"{}")], "message_id string, publish_time timestamp, data binary")
    with pytest.raises(Exception, match="message_id"):
        jobs.merge_audit_log(messages, f"{scratch}/audit", dt.datetime(2026, 3, 9, tzinfo=dt.timezone.utc))


def test_content_is_not_shuffled(spark):
    vertices, store = page_set(manifest(spark, [0, 1])), graph_files(spark, {0: [1], 1: [0]})
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plans = [df._jdf.queryExecution().executedPlan().toString()
                 for df in (lk.stored_links(vertices, store), pg.invalid_pages(vertices, store))]
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    for plan in plans:
        # Below an exchange comes the projection that it sends.
        sent = re.findall(r"Exchange .*\n.*?(Project \[.*?\]|HashAggregate.*|Generate .*)\n", plan)
        assert sent and not any(re.search(r"\bcontent#\d+(,|\])", x) for x in sent)


def test_requests_by_in_degree(spark):
    vertices = page_set(manifest(spark, [0, 1, 2]))
    edges = lk.graph_edges(vertices, graph_files(spark, {0: [1, 1], 1: []}))
    schema = "object string, outcome string"
    served = spark.createDataFrame([("html-pages/1.html", "ok")] * 3 + [("html-pages/0.html", "not_found"), ("x", "ok")], schema)
    got = tr.served_pages_by_in_degree(vertices, in_degree(edges), served).collect()
    assert sorted(map(tuple, got)) == [(0, 2, 0, 0, 0.0), (2, 1, 1, 3, 3.0)]
