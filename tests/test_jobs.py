"""Writing jobs: the event consumer's three outputs, the idempotent audit
merge, the request job's log and events, and the page-table ingest. The
messages and requests are made up for the test."""

import datetime as dt
import json
import os

from pagetrail.plans import jobs
from pagetrail.sources.tables import page_set

from .conftest import T0, files, kept_plans, manifest

NOW = dt.datetime(2026, 3, 9, 12, 0, tzinfo=dt.timezone.utc)


def messages(spark, payloads):
    rows = [(str(500 + i), T0, p) for i, p in enumerate(payloads)]
    return spark.createDataFrame(rows, "message_id string, publish_time timestamp, data binary")


def json_lines(folder):
    return [json.loads(line) for name in sorted(os.listdir(folder)) if name.endswith(".json")
            for line in open(os.path.join(folder, name), encoding="utf-8")]


def test_consumer_writes_audit_alerts_and_rejects(spark, scratch):
    payloads = [b'{"country":"Iran","file":"1.html"}', b'{"country":null}', b"{bad", b"[]"]
    audit = jobs.consume_events(messages(spark, payloads), scratch, NOW)
    assert audit.count() == 2
    records = json_lines(os.path.join(scratch, "audit"))
    assert len(records) == 2
    assert all(set(r) == {"service", "event_type", "country", "file", "path", "remote_addr", "event_ts",
                          "logged_at"} for r in records)
    assert any(r["country"] is None for r in records)
    lines = spark.read.text(os.path.join(scratch, "alerts")).collect()
    assert len(lines) == 2
    rejects = spark.read.parquet(os.path.join(scratch, "rejects")).collect()
    assert sorted(bytes(r["data"]) for r in rejects) == [b"[]", b"{bad"]


def test_audit_merge_adds_each_message_once(spark, scratch):
    table = os.path.join(scratch, "audit")
    first = messages(spark, [b'{"country":"Cuba"}', b'{"country":"Iran"}', b"{bad"])
    assert jobs.merge_audit_log(first, table, NOW).count() == 2
    assert jobs.merge_audit_log(first, table, NOW).count() == 2
    again = first.union(messages(spark, [b'{"country":"Cuba"}'] * 4))
    merged = jobs.merge_audit_log(again, table, NOW)
    assert merged.count() == merged.select("message_id").distinct().count() == 4


def test_request_job_writes_log_and_events(spark, scratch):
    schema = ("request_id long, received_at timestamp, method string, path string, "
              "query map<string,string>, headers map<string,string>, remote_addr string")
    rows = [(1, T0, "GET", "/html-pages/0.html", None, {}, "198.51.100.1"),
            (2, T0, "GET", "/", None, {"X-Country": "Syria"}, "198.51.100.2"),
            (3, T0, "DELETE", "/x", None, {}, "198.51.100.3")]
    out = jobs.handle_requests(spark.createDataFrame(rows, schema), files(spark, {"html-pages/0.html": "zero"}),
                               scratch)
    log = {r["request_id"]: r for r in json_lines(os.path.join(scratch, "access_log"))}
    assert set(log[1]) == {"request_id", "event_type", "ts", "file", "object", "size"}
    assert set(log[3]) == {"request_id", "event_type", "ts", "method", "path"}
    assert log[1]["ts"] == "2026-03-02T00:00:00.000000+00:00"
    events = [json.loads(r["value"]) for r in spark.read.text(os.path.join(scratch, "events")).collect()]
    assert [(e["country"], e["reason"]) for e in events] == [("Syria", "forbidden_country")]
    assert out.access_log.count() == 3


def test_ingest_writes_page_table_and_reports(spark, scratch):
    vertices = page_set(manifest(spark, [1, 2, 3, 4]))
    store = files(spark, {"html-pages/1.html": "ok", "html-pages/2.html": b"", "html-pages/3.html": b"\xff"})
    report = jobs.ingest(vertices, store, scratch)
    assert report.pages.count() == 4
    assert [r["page_id"] for r in report.missing.collect()] == [4]
    assert sorted((r["page_id"], r["problem"]) for r in report.invalid.collect()) == [(2, "empty"), (3, "bad_utf8")]


def test_traffic_report_classifies_the_log_once_without_sorting_it(spark, scratch, monkeypatch):
    schema = ("request_id long, received_at timestamp, method string, path string, "
              "query map<string,string>, headers map<string,string>, remote_addr string")
    rows = [(i, T0, "GET", f"/html-pages/{i % 3}.html", None, {}, f"198.51.100.{i % 2}") for i in range(6)]
    spark.createDataFrame(rows, schema).write.parquet(f"{scratch}/http_requests.parquet")
    files(spark, {"html-pages/0.html": "zero", "html-pages/1.html": "1"}).write.parquet(f"{scratch}/page_files.parquet")
    plans = kept_plans(monkeypatch, jobs)
    report = {r["period"]: r for r in jobs.traffic_report(spark, scratch).collect()}
    assert report.keys() == {"all", "2026-03-02"}
    assert all((r["requests"], r["ok"], r["not_found"], r["bytes_served"], r["clients"], r["top_object"])
               == (6, 4, 2, 10, 2, "html-pages/0.html") for r in report.values())
    assert len(plans) == 1 and "ShuffledHashJoin" in plans[0] and "Sort" not in plans[0]
