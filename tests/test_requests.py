"""Request decisions on made-up requests covering every rule."""

import datetime as dt

from pagetrail.operators import requests as rq
from pagetrail.operators import traffic as tr
from pagetrail.operators.links import linked_objects
from pagetrail.plans.jobs import reconcile_events
from pagetrail.sources.tables import page_set

from .conftest import T0, files, graph_files, manifest

SCHEMA = ("request_id long, received_at timestamp, method string, path string, "
          "query map<string,string>, headers map<string,string>, remote_addr string")


def requests_frame(spark, rows):
    full = []
    for i, (method, path, file_param, country, extra) in enumerate(rows):
        query = None if file_param is None else {"file": file_param}
        headers = dict(extra)
        if country is not None:
            headers["X-Country"] = country
        full.append((i, T0 + dt.timedelta(minutes=i), method, path, query, headers, "198.51.100.9"))
    return spark.createDataFrame(full, SCHEMA)


CASES = [
    ("GET", "/html-pages/0.html", None, None, {}, "0.html", "ok"),
    ("get", "/", " 0.html ", None, {}, "0.html", "ok"),
    ("GET", "/9.html", "/html-pages/0.html", None, {}, "0.html", "ok"),
    ("GET", "/a/b/0.html/", None, None, {}, "0.html", "ok"),
    ("GET", "/", "a/0.html", None, {}, "a/0.html", "not_found"),
    ("GET", "/html-pages/", None, None, {}, "html-pages", "not_found"),
    ("GET", "/", "html-pages/html-pages/0.html", None, {}, "html-pages/0.html", "not_found"),
    ("GET", "/", None, None, {}, "", "bad_request"),
    ("GET", "/0.html", "/", None, {}, "", "bad_request"),
    ("GET", "/", None, " Iran ", {}, "", "forbidden_country"),
    ("GET", "/0.html", None, "iran", {}, "0.html", "ok"),
    ("POST", "/0.html", None, "Iran", {}, "0.html", "not_implemented"),
    (None, "/0.html", None, None, {}, "0.html", "not_implemented"),
    (" GET", "/0.html", None, None, {}, "0.html", "not_implemented"),
    ("GET", "/0.html", None, " Cuba\t", {}, "0.html", "forbidden_country"),
    ("GET", "/0.html", None, "North  Korea", {}, "0.html", "ok"),
    ("GET", "/0.html", "", None, {"File": "x"}, "0.html", "ok"),
]


def test_outcomes_and_files(spark):
    reqs = requests_frame(spark, [c[:5] for c in CASES])
    store = files(spark, {"html-pages/0.html": "<p>zero</p>"})
    classified = rq.classify(rq.request_fields(reqs), rq.object_sizes(store))
    got = {r["request_id"]: (r["file"], r["outcome"], r["status"], r["body_size"]) for r in classified.collect()}
    sizes = {"ok": 11, "not_found": 10, "bad_request": 18, "forbidden_country": 18, "not_implemented": 16}
    status = {"ok": 200, "not_found": 404, "bad_request": 400, "forbidden_country": 400, "not_implemented": 501}
    assert got == {i: (c[5], c[6], status[c[6]], sizes[c[6]]) for i, c in enumerate(CASES)}


def test_header_names_ignore_case_and_first_match_wins(spark):
    rows = [(0, T0, "GET", "/0.html", None, {"x-COUNTRY": "Syria"}, "10.0.0.1")]
    reqs = spark.createDataFrame(rows, SCHEMA)
    assert rq.request_fields(reqs).first()["blocked"] is True


def test_client_addresses(spark):
    cases = [(" 203.0.113.7 , 10.0.0.1", "203.0.113.7"), (None, "198.51.100.9"), ("  \t", "198.51.100.9"),
             (", 10.0.0.1", "")]
    rows = [("GET", "/0.html", None, None, {} if xff is None else {"X-Forwarded-For": xff}) for xff, _ in cases]
    reqs = requests_frame(spark, rows)
    got = {r["request_id"]: r["client_ip"] for r in rq.request_fields(reqs).collect()}
    assert got == {i: want for i, (_, want) in enumerate(cases)}
    empty = [r["request_id"] for r in rq.empty_client_ips(reqs).collect()]
    assert empty == [3]


def test_copies_count_once_and_events(spark):
    rows = [("GET", "/", None, "Iran", {"X-Forwarded-For": "203.0.113.5"}), ("GET", "/0.html", None, None, {})]
    reqs = requests_frame(spark, rows)
    doubled = reqs.union(reqs)
    store = files(spark, {"html-pages/0.html": "zero"})
    classified = rq.classify(rq.request_fields(doubled), rq.object_sizes(store))
    assert sorted((r["outcome"], r["requests"]) for r in tr.outcome_counts(classified).collect()) == [
        ("forbidden_country", 1), ("ok", 1)]
    events = rq.forbidden_events(rq.request_fields(doubled)).collect()
    assert len(events) == 1
    assert events[0]["ts"] == "2026-03-02T00:00:00.000000+00:00"
    assert events[0]["remote_addr"] == "203.0.113.5"
    import json
    assert json.loads(events[0]["value"]) == {"reason": "forbidden_country", "country": "Iran", "file": "",
                                              "path": "/", "remote_addr": "203.0.113.5",
                                              "ts": "2026-03-02T00:00:00.000000+00:00"}


def test_access_log_fields(spark):
    rows = [(c[0], c[1], c[2], c[3], c[4]) for c in CASES]
    store = files(spark, {"html-pages/0.html": "<p>zero</p>"})
    log = rq.access_log(rq.classify(rq.request_fields(requests_frame(spark, rows)), rq.object_sizes(store)))
    present = {"ok": {"file", "object", "size"}, "not_found": {"file", "object"}, "bad_request": {"reason"},
               "forbidden_country": {"country", "file", "remote_addr"}, "not_implemented": {"method", "path"}}
    for r in log.collect():
        fields = {k for k in ("method", "path", "country", "file", "remote_addr", "reason", "object", "size")
                  if r[k] is not None}
        assert fields <= present[r["event_type"]]


def test_clients_served_after_a_refusal(spark):
    a, b, unknown = ({"X-Forwarded-For": x} for x in ("203.0.113.1", "203.0.113.2", ", 10.0.0.1"))
    rows = [("GET", "/0.html", None, "Iran", a), ("GET", "/0.html", None, " iran ", a), ("GET", "/0.html", None, None, a),
            ("GET", "/9.html", None, "Peru", a), ("GET", "/0.html", None, "Cuba", a),
            ("GET", "/0.html", None, "Peru", b), ("GET", "/0.html", None, "Cuba", b),
            ("GET", "/0.html", None, "Cuba", unknown), ("GET", "/0.html", None, "Peru", unknown)]
    reqs = requests_frame(spark, rows)
    classified = rq.classify(rq.request_fields(reqs.union(reqs)), rq.object_keys(files(spark, {"html-pages/0.html": ""})))
    got = tr.blocked_then_served_clients(classified)
    assert [tuple(r) for r in got.withColumn("first_blocked", got["first_blocked"].cast("string")).collect()] == [
        ("203.0.113.1", "2026-03-02 00:00:00", 2, 2, ["", "iran"])]


def test_dead_link_targets(spark):
    huge = "9" * 30
    store = graph_files(spark, {0: ["1", "007", "7", huge, "2", "2"], 1: ["7", "0"], 5: ["8"]})
    reqs = requests_frame(spark, [("GET", "/7.html", None, None, {}), ("POST", "/7.html", None, None, {}),
                                  ("GET", "/9.html", None, None, {})])
    classified = rq.classify(rq.request_fields(reqs.union(reqs)), rq.object_keys(store))
    linked = linked_objects(page_set(manifest(spark, [0, 1, 2])), store)
    got = {r["object"]: tuple(r)[1:] for r in tr.dead_link_targets(linked, rq.object_keys(store), classified).collect()}
    assert got == {"html-pages/7.html": (3, 2, 1), "html-pages/2.html": (2, 1, 0), f"html-pages/{huge}.html": (1, 1, 0)}


def test_blocked_requests_meet_their_events(spark, scratch):
    reqs = requests_frame(spark, [("GET", "/0.html", None, "Iran", {}), ("GET", "/0.html", None, "Iran", {}),
                                  ("GET", "/0.html", None, "Peru", {})])
    # Made-up messages: one of the two events owed, sent twice, one without a request, one that is no JSON.
    event = b'{"country":"Iran","file":"0.html","path":"/0.html","remote_addr":"198.51.100.9"}'
    messages = spark.createDataFrame([("1", T0, event), ("1", T0, event), ("2", T0, b'{"country":null}'), ("3", T0, b"[")],
                                     "message_id string, publish_time timestamp, data binary")
    owed, stray = ("Iran", "0.html", "/0.html", "198.51.100.9", 2, 1), (None, "unknown", "", "", 0, 1)
    assert {tuple(r) for r in reconcile_events(reqs, messages, f"{scratch}/out").collect()} == {owed, stray}
    assert [tuple(r) for r in spark.read.parquet(f"{scratch}/out/lost").collect()] == [owed]
    assert [tuple(r) for r in spark.read.parquet(f"{scratch}/out/unexplained").collect()] == [stray]


def test_approximate_reports(spark):
    rows = []
    for i in range(400):
        rows.append(("GET", f"/{i % 7}.html", None, "France" if i % 3 else "Peru",
                     {"X-Forwarded-For": f"203.0.113.{i % 150}"}))
    fields = rq.request_fields(requests_frame(spark, rows))
    clients = {r["country"]: r["clients"] for r in tr.approx_distinct_clients_per_country(fields).collect()}
    exact = {"France": len({i % 150 for i in range(400) if i % 3}),
             "Peru": len({i % 150 for i in range(400) if not i % 3})}
    assert clients == exact
    heavy = {r["object"]: r["requests"] for r in tr.approx_top_requested_files(fields).collect()}
    assert heavy == {f"html-pages/{k}.html": sum(1 for i in range(400) if i % 7 == k) for k in range(7)}
