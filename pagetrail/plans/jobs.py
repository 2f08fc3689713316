"""Whole jobs that write outputs: the page-table ingest, the link report,
the corpus generator and exporter, the request job and the event
consumer. Library functions take their output folders as arguments; the
``(spark, base_dir)`` entry points write to a fresh folder under the
cluster's shared checkpoint folder and return what was written."""

from __future__ import annotations

import datetime as dt
import logging
import time
from dataclasses import dataclass, replace

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from pagetrail.functions.times import iso_utc
from pagetrail.operators import degrees as deg
from pagetrail.operators import events as ev
from pagetrail.operators import generate as gen
from pagetrail.operators import pagerank as pr
from pagetrail.operators import requests as rq
from pagetrail.operators import traffic as tr
from pagetrail.operators.links import extract_links, filter_links, graph_edges
from pagetrail.session import run_dir
from pagetrail.sources import files as fl
from pagetrail.sources import pages as pg
from pagetrail.sources.stored import keep, rank_rows
from pagetrail.sources.tables import http_requests, page_files, page_manifest, page_set, topic_messages

log = logging.getLogger("pagetrail")


# ---------------------------------------------------------------- pages

@dataclass
class IngestReport:
    pages: DataFrame
    missing: DataFrame
    invalid: DataFrame


def ingest(vertices: DataFrame, files: DataFrame, out_dir: str, prefix: str = pg.DEFAULT_PREFIX) -> IngestReport:
    """Write the page table (``{out_dir}/pages``) once for all later link
    jobs, with reports of listed pages without file (``missing``) and of
    empty or non-UTF-8 files (``invalid``)."""
    spark = vertices.sparkSession
    pg.ingest_pages(vertices, files, prefix).write.mode("overwrite").parquet(f"{out_dir}/pages")
    pages = spark.read.parquet(f"{out_dir}/pages")
    pages.where(~F.col("has_file")).select("page_id").write.mode("overwrite").parquet(f"{out_dir}/missing")
    problem = F.when(F.col("size") == 0, "empty").when(~F.col("valid_utf8"), "bad_utf8")
    (pages.where(F.col("has_file")).select("page_id", problem.alias("problem"), "size")
     .where(F.col("problem").isNotNull()).write.mode("overwrite").parquet(f"{out_dir}/invalid"))
    report = IngestReport(pages, spark.read.parquet(f"{out_dir}/missing"), spark.read.parquet(f"{out_dir}/invalid"))
    log.info("ingested pages into %s", out_dir)
    return report


def ingest_pages(spark: SparkSession, base_dir: str) -> DataFrame:
    vertices = page_set(page_manifest(spark, base_dir))
    return ingest(vertices, page_files(spark, base_dir), run_dir(spark, "ingest_pages")).pages


def write_pages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Export every listed page's stored file as ``{page_id}.html`` and read
    the folder back."""
    vertices = page_set(page_manifest(spark, base_dir))
    stored = pg.files_by_page_id(page_files(spark, base_dir)).join(vertices, "page_id", "left_semi")
    folder = run_dir(spark, "write_pages")
    written = fl.write_page_files(stored, folder)
    return fl.read_page_files(spark, folder, written)


# ---------------------------------------------------------------- links

#: An error names at most so many missing pages; the folder it names lists all.
NAMED_PAGES = 1000


class MissingPagesError(RuntimeError):
    """Raised when listed pages have no stored file."""


@dataclass
class LinkReport:
    summary: DataFrame
    read_seconds: float
    rank_seconds: float
    total_seconds: float


def _stats(summary_row, quintile_row):
    return (int(summary_row["count"]), int(summary_row["min"]), int(summary_row["max"]),
            float(summary_row["avg"]), float(summary_row["median"]),
            [float(quintile_row[q]) for q in deg.QUINTILE_NAMES])


def link_analysis(vertices: DataFrame, files: DataFrame, topk: int = 5, max_iter: int = pr.MAX_ITER,
                  prefix: str = pg.DEFAULT_PREFIX) -> LinkReport:
    """Page count, degree statistics, PageRank under the mass stop rule and
    the top pages, as one row. Fails if listed pages have no stored file,
    naming the first ones and a folder that lists them all."""
    spark = vertices.sparkSession
    started = time.time()
    missing = pg.missing_pages(vertices, files, prefix)
    folder = run_dir(spark, "missing-pages")
    missing.write.parquet(folder)
    absent = spark.read.parquet(folder)
    if not absent.isEmpty():
        count = absent.count()
        ids = ", ".join(str(r["page_id"]) for r in absent.orderBy("page_id").limit(NAMED_PAGES).collect())
        more = f" and {count - NAMED_PAGES} more" if count > NAMED_PAGES else ""
        raise MissingPagesError(f"{count} listed pages without a stored file, also listed in {folder}: {ids}{more}")
    return _report(vertices, graph_edges(vertices, files, prefix), started, topk, max_iter)


def lenient_link_analysis(vertices: DataFrame, files: DataFrame, out_dir: str, topk: int = 5,
                          max_iter: int = pr.MAX_ITER, prefix: str = pg.DEFAULT_PREFIX) -> LinkReport:
    """The link report over the listed pages that have a file. Loads the page
    table into ``out_dir`` once and takes all links from it; the others are
    listed in ``{out_dir}/missing`` and counted as ``missing``."""
    started = time.time()
    loaded = ingest(vertices, files, out_dir, prefix)
    stored = loaded.pages.where("has_file")
    present = stored.select("page_id")
    report = _report(present, filter_links(extract_links(stored), present), started, topk, max_iter)
    summary = report.summary.select("pages", F.lit(loaded.missing.count()).alias("missing"), "iterations", "rank_sum",
                                    "in_stats", "out_stats", "top_pages")
    return replace(report, summary=summary)


def link_report_lenient(spark: SparkSession, base_dir: str) -> DataFrame:
    vertices = page_set(page_manifest(spark, base_dir))
    return lenient_link_analysis(vertices, page_files(spark, base_dir), run_dir(spark, "link_report_lenient")).summary


def _report(vertices: DataFrame, edges: DataFrame, started: float, topk: int, max_iter: int) -> LinkReport:
    spark = vertices.sparkSession
    edges = edges.persist(StorageLevel.MEMORY_AND_DISK)
    degrees = deg.page_degrees(vertices, edges).persist(StorageLevel.MEMORY_AND_DISK)
    summary = {r["direction"]: r for r in deg.degree_summary(degrees).collect()}
    quintiles = {r["direction"]: r for r in deg.degree_quintiles(degrees).collect()}
    read_done = time.time()
    result = pr.pagerank(vertices, edges, max_iter=max_iter)
    rank_done = time.time()
    top = [(r["page"], float(r["score"])) for r in pr.top_pages(result.ranks, topk).orderBy("rank").collect()]
    degrees.unpersist()
    edges.unpersist()
    schema = ("pages bigint, iterations int, rank_sum double, "
              "in_stats struct<count:bigint,min:bigint,max:bigint,avg:double,median:double,quintiles:array<double>>, "
              "out_stats struct<count:bigint,min:bigint,max:bigint,avg:double,median:double,quintiles:array<double>>, "
              "top_pages array<struct<page:string,score:double>>")
    row = (result.n, result.iterations, result.rank_sum, _stats(summary["in"], quintiles["in"]),
           _stats(summary["out"], quintiles["out"]), top)
    total_done = time.time()
    log.info("link report: read %.3fs, pagerank %.3fs, total %.3fs",
             read_done - started, rank_done - read_done, total_done - started)
    return LinkReport(spark.createDataFrame([row], schema), read_done - started, rank_done - read_done,
                      total_done - started)


def link_report(spark: SparkSession, base_dir: str) -> DataFrame:
    vertices = page_set(page_manifest(spark, base_dir))
    return link_analysis(vertices, page_files(spark, base_dir)).summary


def rank_vs_traffic(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each listed page's PageRank next to the ``ok`` requests it served."""
    vertices = page_set(page_manifest(spark, base_dir))
    files = page_files(spark, base_dir)
    ranks = pr.pagerank(vertices, graph_edges(vertices, files)).ranks
    classified = rq.classify(rq.request_fields(http_requests(spark, base_dir), columns=rq.DECISIVE), rq.object_keys(files))
    served = (classified.where(F.col("outcome") == "ok").groupBy("object")
              .agg(F.count(F.lit(1)).alias("requests")))
    keyed = ranks.select("page_id", "score", pg.page_key(F.col("page_id")).alias("object"))
    return (keyed.join(served, "object", "left")
            .select("page_id", "score", F.coalesce("requests", F.lit(0)).cast("long").alias("requests")))


# ------------------------------------------------------------ generator

def generate_links(spark: SparkSession, base_dir: str) -> DataFrame:
    return gen.generate_links(page_set(page_manifest(spark, base_dir)))


def render_pages(spark: SparkSession, base_dir: str) -> DataFrame:
    vertices = page_set(page_manifest(spark, base_dir))
    return gen.render_pages(vertices, graph_edges(vertices, page_files(spark, base_dir)))


def generate_corpus(vertices: DataFrame, folder: str, max_refs: int = 250, seed: int = 0,
                    prefix: str = pg.DEFAULT_PREFIX) -> DataFrame:
    """Generate a random corpus over the page set, store one
    ``{folder}/{prefix}/{page_id}.html`` file per page, and return
    ``(page_id, object_key, content)``."""
    # Only the drawn links are stored. A page is some hundred times larger, and reading a
    # table of pages takes thousands of them into memory at once, so pages are rendered row by row.
    drawn = keep(gen.link_lists(vertices, gen.generate_links(vertices, max_refs, seed)), "drawn-links")
    pages = drawn.select("page_id", pg.page_key(F.col("page_id"), prefix).alias("object_key"),
                         F.encode(gen.page_html(F.col("links")), "UTF-8").alias("content"))
    fl.write_page_files(pages, f"{folder.rstrip('/')}/{prefix.strip('/')}")
    return pages


def generate_link_corpus(spark: SparkSession, base_dir: str) -> DataFrame:
    vertices = page_set(page_manifest(spark, base_dir))
    return generate_corpus(vertices, run_dir(spark, "generate_link_corpus"))


# ------------------------------------------------------------- requests

@dataclass
class RequestJobOutput:
    access_log: DataFrame
    events: DataFrame


def handle_requests(requests: DataFrame, files: DataFrame, out_dir: str, prefix: str = pg.DEFAULT_PREFIX,
                    blocklist=rq.BLOCKLIST) -> RequestJobOutput:
    """Decide every request, write the access log as JSON lines
    (``{out_dir}/access_log``, fields that do not apply left out) and one
    event message per blocked request (``{out_dir}/events``, one JSON
    text per line)."""
    fields = rq.request_fields(requests, prefix, blocklist)
    classified = keep(rq.classify(fields, rq.object_sizes(files)), "classified-requests")
    records = rq.access_log(classified)
    fl.write_json_lines(records, f"{out_dir}/access_log")
    events = rq.forbidden_events(classified)
    events.select("value").write.mode("overwrite").text(f"{out_dir}/events")
    return RequestJobOutput(records, events)


def request_access_log(spark: SparkSession, base_dir: str) -> DataFrame:
    out = handle_requests(http_requests(spark, base_dir), page_files(spark, base_dir),
                          run_dir(spark, "request_access_log"))
    return out.access_log


def write_json_log(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the access log as JSON lines and read back each line's keys."""
    files = page_files(spark, base_dir)
    classified = rq.classify(rq.request_fields(http_requests(spark, base_dir)), rq.object_sizes(files))
    folder = run_dir(spark, "write_json_log")
    fl.write_json_lines(rq.access_log(classified), folder)
    return fl.read_json_keys(spark, folder)


def traffic_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the traffic report of the request log as a table and return it."""
    fields = rq.request_fields(http_requests(spark, base_dir), columns=(*rq.DECISIVE, "client_ip", "received_at"))
    # Objects are looked up by hash: sorting the whole log for it takes much memory. The
    # report adds the log up in several ways, so it is classified once and stored.
    sizes = rq.object_sizes(page_files(spark, base_dir)).hint("shuffle_hash")
    classified = keep(rq.classify(fields, sizes).select("received_at", "client_ip", "outcome", "object", "size"),
                      "classified-requests")
    folder = run_dir(spark, "traffic_report")
    tr.traffic_report(classified).write.parquet(folder)
    return spark.read.parquet(folder)


# --------------------------------------------------------------- events

def consume_events(messages: DataFrame, out_dir: str, now: dt.datetime | None = None) -> DataFrame:
    """The consumer job: append audit records (all eight keys, nulls
    written) to ``{out_dir}/audit``, alert lines to ``{out_dir}/alerts``,
    and invalid deliveries with their raw bytes to ``{out_dir}/rejects``.
    Returns the audit records, one per valid delivery."""
    now = now or dt.datetime.now(dt.timezone.utc)  # one time for what is written and returned
    parsed = keep(ev.parse_events(messages, now), "parsed-events")
    audit = ev.audit_records(parsed, now)
    fl.write_json_lines(audit.select(*ev.AUDIT_FIELDS), f"{out_dir}/audit", keep_nulls=True, mode="append")
    ev.alert_lines(parsed).select("line").write.mode("append").text(f"{out_dir}/alerts")
    ev.reject_messages(parsed).write.mode("append").parquet(f"{out_dir}/rejects")
    return audit


def audit_consumer(spark: SparkSession, base_dir: str) -> DataFrame:
    return consume_events(topic_messages(spark, base_dir), run_dir(spark, "audit_consumer"))


def reconcile_events(requests: DataFrame, messages: DataFrame, out_dir: str) -> DataFrame:
    """Compare blocked requests with the events on the topic: ``(country, file,
    path, remote_addr, requests, events)`` for each combination on either side,
    also written to ``{out_dir}/counts``. Those with more requests go to
    ``{out_dir}/lost``, those with more events to ``{out_dir}/unexplained``."""
    keys = ["country", "file", "path", "remote_addr"]
    blocked = rq.forbidden_events(rq.request_fields(requests)).select(
        *keys, F.lit(1).alias("requests"), F.lit(0).alias("events"))
    sent = (ev.parse_events(messages).where("valid").select("message_id", *keys).dropDuplicates(["message_id"])
            .select(*keys, F.lit(0).alias("requests"), F.lit(1).alias("events")))
    counts = blocked.union(sent).groupBy(*keys).agg(F.sum("requests").alias("requests"), F.sum("events").alias("events"))
    counts.write.parquet(f"{out_dir}/counts")
    stored = requests.sparkSession.read.parquet(f"{out_dir}/counts")
    stored.where("requests > events").write.parquet(f"{out_dir}/lost")
    stored.where("events > requests").write.parquet(f"{out_dir}/unexplained")
    return stored


def block_event_reconciliation(spark: SparkSession, base_dir: str) -> DataFrame:
    return reconcile_events(http_requests(spark, base_dir), topic_messages(spark, base_dir),
                            run_dir(spark, "block_event_reconciliation"))


def pair_events(requests: DataFrame, messages: DataFrame) -> DataFrame:
    """Each blocked request with the event it led to: ``(request_id, message_id,
    country, file, path, remote_addr, received_at, publish_time, delay_us)``.

    An event doesn't name its request. So among those with the same country, file,
    path and client, the first request is paired with the first event, the second with
    the second, and so on. What is left over on either side stays, without a
    counterpart and a delay."""
    keys = ["country", "file", "path", "remote_addr"]
    blocked = (rq.request_fields(requests, columns=(*rq.DECISIVE, "path", "client_ip", "received_at")).where("allowed and blocked")
               .select("request_id", "received_at", "country", "file", "path", F.col("client_ip").alias("remote_addr")))
    sent = (ev.parse_events(messages).where("valid").select("message_id", "publish_time", *keys)
            .dropDuplicates(["message_id"]))
    left = rank_rows(blocked, keys, ["received_at", "request_id"], "place")
    right = rank_rows(sent, keys, ["publish_time", "message_id"], "place").select(
        "message_id", "publish_time", *[F.col(c).alias(f"sent_{c}") for c in [*keys, "place"]])
    same = [left[c].eqNullSafe(right[f"sent_{c}"]) for c in [*keys, "place"]]
    # A side that is missing has nulls in every column, its own id included.
    known = lambda c: F.when(F.col("request_id").isNull(), F.col(f"sent_{c}")).otherwise(F.col(c)).alias(c)
    return left.join(right, same, "full").select(
        "request_id", "message_id", *map(known, keys), "received_at", "publish_time",
        (F.unix_micros("publish_time") - F.unix_micros("received_at")).alias("delay_us"))


def event_delay(spark: SparkSession, base_dir: str) -> DataFrame:
    return pair_events(http_requests(spark, base_dir), topic_messages(spark, base_dir))


def rebuild_audit_log(requests: DataFrame, messages: DataFrame, out_dir: str, now: dt.datetime | None = None) -> DataFrame:
    """Write the complete audit log to ``out_dir`` as JSON lines: a record for every
    event on the topic, once, and one for every blocked request whose event was lost.

    An event doesn't name its request. Of those with the same country, file, path and
    client, as many of the last requests count as lost as there are more requests than
    events. ``out_dir`` must be a new folder, so a failed run leaves an earlier log
    as it was. Returns the records with their ``source`` and ``source_id``."""
    now = now or dt.datetime.now(dt.timezone.utc)
    pairs = keep(pair_events(requests, messages), "event-pairs")
    events = (ev.audit_records(ev.parse_events(messages, now), now).dropDuplicates(["message_id"])
              .select(F.lit("event").alias("source"), F.col("message_id").alias("source_id"), *ev.AUDIT_FIELDS))
    fixed = {"service": F.lit(ev.SERVICE), "event_type": F.lit(ev.AUDIT_EVENT_TYPE), "event_ts": iso_utc(F.col("received_at")),
             "logged_at": ev.processing_time(now)}
    lost = (pairs.where("message_id is null").withColumns(fixed)
            .select(F.lit("request").alias("source"), F.col("request_id").cast("string").alias("source_id"), *ev.AUDIT_FIELDS))
    records = keep(events.union(lost), "audit-records")
    fl.write_json_lines(records.select(*ev.AUDIT_FIELDS), out_dir, keep_nulls=True)
    return records


def audit_log_rebuild(spark: SparkSession, base_dir: str) -> DataFrame:
    """The log as it was half a second into 16 March 2026."""
    now = dt.datetime(2026, 3, 16, microsecond=500_000, tzinfo=dt.timezone.utc)
    return rebuild_audit_log(http_requests(spark, base_dir), topic_messages(spark, base_dir),
                             run_dir(spark, "audit_log_rebuild"), now)


def merge_audit_log(messages: DataFrame, table: str, now: dt.datetime | None = None) -> DataFrame:
    """Add each valid message id not yet in the audit table at ``table``
    (Parquet) exactly once; existing rows are never changed, so reruns and
    redeliveries add nothing. Returns the table afterwards."""
    spark = messages.sparkSession
    parsed = ev.parse_events(messages, now)
    fresh = ev.audit_records(parsed, now).dropDuplicates(["message_id"])
    try:
        existing = spark.read.parquet(table)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
    else:
        fresh = fresh.join(existing.select("message_id"), "message_id", "left_anti")
    fresh.write.mode("append").parquet(table)
    return spark.read.parquet(table)


def audit_log_merge(spark: SparkSession, base_dir: str) -> DataFrame:
    return merge_audit_log(topic_messages(spark, base_dir), run_dir(spark, "audit_log_merge") + "/audit")
