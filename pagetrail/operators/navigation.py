"""What clients do one request after another: the links they follow from page to
page, and their visits."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pagetrail.sources.pages import DEFAULT_PREFIX, page_id_of
from pagetrail.sources.stored import add_previous

#: A visit ends after so many idle minutes.
IDLE_MINUTES = 30


def page_views(classified: DataFrame, vertices: DataFrame, prefix: str = DEFAULT_PREFIX) -> DataFrame:
    """``(client_ip, received_at, request_id, page_id)`` of each request that a known
    client made and that served a listed page."""
    served = classified.where((F.col("outcome") == "ok") & (F.col("client_ip") != ""))
    return (served.select("client_ip", "received_at", "request_id", page_id_of(F.col("object"), prefix).alias("page_id"))
            .join(vertices, "page_id", "left_semi").select("client_ip", "received_at", "request_id", "page_id"))


def followed_links(edges: DataFrame, views: DataFrame) -> DataFrame:
    """``(src, dst, links, follows)``: how many links lead from one page to another, and
    how often a client viewed the second right after the first.

    Each view meets the one before it without gathering a client's views in one
    task, so the busiest client takes no longer than others."""
    steps = add_previous(views, "client_ip", ["received_at", "request_id"], ["page_id"])
    follows = (steps.where("previous is not null").groupBy(F.col("previous.page_id").alias("src"), F.col("page_id").alias("dst"))
               .agg(F.count(F.lit(1)).alias("follows")))
    links = edges.groupBy("src", "dst").agg(F.count(F.lit(1)).alias("links"))
    return links.join(follows, ["src", "dst"], "left").select(
        "src", "dst", "links", F.coalesce("follows", F.lit(0)).cast("long").alias("follows"))


def client_visits(classified: DataFrame, idle_minutes: int = IDLE_MINUTES) -> DataFrame:
    """``(client_ip, visit_start, visit_end, requests, ok)``: each client's requests, of
    any outcome, grouped into visits. A visit ends when more than ``idle_minutes``
    pass without a request. Requests without a client address are left out.

    Requests within one stretch of ``idle_minutes`` always share a visit, so they are
    added up first. Only these sums are put in order, and a client has no more of them
    than the log has stretches, however busy it is."""
    idle = idle_minutes * 60_000_000
    at = F.unix_micros("received_at")
    stretches = (classified.where("client_ip <> ''").groupBy("client_ip", F.floor(at / idle).alias("stretch"))
                 .agg(F.min(at).alias("first"), F.max(at).alias("last"), F.count(F.lit(1)).alias("requests"),
                      F.count_if(F.col("outcome") == "ok").alias("ok")))
    in_order = Window.partitionBy("client_ip").orderBy("stretch")
    starts = F.coalesce(F.col("first") - F.lag("last").over(in_order) > idle, F.lit(False)).cast("int")
    visits = stretches.withColumn("starts", starts).withColumn("visit", F.sum("starts").over(in_order))
    return (visits.groupBy("client_ip", "visit")
            .agg(F.timestamp_micros(F.min("first")).alias("visit_start"), F.timestamp_micros(F.max("last")).alias("visit_end"),
                 F.sum("requests").alias("requests"), F.sum("ok").alias("ok")).drop("visit"))
