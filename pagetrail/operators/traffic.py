"""Traffic reports over classified requests.

Every report groups with partial (map-side) aggregation, so the crawler
client (a tenth of all rows) and the popular pages reach the shuffle as
one pre-aggregated row per map task. Top-k reports are planned as a
bounded top-k, and shares use a scalar subquery for the total rather
than a join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pagetrail.functions.times import day_utc, hour_utc
from pagetrail.operators.degrees import top_by
from pagetrail.sources.pages import page_key


def _count():
    return F.count(F.lit(1))


def outcome_counts(classified: DataFrame) -> DataFrame:
    return classified.groupBy("outcome", "status").agg(_count().alias("requests"))


def hourly_outcome_counts(classified: DataFrame) -> DataFrame:
    return (classified.groupBy(hour_utc(F.col("received_at")).alias("hour"), "outcome")
            .agg(_count().alias("requests")))


def blocked_by_country(fields: DataFrame) -> DataFrame:
    return (fields.where(F.col("allowed") & F.col("blocked"))
            .groupBy("country")
            .agg(_count().alias("requests"), F.count_distinct("client_ip").alias("clients")))


def top_blocked_clients(fields: DataFrame, k: int = 10) -> DataFrame:
    per_client = (fields.where(F.col("allowed") & F.col("blocked"))
                  .groupBy("client_ip")
                  .agg(_count().alias("requests"), F.array_sort(F.collect_set("country")).alias("countries")))
    return top_by(per_client, k, "requests", "client_ip") \
        .select(F.col("rank").cast("int"), "client_ip", "requests", "countries")


def served_objects(classified: DataFrame, *more) -> DataFrame:
    """Per object with at least one ``ok`` request: requests, bytes served and
    ``more`` aggregates."""
    return (classified.where(F.col("outcome") == "ok").groupBy("object")
            .agg(_count().alias("requests"), (_count() * F.first("size")).alias("bytes"), *more))


def bytes_served_per_object(classified: DataFrame) -> DataFrame:
    """With each object's first and last serving time."""
    return served_objects(classified, F.min("received_at").alias("first_served"), F.max("received_at").alias("last_served"))


def top_requested_files(classified: DataFrame, k: int = 10) -> DataFrame:
    return top_by(served_objects(classified), k, "requests", "object") \
        .select(F.col("rank").cast("int"), "object", "requests", "bytes")


def missing_file_requests(classified: DataFrame) -> DataFrame:
    return (classified.where(F.col("outcome") == "not_found")
            .groupBy("object")
            .agg(_count().alias("requests"), F.min("received_at").alias("first_seen"),
                 F.max("received_at").alias("last_seen")))


def client_outcome_profile(classified: DataFrame) -> DataFrame:
    def n(outcome):
        return F.count_if(F.col("outcome") == outcome)
    return (classified.groupBy("client_ip")
            .agg(_count().alias("requests"), n("ok").alias("ok"), n("not_found").alias("not_found"),
                 n("forbidden_country").alias("forbidden"), n("bad_request").alias("bad_request"),
                 n("not_implemented").alias("not_implemented"),
                 F.min("received_at").alias("first_seen"), F.max("received_at").alias("last_seen")))


def method_counts(fields: DataFrame) -> DataFrame:
    return (fields.groupBy("method_upper")
            .agg(_count().alias("requests"))
            .withColumn("allowed", F.col("method_upper") == "GET"))


def unrequested_pages(vertices: DataFrame, classified: DataFrame, prefix: str = "html-pages") -> DataFrame:
    """Listed pages (with or without a file) that no ``ok`` request served."""
    served = classified.where(F.col("outcome") == "ok").select("object").distinct()
    keyed = vertices.select("page_id", page_key(F.col("page_id"), prefix).alias("object"))
    return keyed.join(served, "object", "left_anti").select("page_id")


def top_clients(fields: DataFrame, k: int = 10) -> DataFrame:
    per_client = fields.groupBy("client_ip").agg(_count().alias("requests"))
    total = fields.agg(_count()).scalar()
    top = top_by(per_client, k, "requests", "client_ip")
    return top.select(F.col("rank").cast("int"), "client_ip", "requests",
                      (F.col("requests") / total).alias("share"))


# Countries whose estimate is below this get an exact count. The sketch's
# relative standard error is 1%, so no true count under 100 is estimated
# anywhere near it.
EXACT_BELOW = 1000


def approx_distinct_clients_per_country(fields: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Distinct clients per declared country from a HyperLogLog++ sketch
    (1% standard error), exact for countries with few clients.

    The sketch pass keeps a fixed-size state per country. Only countries
    whose estimate is small are counted exactly, over distinct
    ``(country, client)`` pairs, so the exact pass stays cheap."""
    est = fields.groupBy("country").agg(F.approx_count_distinct("client_ip", rsd).alias("estimate"))
    small = est.where(F.col("estimate") < EXACT_BELOW).select("country")
    exact = (fields.join(small, "country", "left_semi").select("country", "client_ip").distinct()
             .groupBy("country").agg(_count().alias("exact")))
    return (est.join(exact, "country", "left")
            .select("country", F.coalesce("exact", "estimate").cast("long").alias("clients")))


def approx_top_requested_files(fields: DataFrame, support: float = 0.01) -> DataFrame:
    """Objects requested by at least ``support`` of all requests with a file
    name, with their approximate request counts.

    One pass keeps a sketch of the most frequent objects, whose size depends on
    ``support`` alone. A count is off by less than a fortieth of ``support``, so objects
    that reach 0.95 of it are returned: all that qualify, and none below 0.9."""
    tracked = int(200 / support)
    top = F.call_function("approx_top_k", F.col("object"), F.lit(int(2 / support)), F.lit(tracked))
    return (fields.where(F.col("file") != "").agg(top.alias("top"), _count().alias("total"))
            .select("total", F.inline("top")).where(F.col("count") >= F.lit(0.95 * support) * F.col("total"))
            .select(F.col("item").alias("object"), F.col("count").alias("requests")))


def country_outcomes(classified: DataFrame) -> DataFrame:
    """``(country, outcome, requests)``: requests per declared country (as
    stripped) and outcome. Spellings that differ from a blocklist entry only
    in case or inner spacing are served, not refused; this report shows how
    much traffic such variants carry."""
    return classified.groupBy("country", "outcome").agg(_count().alias("requests"))


def orphan_page_traffic(orphans: DataFrame, classified: DataFrame, prefix: str = "html-pages") -> DataFrame:
    """``(page_id, requests)``: listed pages that no link points to but that
    were still served, with their successful request counts - traffic that
    arrives from outside the link graph."""
    served = (classified.where(F.col("outcome") == "ok").groupBy("object")
              .agg(_count().alias("requests")))
    keyed = orphans.select("page_id", page_key(F.col("page_id"), prefix).alias("object"))
    return keyed.join(served, "object").select("page_id", "requests")


def dead_link_targets(linked: DataFrame, stored: DataFrame, classified: DataFrame) -> DataFrame:
    """``(object, links, linking_pages, requests)``: linked objects that are not
    stored, and how many requests failed for want of them."""
    failed = classified.where(F.col("outcome") == "not_found").groupBy("object").agg(_count().alias("requests"))
    return (linked.join(stored, "object", "left_anti").join(failed, "object", "left")
            .select("object", "links", "linking_pages", F.coalesce("requests", F.lit(0)).cast("long").alias("requests")))


def blocked_then_served_clients(classified: DataFrame) -> DataFrame:
    """``(client_ip, first_blocked, blocked, served_after, countries)``: clients
    that got pages after their first refusal for their country, with the
    countries they then declared (empty if none). Requests without a client
    address are left out."""
    known = classified.where(F.col("client_ip") != "").select("client_ip", "received_at", "country", "outcome")
    blocked = (known.where(F.col("outcome") == "forbidden_country").groupBy("client_ip")
               .agg(F.min("received_at").alias("first_blocked"), _count().alias("blocked")))
    return (known.where(F.col("outcome") == "ok").join(blocked, "client_ip")
            .where(F.col("received_at") > F.col("first_blocked"))
            .groupBy("client_ip", "first_blocked", "blocked")
            .agg(_count().alias("served_after"),
                 F.array_sort(F.collect_set(F.coalesce("country", F.lit("")))).alias("countries")))


def served_pages_by_in_degree(vertices: DataFrame, in_degrees: DataFrame, classified: DataFrame,
                              prefix: str = "html-pages") -> DataFrame:
    """``(in_degree, pages, served_pages, requests, requests_per_page)``: whether
    pages that many links point to draw more traffic. Pages without links have
    in-degree 0; only requests that served a listed page count."""
    served = classified.where(F.col("outcome") == "ok").groupBy("object").agg(_count().alias("requests"))
    pages = (vertices.join(in_degrees, "page_id", "left")
             .select(F.coalesce("in_degree", F.lit(0)).cast("long").alias("in_degree"),
                     page_key(F.col("page_id"), prefix).alias("object")).join(served, "object", "left"))
    return (pages.groupBy("in_degree")
            .agg(_count().alias("pages"), F.count("requests").alias("served_pages"),
                 F.coalesce(F.sum("requests"), F.lit(0)).alias("requests"))
            .withColumn("requests_per_page", F.col("requests") / F.col("pages")))


def traffic_report(classified: DataFrame) -> DataFrame:
    """One row for each UTC day with requests and one, ``all``, for the whole log:
    ``(period, requests, ok, not_found, forbidden, bad_request, not_implemented,
    bytes_served, clients, new_clients, objects, top_object)``.

    ``clients`` are distinct known addresses and ``new_clients`` those first seen in the
    period; ``top_object`` was served most often, of equal ones the first by its bytes.
    Requests are added up by day, by day and client, and by day and object; the rest
    comes from these sums, so no busy client or object fills a task."""
    def periods(sums: DataFrame, *aggregates) -> DataFrame:
        return sums.groupBy("period").agg(*aggregates).union(sums.groupBy(F.lit("all").alias("period")).agg(*aggregates))

    dated = classified.withColumn("period", day_utc(F.col("received_at")).cast("string"))
    n = lambda outcome: F.count_if(F.col("outcome") == outcome)
    served = F.coalesce(F.sum(F.when(F.col("outcome") == "ok", F.col("size"))), F.lit(0))
    requests = periods(dated, _count().alias("requests"), n("ok").alias("ok"), n("not_found").alias("not_found"),
                       n("forbidden_country").alias("forbidden"), n("bad_request").alias("bad_request"),
                       n("not_implemented").alias("not_implemented"), served.alias("bytes_served"))
    seen = dated.where("client_ip <> ''").select("client_ip", "period").distinct()
    first = seen.groupBy("client_ip").agg(F.min("period").alias("period"))
    new = periods(first, _count().alias("new_clients"))
    clients = seen.groupBy("period").agg(_count().alias("clients")).union(
        first.groupBy(F.lit("all")).agg(_count()))
    by_day = dated.where("outcome = 'ok'").groupBy("period", "object").agg(_count().alias("times"))
    whole = by_day.groupBy(F.lit("all").alias("period"), "object").agg(F.sum("times").alias("times"))
    objects = by_day.union(whole).groupBy("period").agg(
        _count().alias("objects"), F.min_by("object", F.struct(-F.col("times"), "object")).alias("top_object"))
    joined = requests.join(clients, "period", "left").join(new, "period", "left").join(objects, "period", "left")
    return joined.fillna(0, ["clients", "new_clients", "objects"]).select(
        *requests.columns, "clients", "new_clients", "objects", "top_object")
