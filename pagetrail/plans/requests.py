"""Request-log jobs: classification, access log, blocked-request events
and traffic reports over ``http_requests`` and the object store."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pagetrail.operators import cache
from pagetrail.operators import degrees as deg
from pagetrail.operators import navigation as nav
from pagetrail.operators import requests as rq
from pagetrail.operators import traffic as tr
from pagetrail.operators.links import graph_edges, linked_objects
from pagetrail.sources.stored import keep
from pagetrail.sources.tables import http_requests, page_files, page_manifest, page_set


def fields_of(spark: SparkSession, base_dir: str, *columns: str) -> DataFrame:
    """Distinct requests with the ``columns`` that a report reads."""
    return rq.request_fields(http_requests(spark, base_dir), columns=columns)


def classified_of(spark: SparkSession, base_dir: str, *columns: str) -> DataFrame:
    """Distinct requests with their outcomes, object sizes and further ``columns``."""
    return rq.classify(fields_of(spark, base_dir, *rq.DECISIVE, *columns), rq.object_sizes(page_files(spark, base_dir)))


def report_input(spark: SparkSession, base_dir: str, *columns: str) -> DataFrame:
    """The same without object sizes, which take a read of all stored content."""
    return rq.classify(fields_of(spark, base_dir, *rq.DECISIVE, *columns), rq.object_keys(page_files(spark, base_dir)))


def flag_methods(spark, base_dir):
    return rq.flag_methods(fields_of(spark, base_dir, "method_upper"))


def resolve_files(spark, base_dir):
    return rq.resolve_files(fields_of(spark, base_dir, "file"))


def resolve_client_ips(spark, base_dir):
    return rq.resolve_client_ips(fields_of(spark, base_dir, "client_ip"))


def flag_countries(spark, base_dir):
    return rq.flag_countries(fields_of(spark, base_dir, "country"))


def lookup_objects(spark, base_dir):
    return rq.lookup_objects(fields_of(spark, base_dir, "file"), rq.object_sizes(page_files(spark, base_dir)))


def classify_requests(spark, base_dir):
    return rq.classify_requests(classified_of(spark, base_dir))


def access_log(spark, base_dir):
    return rq.access_log(classified_of(spark, base_dir, *rq.FIELDS))


def forbidden_events(spark, base_dir):
    return rq.forbidden_events(fields_of(spark, base_dir, *rq.FIELDS))


def empty_client_ips(spark, base_dir):
    return rq.empty_client_ips(http_requests(spark, base_dir))


def outcome_counts(spark, base_dir):
    return tr.outcome_counts(report_input(spark, base_dir))


def hourly_outcome_counts(spark, base_dir):
    return tr.hourly_outcome_counts(report_input(spark, base_dir, "received_at"))


def blocked_by_country(spark, base_dir):
    return tr.blocked_by_country(fields_of(spark, base_dir, "method_upper", "country", "client_ip"))


def top_blocked_clients(spark, base_dir):
    return tr.top_blocked_clients(fields_of(spark, base_dir, "method_upper", "country", "client_ip"))


def top_requested_files(spark, base_dir):
    return tr.top_requested_files(classified_of(spark, base_dir))


def bytes_served_per_object(spark, base_dir):
    return tr.bytes_served_per_object(classified_of(spark, base_dir, "received_at"))


def missing_file_requests(spark, base_dir):
    return tr.missing_file_requests(report_input(spark, base_dir, "received_at"))


def client_outcome_profile(spark, base_dir):
    return tr.client_outcome_profile(report_input(spark, base_dir, "client_ip", "received_at"))


def method_counts(spark, base_dir):
    return tr.method_counts(fields_of(spark, base_dir, "method_upper"))


def unrequested_pages(spark, base_dir):
    return tr.unrequested_pages(page_set(page_manifest(spark, base_dir)), report_input(spark, base_dir))


def top_clients(spark, base_dir):
    return tr.top_clients(fields_of(spark, base_dir, "client_ip"))


def approx_distinct_clients_per_country(spark, base_dir):
    # Distinct counts do not change when a request's copies are counted
    # again, so this report skips the de-duplication shuffle.
    fields = rq.request_fields(http_requests(spark, base_dir), deduplicate=False, columns=("country", "client_ip"))
    return tr.approx_distinct_clients_per_country(fields)


def approx_top_requested_files(spark, base_dir):
    return tr.approx_top_requested_files(fields_of(spark, base_dir, "file"))


def country_outcomes(spark, base_dir):
    return tr.country_outcomes(report_input(spark, base_dir))


def orphan_page_traffic(spark, base_dir):
    vertices = page_set(page_manifest(spark, base_dir))
    orphans = deg.orphan_pages(vertices, graph_edges(vertices, page_files(spark, base_dir)))
    return tr.orphan_page_traffic(orphans, report_input(spark, base_dir))


def dead_link_targets(spark, base_dir):
    files = page_files(spark, base_dir)
    linked = linked_objects(page_set(page_manifest(spark, base_dir)), files)
    return tr.dead_link_targets(linked, rq.object_keys(files), report_input(spark, base_dir))


def blocked_then_served_clients(spark, base_dir):
    return tr.blocked_then_served_clients(report_input(spark, base_dir, "client_ip", "received_at"))


def served_pages_by_in_degree(spark, base_dir):
    vertices = page_set(page_manifest(spark, base_dir))
    edges = graph_edges(vertices, page_files(spark, base_dir))
    return tr.served_pages_by_in_degree(vertices, deg.in_degree(edges), report_input(spark, base_dir))


def followed_links(spark, base_dir):
    vertices = page_set(page_manifest(spark, base_dir))
    views = nav.page_views(report_input(spark, base_dir, "client_ip", "received_at"), vertices)
    return nav.followed_links(graph_edges(vertices, page_files(spark, base_dir)), views)


def client_visits(spark, base_dir):
    return nav.client_visits(report_input(spark, base_dir, "client_ip", "received_at"))


def cache_hit_curve(spark, base_dir):
    served = report_input(spark, base_dir, "received_at").where("outcome = 'ok'")
    return cache.cache_hit_curve(keep(served.select("request_id", "received_at", "object"), "served"))
