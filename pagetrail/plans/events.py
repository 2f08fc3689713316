"""Event-consumer jobs over ``topic_messages``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pagetrail.operators import events as ev
from pagetrail.sources.tables import topic_messages


def parsed_of(spark: SparkSession, base_dir: str) -> DataFrame:
    return ev.parse_events(topic_messages(spark, base_dir))


def parse_events(spark, base_dir):
    return ev.event_rows(parsed_of(spark, base_dir))


def alert_lines(spark, base_dir):
    return ev.alert_lines(parsed_of(spark, base_dir))


def audit_records(spark, base_dir):
    return ev.audit_records(parsed_of(spark, base_dir))


def reject_messages(spark, base_dir):
    return ev.reject_messages(parsed_of(spark, base_dir))


def duplicate_messages(spark, base_dir):
    return ev.duplicate_messages(topic_messages(spark, base_dir))


def audit_counts_by_country_day(spark, base_dir):
    return ev.audit_counts_by_country_day(parsed_of(spark, base_dir))
