"""Every job that has reference SQL must return exactly what DuckDB
returns for that SQL over the same tables."""

import math

import duckdb
import pytest

from pagetrail.plans import events, jobs, links, requests
from pagetrail.plans.reference_sql import SQL

TABLES = ("page_manifest", "page_files", "http_requests", "topic_messages")


def job(name):
    for module in (links, requests, events, jobs):
        if hasattr(module, name):
            return getattr(module, name)
    raise KeyError(name)


def norm(value):
    if isinstance(value, float):
        return round(value, 9) if math.isfinite(value) else value
    if isinstance(value, (bytes, bytearray)):
        return bytes(value)
    if isinstance(value, list):
        return tuple(norm(v) for v in value)
    if getattr(value, "tzinfo", None) is not None:
        return value.replace(tzinfo=None)
    return value


def rows(result):
    return sorted((tuple(norm(v) for v in r) for r in result), key=repr)


@pytest.fixture(scope="module")
def duck(data_root):
    cons = {}

    def connect(folder):
        if folder not in cons:
            con = duckdb.connect()
            con.sql("SET TimeZone='UTC'")
            for table in TABLES:
                con.sql(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{data_root}/{folder}/{table}.parquet')")
            cons[folder] = con
        return cons[folder]
    return connect


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(SQL))
def test_matches_reference_sql(spark, duck, data_root, folder, name):
    want = rows(duck(folder).sql(SQL[name]).fetchall())
    got = rows(job(name)(spark, f"{data_root}/{folder}").collect())
    assert got == want
