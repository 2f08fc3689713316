"""The four raw tables of a corpus and its traffic, read from Parquet.

* ``page_manifest(page_id, object_key, listed_at)`` - pages expected.
* ``page_files(object_key, updated_at, content)`` - the object store.
* ``http_requests(request_id, received_at, method, path, query, headers,
  remote_addr)`` - the front-end request log; a request may be shipped
  more than once as identical rows.
* ``topic_messages(message_id, publish_time, data)`` - deliveries of
  blocked-request events; redeliveries are identical rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read table ``name`` stored as ``{base_dir}/{name}.parquet``."""
    return spark.read.parquet(f"{base_dir.rstrip('/')}/{name}.parquet")


def page_manifest(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "page_manifest")


def page_files(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "page_files")


def http_requests(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "http_requests")


def topic_messages(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "topic_messages")


def page_set(manifest: DataFrame) -> DataFrame:
    """The vertex set: distinct listed page ids, as ``(page_id)``."""
    return manifest.select("page_id").where(F.col("page_id").isNotNull()).distinct()


def distinct_requests(requests: DataFrame) -> DataFrame:
    """One row per request id. Repeated rows of a request are identical
    copies, so keeping any one of them is exact."""
    return requests.where(F.col("request_id").isNotNull()).dropDuplicates(["request_id"])
