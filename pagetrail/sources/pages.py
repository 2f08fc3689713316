"""Page files: finding a listed page's file in the object store, decoding
it, validating it, and exporting or re-reading one ``{id}.html`` file per
page.

A listed page ``p`` lives at key ``{prefix}/{p}.html`` with ``p`` in plain
decimal. Rather than building that key for every listed page and joining
the (large) content column across the cluster, the key of every stored
object is parsed back to an id in the scan stage; only canonical names
parse, so ``007.html``, ``7.htm`` or ``archive/7.html`` never match page 7.
The semi-join against the vertex set then moves ids, not content.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pagetrail.functions.text import decode_utf8, is_valid_utf8

DEFAULT_PREFIX = "html-pages"

# Plain decimal integer: no sign other than '-', no leading zeros.
_CANONICAL_ID = r"^(0|-?[1-9][0-9]*)\.html\z"


def page_key(page_id: Column, prefix: str = DEFAULT_PREFIX) -> Column:
    """Object key ``{prefix}/{page_id}.html`` of a page id column."""
    return F.concat(F.lit(prefix.strip("/") + "/"), page_id.cast("string"), F.lit(".html"))


def page_id_of(key: Column, prefix: str = DEFAULT_PREFIX) -> Column:
    """The id of the page whose file has this object key, null for other objects."""
    head = prefix.strip("/") + "/"
    digits = F.regexp_extract(F.substring(key, len(head) + 1, 1 << 30), _CANONICAL_ID, 1)
    return F.when(key.startswith(head) & (digits != ""), digits).try_cast("long")


def files_by_page_id(files: DataFrame, prefix: str = DEFAULT_PREFIX, *columns: str) -> DataFrame:
    """Stored objects whose key is a canonical page file name, as ``page_id`` and
    ``columns``, by default the ``content``."""
    return (files.select(page_id_of(F.col("object_key"), prefix).alias("page_id"), *(columns or ["content"]))
            .where(F.col("page_id").isNotNull()))


def scan_pages(vertices: DataFrame, files: DataFrame, prefix: str = DEFAULT_PREFIX) -> DataFrame:
    """``(page_id, html)`` for every listed page that has a file; the text is
    the whole file decoded as UTF-8 with invalid sequences replaced."""
    stored = files_by_page_id(files, prefix)
    return (stored.join(vertices, "page_id", "left_semi")
            .select("page_id", decode_utf8(F.col("content")).alias("html")))


def scan_objects(files: DataFrame) -> DataFrame:
    """Every stored object with its byte size: ``(object, size, content)``."""
    return files.select(F.col("object_key").alias("object"),
                        F.octet_length("content").cast("long").alias("size"),
                        "content")


def ingest_pages(vertices: DataFrame, files: DataFrame, prefix: str = DEFAULT_PREFIX) -> DataFrame:
    """The page table every link job can start from: one row per listed
    page with ``has_file``, ``size``, decoded ``html`` and ``valid_utf8``
    (the last three null when there is no file)."""
    stored = (files_by_page_id(files, prefix)
              .select("page_id",
                      F.octet_length("content").cast("long").alias("size"),
                      decode_utf8(F.col("content")).alias("html"),
                      is_valid_utf8(F.col("content")).alias("valid_utf8")))
    return (vertices.join(stored, "page_id", "left")
            .select("page_id", F.col("size").isNotNull().alias("has_file"),
                    "size", "html", "valid_utf8"))


def missing_pages(vertices: DataFrame, files: DataFrame, prefix: str = DEFAULT_PREFIX) -> DataFrame:
    """Listed pages without a stored file (an empty file counts as a file)."""
    return vertices.join(files_by_page_id(files, prefix).select("page_id"), "page_id", "left_anti")


def invalid_pages(vertices: DataFrame, files: DataFrame, prefix: str = DEFAULT_PREFIX) -> DataFrame:
    """Listed pages whose file is empty or not valid UTF-8:
    ``(page_id, problem, size)`` with problem ``empty`` or ``bad_utf8``."""
    size = F.octet_length("content").cast("long")
    problem = (F.when(size == 0, F.lit("empty"))
               .when(~is_valid_utf8(F.col("content")), F.lit("bad_utf8")))
    # An inner join with distinct ids: a semi-join would be moved below the
    # projection and take the content along.
    return (files_by_page_id(files, prefix).select("page_id", problem.alias("problem"), size.alias("size"))
            .where(F.col("problem").isNotNull()).join(vertices.select("page_id").distinct(), "page_id"))
