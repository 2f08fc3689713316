"""A stored link table that is brought up to date from changed page files only."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pagetrail.functions.text import decode_utf8
from pagetrail.operators.links import link_targets
from pagetrail.sources.pages import DEFAULT_PREFIX, files_by_page_id


def dated_links(vertices: DataFrame, files: DataFrame, prefix: str = DEFAULT_PREFIX) -> DataFrame:
    """``(src, pos, dst, file_updated_at)`` for every link in the listed pages' files.
    Pass only some of the files to get only their links."""
    found = files_by_page_id(files, prefix, "content", "updated_at").select(
        F.col("page_id").alias("src"), F.posexplode(link_targets(decode_utf8(F.col("content")))).alias("pos", "dst"),
        F.col("updated_at").alias("file_updated_at"))
    return found.join(vertices.select(F.col("page_id").alias("src")).distinct(), "src").select(
        "src", "pos", "dst", "file_updated_at")


def refresh_link_table(stored: DataFrame, vertices: DataFrame, files: DataFrame, since: dt.datetime, out_dir: str,
                       prefix: str = DEFAULT_PREFIX) -> DataFrame:
    """Write the link table as it is now to ``out_dir`` and return it.

    ``stored`` is the table that the last run wrote, and ``since`` the time when that run
    began. Content is read only of files updated from then on; of the others Spark reads
    key and time. All rows of a changed page are replaced, also if it has no link any
    more. Pages that are no longer listed, or whose file is gone, lose their rows.

    ``out_dir`` must be a new folder: a run that fails leaves the earlier table whole,
    and one that is repeated, even on its own result, gives the same table. With an
    empty ``stored`` and an early ``since`` it is the first run."""
    changed = F.col("updated_at") >= F.lit(since)
    unchanged = (files_by_page_id(files.where(~changed), prefix, "updated_at")
                 .join(vertices, "page_id", "left_semi").select(F.col("page_id").alias("src")))
    kept = stored.select("src", "pos", "dst", "file_updated_at").join(unchanged, "src", "left_semi")
    kept.union(dated_links(vertices, files.where(changed), prefix)).write.parquet(out_dir)
    return stored.sparkSession.read.parquet(out_dir)
