"""A stored link table after pages changed. The pages are made up for the test."""

import datetime as dt
import os
import re

from pyspark.sql import functions as F

from pagetrail.plans.link_table import dated_links, refresh_link_table
from pagetrail.sources.tables import page_set

from .conftest import T0, manifest

SCHEMA = "object_key string, updated_at timestamp, content binary"


def store(spark, folder, pages, times):
    rows = [(f"html-pages/{p}.html", times[p], "".join(f'<a HREF="{d}.html">' for d in ds).encode()) for p, ds in pages.items()]
    spark.createDataFrame(rows, SCHEMA).write.parquet(folder)
    return spark.read.parquet(folder)


def table(df):
    return sorted((r["src"], r["pos"], r["dst"], r["file_updated_at"]) for r in df.collect())


def test_only_changed_files_are_read(spark, scratch):
    path = lambda name: os.path.join(scratch, name)
    later = T0 + dt.timedelta(days=1)
    before = {0: [1, 1], 1: [2], 2: [0], 3: [0], 4: [1], 5: [2]}
    after = {0: [1, 1], 1: [], 2: [3, 99], 4: [1], 5: [2], 6: [0]}  # 1, 2 and 6 change, 3 is gone
    vertices = page_set(manifest(spark, range(7)))
    old = store(spark, path("old"), before, dict.fromkeys(before, T0))
    new = store(spark, path("new"), after, {p: later if p in (1, 2, 6) else T0 for p in after})
    nothing = dated_links(vertices, old).where("false")
    first = refresh_link_table(nothing, vertices, old, T0, path("first"))
    assert table(first) == table(dated_links(vertices, old))
    listed = page_set(manifest(spark, [0, 1, 2, 3, 4, 6]))  # 5 is no longer listed
    second = refresh_link_table(first, listed, new, later, path("second"))
    assert table(second) == table(dated_links(listed, new))
    assert {r[0] for r in table(second)} == {0, 2, 4, 6}
    assert table(refresh_link_table(second, listed, new, later, path("third"))) == table(second)
    # A table that has wrong links for an unchanged file keeps them: the file isn't read.
    wrong = first.withColumn("dst", F.lit(7).cast("long"))
    assert {r[2] for r in table(refresh_link_table(wrong, listed, new, later, path("fourth"))) if r[0] in (0, 4)} == {7}
    plan = dated_links(listed, new.where(F.col("updated_at") >= F.lit(later)))._jdf.queryExecution().executedPlan().toString()
    scan = next(line for line in plan.splitlines() if "content" in line and "PushedFilters" in line)
    assert re.search(r"PushedFilters: \[.*GreaterThanOrEqual\(updated_at", scan)
