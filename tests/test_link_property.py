"""Property test: link extraction agrees with Python's own regular
expression engine on generated text (``\\s``, ``\\d`` and case folding
with their Unicode meaning)."""

import re

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from pagetrail.operators.links import link_targets

PYTHON_LINK = re.compile(r'<a\s+HREF="(\d+)\.html"', re.IGNORECASE)
PIECES = ["<a", "<A", " ", "\n", "\t", "\x1c", "\xa0", " ", "​", "HREF=", "href=", "HrEf=", '"',
          "'", "1", "0", "9", "٣", "𝟐", "99999999999999999999", ".html", ".HTML", ".htm", "#", "/", "x", "<!--",
          "-->", "ß", "K"]


def expected(text):
    out = []
    for digits in PYTHON_LINK.findall(text):
        value = int(digits)
        out.append(value if value <= 2**63 - 1 else None)
    return out


@settings(max_examples=8, deadline=None)
@given(st.lists(st.lists(st.sampled_from(PIECES), max_size=40).map("".join), min_size=1, max_size=60))
def test_extraction_matches_python(spark, texts):
    rows = [(i, t) for i, t in enumerate(texts)]
    df = spark.createDataFrame(rows, "i int, html string")
    got = {r["i"]: r["links"] for r in df.select("i", link_targets(F.col("html")).alias("links")).collect()}
    assert got == {i: expected(t) for i, t in rows}
