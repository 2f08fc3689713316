"""Lookups in the request's header and query-parameter maps.

Header names are matched ignoring ASCII case and query names exactly; if
a map holds the name more than once, the first entry in stored order
wins. An absent name or a null value gives the empty string.
"""

from __future__ import annotations

import string

from pyspark.sql import Column
from pyspark.sql import functions as F


def _ascii_lower(col: Column) -> Column:
    return F.translate(col, string.ascii_uppercase, string.ascii_lowercase)


def header_value(headers: Column, name: str) -> Column:
    wanted = name.lower()
    hit = F.filter(F.map_entries(headers), lambda e: _ascii_lower(e["key"]) == F.lit(wanted))
    return F.coalesce(F.try_element_at(hit, F.lit(1))["value"], F.lit(""))


def query_value(query: Column, name: str) -> Column:
    hit = F.filter(F.map_entries(query), lambda e: e["key"] == F.lit(name))
    return F.coalesce(F.try_element_at(hit, F.lit(1))["value"], F.lit(""))
