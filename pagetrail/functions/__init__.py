"""Column expressions shared by the jobs."""

from pagetrail.functions.text import (
    WHITESPACE, decimal_digits_to_ascii, decode_utf8, is_valid_utf8, ustrip,
)
from pagetrail.functions.maps import header_value, query_value
from pagetrail.functions.times import day_utc, hour_utc, iso_utc

__all__ = [
    "WHITESPACE", "decimal_digits_to_ascii", "decode_utf8", "is_valid_utf8", "ustrip",
    "header_value", "query_value", "day_utc", "hour_utc", "iso_utc",
]
