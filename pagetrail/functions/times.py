"""UTC time expressions computed from epoch microseconds, so that they do
not depend on the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_MICROS_PER_HOUR = 3_600_000_000
_MICROS_PER_DAY = 86_400_000_000


def hour_utc(ts: Column) -> Column:
    """Timestamp truncated to the start of its UTC hour."""
    micros = F.unix_micros(ts)
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(_MICROS_PER_HOUR)))


def day_utc(ts: Column) -> Column:
    """UTC calendar date of a timestamp."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(_MICROS_PER_DAY)).cast("int"))


def iso_utc(ts: Column) -> Column:
    """ISO-8601 text in UTC with six fraction digits, for example
    ``2026-03-02T00:52:09.000000+00:00``."""
    micros = F.unix_micros(ts)
    of_day = F.pmod(micros, F.lit(_MICROS_PER_DAY))
    return F.format_string(
        "%sT%02d:%02d:%02d.%06d+00:00",
        F.date_format(day_utc(ts), "yyyy-MM-dd"),
        F.floor(of_day / F.lit(_MICROS_PER_HOUR)),
        F.floor(F.pmod(of_day, F.lit(_MICROS_PER_HOUR)) / F.lit(60_000_000)),
        F.floor(F.pmod(of_day, F.lit(60_000_000)) / F.lit(1_000_000)),
        F.pmod(of_day, F.lit(1_000_000)),
    )
