"""Text expressions with Python ``str`` semantics, evaluated in the JVM.

The request and page formats were defined by Python code, so strip,
white space and digits follow Python's Unicode rules. The character sets
are derived from those rules at import time rather than listed by hand.
"""

from __future__ import annotations

import sys

from pyspark.sql import Column
from pyspark.sql import functions as F

# Every character Python's str.strip() removes: Unicode White_Space plus
# the four information separators U+001C..U+001F.
WHITESPACE = "".join(c for c in map(chr, range(sys.maxunicode + 1)) if c.isspace())

# Every Unicode decimal digit (category Nd), and the ASCII digit with the
# same value, position by position.
_DECIMALS = "".join(c for c in map(chr, range(sys.maxunicode + 1)) if c.isdecimal())
_DECIMAL_VALUES = "".join(str(int(c)) for c in _DECIMALS)

# Regex class matching one Python white-space character (Java syntax, to be
# used with the (?U) flag so that \s covers Unicode White_Space).
WS_CLASS = r"[\s\x1c-\x1f]"


def ustrip(col: Column) -> Column:
    """Remove leading and trailing white space as Python's ``str.strip()``."""
    return F.btrim(col, F.lit(WHITESPACE))


def decode_utf8(binary: Column) -> Column:
    """Decode bytes as UTF-8, replacing each invalid sequence by U+FFFD
    exactly as Python's ``bytes.decode('utf-8', errors='replace')``."""
    return F.make_valid_utf8(binary.cast("string"))


def is_valid_utf8(binary: Column) -> Column:
    """Whether the bytes are a valid UTF-8 sequence."""
    return F.is_valid_utf8(binary.cast("string"))


def decimal_digits_to_ascii(col: Column) -> Column:
    """Map every Unicode decimal digit to the ASCII digit of equal value."""
    return F.translate(col, _DECIMALS, _DECIMAL_VALUES)
