"""Text helpers for the raw log ingest jobs.

All of them are built-in Spark expressions, so they run inside whole-stage
codegen and never leave the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters with code point 32 or below: space, tab, carriage return and the
# other ASCII control characters. Plain ``trim`` only removes spaces, and ``$`` would
# also match before a line separator that ends the text.
_EDGE_CONTROL = r"\A[\x00-\x20]+|[\x00-\x20]+\z"

# An optional sign followed by ASCII digits only (no full-width digits, no
# fraction, no exponent).
_INTEGER_TEXT = r"\A[+-]?[0-9]+\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_control(col: Column | str) -> Column:
    """Strip every character with code point <= 32 from both ends."""
    return F.regexp_replace(_col(col), _EDGE_CONTROL, "")


def strict_long(col: Column | str) -> Column:
    """Parse ``[+-]digits`` into a 64-bit integer; anything else, or overflow, is null."""
    c = _col(col)
    return F.when(c.rlike(_INTEGER_TEXT), c.try_cast("bigint"))


def strict_int(col: Column | str) -> Column:
    """Parse ``[+-]digits`` into a 32-bit integer; anything else, or overflow, is null."""
    c = _col(col)
    return F.when(c.rlike(_INTEGER_TEXT), c.try_cast("int"))
