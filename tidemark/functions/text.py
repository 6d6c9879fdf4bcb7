"""Text helpers that stay inside Spark's JVM expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters Python's str.strip() treats as white space: \t \n \v \f \r, \x1c-\x1f,
# space, \x85, \xa0, U+1680, U+2000-U+200A, U+2028, U+2029, U+202F, U+205F and U+3000.
# Spark's trim() only removes spaces.
WHITE_SPACE = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)
_SUPPLEMENTARY = r"[^\x{10000}-\x{10FFFF}]"


def strip(col: Column) -> Column:
    """Remove leading and trailing white space, as Python's str.strip() does (no regex)."""
    return F.btrim(col, F.lit(WHITE_SPACE))


def utf16_length(col: Column) -> Column:
    """Length in UTF-16 code units, the unit in which relational NVARCHAR limits count.

    Characters outside the Basic Multilingual Plane take two units; they are rare,
    so the exact count is only computed when the code-point length alone cannot
    decide a limit check.
    """
    return F.length(col) + F.length(F.regexp_replace(col, _SUPPLEMENTARY, ""))


def longer_than(col: Column, limit: int) -> Column:
    """True when the text is longer than ``limit`` UTF-16 units; NULL text is not."""
    n = F.length(col)
    exact = F.when(n * 2 > limit, utf16_length(col) > limit).otherwise(F.lit(False))
    return F.coalesce(F.when(n > limit, F.lit(True)).otherwise(exact), F.lit(False))
