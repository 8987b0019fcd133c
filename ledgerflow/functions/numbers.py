"""Strict number parsing as column expressions.

Plain casts in Spark trim spaces and accept forms like ``1e3``; the jobs here accept
only an optional sign and ASCII digits (plus an optional fraction for amounts), so
each parser checks the text with an anchored pattern before casting.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from .text import col_

INTEGER_TEXT = r"\A[+-]?[0-9]+\z"
AMOUNT_TEXT = r"\A[+-]?[0-9]+(\.[0-9]+)?\z"
# Largest magnitude that fits decimal(18,2).
AMOUNT_LIMIT = "9999999999999999.99"


def is_integer_text(c: Column | str) -> Column:
    return F.coalesce(col_(c).rlike(INTEGER_TEXT), F.lit(False))


def parse_int32(c: Column | str) -> Column:
    """Signed 32-bit integer, or null when the text is not one."""
    c = col_(c)
    return F.when(c.rlike(INTEGER_TEXT), c.try_cast("int"))


def parse_int64(c: Column | str) -> Column:
    """Signed 64-bit integer, or null when the text is not one."""
    c = col_(c)
    return F.when(c.rlike(INTEGER_TEXT), c.try_cast("bigint"))


def is_amount_text(c: Column | str) -> Column:
    return F.coalesce(col_(c).rlike(AMOUNT_TEXT), F.lit(False))


def parse_amount(c: Column | str) -> Column:
    """Amount as decimal(18,2), rounded half away from zero; null when invalid or too large.

    Only the first three fraction digits decide the rounding to two places, so the
    fraction is cut to three digits first; the result is then exact for any length.
    """
    c = col_(c)
    int_part = F.regexp_extract(c, r"\A([+-]?[0-9]+)", 1)
    frac3 = F.substring(F.concat(F.regexp_extract(c, r"\.([0-9]+)\z", 1), F.lit("000")), 1, 3)
    wide = F.concat(int_part, F.lit("."), frac3).try_cast("decimal(38,3)")
    rounded = F.round(wide, 2)
    fits = F.abs(rounded) <= F.lit(AMOUNT_LIMIT).cast("decimal(38,2)")
    return F.when(c.rlike(AMOUNT_TEXT) & fits, rounded.cast("decimal(18,2)"))


def parse_amount_double(c: Column | str) -> Column:
    """Amount text read as a double without rounding; null when not valid amount text."""
    c = col_(c)
    return F.when(c.rlike(AMOUNT_TEXT), c.try_cast("double"))
