"""Text column expressions: decoding message bytes and cutting lines into fields."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Field separators of the two line formats.
TRANSFER_SEP = "\u0001"
EDGE_SEP = "\t"


def col_(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def utf8(c: Column | str) -> Column:
    """Decode binary as UTF-8; each invalid byte sequence becomes U+FFFD. Null stays null."""
    return F.make_valid_utf8(col_(c).cast("string"))


def strip_cr(c: Column | str) -> Column:
    """Remove one trailing carriage return."""
    return F.regexp_replace(col_(c), "\r\\z", "")


def fields(line: Column | str, sep: str) -> Column:
    """Split a line on a single literal separator; empty fields, also trailing ones, stay."""
    return F.split(col_(line), _regex_literal(sep), -1)


def field(parts: Column | str, n: int) -> Column:
    """1-based field of a split line, or null when the line is shorter."""
    return F.get(col_(parts), n - 1)


def byte_length(c: Column | str) -> Column:
    """Length in bytes of a binary or UTF-8 text value; null counts as 0."""
    return F.coalesce(F.octet_length(col_(c)), F.lit(0))


def _regex_literal(sep: str) -> str:
    return "".join("\\" + ch if ch in ".[]{}()\\*+?^$|" else ch for ch in sep)
