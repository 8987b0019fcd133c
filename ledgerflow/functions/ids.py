"""Stable numeric vertex ids for string keys.

A key's id is its UTF-16 code units read as a base-131 number modulo 2^37:
``h = (h * 131 + unit) mod 2^37`` from ``h = 0``; the empty key gives 0. The id needs
no lookup table or shuffle, so every executor assigns the same id independently.
Distinct keys can collide and then share a vertex.

The expression is evaluated per row with a higher-order function, so jobs that see a
key many times first reduce to distinct keys and hash those.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .text import col_

ID_BASE = 131
ID_MASK = (1 << 37) - 1


def vertex_id(key: Column | str) -> Column:
    """Column expression giving the vertex id of a string key (null for null).

    The key is split into code points; a code point above U+FFFF contributes its two
    UTF-16 surrogate units, so the fold runs over exactly the UTF-16 code units.
    """
    chars = F.filter(F.split(col_(key), "", -1), lambda c: c != "")

    def fold(h: Column, c: Column) -> Column:
        cp = F.ascii(c).cast("bigint")
        bmp = (h * ID_BASE + cp).bitwiseAND(F.lit(ID_MASK))
        high = F.lit(0xD800) + F.shiftright(cp - 0x10000, 10)
        low = F.lit(0xDC00) + (cp - 0x10000).bitwiseAND(F.lit(0x3FF))
        pair = (((h * ID_BASE + high).bitwiseAND(F.lit(ID_MASK))) * ID_BASE + low).bitwiseAND(F.lit(ID_MASK))
        return F.when(cp < 0x10000, bmp).otherwise(pair)

    return F.aggregate(chars, F.lit(0).cast("bigint"), fold)


def assign_ids(df: DataFrame, key: str, out: str = "id") -> DataFrame:
    """Add the vertex id of the string column ``key`` as column ``out``."""
    return df.withColumn(out, vertex_id(key))
