"""Word splitting as array expressions."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .text import col_


def space_tokens(line: Column | str) -> Column:
    """Tokens of a line split on each single space, like Java's ``String.split(" ")``.

    Trailing spaces are dropped first; leading and inner empty tokens stay. An empty
    line gives one empty token, a line of spaces none, and null gives none.
    Tabs and every other character stay inside tokens.
    """
    c = col_(line)
    trimmed = F.regexp_replace(c, " +\\z", "")
    return (F.when(c.isNull(), F.array().cast("array<string>"))
            .when((trimmed == "") & (c != ""), F.array().cast("array<string>"))
            .otherwise(F.split(trimmed, " ", -1)))


# ASCII punctuation stripped from the ends of normalized words.
ASCII_PUNCTUATION = "!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~"


def normalized_tokens(line: Column | str) -> Column:
    """Tokens for case- and form-insensitive counting.

    NFC normalization, full Unicode lower-casing, split on runs of any white space,
    then ASCII punctuation trimmed from both ends; empty tokens are dropped.
    """
    c = F.lower(nfc(col_(line)))
    parts = F.split(c, r"\p{IsWhite_Space}+", -1)
    punct = "".join("\\" + ch for ch in ASCII_PUNCTUATION)
    stripped = F.transform(parts, lambda t: F.regexp_replace(t, f"\\A[{punct}]+|[{punct}]+\\z", ""))
    return F.filter(stripped, lambda t: t != "")


@F.pandas_udf(T.StringType())
def nfc(text: pd.Series) -> pd.Series:
    """Unicode NFC normalization over Arrow batches (Spark has no built-in for it)."""
    return text.str.normalize("NFC")
