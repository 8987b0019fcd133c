"""Jobs without a SQL statement, checked against plain-Python versions on real tables."""

import string
import unicodedata
from collections import Counter

import pyarrow.parquet as pq
from ledgerflow.plans import topics as PM


def _distinct_messages(path):
    seen = {}
    for r in pq.read_table(path).to_pylist():
        seen[(r["topic"], r["partition"], r["offset"])] = r
    return seen.values()


def test_normalized_word_counts_brute_force(spark, sf001):
    want = Counter()
    punct = string.punctuation
    for r in _distinct_messages(f"{sf001}/text_msgs.parquet"):
        if r["value"] is None:
            continue
        text = unicodedata.normalize("NFC", r["value"].decode("utf-8", "replace")).lower()
        for tok in text.split():
            tok = tok.strip(punct)
            if tok:
                want[tok] += 1
    got = {r.word: r["count"] for r in PM.normalized_word_counts(spark, sf001).collect()}
    assert got == dict(want)
