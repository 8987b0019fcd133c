"""Periodic runs against a search that tries every period."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerflow.llm import repeats


def runs_by_trial(s, min_length=6, min_periods=4):
    out = []
    for p in range(1, len(s) // min_periods + 1):
        i = 0
        while i < len(s) - p:
            j = i
            while j < len(s) - p and s[j] == s[j + p]:
                j += 1
            size = j - i + p
            if j > i and size >= max(min_length, min_periods * p) and not any(
                    s[i:i + size - q] == s[i + q:i + size] for q in range(1, p)):
                out.append((i, size, p))
            i = j + 1
    return sorted(out, key=lambda r: (r[0], r[2]))


def made_up_words(r):
    s = [r.choice("abcde"[:r.randint(1, 5)]) for _ in range(r.randint(1, 40))]
    if r.random() < 0.6:
        p, at = r.randint(1, 6), r.randrange(len(s))
        for i in range(at + p, len(s)):
            s[i] = s[i - p]
        s += [r.choice("abc") for _ in range(r.randint(0, 9))]
    return s


def test_longest_lyndon_prefixes():
    r = random.Random(3)
    for _ in range(200):
        s = made_up_words(r)[:25]
        length, group = repeats.lyndon_groups(np.unique(s, return_inverse=True)[1])
        lyndon = lambda w: all(w < w[k:] for k in range(1, len(w)))
        assert length == [max(j - i for j in range(i + 1, len(s) + 1) if lyndon(s[i:j])) for i in range(len(s))]
        prefixes = [tuple(s[i:i + n]) for i, n in enumerate(length)]
        assert len(set(zip(group, prefixes))) == len(set(group)) == len(set(prefixes))


def test_runs_equal_trial_of_every_period(spark):
    r = random.Random(4)
    texts = [made_up_words(r) for _ in range(800)] + [["x"] * 3000, ["a", "b", "c"] * 2000 + ["a"]]
    docs = spark.createDataFrame([(i, " \n".join(s), "kept out") for i, s in enumerate(texts)],
                                 "doc_id long, text string, runs string")
    got = repeats.find_runs(docs).collect()
    assert len(got) == len(texts)
    for row in got:
        s = texts[row["doc_id"]]
        expected = runs_by_trial(s) if len(s) < 100 else [(0, len(s), len(set(s)))]
        assert [tuple(x) for x in row["runs"]] == expected
        gone = {i for a, n, p in expected for i in range(a + p, a + n)}
        assert row["collapsed"] == " ".join(w for i, w in enumerate(s) if i not in gone)


def test_texts_without_runs_and_repeated_rows(spark):
    rows = [(1, None), (2, ""), (3, " \t\n"), (4, "one two"), (5, "la " * 6), (5, "la " * 6), (None, "la la"),
            (6, "a a a a " * 3), (7, "go " * 5)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = {r["doc_id"]: r for r in repeats.run_report(docs).collect()}
    assert repeats.run_report(docs).count() == len(rows)
    assert [got[k]["n_runs"] for k in (1, 2, 3, 4, 5, 6, 7, None)] == [0, 0, 0, 0, 1, 1, 0, 0]
    assert (got[5]["start"], got[5]["length"], got[5]["period"], got[5]["exponent_milli"]) == (0, 6, 1, 6000)
    assert got[1]["start"] is None and got[1]["runs_sha256"] == got[2]["collapsed_sha256"]
    assert repeats.run_report(docs.limit(0)).count() == 0


def test_most_repetitive_run_takes_the_first_of_equals(spark):
    docs = spark.createDataFrame([(1, "a b " * 4 + "x " + "c " * 6 + "y " + "d " * 6)], "doc_id long, text string")
    row = repeats.run_report(docs).first()
    assert (row["n_runs"], row["start"], row["length"], row["period"]) == (3, 9, 6, 1)


def test_shorter_runs_are_refused(spark):
    with pytest.raises(ValueError):
        repeats.find_runs(spark.range(1).select(F.col("id").alias("doc_id"), F.lit("").alias("text")), min_periods=2)
