"""Approximate and learned jobs checked against exact answers and held-out labels."""

import pytest
from pyspark.sql import functions as F

from ledgerflow.functions import TRANSFER_SEP, field, fields, parse_amount
from ledgerflow.operators.parse import message_keys, message_text
from ledgerflow.plans import topics as PM
from ledgerflow.sources import read_table


def test_distinct_words_per_hour_within_error(spark, sf01):
    approx = {r.window_start: r.approx_words for r in PM.approx_distinct_words_per_hour(spark, sf01).collect()}
    exact = {r.window_start: r.n for r in PM.hourly_word_counts(spark, sf01).groupBy("window_start")
             .agg(F.count("*").alias("n")).collect()}
    assert set(approx) == set(exact)
    for h, n in exact.items():
        assert abs(approx[h] - n) <= (0.05 * n if n > 100 else 5)


def test_distinct_payers_per_hour_within_error(spark, sf01):
    approx = {r.window_start: r.approx_payers for r in PM.approx_distinct_payers_per_hour(spark, sf01).collect()}
    k = message_keys(read_table(spark, sf01, "transfer_msgs"))
    exact = {r.w.start: r.n for r in k.groupBy(F.window("ts", "1 hour").alias("w"))
             .agg(F.count_distinct("src_key").alias("n")).collect()}
    assert set(approx) == set(exact)
    for h, n in exact.items():
        assert abs(approx[h] - n) <= (0.03 * n if n > 100 else 3)


def test_word_frequencies_never_undercount(spark, sf01):
    approx = {r.word: r.approx_count for r in PM.approx_word_frequencies(spark, sf01).collect()}
    exact = {r.word: r["count"] for r in PM.word_counts(spark, sf01).collect()}
    assert set(approx) == set(exact)
    total = sum(exact.values())
    assert all(approx[w] >= c for w, c in exact.items())
    within = sum(1 for w, c in exact.items() if approx[w] - c <= 0.001 * total)
    assert within >= 0.99 * len(exact)


def test_heavy_payers(spark, sf01):
    got = {r.payer_key: r.approx_share for r in PM.approx_heavy_payers(spark, sf01).collect()}
    k = message_keys(read_table(spark, sf01, "transfer_msgs")).dropDuplicates(["topic", "partition", "offset"])
    counts = {r.src_key: r.n for r in k.groupBy("src_key").agg(F.count("*").alias("n")).collect()}
    total = sum(counts.values())
    for key, n in counts.items():
        share = n / total
        if share >= 0.01:
            assert key in got and abs(got[key] - share) <= 0.001
        if share < 0.005:
            assert key not in got


def test_amount_quantiles_rank_error(spark, sf01):
    rows = PM.approx_amount_quantiles(spark, sf01).collect()
    m = message_text(read_table(spark, sf01, "transfer_msgs")).dropDuplicates(["topic", "partition", "offset"])
    amounts = (m.select("topic", fields("value", TRANSFER_SEP).alias("p")).where(F.size("p") >= 3)
               .select("topic", parse_amount(field("p", 3)).cast("double").alias("a"))
               .where("a is not null"))
    by_topic = {}
    for r in amounts.collect():
        by_topic.setdefault(r.topic, []).append(r.a)
    assert {(r.topic, r.q) for r in rows} == {(t, q) for t in by_topic for q in (0.5, 0.9, 0.99)}
    for r in rows:
        xs = by_topic[r.topic]
        below = sum(1 for x in xs if x <= r.amount)
        assert abs(below - r.q * len(xs)) <= 0.005 * len(xs) + 1
        assert min(xs) <= r.amount <= max(xs)
