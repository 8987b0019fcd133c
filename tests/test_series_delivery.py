"""Moving averages and delivery checks, with tiny blocks so that every carry is exercised."""

import datetime
import random

import pytest
from pyspark.sql import functions as F

from ledgerflow.operators import delivery as D
from ledgerflow.operators.series import moving_average
from ledgerflow.sources import MESSAGE_SCHEMA

T0 = datetime.datetime(2026, 3, 2, tzinfo=datetime.timezone.utc)


def brute_moving_average(values, n):
    buf, last, out = [], None, []
    for v in values:
        if v is not None:
            buf = (buf + [v])[-n:]
            s = sum(buf)
            last = abs(s) // len(buf) * (1 if s >= 0 else -1)
        out.append(last)
    return out


def test_counter_feed_means(spark):
    df = spark.createDataFrame([("t", 0, o, o) for o in range(100)],
                               "topic string, partition int, offset bigint, reading int")
    got = [r.mean for r in moving_average(df, 3, ["topic", "partition"], ["offset"], by_offset=True)
           .orderBy("offset").collect()]
    assert got == [0, 0, 1] + list(range(2, 99))


@pytest.mark.parametrize("block", [1, 2, 3, 7])
@pytest.mark.parametrize("n", [1, 3, 4])
def test_blocked_equals_brute_force(spark, block, n):
    rnd = random.Random(block * 10 + n)
    rows, want = [], {}
    for part in range(3):
        start = rnd.randint(0, 50)
        vals = [None if rnd.random() < 0.35 else rnd.randint(-1000, 1000) for _ in range(40)]
        if part == 2:
            vals[:12] = [None] * 12          # a series that starts with invalid messages
        for i, v in enumerate(vals):
            rows.append(("t", part, start + i, v))
        for i, m in enumerate(brute_moving_average(vals, n)):
            if m is not None:
                want[(part, start + i)] = m
    df = spark.createDataFrame(rows, "topic string, partition int, offset bigint, reading int")
    by_off = moving_average(df, n, ["topic", "partition"], ["offset"], by_offset=True, block=block)
    assert {(r.partition, r.offset): r.mean for r in by_off.collect()} == want
    ranged = moving_average(df, n, ["topic", "partition"], ["offset"], block=block, blocks=5)
    assert {(r.partition, r.offset): r.mean for r in ranged.collect()} == want


def test_tasks_hold_few_blocks(spark):
    """Equal readings compress to almost nothing, yet blocks must not be merged into one task."""
    df = spark.range(400_000).selectExpr("'t' topic", "0 partition", "id offset", "5 reading")
    means = moving_average(df, 3, ["topic", "partition"], ["offset"], by_offset=True)
    rows = means.groupBy(F.spark_partition_id().alias("task")).count().collect()
    assert sum(r["count"] for r in rows) == 400_000
    assert max(r["count"] for r in rows) < 400_000


def test_one_global_series_in_range_blocks(spark):
    rnd = random.Random(5)
    vals = [None if rnd.random() < 0.3 else rnd.randint(-50, 50) for _ in range(200)]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(vals)], "o bigint, reading int")
    got = {r.o: r.mean for r in moving_average(df, 3, [], ["o"], block=4, blocks=7).collect()}
    want = {i: m for i, m in enumerate(brute_moving_average(vals, 3)) if m is not None}
    assert got == want


def msgs(spark, rows):
    """(topic, partition, offset, seconds, value) message rows; made up for the test."""
    return spark.createDataFrame(
        [(None, None if v is None else v.encode(), t, p, o, T0 + datetime.timedelta(seconds=s), 0)
         for t, p, o, s, v in rows], MESSAGE_SCHEMA)


def test_late_messages_across_blocks(spark):
    rows = [("a", 0, o, s, "x") for o, s in enumerate([0, 10, 5, 20, 30, 1, 40, 39, 50, 2])]
    rows += [("a", 0, 3, 20, "x"), ("b", 1, 7, 5, "y"), ("b", 1, 8, 4, "y")]
    want = {("a", 2): 5.0, ("a", 5): 29.0, ("a", 7): 1.0, ("a", 9): 48.0, ("b", 8): 1.0}
    for block in (1, 2, 3, 1 << 20):
        got = {(r.topic, r.offset): r.lag_seconds for r in D.late_messages(msgs(spark, rows), block).collect()}
        assert got == want


def test_partition_offsets_and_repeats(spark):
    rows = [("a", 0, 10, 0, "x"), ("a", 0, 10, 0, "x"), ("a", 0, 13, 5, "y"), ("a", 0, 12, 3, "x"),
            ("b", 0, 0, 1, None), ("b", 0, 1, 2, None)]
    r = {(x.topic, x.partition): x for x in D.partition_offsets(msgs(spark, rows)).collect()}
    assert (r[("a", 0)].messages, r[("a", 0)].missing, r[("a", 0)].redeliveries) == (3, 1, 1)
    rep = {(x.kind, x.offset, x.value, x.copies) for x in D.repeated_deliveries(msgs(spark, rows)).collect()}
    assert rep == {("delivery", 10, None, 2), ("resend", None, "x", 2)}
    rates = D.message_rates(msgs(spark, rows)).collect()
    assert {(x.topic, x.messages, x.value_bytes, x.null_values) for x in rates} == {("a", 3, 3, 0), ("b", 2, 0, 2)}


def test_running_total_blocks(spark):
    from ledgerflow.operators.series import running_total
    rows = [(k, k % 7) for k in range(0, 200, 3)]
    df = spark.createDataFrame(rows, "k bigint, v bigint")
    for block in (1, 4, 1 << 16):
        got = {r.k: r.t for r in running_total(df, "k", "v", "t", block).collect()}
        acc, want = 0, {}
        for k, v in rows:
            acc += v
            want[k] = acc
        assert got == want
