"""Keyed running sums and topic option maps."""

from pyspark.sql import functions as F

from ledgerflow.operators.totals import payer_windows, running_sum, running_totals, top_payers
from ledgerflow.operators.parse import ingest_transfers
from ledgerflow.sources.messages import kafka_sink_options


def test_running_sum_forms(spark):
    df = spark.createDataFrame([("a", 2147483647), ("a", 1), ("b", 5)], "k string, v int")
    assert {tuple(r) for r in running_sum(df, "k", "v").collect()} == {("a", 2147483648), ("b", 5)}
    assert {tuple(r) for r in running_sum(df, "k", F.lit(1)).collect()} == {("a", 2), ("b", 1)}
    d = spark.createDataFrame([("a", 0.25), ("a", 0.5)], "k string, v double")
    assert running_sum(d, "k", "v").first()[1] == 0.75


def test_running_totals_and_top_payers(spark):
    # Transfer lines made up for the test.
    lines = [("a\x01ab\x01250.0\x011",), ("a\x01ab\x0150\x012",), ("ab\x01a\x0110.25\x011",), ("a\x01a\x01-20\x011",)]
    t = ingest_transfers(spark.createDataFrame(lines, "value string"))
    got = {r.id: (str(r.total_amount), r.total_weight) for r in running_totals(t).collect()}
    assert got == {97: ("280.00", 4), 12805: ("10.25", 1)}
    top = [(r.rank, r.payer_key, str(r.total_amount), r.transfers) for r in top_payers(t, 1).collect()]
    assert top == [(1, "a", "280.00", 3)]


def test_sliding_windows_cover_each_transfer_six_times(spark):
    df = spark.createDataFrame([("p", "1.00", 0), ("p", "2.00", 599), ("q", "5.00", 3600)],
                               "src_key string, amount string, s long") \
        .select("src_key", F.col("amount").cast("decimal(18,2)").alias("amount"),
                F.timestamp_seconds("s").alias("ts"))
    w = {(r.payer_key, int(r.window_end.timestamp())): (r.transfers, str(r.amount))
         for r in payer_windows(df).collect()}
    assert len([k for k in w if k[0] == "p"]) == 6 and w[("p", 600)] == (2, "3.00")
    assert w[("q", 4200)] == (1, "5.00") and ("q", 3600) not in w


def test_kafka_sink_options():
    assert kafka_sink_options("b:9092", "t") == {"kafka.bootstrap.servers": "b:9092", "topic": "t",
                                                "kafka.acks": "all"}
