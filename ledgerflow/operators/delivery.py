"""Delivery checks on message topics: offsets, redeliveries, resends, lateness, rates.

A topic partition can hold a large share of all messages, so nothing here sorts a
whole partition in one task. Per-partition measures aggregate in two levels
(first per message, then per partition), and the lateness check works on fixed
offset ranges ("blocks") whose maxima are carried forward through a small
per-block table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ..functions.text import utf8
from ..sources.messages import MESSAGE_KEY

OFFSET_BLOCK = 1 << 20


def partition_offsets(msgs: DataFrame) -> DataFrame:
    """Per topic partition: offset range, distinct messages, gaps, redeliveries, time range."""
    per_msg = msgs.groupBy(*MESSAGE_KEY).agg(
        F.count("*").alias("rows"), F.min("timestamp").alias("t0"), F.max("timestamp").alias("t1"))
    return (per_msg.groupBy("topic", "partition")
            .agg(F.min("offset").alias("min_offset"), F.max("offset").alias("max_offset"),
                 F.count("*").alias("messages"), F.sum("rows").alias("_rows"),
                 F.min("t0").alias("min_ts"), F.max("t1").alias("max_ts"))
            .select("topic", "partition", "min_offset", "max_offset", "messages",
                    (F.col("max_offset") - F.col("min_offset") + 1 - F.col("messages")).alias("missing"),
                    (F.col("_rows") - F.col("messages")).alias("redeliveries"),
                    "min_ts", "max_ts"))


def repeated_deliveries(msgs: DataFrame) -> DataFrame:
    """Two kinds of repeat: the same message delivered more than once ('delivery') and
    the same value bytes carried by more than one distinct message ('resend')."""
    # Copies are exact, so grouping by the value too keeps one row per message.
    per_msg = msgs.groupBy(*MESSAGE_KEY, "value").agg(F.count("*").alias("rows"))
    delivery = per_msg.where(F.col("rows") > 1).select(
        F.lit("delivery").alias("kind"), *MESSAGE_KEY,
        F.lit(None).cast("string").alias("value"), F.col("rows").alias("copies"))
    resend = (per_msg.where(F.col("value").isNotNull())
              .groupBy("value").agg(F.count("*").alias("copies"))
              .where(F.col("copies") > 1)
              .select(F.lit("resend").alias("kind"), F.lit(None).cast("string").alias("topic"),
                      F.lit(None).cast("int").alias("partition"),
                      F.lit(None).cast("bigint").alias("offset"),
                      utf8("value").alias("value"), "copies"))
    return delivery.unionByName(resend)


def late_messages(msgs: DataFrame, block: int = OFFSET_BLOCK) -> DataFrame:
    """Messages whose timestamp is behind the largest timestamp of any earlier offset
    in their partition, with the lag in seconds.

    Offsets are cut into blocks of ``block`` offsets. The latest timestamp before a
    block comes from a per-block table (one row per block); inside a block a window
    over at most ``block`` messages supplies the rest.
    """
    m = msgs.select(*MESSAGE_KEY, F.col("timestamp").alias("ts")).distinct() \
        .withColumn("blk", F.floor(F.col("offset") / block))
    blocks = m.groupBy("topic", "partition", "blk").agg(F.max("ts").alias("bmax"))
    before = Window.partitionBy("topic", "partition").orderBy("blk") \
        .rowsBetween(Window.unboundedPreceding, -1)
    carry = blocks.select("topic", "partition", "blk", F.max("bmax").over(before).alias("carry"))
    inside = Window.partitionBy("topic", "partition", "blk").orderBy("offset") \
        .rowsBetween(Window.unboundedPreceding, -1)
    j = m.withColumn("prev", F.max("ts").over(inside)).join(carry, ["topic", "partition", "blk"])
    prior = F.greatest("prev", "carry")
    lag = (F.unix_micros(prior) - F.unix_micros("ts")) / 1e6
    return (j.where(F.col("ts") < prior)
            .select(*MESSAGE_KEY, "ts", lag.cast("double").alias("lag_seconds")))


def message_rates(msgs: DataFrame, minutes: int = 1) -> DataFrame:
    """Per topic and minute of message time: distinct messages, value bytes, null values."""
    per_msg = msgs.select(*MESSAGE_KEY, "timestamp",
                          F.coalesce(F.octet_length("value"), F.lit(0)).alias("bytes"),
                          F.col("value").isNull().cast("int").alias("is_null")) \
        .distinct()
    w = F.window("timestamp", f"{minutes} minutes")
    return (per_msg.groupBy("topic", w.alias("w"))
            .agg(F.count("*").alias("messages"), F.sum("bytes").cast("bigint").alias("value_bytes"),
                 F.sum("is_null").cast("bigint").alias("null_values"))
            .select("topic", F.col("w.start").alias("minute_start"), "messages", "value_bytes",
                    "null_values"))
