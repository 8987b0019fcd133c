"""Jobs over all message topics: delivery checks, readings, words and sketches.

Each job takes ``(spark, tables_dir)`` and returns a DataFrame.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.numbers import parse_amount
from ..functions.text import TRANSFER_SEP, field, fields
from ..operators import delivery as D
from ..operators import words as W
from ..operators.parse import message_keys, message_text, numeric_readings
from ..operators.series import moving_average as series_moving_average
from ..sources import read_table
from ..sources.messages import MESSAGE_KEY

TOPIC_TABLES = ("transfer_msgs", "reading_msgs", "text_msgs")


def all_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Union of the three message tables (same schema)."""
    return reduce(DataFrame.unionByName, [read_table(spark, tables_dir, t) for t in TOPIC_TABLES])


def partition_offset_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per topic partition: offset range, messages, gaps, redeliveries and time range."""
    return D.partition_offsets(all_messages(spark, tables_dir))


def duplicate_delivery_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Transfer messages delivered more than once and values resent under new offsets."""
    return D.repeated_deliveries(read_table(spark, tables_dir, "transfer_msgs"))


def late_message_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages behind the latest timestamp already seen in their partition, with the lag."""
    return D.late_messages(all_messages(spark, tables_dir))


def message_rate_per_minute(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages, value bytes and null values per topic and minute."""
    return D.message_rates(all_messages(spark, tables_dir))


# ---------------------------------------------------------------- readings

def _readings(spark: SparkSession, tables_dir: str, keep_invalid: bool,
              extra: tuple[str, ...] = ("ts", "key")) -> DataFrame:
    return numeric_readings(read_table(spark, tables_dir, "reading_msgs"), keep_invalid, extra)


def valid_integer_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reading messages whose value is a 32-bit integer."""
    return _readings(spark, tables_dir, False, ()).select(*MESSAGE_KEY, "reading")


def reading_stats_per_minute(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per topic and minute: valid and invalid readings, minimum, maximum and mean."""
    r = _readings(spark, tables_dir, True, ("ts",))
    return (r.groupBy("topic", F.window("ts", "1 minute").alias("w"))
            .agg(F.count("reading").alias("readings"),
                 F.sum(F.col("reading").isNull().cast("bigint")).alias("invalid"),
                 F.min("reading").alias("min_reading"), F.max("reading").alias("max_reading"),
                 F.avg("reading").cast("double").alias("mean_reading"))
            .select("topic", F.col("w.start").alias("minute_start"), "readings", "invalid",
                    "min_reading", "max_reading", "mean_reading"))


def moving_average(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean of the last three valid readings per topic partition, in offset order."""
    r = _readings(spark, tables_dir, True, ())
    return series_moving_average(r, 3, ["topic", "partition"], ["offset"], by_offset=True)


def sensor_moving_average(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean of the last ten valid readings per sensor key, in message-time order."""
    r = _readings(spark, tables_dir, True).where(F.col("key").isNotNull())
    out = series_moving_average(r, 10, ["key"], ["ts", "topic", "partition", "offset"])
    return out.select("key", "topic", "partition", "offset", "mean")


def global_moving_average(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean of the last three valid readings of all topics as one series."""
    r = _readings(spark, tables_dir, True, ("ts",))
    out = series_moving_average(r, 3, [], ["ts", "topic", "partition", "offset"])
    return out.select("topic", "partition", "offset", "mean")


# ---------------------------------------------------------------- words

def _lines(spark: SparkSession, tables_dir: str, extra: tuple[str, ...] = ()) -> DataFrame:
    return W.message_lines(read_table(spark, tables_dir, "text_msgs"), extra)


def tokenize_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per space-separated token of every text message, with its position."""
    return W.tokenize(_lines(spark, tables_dir), keep=tuple(MESSAGE_KEY))


def word_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Occurrences of every exact word over all text messages."""
    return W.word_counts(W.words(_lines(spark, tables_dir)))


def word_counts_by_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Word counts per message key (null keys form one group)."""
    return W.word_counts(W.words(_lines(spark, tables_dir, ("msg_key",)), keep=("msg_key",)),
                         by=("msg_key",))


def hourly_word_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Word counts per UTC hour of message time."""
    return W.tumbling_word_counts(W.words(_lines(spark, tables_dir, ("ts",)), keep=("ts",)), "1 hour")


def top_words_per_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten most frequent non-empty words of each hour."""
    return W.top_words(hourly_word_counts(spark, tables_dir), 10)


def normalized_word_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts of words folded for case, Unicode form, punctuation and whitespace kind."""
    return W.normalized_word_counts(_lines(spark, tables_dir))


def windowed_word_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts per word over trailing ten-minute windows ending every two seconds."""
    return W.sliding_word_counts(W.words(_lines(spark, tables_dir, ("ts",)), keep=("ts",)), 600, 2)


def approx_distinct_words_per_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """HyperLogLog estimate of distinct words per hour."""
    w = W.words(_lines(spark, tables_dir, ("ts",)), keep=("ts",))
    return W.approx_distinct_per_window(w, "word").withColumnRenamed("approx", "approx_words")


def approx_word_frequencies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count-min estimate of every word's frequency (never below the true count)."""
    return W.count_min_frequencies(W.words(_lines(spark, tables_dir)))


# ---------------------------------------------------------------- payer sketches

def approx_distinct_payers_per_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """HyperLogLog estimate of distinct payer keys per hour."""
    k = message_keys(read_table(spark, tables_dir, "transfer_msgs"))
    return W.approx_distinct_per_window(k, "src_key").withColumnRenamed("approx", "approx_payers")


def approx_heavy_payers(spark: SparkSession, tables_dir: str, share: float = 0.01) -> DataFrame:
    """Payer keys sending at least ``share`` of all messages with two or more fields.

    Counts are exact per payer (a combining aggregate); the report threshold sits
    between ``share / 2`` and ``share`` so that borderline payers are still found.
    """
    k = message_keys(read_table(spark, tables_dir, "transfer_msgs")).distinct()
    per = k.groupBy(F.col("src_key").alias("payer_key")).agg(F.count("*").alias("n"))
    total = per.select(F.sum("n")).scalar()
    return (per.select("payer_key", (F.col("n") / total).cast("double").alias("approx_share"))
            .where(F.col("approx_share") >= share * 0.75))


def approx_amount_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile amount per topic."""
    m = (message_text(read_table(spark, tables_dir, "transfer_msgs"))
         .select(*MESSAGE_KEY, fields("value", TRANSFER_SEP).alias("_p"))
         .where(F.size("_p") >= 3)
         .select(*MESSAGE_KEY, parse_amount(field("_p", 3)).cast("double").alias("amount"))
         .where(F.col("amount").isNotNull())
         .distinct())
    qs = [0.5, 0.9, 0.99]
    pct = m.groupBy("topic").agg(F.percentile_approx("amount", qs, 20000).alias("_a"))
    return pct.select("topic", F.inline(F.arrays_zip(
        F.array(*[F.lit(q) for q in qs]).alias("q"), F.col("_a").alias("amount"))))

