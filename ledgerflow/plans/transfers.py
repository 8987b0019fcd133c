"""Transfer jobs over a folder of tables: parsing, quarantine, keyed totals, directory checks.

Each job takes ``(spark, tables_dir)`` and returns a DataFrame. Transfers are the
distinct ``transfer_msgs`` messages whose line has four fields, a valid amount and a
valid count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.ids import vertex_id
from ..functions.numbers import parse_amount_double
from ..functions.text import TRANSFER_SEP, field, fields
from ..operators import totals as T
from ..operators.parse import (
    message_keys, message_text, quarantine_transfers, transfer_messages,
)
from ..sources import decode_messages, read_table
from ..sources.messages import MESSAGE_KEY


def _msgs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "transfer_msgs")


def transfers(spark: SparkSession, tables_dir: str, keep_ts: bool = False) -> DataFrame:
    """Typed transfers of distinct messages (optionally with the message time)."""
    return transfer_messages(_msgs(spark, tables_dir), keep_ts=keep_ts)


def decode_transfer_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One text row per distinct transfer message."""
    return decode_messages(_msgs(spark, tables_dir))


def parse_transfer_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed payer, payee, amount and count of every message that parses."""
    return transfers(spark, tables_dir)


def quarantine_transfer_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages that do not parse, with the first failed check: fields, amount, count."""
    q = quarantine_transfers(message_text(_msgs(spark, tables_dir)))
    return q.select(*MESSAGE_KEY, "value", "reason").distinct()


def running_transfer_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per payer id, the number of messages with four fields and a valid count."""
    e = transfer_messages(_msgs(spark, tables_dir), amount_needed=False)
    return T.by_payer_id(e, [F.count("*").alias("transfers")])


def running_amount_sums_double(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per payer id, the floating-point sum of valid amounts (lines of three fields or more)."""
    parts = fields("value", TRANSFER_SEP)
    m = (message_text(_msgs(spark, tables_dir))
         .select(*MESSAGE_KEY, parts.alias("_p"))
         .where(F.size("_p") >= 3)
         .select(*MESSAGE_KEY, field("_p", 1).alias("src_key"),
                 parse_amount_double(field("_p", 3)).alias("amount"))
         .where(F.col("amount").isNotNull())
         .distinct())
    per_key = m.groupBy("src_key").agg(F.sum("amount").alias("amount_sum"))
    return (per_key.withColumn("id", vertex_id("src_key"))
            .groupBy("id").agg(F.sum("amount_sum").alias("amount_sum")))


def running_transfer_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per payer id, exact all-time sums of amount and transfer count."""
    return T.running_totals(transfers(spark, tables_dir))


def top_payers_by_amount(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten payer keys with the largest total amount."""
    return T.top_payers(transfers(spark, tables_dir), 10)


def pair_flows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Transfers, amount and count sums per ordered payer-payee key pair."""
    return T.pair_flows(transfers(spark, tables_dir))


def self_transfer_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accounts that paid themselves: how often, how much, first and last time."""
    return T.self_transfers(transfers(spark, tables_dir, keep_ts=True))


def top_counterparties(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each payer, the three payees that received the most money from it."""
    return T.top_counterparties(transfers(spark, tables_dir), 3)


def daily_account_flows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per account and UTC day: sent, received and the running net position."""
    return T.daily_flows(transfers(spark, tables_dir, keep_ts=True))


def payer_amount_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per payer key: transfers and minimum, maximum, mean and spread of amounts."""
    return T.payer_amount_stats(transfers(spark, tables_dir))


def transfer_amount_zscores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each transfer's amount in standard deviations from its payer's mean."""
    return T.amount_zscores(transfers(spark, tables_dir))


def payer_sliding_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Transfers and amount per payer over one-hour windows sliding every ten minutes."""
    return T.payer_windows(transfers(spark, tables_dir, keep_ts=True), 60, 10)


def payer_hourly_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Transfers and amount per payer key and UTC hour."""
    return T.hourly_payer_totals(transfers(spark, tables_dir, keep_ts=True))


def publish_running_totals_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keyed message rows of each payer's running totals: key is the payer id, value
    the total amount with two decimals, U+0001, then the total count."""
    t = running_transfer_totals(spark, tables_dir)
    return t.select(F.col("id").cast("string").alias("key"),
                    F.concat(F.col("total_amount").cast("decimal(28,2)").cast("string"),
                             F.lit(TRANSFER_SEP), F.col("total_weight").cast("string")).alias("value"))


# ---------------------------------------------------------------- directory

def account_directory_latest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One current row per account of the directory export."""
    return T.latest_accounts(read_table(spark, tables_dir, "account_directory"))


def payer_totals_with_holder(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per payer key: totals with holder and status of the matching current directory row."""
    totals = T.payer_totals(transfers(spark, tables_dir))
    accounts = account_directory_latest(spark, tables_dir)
    return T.with_holder(totals, accounts).select(
        "payer_key", "holder", "status", "total_amount", "total_weight", "transfers")


def unknown_account_transfers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages naming a payer or payee missing from the directory."""
    msgs = message_keys(_msgs(spark, tables_dir)).distinct()
    return T.unknown_accounts(msgs, read_table(spark, tables_dir, "account_directory"))
