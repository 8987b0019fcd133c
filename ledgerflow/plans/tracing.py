"""Investigation jobs: money trails, transfers of blocked accounts, and account balances."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.asof import asof_join
from ..operators.parse import ingest_transfers, message_text, transfer_messages
from ..operators.totals import ascii_lower
from ..operators.trails import earliest_arrivals
from ..sources import read_table
from ..sources.messages import MESSAGE_KEY


def timed_transfers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``topic, partition, offset, ts, src_key, dst_key`` of every transfer; amounts are not read."""
    lines = message_text(read_table(spark, tables_dir, "transfer_msgs"))
    return ingest_transfers(lines, amount_needed=False).select(*MESSAGE_KEY, "ts", "src_key", "dst_key").distinct()


def flagged_accounts(flags: DataFrame) -> DataFrame:
    """``account_key`` of accounts whose latest review confirmed misuse."""
    latest = flags.groupBy("account_key").agg(F.max(F.struct("reviewed_at", "flagged")).alias("last"))
    return latest.where("last.flagged = 1").select("account_key")


def flagged_money_trail(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accounts that money from flagged accounts could have reached, when first, and from whom."""
    sources = flagged_accounts(read_table(spark, tables_dir, "account_flags")).select(F.col("account_key").alias("id"))
    edges = timed_transfers(spark, tables_dir).select(
        F.col("src_key").alias("src"), F.col("dst_key").alias("dst"), F.col("ts").alias("at"))
    return earliest_arrivals(edges, sources).select(
        F.col("id").alias("account_key"), F.col("at").alias("reached_at"), F.col("via").alias("from_key"))


def blocked_account_transfers(spark: SparkSession, tables_dir: str,
                              blocked: tuple[str, ...] = ("closed", "frozen")) -> DataFrame:
    """Transfers whose payer or payee was ``blocked`` in the directory as it stood at that time.

    Only transfers of accounts that were blocked at some time go through the as-of joins.
    """
    versions = (read_table(spark, tables_dir, "account_directory")
                .groupBy(ascii_lower(F.col("account_key")).alias("key"), F.col("updated_at").alias("ts"))
                .agg(F.max("status").alias("status")))
    ever = versions.where(F.col("status").isin(*blocked)).select("key").distinct()
    rows = timed_transfers(spark, tables_dir)
    for side in ("src_key", "dst_key"):
        marked = ever.select(F.col("key").alias(f"{side}_low"), F.lit(True).alias(f"{side}_ever"))
        rows = rows.withColumn(f"{side}_low", ascii_lower(F.col(side))).join(marked, f"{side}_low", "left")
    rows = rows.where("src_key_ever or dst_key_ever")
    for side, status in (("src_key", "payer_status"), ("dst_key", "payee_status")):
        rows = asof_join(rows.withColumnRenamed(f"{side}_low", "key"), versions, "key", "ts").drop("key") \
            .withColumnRenamed("status", status)
    return (rows.where(F.col("payer_status").isin(*blocked) | F.col("payee_status").isin(*blocked))
            .select(*MESSAGE_KEY, "ts", F.col("src_key").alias("payer_key"), F.col("dst_key").alias("payee_key"),
                    "payer_status", "payee_status"))


def account_flow_balance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per account of the ledger or the directory: transfers and money in and out, and the balance."""
    moves = transfer_messages(read_table(spark, tables_dir, "transfer_msgs"))
    one, none = F.lit(1).cast("long"), F.lit(0).cast("long")
    zero = F.lit(0).cast("decimal(18,2)")
    ends = moves.select(F.inline(F.array(
        F.struct(F.col("src_key").alias("key"), none.alias("n_in"), one.alias("n_out"), zero.alias("got"), F.col("amount").alias("paid")),
        F.struct(F.col("dst_key").alias("key"), one.alias("n_in"), none.alias("n_out"), F.col("amount").alias("got"), zero.alias("paid")))))
    ledger = ends.groupBy(ascii_lower(F.col("key")).alias("account_key")).agg(
        F.sum("n_in").alias("transfers_in"), F.sum("n_out").alias("transfers_out"),
        F.sum("got").alias("amount_in"), F.sum("paid").alias("amount_out"), F.lit(True).alias("moved"))
    listed = (read_table(spark, tables_dir, "account_directory")
              .select(ascii_lower(F.col("account_key")).alias("account_key")).distinct().withColumn("listed", F.lit(True)))
    found = F.when(F.col("listed").isNull(), "ledger").when(F.col("moved").isNull(), "directory").otherwise("both")
    return (ledger.join(listed, "account_key", "full").withColumn("found_in", found)
            .na.fill(0, ["transfers_in", "transfers_out", "amount_in", "amount_out"])
            .select("account_key", "found_in", "transfers_in", "transfers_out",
                    *[F.col(c).cast("decimal(28,2)").alias(c) for c in ("amount_in", "amount_out")],
                    (F.col("amount_in") - F.col("amount_out")).cast("decimal(28,2)").alias("balance")))
