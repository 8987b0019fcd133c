"""Keyed totals over transfers: running sums, per-payer statistics, pair flows.

All of these are hash aggregates with map-side combining, so a payer holding a
large share of all transfers adds one partial row per task to the shuffle. Where
per-row results need a group statistic (z-scores), the statistic is aggregated
and joined back instead of computed by a window over the whole group.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ..functions.ids import vertex_id
from .topk import top_k_per_group


def running_sum(df: DataFrame, key: str | Column, value: str | Column,
                out: str = "total") -> DataFrame:
    """One all-time sum per key; ``value=F.lit(1)`` gives a count."""
    k = F.col(key) if isinstance(key, str) else key
    v = F.col(value) if isinstance(value, str) else value
    return df.groupBy(k).agg(F.sum(v).alias(out))


def running_totals(transfers: DataFrame) -> DataFrame:
    """Per payer id: exact sums of amount and transfer count (``id, total_amount, total_weight``)."""
    return by_payer_id(transfers, [
        F.sum("amount").alias("total_amount"),
        F.sum(F.col("weight").cast("bigint")).alias("total_weight")])


def by_payer_id(transfers: DataFrame, aggs: list[Column], key: str = "src_key") -> DataFrame:
    """Aggregate per payer key, hash the distinct keys, then merge colliding keys by id.

    Each aggregate must be re-aggregable by ``sum`` (sums and counts).
    """
    per_key = transfers.groupBy(F.col(key).alias("_k")).agg(*aggs)
    names = per_key.columns[1:]
    return (per_key.withColumn("id", vertex_id("_k"))
            .groupBy("id").agg(*[F.sum(n).alias(n) for n in names]))


def payer_totals(transfers: DataFrame) -> DataFrame:
    """Per payer key: ``total_amount, total_weight, transfers``."""
    return transfers.groupBy(F.col("src_key").alias("payer_key")).agg(
        F.sum("amount").alias("total_amount"),
        F.sum(F.col("weight").cast("bigint")).alias("total_weight"),
        F.count("*").alias("transfers"))


def top_payers(transfers: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` payer keys with the largest total amount (ties: key ascending)."""
    totals = payer_totals(transfers)
    top = totals.orderBy(F.col("total_amount").desc(), F.col("payer_key")).limit(n)
    # At most n rows remain, so one ordered window over them is cheap.
    rank = F.row_number().over(Window.orderBy(F.col("total_amount").desc(), F.col("payer_key")))
    return top.select(rank.cast("int").alias("rank"), "payer_key", "total_amount", "transfers")


def pair_flows(transfers: DataFrame) -> DataFrame:
    """Per ordered (payer, payee) key pair: transfers, summed amount and count."""
    return transfers.groupBy(F.col("src_key").alias("payer_key"), F.col("dst_key").alias("payee_key")).agg(
        F.count("*").alias("transfers"), F.sum("amount").alias("amount"),
        F.sum(F.col("weight").cast("bigint")).alias("weight"))


def top_counterparties(transfers: DataFrame, k: int = 3) -> DataFrame:
    """For each payer, the ``k`` payees with the most money received from it."""
    pairs = transfers.groupBy(F.col("src_key").alias("payer_key"), F.col("dst_key").alias("payee_key")) \
        .agg(F.sum("amount").alias("amount"))
    ranked = top_k_per_group(pairs, ["payer_key"],
                             [F.col("amount").desc(), F.col("payee_key")], k,
                             bucket_by=["payee_key"])
    return ranked.select("payer_key", "rank", "payee_key", "amount")


def self_transfers(transfers: DataFrame) -> DataFrame:
    """Accounts paying themselves: count, amount, first and last message time."""
    return (transfers.where(F.col("src_key") == F.col("dst_key"))
            .groupBy(F.col("src_key").alias("account_key"))
            .agg(F.count("*").alias("transfers"), F.sum("amount").alias("amount"),
                 F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts")))


def daily_flows(transfers: DataFrame) -> DataFrame:
    """Per account and UTC day: sent, received, and the running net position.

    The running sum is a window per account over its days, so a partition holds
    one row per active day of one account.
    """
    day = F.date_from_unix_date(F.floor(F.unix_micros("ts") / 86_400_000_000).cast("int"))
    zero = F.lit(0).cast("decimal(18,2)")
    legs = transfers.select(day.alias("day"), F.inline(F.array(
        F.struct(F.col("src_key").alias("account_key"), F.col("amount").alias("s"), zero.alias("r")),
        F.struct(F.col("dst_key").alias("account_key"), zero.alias("s"), F.col("amount").alias("r")))))
    per_day = legs.groupBy("account_key", "day").agg(
        F.sum("s").alias("sent"), F.sum("r").alias("received"))
    w = Window.partitionBy("account_key").orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    return per_day.withColumn("net_to_date",
                              F.sum(F.col("received") - F.col("sent")).over(w).cast("decimal(28,2)"))


def payer_amount_stats(transfers: DataFrame) -> DataFrame:
    """Per payer key: count, min, max, mean and sample standard deviation of amounts."""
    return transfers.groupBy(F.col("src_key").alias("payer_key")).agg(
        F.count("*").alias("transfers"), F.min("amount").alias("min_amount"),
        F.max("amount").alias("max_amount"),
        (F.sum("amount").cast("double") / F.count("*")).alias("mean_amount"),
        F.stddev_samp(F.col("amount").cast("double")).alias("stddev_amount"))


def amount_zscores(transfers: DataFrame) -> DataFrame:
    """Each transfer's distance from its payer's mean amount, in population deviations.

    Payer statistics are aggregated first and joined back; a skewed payer is split
    by adaptive skew-join handling rather than sorted in one window task.
    """
    stats = transfers.groupBy("src_key").agg(
        (F.sum("amount").cast("double") / F.count("*")).alias("_mean"),
        F.stddev_pop(F.col("amount").cast("double")).alias("_dev"))
    z = F.when(F.col("_dev") != 0, (F.col("amount").cast("double") - F.col("_mean")) / F.col("_dev"))
    return (transfers.join(stats, "src_key")
            .select("topic", "partition", "offset", F.col("src_key").alias("payer_key"),
                    "amount", z.alias("z")))


def payer_windows(transfers: DataFrame, length_min: int = 60, slide_min: int = 10) -> DataFrame:
    """Transfers and amount per payer over sliding windows ``[end - length, end)``.

    Rows are first combined per slide-wide pane; each pane then feeds the
    ``length / slide`` windows covering it, so the expansion is per pane, not per row.
    """
    if length_min % slide_min:
        raise ValueError("window length must be a multiple of the slide")
    slide = slide_min * 60_000_000
    panes_per_window = length_min // slide_min
    panes = transfers.groupBy(
        "src_key", (F.floor(F.unix_micros("ts") / slide) * slide).alias("pane")).agg(
        F.count("*").alias("n"), F.sum("amount").alias("a"))
    ends = panes.select("src_key", "n", "a", F.explode(
        F.sequence(F.col("pane") + slide, F.col("pane") + panes_per_window * slide, F.lit(slide))).alias("end"))
    return ends.groupBy(F.col("src_key").alias("payer_key"), "end").agg(
        F.sum("n").alias("transfers"), F.sum("a").cast("decimal(28,2)").alias("amount")) \
        .select("payer_key", F.timestamp_micros("end").alias("window_end"), "transfers", "amount")


def hourly_payer_totals(transfers: DataFrame) -> DataFrame:
    """Transfers and amount per payer key and UTC hour of message time."""
    w = F.window("ts", "1 hour")
    return transfers.groupBy(F.col("src_key").alias("payer_key"), w.alias("w")).agg(
        F.count("*").alias("transfers"), F.sum("amount").alias("amount")) \
        .select("payer_key", F.col("w.start").alias("window_start"), "transfers", "amount")


# ---------------------------------------------------------------- directory

ASCII_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
ASCII_LOWER = "abcdefghijklmnopqrstuvwxyz"


def ascii_lower(c: Column) -> Column:
    return F.translate(c, ASCII_UPPER, ASCII_LOWER)


def latest_accounts(directory: DataFrame) -> DataFrame:
    """One current row per account of a directory export.

    Keys are compared ASCII lower-cased and trimmed of spaces; the version with the
    latest ``updated_at`` wins, with its nulls kept; ``versions`` counts distinct
    (key, updated_at) pairs.
    """
    d = directory.select(ascii_lower(F.trim("account_key")).alias("account_key"),
                         "holder", "opened", "status", "updated_at")
    return (d.groupBy("account_key")
            .agg(F.max(F.struct("updated_at", "holder", "opened", "status")).alias("_w"),
                 F.count_distinct("updated_at").alias("versions"))
            .select("account_key", "_w.holder", "_w.opened", "_w.status", "_w.updated_at",
                    "versions"))


def upsert_latest(current: DataFrame, updates: DataFrame) -> DataFrame:
    """Merge new directory rows into a current-accounts table, keeping newer versions.

    ``current`` has the output columns of ``latest_accounts``. Versions counts add
    up; a version present on both sides counts once only if the caller passes only
    rows newer than the last merge.
    """
    fresh = latest_accounts(updates)
    both = current.unionByName(fresh)
    return (both.groupBy("account_key")
            .agg(F.max(F.struct("updated_at", "holder", "opened", "status")).alias("_w"),
                 F.sum("versions").alias("versions"))
            .select("account_key", "_w.holder", "_w.opened", "_w.status", "_w.updated_at",
                    "versions"))


def with_holder(totals: DataFrame, accounts: DataFrame) -> DataFrame:
    """Attach holder and status of the current directory row whose key equals the payer key."""
    a = accounts.select(F.col("account_key").alias("payer_key"), "holder", "status")
    return totals.join(a, "payer_key", "left")


def unknown_accounts(msgs: DataFrame, directory: DataFrame) -> DataFrame:
    """Messages naming a payer or payee key missing from the directory (ASCII case-insensitive)."""
    known = directory.select(ascii_lower(F.col("account_key")).alias("_k")).distinct()
    kp = known.select(F.col("_k").alias("_pk"), F.lit(True).alias("_p_ok"))
    kq = known.select(F.col("_k").alias("_qk"), F.lit(True).alias("_q_ok"))
    m = msgs.select("topic", "partition", "offset", F.col("src_key").alias("payer_key"),
                    F.col("dst_key").alias("payee_key"))
    j = (m.join(kp, ascii_lower(F.col("payer_key")) == F.col("_pk"), "left")
          .join(kq, ascii_lower(F.col("payee_key")) == F.col("_qk"), "left"))
    p_bad, q_bad = F.col("_p_ok").isNull(), F.col("_q_ok").isNull()
    unknown = (F.when(p_bad & q_bad, F.lit("both")).when(p_bad, F.lit("payer"))
               .when(q_bad, F.lit("payee")))
    return (j.withColumn("unknown", unknown).where(F.col("unknown").isNotNull())
            .select("topic", "partition", "offset", "payer_key", "payee_key", "unknown"))
