"""As-of join: the version of a record that held when an event happened."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def asof_join(events: DataFrame, versions: DataFrame, key: str, time: str, block_seconds: int = 3600) -> DataFrame:
    """``events`` with the columns of the latest version of their ``key`` not after their ``time``.

    Both tables have ``key`` and ``time`` columns; a pair of them stands for one version at most.
    Events without an earlier version, or with a null key or time, get nulls.

    Time is cut into blocks. Each block in which a key has events starts from the version carried
    over from before, so versions become short periods that join on key and block. An event reads
    only the versions of its own block, and the events of a busy key are spread over its blocks and,
    inside one, may be split between tasks.
    """
    values = [c for c in versions.columns if c not in (key, time)]
    start = F.floor(F.unix_micros(F.col(time)) / (block_seconds * 1_000_000))
    dated = versions.where(F.col(key).isNotNull() & F.col(time).isNotNull()).select(
        key, start.alias("_block"), F.col(time).alias("_from"), F.struct(F.lit(True).alias("_known"), *values).alias("_version"))
    opened = events.where(F.col(key).isNotNull() & F.col(time).isNotNull()).select(key, start.alias("_block")).distinct()
    needed = opened.join(versions.select(key).distinct(), key, "left_semi").select(
        key, "_block", F.lit(None).cast("timestamp").alias("_from"), F.lit(None).alias("_version"))
    by_key = Window.partitionBy(key).orderBy("_block", F.col("_from").asc_nulls_first())
    filled = dated.unionByName(needed).withColumn("_version", F.last("_version", ignorenulls=True).over(by_key))
    in_block = Window.partitionBy(key, "_block").orderBy(F.col("_from").asc_nulls_first())
    periods = filled.withColumn("_until", F.lead("_from").over(in_block)).where("_version is not null")
    joined = events.withColumn("_block", start).alias("e").join(
        periods.alias("p"),
        (F.col(f"e.{key}") == F.col(f"p.{key}")) & (F.col("e._block") == F.col("p._block"))
        & (F.col("_from").isNull() | (F.col("_from") <= F.col(f"e.{time}")))
        & (F.col("_until").isNull() | (F.col(f"e.{time}") < F.col("_until"))), "left")
    return joined.select(*[F.col(f"e.{c}") for c in events.columns], *[F.col(f"_version.{c}").alias(c) for c in values])
