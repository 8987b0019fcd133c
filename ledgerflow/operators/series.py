"""Moving averages over ordered message series, computed in bounded blocks.

After every message of a series, the mean of the last ``n`` valid readings (fewer
while the buffer fills) is reported, truncated toward zero. An invalid message
takes no slot and repeats the previous mean; messages before the first valid one
get no row.

A window partitioned by the series alone would put a whole topic partition (or,
for one global series, every message) in one task. Instead:

1. The series is cut into ordered blocks: fixed offset ranges when the order is the
   offset, otherwise the ranges of a range repartition on the ordering columns.
2. A per-block count of valid readings (one row per block) gives each block's
   number of earlier valid readings; with a window inside the block this yields
   ``c``, the number of valid readings up to each message.
3. Each block also receives copies of the ``n`` valid readings just before it. A
   frame over the values ``c - n + 1`` to ``c`` then holds the last ``n`` valid readings of
   every message, valid or not.

Blocks are dealt over a fixed number of tasks. Readings compress so well that tasks merged
by their shuffled bytes would hold many times more rows than fit their memory.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

BLOCK = 1 << 16


def moving_average(df: DataFrame, n: int, series: Sequence[str], order: Sequence[str],
                   value: str = "reading", by_offset: bool = False, block: int = BLOCK,
                   blocks: int | None = None) -> DataFrame:
    """``*series, *order, mean`` for every message from the first valid one of its series.

    ``value`` is null for invalid messages. ``order`` must be unique within a series.
    With ``by_offset=True`` the order is a single contiguous offset column and blocks
    are offset ranges of ``block``; otherwise the rows are range-partitioned into
    ``blocks`` ordered ranges (default: the shuffle partition count).
    """
    if n < 1:
        raise ValueError("n must be at least 1")
    series, order = list(series), list(order)
    parts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    if by_offset:
        m = df.withColumn("_blk", F.floor(F.col(order[0]) / block))
    else:
        m = df.repartitionByRange(blocks or parts, *series, *order).withColumn("_blk", F.spark_partition_id())
    m = m.repartition(parts, *series, "_blk")
    valid = F.col(value).isNotNull().cast("bigint")
    # 2. valid readings before each block, from a table with one row per block
    per_block = m.groupBy(*series, "_blk").agg(F.sum(valid).alias("_nb"))
    earlier = Window.partitionBy(*series).orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1)
    base = per_block.select(*series, "_blk", "_nb",
                            F.coalesce(F.sum("_nb").over(earlier), F.lit(0)).alias("_base"))
    inside = Window.partitionBy(*series, "_blk").orderBy(*order) \
        .rowsBetween(Window.unboundedPreceding, 0)
    counted = (m.join(base, [*series, "_blk"])
               .withColumn("_c", F.col("_base") + F.sum(valid).over(inside))
               .where(F.col("_c") > 0))
    rows = counted.select(*series, "_blk", *order, value, "_c", F.lit(False).alias("_copy"))
    # 3. the last n valid readings of every block, copied to the blocks that start after them
    last = (counted.where(F.col(value).isNotNull() & (F.col("_c") > F.col("_base") + F.col("_nb") - n))
            .select(*series, *order, value, "_c"))
    needed = base.where(F.col("_base") > 0).select(
        *series, "_blk", F.explode(F.sequence(F.greatest(F.col("_base") - (n - 1), F.lit(1)), "_base")).alias("_c"))
    rows = rows.unionByName(needed.join(last, [*series, "_c"]).withColumn("_copy", F.lit(True)))
    frame = Window.partitionBy(*series, "_blk").orderBy("_c").rangeBetween(-(n - 1), 0)
    return (rows.repartition(parts, *series, "_blk")
            .withColumn("_s", F.sum(value).over(frame).cast("bigint"))
            .withColumn("_k", F.count(value).over(frame))
            .where(~F.col("_copy"))
            .select(*series, *order, F.expr("_s div _k").alias("mean")))


def running_total(df: DataFrame, order: str, value: str, out: str, block: int = 1 << 16) -> DataFrame:
    """Add ``out``, the running sum of ``value`` in ``order`` (a unique integer key).

    Rows are cut into blocks of ``block`` consecutive keys: one table row per block gives
    each block's total before it, and a window inside each block adds the rest, so no
    task holds more than one block.
    """
    m = df.withColumn("_blk", F.floor(F.col(order) / block))
    per_block = m.groupBy("_blk").agg(F.sum(value).alias("_t"))
    earlier = Window.orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1)
    carry = per_block.select("_blk", F.coalesce(F.sum("_t").over(earlier), F.lit(0)).alias("_carry"))
    inside = Window.partitionBy("_blk").orderBy(order).rowsBetween(Window.unboundedPreceding, 0)
    return (m.join(carry, "_blk")
            .withColumn(out, (F.col("_carry") + F.sum(value).over(inside)).cast("bigint"))
            .drop("_blk", "_carry"))
