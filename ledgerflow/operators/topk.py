"""Top-k rows per group without sorting a whole hot group in one task.

A window partitioned by the group alone puts every row of a large group in one
task. Here rows are first ranked inside ``(group, bucket)`` slices, where the
bucket is a hash of the row's tie-break columns; each slice keeps at most ``k``
rows, and the final ranking sees at most ``k * buckets`` candidates per group.
The result is exact: every row of the true top ``k`` is in the top ``k`` of its slice.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window


def top_k_per_group(df: DataFrame, group: Sequence[str], order: Sequence[Column],
                    k: int, rank_col: str = "rank", buckets: int = 256,
                    bucket_by: Sequence[str] = ()) -> DataFrame:
    """Rows ranked 1..k within each group by ``order`` (which must break all ties)."""
    group = list(group)
    cols = list(bucket_by) or [c for c in df.columns if c not in group]
    sliced = df.withColumn("_slice", F.pmod(F.xxhash64(*cols), F.lit(buckets)))
    first = Window.partitionBy(*group, "_slice").orderBy(*order)
    cand = sliced.withColumn("_r", F.row_number().over(first)).where(F.col("_r") <= k)
    final = Window.partitionBy(*group).orderBy(*order)
    return (cand.withColumn(rank_col, F.row_number().over(final).cast("int"))
            .where(F.col(rank_col) <= k).drop("_slice", "_r"))
