"""Trails through timed edges: where something that starts at some vertices can arrive, and when."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import cut_lineage, keep_by

MAX_ROUNDS = 100_000
START = -(1 << 63)


def earliest_arrivals(edges: DataFrame, sources: DataFrame) -> DataFrame:
    """``id, at, via``: first arrival at every vertex that a trail from ``sources`` reaches.

    ``edges`` are ``src, dst, at``; ``sources`` has ``id``. A trail may leave a source at any time
    and every other vertex only strictly after it got there. Leaving earlier never loses a way, so
    the earliest arrival is all that each vertex keeps. ``via`` is the smallest ``src`` whose edge
    arrives at that time. Sources have no row; null ends and times lead nowhere.

    Each round follows only the edges of vertices whose arrival has improved; the edges stay
    where they are, partitioned by ``src``. Parallel edges of
    equal time are followed once, so a busy vertex adds one partial row per neighbour and task.
    """
    timed = cut_lineage(edges.where("src is not null and dst is not null and at is not null")
                        .select("src", "dst", F.unix_micros("at").alias("time")).distinct())
    leaving = keep_by(timed, "src")
    start = sources.where("id is not null").select("id").distinct()
    known = cut_lineage(start.select("id", F.lit(START).alias("best"), F.lit(True).alias("better")))
    for _ in range(MAX_ROUNDS):
        moved = known.where("better").select(F.col("id").alias("src"), "best")
        if moved.isEmpty():
            break
        found = (leaving.join(moved, "src").where(F.col("time") > F.col("best"))
                 .groupBy(F.col("dst").alias("id")).agg(F.min("time").alias("new")))
        known = cut_lineage(known.drop("better").join(found, "id", "full").select(
            "id", F.least("best", "new").alias("best"),
            F.coalesce(F.col("new") < F.col("best"), F.col("best").isNull()).alias("better")))
    else:
        raise RuntimeError("earliest arrivals did not settle")
    leaving.unpersist()
    reached = known.where(F.col("best") != START).select(F.col("id").alias("dst"), F.col("best").alias("time"))
    left = known.select(F.col("id").alias("src"), F.col("best").alias("since"))
    last = timed.join(reached, ["dst", "time"]).join(left, "src").where(F.col("time") > F.col("since"))
    return (last.groupBy(F.col("dst").alias("id"), "time").agg(F.min("src").alias("via"))
            .select("id", F.timestamp_micros("time").alias("at"), "via"))
