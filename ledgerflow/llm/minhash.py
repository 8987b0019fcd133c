"""Near-duplicate groups by circulant MinHash.

One permutation scatters the shingles over a circle of 2**32 places; a second one, shifted by one
place for each coordinate, ranks them. The smallest ranks are the signature. Sets that agree on a
whole band of coordinates meet in a bucket and are compared in full.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import scratch_path
from .linking import link_groups, set_number, text_sets

#: 45 bands of 5: two sets of similarity 0.8 share none in 2 of 100 million cases.
BANDS, ROWS = 45, 5


def signatures(sets: list[np.ndarray]) -> np.ndarray:
    """One row of ``BANDS * ROWS`` coordinates for each set; none may be empty."""
    ends = np.cumsum([len(s) for s in sets])
    out = np.empty((BANDS * ROWS, len(sets)), np.uint32)
    at = 0
    while at < len(sets):
        begin = ends[at] - len(sets[at])
        to = max(at + 1, int(np.searchsorted(ends, begin + 16_000, "right")))
        place = (np.concatenate(sets[at:to]) >> np.uint64(32)).astype(np.uint32)
        first = ends[at:to] - [len(s) for s in sets[at:to]] - begin
        for shift in range(len(out)):
            rank = place - np.uint32(shift)
            rank ^= rank >> np.uint32(16)
            rank *= np.uint32(0x85EBCA6B)
            rank ^= rank >> np.uint32(13)
            rank *= np.uint32(0xC2B2AE35)
            out[shift, at:to] = np.minimum.reduceat(rank, first)
        at = to
    return out.T


def band_keys(signature: np.ndarray) -> np.ndarray:
    """One 64-bit bucket number for each band of each signature."""
    parts = signature.reshape(len(signature), BANDS, ROWS).astype(np.uint64)
    key = np.broadcast_to(np.arange(1, BANDS + 1, dtype=np.uint64), parts.shape[:2]).copy()
    for i in range(ROWS):
        key = (key ^ parts[:, :, i]) * np.uint64(0x9E3779B97F4A7C15)
        key ^= key >> np.uint64(29)
    return key.view(np.int64)


def _sign(n: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, sets in text_sets(batches, n):
            full = [s for s in sets if len(s)]
            keys = band_keys(signatures(full)).ravel() if full else np.empty(0, np.int64)
            ends = np.r_[0, np.cumsum([BANDS * (len(s) > 0) for s in sets])].astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [ids, pa.array([set_number(s) for s in sets], pa.int64()), pa.array([len(s) for s in sets], pa.int64()),
                 pa.ListArray.from_arrays(pa.array(ends), pa.array(keys))], names=["doc_id", "set_id", "n", "buckets"])
    return run


def group_near_duplicates(docs: DataFrame, n: int = 5, percent: int = 80) -> DataFrame:
    """``doc_id, n_shingles, component_id, kept`` for every row of ``docs`` (``doc_id, text``).

    Rows link when the Jaccard similarity of their ``n``-word shingle sets is at least
    ``percent`` / 100 (80 or more); ``component_id`` is the smallest ``doc_id`` reachable by links
    and ``kept`` marks the row that has it. Texts without words link with nothing. Repeated rows
    stay and share a component. A row without ``doc_id`` takes no part: its ``component_id`` is
    null and it is kept.
    """
    if percent < 80:
        raise ValueError("bands are set for similarities of 0.8 and more")
    spark = docs.sparkSession
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    path = scratch_path(spark, "minhash")
    docs.mapInArrow(_sign(n), "doc_id long, set_id long, n long, buckets array<long>").write.parquet(path)
    signed = spark.read.parquet(path)
    entries = (signed.where("n > 0 and doc_id is not null").dropDuplicates(["set_id"])
               .select("set_id", F.explode("buckets").alias("bucket")))
    return link_groups(docs, signed, entries, n, percent).withColumn(
        "kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)))
