"""Exact top-k inner-product search over an impact-ordered index.

Each index block splits its components into segments by size of impact and handles the
largest impacts first, for all queries of a block at once. After each segment the norm of
what is left bounds every score from both sides. A vector is dropped only when its upper
bound is below the k-th best lower bound; the possible members are rescored with integers.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

ROWS_PER_BLOCK = 16_384
QUERIES_PER_BLOCK = 4_096
QUERIES_AT_ONCE = 128
#: Impact segments, as shares of a block's largest impact.
LEVELS = (0.5, 0.25, 0.125, 0.0)


def quantised(vector: Column, scale: int = 256) -> Column:
    """``floor(scale * x)`` of every component, or null when any component is null or not finite."""
    bad = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.when(vector.isNotNull() & ~bad, F.transform(vector, lambda x: F.floor(x.cast("double") * scale)))


def _matrix(column: pa.ChunkedArray, width: int) -> np.ndarray:
    """Vectors as rows of one matrix, shorter ones padded with zeros."""
    lists = column.combine_chunks()
    lists = lists.chunk(0) if isinstance(lists, pa.ChunkedArray) else lists
    sizes = lists.value_lengths().to_numpy(zero_copy_only=False).astype(np.int64)
    out = np.zeros((len(sizes), width), np.int64)
    row = np.repeat(np.arange(len(sizes)), sizes)
    at = np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    out[row, at] = lists.flatten().to_numpy(zero_copy_only=False)
    return out


def search_block(queries: np.ndarray, query_ids: np.ndarray, vectors: np.ndarray, ids: np.ndarray,
                 k: int) -> list[tuple[int, int, int]]:
    """The k best ``(query, vector, score)`` per query within one index block.

    ``vectors`` are sorted by id; a query never meets vectors of its own id.
    """
    size = np.abs(vectors)
    top = size.max(initial=0)
    edges = [int(top * level) for level in LEVELS]
    weights = queries.T.astype(np.float64)
    norms = np.sqrt((weights ** 2).sum(0))
    scores = np.zeros((len(vectors), len(queries)))
    own = ids[:, None] == query_ids[None, :]
    above = None
    for edge in edges:
        segment = (size > edge) if above is None else (size > edge) & (size <= above)
        scores += np.where(segment, vectors, 0).astype(np.float64) @ weights
        rest = np.sqrt((np.where(size <= edge, vectors, 0).astype(np.float64) ** 2).sum(1))
        slack = rest[:, None] * norms[None, :] * (1 + 1e-9) + np.abs(scores) * 1e-9 + 1e-6
        low = np.where(own, -np.inf, scores - slack)
        kth = np.partition(low, len(low) - k, axis=0)[len(low) - k] if len(low) > k else np.full(len(queries), -np.inf)
        possible = (scores + slack >= kth) & ~own
        above = edge
        if possible.sum() <= 8 * k * len(queries):
            break
    out = []
    for q in range(len(queries)):
        members = np.flatnonzero(possible[:, q])
        exact = vectors[members] @ queries[q]
        for i in np.lexsort((ids[members], -exact))[:k]:
            out.append((int(query_ids[q]), int(ids[members[i]]), int(exact[i])))
    return out


def top_k(vectors: DataFrame, queries: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` highest integer inner products per query: ``query_id, rank, vec_id, score``.

    Both inputs hold ``vec_id, embedding``; ties go to the smaller id and vectors with the
    query's own id are left out. Null ids, null vectors and vectors with null or non-finite
    components take no part; repeated rows count once; shorter vectors are padded with zeros.
    Both sides are dealt into blocks of bounded size; each pair of blocks is one task's work.
    """
    def ready(df: DataFrame) -> DataFrame:
        return (df.select(F.col("vec_id").cast("long").alias("id"), quantised(F.col("embedding")).alias("v"))
                .where("id is not null and v is not null").distinct())

    index, asked = ready(vectors), ready(queries)
    n_index, n_asked = vectors.count(), queries.count()
    blocks, query_blocks = n_index // ROWS_PER_BLOCK + 1, n_asked // QUERIES_PER_BLOCK + 1
    deal = lambda n: F.pmod(F.xxhash64("id", "v"), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    left = index.withColumn("b", deal(blocks)).withColumn("q", every(query_blocks))
    right = asked.withColumn("q", deal(query_blocks)).withColumn("b", every(blocks))

    def search(rows: pa.Table, wanted: pa.Table) -> pa.Table:
        found: list[tuple[int, int, int]] = []
        if len(rows) and len(wanted):
            rows = rows.sort_by("id")
            width = max(int(np.max(t["v"].combine_chunks().value_lengths().to_numpy(zero_copy_only=False)))
                        for t in (rows, wanted))
            matrix, ids = _matrix(rows["v"], width), rows["id"].to_numpy()
            asks, ask_ids = _matrix(wanted["v"], width), wanted["id"].to_numpy()
            for i in range(0, len(asks), QUERIES_AT_ONCE):
                found += search_block(asks[i:i + QUERIES_AT_ONCE], ask_ids[i:i + QUERIES_AT_ONCE], matrix, ids, k)
        return pa.table({n: pa.array([f[i] for f in found], pa.int64())
                         for i, n in enumerate(("query_id", "vec_id", "score"))})

    best = left.groupBy("b", "q").cogroup(right.groupBy("b", "q")).applyInArrow(
        search, "query_id long, vec_id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
