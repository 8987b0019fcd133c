"""All triangles of a graph, found in parts that each hold a bounded number of edges.

Joining edges to paths of two and looking up their third edge moves every path, and there are
far more of those than edges. Here vertices get one of ``k`` colours. A part belongs to three
colours and holds the edges between them, so a triangle lies whole in the part of its vertices'
colours, and each edge moves ``k`` times however many paths run through it.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Edges that a part holds on average, and paths looked at together.
PART_EDGES = 1 << 21
PATHS = 1 << 21
#: With four colours there are 20 parts, so small graphs keep several tasks busy too.
LEAST_COLOURS = 4

SCHEMA = "a long, b long, c long, ab long, bc long, ca long, ac long, cb long, ba long"


def links(edges: DataFrame) -> DataFrame:
    """Each pair of joined vertices once: ``u < v``, with its edges from u to v and ``back``."""
    n = F.col("n") if "n" in edges.columns else F.lit(1).cast("bigint")
    up = F.col("src") < F.col("dst")
    return (edges.where(F.col("src") != F.col("dst"))
            .groupBy(F.least("src", "dst").alias("u"), F.greatest("src", "dst").alias("v"))
            .agg(F.sum(F.when(up, n).otherwise(0)).alias("there"), F.sum(F.when(~up, n).otherwise(0)).alias("back")))


def closed_paths(u: np.ndarray, v: np.ndarray) -> Iterator[np.ndarray]:
    """Positions of the three edges of every triangle among the distinct edges ``u, v``.

    Edges point from the vertex with fewer edges to the one with more. Then no vertex has more than
    about ``sqrt(2m)`` outgoing ones, and pairs of these are looked up.
    """
    ids, ends = np.unique(np.concatenate([u, v]), return_inverse=True)
    rank = np.empty(len(ids), np.int64)
    rank[np.argsort(np.bincount(ends), kind="stable")] = np.arange(len(ids))
    one, other = rank[ends[:len(u)]], rank[ends[len(u):]]
    low, high = np.minimum(one, other), np.maximum(one, other)
    order = np.lexsort((high, low))
    low, high = low[order], high[order]
    known = low * len(ids) + high
    later = np.searchsorted(low, low, side="right") - np.arange(len(low)) - 1
    total = np.r_[0, np.cumsum(later)]
    at = 0
    while at < len(low):
        end = max(at + 1, int(np.searchsorted(total, total[at] + PATHS, side="right")) - 1)
        first = np.repeat(np.arange(at, end), later[at:end])
        second = first + 1 + np.arange(len(first)) - (total[first] - total[at])
        wanted = high[first] * len(ids) + high[second]
        third = np.minimum(np.searchsorted(known, wanted), len(known) - 1)
        hit = known[third] == wanted
        yield order[np.stack([first[hit], second[hit], third[hit]])]
        at = end


def _in_part(key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    part = pa.Table.from_batches(list(batches))
    u, v, there, back, same = (part[c].to_numpy() for c in ("u", "v", "there", "back", "same"))
    one_colour = key[0].as_py() == key[2].as_py()
    for found in closed_paths(u, v):
        if not one_colour:      # triangles of a single colour belong to that colour's own part
            found = found[:, ~same[found].all(axis=0)]
        row = np.arange(found.shape[1])
        ab, bc = found[v[found].argmin(axis=0), row], found[u[found].argmax(axis=0), row]
        ac = found.sum(axis=0) - ab - bc
        yield pa.RecordBatch.from_arrays(
            [pa.array(x) for x in (u[ab], v[ab], v[bc], there[ab], there[bc], back[ac], there[ac], back[bc], back[ab])],
            names=["a", "b", "c", "ab", "bc", "ca", "ac", "cb", "ba"])


def triangles(joined: DataFrame, part_edges: int = PART_EDGES) -> DataFrame:
    """``a < b < c`` of every triangle among stored ``links``, once, with the edges each way on its sides."""
    k = max(LEAST_COLOURS, math.ceil(math.sqrt(6 * joined.count() / part_edges)))
    colour = {c: F.pmod(F.xxhash64(c), F.lit(k)).cast("int") for c in ("u", "v")}
    dealt = (joined.select("*", colour["u"].alias("x"), colour["v"].alias("y"), F.explode(F.sequence(F.lit(0), F.lit(k - 1))).alias("z"))
             .select("u", "v", "there", "back", (F.col("x") == F.col("y")).alias("same"),
                     F.least("x", "y", "z").alias("i"), F.expr("x + y + z - least(x, y, z) - greatest(x, y, z)").alias("j"),
                     F.greatest("x", "y", "z").alias("k")))
    return dealt.groupBy("i", "j", "k").applyInArrow(_in_part, SCHEMA)
