"""Groups of texts whose shingle sets are similar, from candidates that meet in buckets.

Every search for near duplicates brings sets together in its own way; what follows is the same. Each
set is first compared with the smallest one of its buckets, which settles most groups. Only sets that
then still stand in different groups are compared with each other, block by block.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..operators.algorithms import connected_components
from ..session import cut_lineage
from .memory import give_back

SLICE_CHARS = 2_000_000
#: Sets compared with each other at once; larger buckets are split into pairs of blocks.
BLOCK = 1024


class Numbers(dict):
    """Numbers its keys in the order in which they are first looked up."""

    def __missing__(self, key: bytes) -> int:
        self[key] = n = len(self)
        return n


def shingle_sets(texts: list[bytes | None], n: int) -> list[np.ndarray]:
    """Sorted distinct 64-bit hashes of the ``n``-word shingles of each text.

    A text of fewer words is one shingle; a text without words has none.
    """
    numbers = Numbers()
    split = [(t or b"").lower().split() for t in texts]
    ids = [np.fromiter(map(numbers.__getitem__, words), np.int64, len(words)) for words in split]
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, numbers), np.uint64, len(numbers))
    out = []
    for own in ids:
        h, size = hashes[own], min(n, len(own))
        key = np.full(len(own) - size + 1 if size else 0, size, np.uint64)
        for i in range(size):
            key = (key ^ h[i:i + len(key)]) * np.uint64(0x9E3779B97F4A7C15)
            key ^= key >> np.uint64(31)
        key.sort()
        out.append(key[np.r_[True, key[1:] != key[:-1]]] if size else key)
    return out


def set_number(tokens: np.ndarray) -> int:
    return xxhash.xxh3_64_intdigest(tokens) - (1 << 63)


def text_sets(batches: Iterator[pa.RecordBatch], n: int) -> Iterator[tuple[pa.Array, list[np.ndarray]]]:
    for batch in batches:
        texts = batch["text"].cast(pa.binary())
        at = chars = 0
        for i in range(len(batch)):
            chars += texts[i].as_buffer().size if texts[i].is_valid else 0
            if chars > SLICE_CHARS or i == len(batch) - 1:
                size = i + 1 - at
                yield batch["doc_id"].slice(at, size), shingle_sets(texts.slice(at, size).to_pylist(), n)
                at, chars = i + 1, 0
    give_back()


def _tokens(n: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, sets in text_sets(batches, n):
            yield pa.RecordBatch.from_arrays(
                [pa.array([set_number(s) for s in sets], pa.int64()), pa.array([s.tobytes() for s in sets], pa.binary())],
                names=["set_id", "tokens"])
    return run


def numbers(packed: pa.BinaryScalar) -> np.ndarray:
    return np.frombuffer(packed.as_buffer(), np.uint64)


def _similar(percent: int):
    """The pairs whose full sets are similar enough."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for a, b, c, d in zip(*(batch[side] for side in ("a", "b", "a_also", "b_also"))):
                if c.is_valid and not len(np.intersect1d(numbers(c), numbers(d))):
                    keep.append(False)
                    continue
                x, y = numbers(a), numbers(b)
                both = len(np.intersect1d(x, y, assume_unique=True))
                keep.append(100 * both >= percent * (len(x) + len(y) - both))
            yield batch.select(["set_id", "lead"]).filter(pa.array(keep, pa.bool_()))
    return run


def shared_sizes(sets: list[np.ndarray], some: np.ndarray) -> np.ndarray:
    """Intersection sizes of the sets numbered ``some`` (rows) with all other ``sets`` (columns)."""
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    _, token, times = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    column = np.where(times > 1, np.cumsum(times > 1) - 1, -1)[token]
    order = np.argsort(column, kind="stable")
    column, owner = column[order], owner[order]
    out = np.zeros((len(some), len(sets)), np.float32)
    for at in range(0, int(column[-1]) + 1, 4096):
        a, b = np.searchsorted(column, (at, at + 4096))
        table = np.zeros((len(sets), 4096), np.float32)
        table[owner[a:b], column[a:b] - at] = 1
        out += table[some] @ table.T
    return out


def _join_groups(percent: int):
    """Links between groups that meet in a block; one for each two groups it joins."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            links = []
            for lo, hi, rows in zip(batch["lo"].to_pylist(), batch["hi"].to_pylist(), batch["members"]):
                rows = rows.as_py()
                names, group = np.unique([r["label"] for r in rows], return_inverse=True)
                if len(names) < 2:
                    continue
                block = np.array([r["block"] for r in rows])
                sets = [np.frombuffer(r["tokens"], np.uint64) for r in rows]
                sizes = np.array([len(s) for s in sets])
                some = np.flatnonzero(group != np.bincount(group).argmax())
                apart = group[some, None] != group
                if lo != hi:
                    apart &= block[some, None] != block
                if rows[0]["also"] is not None:
                    apart &= shared_sizes([np.frombuffer(r["also"], np.uint64) for r in rows], some) > 0
                if not apart.any():
                    continue
                both = shared_sizes(sets, some)
                close = apart & (100 * both >= percent * (sizes[some, None] + sizes - both))
                joined = {}
                for i, j in np.unique(np.sort(np.stack([group[some][close.nonzero()[0]], group[close.nonzero()[1]]]), axis=0),
                                      axis=1).T.tolist():
                    a, b = i, j
                    while a in joined:
                        a = joined[a]
                    while b in joined:
                        b = joined[b]
                    if a != b:
                        joined[a] = b
                        links.append((int(names[i]), int(names[j])))
            yield pa.RecordBatch.from_arrays([pa.array([k[i] for k in links], pa.int64()) for i in (0, 1)], names=["src", "dst"])
    return run


def link_groups(docs: DataFrame, signed: DataFrame, entries: DataFrame, n: int, percent: int,
                also: DataFrame | None = None) -> DataFrame:
    """``doc_id, n_shingles, component_id`` for every row of ``signed`` (``doc_id, set_id, n``).

    ``docs`` (``doc_id, text``) gives the texts, ``entries`` (``set_id, bucket``) the sets that may
    be similar, each once in a bucket. ``also`` (``set_id, also``) lists numbers of which two sets
    must share one before they are compared in full.
    """
    full = signed.where("n > 0 and doc_id is not null")
    firsts = full.groupBy("set_id").agg(F.min("doc_id").alias("first"), F.min("n").alias("n"))
    leads = (entries.groupBy("bucket").agg(F.min("set_id").alias("lead"), F.max("set_id").alias("last"))
             .where("lead < last").select("bucket", "lead"))
    met = cut_lineage(entries.join(leads, "bucket"))
    chosen = met.select("set_id").distinct().join(firsts, "set_id").select(F.col("first").alias("doc_id")).distinct()
    tokens = (docs.join(chosen, "doc_id").mapInArrow(_tokens(n), "set_id long, tokens binary").dropDuplicates(["set_id"]))
    tokens = cut_lineage(tokens.withColumn("also", F.lit(None).cast("binary")) if also is None else tokens.join(also, "set_id"))
    sizes = firsts.select(F.col("set_id").alias("lead"), F.col("n").alias("lead_n"))
    links = cut_lineage(
        met.where("set_id != lead").select("set_id", "lead").distinct()
        .join(firsts, "set_id").join(sizes, "lead")
        .where(100 * F.least("n", "lead_n") >= percent * F.greatest("n", "lead_n")).select("set_id", "lead")
        .join(tokens.select("set_id", F.col("tokens").alias("a"), F.col("also").alias("a_also")), "set_id")
        .join(tokens.select(F.col("set_id").alias("lead"), F.col("tokens").alias("b"), F.col("also").alias("b_also")), "lead")
        .mapInArrow(_similar(percent), "set_id long, lead long"))
    nearest = links.groupBy("set_id").agg(F.min("lead").alias("label"))
    above = nearest.select(F.col("set_id").alias("label"), F.col("label").alias("above"))
    labels = cut_lineage(nearest.join(above, "label", "left").select("set_id", F.coalesce("above", "label").alias("label")))
    end = lambda side, name: labels.select(F.col("set_id").alias(side), F.col("label").alias(name))
    across = (links.join(end("set_id", "src"), "set_id").join(end("lead", "dst"), "lead", "left")
              .select("src", F.coalesce("dst", "lead").alias("dst")).where("src != dst"))
    joined = cut_lineage(_apart(met, labels, tokens, percent).unionByName(across).distinct())
    if not joined.isEmpty():
        names = connected_components(joined).select(F.col("id").alias("label"), "component")
        every = met.select("set_id").distinct().join(labels, "set_id", "left").withColumn("label", F.coalesce("label", "set_id"))
        labels = every.join(names, "label", "left").select("set_id", F.coalesce("component", "label").alias("label"))
    groups = firsts.join(labels, "set_id", "left").withColumn("label", F.coalesce("label", "set_id"))
    smallest = groups.groupBy("label").agg(F.min("first").alias("component_id"))
    named = groups.join(smallest, "label").select("set_id", "component_id")
    component = F.when(F.col("n") > 0, F.col("component_id")).otherwise(F.col("doc_id"))
    return (signed.select("doc_id", "set_id", "n").join(named, "set_id", "left")
            .select("doc_id", F.col("n").alias("n_shingles"), F.when(F.col("doc_id").isNotNull(), component).alias("component_id")))


def _apart(met: DataFrame, labels: DataFrame, tokens: DataFrame, percent: int) -> DataFrame:
    """Links between groups that share a bucket but not yet a label.

    Every set has been compared with the first of its bucket, so buckets of two are settled.
    Of buckets with the same sets, which near copies fill by the dozen, one is enough.
    """
    rows = met.join(labels, "set_id", "left").select("bucket", "set_id", F.coalesce("label", "set_id").alias("label"))
    open_ = (rows.groupBy("bucket").agg(
        F.min("label").alias("lo"), F.max("label").alias("hi"), F.count("*").alias("size"),
        *[F.bit_xor(F.xxhash64("set_id", F.lit(k))).alias(f"mark{k}") for k in (0, 1)]).where("lo < hi and size > 2")
        .groupBy("size", "mark0", "mark1").agg(F.min("bucket").alias("bucket"))
        .select("bucket", F.expr(f"cast((size - 1) div {BLOCK} + 1 as int)").alias("blocks")))
    block = F.pmod(F.xxhash64("set_id"), "blocks").cast("int")
    members = (rows.join(open_, "bucket").withColumn("block", block)
               .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
               .withColumn("lo", F.least("block", "other")).withColumn("hi", F.greatest("block", "other"))
               .join(tokens, "set_id"))
    return (members.groupBy("bucket", "lo", "hi").agg(F.collect_list(F.struct("label", "block", "tokens", "also")).alias("members"))
            .select("lo", "hi", "members").mapInArrow(_join_groups(percent), "src long, dst long"))
