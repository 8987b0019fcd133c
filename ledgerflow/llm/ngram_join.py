"""Near-duplicate join on word shingles with several global token orders.

Two sets that are similar enough share a token in their prefixes under *any* global order. Sets
become candidates when they do so under one order, and are compared in full only if they also do
under the other. Both orders put rare shingles first, and a set whose prefix consists of shingles
found nowhere else needs no comparison at all.

Prefixes are chosen by the upper half of each shingle's hash. Shingles that share it count as one
there, which can only add candidates.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import cut_lineage, scratch_path
from .linking import link_groups, set_number, text_sets
from .memory import give_back

#: Shingles that one counting task holds in memory.
SHINGLES_PER_TASK = 4_000_000


def mixed(x: np.ndarray, seed: int) -> np.ndarray:
    """A one-to-one scrambling of 64-bit numbers."""
    x = (x + np.uint64(seed)) * np.uint64(0x9E3779B97F4A7C15)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    return x ^ (x >> np.uint64(31))


def _sizes(n: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, sets in text_sets(batches, n):
            yield pa.RecordBatch.from_arrays(
                [ids, pa.array([set_number(s) for s in sets], pa.int64()), pa.array([len(s) for s in sets], pa.int64())],
                names=["doc_id", "set_id", "n"])
    return run


def pack(keys: np.ndarray, whole: np.ndarray, owner: np.ndarray, *columns: np.ndarray) -> bytes:
    """Token columns of the sets numbered ``owner`` (ascending), with those sets' keys and whole sizes."""
    held, sizes = np.unique(owner, return_counts=True)
    return zstandard.compress(b"".join(x.tobytes() for x in (
        np.array([len(held), len(owner)], np.int64), keys[held], whole[held], sizes.astype(np.uint32), *columns)), 1)


def unpack(rows: Iterator[bytes], columns: int) -> tuple[np.ndarray, ...]:
    """Keys, whole sizes and packed sizes of all sets in ``rows``, then their token columns."""
    out: list[list[np.ndarray]] = [[] for _ in range(3 + columns)]
    for packed in rows:
        data = zstandard.decompress(packed)
        held, size = np.frombuffer(data, np.int64, 2).tolist()
        at = 16
        for part, kind, n in zip(out, [np.int64] + [np.uint32] * (2 + columns), [held] * 3 + [size] * columns):
            part.append(np.frombuffer(data, kind, n, at))
            at += part[-1].nbytes
    return tuple(np.concatenate(part) for part in out)


def _by_place(work):
    """Hand all packed rows of one place after another to ``work``. Rows come sorted by place."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(batch["place"].to_pylist(), batch["packed"]))
        for _, own in groupby(rows, key=lambda row: row[0]):
            yield work(packed.as_py() for _, packed in own)
        give_back()
    return run


def _dealt(place: np.ndarray, keys: np.ndarray, whole: np.ndarray, owner: np.ndarray, *columns: np.ndarray) -> pa.RecordBatch:
    """One packed row for each place."""
    order = np.argsort(place, kind="stable")
    found, first = np.unique(place[order], return_index=True)
    packed = [pack(keys, whole, owner[part], *(c[part] for c in columns)) for part in np.split(order, first[1:]) if len(part)]
    return pa.RecordBatch.from_arrays([pa.array(found, pa.int32()), pa.array(packed, pa.binary())], names=["place", "packed"])


def _deal(n: int, places: int):
    """The half hashes of many sets at once, dealt by token."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, sets in text_sets(batches, n):
            own = {set_number(s): s for s in sets if len(s)}
            if own:
                sizes = np.fromiter(map(len, own.values()), np.uint32, len(own))
                tokens = (np.concatenate(list(own.values())) >> np.uint64(32)).astype(np.uint32)
                yield _dealt((tokens % np.uint32(places)).astype(np.int32), np.fromiter(own, np.int64, len(own)), sizes,
                             np.repeat(np.arange(len(own)), sizes), tokens)
    return run


def _shared(places: int):
    """Tokens that occur in several sets, with their number of sets, dealt by set."""
    def work(rows: Iterator[bytes]) -> pa.RecordBatch:
        keys, whole, sizes, tokens = unpack(rows, 1)
        first = np.zeros(len(keys), bool)
        first[np.unique(keys, return_index=True)[1]] = True
        owner = np.repeat(np.arange(len(keys)), sizes)
        tokens, owner = tokens[first[owner]], owner[first[owner]]
        _, token, count = np.unique(tokens, return_inverse=True, return_counts=True)
        count = count[token].astype(np.uint32)
        keep = count > 1
        return _dealt((keys[owner[keep]] % places).astype(np.int32), keys, whole, owner[keep], tokens[keep], count[keep])
    return work


def _prefixes(percent: int):
    """Prefix tokens of each set under both orders, after those that no other set has."""
    def work(rows: Iterator[bytes]) -> pa.RecordBatch:
        keys, whole, sizes, tokens, counts = unpack(rows, 2)
        owner = np.repeat(np.unique(keys, return_inverse=True)[1], sizes)
        order = np.argsort(owner, kind="stable")
        tokens, counts = tokens[order].astype(np.uint64), counts[order]
        names, first = np.unique(keys, return_index=True)
        ends = np.cumsum(np.bincount(owner, minlength=len(names)))
        ids, one, two = [], [], []
        for key, n, a, b in zip(names.tolist(), whole[first].tolist(), [0, *ends[:-1].tolist()], ends.tolist()):
            length = b - a - (percent * n + 99) // 100 + 1
            if length > 0:
                own, rare = tokens[a:b], counts[a:b]
                ids.append(key)
                one.append(np.unique(own[np.lexsort((mixed(own, 11), rare))[:length]]).astype(np.int64))
                two.append(own[np.lexsort((mixed(own, 12), rare))[:length]].tobytes())
        return pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(one, pa.list_(pa.int64())), pa.array(two, pa.binary())],
                                          names=["set_id", "prefix", "also"])
    return work


def link_near_duplicates(docs: DataFrame, n: int = 5, percent: int = 80) -> DataFrame:
    """``doc_id, n_shingles, component_id`` for every row of ``docs`` (``doc_id, text``).

    Rows link when the Jaccard similarity of their ``n``-word shingle sets is at least
    ``percent`` / 100; ``component_id`` is the smallest ``doc_id`` reachable by links. Texts
    without words link with nothing. Repeated rows keep their rows and share a component. A row
    without ``doc_id`` takes no part and has no component.
    """
    spark = docs.sparkSession
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    path = scratch_path(spark, "shingles")
    docs.mapInArrow(_sizes(n), "doc_id long, set_id long, n long").write.parquet(path)
    signed = spark.read.parquet(path)
    full = signed.where("n > 0 and doc_id is not null")
    total = full.agg(F.sum("n")).first()[0] or 0
    tasks = max(int(spark.conf.get("spark.sql.shuffle.partitions")), total // SHINGLES_PER_TASK + 1)
    by_place = lambda rows: rows.repartitionById(tasks, "place").sortWithinPartitions("place")
    dealt = docs.where("doc_id is not null").mapInArrow(_deal(n, tasks), "place int, packed binary")
    shared = by_place(dealt).mapInArrow(_by_place(_shared(tasks)), "place int, packed binary")
    prefixes = cut_lineage(by_place(shared).mapInArrow(
        _by_place(_prefixes(percent)), "set_id long, prefix array<long>, also binary"))
    entries = prefixes.select("set_id", F.explode("prefix").alias("bucket"))
    return link_groups(docs, signed, entries, n, percent, prefixes.select("set_id", "also"))


def keep_one_per_group(docs: DataFrame, n: int = 5, percent: int = 80) -> DataFrame:
    """``docs`` without near copies: of each linked group the row with the smallest ``doc_id`` stays.

    Rows that share a ``doc_id`` are one document, and exact repeats of a row go. Rows without
    a ``doc_id`` or without words stay.
    """
    groups = link_near_duplicates(docs, n, percent).where("doc_id is not null")
    # Stored, so that Spark knows the size of this list and moves it instead of the texts while it is small.
    path = scratch_path(docs.sparkSession, "copies")
    (groups.groupBy("doc_id").agg(F.max(F.expr("n_shingles > 0 and doc_id != component_id")).alias("copy"), F.count("*").alias("times"))
     .where("copy or times > 1").select("doc_id", "copy").write.parquet(path))
    listed = docs.sparkSession.read.parquet(path)
    once = docs.where("doc_id is not null").join(listed.select("doc_id"), "doc_id", "left_anti")
    repeated = docs.join(listed.where("not copy").select("doc_id"), "doc_id", "left_semi")
    return (once.select(*docs.columns)
            .unionByName(repeated.select(*docs.columns).unionByName(docs.where("doc_id is null")).distinct()))
