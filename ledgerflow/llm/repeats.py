"""Periodic runs of words: phrases that a text repeats back to back.

A run is a stretch of words with a smallest period that no neighbouring word extends. Suffixes
are grouped by their longest Lyndon prefix, as in the first phase of Baier's suffix sorter, once
under the order of the words and once under its reverse. Every run repeats a Lyndon word of its
period under one of both orders, so neighbouring suffixes of one group give the roots, and the
longest common extensions to both sides give the run.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: A run of at least this many periods shows its root in one group three times in a row.
LEAST_PERIODS = 4
BATCH_CHARS = 2_000_000


def lyndon_groups(symbols: np.ndarray) -> tuple[list[int], list[int]]:
    """Length of the longest Lyndon prefix of every suffix, and a number that equal prefixes share.

    ``symbols`` are ranks in the order to use. Groups are taken from the largest down; each
    lengthens the prefix of the position before it by as many copies as follow there, and moves
    that position into a new group right above its old one.
    """
    order = np.argsort(symbols, kind="stable")
    ranked = symbols[order]
    firsts = np.flatnonzero(np.r_[True, ranked[1:] != ranked[:-1]])
    sizes = np.diff(np.r_[firsts, len(symbols)])
    start = np.empty(len(symbols), np.int64)
    start[order] = np.repeat(firsts, sizes)
    group = start.tolist()
    members = {int(f): order[f:f + s].tolist() for f, s in zip(firsts, sizes)}
    left = {int(f): int(s) for f, s in zip(firsts, sizes)}
    length = [1] * len(symbols)
    before = [-1] * len(symbols)
    for now in range(len(symbols) - 1, -1, -1):
        if now not in members:
            continue
        copies: dict[int, int] = {}
        size = 0
        for i in members.pop(now):
            if group[i] != now:
                continue
            size = length[i]
            p = i - 1
            while p >= 0 and group[p] >= now:
                p = before[p]
            before[i] = p
            if p >= 0:
                copies[p] = copies.get(p, 0) + 1
        by_copies: dict[int, list[int]] = {}
        for p, n in copies.items():
            by_copies.setdefault(n, []).append(p)
        for n in sorted(by_copies, reverse=True):
            moved: dict[int, list[int]] = {}
            for p in by_copies[n]:
                length[p] += n * size
                moved.setdefault(group[p], []).append(p)
            for old, some in moved.items():
                left[old] -= len(some)
                new = old + left[old]
                if new != old:
                    members[new], left[new] = some, len(some)
                    for p in some:
                        group[p] = new
                else:
                    left[old] = len(some)
    return length, group


def common_extension(words: np.ndarray, a: int, b: int, step: int) -> int:
    """How many words agree from ``a`` and ``b`` onwards (``step`` 1) or backwards (-1)."""
    room = len(words) - b if step == 1 else a + 1
    done, block = 0, 16
    while done < room:
        take = min(block, room - done)
        if step == 1:
            x, y = words[a + done:a + done + take], words[b + done:b + done + take]
        else:
            x, y = words[a - done - take + 1:a - done + 1][::-1], words[b - done - take + 1:b - done + 1][::-1]
        differ = x != y
        at = int(differ.argmax())
        if differ[at]:
            return done + at
        done, block = done + take, block * 2
    return room


def runs_of(words: np.ndarray, min_length: int, min_periods: int) -> list[tuple[int, int, int]]:
    """``start, length, period`` of every run of ``words``, by start and then period."""
    ranks = np.unique(words, return_inverse=True)[1]
    found = set()
    for symbols in (ranks, ranks.max() - ranks):
        lengths, groups = (np.array(x) for x in lyndon_groups(symbols))
        at = np.arange(len(words))
        second = at + lengths
        third = second + lengths
        at = at[third < len(words)]
        at = at[(groups[at] == groups[second[at]]) & (groups[at] == groups[third[at]])]
        heads = set(at.tolist())
        for i in at.tolist():
            p = int(lengths[i])
            if i - p in heads and lengths[i - p] == p:
                continue
            start = i - common_extension(words, i - 1, i - 1 + p, -1)
            end = i + p + common_extension(words, i, i + p, 1)
            if end - start >= max(min_length, min_periods * p):
                found.add((start, end - start, p))
    return sorted(found, key=lambda r: (r[0], r[2]))


def repetitive_parts(words: np.ndarray, text: np.ndarray) -> list[tuple[int, int]]:
    """Stretches of ``words`` that hold all runs; most texts have none.

    In a run of four periods and six words, every three neighbouring words stand at least three
    times. ``text`` numbers the text of each word.
    """
    if len(words) < 6:
        return []
    w = words.astype(np.uint64)
    key = text[:-2].astype(np.uint64)
    for part in (w[:-2], w[1:-1], w[2:]):
        key = (key ^ part) * np.uint64(0x9E3779B97F4A7C15)
        key ^= key >> np.uint64(29)
    order = np.argsort(key)
    ranked = key[order]
    first = np.flatnonzero(np.r_[True, ranked[1:] != ranked[:-1]])
    times = np.diff(np.r_[first, len(key)])
    often = np.zeros(len(words) + 1, bool)
    often[order[np.repeat(times > 2, times)]] = True
    often[:-3] &= text[:-2] == text[2:]
    covered = often.copy()
    covered[1:] |= often[:-1]
    covered[2:] |= often[:-2]
    edge = np.flatnonzero(covered[1:] != covered[:-1]) + 1
    edge = np.r_[0, edge] if covered[0] else edge
    text_starts = np.flatnonzero(text[1:] != text[:-1]) + 1
    parts = []
    for a, b in zip(edge[::2].tolist(), edge[1::2].tolist()):
        cuts = text_starts[np.searchsorted(text_starts, a, "right"):np.searchsorted(text_starts, b, "left")].tolist()
        parts += [(x, y) for x, y in zip([a, *cuts], [*cuts, b]) if y - x >= 6]
    return parts


def _scan(min_length: int, min_periods: int):
    def one(keys: pa.Array, texts: list[bytes | None]) -> pa.RecordBatch:
        known: dict[bytes, int] = {}
        number = count()
        split = [(t or b"").split() for t in texts]
        sizes = np.array([len(s) for s in split])
        for s in split:
            for w in s:
                if w not in known:
                    known[w] = next(number)
        words = np.fromiter((known[w] for s in split for w in s), np.int64, int(sizes.sum()))
        text = np.repeat(np.arange(len(split)), sizes)
        starts = np.r_[0, np.cumsum(sizes)]
        runs: list[list[dict]] = [[] for _ in split]
        dropped: dict[int, np.ndarray] = {}
        for a, b in repetitive_parts(words, text):
            k = int(text[a])
            for start, length, period in runs_of(words[a:b], min_length, min_periods):
                start += a - int(starts[k])
                runs[k].append({"start": start, "length": length, "period": period})
                if k not in dropped:
                    dropped[k] = np.zeros(len(split[k]), bool)
                dropped[k][start + period:start + length] = True
        kept = [b" ".join(s if k not in dropped else [w for w, gone in zip(s, dropped[k].tolist()) if not gone])
                for k, s in enumerate(split)]
        for r in runs:
            r.sort(key=lambda x: (x["start"], x["period"]))
        kind = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))
        return pa.RecordBatch.from_arrays(
            [keys, pa.array(sizes, pa.int64()), pa.array(runs, kind), pa.array(kept, pa.binary()).cast(pa.string())],
            names=["doc_id", "n_words", "runs", "collapsed"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch["text"].cast(pa.binary())
            at = chars = 0
            for i in range(len(batch)):
                chars += texts[i].as_buffer().size if texts[i].is_valid else 0
                if chars > BATCH_CHARS or i == len(batch) - 1:
                    size = i + 1 - at
                    yield one(batch["doc_id"].slice(at, size), texts.slice(at, size).to_pylist())
                    at, chars = i + 1, 0
    return run


def find_runs(docs: DataFrame, min_length: int = 6, min_periods: int = LEAST_PERIODS) -> DataFrame:
    """``doc_id, n_words, runs, collapsed`` for every row of ``docs`` (``doc_id, text``).

    Words are parted by spaces and the control characters 9 to 13. ``runs`` lists ``start``
    (word number from 0), ``length`` and smallest ``period`` of every run of at least
    ``min_length`` words and ``min_periods`` periods, by start and then period. ``collapsed`` is
    the text with each run cut down to its first period, its words joined by single spaces. A null
    or wordless text has no runs and an empty ``collapsed``; repeated rows stay; other columns go.
    """
    if min_length < 6 or min_periods < LEAST_PERIODS:
        raise ValueError(f"runs are found from 6 words and {LEAST_PERIODS} periods on")
    return docs.select("doc_id", "text").mapInArrow(
        _scan(min_length, min_periods),
        f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, n_words long, "
        "runs array<struct<start:long,length:long,period:long>>, collapsed string")


def run_report(docs: DataFrame, min_length: int = 6, min_periods: int = LEAST_PERIODS) -> DataFrame:
    """One row per row of ``docs``: its number of runs, the most repetitive run, and digests.

    The most repetitive run has the greatest ``length / period``, then the smallest start; without
    runs its columns are null. ``runs_sha256`` covers a line ``start,length,period`` for every
    run, ``collapsed_sha256`` the text with its runs cut down.
    """
    most = F.aggregate(
        F.slice("runs", 2, F.greatest(F.size("runs") - 1, F.lit(0))), F.get("runs", F.lit(0)),
        lambda a, b: F.when(b["length"] * a["period"] > a["length"] * b["period"], b).otherwise(a))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    return find_runs(docs, min_length, min_periods).withColumn("most", most).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), "most.start", "most.length", "most.period",
        F.expr("1000 * most.length div most.period").alias("exponent_milli"),
        F.sha2(F.concat_ws("", lines), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"))
