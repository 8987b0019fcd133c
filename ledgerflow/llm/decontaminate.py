"""Benchmark decontamination with one Aho-Corasick automaton.

Benchmark texts are normalised to lower-case words and cut into windows of 13 words. All
windows form one automaton, each document is scanned once, and hits are mapped back to
character offsets of the original text.
"""

from __future__ import annotations

import hashlib
import re
from bisect import bisect_right
from collections.abc import Iterator

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
#: Benchmark bytes that one automaton may hold; larger benchmarks take several passes.
AUTOMATON_BYTES = 32_000_000


def lower_ascii(text: str) -> str:
    """``text`` with A-Z in lower case and every other character, and all offsets, unchanged."""
    return text.encode().lower().decode()


def windows(text: str | None, size: int = 13) -> set[str]:
    """The windows of a benchmark text, each as its words between single spaces."""
    words = WORD.findall(lower_ascii(text or ""))
    return {f" {' '.join(words[i:i + size])} " for i in range(max(1, len(words) - size + 1))} if words else set()


def build_automaton(items: list[tuple[int, str | None]], size: int = 13) -> ahocorasick.Automaton | None:
    """An automaton from window to (words in it, ids of the items that hold it)."""
    found: dict[str, set[int]] = {}
    for item, text in items:
        for window in windows(text, size):
            found.setdefault(window, set()).add(item)
    if not found:
        return None
    automaton = ahocorasick.Automaton()
    for window, ids in found.items():
        automaton.add_word(window, (window.count(" ") - 1, len(window), sorted(ids, key=str)))
    automaton.make_automaton()
    return automaton


def scan(text: str | None, automaton: ahocorasick.Automaton | None) -> tuple[int, list[tuple[int, int]], set[int]]:
    """Word count, merged word ranges inside windows, and items found in ``text``."""
    words = WORD.findall(lower_ascii(text or ""))
    if not words or automaton is None:
        return len(words), [], set()
    hits = [(end - length + 1, n, ids) for end, (n, length, ids) in automaton.iter(f" {' '.join(words)} ")]
    if not hits:
        return len(words), [], set()
    starts, at = [], 0
    for word in words:
        starts.append(at)
        at += len(word) + 1
    ranges: list[tuple[int, int]] = []
    for first, last in sorted((w := bisect_right(starts, begin) - 1, w + n) for begin, n, _ in hits):
        if ranges and first <= ranges[-1][1]:
            ranges[-1] = (ranges[-1][0], max(last, ranges[-1][1]))
        else:
            ranges.append((first, last))
    return len(words), ranges, {i for _, _, ids in hits for i in ids}


def _merge(ranges: list[tuple[int, int]]) -> list[tuple[int, int]]:
    out: list[tuple[int, int]] = []
    for first, last in sorted(ranges):
        if out and first <= out[-1][1]:
            out[-1] = (out[-1][0], max(last, out[-1][1]))
        else:
            out.append((first, last))
    return out


def find_contamination(docs: DataFrame, benchmark: DataFrame, size: int = 13,
                       automaton_bytes: int = AUTOMATON_BYTES) -> DataFrame:
    """``docs`` with ``n_words, n_hit, n_items, items_sha256, contaminated, hit_spans``.

    ``docs`` needs ``text``, ``benchmark`` needs ``item_id, text``. Columns of ``docs`` with
    the names above are replaced. A document word is hit when it lies in any occurrence of a
    window; a document is contaminated when at least a twentieth of its words are hit. Null
    and wordless texts have no words and are clean. ``hit_spans`` are code-point offsets in
    the original text. A benchmark over ``automaton_bytes`` is handled in several passes, each
    with an automaton of about that many bytes.
    """
    total = benchmark.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    passes = total // automaton_bytes + 1
    part = F.pmod(F.xxhash64("item_id", "text"), F.lit(passes))
    added = ["n_words", "n_hit", "n_items", "items_sha256", "contaminated", "hit_spans"]
    out = docs.drop(*added, "_ranges", "_items")
    kept = out.columns
    pair = "array<struct<start:bigint,end:bigint>>"
    out = out.withColumn("_ranges", F.array().cast(pair)).withColumn("_items", F.array().cast("array<bigint>"))
    for p in range(passes):
        items = [(r["item_id"], r["text"]) for r in benchmark.where(part == p).select("item_id", "text").collect()
                 if r["item_id"] is not None]
        out = out.mapInArrow(_scanner(items, size), out.schema)
    names = ", ".join(f"`{c}` {t}" for c, t in out.select(*kept).dtypes)
    return out.mapInArrow(_summary, f"{names}, n_words bigint, n_hit bigint, n_items bigint, "
                                    f"items_sha256 string, contaminated boolean, hit_spans {pair}")


def _scanner(items: list[tuple[int, str | None]], size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = build_automaton(items, size)
        for batch in batches:
            ranges, found = [], []
            for text, old, ids in zip(batch["text"], batch["_ranges"].to_pylist(), batch["_items"].to_pylist()):
                _, new, more = scan(text.as_py(), automaton)
                ranges.append([{"start": a, "end": b} for a, b in _merge([*((r["start"], r["end"]) for r in old), *new])])
                found.append(sorted({*ids, *more}))
            yield _with(batch, {"_ranges": pa.array(ranges, batch.schema.field("_ranges").type),
                                "_items": pa.array(found, batch.schema.field("_items").type)})
    return run


def _with(batch: pa.RecordBatch, new: dict[str, pa.Array]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([new.get(n, batch.column(i)) for i, n in enumerate(batch.schema.names)],
                                      names=batch.schema.names)


def _summary(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    pair = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
    for batch in batches:
        rows = []
        for text, ranges, items in zip(batch["text"], batch["_ranges"].to_pylist(), batch["_items"].to_pylist()):
            lowered = lower_ascii(text.as_py() or "")
            n = sum(1 for _ in WORD.finditer(lowered))
            hit = sum(r["end"] - r["start"] for r in ranges)
            places = [m.span() for m in WORD.finditer(lowered)] if ranges else []
            rows.append((n, hit, len(items),
                         hashlib.sha256(",".join(sorted(map(str, items))).encode()).hexdigest(),
                         hit > 0 and 20 * hit >= n,
                         [{"start": places[r["start"]][0], "end": places[r["end"] - 1][1]} for r in ranges]))
        kept = [n for n in batch.schema.names if n not in ("_ranges", "_items")]
        types = [pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.bool_(), pair]
        new = [pa.array([r[i] for r in rows], t) for i, t in enumerate(types)]
        yield pa.RecordBatch.from_arrays(
            [batch[n] for n in kept] + new,
            names=kept + ["n_words", "n_hit", "n_items", "items_sha256", "contaminated", "hit_spans"])
