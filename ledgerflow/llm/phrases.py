"""Phrases whose words stand together far more often than apart.

N-grams are counted in two passes over hash partitions. The first pass merges Misra-Gries
summaries: with more counters than a partition's mass divided by the threshold, every n-gram that
reaches the threshold keeps a counter. The second pass counts exactly those. Between the passes a
partition's n-grams stay packed in a few bytes each, and the number of partitions grows with the
text, so memory stays level.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..session import cut_lineage

#: Bytes of text counted at once. So few cannot hold more than 2**21 different words.
BLOCK_BYTES = 8_000_000
#: Bytes of text for each hash partition.
PARTITION_BYTES = 60_000_000
MAX_WORDS = 3
CLEAN = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ\t.,;:!?\x0b\x0c\r", b"abcdefghijklmnopqrstuvwxyz " + b"\n" * 9)
PARTS = "part int, lang string, words long, mass long, grams binary"


class Numbers(dict):
    """Numbers its keys in the order in which they are first looked up."""

    def __missing__(self, key: bytes) -> int:
        self[key] = n = len(self)
        return n


def text_blocks(data: bytes) -> Iterator[tuple[list[bytes], int]]:
    """Words and line ends of ``data`` in blocks, and how many at the start are repeated from before.

    The last two of a block open the next one, so that no n-gram is cut.
    """
    at, last = 0, []
    while at < len(data):
        end = len(data)
        if end - at > BLOCK_BYTES:
            end = max(data.rfind(b" ", at, at + BLOCK_BYTES), data.rfind(b"\n", at, at + BLOCK_BYTES))
            if end <= at:
                ends = [e for e in (data.find(b" ", at + 1), data.find(b"\n", at + 1)) if e > 0]
                end = min(ends, default=len(data))
        tokens = last + [t for t in data[at:end].replace(b"\n", b" \n ").split(b" ") if t]
        yield tokens, len(last)
        at, last = end, tokens[1 - MAX_WORDS:]


def gram_keys(hashes: np.ndarray, grams: np.ndarray) -> np.ndarray:
    """A 64-bit key for each column of word numbers in ``grams``; 0 stands for no word."""
    key = np.zeros(grams.shape[1], np.uint64)
    for row in grams:
        key = (key ^ hashes[row]) * np.uint64(0x9E3779B97F4A7C15)
        key ^= key >> np.uint64(31)
    return key


def pack(words: list[bytes], grams: np.ndarray, counts: np.ndarray) -> bytes:
    planes = np.concatenate([grams, counts[None]]).astype(np.uint32)
    planes[0, 1:] -= planes[0, :-1].copy()
    table = planes.view(np.uint8).reshape(MAX_WORDS + 1, -1, 4).transpose(0, 2, 1).tobytes()
    return zstandard.compress(len(counts).to_bytes(8, "little") + table + b" ".join(words), 3)


def unpack(data: bytes) -> tuple[list[bytes], np.ndarray, np.ndarray]:
    """Words, word numbers of each n-gram and counts."""
    data = zstandard.decompress(data)
    size = int.from_bytes(data[:8], "little")
    end = 8 + size * 4 * (MAX_WORDS + 1)
    table = np.frombuffer(data, np.uint8, end - 8, 8).reshape(MAX_WORDS + 1, 4, size).transpose(0, 2, 1)
    planes = table.copy("C").view(np.uint32)[:, :, 0]
    planes[0] = np.cumsum(planes[0], dtype=np.uint32)
    words = data[end:].split(b" ")
    return words, planes[:-1].astype(np.int64), planes[-1].astype(np.int64)


def word_hashes(words: list[bytes], lang: str) -> np.ndarray:
    seed = xxhash.xxh64_intdigest(lang.encode())
    out = np.fromiter((xxhash.xxh64_intdigest(w, seed) for w in words), np.uint64, len(words))
    out[0] = 0
    return out


def _deal(parts: int, threshold: int):
    """Counted n-grams of blocks of text, one row for each hash partition."""
    def block(lang: str, tokens: list[bytes], skip: int) -> Iterator[tuple]:
        numbers = Numbers({b"\n": 0})
        ids = np.fromiter(map(numbers.__getitem__, tokens), np.uint64, len(tokens))
        words, keys, whole = list(numbers), [], ids != 0
        for n in range(1, MAX_WORDS + 1):
            if n > 1:
                whole = whole[:-1] & (ids[n - 1:] != 0)
            from_ = max(0, skip - n + 1)
            key = np.zeros(len(whole), np.uint64)
            for i in range(n):
                key |= ids[i:i + len(whole)] << np.uint64(21 * (MAX_WORDS - 1 - i))
            keys.append(key[from_:][whole[from_:]])
        keys, counts = np.unique(np.concatenate(keys), return_counts=True)
        grams = np.stack([(keys >> np.uint64(21 * (MAX_WORDS - 1 - i))) & np.uint64(2**21 - 1)
                          for i in range(MAX_WORDS)]).astype(np.int64)
        place = (gram_keys(word_hashes(words, lang), grams) >> np.uint64(20)) % np.uint64(parts)
        order = np.argsort(place.astype(np.int32), kind="stable")
        place, grams, counts = place[order], grams[:, order], counts[order]
        first = np.flatnonzero(np.r_[True, place[1:] != place[:-1]]) if len(place) else []
        for a, b in zip(first, np.r_[first[1:], len(place)]):
            used, numbered = np.unique(np.r_[0, grams[:, a:b].ravel()], return_inverse=True)
            single = grams[1, a:b] == 0
            yield (int(place[a]), lang, int(counts[a:b][single].sum()), int(np.minimum(counts[a:b], threshold).sum()),
                   pack([words[i] for i in used.tolist()], numbered[1:].reshape(MAX_WORDS, -1), counts[a:b]))

    def rows(found: Iterator[tuple]) -> Iterator[pa.RecordBatch]:
        for row in found:
            types = (pa.int32(), pa.string(), pa.int64(), pa.int64(), pa.binary())
            yield pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in zip(row, types)],
                                             names=["part", "lang", "words", "mass", "grams"])

    def counted(lang: str, texts: list[bytes]) -> Iterator[pa.RecordBatch]:
        for tokens, skip in text_blocks(b"\n".join(texts).translate(CLEAN)):
            yield from rows(block(lang, tokens, skip))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: dict[str, list[bytes]] = {}
        sizes: dict[str, int] = {}
        for batch in batches:
            for lang, text in zip(batch["lang"], batch["text"].cast(pa.binary())):
                lang, text = lang.as_py(), text.as_py()
                if text:
                    waiting.setdefault(lang, []).append(text)
                    sizes[lang] = sizes.get(lang, 0) + len(text) + 1
                    full = [lang] if sizes[lang] > BLOCK_BYTES * 0.9 else []
                    if sum(sizes.values()) > 4 * BLOCK_BYTES:
                        full = list(sizes)
                    for done in full:
                        sizes.pop(done)
                        yield from counted(done, waiting.pop(done))
        for lang, texts in waiting.items():
            yield from counted(lang, texts)
    return run


class Summary:
    """Misra-Gries counters over 64-bit keys; summaries merge by adding and cutting back."""

    def __init__(self, capacity: int):
        self.capacity = capacity
        self.keys, self.counts = np.empty(0, np.uint64), np.empty(0, np.int64)
        self.waiting: list[tuple[np.ndarray, np.ndarray]] = []
        self.size = 0

    def add(self, keys: np.ndarray, counts: np.ndarray) -> None:
        self.waiting.append((keys, counts))
        self.size += len(keys)
        if self.size > self.capacity:
            self.merge()

    def merge(self) -> np.ndarray:
        """Take in all that waits; returns the keys that hold a counter."""
        keys = np.concatenate([self.keys, *(k for k, _ in self.waiting)])
        counts = np.concatenate([self.counts, *(c for _, c in self.waiting)])
        self.waiting, self.size = [], 0
        order = np.argsort(keys)
        keys, counts = keys[order], counts[order]
        if len(keys):
            first = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]])
            keys, counts = keys[first], np.add.reduceat(counts, first)
        if len(keys) > self.capacity:
            counts = counts - np.partition(counts, -self.capacity - 1)[-self.capacity - 1]
            keys, counts = keys[counts > 0], counts[counts > 0]
        self.keys, self.counts = keys, counts
        return keys


def exact_counts(rows: list[tuple[str, bytes, np.ndarray]], keys: np.ndarray, threshold: int) -> Iterator[pa.RecordBatch]:
    """Second pass: exact counts of the n-grams under ``keys``, where they reach ``threshold``."""
    totals = np.zeros(len(keys), np.int64)
    grams = np.zeros((MAX_WORDS + 1, len(keys)), np.int32)
    langs, numbers = Numbers(), Numbers({b"\n": 0})
    for lang, packed, hashes in rows:
        words, local, counts = unpack(packed)
        found = gram_keys(hashes, local)
        at = np.minimum(np.searchsorted(keys, found), len(keys) - 1)
        hit = np.flatnonzero(keys[at] == found)
        at, local = at[hit], local[:, hit]
        totals[at] += counts[hit]
        new = grams[0, at] == 0
        at, local = at[new], local[:, new]
        used, place = np.unique(local.ravel(), return_inverse=True)
        own = np.fromiter((numbers[words[i]] for i in used.tolist()), np.int32, len(used))
        grams[:-1, at] = own[place].reshape(MAX_WORDS, -1)
        grams[-1, at] = langs[lang]
    often = np.flatnonzero(totals >= threshold)
    names, tags = list(numbers), list(langs)
    for start in range(0, len(often), 50_000):
        some = often[start:start + 50_000]
        phrases = [b" ".join([names[i] for i in g if i]) for g in grams[:-1, some].T.tolist()]
        yield pa.RecordBatch.from_arrays(
            [pa.array([tags[i] for i in grams[-1, some].tolist()], pa.string()), pa.array(phrases, pa.binary()).cast(pa.string()),
             pa.array((grams[:-1, some] > 0).sum(axis=0), pa.int32()), pa.array(totals[some], pa.int64())],
            names=["lang", "phrase", "size", "times"])


def _frequent(threshold: int):
    """Both passes over a hash partition, whose packed rows stay in memory between them."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: list[tuple[str, bytes]] = []
        rows: list[tuple[str, bytes, np.ndarray]] = []
        words: dict[str, int] = {}
        mass = 0
        for batch in batches:
            for lang, n, m, grams in zip(*(batch[c].to_pylist() for c in ("lang", "words", "mass", "grams"))):
                waiting.append((lang, grams))
                words[lang] = words.get(lang, 0) + n
                mass += m
        summary = Summary(mass // threshold + 1)
        for lang, packed in waiting:
            names, grams, counts = unpack(packed)
            hashes = word_hashes(names, lang)
            summary.add(gram_keys(hashes, grams), np.minimum(counts, threshold))
            rows.append((lang, packed, hashes))
        if rows:
            yield from exact_counts(rows, summary.merge(), threshold)
        yield pa.RecordBatch.from_arrays(
            [pa.array(list(words), pa.string()), pa.nulls(len(words), pa.string()), pa.array([0] * len(words), pa.int32()),
             pa.array(list(words.values()), pa.int64())], names=["lang", "phrase", "size", "times"])
    return run


def frequent_phrases(docs: DataFrame, threshold: int = 10) -> tuple[DataFrame, DataFrame]:
    """Exact counts of all n-grams of one to three words that occur ``threshold`` times or more.

    Returns ``lang, phrase, size, times`` and ``lang, n`` with the number of words per language.
    """
    spark = docs.sparkSession
    docs = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), "text")
    text_bytes = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = max(int(spark.conf.get("spark.sql.shuffle.partitions")), text_bytes // PARTITION_BYTES + 1)
    counted = cut_lineage(docs.mapInArrow(_deal(parts, threshold), PARTS).repartitionById(parts, "part")
                          .mapInArrow(_frequent(threshold), "lang string, phrase string, size int, times long"))
    return counted.where("size > 0"), counted.where("size = 0").groupBy("lang").agg(F.sum("times").alias("n"))


def mine_phrases(docs: DataFrame, threshold: int = 10, most: int = 2000) -> DataFrame:
    """The ``most`` strongest phrases of two or three words per language (``lang, text``).

    Texts are lower-cased (A to Z) and cut at punctuation and line ends; phrases do not cross cuts.
    Columns: ``lang, rank, phrase, a, l, r, n, score``. ``a`` is the phrase's count, ``l`` and ``r``
    those of its two parts at the weakest cut, ``n`` the words of the language, and ``score`` is
    ``floor(1000000 a a / (l r))``. Phrases that occur half the time or more inside one longer
    phrase are left out. Ties go to the higher count, then to the smaller phrase. A missing
    language is ``und``; null and empty texts add nothing; repeated rows count each time.
    """
    counts, totals = frequent_phrases(docs, threshold)
    cuts = (counts.where("size > 1").withColumn("cut", F.explode(F.sequence(F.lit(1), F.col("size") - 1)))
            .withColumn("left", F.expr("substring_index(phrase, ' ', cut)"))
            .withColumn("right", F.expr("substring_index(phrase, ' ', cut - size)")))
    part = lambda side, name: counts.select("lang", F.col("phrase").alias(side), F.col("times").alias(name))
    scored = cut_lineage(
        cuts.join(part("left", "l"), ["lang", "left"]).join(part("right", "r"), ["lang", "right"])
        .withColumn("score", F.expr("1000000 * cast(times as decimal(15,0)) * cast(times as decimal(15,0)) "
                                    "div (cast(l as decimal(15,0)) * cast(r as decimal(15,0)))")))
    inner = F.array(F.struct(F.col("left").alias("phrase"), F.col("l").alias("inside")),
                    F.struct(F.col("right").alias("phrase"), F.col("r").alias("inside")))
    covered = (scored.where(f"size = {MAX_WORDS}").select("lang", "times", F.inline(inner))
               .where("phrase like '% %' and 100 * times >= 50 * inside").select("lang", "phrase").distinct())
    weakest = (scored.groupBy("lang", "phrase", F.col("times").alias("a"))
               .agg(F.min(F.struct("score", "cut", "l", "r")).alias("at"))
               .join(covered, ["lang", "phrase"], "left_anti"))
    best = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = (weakest.select("lang", "phrase", "a", "at.l", "at.r", "at.score")
              .withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= most))
    return ranked.join(totals, "lang").select(
        "lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")
