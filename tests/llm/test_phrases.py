"""Phrase mining against counting every n-gram in memory."""

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa

from ledgerflow.llm import phrases
from ledgerflow.sources import read_table


def gram_counts(text):
    out = Counter()
    text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    for piece in re.split(r"[.,;:!?\x0A-\x0D]", text):
        words = re.findall(r"[^\x20\x09]+", piece)
        out.update(" ".join(words[i:i + k]) for k in (1, 2, 3) for i in range(len(words) - k + 1))
    return out


def mined(rows, threshold, most):
    counts = defaultdict(Counter)
    for lang, text in rows:
        counts[lang or "und"] += gram_counts(text)
    out = []
    for lang, c in counts.items():
        found = {p: a for p, a in c.items() if " " in p and a >= threshold}
        inside = {part for p, a in found.items() if p.count(" ") == 2
                  for part in (p.rsplit(" ", 1)[0], p.split(" ", 1)[1]) if 100 * a >= 50 * c[part]}
        rows = []
        for p in found.keys() - inside:
            w, a = p.split(" "), found[p]
            score, k = min((1_000_000 * a * a // (c[" ".join(w[:k])] * c[" ".join(w[k:])]), k) for k in range(1, len(w)))
            rows.append((-score, -a, p.encode(), c[" ".join(w[:k])], c[" ".join(w[k:])]))
        n = sum(a for p, a in c.items() if " " not in p)
        out += [(lang, i, p.decode(), -a, l, r, n, -s) for i, (s, a, p, l, r) in enumerate(sorted(rows)[:most], 1)]
    return sorted(out)


def test_phrases_equal_plain_counts(spark, sf01, odd):
    for folder, threshold, most in ((odd, 10, 2000), (sf01, 6, 50)):
        docs = read_table(spark, folder, "documents")
        expected = mined([(r["lang"], r["text"]) for r in docs.collect()], threshold, most)
        assert expected and sorted(map(tuple, phrases.mine_phrases(docs, threshold, most).collect())) == expected


def test_odd_rows(spark):
    rows = [("x", None), ("x", ""), ("x", " ,\t.\n"), (None, "Big red. big RED " * 10), ("y", "big red\x0bbig red\r" * 9),
            ("z", "one two " * 12), ("z", "one two " * 12), ("é", "ß\x1cß Ünï 😀 " * 11)]
    docs = spark.createDataFrame([(*r, "clash") for r in rows], "lang string, text string, phrase string")
    got = sorted(map(tuple, phrases.mine_phrases(docs).collect()))
    assert got == mined(rows, 10, 2000) and {r[0] for r in got} == {"und", "y", "z", "é"}
    assert phrases.mine_phrases(docs.limit(0)).count() == 0


def test_blocks_cut_no_phrase(monkeypatch):
    monkeypatch.setattr(phrases, "BLOCK_BYTES", 40)
    r = random.Random(1)
    texts = ["".join(r.choice(["a ", "bb ", "C", "\t", ". ", "\n", "ddd  "]) for _ in range(n)) for n in (0, 3, 50, 900)]
    texts += ["w" * 300 + " a b " + "v" * 90]
    batch = pa.RecordBatch.from_pydict({"lang": ["x"] * len(texts), "text": texts})
    total = Counter()
    for out in phrases._deal(3, 10)(iter([batch])):
        words, grams, counts = phrases.unpack(out["grams"][0].as_py())
        for g, n in zip(grams.T.tolist(), counts.tolist()):
            total[" ".join(words[i].decode() for i in g if i)] += n
    assert total == sum((gram_counts(t) for t in texts), Counter())


def test_merged_summaries_keep_every_frequent_key():
    rng = np.random.default_rng(2)
    stream = np.r_[rng.integers(0, 5000, 20_000), np.repeat(np.arange(9000, 9040), 10)].astype(np.uint64)
    rng.shuffle(stream)
    summary = phrases.Summary(len(stream) // 10 + 1)
    for part in np.array_split(stream, 60):
        summary.add(*np.unique(part, return_counts=True))
    kept = summary.merge()
    keys, times = np.unique(stream, return_counts=True)
    assert set(keys[times >= 10]) <= set(kept) and len(kept) <= summary.capacity < len(keys)
