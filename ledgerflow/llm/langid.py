"""Word-level language labels from a linear-chain conditional random field.

Every word has affix, character n-gram and lexicon features; learned transitions tie
neighbouring words together, so code-switched text gets a label per word. A document's
language is the one with the largest share of the words' forward-backward posteriors.
"""

from __future__ import annotations

import re
import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .memory import give_back

WORD = re.compile(r"[^\W\d_]+")
BUCKETS = 1 << 16
FEATURES = 32
SEQUENCE = 40
#: Words labelled at once; longer texts are labelled in stretches of this many words.
WORDS_AT_ONCE = 300_000
#: Characters of one document that training may use, about 20 sequences.
STRETCH = 5000


def words_of(text: str | None) -> list[str]:
    """Lower-case words with at least one letter."""
    return [w for w in WORD.findall((text or "").lower()) if w.isalpha() or any(c.isalpha() for c in w)]


def features(word: str, lexicon: frozenset[str]) -> list[int]:
    """Hashed features of a word, padded with the spare last bucket."""
    marked = f"^{word[:40]}$"
    names = [f"p{word[:n]}" for n in (1, 2, 3)] + [f"s{word[-n:]}" for n in (1, 2, 3)]
    names += [marked[i:i + n] for n in (2, 3) for i in range(len(marked) - n + 1)]
    if word in lexicon:
        names.insert(0, f"w{word}")
    found = [zlib.crc32(n.encode("utf-8", "surrogatepass")) % BUCKETS for n in names[:FEATURES]]
    return found + [BUCKETS] * (FEATURES - len(found))


def forward_backward(scores: np.ndarray, lengths: np.ndarray, transitions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Label posteriors of every word, and expected transition counts.

    ``scores`` holds the words of all sequences in a row. All sequences advance together,
    longest first, so each step handles one word of every sequence still running.
    """
    order = np.argsort(-lengths, kind="stable")
    start = (np.cumsum(lengths) - lengths)[order]
    running = np.searchsorted(-lengths[order], -np.arange(lengths.max() + 1), side="left")
    emit = np.exp(np.maximum(scores - scores.max(1, keepdims=True), -60))
    move = np.exp(transitions)
    alpha, beta = np.empty_like(emit), np.ones_like(emit)
    state = emit[start] / emit[start].sum(1, keepdims=True)
    alpha[start] = state
    for t in range(1, lengths.max()):
        at = start[:running[t]] + t
        state = (state[:len(at)] @ move) * emit[at]
        state /= state.sum(1, keepdims=True)
        alpha[at] = state
    pairs = np.zeros_like(move)
    for t in range(lengths.max() - 2, -1, -1):
        at = start[:running[t + 1]] + t
        ahead = emit[at + 1] * beta[at + 1]
        back = ahead @ move.T
        pairs += (alpha[at] / (alpha[at] * back).sum(1, keepdims=True)).T @ ahead * move
        beta[at] = back / back.sum(1, keepdims=True)
    post = alpha * beta
    return post / post.sum(1, keepdims=True), pairs


class LanguageModel:
    """A trained labeller: languages, emission weights, transitions and lexicon."""

    def __init__(self, samples: list[tuple[str, str]], sequences: int = 1000, epochs: int = 4, seed: int = 7):
        """Train on ``(language, text)`` samples, cut into at most ``sequences`` word sequences per language."""
        self.langs = sorted({lang for lang, _ in samples})
        rng = np.random.default_rng(seed)
        cut = [(self.langs.index(lang), ws[i:i + SEQUENCE]) for lang, text in samples
               for ws in [words_of(text)] for i in range(0, len(ws), SEQUENCE)]
        taken: Counter[int] = Counter()
        mixed = [cut[i] for i in rng.permutation(len(cut))]
        cut = []
        for lang, ws in mixed:
            if taken[lang] < sequences:
                taken[lang] += 1
                cut.append((lang, ws))
        seen = Counter(w for _, ws in cut for w in ws)
        self.lexicon = frozenset(w for w, n in seen.items() if n >= 5)
        self.weights = np.zeros((BUCKETS + 1, len(self.langs)))
        self.transitions = np.zeros((len(self.langs), len(self.langs)))
        self.known: dict[str, int] = {}
        self.table = np.empty((0, len(self.langs)))
        table = {w: features(w, self.lexicon) for w in seen}
        for epoch in range(epochs):
            rate = 0.1 / (1 + epoch)
            mixed = rng.permutation(len(cut))
            for i in range(0, len(mixed), 64):
                self._step([cut[j] for j in mixed[i:i + 64]], table, rate)

    def _step(self, batch: list[tuple[int, list[str]]], table: dict[str, list[int]], rate: float) -> None:
        """One gradient step; neighbours are joined in pairs, so that switches of language occur."""
        sizes = np.array([len(ws) for _, ws in batch])
        lengths = np.add.reduceat(sizes, np.arange(0, len(sizes), 2))
        truth = np.repeat([lang for lang, _ in batch], sizes)
        index = np.array([table[w] for _, ws in batch for w in ws])
        post, pairs = forward_backward(self.weights[index].sum(1), lengths, self.transitions)
        gap = np.eye(len(self.langs))[truth] - post
        np.add.at(self.weights, index.ravel(), np.repeat(rate * gap, FEATURES, axis=0))
        self.weights[BUCKETS] = 0
        inside = np.ones(len(truth) - 1, bool)
        inside[np.cumsum(lengths)[:-1] - 1] = False
        actual = np.zeros_like(pairs)
        np.add.at(actual, (truth[:-1][inside], truth[1:][inside]), 1)
        self.transitions += rate * (actual - pairs) / len(lengths)

    def _scores(self, words: list[str]) -> np.ndarray:
        if len(self.known) > 500_000:
            self.known, self.table = {}, self.table[:0]
        new = [w for w in dict.fromkeys(words) if w not in self.known]
        for i in range(0, len(new), 20_000):
            part = new[i:i + 20_000]
            rows = self.weights[np.array([features(w, self.lexicon) for w in part])].sum(1)
            self.known.update(zip(part, range(len(self.table), len(self.table) + len(part))))
            self.table = np.concatenate([self.table, rows])
        return self.table[[self.known[w] for w in words]]

    def label_words(self, words: list[str], lengths: list[int]) -> np.ndarray:
        """Posteriors per word for sequences laid end to end."""
        return forward_backward(self._scores(words), np.array(lengths), self.transitions)[0]

    def predict(self, texts: list[str | None]) -> list[tuple[str, float]]:
        """Language and its share of the word posteriors, per text; ``und`` without letters."""
        totals = np.zeros((len(texts), len(self.langs)))
        words: list[str] = []
        lengths: list[int] = []
        owners: list[int] = []

        def flush() -> None:
            if words:
                post = self.label_words(words, lengths)
                np.add.at(totals, owners, np.add.reduceat(post, np.cumsum(lengths) - lengths))
                words.clear(), lengths.clear(), owners.clear()

        for i, text in enumerate(texts):
            own = words_of(text)
            for at in range(0, len(own), WORDS_AT_ONCE):
                part = own[at:at + WORDS_AT_ONCE]
                words += part
                lengths.append(len(part))
                owners.append(i)
                if len(words) >= WORDS_AT_ONCE:
                    flush()
        flush()
        return [(self.langs[int(row.argmax())], float(min(1.0, row.max() / row.sum()))) if row.sum() else ("und", 0.0)
                for row in totals]


def held_out() -> F.Column:
    """True for the fifth of documents that are never trained on."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0, F.lit(False))


def training_sample(docs: DataFrame, sample_docs: int) -> list[tuple[str, str]]:
    """``(language, text)`` of about ``sample_docs`` documents of each language, or all it has.

    Documents are chosen by hash, at a rate that follows from the size of their language. A
    text gives one stretch of ``STRETCH`` characters, from a place that the hash names too.
    """
    labelled = docs.where(~held_out() & F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}"))
    sizes = {r["lang"]: r["count"] for r in labelled.groupBy("lang").count().collect()}
    large = {lang: n for lang, n in sizes.items() if n > sample_docs}
    chance = F.pmod(F.xxhash64("doc_id", "text"), F.lit(1 << 30)) / (1 << 30)
    rate = F.lit(1.0)
    if large:
        rates = F.create_map(*[F.lit(x) for lang, n in large.items() for x in (lang, sample_docs / n)])
        rate = F.coalesce(F.element_at(rates, F.col("lang")), rate)
    spare = F.greatest(F.length("text") - STRETCH, F.lit(0)) + 1
    start = F.pmod(F.xxhash64("text", "doc_id"), spare).cast("int") + 1
    rows = labelled.where(chance < rate).select("lang", F.substr("text", start, F.lit(STRETCH)).alias("text"))
    return sorted((r["lang"], r["text"]) for r in rows.collect())


def identify_languages(docs: DataFrame, sample_docs: int = 600) -> DataFrame:
    """``docs`` with ``held_out, lang_pred, score``; columns of those names are replaced.

    Trains outside the held-out fifth, on about ``sample_docs`` labelled documents of each
    language, so a rare language is learned however large the table is. One document gives at
    most ``STRETCH`` characters and one language at most 1000 sequences of 40 words. Then every
    whole text is labelled from its words alone. Texts without letters, and all texts when
    nothing is labelled, get ``und`` with score 0.
    """
    samples = training_sample(docs, sample_docs)
    base = docs.drop("held_out", "lang_pred", "score").withColumn("held_out", held_out())
    if not any(words_of(t) for _, t in samples):
        return base.withColumn("lang_pred", F.lit("und")).withColumn("score", F.lit(0.0))
    model = LanguageModel(samples)

    def label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = model.predict(batch["text"].to_pylist())
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array([f[0] for f in found], pa.string()), pa.array([f[1] for f in found], pa.float64())],
                names=[*batch.schema.names, "lang_pred", "score"])
        give_back()

    names = ", ".join(f"`{c}` {t}" for c, t in base.dtypes)
    return base.mapInArrow(label, f"{names}, lang_pred string, score double")
