"""Secret scans with Spark expressions only: fixed patterns plus character Markov models.

Two Markov models over character pairs, one of random strings and one of ordinary words,
are compared by log-likelihood ratio to find random-looking tokens that no pattern names.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

KEYWORD = r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
#: Kind, pattern and group whose length counts; a shorter match of the last two kinds never hides a longer one.
PATTERNS = [("assign", KEYWORD), ("access", "AKIA[A-Z0-9]{16,}"), ("hex", "[0-9a-f]{24,}")]
ALPHABET = "abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789+/_-"
TOKEN = "(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{20,}"
SPAN = "array<struct<start:int,kind:int,end:int>>"


def matches(text: Column, pattern: str, kind: int, keep=None, group: int = 0) -> Column:
    """Spans of ``pattern`` in ``text``; ``keep`` tests the text of ``group`` of each match.

    Splitting at the pattern gives the gaps between matches, so positions are running sums
    of gap and match lengths, in code points.
    """
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    value = F.regexp_extract_all(text, F.lit(pattern), F.lit(group)) if group else found
    steps = F.zip_with(F.zip_with(F.split(text, pattern, -1), found, lambda gap, hit: F.struct(
        F.length(gap).alias("gap"), F.length(hit).alias("hit"))), value,
        lambda s, v: F.struct(s["gap"].alias("gap"), s["hit"].alias("hit"), v.alias("value")))
    start = F.struct(F.lit(0).alias("at"), F.array().cast(SPAN).alias("out"))

    def add(acc: Column, s: Column) -> Column:
        begin = acc["at"] + s["gap"]
        end = begin + F.coalesce(s["hit"], F.lit(0))
        span = F.array(F.struct(begin.alias("start"), F.lit(kind).alias("kind"), end.alias("end")))
        good = s["hit"].isNotNull() & (keep(s["value"]) if keep else F.lit(True))
        return F.struct(end.alias("at"), F.when(good, F.concat(acc["out"], span)).otherwise(acc["out"]).alias("out"))

    return F.when(text.rlike(pattern), F.aggregate(steps, start, add, lambda acc: acc["out"])).otherwise(
        F.array().cast(SPAN))


def one_case(token: Column) -> Column:
    """Tokens in capitals as small letters, which the models know far better."""
    return F.when(token.rlike("[a-z]"), token).otherwise(F.lower(token))


def train_models(docs: DataFrame, sample_docs: int = 2000) -> tuple[list[float], float] | None:
    """Log-likelihood ratios per character pair, random strings against ordinary words, and a threshold.

    The labelled samples come from up to ``sample_docs`` documents with pattern matches and as
    many of any kind, chosen by hash: values that a pattern names are random strings, words
    outside all matches are ordinary. A fifth of these documents is held out to set the
    threshold. Without any random string there is no model.
    """
    text = F.coalesce("text", F.lit(""))
    named = F.lit(False)
    for _, pattern in PATTERNS:
        named = named | text.rlike(pattern)
    picked = docs.select(text.alias("text")).withColumn("h", F.xxhash64("text"))
    aside = (F.pmod(F.xxhash64("h"), F.lit(5)) == 0).alias("aside")
    secret = picked.where(named).orderBy("h").limit(sample_docs).select(aside, F.explode(F.concat(
        F.regexp_extract_all("text", F.lit(KEYWORD), F.lit(2)),
        *[F.regexp_extract_all("text", F.lit(p), F.lit(0)) for _, p in PATTERNS[1:]])).alias("s"), F.lit(1).alias("y"))
    plain = F.col("text")
    for _, pattern in PATTERNS:
        plain = F.regexp_replace(plain, pattern, " ")
    plain = F.regexp_replace(plain, TOKEN, " ")  # unnamed long tokens may be either kind
    ordinary = picked.orderBy("h").limit(sample_docs).select(aside, plain.alias("plain"), F.lit(0).alias("y"))
    words = lambda pattern: F.explode(F.regexp_extract_all("plain", F.lit(pattern), F.lit(0))).alias("s")
    secret = secret.where(F.length("s") >= 16)
    pairs = (secret.unionByName(ordinary.select("aside", words("[A-Za-z0-9+/_-]{4,}"), "y")).where("not aside")
             .select("y", one_case(F.col("s")).alias("s"))
             .select("y", F.explode(F.transform(F.sequence(F.lit(1), F.length("s") - 1),
                                                lambda i: F.substr("s", i, F.lit(2)))).alias("pair"))
             .groupBy("y", "pair").count().collect())
    n = len(ALPHABET)
    counts = [[1.0] * (n * n), [1.0] * (n * n)]
    for y, pair, count in pairs:
        a, b = (ALPHABET.find(c) for c in pair)
        if a >= 0 and b >= 0:
            counts[y][a * n + b] += count
    if sum(counts[1]) == n * n:
        return None
    rows = [[sum(c[i * n:(i + 1) * n]) for i in range(n)] for c in counts]
    weights = [math.log(counts[1][i] / rows[1][i // n]) - math.log(counts[0][i] / rows[0][i // n]) for i in range(n * n)]
    # Words in a row, joined as in a long identifier, are the ordinary tokens to tell apart.
    joined = (ordinary.select("aside", words("(?:[A-Za-z0-9+/_-]+ +){3}[A-Za-z0-9+/_-]+"), "y")
              .withColumn("s", F.regexp_replace("s", " +", "_")).where(F.length("s") >= 20))
    known = (secret.where(F.col("s").rlike("^[A-Za-z0-9+/_-]+$")).unionByName(joined).where("aside")
             .withColumn("r", randomness(F.col("s"), weights)).groupBy("y")
             .agg(F.percentile_approx("r", [0.01, 0.999]).alias("r")).collect())
    ends = {r["y"]: r["r"] for r in known}
    if len(ends) < 2:
        return weights, 1.0
    # Nearer to the ordinary tokens: random strings that no pattern names score lower than the held-out ones.
    return weights, max(ends[0][1], (2 * ends[0][1] + ends[1][0]) / 3)


def randomness(token: Column, weights: list[float]) -> Column:
    """Mean log-likelihood ratio per character pair; high for random strings."""
    table = F.split(F.lit(" ".join(f"{w:.4f}" for w in weights)), " ").cast("array<double>")
    place = lambda t, i: F.instr(F.lit(ALPHABET), F.substr(t, i, F.lit(1))) - 1
    ratio = lambda t: F.aggregate(F.sequence(F.lit(1), F.length(t) - 1), F.lit(0.0), lambda acc, i: acc + F.get(
        table, place(t, i) * len(ALPHABET) + place(t, i + 1))) / (F.length(t) - 1)
    return F.transform(F.array(one_case(token)), ratio)[0]


def find_secrets(docs: DataFrame, sample_docs: int = 2000) -> DataFrame:
    """``docs`` with ``base_spans`` (pattern matches) and ``all_spans`` (also random tokens).

    Spans are ``start, kind, end`` in code points, sorted; kinds 0 to 2 are the patterns and 3
    is a random-looking token that overlaps no pattern match. Null texts are empty.
    """
    models = train_models(docs, sample_docs)
    text = F.coalesce("text", F.lit(""))
    base = F.concat(matches(text, KEYWORD, 0, lambda v: F.length(v) >= 6, 2),
                    *[matches(text, p, i + 1) for i, (_, p) in enumerate(PATTERNS[1:])])
    out = docs.withColumn("base_spans", F.array_sort(base))
    if models is None:
        return out.withColumn("all_spans", F.col("base_spans"))
    weights, least = models
    extra = F.filter(matches(text, TOKEN, 3, lambda v: randomness(v, weights) >= least), lambda s: ~F.exists(
        "base_spans", lambda b: (b["start"] < s["end"]) & (s["start"] < b["end"])))
    return out.withColumn("all_spans", F.array_sort(F.concat("base_spans", extra)))


def span_text(spans: str) -> Column:
    """Spans as ``kind:start:end`` joined by commas."""
    names = F.array(*[F.lit(k) for k, _ in PATTERNS], F.lit("random"))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", F.get(names, s["kind"]), s["start"].cast("string"), s["end"].cast("string"))), ",")


def secret_report(docs: DataFrame) -> DataFrame:
    """Per document: matches of each pattern, their digest, and all spans found."""
    count = lambda kind: F.size(F.filter("base_spans", lambda s: s["kind"] == kind)).cast("long")
    return find_secrets(docs).select(
        "doc_id", count(0).alias("n_assign"), count(1).alias("n_access"), count(2).alias("n_hex"),
        F.sha2(span_text("base_spans"), 256).alias("base_sha256"), span_text("all_spans").alias("spans"))


def redact_secrets(docs: DataFrame, mark: str = "[secret]") -> DataFrame:
    """``docs`` with every secret in ``text`` replaced by ``mark``; other columns stay."""
    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))

    def cut(acc: Column, s: Column) -> Column:
        gap = F.substr("text", acc["at"] + 1, F.greatest(s["start"] - acc["at"], F.lit(0)))
        new = F.when(s["start"] >= acc["at"], F.concat(acc["out"], gap, F.lit(mark))).otherwise(acc["out"])
        return F.struct(F.greatest(acc["at"], s["end"]).alias("at"), new.alias("out"))

    clean = F.aggregate("all_spans", start, cut,
                        lambda acc: F.concat(acc["out"], F.substr("text", acc["at"] + 1)))
    return (find_secrets(docs).withColumn("text", F.when(F.size("all_spans") > 0, clean).otherwise(F.col("text")))
            .select(*docs.columns))
