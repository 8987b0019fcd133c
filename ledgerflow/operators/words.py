"""Word counting over text messages: tokens, totals, time windows, top words.

Tokens come from ``space_tokens`` (split on single spaces, Java-style). Counts are
hash aggregates with map-side combining, so frequent words cost one partial row per
task. Sliding windows are counted per slide-wide pane first; each pane then
contributes to the ``length / slide`` windows that cover it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.text import utf8
from ..functions.tokens import normalized_tokens, space_tokens
from ..sources.messages import MESSAGE_KEY
from .topk import top_k_per_group


def message_lines(msgs: DataFrame, extra: tuple[str, ...] = ("ts", "msg_key")) -> DataFrame:
    """Distinct text messages: ``topic, partition, offset, *extra, value`` where extra
    picks ``ts`` (message time) and ``msg_key``; only kept columns are shuffled."""
    cols = {"ts": F.col("timestamp").alias("ts"), "msg_key": utf8("key").alias("msg_key")}
    return msgs.select(*MESSAGE_KEY, *[cols[c] for c in extra], utf8("value").alias("value")) \
        .distinct()


def tokenize(lines: DataFrame, text: str = "value", keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per token with its 0-based position: ``*keep, pos, token``."""
    return lines.select(*keep, F.posexplode(space_tokens(text)).alias("pos", "token")) \
        .withColumn("pos", F.col("pos").cast("int"))


def words(lines: DataFrame, text: str = "value", keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per token, as ``*keep, word``."""
    return lines.select(*keep, F.explode(space_tokens(text)).alias("word"))


def word_counts(words_df: DataFrame, by: tuple[str | Column, ...] = ()) -> DataFrame:
    """Occurrences per word (and per ``by`` columns)."""
    return words_df.groupBy(*by, "word").agg(F.count("*").alias("count"))


def normalized_word_counts(lines: DataFrame, text: str = "value") -> DataFrame:
    """Counts of case-folded, NFC-normalized, punctuation-trimmed words."""
    w = lines.select(F.explode(normalized_tokens(text)).alias("word"))
    return word_counts(w)


def tumbling_word_counts(words_df: DataFrame, length: str = "1 hour") -> DataFrame:
    """Counts per word and fixed window ``[start, start + length)`` of ``ts``."""
    return (words_df.groupBy(F.window("ts", length).alias("w"), "word")
            .agg(F.count("*").alias("count"))
            .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                    "word", "count"))


def word_panes(words_df: DataFrame, slide_s: int = 2) -> DataFrame:
    """``pane, word, c``: counts per word in intervals of ``slide_s`` seconds; ``pane`` is the start in microseconds."""
    slide = slide_s * 1_000_000
    return words_df.groupBy((F.floor(F.unix_micros("ts") / slide) * slide).alias("pane"), "word") \
        .agg(F.count("*").alias("c"))


def pane_windows(panes: DataFrame, length_s: int = 600, slide_s: int = 2, after: int | None = None,
                 up_to: int | None = None) -> DataFrame:
    """Counts per word over windows ``[end - length, end)`` that cover ``panes``, ending every slide.

    ``after`` and ``up_to`` keep only windows that end after one and not after the other moment, in
    microseconds.

    A pane adds its count at the first window that covers it and takes it back after the last one.
    Windows between two such steps have the same count. Panes are counted in spans of time, so that
    no task holds all steps of a frequent word. Only panes move between tasks, and only those that a
    wanted window can cover; steps and windows are made after that. A pane becomes up to
    ``length / slide`` rows then, so partitions that look small are not merged.
    """
    if length_s % slide_s:
        raise ValueError("window length must be a multiple of the slide")
    slide, length = slide_s * 1_000_000, length_s * 1_000_000
    span = 6 * length
    first, last = F.col("pane") + slide, F.col("pane") + length
    if up_to is not None:
        panes = panes.where(first <= up_to)
    spans = F.array_distinct(F.array(F.floor(first / span) * span, F.floor(last / span) * span))
    parts = int(panes.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    steps = (panes.select("word", "c", "pane", F.explode(spans).alias("span"))
             .repartition(parts, "word", "span")
             .select("word", "span", F.inline(F.array(
                 F.struct(F.greatest(first, "span").alias("end"), F.col("c").alias("step")),
                 F.struct(F.least(last + slide, F.col("span") + span).alias("end"), (-F.col("c")).alias("step"))))))
    in_order = Window.partitionBy("word", "span").orderBy("end")    # steps at the same end count together
    ends = (steps.select("word", "end", F.sum("step").over(in_order).alias("count"), F.lead("end").over(in_order).alias("next"))
            .where("count > 0 and next > end")
            .select("word", "count", F.explode(F.sequence(F.col("end"), F.col("next") - slide, F.lit(slide))).alias("end")))
    if after is not None:
        ends = ends.where(F.col("end") > after)
    if up_to is not None:
        ends = ends.where(F.col("end") <= up_to)
    return ends.select(F.timestamp_micros(F.col("end") - length).alias("window_start"),
                       F.timestamp_micros("end").alias("window_end"), "word", "count")


def sliding_word_counts(words_df: DataFrame, length_s: int = 600, slide_s: int = 2) -> DataFrame:
    """Counts per word over windows ``[end - length, end)`` for every end on the slide grid.

    Only windows where the word occurs (positive counts) are emitted.
    """
    return pane_windows(word_panes(words_df, slide_s), length_s, slide_s)


def top_words(counts: DataFrame, k: int = 10, group: tuple[str, ...] = ("window_start",)) -> DataFrame:
    """The ``k`` most frequent non-empty words per group (ties: word ascending)."""
    ranked = top_k_per_group(counts.where(F.col("word") != ""), list(group),
                             [F.col("count").desc(), F.col("word")], k, bucket_by=["word"])
    return ranked.select(*group, "rank", "word", "count")


def approx_distinct_per_window(df: DataFrame, col: str, length: str = "1 hour",
                               rsd: float = 0.005) -> DataFrame:
    """HyperLogLog++ estimate of distinct values per time window of ``ts``."""
    return (df.groupBy(F.window("ts", length).alias("w"))
            .agg(F.approx_count_distinct(col, rsd).alias("approx"))
            .select(F.col("w.start").alias("window_start"), "approx"))


def count_min_frequencies(words_df: DataFrame, eps: float = 0.0005, delta: float = 0.001,
                          seed: int = 17) -> DataFrame:
    """Word frequencies from a count-min sketch: never below the true count, and above
    it by at most ``eps * N`` with probability ``1 - delta`` per word.

    The sketch is ``depth x width`` counters with ``width = ceil(e / eps)`` and
    ``depth = ceil(ln(1 / delta))``; its size is fixed by the parameters, not the data,
    which is what lets it be broadcast. Counters are built with one aggregation over
    ``(row, cell)``; each distinct word then reads its ``depth`` counters.
    """
    import math
    width = int(math.ceil(math.e / eps))
    depth = int(math.ceil(math.log(1.0 / delta)))
    rows = F.sequence(F.lit(0), F.lit(depth - 1))

    def cell(r: Column) -> Column:
        return F.pmod(F.xxhash64(F.col("word"), r, F.lit(seed)), F.lit(width))

    # Counters come straight from the tokens; each task pre-combines into at most
    # depth x width partial counters, so the shuffle is bounded by the sketch size.
    cells = words_df.select("word", F.explode(rows).alias("r")).withColumn("cell", cell(F.col("r")))
    sketch = cells.groupBy("r", "cell").agg(F.count("*").alias("counter"))
    vocab = words_df.select("word").distinct()
    lookups = vocab.select("word", F.explode(rows).alias("r")).withColumn("cell", cell(F.col("r")))
    return (lookups.join(F.broadcast(sketch), ["r", "cell"])
            .groupBy("word").agg(F.min("counter").alias("approx_count")))
