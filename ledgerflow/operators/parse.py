"""Parsing raw lines and messages into typed tables, with quarantine of failures.

Transfer lines hold four fields separated by U+0001: payer key, payee key, amount
and transfer count; extra fields are ignored. Edge lines hold source id, destination
id and weight separated by tabs. Every parser is a narrow projection, so it runs in
the scan's code-generated stage with filters pushed to the source.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.numbers import parse_amount, parse_int32, parse_int64
from ..functions.text import EDGE_SEP, TRANSFER_SEP, field, fields, utf8
from ..sources.messages import MESSAGE_KEY

TRANSFER_COLUMNS = ["src_key", "dst_key", "amount", "weight"]


def _fail_if(reason: Column, what: str) -> Column:
    return F.when(reason.isNotNull(),
                  F.raise_error(F.concat(F.lit(f"unparsable {what}: "), reason)))


# ---------------------------------------------------------------- transfers

def message_text(msgs: DataFrame, *extra: str) -> DataFrame:
    """Messages as ``topic, partition, offset, ts, value`` text; a null value is an empty line."""
    return msgs.select(*MESSAGE_KEY, F.col("timestamp").alias("ts"), *extra,
                       F.coalesce(utf8("value"), F.lit("")).alias("value"))


def with_transfer_fields(lines: DataFrame, text: str = "value") -> DataFrame:
    """Add ``src_key, dst_key, amount, weight`` (null where a field does not parse)
    and ``n_fields``, the number of U+0001-separated fields."""
    parts = fields(text, TRANSFER_SEP)
    return (lines.withColumn("_parts", parts)
            .withColumn("n_fields", F.size("_parts"))
            .withColumn("src_key", field("_parts", 1))
            .withColumn("dst_key", field("_parts", 2))
            .withColumn("amount", parse_amount(field("_parts", 3)))
            .withColumn("weight", parse_int32(field("_parts", 4)))
            .drop("_parts"))


def transfer_reason(amount_needed: bool = True) -> Column:
    """First failed check of a parsed transfer line: 'fields', 'amount', 'count' or null."""
    r = F.when(F.col("n_fields") < 4, F.lit("fields"))
    if amount_needed:
        r = r.when(F.col("amount").isNull(), F.lit("amount"))
    return r.when(F.col("weight").isNull(), F.lit("count"))


def ingest_transfers(lines: DataFrame, text: str = "value", on_error: str = "drop",
                     amount_needed: bool = True) -> DataFrame:
    """Typed transfers from text lines, keeping the lines' other columns.

    ``on_error``: ``"drop"`` skips lines that do not parse, ``"fail"`` stops the job
    on the first one, ``"keep"`` keeps them with a ``reason`` column. A graph job
    passes ``amount_needed=False`` so an unused bad amount cannot reject an edge.
    """
    parsed = with_transfer_fields(lines, text).withColumn("reason", transfer_reason(amount_needed))
    if on_error == "keep":
        return parsed
    if on_error == "fail":
        return parsed.withColumn("_check", _fail_if(F.col("reason"), "transfer line")) \
            .where(F.col("_check").isNull()).drop("_check", "reason", "n_fields")
    return parsed.where(F.col("reason").isNull()).drop("reason", "n_fields")


def quarantine_transfers(lines: DataFrame, text: str = "value", amount_needed: bool = True) -> DataFrame:
    """Lines that do not parse, with the first reason each fails."""
    return (ingest_transfers(lines, text, "keep", amount_needed)
            .where(F.col("reason").isNotNull())
            .drop(*TRANSFER_COLUMNS, "n_fields"))


def transfer_messages(msgs: DataFrame, amount_needed: bool = True, keep_ts: bool = False) -> DataFrame:
    """Typed transfers of distinct messages:
    ``topic, partition, offset, [ts,] src_key, dst_key, amount, weight``.

    Lines are parsed before deduplication so that only the parsed columns are shuffled.
    """
    cols = [*MESSAGE_KEY, *(["ts"] if keep_ts else []), *TRANSFER_COLUMNS]
    typed = ingest_transfers(message_text(msgs), amount_needed=amount_needed).select(*cols)
    return typed.distinct()


def message_keys(msgs: DataFrame, min_fields: int = 2) -> DataFrame:
    """Payer and payee key text of distinct messages with at least ``min_fields`` fields."""
    parts = fields("value", TRANSFER_SEP)
    return (message_text(msgs)
            .select(*MESSAGE_KEY, "ts", parts.alias("_p"))
            .where(F.size("_p") >= min_fields)
            .select(*MESSAGE_KEY, "ts", field("_p", 1).alias("src_key"),
                    field("_p", 2).alias("dst_key")))


# ---------------------------------------------------------------- edges

def with_edge_fields(lines: DataFrame, text: str = "line") -> DataFrame:
    """Add ``src, dst, weight`` (null where they do not parse) and a ``reason``."""
    parts = fields(text, EDGE_SEP)
    out = (lines.withColumn("_parts", parts)
           .withColumn("src", parse_int64(field("_parts", 1)))
           .withColumn("dst", parse_int64(field("_parts", 2)))
           .withColumn("weight", parse_int32(field("_parts", 3))))
    reason = (F.when(F.size("_parts") < 3, F.lit("fields"))
              .when(F.col("src").isNull(), F.lit("src"))
              .when(F.col("dst").isNull(), F.lit("dst"))
              .when(F.col("weight").isNull(), F.lit("weight")))
    return out.withColumn("reason", reason).drop("_parts")


def ingest_edges(lines: DataFrame, text: str = "line", on_error: str = "drop") -> DataFrame:
    """Typed ``src, dst, weight`` edges from tab-separated lines (extra fields ignored)."""
    parsed = with_edge_fields(lines, text)
    if on_error == "keep":
        return parsed
    if on_error == "fail":
        return parsed.withColumn("_check", _fail_if(F.col("reason"), "edge line")) \
            .where(F.col("_check").isNull()).drop("_check", "reason")
    return parsed.where(F.col("reason").isNull()).drop("reason")


def quarantine_edges(lines: DataFrame, text: str = "line") -> DataFrame:
    return (with_edge_fields(lines, text).where(F.col("reason").isNotNull())
            .drop("src", "dst", "weight"))


# ---------------------------------------------------------------- readings

def numeric_readings(msgs: DataFrame, keep_invalid: bool = False,
                     extra: tuple[str, ...] = ("ts", "key")) -> DataFrame:
    """Distinct messages with ``reading``, the value as a 32-bit integer.

    A valid value is an optional sign and ASCII digits in the 32-bit range; anything
    else, null included, is invalid and skipped unless ``keep_invalid``. ``extra``
    picks the message time and key columns to keep (only kept columns are shuffled).
    """
    cols = {"ts": F.col("timestamp").alias("ts"), "key": utf8("key").alias("key")}
    out = msgs.select(*MESSAGE_KEY, *[cols[c] for c in extra],
                      parse_int32(utf8("value")).alias("reading")).distinct()
    return out if keep_invalid else out.where(F.col("reading").isNotNull())
