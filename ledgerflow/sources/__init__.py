"""Sources and sinks: stored tables, message topics, landing folders."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from .messages import (
    MESSAGE_KEY, MESSAGE_SCHEMA, decode_messages, distinct_messages, read_messages,
    read_topics, to_message_rows, write_topic,
)


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read the parquet table ``name`` from a folder of tables."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def preview(df: DataFrame, n: int = 10, order_by: list | None = None) -> DataFrame:
    """The first ``n`` rows of a result, in ``order_by`` order when given (a top-n, not a sort)."""
    return (df.orderBy(*order_by) if order_by else df).limit(n)


__all__ = [
    "read_table", "preview",
    "MESSAGE_KEY", "MESSAGE_SCHEMA", "decode_messages",
    "distinct_messages", "read_messages", "read_topics", "to_message_rows", "write_topic",
]
