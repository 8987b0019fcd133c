"""Message topics: reading, decoding and publishing.

Messages have the schema a topic consumer delivers (``key, value, topic, partition,
offset, timestamp, timestampType``). A message is identified by
``(topic, partition, offset)``; a redelivered message is an exact copy and counts once.

Batch jobs read a stored message table; streaming jobs read topics through Spark's
``kafka`` source, or any file format holding rows with the same schema (used to
replay stored topics and in tests).
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.text import utf8

MESSAGE_KEY = ["topic", "partition", "offset"]

MESSAGE_SCHEMA = T.StructType([
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("timestampType", T.IntegerType()),
])


def read_messages(spark: SparkSession, path: str) -> DataFrame:
    """A stored message table (parquet) as a batch DataFrame."""
    return spark.read.parquet(path)


def read_topics(spark: SparkSession, topics: Iterable[str] | None = None, *,
                servers: str | None = None, starting: str = "earliest",
                fmt: str = "kafka", path: str | None = None, file_glob: str | None = None,
                max_files_per_trigger: int | None = None,
                options: dict[str, str] | None = None) -> DataFrame:
    """Read one or several topics as one stream of messages.

    With ``fmt="kafka"`` this subscribes to ``topics`` on ``servers`` from the
    ``starting`` offsets. With a file format (``"parquet"``), ``path`` is a folder of
    stored message rows; ``file_glob`` picks files in it and ``topics`` filters rows.
    """
    topics = list(topics) if topics is not None else None
    if fmt == "kafka":
        reader = (spark.readStream.format("kafka")
                  .option("kafka.bootstrap.servers", servers)
                  .option("subscribe", ",".join(topics or []))
                  .option("startingOffsets", starting))
        for k, v in (options or {}).items():
            reader = reader.option(k, v)
        return reader.load()
    reader = spark.readStream.schema(MESSAGE_SCHEMA).format(fmt)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    for k, v in (options or {}).items():
        reader = reader.option(k, v)
    df = reader.load(path)
    if topics:
        df = df.where(F.col("topic").isin(topics))
    return df


def one_per_message(df: DataFrame) -> DataFrame:
    """Keep one row per message of a projection that includes the message key.

    A redelivered message is an exact copy, so rows that agree on
    ``(topic, partition, offset)`` agree on every column derived from the message.
    A distinct over the projected columns is then the same as keeping one row per key,
    and it runs as a combining hash aggregate (keeping the first row of each key would
    need a sort-based aggregate for string columns).
    """
    return df.distinct()


def distinct_messages(df: DataFrame, *cols: str) -> DataFrame:
    """Keep one row per message, projecting ``cols`` (all when empty) first.

    Projecting before deduplicating only shrinks the shuffle.
    """
    if cols:
        keep = list(dict.fromkeys([*MESSAGE_KEY, *cols]))
        df = df.select(*keep)
    return one_per_message(df)


def decode_messages(df: DataFrame) -> DataFrame:
    """One row per distinct message with key and value decoded from UTF-8.

    Invalid byte sequences become U+FFFD; null keys and values stay null.
    Columns: topic, partition, offset, ts, key, value.
    """
    return distinct_messages(
        df.select("topic", "partition", "offset", F.col("timestamp").alias("ts"),
                  utf8("key").alias("key"), utf8("value").alias("value")))


def to_message_rows(df: DataFrame, value: str, key: str | None = None) -> DataFrame:
    """Project rows to the ``key, value`` string columns of a topic message."""
    k = F.col(key).cast("string") if key else F.lit(None).cast("string")
    return df.select(k.alias("key"), F.col(value).cast("string").alias("value"))


def write_topic(df: DataFrame, topic: str, *, servers: str | None = None,
                acks: str = "all", fmt: str = "kafka", path: str | None = None,
                mode: str = "append") -> None:
    """Publish ``key, value`` rows as UTF-8 messages; executors write in parallel.

    ``acks="all"`` waits for every in-sync replica. A file format writes the rows with
    a ``topic`` column to ``path`` instead (a stored topic).
    """
    rows = df.select(F.col("key").cast("string"), F.col("value").cast("string"))
    if fmt == "kafka":
        (rows.write.format("kafka")
         .option("kafka.bootstrap.servers", servers)
         .option("kafka.acks", acks)
         .option("topic", topic)
         .save())
        return
    rows.withColumn("topic", F.lit(topic)).write.mode(mode).format(fmt).save(path)


def kafka_sink_options(servers: str, topic: str, acks: str = "all") -> dict[str, str]:
    """Options of a streaming kafka sink that waits for all replicas."""
    return {"kafka.bootstrap.servers": servers, "topic": topic, "kafka.acks": acks}
