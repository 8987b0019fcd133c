"""Publishing file lines to topics, each file once.

Every line of the chosen files becomes one unkeyed message, written by the executors in
parallel: ``publish_files`` sends what a table of lines holds, ``publish_files_stream``
follows a landing folder. A ledger of published file paths (on shared storage) makes reruns
and retried batches skip files already sent. Files are recorded after their lines were
written: a send cut short is done again. A stored topic then replaces what the first attempt
left; a kafka topic may hold those lines twice, but never lacks any.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ..streaming.store import BatchStore
from .messages import to_message_rows, write_topic


def unpublished(lines: DataFrame, ledger: DataFrame | None) -> DataFrame:
    """Lines of files whose path is not in the ledger."""
    if ledger is None:
        return lines
    return lines.join(ledger.select("path").distinct(), "path", "left_anti")


def publish_files(lines: DataFrame, topic: str, ledger_path: str, *, servers: str | None = None,
                  acks: str = "all", fmt: str = "kafka", sink_path: str | None = None) -> int:
    """Publish ``path, line_no, value`` lines of files not yet in the ledger; returns the
    number of files published.

    Messages are unkeyed UTF-8 values. A stored topic (any other ``fmt`` than kafka) lies at
    ``sink_path``, one folder for each send, and keeps ``path`` and ``line_no`` beside them.
    """
    ledger = BatchStore(lines.sparkSession, ledger_path)
    sends = ledger.batches()
    todo = unpublished(lines, ledger.read("files") if sends else None).persist()
    try:
        files = todo.select("path").distinct()
        n = files.count()
        if n:
            number = max(sends, default=-1) + 1
            if fmt == "kafka":
                write_topic(to_message_rows(todo, "value"), topic, servers=servers, acks=acks)
            else:
                (todo.select(F.lit(None).cast("string").alias("key"), "value", F.lit(topic).alias("topic"), "path", "line_no")
                 .write.mode("overwrite").format(fmt).save(f"{sink_path}/send={number}"))
            ledger.write(number, files=files)
        return n
    finally:
        todo.unpersist()


def publish_files_stream(lines: DataFrame, topic: str, ledger_path: str, checkpoint: str, *,
                         servers: str | None = None, acks: str = "all", fmt: str = "kafka",
                         sink_path: str | None = None, every: str | None = None) -> StreamingQuery:
    """Publish each new file of a stream of ``path, line_no, value`` lines once.

    A batch must hold whole files, as those of ``stream_lines`` do. Runs on an interval
    (``every``) or until the folder is drained. Files stay sent when the checkpoint is lost.
    """
    def send(batch: DataFrame, _: int) -> None:
        publish_files(batch, topic, ledger_path, servers=servers, acks=acks, fmt=fmt, sink_path=sink_path)

    writer = lines.writeStream.option("checkpointLocation", checkpoint).foreachBatch(send)
    return (writer.trigger(processingTime=every) if every else writer.trigger(availableNow=True)).start()


def publish_rows(rows: DataFrame, topic: str, *, servers: str | None = None, acks: str = "all",
                 fmt: str = "kafka", sink_path: str | None = None) -> None:
    """Publish ``key, value`` rows (keyed text messages) to a topic."""
    write_topic(rows.select(F.col("key").cast("string"), F.col("value").cast("string")), topic,
                servers=servers, acks=acks, fmt=fmt, path=sink_path)
