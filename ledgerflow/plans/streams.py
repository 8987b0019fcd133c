"""Streaming jobs run over stored topic tables until drained, returning their final result.

Each function takes ``(spark, tables_dir)``, replays the stored message table as a
stream (the file source plays the part of the topic), runs the streaming job with
an ``availableNow`` trigger under a fresh folder below the shared checkpoint
folder, and returns the job's final output table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import scratch_path
from ..sources import landed_lines, read_table, read_topics
from ..sources.messages import MESSAGE_KEY
from ..operators.parse import ingest_transfers, numeric_readings
from ..streaming import growing, velocity, windows
from ..streaming import jobs as J
from ..streaming.store import BatchStore
from .landing import DEFAULT_FOLDER


def _table_files(tables_dir: str, table: str) -> str:
    """A pattern for the stored table, be it one file or a folder of files.

    The file source takes a plain path to be a folder; a pattern may match either.
    """
    return f"{tables_dir.rstrip('/')}/{{{table}}}.parquet"


def topic_stream(spark: SparkSession, tables_dir: str, table: str,
                 max_files: int | None = None) -> DataFrame:
    """A stored message table replayed as a stream of messages."""
    return read_topics(spark, fmt="parquet", path=_table_files(tables_dir, table), max_files_per_trigger=max_files)


def _run(*queries) -> None:
    for q in queries:
        q.awaitTermination()
        if q.exception() is not None:
            raise q.exception()


def _newest_batch(spark: SparkSession, out: str) -> DataFrame:
    batches = spark.read.parquet(out)
    newest = batches.select(F.max("batch_id")).scalar()
    return batches.where(F.col("batch_id") == newest).drop("batch_id")


def running_transfer_totals_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Final per-payer-id totals of the running-totals stream (quarantine kept aside)."""
    root = scratch_path(spark, "running-totals")
    msgs = topic_stream(spark, tables_dir, "transfer_msgs")
    _run(J.running_totals_stream(msgs, f"{root}/totals", f"{root}/ck/totals"),
         J.quarantine_stream(J.transfer_stream_lines(topic_stream(spark, tables_dir, "transfer_msgs")),
                             f"{root}/quarantine", f"{root}/ck/quarantine"))
    return _newest_batch(spark, f"{root}/totals")


def running_transfer_counts_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Final per-payer-id message counts of the running-count stream."""
    root = scratch_path(spark, "running-counts")
    _run(J.running_counts_stream(topic_stream(spark, tables_dir, "transfer_msgs"),
                                 f"{root}/counts", f"{root}/ck"))
    return _newest_batch(spark, f"{root}/counts")


def running_amount_sums_double_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Final per-payer-id floating-point amount sums of the running-sum stream."""
    root = scratch_path(spark, "running-double-sums")
    _run(J.running_double_sums_stream(topic_stream(spark, tables_dir, "transfer_msgs"),
                                      f"{root}/sums", f"{root}/ck"))
    return _newest_batch(spark, f"{root}/sums")


def transfer_graph_summary_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The summary row written after the last batch of the growing-graph stream."""
    root = scratch_path(spark, "graph-summary")
    _run(J.graph_summary_stream(topic_stream(spark, tables_dir, "transfer_msgs"),
                                f"{root}/summary", f"{root}/ck/summary"),
         J.quarantine_stream(J.transfer_stream_lines(topic_stream(spark, tables_dir, "transfer_msgs")),
                             f"{root}/quarantine", f"{root}/ck/quarantine", amount_needed=False))
    return _newest_batch(spark, f"{root}/summary")


def transfer_graph_edges_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All edges written by the insert-only graph stream."""
    root = scratch_path(spark, "graph-edges")
    _run(*J.graph_edges_stream(topic_stream(spark, tables_dir, "transfer_msgs"), root, f"{root}/ck"))
    return spark.read.parquet(f"{root}/edges").drop("batch_id")


def resumable_transfer_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed transfers written by the incremental ingest stream (quarantine kept aside)."""
    root = scratch_path(spark, "transfer-ingest")
    _run(J.transfer_ingest_stream(topic_stream(spark, tables_dir, "transfer_msgs"), root, f"{root}/ck"))
    return spark.read.parquet(f"{root}/transfers").drop("batch_id")


def payer_hourly_totals_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current hourly payer totals from the update log of the hourly-totals stream."""
    root = scratch_path(spark, "hourly-totals")
    _run(J.hourly_totals_stream(topic_stream(spark, tables_dir, "transfer_msgs"),
                                f"{root}/totals", f"{root}/ck"))
    return J.latest_rows(spark.read.parquet(f"{root}/totals"), ["payer_key", "window_start"])


def moving_average_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All rows appended by the stateful moving-average stream (n = 3 per partition)."""
    root = scratch_path(spark, "moving-average")
    msgs = topic_stream(spark, tables_dir, "reading_msgs")
    readings = numeric_readings(msgs, keep_invalid=True, extra=()).select(*MESSAGE_KEY, "reading")
    _run(J.moving_average_stream(readings, f"{root}/out", f"{root}/ck", n=3))
    return spark.read.parquet(f"{root}/out")


def edge_line_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored edge feed replayed as a stream."""
    return (spark.readStream.schema(read_table(spark, tables_dir, "edge_lines").schema)
            .parquet(_table_files(tables_dir, "edge_lines")))


def edge_log_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The cumulative edge log written by the edge-log stream."""
    root = scratch_path(spark, "edge-log")
    _run(J.edge_log_stream(edge_line_stream(spark, tables_dir), root, f"{root}/ck"))
    return spark.read.parquet(f"{root}/log").drop("batch_id")


def edge_log_with_start_list(spark: SparkSession, tables_dir: str,
                             start: tuple[tuple[int, int, int], ...] = ((2, 1, 7), (2, 4, 2))) -> DataFrame:
    """The edge list grown from ``start``, newest two seconds in front, with gapless positions."""
    root = scratch_path(spark, "edge-list")
    first = spark.createDataFrame([(n, *e) for n, e in enumerate(start)], "place long, src long, dst long, weight int")
    _run(growing.edge_list_stream(edge_line_stream(spark, tables_dir), first, root, f"{root}/ck"))
    return growing.edge_list(BatchStore(spark, root))


def transfer_graph_from_history_stream(spark: SparkSession, tables_dir: str, folder: str = DEFAULT_FOLDER) -> DataFrame:
    """Vertices of the graph that starts from a landing folder's files and grows with the topics."""
    root = scratch_path(spark, "history-graph")
    history = ingest_transfers(landed_lines(read_table(spark, tables_dir, "landed_files"), folder), amount_needed=False)
    _run(growing.history_graph_stream(topic_stream(spark, tables_dir, "transfer_msgs"), history, root, f"{root}/ck"))
    return growing.vertex_degrees(growing.graph_as_of(BatchStore(spark, root)))


def payer_velocity_alerts(spark: SparkSession, tables_dir: str, factor: float = 3) -> DataFrame:
    """Hours in which a payer sent over ``factor`` times its median hourly transfers."""
    root = scratch_path(spark, "velocity")
    _run(velocity.velocity_alert_stream(topic_stream(spark, tables_dir, "transfer_msgs"), f"{root}/alerts", f"{root}/ck", factor))
    return velocity.current_alerts(spark.read.parquet(f"{root}/alerts"))


def windowed_word_count_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every ten-minute window, ending every two seconds, of the streamed text messages."""
    root = scratch_path(spark, "word-windows")
    msgs = topic_stream(spark, tables_dir, "text_msgs").where("value is not null")
    lines = J.transfer_stream_lines(msgs).select("ts", "value")
    _run(windows.word_window_stream(lines, root, f"{root}/ck"))
    return windows.all_word_windows(BatchStore(spark, root))
