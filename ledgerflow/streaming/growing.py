"""Streams that grow a stored graph or edge list from a given start."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ..functions.ids import vertex_id
from ..operators import graph as G
from ..operators.parse import ingest_edges, ingest_transfers
from ..operators.series import running_total
from .jobs import _trigger, transfer_stream_lines
from .store import START, BatchStore


# ---------------------------------------------------------------- graph with a history

def _graph_rows(transfers: DataFrame) -> tuple[DataFrame, DataFrame]:
    keys = transfers.select(F.explode(F.array("src_key", "dst_key")).alias("key")).distinct()
    return G.transfer_edges(transfers), keys.select(vertex_id("key").alias("id"), "key")


def history_graph_stream(msgs: DataFrame, start: DataFrame, path: str, checkpoint: str,
                         dedupe: bool | str = True, every: str | None = None) -> StreamingQuery:
    """Grow the graph of ``start`` by the transfers of a message stream.

    ``start`` holds past transfers (``src_key, dst_key, weight``). It is stored once, before the
    first batch; a later run finds it there. Each batch adds its edges and the keys not seen
    before. ``graph_as_of`` reads the graph as it stood after any batch.
    """
    spark = start.sparkSession
    if START not in BatchStore(spark, path).batches():
        edges, vertices = _graph_rows(start)
        BatchStore(spark, path).write(START, edges=edges, vertices=vertices)
    transfers = ingest_transfers(transfer_stream_lines(msgs, dedupe), amount_needed=False)

    def write(batch: DataFrame, batch_id: int) -> None:
        store = BatchStore(batch.sparkSession, path)
        batch.persist()
        try:
            edges, vertices = _graph_rows(batch)
            known = store.read("vertices", batch_id - 1).select("key")
            store.write(batch_id, edges=edges, vertices=vertices.join(known, "key", "left_anti"))
        finally:
            batch.unpersist()

    w = transfers.select("src_key", "dst_key", "weight").writeStream.option("checkpointLocation", checkpoint)
    return _trigger(w.foreachBatch(write), every).start()


def graph_as_of(store: BatchStore, batch_id: int | None = None) -> G.Graph:
    """The stored graph after batch ``batch_id`` (the newest when None; -1 is the start).

    Vertices are ``id, key, from_start``: the smallest of an id's keys and whether the starting
    graph has it. Edges are ``src, dst, weight``.
    """
    seen = store.read("vertices", batch_id)
    vertices = seen.groupBy("id").agg(F.min("key").alias("key"), (F.min("batch_id") == START).alias("from_start"))
    return G.Graph(vertices, store.read("edges", batch_id).select("src", "dst", "weight"))


def vertex_degrees(graph: G.Graph) -> DataFrame:
    """All vertices with their attributes, ``out_degree`` and ``in_degree`` (0 without edges)."""
    counts = G.degrees(graph.edges).select("id", "out_degree", "in_degree")
    return graph.vertices.join(counts, "id", "left").na.fill(0, ["out_degree", "in_degree"])


# ---------------------------------------------------------------- edge list with a start

def edge_list_stream(lines: DataFrame, start: DataFrame, path: str, checkpoint: str, seconds: int = 2,
                     every: str | None = None) -> StreamingQuery:
    """Grow an edge list from ``start`` (``place, src, dst, weight``) by a stream of edge lines.

    Edges belong to the interval of ``seconds`` in which their line was received, however the
    stream is cut into batches. The starting list is stored once. ``edge_list`` numbers the list,
    ``edge_list_lengths`` reports how long it was after each interval.
    """
    spark = start.sparkSession
    if START not in BatchStore(spark, path).batches():
        BatchStore(spark, path).write(START, edges=start.select(
            F.col("place").cast("long").alias("line_id"), "src", "dst", "weight", F.lit(None).cast("timestamp").alias("batch_end")))
    end = F.timestamp_seconds((F.floor(F.unix_micros("received") / (seconds * 1_000_000)) + 1) * seconds)

    def write(batch: DataFrame, batch_id: int) -> None:
        edges = ingest_edges(batch).select("line_id", "src", "dst", "weight", end.alias("batch_end"))
        BatchStore(batch.sparkSession, path).write(batch_id, edges=edges)

    return _trigger(lines.writeStream.option("checkpointLocation", checkpoint).foreachBatch(write), every).start()


def _interval_sizes(edges: DataFrame) -> DataFrame:
    """Edges per interval; ``n`` numbers intervals by time, in seconds. The start has -1."""
    number = F.coalesce(F.unix_seconds("batch_end"), F.lit(-1))
    return edges.groupBy("batch_end").agg(F.count("*").alias("size")).withColumn("n", number)


def edge_list(store: BatchStore) -> DataFrame:
    """The whole list, newest interval in front: ``position, src, dst, weight, line_id, batch_end``.

    Positions count from 1 without gaps. Each interval is numbered by itself, after the edges of
    all newer ones.
    """
    edges = store.read("edges").drop("batch_id")
    newest_first = running_total(_interval_sizes(edges).withColumn("n", -F.col("n")), "n", "size", "up_to")
    before = newest_first.select("batch_end", (F.col("up_to") - F.col("size")).alias("before"))
    inside = F.row_number().over(Window.partitionBy("batch_end").orderBy("line_id"))
    placed = edges.join(before, edges["batch_end"].eqNullSafe(before["batch_end"])).drop(before["batch_end"])
    return placed.select((F.col("before") + inside).alias("position"), "src", "dst", "weight",
                         F.when(F.col("batch_end").isNotNull(), F.col("line_id")).alias("line_id"), "batch_end")


def edge_list_lengths(store: BatchStore) -> DataFrame:
    """``batch_end, length``: the list's length after each interval with edges; null for the start."""
    sizes = _interval_sizes(store.read("edges"))
    return running_total(sizes, "n", "size", "length").select("batch_end", "length")
