"""Transfer-graph and edge-graph jobs over a folder of tables.

Each job takes ``(spark, tables_dir)`` and returns a DataFrame. Transfer graphs come
from the ``transfer_msgs`` topic table: one edge per distinct message whose line
has four fields and a valid transfer count, from the payer's vertex id to the
payee's. Edge graphs come from the socket-style ``edge_lines`` table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.ids import vertex_id
from ..operators import graph as G
from ..operators.parse import ingest_edges, message_keys, quarantine_edges, transfer_messages
from ..operators.series import running_total
from ..sources import read_table


# ---------------------------------------------------------------- inputs

def transfer_edge_keys(spark: SparkSession, tables_dir: str, keep_ts: bool = False) -> DataFrame:
    """Key-level edges of the transfer graph: one row per distinct message whose line
    has four fields and a valid count (``src_key, dst_key, weight``)."""
    return transfer_messages(read_table(spark, tables_dir, "transfer_msgs"),
                             amount_needed=False, keep_ts=keep_ts)


def transfer_id_edges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``src, dst, weight`` id edges of the transfer graph, one per distinct message."""
    e = transfer_edge_keys(spark, tables_dir)
    return e.select(vertex_id("src_key").alias("src"), vertex_id("dst_key").alias("dst"), "weight")


def transfer_pair_edges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``src, dst, n``: the transfer multigraph as distinct id pairs with multiplicity.

    Messages are first combined per key pair, so ids are computed once per pair."""
    e = transfer_edge_keys(spark, tables_dir)
    pairs = e.groupBy("src_key", "dst_key").agg(F.count("*").alias("n"))
    return (pairs.select(vertex_id("src_key").alias("src"), vertex_id("dst_key").alias("dst"), "n")
            .groupBy("src", "dst").agg(F.sum("n").alias("n")))


def edge_line_edges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``line_id, received, src, dst, weight`` for every valid edge line."""
    return ingest_edges(read_table(spark, tables_dir, "edge_lines"))


def events_transfer_edges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Transfers derived from the shared ``events`` table: payer is the MD5 of the user
    id, payee the MD5 of the event's ``k`` property, count ``1 + event_id mod 3``.
    Events missing either endpoint give no edge."""
    ev = read_table(spark, tables_dir, "events")
    k = F.get_json_object("props", "$.k")
    return ev.where(F.col("user_id").isNotNull() & k.isNotNull()).select(
        F.md5(F.col("user_id").cast("string")).alias("src_key"),
        F.md5(k).alias("dst_key"),
        (F.lit(1) + F.pmod("event_id", F.lit(3))).cast("int").alias("weight"))


# ---------------------------------------------------------------- summaries

def events_transfer_graph_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Size and top out-, in- and total-degree accounts of the events transfer graph."""
    return G.summarize_degrees(G.key_degrees(events_transfer_edges(spark, tables_dir)))


def transfer_graph_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Size and top out-, in- and total-degree vertices of the transfer graph."""
    return G.summarize_degrees(G.key_degrees(transfer_edge_keys(spark, tables_dir)))


def seeded_graph_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The summary with a seed vertex 0 and seed self-loop (0, 0) in the graph first."""
    return G.summarize_degrees(G.seed_degrees(G.key_degrees(transfer_edge_keys(spark, tables_dir))))


def transfer_degrees(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Out-, in- and total degree of every vertex of the transfer graph."""
    return G.key_degrees(transfer_edge_keys(spark, tables_dir))


def transfer_out_degrees(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Edges leaving each vertex with at least one outgoing edge."""
    return G.out_degrees(transfer_degrees(spark, tables_dir))


def transfer_in_degrees(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Edges entering each vertex with at least one incoming edge."""
    return G.in_degrees(transfer_degrees(spark, tables_dir))


def transfer_degree_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of vertices per total degree and their share of edge ends."""
    return G.degree_distribution(transfer_degrees(spark, tables_dir))


def transfer_weighted_degrees(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per vertex, 64-bit sums of transfer counts sent and received."""
    w = G.key_degrees(transfer_edge_keys(spark, tables_dir), weight=F.col("weight").cast("bigint"))
    return w.select("id", F.col("out_degree").alias("out_weight"),
                    F.col("in_degree").alias("in_weight"))


def hourly_graph_snapshots(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Summary of the growing transfer graph at the end of every hour of message time."""
    return G.hourly_snapshots(transfer_edge_keys(spark, tables_dir, keep_ts=True))


def transfer_graph_vertices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per vertex id with its smallest account key and the number of keys."""
    e = transfer_edge_keys(spark, tables_dir)
    keys = e.select(F.explode(F.array("src_key", "dst_key")).alias("key"))
    return G.key_vertices(keys)


def account_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every account key in lines with at least two fields, with its vertex id."""
    k = message_keys(read_table(spark, tables_dir, "transfer_msgs"))
    keys = k.select(F.explode(F.array("src_key", "dst_key")).alias("key")).distinct()
    return keys.select("key", vertex_id("key").alias("id"))


def hash_collisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct account keys (from transfer lines and the directory) sharing a vertex id."""
    k = message_keys(read_table(spark, tables_dir, "transfer_msgs"))
    keys = k.select(F.explode(F.array("src_key", "dst_key")).alias("key"))
    d = read_table(spark, tables_dir, "account_directory").select(F.col("account_key").alias("key"))
    return G.id_collisions(keys.unionByName(d))


# ---------------------------------------------------------------- edge-line graph

def people_graph(spark: SparkSession, tables_dir: str) -> G.Graph:
    """Property graph of the ``people`` vertex table and the valid edge lines."""
    people = read_table(spark, tables_dir, "people").select(
        F.col("vertex_id").alias("id"), "name", "age")
    edges = edge_line_edges(spark, tables_dir).select("src", "dst", "weight")
    return G.build_graph(people, edges)


def edge_graph_size(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct vertices (people and edge endpoints) and edges of the edge-line graph."""
    return G.graph_size(people_graph(spark, tables_dir))


def edge_max_degree_vertices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top vertex by out-, in- and total degree of the edge-line graph."""
    return G.max_degree_vertices(G.degrees(edge_line_edges(spark, tables_dir)))


def people_graph_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Vertices of the people graph with attributes and edge counts."""
    g = people_graph(spark, tables_dir)
    deg = G.degrees(g.edges).select("id", "out_degree", "in_degree")
    return (g.vertices.join(deg, "id", "left")
            .select("id", "name", "age",
                    F.coalesce("out_degree", F.lit(0)).cast("bigint").alias("out_degree"),
                    F.coalesce("in_degree", F.lit(0)).cast("bigint").alias("in_degree")))


def edge_report_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every valid edge line rendered as ``srcId: S dstId: D attr: W``."""
    return G.edge_report(edge_line_edges(spark, tables_dir).select("line_id", "src", "dst", "weight"))


def quarantine_edge_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Edge lines that do not parse, with the first failed check: fields, src, dst, weight."""
    return quarantine_edges(read_table(spark, tables_dir, "edge_lines")).select("line_id", "line", "reason")


def edge_log_lengths(spark: SparkSession, tables_dir: str, batch_seconds: int = 2) -> DataFrame:
    """Running edge-log length after each arrival batch ``[2k, 2k + 2)`` seconds of ``received``.

    One row per batch with a valid edge; the running sum is blocked over batch numbers,
    so the table of batches is never ordered in a single task.
    """
    step = batch_seconds * 1_000_000
    e = edge_line_edges(spark, tables_dir)
    per_batch = e.groupBy(F.floor(F.unix_micros("received") / step).alias("k")) \
        .agg(F.count("*").alias("batch_edges"))
    run = running_total(per_batch, "k", "batch_edges", "log_length")
    return run.select(F.timestamp_micros((F.col("k") + 1) * step).alias("batch_end"), "batch_edges",
                      "log_length")
