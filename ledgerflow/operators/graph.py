"""Property graphs as a pair of DataFrames, and their size and degree measures.

A ``Graph`` is ``vertices`` (``id`` plus attribute columns, one row per id) and
``edges`` (``src, dst`` plus attributes; parallel edges and self-loops allowed).

Degree measures are partial-then-final hash aggregates: each task combines its own
rows before the shuffle, so a vertex holding a large share of all edges costs one
row per task, not one row per edge. Summaries then reduce the per-vertex table to a
single row. Ties between vertices go to the smallest id.

Transfer graphs are keyed by account key strings. Their per-key counts are
aggregated first and the vertex id hash is applied to the distinct keys only, then
counts are merged again by id so that colliding keys share a vertex.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ..functions.ids import vertex_id

SUMMARY_COLUMNS = ["num_vertices", "num_edges", "max_out_id", "max_out_degree",
                   "max_in_id", "max_in_degree", "max_id", "max_degree"]


@dataclass(frozen=True)
class Graph:
    vertices: DataFrame
    edges: DataFrame


# ---------------------------------------------------------------- building

def build_graph(vertices: DataFrame | None, edges: DataFrame, id_col: str = "id") -> Graph:
    """A graph whose vertex table has one row per id.

    A duplicate id keeps the attributes of its smallest attribute tuple (nulls first);
    endpoints missing from ``vertices`` are added with null attributes; vertices
    without edges stay.
    """
    ends = endpoint_ids(edges)
    if vertices is None:
        return Graph(ends, edges)
    attrs = [c for c in vertices.columns if c != id_col]
    v = vertices.withColumnRenamed(id_col, "id")
    if attrs:
        v = (v.groupBy("id").agg(F.min(F.struct(*attrs)).alias("_a"))
             .select("id", *[F.col(f"_a.{a}").alias(a) for a in attrs]))
    else:
        v = v.select("id").distinct()
    return Graph(v.join(ends, "id", "full"), edges)


def endpoint_ids(edges: DataFrame) -> DataFrame:
    """Distinct vertex ids touching an edge."""
    return edges.select(F.explode(F.array("src", "dst")).alias("id")).distinct()


def transfer_edges(transfers: DataFrame, id_of=vertex_id) -> DataFrame:
    """One edge per transfer: payer id to payee id, weighted by the transfer count.

    ``id_of`` maps a key column to an id column; the default is the base-131 hash.
    """
    return transfers.select(id_of(F.col("src_key")).alias("src"), id_of(F.col("dst_key")).alias("dst"),
                            "weight")


def transfer_vertices(transfers: DataFrame, known: DataFrame | None = None) -> DataFrame:
    """``id, key``: one vertex per id among the payer and payee keys (plus ``known``
    vertices with ``id, key``), keeping the smallest key of colliding ids."""
    keys = transfers.select(F.explode(F.array("src_key", "dst_key")).alias("key")).distinct()
    v = keys.select(vertex_id("key").alias("id"), "key")
    if known is not None:
        v = v.unionByName(known.select("id", "key"))
    return (v.groupBy("id").agg(F.min(F.col("key").cast("binary")).alias("_k"))
            .select("id", F.col("_k").cast("string").alias("key")))


def append_edges(edges: DataFrame, new_edges: DataFrame) -> DataFrame:
    """Bag union of two edge tables; duplicates stay."""
    return edges.unionByName(new_edges)


# ---------------------------------------------------------------- degrees

def _endpoint_flags(edges: DataFrame, src: str, dst: str, weight: Column | None = None) -> DataFrame:
    w = weight if weight is not None else F.lit(1).cast("bigint")
    zero = F.lit(0).cast("bigint")
    return edges.select(F.inline(F.array(
        F.struct(F.col(src).alias("v"), w.alias("o"), zero.alias("i")),
        F.struct(F.col(dst).alias("v"), zero.alias("o"), w.alias("i")))))


def degrees(edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """``id, out_degree, in_degree, degree`` for every vertex touching an edge.

    A self-loop adds one to each direction and two to the total.
    """
    flags = _endpoint_flags(edges, src, dst)
    return (flags.groupBy(F.col("v").alias("id"))
            .agg(F.sum("o").alias("out_degree"), F.sum("i").alias("in_degree"))
            .withColumn("degree", F.col("out_degree") + F.col("in_degree")))


def key_degrees(edges: DataFrame, src_key: str = "src_key", dst_key: str = "dst_key",
                weight: Column | None = None) -> DataFrame:
    """Degrees of a graph whose endpoints are string keys, by vertex id.

    Counts are combined per key, the id is computed once per distinct key, and the
    per-key counts are merged by id. ``weight`` sums a column instead of counting.
    """
    flags = _endpoint_flags(edges, src_key, dst_key, weight)
    per_key = flags.groupBy("v").agg(F.sum("o").alias("o"), F.sum("i").alias("i"))
    return (per_key.select(vertex_id("v").alias("id"), "o", "i")
            .groupBy("id").agg(F.sum("o").alias("out_degree"), F.sum("i").alias("in_degree"))
            .withColumn("degree", F.col("out_degree") + F.col("in_degree")))


def out_degrees(deg: DataFrame) -> DataFrame:
    return deg.where(F.col("out_degree") > 0).select("id", "out_degree")


def in_degrees(deg: DataFrame) -> DataFrame:
    return deg.where(F.col("in_degree") > 0).select("id", "in_degree")


def _top(degree: str) -> Column:
    return F.max(F.when(F.col(degree) > 0, F.struct(F.col(degree).alias("d"), (-F.col("id")).alias("n"))))


def summarize_degrees(deg: DataFrame, extra_vertices: DataFrame | None = None) -> DataFrame:
    """One summary row from a per-vertex degree table.

    ``num_vertices`` counts the degree table's ids plus ``extra_vertices`` ids without
    edges; ``num_edges`` is the sum of out-degrees (0 without edges); the maxima are
    null without edges.
    """
    d = deg.select("id", "out_degree", "in_degree",
                   (F.col("out_degree") + F.col("in_degree")).alias("degree"))
    if extra_vertices is not None:
        zero = F.lit(0).cast("bigint")
        iso = extra_vertices.select("id").distinct().join(d.select("id"), "id", "left_anti")
        d = d.unionByName(iso.select("id", zero.alias("out_degree"), zero.alias("in_degree"),
                                     zero.alias("degree")))
    agg = d.agg(
        F.count("*").alias("num_vertices"),
        F.coalesce(F.sum("out_degree"), F.lit(0)).cast("bigint").alias("num_edges"),
        _top("out_degree").alias("o"), _top("in_degree").alias("i"), _top("degree").alias("t"))
    return agg.select(
        "num_vertices", "num_edges",
        (-F.col("o.n")).alias("max_out_id"), F.col("o.d").cast("bigint").alias("max_out_degree"),
        (-F.col("i.n")).alias("max_in_id"), F.col("i.d").cast("bigint").alias("max_in_degree"),
        (-F.col("t.n")).alias("max_id"), F.col("t.d").cast("bigint").alias("max_degree"))


def graph_summary(graph: Graph) -> DataFrame:
    """Size and top vertices of a graph, isolated vertices included in the count."""
    return summarize_degrees(degrees(graph.edges), graph.vertices)


def seed_degrees(deg: DataFrame) -> DataFrame:
    """Add the seed vertex 0 with its self-loop (out 1, in 1) to a degree table."""
    one = F.lit(1).cast("bigint")
    seed = deg.sparkSession.range(1).select(
        F.lit(0).cast("bigint").alias("id"), one.alias("out_degree"), one.alias("in_degree"))
    return (deg.select("id", "out_degree", "in_degree").unionByName(seed)
            .groupBy("id").agg(F.sum("out_degree").alias("out_degree"),
                               F.sum("in_degree").alias("in_degree")))


def graph_size(graph: Graph) -> DataFrame:
    """One row: ``num_vertices`` (distinct ids) and ``num_edges`` (duplicates included)."""
    one, zero = F.lit(1).cast("bigint"), F.lit(0).cast("bigint")
    marks = graph.vertices.select(one.alias("v"), zero.alias("e")).unionByName(
        graph.edges.select(zero.alias("v"), one.alias("e")))
    return marks.agg(F.coalesce(F.sum("v"), zero).alias("num_vertices"),
                     F.coalesce(F.sum("e"), zero).alias("num_edges"))


def max_degree_vertices(deg: DataFrame) -> DataFrame:
    """``direction, id, degree``: the top vertex for 'out', 'in' and 'total' degree.

    No rows when there are no edges.
    """
    s = summarize_degrees(deg)
    rows = F.array(
        F.struct(F.lit("out").alias("direction"), F.col("max_out_id").alias("id"),
                 F.col("max_out_degree").alias("degree")),
        F.struct(F.lit("in").alias("direction"), F.col("max_in_id").alias("id"),
                 F.col("max_in_degree").alias("degree")),
        F.struct(F.lit("total").alias("direction"), F.col("max_id").alias("id"),
                 F.col("max_degree").alias("degree")))
    return s.select(F.inline(rows)).where(F.col("id").isNotNull())


def max_degree_vertex(deg: DataFrame, direction: str = "total") -> DataFrame:
    """``id, degree`` of the top vertex by 'out', 'in' or 'total' degree (smallest id on ties)."""
    return max_degree_vertices(deg).where(F.col("direction") == direction).select("id", "degree")


def degree_distribution(deg: DataFrame) -> DataFrame:
    """``degree, vertices, edges_share``: how many vertices have each total degree."""
    counts = deg.groupBy("degree").agg(F.count("*").alias("vertices"))
    # One row per distinct degree value: a small table, so a global window is cheap.
    twice_edges = F.sum(F.col("degree") * F.col("vertices")).over(Window.partitionBy())
    return counts.select("degree", "vertices",
                         (F.col("degree") * F.col("vertices") / twice_edges).cast("double")
                         .alias("edges_share"))


# ---------------------------------------------------------------- growth over time

def hourly_snapshots(edge_keys: DataFrame, ts: str = "ts", hours: int = 1) -> DataFrame:
    """Summary of the growing graph at the end of every hour from first to last edge.

    Degrees only grow, so each hour's leader is the best (degree, -id) among all
    per-vertex cumulative values up to that hour: a running maximum over a table
    with one row per hour. Per-vertex work is partitioned by vertex id.
    """
    step = hours * 3600 * 1_000_000
    e = edge_keys.select("src_key", "dst_key",
                         (F.floor(F.unix_micros(F.col(ts)) / step) * step).alias("h"))
    one, zero = F.lit(1).cast("bigint"), F.lit(0).cast("bigint")
    flags = e.select("h", F.inline(F.array(
        F.struct(F.col("src_key").alias("v"), one.alias("o"), zero.alias("i")),
        F.struct(F.col("dst_key").alias("v"), zero.alias("o"), one.alias("i")))))
    per_key = flags.groupBy("v", "h").agg(F.sum("o").alias("o"), F.sum("i").alias("i"))
    per_id = (per_key.select(vertex_id("v").alias("id"), "h", "o", "i")
              .groupBy("id", "h").agg(F.sum("o").alias("o"), F.sum("i").alias("i")))
    w = Window.partitionBy("id").orderBy("h").rowsBetween(Window.unboundedPreceding, 0)
    cum = (per_id.withColumn("co", F.sum("o").over(w)).withColumn("ci", F.sum("i").over(w))
           .withColumn("first", F.min("h").over(Window.partitionBy("id"))))

    def best(expr: Column) -> Column:
        return F.max(F.struct(expr.alias("d"), (-F.col("id")).alias("n")))

    per_hour = cum.groupBy("h").agg(
        F.sum("o").alias("new_edges"),
        F.sum(F.when(F.col("h") == F.col("first"), 1).otherwise(0)).alias("new_vertices"),
        best(F.col("co")).alias("bo"), best(F.col("ci")).alias("bi"),
        best(F.col("co") + F.col("ci")).alias("bt"))
    span = per_hour.agg(F.min("h").alias("lo"), F.max("h").alias("hi"))
    all_hours = span.select(F.explode(F.sequence("lo", "hi", F.lit(step))).alias("h"))
    # One row per hour of the covered time span: a small table, ordered once.
    run = Window.orderBy("h").rowsBetween(Window.unboundedPreceding, 0)
    filled = all_hours.join(per_hour, "h", "left")

    def run_best(c: str) -> Column:
        return F.max(F.col(c)).over(run)

    out = (filled
           .withColumn("num_vertices", F.sum(F.coalesce("new_vertices", F.lit(0))).over(run))
           .withColumn("num_edges", F.sum(F.coalesce("new_edges", F.lit(0))).over(run))
           .withColumn("bo", run_best("bo")).withColumn("bi", run_best("bi"))
           .withColumn("bt", run_best("bt")))
    return out.select(
        F.timestamp_micros(F.col("h") + step).alias("snapshot_end"),
        F.col("num_vertices").cast("bigint"), F.col("num_edges").cast("bigint"),
        (-F.col("bo.n")).alias("max_out_id"), F.col("bo.d").cast("bigint").alias("max_out_degree"),
        (-F.col("bi.n")).alias("max_in_id"), F.col("bi.d").cast("bigint").alias("max_in_degree"),
        (-F.col("bt.n")).alias("max_id"), F.col("bt.d").cast("bigint").alias("max_degree"))


# ---------------------------------------------------------------- vertices and reports

def key_vertices(keys: DataFrame, key: str = "key") -> DataFrame:
    """``id, key, key_count``: one row per vertex id with its smallest key (binary
    order) and the number of distinct keys sharing the id."""
    distinct = keys.select(F.col(key).alias("key")).distinct()
    return (distinct.withColumn("id", vertex_id("key"))
            .groupBy("id").agg(F.min(F.col("key").cast("binary")).alias("_k"),
                               F.count("*").alias("key_count"))
            .select("id", F.col("_k").cast("string").alias("key"), "key_count"))


def id_collisions(keys: DataFrame, key: str = "key") -> DataFrame:
    """``id, keys, n_keys`` for ids shared by two or more distinct keys (keys sorted
    in binary order)."""
    distinct = keys.select(F.col(key).alias("key")).where(F.col("key").isNotNull()).distinct()
    # A group holds the distinct keys of one id: one key except for rare collisions.
    return (distinct.withColumn("id", vertex_id("key"))
            .groupBy("id").agg(F.sort_array(F.collect_list(F.col("key").cast("binary"))).alias("_ks"))
            .where(F.size("_ks") > 1)
            .select("id", F.transform("_ks", lambda b: b.cast("string")).alias("keys"),
                    F.size("_ks").cast("int").alias("n_keys")))


def write_edge_report(edges: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Write the edge report as text files, one line per edge."""
    edge_report(edges).select("report").write.mode(mode).text(path)


def export_graph(graph: Graph, path: str, mode: str = "overwrite") -> None:
    """Write a graph as two parquet tables, ``path/vertices`` and ``path/edges``."""
    graph.vertices.write.mode(mode).parquet(f"{path.rstrip('/')}/vertices")
    graph.edges.write.mode(mode).parquet(f"{path.rstrip('/')}/edges")


def edge_report(edges: DataFrame) -> DataFrame:
    """Edges rendered as ``srcId: S dstId: D attr: W`` text."""
    return edges.select(*[c for c in edges.columns if c not in ("src", "dst", "weight")],
                        F.format_string("srcId: %d dstId: %d attr: %d", "src", "dst", "weight")
                        .alias("report"))

