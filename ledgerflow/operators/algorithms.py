"""Graph algorithms as iterated DataFrame joins and aggregates.

Every algorithm works on an edge table ``src, dst`` (optionally with a multiplicity
``n``) keyed by 64-bit vertex ids. Each round is one join of the edges with the
current vertex state and one combining aggregate per vertex, so a high-degree
vertex costs one partial row per task. The edges never change, so they are kept
partitioned by their join key and only vertex state and results move between tasks
in a round. Rounds are materialised with reliable checkpoints on the shared
checkpoint folder, which keeps plans short and survives executor loss. A round
stops the loop when a count of changed vertices reaches zero.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ..session import cut_lineage, keep_by
from .triangles import links, triangles

MAX_ROUNDS = 10_000
#: Rounds of PageRank between two looks ahead: a multiple of the periods 1, 2, 3, 4 and 6.
SPAN = 12


class Rounds:
    """Materialises the state of each round of an iterative job.

    Every round is written as a reliable checkpoint on the shared folder: a lost
    executor never forces recomputation of earlier rounds, and the plan of each round
    stays one round deep (merely caching a round would let plans grow with every
    round and planning time with them).
    """

    def __init__(self):
        self.n = 0

    def keep(self, df: DataFrame) -> DataFrame:
        self.n += 1
        return cut_lineage(df)

    def close(self) -> None:
        self.n = 0


def _iterate(state: DataFrame, step: Callable[[DataFrame], DataFrame], value: str,
             what: str) -> DataFrame:
    """Apply ``step`` until no vertex's ``value`` changes.

    ``step`` returns the next state with the previous value kept in ``_prev``, so the
    convergence check is a scan of the checkpointed round, not another join.
    """
    rounds = Rounds()
    state = cut_lineage(state)
    for _ in range(MAX_ROUNDS):
        new = rounds.keep(step(state))
        moved = new.where(~F.col(value).eqNullSafe(F.col("_prev"))).count()
        state = new.drop("_prev")
        if moved == 0:
            return state
    raise RuntimeError(f"{what} did not converge")


# ---------------------------------------------------------------- shapes

def simple_undirected(edges: DataFrame) -> DataFrame:
    """Both directions of every edge between distinct vertices, once: ``u, v``."""
    e = edges.where(F.col("src") != F.col("dst"))
    both = e.select(F.col("src").alias("u"), F.col("dst").alias("v")).unionByName(
        e.select(F.col("dst").alias("u"), F.col("src").alias("v")))
    return both.distinct()


def simple_directed(edges: DataFrame) -> DataFrame:
    """Distinct directed pairs between distinct vertices: ``src, dst``."""
    return edges.where(F.col("src") != F.col("dst")).select("src", "dst").distinct()


def vertices_of(edges: DataFrame) -> DataFrame:
    return edges.select(F.explode(F.array("src", "dst")).alias("id")).distinct()


# ---------------------------------------------------------------- components

def connected_components(edges: DataFrame) -> DataFrame:
    """``id, component``: the smallest id of each weakly connected component.

    Min-label propagation with pointer jumping: each round a vertex takes the
    smallest label among itself and its neighbours, then the label of its label.
    """
    edges = cut_lineage(edges)
    und = keep_by(simple_undirected(edges), "v")
    labels = vertices_of(edges).select("id", F.col("id").alias("label"))

    def step(lab: DataFrame) -> DataFrame:
        nb = (und.join(lab.select(F.col("id").alias("v"), F.col("label").alias("lv")), "v")
              .groupBy("u").agg(F.min("lv").alias("m")))
        new = (lab.join(nb, lab["id"] == nb["u"], "left")
               .select("id", F.col("label").alias("_prev"),
                       F.least("label", F.coalesce("m", "label")).alias("label")))
        hop = new.select(F.col("id").alias("l2"), F.col("label").alias("jump"))
        return (new.join(hop, new["label"] == hop["l2"], "left")
                .select("id", F.least("label", F.coalesce("jump", "label")).alias("label"), "_prev"))

    out = _iterate(labels, step, "label", "connected components")
    und.unpersist()
    return out.select("id", F.col("label").alias("component"))


def strongly_connected_components(edges: DataFrame) -> DataFrame:
    """``id, component, size``: strongly connected components (component = smallest id).

    Coloring rounds: vertices without an in- or out-edge inside the remaining graph
    are single-vertex components; otherwise the smallest id reaching each vertex is
    propagated forward, and each color's root collects, backwards inside its color,
    the vertices it is reached from. Found components leave the graph; repeat.
    """
    edges = cut_lineage(edges)
    pairs = cut_lineage(simple_directed(edges))
    remaining = vertices_of(edges)
    found: list[DataFrame] = []
    for _ in range(MAX_ROUNDS):
        remaining = cut_lineage(remaining)
        e = cut_lineage(pairs.join(remaining.select(F.col("id").alias("src")), "src", "left_semi")
                        .join(remaining.select(F.col("id").alias("dst")), "dst", "left_semi"))
        if remaining.isEmpty():
            break
        has_out = e.select(F.col("src").alias("id")).distinct()
        has_in = e.select(F.col("dst").alias("id")).distinct()
        trivial = cut_lineage(remaining.join(has_out.join(has_in, "id"), "id", "left_anti"))
        if not trivial.isEmpty():
            found.append(trivial.select("id", F.col("id").alias("component")))
            remaining = remaining.join(trivial, "id", "left_anti")
            continue
        by_src, by_dst = keep_by(e, "src"), keep_by(e, "dst")
        color = remaining.select("id", F.col("id").alias("c"))

        def forward(col: DataFrame) -> DataFrame:
            inc = (by_src.join(col.select(F.col("id").alias("src"), F.col("c").alias("cs")), "src")
                   .groupBy(F.col("dst").alias("id")).agg(F.min("cs").alias("m")))
            return col.join(inc, "id", "left").select(
                "id", F.least("c", F.coalesce("m", "c")).alias("c"), F.col("c").alias("_prev"))

        color = _iterate(color, forward, "c", "forward coloring")
        reached = color.select("id", "c", (F.col("id") == F.col("c")).alias("r"))

        def backward(st: DataFrame) -> DataFrame:
            hit = (by_dst.join(st.where("r").select(F.col("id").alias("dst"), F.col("c").alias("cd")), "dst")
                   .select(F.col("src").alias("id"), "cd").distinct())
            return (st.join(hit, "id", "left")
                    .select("id", "c", (F.col("r") | (F.coalesce(F.col("cd") == F.col("c"), F.lit(False))))
                            .alias("r"), F.col("r").alias("_prev")))

        reached = _iterate(reached, backward, "r", "backward reach")
        by_src.unpersist()
        by_dst.unpersist()
        comp = reached.where("r").select("id", F.col("c").alias("component"))
        found.append(cut_lineage(comp))
        remaining = remaining.join(comp, "id", "left_anti")
    else:
        raise RuntimeError("strongly connected components did not finish")
    if not found:
        schema = "id bigint, component bigint"
        return edges.sparkSession.createDataFrame([], schema + ", size bigint")
    allc = found[0]
    for f in found[1:]:
        allc = allc.unionByName(f)
    sizes = allc.groupBy("component").agg(F.count("*").alias("size"))
    return allc.join(sizes, "component").select("id", "component", "size")


# ---------------------------------------------------------------- ranking and reach

def pagerank(edges: DataFrame, damping: float = 0.85, tol: float = 1e-10) -> DataFrame:
    """``id, rank``: PageRank with multi-edges as separate links and dangling mass
    spread evenly; ranks sum to 1. Iterates until the total absolute change < ``tol``.

    Groups without links out of them settle slowest: what is left there shrinks by just
    ``damping`` a round, in cycles of their period. Every ``SPAN`` rounds, if such a rest
    dominates, its limit is taken from the change since the last such round.
    """
    n_col = F.col("n") if "n" in edges.columns else F.lit(1).cast("bigint")
    edges = cut_lineage(edges)
    links = edges.select("src", "dst", n_col.alias("n"))
    out_w = links.groupBy(F.col("src").alias("id")).agg(F.sum("n").alias("out"))
    verts = vertices_of(edges)
    n_v = verts.count()
    if not n_v:
        return edges.sparkSession.createDataFrame([], "id bigint, rank double")
    # Per-link share of the source's rank: n / out(src).
    share = keep_by(links.join(out_w.withColumnRenamed("id", "src"), "src")
                    .select("src", "dst", (F.col("n") / F.col("out")).alias("w")), "src")
    first = F.lit(1.0 / n_v)
    state = cut_lineage(verts.join(out_w, "id", "left")
                        .select("id", F.col("out").isNull().alias("dangling"), first.alias("rank"), first.alias("mark")))
    rounds = Rounds()
    dangling = mark_dangling = state.where("dangling").agg(F.sum("rank")).first()[0] or 0.0
    mark_delta, rest = 2.0, damping ** SPAN
    for n in range(1, MAX_ROUNDS):
        base = (1 - damping) / n_v + damping * dangling / n_v
        inflow = (share.join(state.select(F.col("id").alias("src"), "rank"), "src")
                  .groupBy(F.col("dst").alias("id")).agg(F.sum(F.col("w") * F.col("rank")).alias("inflow")))
        new = rounds.keep(state.join(inflow, "id", "left").select(
            "id", "dangling", (F.lit(base) + damping * F.coalesce("inflow", F.lit(0.0))).alias("rank"),
            "mark", F.col("rank").alias("prev")))
        delta, dangling = new.agg(F.sum(F.abs(F.col("rank") - F.col("prev"))),
                                  F.sum(F.when(F.col("dangling"), F.col("rank")))).first()
        dangling = dangling or 0.0
        state = new.drop("prev")
        if (delta or 0.0) < tol:
            out = cut_lineage(state.select("id", "rank"))
            share.unpersist()
            rounds.close()
            return out
        if n % SPAN == 0:
            ahead = rest / (1 - rest) if delta > rest / 2 * mark_delta else 0.0
            state = state.select("id", "dangling", (F.col("rank") + ahead * (F.col("rank") - F.col("mark"))).alias("rank"),
                                 F.col("rank").alias("mark"))
            dangling, mark_dangling = dangling + ahead * (dangling - mark_dangling), dangling
            mark_delta = delta
    raise RuntimeError("pagerank did not converge")


def bfs_hops(edges: DataFrame, source: int) -> DataFrame:
    """``id, hops``: fewest directed edges from ``source`` to every reachable vertex.

    Each round expands the frontier by one join with the edges and drops vertices
    already reached.
    """
    spark = edges.sparkSession
    edges = cut_lineage(edges)
    pairs = cut_lineage(simple_directed(edges))
    visited = cut_lineage(spark.range(1).select(F.lit(source).cast("bigint").alias("id"),
                                                F.lit(0).alias("hops")))
    frontier = visited
    fronts, seen = Rounds(), Rounds()
    hop = 0
    while not frontier.isEmpty():
        hop += 1
        if hop > MAX_ROUNDS:
            raise RuntimeError("search did not finish")
        nxt = (pairs.join(frontier.select(F.col("id").alias("src")), "src")
               .select(F.col("dst").alias("id")).distinct()
               .join(visited, "id", "left_anti")
               .select("id", F.lit(hop).alias("hops")))
        frontier = fronts.keep(nxt)
        visited = seen.keep(visited.unionByName(frontier))
    out = cut_lineage(visited)
    fronts.close()
    seen.close()
    return out


def two_hop_reach(edges: DataFrame) -> DataFrame:
    """``id, reach1, reach2``: distinct vertices other than itself within one and two
    edges, for every vertex with an outgoing edge (a self-loop alone gives 0, 0)."""
    edges = cut_lineage(edges)
    p = cut_lineage(simple_directed(edges))
    two = (p.alias("a").join(p.alias("b"), F.col("a.dst") == F.col("b.src"))
           .select(F.col("a.src").alias("id"), F.col("b.dst").alias("t"))
           .where(F.col("id") != F.col("t")))
    one = p.select(F.col("src").alias("id"), F.col("dst").alias("t"))
    r1 = one.groupBy("id").agg(F.count("*").alias("reach1"))
    r2 = one.unionByName(two).distinct().groupBy("id").agg(F.count("*").alias("reach2"))
    senders = edges.select(F.col("src").alias("id")).distinct()
    zero = F.lit(0).cast("bigint")
    return (senders.join(r1, "id", "left").join(r2, "id", "left")
            .select("id", F.coalesce("reach1", zero).alias("reach1"),
                    F.coalesce("reach2", zero).alias("reach2")))


# ---------------------------------------------------------------- cohesion

def triangle_counts(edges: DataFrame) -> DataFrame:
    """``id, triangles`` for every vertex with an edge in the simple undirected graph."""
    joined = cut_lineage(links(edges))
    corners = triangles(joined).select(F.explode(F.array("a", "b", "c")).alias("id"), F.lit(1).alias("n"))
    ends = joined.select(F.explode(F.array("u", "v")).alias("id"), F.lit(0).alias("n"))
    return corners.unionByName(ends).groupBy("id").agg(F.sum("n").alias("triangles"))


def directed_three_cycles(edges: DataFrame) -> DataFrame:
    """``a, b, c, edges``: directed 3-cycles a->b->c->a with a the smallest id; ``edges``
    multiplies the three edge multiplicities."""
    return (triangles(cut_lineage(links(edges))).select(F.inline(F.array(
        F.struct("a", "b", "c", F.expr("ab * bc * ca").alias("edges")),
        F.struct("a", F.col("c").alias("b"), F.col("b").alias("c"), F.expr("ac * cb * ba").alias("edges")))))
        .where("edges > 0"))


def core_numbers(edges: DataFrame) -> DataFrame:
    """``id, core``: k-core number of every vertex with an edge in the simple undirected graph.

    Each vertex's estimate starts at its degree and is lowered to the h-index of its
    neighbours' estimates until nothing changes. An estimate never passes the degree ``d``,
    so neighbours send theirs only while it is below ``d``; the others count as ``d``.
    """
    edges = cut_lineage(edges)
    und = cut_lineage(simple_undirected(edges))
    est = cut_lineage(und.groupBy(F.col("u").alias("id")).agg(F.count("*").alias("core")))
    links = keep_by(und.join(est.select(F.col("id").alias("u"), F.col("core").alias("d")), "u"), "v")

    def step(cur: DataFrame) -> DataFrame:
        nb = (links.join(cur.select(F.col("id").alias("v"), F.col("core").alias("e")), "v")
              .where("e < d").select("u", "d", "e").repartition("u").groupBy("u", "d", "e").agg(F.count("*").alias("c")))
        w = Window.partitionBy("u").orderBy("e").rowsBetween(Window.unboundedPreceding, 0)
        # d - upto neighbours have an estimate above e, and c more have e itself.
        h = (nb.withColumn("upto", F.sum("c").over(w)).groupBy(F.col("u").alias("id"))
             .agg(F.max(F.expr("least(e, d - upto + c)")).alias("low"), F.min(F.expr("d - upto")).alias("rest"))
             .select("id", F.greatest("low", "rest").alias("h")))
        return cur.join(h, "id", "left").select("id", F.least("core", F.coalesce("h", "core")).alias("core"),
                                                F.col("core").alias("_prev"))

    out = _iterate(est, step, "core", "core numbers")
    links.unpersist()
    return out.select("id", F.col("core").cast("int").alias("core"))


def label_propagation(edges: DataFrame, rounds: int = 10) -> DataFrame:
    """``id, community``: synchronous label propagation on the undirected multigraph.

    Each round a vertex adopts the label carried by most of its edges (ties: the
    smallest label); it stops early when no label changes.
    """
    n_col = F.col("n") if "n" in edges.columns else F.lit(1).cast("bigint")
    edges = cut_lineage(edges)
    e = edges.where(F.col("src") != F.col("dst")).select("src", "dst", n_col.alias("n"))
    und = cut_lineage(e.select(F.col("src").alias("u"), F.col("dst").alias("v"), "n").unionByName(
        e.select(F.col("dst").alias("u"), F.col("src").alias("v"), "n"))
        .groupBy("u", "v").agg(F.sum("n").alias("n")))
    lab = cut_lineage(vertices_of(edges).select("id", F.col("id").alias("label")))
    for _ in range(rounds):
        votes = (und.join(lab.select(F.col("id").alias("v"), F.col("label").alias("l")), "v")
                 .groupBy("u", "l").agg(F.sum("n").alias("w"))
                 .groupBy(F.col("u").alias("id"))
                 .agg(F.max(F.struct("w", (-F.col("l")).alias("nl"))).alias("best")))
        new = cut_lineage(lab.join(votes, "id", "left").select(
            "id", F.coalesce(-F.col("best.nl"), F.col("label")).alias("label")))
        moved = new.alias("n").join(lab.alias("o"), "id").where(
            F.col("n.label") != F.col("o.label")).count()
        lab = new
        if moved == 0:
            break
    return lab.select("id", F.col("label").alias("community"))
