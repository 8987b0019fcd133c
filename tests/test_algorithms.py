"""Graph algorithms against brute-force versions computed in plain Python."""

from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from ledgerflow.operators import algorithms as A
from ledgerflow.operators import trails
from ledgerflow.operators.triangles import links, triangles
from ledgerflow.plans.graphs import transfer_pair_edges
from ledgerflow.session import cut_lineage

# A small directed multigraph: two cycles joined by a bridge, a parallel edge, a
# self-loop, a dangling chain and a separate pair.
SMALL = [(1, 2), (2, 3), (3, 1), (3, 4), (4, 5), (5, 6), (6, 4), (6, 4), (7, 7), (7, 8), (9, 10), (2, 1)]


@pytest.fixture(scope="module")
def graphs(spark, sf001):
    small = spark.createDataFrame([(a, b, 1) for a, b in SMALL], "src bigint, dst bigint, n bigint")
    transfer = transfer_pair_edges(spark, sf001)
    return {"small": (small, [(a, b, 1) for a, b in SMALL]),
            "transfer": (transfer, [(r.src, r.dst, r.n) for r in transfer.collect()])}


def _verts(edges):
    return {x for a, b, _ in edges for x in (a, b)}


def _undirected(edges):
    nb = defaultdict(set)
    for a, b, _ in edges:
        if a != b:
            nb[a].add(b)
            nb[b].add(a)
    return nb


def brute_components(edges):
    parent = {v: v for v in _verts(edges)}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x
    for a, b, _ in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    groups = defaultdict(list)
    for v in parent:
        groups[find(v)].append(v)
    return {v: min(g) for g in groups.values() for v in g}


def brute_scc(edges):
    out = defaultdict(set)
    for a, b, _ in edges:
        out[a].add(b)

    def reach(s):
        seen, todo = {s}, [s]
        while todo:
            for y in out[todo.pop()]:
                if y not in seen:
                    seen.add(y)
                    todo.append(y)
        return seen
    r = {v: reach(v) for v in _verts(edges)}
    comp = {v: min(u for u in r[v] if v in r[u]) for v in r}
    size = defaultdict(int)
    for c in comp.values():
        size[c] += 1
    return {v: (c, size[c]) for v, c in comp.items()}


def brute_pagerank(edges, d=0.85):
    vs = sorted(_verts(edges))
    n = len(vs)
    out = defaultdict(float)
    for a, _, m in edges:
        out[a] += m
    r = {v: 1 / n for v in vs}
    for _ in range(500):
        dang = sum(r[v] for v in vs if out[v] == 0)
        new = {v: (1 - d) / n + d * dang / n for v in vs}
        for a, b, m in edges:
            new[b] += d * r[a] * m / out[a]
        r = new
    return r


def brute_cores(edges):
    nb = _undirected(edges)
    deg = {v: len(s) for v, s in nb.items()}
    core, k = {}, 0
    alive = set(nb)
    while alive:
        v = min(alive, key=lambda x: deg[x])
        k = max(k, deg[v])
        core[v] = k
        alive.remove(v)
        for u in nb[v]:
            if u in alive:
                deg[u] -= 1
    return core


def brute_triangles(edges):
    nb = _undirected(edges)
    return {v: sum(1 for a in nb[v] for b in nb[v] if a < b and b in nb[a]) for v in nb}


@pytest.mark.parametrize("name", ["small", "transfer"])
def test_connected_components(graphs, name):
    df, edges = graphs[name]
    got = {r.id: r.component for r in A.connected_components(df).collect()}
    assert got == brute_components(edges)


@pytest.mark.parametrize("name", ["small", "transfer"])
def test_strongly_connected_components(graphs, name):
    df, edges = graphs[name]
    got = {r.id: (r.component, r.size) for r in A.strongly_connected_components(df).collect()}
    assert got == brute_scc(edges)


@pytest.mark.parametrize("name", ["small", "transfer"])
def test_pagerank(graphs, name):
    df, edges = graphs[name]
    got = {r.id: r.rank for r in A.pagerank(df).collect()}
    want = brute_pagerank(edges)
    assert set(got) == set(want)
    assert abs(sum(got.values()) - 1) < 1e-9
    assert max(abs(got[v] - want[v]) for v in want) < 1e-9


@pytest.mark.parametrize("name", ["small", "transfer"])
def test_core_numbers(graphs, name):
    df, edges = graphs[name]
    assert {r.id: r.core for r in A.core_numbers(df).collect()} == brute_cores(edges)


@pytest.mark.parametrize("name", ["small", "transfer"])
def test_triangle_counts(graphs, name):
    df, edges = graphs[name]
    assert {r.id: r.triangles for r in A.triangle_counts(df).collect()} == brute_triangles(edges)


@pytest.mark.parametrize("part_edges", [5, 40, 1 << 21])
def test_triangles_in_parts(graphs, part_edges):
    df, edges = graphs["transfer"]
    joined = links(df).persist()
    found = [tuple(r) for r in triangles(joined, part_edges).select("a", "b", "c").collect()]
    nb = _undirected(edges)
    assert sorted(found) == sorted((a, b, c) for a in nb for b in nb[a] if a < b for c in nb[a] & nb[b] if b < c)
    joined.unpersist()


def test_paths_through_a_hub_stay_in_their_task(spark):
    """A star has many paths of two edges; only its edges may move between tasks."""
    star = spark.range(1, 2000).selectExpr("0L src", "id dst")
    plan = A.directed_three_cycles(star)._jdf.queryExecution().executedPlan().toString()
    assert "Join" not in plan and plan.count("Exchange") == 1


def test_bfs_hops(graphs):
    df, edges = graphs["small"]
    assert {r.id: r.hops for r in A.bfs_hops(df, 1).collect()} == {1: 0, 2: 1, 3: 2, 4: 3, 5: 4, 6: 5}


def test_two_hop_reach_small(graphs):
    df, _ = graphs["small"]
    got = {r.id: (r.reach1, r.reach2) for r in A.two_hop_reach(df).collect()}
    assert got[1] == (1, 2) and got[3] == (2, 4) and got[7] == (1, 1) and got[9] == (1, 1)


def test_directed_cycles_small(graphs):
    df, _ = graphs["small"]
    got = {(r.a, r.b, r.c): r.edges for r in A.directed_three_cycles(df).collect()}
    assert got == {(1, 2, 3): 1, (4, 5, 6): 2}


def test_label_propagation_stays_within_components(graphs):
    df, edges = graphs["small"]
    comp = brute_components(edges)
    lab = {r.id: r.community for r in A.label_propagation(df).collect()}
    assert set(lab) == set(comp)
    for v, c in lab.items():
        assert comp[v] == comp[c]


def test_pagerank_settles_soon_beside_closed_cycles(spark, monkeypatch):
    """Cycles that nothing leaves would take over 120 rounds without a look ahead."""
    monkeypatch.setattr(A, "MAX_ROUNDS", 70)
    edges = [(1, 2, 1), (2, 1, 1), (3, 1, 1), (4, 5, 1), (5, 6, 1), (6, 4, 1), (7, 4, 2), (7, 8, 1), (9, 9, 1), (3, 9, 1)]
    got = {r.id: r.rank for r in A.pagerank(spark.createDataFrame(edges, "src long, dst long, n long")).collect()}
    want = brute_pagerank(edges)
    assert max(abs(got[v] - want[v]) for v in want) < 1e-9


@pytest.mark.parametrize("module, work", [
    (A, A.core_numbers), (A, A.strongly_connected_components), (A, A.connected_components),
    (trails, lambda e: trails.earliest_arrivals(e.withColumn("at", F.timestamp_seconds("src")), e.select(F.lit(1).alias("id")))),
], ids=["cores", "strong components", "components", "trails"])
def test_rounds_leave_edges_in_place(spark, monkeypatch, module, work):
    """Joins with the edges read them as they were partitioned, without another shuffle."""
    plans = []

    def cut(df):
        plans.append(df._jdf.queryExecution().sparkPlan().toString())
        return cut_lineage(df)

    monkeypatch.setattr(module, "cut_lineage", cut)
    work(spark.createDataFrame([(1, 2), (2, 3), (3, 1), (3, 4)], "src long, dst long")).collect()
    assert any("InMemoryTableScan" in p for p in plans)
