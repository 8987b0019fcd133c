"""Graph building, degree measures and summaries on small graphs built here."""

from pyspark.sql import functions as F

from ledgerflow.operators import graph as G
from ledgerflow.operators.parse import ingest_edges, ingest_transfers

# A six-vertex property graph with attributes and eight weighted edges; names and ages
# are made up for the test.
PEOPLE = [(1, "Alice", 28), (2, "Bob", 27), (3, "Charlie", 65), (4, "David", 42), (5, "Ed", 55), (6, "Fran", 50)]
EDGES = [(2, 1, 7), (2, 4, 2), (3, 2, 4), (3, 6, 3), (4, 1, 1), (5, 2, 2), (5, 3, 8), (5, 6, 3)]


def small_graph(spark, people=PEOPLE, edges=EDGES):
    v = spark.createDataFrame(people, "id bigint, name string, age int")
    e = spark.createDataFrame(edges, "src bigint, dst bigint, weight int")
    return G.build_graph(v, e)


def test_small_graph_summary(spark):
    g = small_graph(spark)
    row = G.graph_summary(g).first()
    assert tuple(row) == (6, 8, 5, 3, 1, 2, 2, 4)


def test_degrees_of_small_graph(spark):
    deg = {r.id: (r.out_degree, r.in_degree, r.degree) for r in G.degrees(small_graph(spark).edges).collect()}
    assert deg == {1: (0, 2, 2), 2: (2, 2, 4), 3: (2, 1, 3), 4: (1, 1, 2), 5: (3, 0, 3), 6: (0, 2, 2)}
    outs = {r.id: r.out_degree for r in G.out_degrees(G.degrees(small_graph(spark).edges)).collect()}
    assert 1 not in outs and 6 not in outs and sum(outs.values()) == 8


def test_seed_only_summary(spark):
    empty = spark.createDataFrame([], "id bigint, out_degree bigint, in_degree bigint")
    assert tuple(G.summarize_degrees(G.seed_degrees(empty)).first()) == (1, 1, 0, 1, 0, 1, 0, 2)
    assert tuple(G.summarize_degrees(empty).first()) == (0, 0, None, None, None, None, None, None)


def test_build_graph_odd_inputs(spark):
    # An isolated vertex, a missing endpoint, a duplicate id, a parallel edge and a self-loop.
    people = PEOPLE + [(7, "Gus", 30), (2, "Al", None), (2, None, 5)]
    edges = EDGES + [(2, 1, 7), (9, 9, 1)]
    g = small_graph(spark, people, edges)
    v = {r.id: (r.name, r.age) for r in g.vertices.collect()}
    assert v[2] == (None, 5)          # smallest attributes, nulls first
    assert v[9] == (None, None)       # endpoint missing from the vertex table
    assert 7 in v                     # isolated vertex stays
    assert tuple(G.graph_size(g).first()) == (8, 10)
    s = G.graph_summary(g).first()
    assert s.num_vertices == 8 and s.num_edges == 10
    mx = {r.direction: (r.id, r.degree) for r in G.max_degree_vertices(G.degrees(g.edges)).collect()}
    assert mx["in"] == (1, 3) and mx["total"] == (2, 5)


def test_empty_edge_graph(spark):
    e = spark.createDataFrame([], "src bigint, dst bigint, weight int")
    assert G.max_degree_vertices(G.degrees(e)).count() == 0
    assert tuple(G.graph_size(G.build_graph(None, e)).first()) == (0, 0)


def test_transfer_graph_from_lines(spark):
    # Two batches of transfer lines made up for the test.
    lines = [("a\x01ab\x01250.0\x011",), ("a\x01ab\x0150\x012",), ("ab\x01a\x0110.25\x011",), ("a\x01a\x01-20\x011",)]
    t = ingest_transfers(spark.createDataFrame(lines, "value string"))
    s = G.summarize_degrees(G.key_degrees(t)).first()
    assert tuple(s) == (2, 4, 97, 3, 97, 2, 97, 5)
    first = ingest_transfers(spark.createDataFrame(lines[:2], "value string"))
    assert tuple(G.summarize_degrees(G.key_degrees(first)).first()) == (2, 2, 97, 2, 12805, 2, 97, 2)


def test_edge_lines_parse_and_report(spark):
    lines = [(0, "2\t1\t7"), (1, "2\t4\t2\textra"), (2, ""), (3, "1\t2"), (4, "x\t1\t1"), (5, "1\t+2\tn/a"),
             (6, " 1\t2\t3"), (7, "007\t-0\t+9")]
    df = spark.createDataFrame(lines, "line_id bigint, line string")
    ok = ingest_edges(df).orderBy("line_id").collect()
    assert [(r.line_id, r.src, r.dst, r.weight) for r in ok] == [(0, 2, 1, 7), (1, 2, 4, 2), (7, 7, 0, 9)]
    rep = [r.report for r in G.edge_report(ingest_edges(df).select("line_id", "src", "dst", "weight"))
           .orderBy("line_id").collect()]
    assert rep[0] == "srcId: 2 dstId: 1 attr: 7" and rep[2] == "srcId: 7 dstId: 0 attr: 9"
    bad = {r.line_id: r.reason for r in ingest_edges(df, on_error="keep").where("reason is not null").collect()}
    assert bad == {2: "fields", 3: "fields", 4: "src", 5: "weight", 6: "src"}


def test_hourly_snapshots_match_prefix_summaries(spark):
    rows = [("a", "b", 0), ("a", "c", 10), ("c", "b", 3700), ("d", "d", 3800), ("b", "a", 11000)]
    df = spark.createDataFrame(rows, "src_key string, dst_key string, sec long") \
        .withColumn("ts", F.timestamp_seconds("sec"))
    snaps = G.hourly_snapshots(df).orderBy("snapshot_end").collect()
    assert len(snaps) == 4
    for s in snaps:
        prefix = df.where(F.col("ts") < F.lit(s.snapshot_end))
        want = G.summarize_degrees(G.key_degrees(prefix)).first()
        assert tuple(s)[1:] == tuple(want)


def test_small_api_pieces(spark, scratch):
    from ledgerflow.sources import preview
    lines = [("a\x01ab\x01250.0\x011",), ("a\x01ab\x0150\x012",), ("ab\x01a\x0110.25\x011",)]
    t = ingest_transfers(spark.createDataFrame(lines, "value string"))
    e = G.transfer_edges(t)
    assert sorted(map(tuple, e.collect())) == [(97, 12805, 1), (97, 12805, 2), (12805, 97, 1)]
    v = {tuple(r) for r in G.transfer_vertices(t, spark.createDataFrame([(5, "k")], "id bigint, key string")).collect()}
    assert v == {(97, "a"), (12805, "ab"), (5, "k")}
    deg = G.degrees(e)
    assert tuple(G.max_degree_vertex(deg, "in").first()) == (12805, 2)
    assert [r.id for r in preview(deg, 1, [F.col("id").desc()]).collect()] == [12805]
    G.write_edge_report(e.withColumn("line_id", F.lit(1)), f"{scratch}/report")
    assert sorted(r.value for r in spark.read.text(f"{scratch}/report").collect())[0] == "srcId: 12805 dstId: 97 attr: 1"
    G.export_graph(small_graph(spark), f"{scratch}/g")
    assert spark.read.parquet(f"{scratch}/g/vertices").count() == 6
    assert spark.read.parquet(f"{scratch}/g/edges").count() == 8


def test_directory_upsert_keeps_newer_versions(spark):
    from ledgerflow.operators.totals import latest_accounts, upsert_latest
    import datetime as dt
    t = lambda d: dt.datetime(2026, 1, d)
    # Directory rows made up for the test: a later version, a case variant and a null status.
    old = spark.createDataFrame([("abc", "Ann", None, "active", t(1)), ("def", "Bo", None, None, t(2))],
                                "account_key string, holder string, opened date, status string, updated_at timestamp")
    new = spark.createDataFrame([(" ABC", "Ann B", None, "frozen", t(5)), ("def", "Bob", None, "closed", t(1))],
                                old.schema)
    merged = {r.account_key: (r.holder, r.status, r.versions) for r in upsert_latest(latest_accounts(old), new).collect()}
    assert merged == {"abc": ("Ann B", "frozen", 2), "def": ("Bo", None, 2)}
    assert merged == {r.account_key: (r.holder, r.status, r.versions)
                      for r in latest_accounts(old.unionByName(new)).collect()}
