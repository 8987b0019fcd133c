"""Streams with a start or open windows: several batches, restarts, and any batch read back."""

import datetime
import random
from collections import Counter, defaultdict
from statistics import median

from pyspark.sql import functions as F

from ledgerflow.operators import words as W
from ledgerflow.plans import streams, tracing
from ledgerflow.sources import MESSAGE_SCHEMA, read_table, read_topics
from ledgerflow.streaming import growing, velocity, windows
from ledgerflow.streaming.store import BatchStore

T0 = datetime.datetime(2026, 3, 2, tzinfo=datetime.timezone.utc)


def stage(spark, folder, name, rows):
    """One file of messages ``(offset, text, seconds after T0)``, made up for tests."""
    data = [(None, None if v is None else v.encode(), "t", 0, o, T0 + datetime.timedelta(seconds=s), 0) for o, v, s in rows]
    spark.createDataFrame(data, MESSAGE_SCHEMA).coalesce(1).write.parquet(f"{folder}/{name}")


def stream_of(spark, folder):
    return read_topics(spark, fmt="parquet", path=folder, max_files_per_trigger=1, options={"recursiveFileLookup": "true"})


def pay(a, b):
    return f"{a}\x01{b}\x0110\x011"


def test_graph_grows_from_its_history(spark, scratch):
    inp, out, ck = f"{scratch}/in", f"{scratch}/graph", f"{scratch}/ck"
    start = spark.createDataFrame([("a", "b", 1), ("a", "a", 1)], "src_key string, dst_key string, weight int")
    run = lambda: growing.history_graph_stream(stream_of(spark, inp), start, out, ck).awaitTermination()
    table = lambda batch=None: {r["key"]: tuple(r)[2:] for r in growing.vertex_degrees(
        growing.graph_as_of(BatchStore(spark, out), batch)).collect()}
    stage(spark, inp, "0", [(0, pay("b", "c"), 0), (0, pay("b", "c"), 0), (1, "b\x01c\x0110", 1)])
    run()
    first = {"a": (True, 2, 1), "b": (True, 1, 1), "c": (False, 0, 1)}
    assert table() == first and table(-1) == {"a": (True, 2, 1), "b": (True, 0, 1)}
    stage(spark, inp, "1", [(0, pay("b", "c"), 0), (2, pay("c", "d"), 2), (3, pay("c", "a"), 2)])
    run()
    run()
    assert table() == {"a": (True, 2, 2), "b": (True, 1, 1), "c": (False, 2, 1), "d": (False, 0, 1)}
    assert table(0) == first
    keys = [r["key"] for r in BatchStore(spark, out).read("vertices").collect()]
    assert sorted(keys) == ["a", "b", "c", "d"]


def test_unfinished_batches_are_not_read(spark, scratch):
    store = BatchStore(spark, f"{scratch}/store")
    assert store.batches() == []
    store.write(0, rows=spark.range(3))
    spark.range(50).write.parquet(f"{scratch}/store/rows/batch_id=1")
    assert store.read("rows").count() == 3 and store.batches() == [0]
    store.write(1, rows=spark.range(2))
    assert store.read("rows").count() == 5 and store.read("rows", 0).count() == 3


def test_starting_edges_stay_last(spark, scratch):
    inp, out, ck = f"{scratch}/in", f"{scratch}/list", f"{scratch}/ck"
    start = spark.createDataFrame([(0, 2, 1, 7), (1, 2, 4, 2), (2, 2, 1, 7)], "place long, src long, dst long, weight int")
    schema = "line_id long, received timestamp, line string"
    at = lambda s: T0 + datetime.timedelta(seconds=s)

    def feed(name, rows):
        spark.createDataFrame([(i, at(s), line) for i, s, line in rows], schema).coalesce(1).write.parquet(f"{inp}/{name}")
        lines = spark.readStream.schema(schema).option("recursiveFileLookup", "true").parquet(inp)
        growing.edge_list_stream(lines, start, out, ck).awaitTermination()

    feed("0", [(1, 0.5, "1\t2\t3"), (2, 1.999, "1\t2\t4\tmore"), (3, 2, "5\t6\t1"), (4, 2, "5\tx\t1")])
    feed("1", [(5, 3.9, "7\t8\t1"), (6, 10, "1\t2\t3")])
    store = BatchStore(spark, out)
    got = [tuple(r) for r in growing.edge_list(store).orderBy("position").collect()]
    plain = lambda s: at(s).replace(tzinfo=None)
    assert got == [(1, 1, 2, 3, 6, plain(12)), (2, 5, 6, 1, 3, plain(4)), (3, 7, 8, 1, 5, plain(4)), (4, 1, 2, 3, 1, plain(2)),
                   (5, 1, 2, 4, 2, plain(2)), (6, 2, 1, 7, None, None), (7, 2, 4, 2, None, None), (8, 2, 1, 7, None, None)]
    lengths = {r["batch_end"]: r["length"] for r in growing.edge_list_lengths(store).collect()}
    assert lengths == {None: 3, plain(2): 5, plain(4): 7, plain(12): 8}


def alerts_of(transfers, factor=3):
    """``{(payer, window end in seconds): (transfers, median)}`` by counting every window."""
    out, sent = {}, defaultdict(list)
    for payer, s in transfers:
        sent[payer].append(s)
    for payer, times in sent.items():
        usual = median(Counter(t // 3600 for t in times).values())
        for end in {(t // 600 + k) * 600 for t in times for k in range(1, 7)}:
            n = sum(end - 3600 <= t < end for t in times)
            if n > factor * usual:
                out[payer, end] = n, usual
    return out


def test_late_messages_raise_and_withdraw_alerts(spark, scratch):
    inp, out, ck = f"{scratch}/in", f"{scratch}/out", f"{scratch}/ck"
    quiet = [h * 3600 for h in range(5)]
    batches = [[("a", s) for s in quiet + [20_000, 20_001, 20_002]] + [("b", s) for s in [*quiet, 9000, 9001, 9002]],
               [("a", 20_003), ("b", 9003)], [("b", h * 3600 + 1) for h in range(5)] * 2]
    seen, offset, found = [], 0, []
    for n, rows in enumerate(batches):
        stage(spark, inp, str(n), [(offset + i, pay(p, "x"), s) for i, (p, s) in enumerate(rows)] + [(0, pay("a", "x"), 0)])
        offset += len(rows)
        seen += rows
        velocity.velocity_alert_stream(stream_of(spark, inp), out, ck).awaitTermination()
        zero = int(T0.timestamp())
        got = {(r["payer_key"], r["end"] - zero): (r["transfers"], r["median_hourly"]) for r in velocity.current_alerts(
            spark.read.parquet(out)).withColumn("end", F.unix_seconds("window_end")).collect()}
        assert got == alerts_of(seen)
        found.append({p for p, _ in got})
    assert found == [{"b"}, {"a", "b"}, {"a"}]


def test_payers_without_alerts_write_nothing(spark, scratch):
    inp, out, ck = f"{scratch}/in", f"{scratch}/alerts", f"{scratch}/ck"
    run = lambda: velocity.velocity_alert_stream(stream_of(spark, inp), out, ck).awaitTermination()
    stage(spark, inp, "0", [(h, pay("a", "c"), h * 3600) for h in range(3)])
    run()
    assert spark.read.parquet(out).count() == 0 and velocity.current_alerts(spark.read.parquet(out)).count() == 0
    stage(spark, inp, "1", [(10 + h, pay("a", "c"), h * 3600) for h in range(3, 6)])
    run()
    assert spark.read.parquet(out).count() == 0
    stage(spark, inp, "2", [(40 + n, pay("a", "c"), 9 * 3600 + n) for n in range(5)])
    run()
    assert "a" in {r["payer_key"] for r in velocity.current_alerts(spark.read.parquet(out)).collect()}


def test_alerts_of_stored_messages(spark, odd):
    sent = tracing.timed_transfers(spark, odd).select("src_key", F.unix_seconds("ts").alias("s")).collect()
    got = streams.payer_velocity_alerts(spark, odd).withColumn("end", F.unix_seconds("window_end")).collect()
    assert {(r["payer_key"], r["end"]): (r["transfers"], r["median_hourly"]) for r in got} == alerts_of(map(tuple, sent))


def test_windows_of_panes_that_lie_in_several_batches(spark):
    r = random.Random(5)
    made = [(r.choice([0, 2, 6, 8, 34, 36, 38, 70]) * 1_000_000, r.choice(["a", "b", ""]), r.randint(1, 3)) for _ in range(40)] + [(None, "a", 1)]
    for after, up_to in ((None, None), (6, 40), (-1 << 40, -1 << 40)):
        want = Counter()
        for pane, word, c in made[:-1]:
            for end in range(pane // 1_000_000 + 2, pane // 1_000_000 + 8, 2):
                if after is None or after < end <= up_to:
                    want[end, word] += c
        bounds = {} if after is None else {"after": after * 1_000_000, "up_to": up_to * 1_000_000}
        got = W.pane_windows(spark.createDataFrame(made, "pane long, word string, c long"), 6, 2, **bounds)
        rows = [((e, w), c) for e, w, c in got.select(F.unix_seconds("window_end"), "word", "count").collect()]
        assert sorted(rows) == sorted(want.items())


def test_panes_move_once_and_only_for_wanted_windows(spark):
    panes = spark.range(100).select((F.col("id") * 2_000_000).alias("pane"), F.expr("string(id % 3)").alias("word"), F.lit(1).cast("long").alias("c"))
    plan = W.pane_windows(panes, 6, 2, after=0, up_to=20_000_000)._jdf.queryExecution().executedPlan().toString()
    above, below = plan.split("Exchange")
    assert "Window" in above and "<= 20000000" in below


def test_history_graph_of_stored_tables(spark, odd):
    got = {r["id"]: r for r in streams.transfer_graph_from_history_stream(spark, odd).collect()}
    landed = streams.ingest_transfers(streams.landed_lines(read_table(spark, odd, "landed_files"), streams.DEFAULT_FOLDER),
                                      amount_needed=False).select("src_key", "dst_key").collect()
    later = tracing.timed_transfers(spark, odd).select("src_key", "dst_key").collect()
    out, into = Counter(r[0] for r in landed + later), Counter(r[1] for r in landed + later)
    old = {k for r in landed for k in r}
    assert {r["key"]: (r["from_start"], r["out_degree"], r["in_degree"]) for r in got.values()} == {
        k: (k in old, out[k], into[k]) for k in out | into}
