"""Money trails, as-of joins and balances against plain Python."""

import random
from collections import defaultdict
from datetime import datetime, timedelta

import pytest

from ledgerflow.operators.asof import asof_join
from ledgerflow.operators.trails import earliest_arrivals
from ledgerflow.plans import tracing
from ledgerflow.plans.transfers import transfers
from ledgerflow.sources import read_table

T0 = datetime(2026, 3, 2)


def arrivals(edges, sources):
    """Edges in time order; all of one moment are judged by what was reached before it."""
    reached, by_time = {}, defaultdict(list)
    for src, dst, at in edges:
        by_time[at].append((src, dst))
    for at in sorted(by_time):
        new = {}
        for src, dst in by_time[at]:
            if (src in sources or src in reached) and dst not in sources and dst not in reached:
                new[dst] = min(src, new.get(dst, src))
        reached |= {dst: (at, src) for dst, src in new.items()}
    return reached


def test_first_arrivals_equal_search_in_time_order(spark):
    r = random.Random(1)
    edges, sources = [], set()
    for g in range(40):
        names = [f"{g}-{i}" for i in range(r.randint(2, 9))]
        edges += [(r.choice(names), r.choice(names), T0 + timedelta(seconds=r.randrange(8))) for _ in range(r.randint(1, 25))]
        sources |= set(r.sample(names, r.randint(0, 2)))
    chain = [(f"c{i}", f"c{i + 1}", T0 + timedelta(seconds=i)) for i in range(12)]
    hub = [("c3", f"h{i}", T0 + timedelta(seconds=i % 6)) for i in range(300)]
    edges += chain + hub + chain[:3] + [(None, "c1", T0), ("c0", None, T0), ("c0", "c9", None)]
    sources.add("c0")
    got = earliest_arrivals(spark.createDataFrame(edges, "src string, dst string, at timestamp"),
                            spark.createDataFrame([(s,) for s in [*sources, None, "c0"]], "id string"))
    expected = arrivals([e for e in edges if None not in e], sources)
    assert {r["id"]: (r["at"], r["via"]) for r in got.collect()} == expected and len(expected) > 100


def test_no_sources_reach_nothing(spark):
    edges = spark.createDataFrame([("a", "b", T0)], "src string, dst string, at timestamp")
    assert earliest_arrivals(edges, spark.createDataFrame([], "id string")).count() == 0


@pytest.mark.parametrize("block", [3600, 10])
def test_asof_join_takes_the_latest_version(spark, block):
    r = random.Random(2)
    when = lambda: T0 + timedelta(seconds=r.randrange(0, 200_000, 5) if r.random() < 0.5 else r.randrange(3590, 3610))
    events = [(i, r.choice(["a", "b", "c", "none", None]), when(), "mine") for i in range(600)] + [(-1, "a", None, "x")]
    versions = {(k, when()): r.choice(["s", "t", None]) for k in "abcd" for _ in range(25)}
    got = asof_join(spark.createDataFrame(events, "n long, k string, t timestamp, other string"),
                    spark.createDataFrame([(*k, v, 7) for k, v in versions.items()], "k string, t timestamp, state string, size int"),
                    "k", "t", block)
    assert got.columns == ["n", "k", "t", "other", "state", "size"]
    rows = {row["n"]: (row["state"], row["size"]) for row in got.collect()}
    assert len(rows) == got.count() == len(events)
    for n, k, t, _ in events:
        before = [(at, v) for (key, at), v in versions.items() if key == k and t and at <= t]
        assert rows[n] == ((max(before, key=lambda x: x[0])[1], 7) if before else (None, None))


def test_flagged_money_trail_of_stored_tables(spark, odd):
    latest = {}
    for f in read_table(spark, odd, "account_flags").collect():
        latest[f["account_key"]] = max(latest.get(f["account_key"], (f["reviewed_at"], -1)), (f["reviewed_at"], f["flagged"]))
    flagged = {k for k, (_, flag) in latest.items() if flag == 1}
    edges = [(r["src_key"], r["dst_key"], r["ts"]) for r in tracing.timed_transfers(spark, odd).collect()]
    got = {r["account_key"]: (r["reached_at"], r["from_key"]) for r in tracing.flagged_money_trail(spark, odd).collect()}
    assert got == arrivals(edges, flagged) and got


def test_blocked_account_transfers_of_stored_tables(spark, odd):
    lower = lambda k: k.translate(str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"))
    history = defaultdict(list)
    for a in read_table(spark, odd, "account_directory").collect():
        history[lower(a["account_key"])].append((a["updated_at"], a["status"] or "", a["status"]))

    def status(key, ts):
        return max([v for v in history[lower(key)] if v[0] <= ts], default=(None,) * 3, key=lambda v: v[:2])[2]

    expected = set()
    for r in tracing.timed_transfers(spark, odd).collect():
        pair = status(r["src_key"], r["ts"]), status(r["dst_key"], r["ts"])
        if {"closed", "frozen"} & set(pair):
            expected.add((*r, *pair))
    got = tracing.blocked_account_transfers(spark, odd).collect()
    assert {tuple(r) for r in got} == expected and len(got) == len(expected) > 0


def test_account_balances(spark, odd):
    rows = {r["account_key"]: r for r in tracing.account_flow_balance(spark, odd).collect()}
    moves = transfers(spark, odd).collect()
    listed = {r["account_key"].lower() for r in read_table(spark, odd, "account_directory").collect()}
    moved = {k.lower() for m in moves for k in (m["src_key"], m["dst_key"])}
    assert rows.keys() == listed | moved
    assert sum(r["balance"] for r in rows.values()) == 0
    for key in sorted(rows)[::40]:
        own = [(sum(m["amount"] for m in moves if m[c].lower() == key), sum(m[c].lower() == key for m in moves))
               for c in ("dst_key", "src_key")]
        r = rows[key]
        assert (r["amount_in"], r["transfers_in"]) == own[0] and (r["amount_out"], r["transfers_out"]) == own[1]
        assert r["found_in"] == ("both" if key in listed & moved else "ledger" if key in moved else "directory")
