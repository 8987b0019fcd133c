"""Balanced shards that keep documents with equal texts together.

Equal texts are linked. Linked documents start out evenly spread and then follow balanced label
propagation: each asks for the shard that holds most of its copies, and as many move at once as
leave no shard too full, so that shards without free room still exchange documents.

Groups that have come together stay where they are. The others, and documents without copies,
are then dealt whole, largest first, to shards with room for them. Only a group that fits nowhere
is split, and it then fills a shard to the last row: whatever the groups look like, fewer groups
are split than there are shards, and shard row counts differ by one at most.
"""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import cut_lineage

ROWS_PER_BLOCK = 50_000


def gapless_rank(df: DataFrame, groups: list[str], name: str, total: int) -> DataFrame:
    """Number the rows of each group from 0 without gaps, in blocks of bounded size.

    Rows carry a unique ``_uid``. A window numbers each hashed block; block offsets are
    running sums over one row per block, so no task sees a whole group.
    """
    blocks = max(16, total // ROWS_PER_BLOCK)
    keys = [*groups, "_block"]
    dealt = df.withColumn("_block", F.pmod(F.xxhash64("_uid"), F.lit(blocks)))
    before = Window.partitionBy(*groups).orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (dealt.groupBy(*keys).agg(F.count("*").alias("_n"))
               .select(*keys, F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before")))
    place = F.row_number().over(Window.partitionBy(*keys).orderBy("_uid"))
    return (dealt.withColumn("_place", place).join(offsets, keys)
            .withColumn(name, F.col("_before") + F.col("_place") - 1)
            .drop("_block", "_place", "_before"))


def _by_room(rank: Column, rooms: list[int]) -> Column:
    """The shard whose cumulative room holds ``rank``."""
    out, end = None, 0
    for shard, room in enumerate(rooms):
        end += room
        out = F.when(rank < end, shard) if out is None else out.when(rank < end, shard)
    return out.cast("int")


def deal_groups(counts: dict[int, int], rooms: list[int]) -> tuple[dict[int, list[int]], dict[tuple[int, int], list[int]]]:
    """Plan shards for ``counts[size]`` groups of each size; ``rooms`` add up to their rows.

    Returns how many whole groups of a size each shard gets, and the rows per shard of every
    split group, keyed by size and number. Groups of a size are numbered from 0, split ones last.
    """
    rooms = list(rooms)
    whole: dict[int, list[int]] = {}
    split: dict[tuple[int, int], list[int]] = {}
    for size in sorted(counts, reverse=True):
        left, given = counts[size], [0] * len(rooms)
        while left and (fits := sorted((s for s, r in enumerate(rooms) if r >= size), key=lambda s: -rooms[s])):
            share = -(-left // len(fits))
            for s in fits:
                n = min(share, left, rooms[s] // size)
                given[s] += n
                rooms[s] -= n * size
                left -= n
        whole[size] = given
        for number in range(counts[size] - left, counts[size]):
            parts, rest = [0] * len(rooms), size
            while rest:
                s = max(range(len(rooms)), key=rooms.__getitem__)
                n = min(rest, rooms[s])
                parts[s] += n
                rooms[s] -= n
                rest -= n
            split[size, number] = parts
    return whole, split


def grant_moves(asked: list[list[int]], free: list[int]) -> list[list[int]]:
    """How many of the ``asked[a][b]`` moves from shard a to b can happen at once.

    A shard takes in as many documents as leave it, plus its ``free`` rows.
    """
    granted = [list(row) for row in asked]
    while True:
        coming = [sum(row[b] for row in granted) for b in range(len(free))]
        over = [coming[b] - sum(granted[b]) - free[b] for b in range(len(free))]
        b = max(range(len(free)), key=over.__getitem__)
        if over[b] <= 0:
            return granted
        rest = over[b]
        for row in granted:
            cut = min(rest, -(-over[b] * row[b] // coming[b]))
            row[b] -= cut
            rest -= cut


def _per_shard(df: DataFrame, shards: int) -> list[int]:
    used = {r["shard"]: r["count"] for r in df.groupBy("shard").count().collect()}
    return [used.get(s, 0) for s in range(shards)]


def propagate_labels(linked: DataFrame, room: list[int], total: int, rounds: int) -> DataFrame:
    """Move the rows of ``linked`` (``_uid, _group, shard``) towards their copies.

    In each round a document asks for the shard that holds most of its group; equal ones are told
    apart by a hash, so that moves between two shards go both ways. ``room`` is never exceeded.
    """
    shards = len(room)
    for _ in range(rounds):
        held = linked.groupBy("_group", "shard").agg(F.count("*").alias("_n"))
        wanted = held.groupBy("_group").agg(
            F.max(F.struct("_n", F.xxhash64("_group", "shard"), "shard"))["shard"].alias("_to"), F.count("*").alias("_parts"))
        asking = cut_lineage(linked.join(wanted.where("_parts > 1").drop("_parts"), "_group")
                             .where("shard != _to").select("_uid", "shard", "_to"))
        asked = [[0] * shards for _ in room]
        for r in asking.groupBy("shard", "_to").count().collect():
            asked[r["shard"]][r["_to"]] = r["count"]
        granted = grant_moves(asked, [r - u for r, u in zip(room, _per_shard(linked, shards))])
        if not any(map(any, granted)):
            break
        most = F.lit(json.dumps(granted))
        most = F.from_json(most, "array<array<long>>")[F.col("shard")][F.col("_to")]
        moves = gapless_rank(asking, ["shard", "_to"], "_rank", total).where(F.col("_rank") < most).select("_uid", "_to")
        linked = cut_lineage(linked.join(moves, "_uid", "left")
                             .select("_uid", "_group", F.coalesce("_to", "shard").alias("shard")))
    return linked


def shard_documents(docs: DataFrame, shards: int = 8, rounds: int = 6) -> DataFrame:
    """Place every row of ``docs`` (``doc_id, text``) into a shard.

    Returns ``doc_id, size, text_crc32, law, shard, slot, grown_shard``. Equal texts share a
    shard, but for fewer than ``shards`` groups; a null text counts as empty. Repeated rows are
    placed one by one. ``law`` is ``rows``: shard row counts differ by at most one. ``slot``
    numbers a shard's rows from 0. Labels propagate for ``rounds`` rounds at most.
    """
    text = F.coalesce("text", F.lit(""))
    base = cut_lineage(docs.select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"), F.xxhash64(text).alias("_group"),
        F.monotonically_increasing_id().alias("_uid")))
    total = base.count()
    room = [total // shards + (s < total % shards) for s in range(shards)]
    groups = cut_lineage(base.groupBy("_group").agg(F.count("*").alias("_copies")))
    copied = gapless_rank(base.join(groups.where("_copies > 1"), "_group").select("_uid", "_group", F.lit(0).alias("_all")),
                          ["_all"], "_rank", total)
    linked = propagate_labels(cut_lineage(copied.select(
        "_uid", "_group", (F.col("_rank") % shards).cast("int").alias("shard"))), room, total, rounds)
    settled = cut_lineage(linked.groupBy("_group").agg(
        F.min("shard").alias("shard"), F.max("shard").alias("_last"), F.count("*").alias("_copies"))
        .where("shard = _last").drop("_last"))
    taken = {r["shard"]: r["n"] for r in settled.groupBy("shard").agg(F.sum("_copies").alias("n")).collect()}
    groups = cut_lineage(groups.join(settled, "_group", "left_anti"))
    counts = {r["_copies"]: r["count"] for r in groups.groupBy("_copies").count().collect()}
    whole, split = deal_groups(counts, [r - taken.get(s, 0) for s, r in enumerate(room)])
    plan = json.dumps([{"_copies": size, "_given": given} for size, given in whole.items()])
    ends = F.transform(F.sequence(F.lit(1), F.lit(shards)), lambda n: F.aggregate(
        F.slice("_given", 1, n), F.lit(0).cast("long"), lambda a, x: a + x))
    dealt = (docs.sparkSession.range(1)
             .select(F.inline(F.from_json(F.lit(plan), "array<struct<_copies:long,_given:array<long>>>")))
             .select("_copies", ends.alias("_ends")))
    numbered = gapless_rank(groups.withColumn("_uid", F.col("_group")), ["_copies"], "_number", total).drop("_uid")
    # A number past all ends belongs to a split group, whose shard stays null here.
    shard = F.size(F.filter("_ends", lambda end: end <= F.col("_number")))
    homes = (numbered.join(F.broadcast(dealt), "_copies")
             .select("_group", "_copies", "_number", F.when(shard < shards, shard).alias("shard"))
             .unionByName(settled.withColumn("_number", F.lit(None).cast("long"))))
    placed = cut_lineage(base.join(homes, "_group"))
    if split:
        parts = F.lit(None).cast("int")
        for (size, number), rows in split.items():
            parts = F.when((F.col("_copies") == size) & (F.col("_number") == number),
                           _by_room(F.col("_rank"), rows)).otherwise(parts)
        cut = gapless_rank(placed.where("shard is null"), ["_group"], "_rank", total)
        placed = cut_lineage(placed.where("shard is not null").unionByName(
            cut.withColumn("shard", parts).drop("_rank")))
    return gapless_rank(placed, ["shard"], "slot", total).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard",
        F.col("slot").cast("long").alias("slot"), F.lit(None).cast("int").alias("grown_shard"))
