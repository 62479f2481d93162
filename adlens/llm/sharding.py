"""Spread documents over shards by a consistent-hash ring with bounded loads.

Every shard has many virtual nodes on a ring of cells.  A document belongs to
the next node clockwise from the hash of its text; when that shard is full it
goes on to the next one with room.  Capacities differ by at most one row, so
counts do too, and only the overflow leaves its place.  Ring cells are counted
in Spark; the driver settles only these counts, whose number is fixed.
"""

from __future__ import annotations

from bisect import bisect_left

import xxhash
from pyspark.sql import Column, DataFrame, Window, functions as F

from adlens.session import stage


CELL_BITS = 14


def settle(counts: dict[int, int], shards: int, nodes: int = 64) -> list[tuple[int, int, int, int, int]]:
    """(cell, first, end, shard, first slot): which of a cell's rows go to which shard."""
    total = sum(counts.values())
    room = [total // shards + (s < total % shards) for s in range(shards)]
    taken = [0] * shards
    ring = sorted((xxhash.xxh64_intdigest(f"{s}/{k}") >> (64 - CELL_BITS), s) for s in range(shards) for k in range(nodes))
    places: list[tuple[int, int, int, int, int]] = []

    def give(cell: int, first: int, n: int, shard: int) -> int:
        n = min(n, room[shard] - taken[shard])
        if n:
            places.append((cell, first, first + n, shard, taken[shard]))
            taken[shard] += n
        return first + n

    over = []
    for cell, n in sorted(counts.items()):
        first = give(cell, 0, n, ring[bisect_left(ring, (cell, -1)) % len(ring)][1])
        if first < n:
            over.append((cell, first, n))
    for cell, first, n in over:
        while first < n:
            ring = [x for x in ring if taken[x[1]] < room[x[1]]]
            first = give(cell, first, n - first, ring[bisect_left(ring, (cell, -1)) % len(ring)][1])
    return places


def assign_shards(rows: DataFrame, key: Column | str, shards: int = 40) -> DataFrame:
    """Add ``shard`` and ``slot``, gapless from 0 within its shard, to every row.

    ``key`` is a 64-bit hash; rows with equal keys share a shard unless it
    fills up.  Needs ``doc_id`` for the order within a cell.  Ties and repeated
    rows get slots of their own; an empty table stays empty.  Older columns
    called ``shard`` or ``slot`` are replaced, all others stay.
    """
    ring = F.col(key) if isinstance(key, str) else key
    packed = rows.select(F.struct(*[F.col(f"`{c}`") for c in rows.columns if c not in ("shard", "slot")]).alias("row"), ring.alias("ring"), "doc_id")
    turn = F.xxhash64("doc_id", "ring")
    keyed = packed.withColumns({"cell": F.shiftrightunsigned("ring", 64 - CELL_BITS), "turn": turn, "part": F.shiftrightunsigned(turn, 56)})
    parts = stage(keyed.groupBy("cell", "part").agg(F.count("*").alias("n")), "shard-counts")
    counts = {r[0]: r[1] for r in parts.groupBy("cell").agg(F.sum("n")).collect()}  # at most 2^CELL_BITS rows
    places = rows.sparkSession.createDataFrame(settle(counts, shards), "cell long, first long, end long, shard int, slot long")
    earlier = Window.partitionBy("cell").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    before = stage(parts.select("cell", "part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before")), "shard-offsets")
    rank = F.row_number().over(Window.partitionBy("cell", "part").orderBy("turn")) - 1
    ranked = keyed.withColumn("rank", rank).join(before, ["cell", "part"]).withColumn("rank", F.col("rank") + F.col("before"))
    # A cell has few places, and all of them together are fewer than cells and shards.
    placed = ranked.join(F.broadcast(places), "cell").filter("rank >= first and rank < end")
    return placed.select("row.*", "shard", (F.col("slot") + F.col("rank") - F.col("first")).alias("slot"))
