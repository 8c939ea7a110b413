"""Shards of bounded load on a consistent-hash ring.

Every shard stands at several places of a ring, its virtual nodes.  A row goes
to the first node at or after the hash of its key; where that shard is full, it
continues clockwise to the next one with room.  No shard ever holds more than its
share, and a shard more or less moves few rows beyond those that it takes or gives.

The ring is cut into equal arcs, so what must be planned is a table of their row
counts, whose size depends on the number of shards alone.  Rows are numbered along
the ring, and each arc's plan says which numbers go where.
"""

from __future__ import annotations

import hashlib
from bisect import bisect_left
from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from saffron.operators.ranking import global_rank

# Virtual nodes of a shard, and arcs of the ring for each node at least.
NODES, ARCS = 25, 4


def ring(shards: int, bits: int) -> list[tuple[int, int]]:
    """The virtual nodes as (arc, shard), clockwise; a shard's places depend on its own number only."""
    def arc(shard: int, node: int) -> int:
        return int.from_bytes(hashlib.sha256(f"{shard}:{node}".encode()).digest()[:8]) >> (64 - bits)
    return sorted((arc(shard, node), shard) for shard in range(shards) for node in range(NODES))


def capacities(rows: int, shards: int, slack: float) -> list[int]:
    """Rows that each shard may hold: an equal share and ``slack`` of it more; without slack they add up to all rows."""
    if slack:
        return [int(rows * (1 + slack) / shards) + 1] * shards
    return [rows // shards + (shard < rows % shards) for shard in range(shards)]


def spread(loads: list[int], nodes: list[tuple[int, int]], room: list[int]) -> Iterator[tuple[int, int, int, int]]:
    """Yield (arc, rows, shard, first slot) for the rows of each arc, in their order in it.

    All arcs first fill the shard of their nearest node, then what is left of
    each goes on, a node further at a time.
    """
    filled, places = [0] * len(room), [place for place, _ in nodes]
    left = [(arc, load, bisect_left(places, arc)) for arc, load in enumerate(loads) if load]
    while left:
        further = []
        for arc, load, at in left:
            shard = nodes[at % len(nodes)][1]
            taken = min(load, room[shard] - filled[shard])
            if taken:
                yield arc, taken, shard, filled[shard]
                filled[shard] += taken
            if load > taken:
                further.append((arc, load - taken, at + 1))
        left = further


def with_shards(rows: DataFrame, shards: int, key: str = "doc_id", slack: float = 0.0) -> DataFrame:
    """Add ``shard``, from 0, and ``slot``, the row's place in its shard, from 0 without gaps.

    No shard holds more than an equal share of the rows and ``slack`` of it
    more; without slack, shards differ by one row at most.  More slack moves
    fewer rows when the number of shards changes.  Rows with equal or null keys
    start at one place of the ring, and go on from there as others do when its
    shard is full.  Columns already named ``shard`` or ``slot`` are replaced.
    """
    bits = max(1, (shards * NODES * ARCS - 1).bit_length())
    rows = rows.drop("shard", "slot")
    placed = rows.select(F.struct("*").alias("row"), F.xxhash64(F.lit("ring"), key).alias("at"), F.monotonically_increasing_id().alias("read"))
    ranked = global_rank(placed, ["at", "read"]).withColumn("arc", F.shiftright("at", 64 - bits) + (1 << (bits - 1)))
    loads = [0] * (1 << bits)
    for arc, n in ranked.groupBy("arc").count().collect():
        loads[arc] = n

    before, start = [], 1
    for load in loads:
        before.append(start)
        start += load
    plan = []
    for arc, n, shard, slot in spread(loads, ring(shards, bits), capacities(sum(loads), shards, slack)):
        plan.append((arc, before[arc], before[arc] + n, shard, slot))
        before[arc] += n
    pieces = rows.sparkSession.createDataFrame(plan, "arc long, first long, end long, shard int, slot long")
    inside = (F.col("rank") >= F.col("first")) & (F.col("rank") < F.col("end"))
    return ranked.join(F.broadcast(pieces), "arc").where(inside).select(
        "row.*", "shard", (F.col("slot") + F.col("rank") - F.col("first")).alias("slot"))
