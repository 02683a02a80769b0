"""Shards by a consistent-hash ring with virtual nodes and bounded loads.

The ring is cut into equal slices. Every shard owns several virtual nodes, each at the end of a slice, and a
row belongs to the first virtual node at or after its own slice. Each shard has a capacity; rows that reach a
full shard go on clockwise to the next one with room. Capacities differ by one row at most and sum to the
number of rows, so the shards do too, while a further shard moves few rows besides those it takes.

Only the number of rows per slice decides where rows go, so the plan is made from one small count table and
applied to all rows by a join and a row number within each slice.
"""

from __future__ import annotations

import zlib

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from telemetry_lake.session import read_table

SLICES = 4096
VIRTUAL_NODES = 64


def _ring(shards: int, nodes: int, slices: int) -> dict[int, int]:
    """Slice -> shard of the virtual node at its end. On a clash the lower shard number keeps the slice."""
    ring: dict[int, int] = {}
    for shard in range(shards):
        for node in range(nodes):
            ring.setdefault(zlib.crc32(f"shard {shard} node {node}".encode()) % slices, shard)
    return ring


def spill_clockwise(counts: dict[int, int], shards: int, nodes: int = VIRTUAL_NODES, slices: int = SLICES):
    """Pieces (slice, first rank, last rank, shard, first slot) that place every row.

    ``counts`` holds the rows of each slice. The first turn fills each shard from its own arcs in ring order;
    later rows carry on clockwise until a shard has room, which takes one more turn at most.
    """
    total = sum(counts.values())
    room = [total // shards + (shard < total % shards) for shard in range(shards)]
    used = [0] * shards
    ring = _ring(shards, nodes, slices)
    pieces, waiting = [], []

    def place(piece: tuple[int, int, int], shard: int) -> tuple[int, int, int] | None:
        at, first, last = piece
        taken = min(last - first + 1, room[shard] - used[shard])
        if taken:
            pieces.append((at, first, first + taken - 1, shard, used[shard]))
            used[shard] += taken
        return (at, first + taken, last) if first + taken <= last else None

    arcs: dict[int, list[tuple[int, int, int]]] = {}
    ends = sorted(ring)
    following = 0
    for at in sorted(counts):
        while following < len(ends) and ends[following] < at:
            following += 1
        arcs.setdefault(ends[following % len(ends)], []).append((at, 1, counts[at]))
    for end in ends:
        left = [rest for piece in arcs.get(end, []) if (rest := place(piece, ring[end]))]
        if left:
            waiting.append((end, left))
    for end, left in waiting:
        start = ends.index(end)
        for step in range(1, len(ends) + 1):
            if not left:
                break
            left = [rest for piece in left if (rest := place(piece, ring[ends[(start + step) % len(ends)]]))]
        for shard in range(shards):  # a shard all of whose virtual nodes clashed
            left = [rest for piece in left if (rest := place(piece, shard))]
    return pieces


def _slice(slices: int) -> Column:
    return F.pmod(F.xxhash64("doc_id"), F.lit(slices)).cast("int")


def assign_shards(docs: DataFrame, shards: int = 8, nodes: int = VIRTUAL_NODES, slices: int = SLICES) -> DataFrame:
    """``row`` (all columns of ``docs`` as one struct), ``shard`` and ``slot``, gapless from 0 in each shard.

    Rows without doc_id share one slice and are placed like all others; repeated rows are placed one by one.
    An empty table gives an empty result.
    """
    counts = docs.groupBy(_slice(slices).alias("slice")).count()
    pieces = spill_clockwise({r["slice"]: r["count"] for r in counts.collect()}, shards, nodes, slices)
    # Two to three numbers a slice, whatever the number of rows.
    rows = ", ".join(f"({at}, {first}L, {last}L, {shard}, {slot}L)" for at, first, last, shard, slot in pieces)
    rows = rows or "(-1, 0L, 0L, 0, 0L)"
    plan = docs.sparkSession.sql(f"SELECT * FROM VALUES {rows} AS plan(at, first, last, shard, slot)")
    plan = plan.groupBy("at").agg(F.collect_list(F.struct("first", "last", "shard", "slot")).alias("pieces"))
    tie = F.xxhash64("row")
    ranked = docs.select(F.struct("*").alias("row"), _slice(slices).alias("slice")).withColumn(
        "rank", F.row_number().over(W.partitionBy("slice").orderBy("row.doc_id", tie)).cast("long")
    )
    own = F.filter("pieces", lambda p: (F.col("rank") >= p["first"]) & (F.col("rank") <= p["last"]))[0]
    placed = ranked.join(F.broadcast(plan), F.col("slice") == F.col("at")).withColumn("own", own)
    return placed.select("row", F.col("own.shard").alias("shard"), (F.col("own.slot") + F.col("rank") - F.col("own.first")).alias("slot"))


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in eight shards whose row counts differ by one at most."""
    text = F.coalesce("text", F.lit(""))
    docs = read_table(spark, folder, "documents").select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(F.encode(text, "UTF-8")).alias("text_crc32")
    )
    return assign_shards(docs).select(
        "row.doc_id", "row.size", "row.text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )
