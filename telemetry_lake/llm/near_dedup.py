"""Near duplicates by MinHash with tensored banding, confirmed on full shingle sets.

Banding looks texts up in many tables, each keyed by a few minhashes of its own. Here two small collections
of such groups are made, and every pair of a group from the first and one from the second is a table key.
COLLECTION * COLLECTION tables so need only 2 * COLLECTION groups, about the square root of the minhashes.
Two sets meet if they share a group in either collection. At a similarity of 0.85 both collections fail with
probability (1 - 0.85 ** WIDTH) ** COLLECTION, 1 in 90,000 with the values below.

Sets that meet form blocks. All links within a block are then found on the full sets, so links do not depend
on which table a pair met in. Copies with equal sets are one member throughout.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from telemetry_lake.llm.graph import components
from telemetry_lake.llm.tables import written
from telemetry_lake.llm.texts import Rolling, chunks, mix, shingle_sets
from telemetry_lake.session import read_table

#: Minhashes in a group, and groups in either collection.
WIDTH, COLLECTION = 6, 24

#: Link sets whose intersection is at least this many hundredths of their union.
PERCENT = 85

#: Different sets that one task compares. Larger blocks are cut, and each pair of cuts meets in a task.
BLOCK = 8000

#: Cells of the map that tells which texts are to be compared; a power of two.
MARKS = 1 << 18

_SET = ["set_a", "set_b", "n_shingles"]


def _sketches(width: int, collection: int):
    """Shingle-set digests and the groups of both collections, one row a document."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rolling = Rolling()
        seeds = mix(np.arange(1, 2 * width * collection + 1, dtype=np.uint64))
        masks, odd = (seeds >> np.uint64(32)).astype(np.uint32), seeds.astype(np.uint32) | np.uint32(1)
        salt = mix(seeds[: 2 * collection])
        for batch in batches:
            for part in chunks(batch):
                flat, bounds = shingle_sets(part.column("text"), rolling)
                n = np.diff(bounds)
                full = np.flatnonzero(n)
                groups = np.zeros((part.num_rows, 2 * collection), np.int64)
                digests = np.zeros((2, part.num_rows), np.int64)
                if len(full):
                    first = bounds[:-1][full]
                    for k in range(2):
                        digests[k, full] = np.add.reduceat(mix(flat ^ salt[k]), first).view(np.int64)
                    small = (flat >> np.uint64(32)).astype(np.uint32)
                    for g in range(2 * collection):
                        key = np.full(len(full), salt[g])
                        for k in range(g * width, (g + 1) * width):
                            least = np.minimum.reduceat((small ^ masks[k]) * odd[k], first)
                            key = mix(key ^ least)
                        # The lowest bit tells the collection.
                        groups[full, g] = (key.view(np.int64) & -2) | (g >= collection)
                lists = pa.ListArray.from_arrays(
                    pa.array(np.arange(0, groups.size + 1, 2 * collection, dtype=np.int32)), pa.array(groups.ravel())
                )
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.array(n), pa.array(digests[0]), pa.array(digests[1]), lists],
                    ["doc_id", "n_shingles", "set_a", "set_b", "groups"],
                )

    return run


def _meetings(sets: DataFrame) -> DataFrame:
    """Edges between sets that share a table key: each to the least member of the key.

    In a key, a group goes by the least set that has it. Sets with many groups in common so have few keys, and
    sets that share a group still agree on its name.
    """
    groups = sets.select("node", F.explode("groups").alias("value"))
    # Most groups occur once and can be in no shared key, so only the others are paired.
    shared = groups.groupBy("value").agg(F.min("node").alias("name"), F.max("node").alias("last")).filter("name < last")
    first = F.col("value").bitwiseAND(1) == 0
    names = groups.join(shared.select("value", "name"), "value").groupBy("node").agg(
        F.collect_set(F.when(first, F.col("name"))).alias("left"), F.collect_set(F.when(~first, F.col("name"))).alias("right")
    )
    names = written(names, "groups")
    keys = names.select("node", F.explode("left").alias("x"), "right").select("node", "x", F.explode("right").alias("y"))
    hubs = keys.groupBy("x", "y").agg(F.min("node").alias("hub"), F.max("node").alias("last")).filter("hub < last")
    met = keys.join(hubs.select("x", "y", "hub"), ["x", "y"]).filter("node > hub")
    return met.select(F.col("node").alias("a"), F.col("hub").alias("b")).distinct()


def _texts_of(docs: DataFrame, nodes: DataFrame) -> DataFrame:
    """doc_id and text of the rows whose doc_id may be in ``nodes``; only few of the others pass.

    The ids are marked in a map of 64 * MARKS bits, so what is broadcast never exceeds MARKS rows. A join on
    doc_id then has few texts to shuffle.
    """
    place = lambda column: F.pmod(F.xxhash64(column), F.lit(64 * MARKS))
    bit = lambda column: F.pmod(place(column), F.lit(64)).cast("int")
    cell = lambda column: F.floor(place(column) / 64)
    one = F.call_function("shiftleft", F.lit(1).cast("long"), bit("node"))
    marks = nodes.groupBy(cell("node").alias("cell")).agg(F.bit_or(one).alias("bits"))
    found = docs.select("doc_id", "text").join(F.broadcast(marks), cell("doc_id") == F.col("cell"))
    return found.filter(F.getbit("bits", bit("doc_id")) == 1).select("doc_id", "text")


def linked(flat: np.ndarray, bounds: np.ndarray, percent: int) -> np.ndarray:
    """For each sorted set flat[bounds[i]:bounds[i + 1]], the number of the first set it is connected to.

    First drops sets that too few of the others' shingles can match: a shingle that no other set has counts
    against every possible link. Then walks each component, comparing a set only with those not yet reached.
    """
    sizes = np.diff(bounds)
    root = np.arange(len(sizes))
    _, ids = np.unique(flat, return_inverse=True)
    owner = np.repeat(root, sizes)
    rest = np.ones(len(sizes), bool)
    while True:
        inside = rest[owner]
        seen = np.bincount(ids[inside], minlength=len(flat))
        common = np.bincount(owner[inside], weights=seen[ids[inside]] > 1, minlength=len(sizes))
        kept = rest & (100 * common >= percent * sizes)
        if (kept == rest).all():
            break
        rest = kept
    mark = np.zeros(len(flat) + 1, bool)
    left = np.flatnonzero(rest)
    while len(left) > 1:
        start, left = left[0], left[1:]
        queue = [start]
        while queue and len(left):
            hub = queue.pop()
            own = ids[bounds[hub] : bounds[hub + 1]]
            mark[own] = True
            lengths = sizes[left]
            places = np.repeat(bounds[left] - np.concatenate(([0], np.cumsum(lengths)[:-1])), lengths) + np.arange(lengths.sum())
            both = np.add.reduceat(mark[ids[places]], np.concatenate(([0], np.cumsum(lengths)[:-1])), dtype=np.int64)
            mark[own] = False
            near = 100 * both >= percent * (sizes[hub] + lengths - both)
            root[left[near]] = start
            queue.extend(left[near])
            left = left[~near]
    return root


def _confirm(percent: int):
    """Links within each block; a block's rows stand together, in order of ``block``."""

    def compare(rows: list[pa.RecordBatch], rolling: Rolling) -> pa.RecordBatch:
        table = pa.Table.from_batches(rows).combine_chunks()
        node = table.column("node").to_numpy()
        flats, sizes = [], []
        for part in table.to_batches():
            for piece in chunks(part):
                flat, bounds = shingle_sets(piece.column("text"), rolling)
                flats.append(flat)
                sizes.append(np.diff(bounds))
        bounds = np.concatenate(([0], np.cumsum(np.concatenate(sizes))))
        root = linked(np.concatenate(flats), bounds, percent)
        away = np.flatnonzero(root != np.arange(len(root)))
        # Rows of one doc_id with different texts may link it to several sets, which then have to be brought together.
        whole = table.column("whole")[0].as_py() and len(np.unique(node)) == len(node)
        return pa.RecordBatch.from_pydict({"a": node[away], "b": node[root[away]], "whole": np.full(len(away), whole)})

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rolling, held, block = Rolling(), [], None
        for batch in batches:
            keys = batch.column("block").to_numpy()
            cuts = [0, *(np.flatnonzero(keys[1:] != keys[:-1]) + 1), len(keys)]
            for start, end in zip(cuts[:-1], cuts[1:], strict=True):
                if end == start:
                    continue
                if held and keys[start] != block:
                    yield compare(held, rolling)
                    held = []
                block = keys[start]
                held.append(batch.slice(start, end - start))
        if held:
            yield compare(held, rolling)

    return run


def near_duplicates(docs: DataFrame, percent: int = PERCENT, width: int = WIDTH, collection: int = COLLECTION,
                    block: int = BLOCK) -> DataFrame:
    """One row per row of ``docs``: doc_id, n_shingles, component_id and kept.

    Sets are the distinct five-word shingles of the lower-cased text; a shorter text is one shingle. Texts
    without words, null texts and rows without doc_id are linked with nothing; the latter have no component and
    stay. Rows that share a doc_id are judged by their own texts. An empty table gives an empty result.
    """
    sketches = written(
        docs.select("doc_id", "text").mapInArrow(
            _sketches(width, collection), "doc_id long, n_shingles long, set_a long, set_b long, groups array<long>"
        ),
        "sketches",
    )
    sets = sketches.filter("n_shingles > 0 and doc_id is not null").groupBy(*_SET)
    sets = written(sets.agg(F.min("doc_id").alias("node"), F.first("groups").alias("groups")), "sets")
    met = components(_meetings(sets))
    # Cut a block of more than ``block`` sets, and let every pair of cuts meet in a block of its own.
    sizes = met.groupBy("root").agg(F.ceil(F.count("*") / F.lit(block)).cast("int").alias("cuts"))
    cut = F.pmod(F.xxhash64("node"), "cuts")
    pairs = F.transform(F.sequence(F.lit(0), F.col("cuts") - 1), lambda o: F.xxhash64("root", F.least(o, cut), F.greatest(o, cut)))
    blocks = met.join(sizes, "root").select(F.col("node").alias("doc_id"), (F.col("cuts") == 1).alias("whole"), F.explode(pairs).alias("block"))
    texts = _texts_of(docs, met).join(blocks, "doc_id").select(F.col("doc_id").alias("node"), "whole", "block", "text")
    links = texts.repartition("block").sortWithinPartitions("block", "node").mapInArrow(_confirm(percent), "a long, b long, whole boolean")
    links = written(links.filter("a != b"), "links")
    # An uncut block already links each set to the least of its component; cuts have to be brought together.
    whole = links.filter("whole").select(F.col("a").alias("node"), F.col("b").alias("root")).distinct()
    found = whole.union(components(links.filter("not whole").select("a", "b")))
    roots = sets.join(found, "node", "left").select(*_SET, F.coalesce("root", "node").alias("component"))
    out = sketches.select("doc_id", *_SET).join(roots, _SET, "left")
    component = F.when(F.col("n_shingles") == 0, F.col("doc_id")).otherwise(F.when(F.col("doc_id").isNotNull(), F.col("component")))
    out = out.select("doc_id", "n_shingles", component.alias("component_id"))
    return out.withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)))


def document_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Components of near-duplicate documents."""
    return near_duplicates(read_table(spark, folder, "documents"))
