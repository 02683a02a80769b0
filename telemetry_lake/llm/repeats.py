"""Remove long passages that occur more than once, found with a run-length compressed suffix index.

Equal passages must meet in one task. Every stretch of LENGTH bytes is represented by its smallest-hashed gram, so
equal stretches have equal grams at equal places. A region is the text of neighbouring stretches with one gram.
Regions whose gram is unique are done; regions that occur twice as a whole are repeated as a whole. Only different
regions around one gram are compared byte by byte, each text once however often it occurs:

* Their text gets a Burrows-Wheeler transform, kept as runs of equal letters.
* At both ends of each run the place in the text and the length shared with the neighbouring suffix are sampled.
* Along the text, the shared length falls by one a byte until the next sample. This streams, for every position, the
  longest match that starts anywhere else.

All positions with a match of LENGTH bytes or more are marked.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from telemetry_lake.llm.tables import written
from telemetry_lake.llm.texts import Rolling, chunks, mix, utf8
from telemetry_lake.session import read_table

#: Bytes of the shortest passage that is removed, and of the grams that represent it.
LENGTH = 400
GRAM = 100

#: Text in which regions are searched at a time; a longer text is searched as a whole. Small arrays stay in the CPU's cache.
SEARCH_BYTES = 1 << 18

#: Text that one index holds at most, unless a single gram has more: a gram's regions stay together.
INDEX_BYTES = 3 << 20

#: Different regions of one gram that one index compares. More are matched by every single stretch instead.
REGIONS = 6000

#: Low bits that hold a position while the smallest hash is searched: leftmost wins among equal grams.
_PLACE = np.uint64((1 << 28) - 1)


def regions(data: np.ndarray, bounds: np.ndarray, rolling: Rolling, length: int, gram: int):
    """Text number, first and last stretch (from the text's start), gram hash and content hash of every region."""
    sums = rolling.sums(data)
    n = len(data) - gram + 1
    empty = np.zeros(0, np.int64)
    if len(data) < length:
        return empty, empty, empty, empty, empty
    start = np.arange(n)
    place = rolling.ranges(sums, start, start + gram) & ~_PLACE | start.astype(np.uint64)
    width, reach = length - gram + 1, 1
    while reach * 2 <= width:
        place = np.minimum(place[:-reach], place[reach:])
        reach *= 2
    place = np.minimum(place[: len(data) - length + 1], place[width - reach :])
    anchor = (place & _PLACE).astype(np.int64)
    text = np.searchsorted(bounds, np.arange(len(anchor)), side="right") - 1
    inside = np.arange(len(anchor)) + length <= bounds[text + 1]
    change = np.ones(len(anchor), bool)
    change[1:] = (anchor[1:] != anchor[:-1]) | (text[1:] != text[:-1]) | ~inside[:-1]
    first = np.flatnonzero(change & inside)
    stops = np.flatnonzero(np.append(change[1:], True) | np.append(~inside[1:], True))
    last = stops[np.searchsorted(stops, first)]
    at, text = anchor[first], text[first]
    content = mix(rolling.ranges(sums, first, last + length) + (at - first).astype(np.uint64))
    found = rolling.ranges(sums, at, at + gram)
    return text, first - bounds[text], last - bounds[text], found.view(np.int64), content.view(np.int64)


def _find(length: int, gram: int):
    """Regions of texts, or of pieces of texts that begin ``base`` bytes into them."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rolling = Rolling()
        for batch in batches:
            for part in chunks(batch, size=SEARCH_BYTES):
                data, bounds = utf8(part.column("text"))
                text, first, last, anchor, content = regions(data, bounds, rolling, length, gram)
                key, base = (part.column(c).to_numpy()[text] for c in ("key", "base"))
                yield pa.RecordBatch.from_pydict(
                    {"key": key, "first": first + base, "last": last + base, "gram": anchor, "content": content}
                )

    return run


_REGION = "key long, first long, last long, gram long, content long"


def _left(text: np.ndarray, owner: np.ndarray) -> np.ndarray:
    """Bytes from each position to the end of its own text."""
    left = np.flatnonzero(text == 0).astype(np.int32)[owner]
    left -= np.arange(len(text), dtype=np.int32)
    return left


def suffix_array(text: np.ndarray, owner: np.ndarray) -> np.ndarray:
    """Suffixes in order, for texts that each end in a 0 byte which differs from all other ends.

    Ranks by 8 bytes are doubled in reach until all differ. Arrays that are done with go at once, as each
    takes 4 or 8 times the text.
    """
    n, texts = len(text), int(owner[-1]) + 1
    left = _left(text, owner)
    key = np.zeros(n, np.uint64)
    for k in range(8):
        key <<= np.uint64(8)
        key[: max(n - k, 0)] |= np.where(left[: max(n - k, 0)] > k, text[k:], np.uint8(0))
    reach = 8
    while True:
        order = np.argsort(key)
        key = key[order]
        new = key[1:] != key[:-1]
        del key
        if new.all():
            return order
        rank = np.zeros(n, np.int32)
        rank[order[1:]] = np.cumsum(new, dtype=np.int32)
        del order, new
        # A suffix that ended before ``reach`` comes first, in order of its text.
        second = np.zeros(n, np.uint32)
        second[:-reach] = rank[reach:]
        second += np.uint32(texts)
        np.copyto(second, owner, where=left < reach, casting="unsafe")
        key = rank.astype(np.uint64)
        del rank
        key *= np.uint64(n + texts)
        key += second
        del second
        reach *= 2


def longest_matches(text: np.ndarray, owner: np.ndarray, rolling: Rolling, least: int = 1) -> np.ndarray:
    """For each position, the longest match that starts at any other; if under ``least``, it may be understated.

    Texts end in 0 and matches do not cross their ends.
    """
    order = suffix_array(text, owner)
    letters = text[order - 1]
    # Run heads of the transform. Ends of texts are all different letters, so none continues a run.
    heads = np.flatnonzero((letters[1:] != letters[:-1]) | (letters[1:] == 0)) + 1
    above, below = order[heads - 1], order[heads]
    del order, letters, heads
    left = _left(text, owner)
    most = np.minimum(left[above], left[below])
    del left
    able = most >= least
    above, below, most = above[able], below[able], most[able]
    sums = rolling.sums(text)
    able = rolling.ranges(sums, above, above + least) == rolling.ranges(sums, below, below + least)
    above, below, most = above[able], below[able], most[able]
    shared = np.full(len(most), least)
    step = 1 << int(most.max(initial=0)).bit_length()
    while step:
        longer = np.flatnonzero(shared + step <= most)
        a, b = above[longer] + shared[longer], below[longer] + shared[longer]
        same = rolling.ranges(sums, a, a + step) == rolling.ranges(sums, b, b + step)
        shared[longer[same]] += step
        step >>= 1
    del sums
    # Where the matches sampled at the starts and at the ends of runs stop. No later match stops earlier.
    stop = np.zeros(len(text), np.int32)
    stop[below] = below + shared
    stop[above] = np.maximum(stop[above], above + shared)
    np.maximum.accumulate(stop, out=stop)
    stop -= np.arange(len(text), dtype=np.int32)
    return np.maximum(stop, 0, out=stop)


def _match(length: int, index_bytes: int):
    """Repeated stretches of pieces; the pieces of a gram stand together."""

    def matched(held: list[pa.RecordBatch], rolling: Rolling) -> pa.RecordBatch:
        table = pa.Table.from_batches(held).combine_chunks()
        data, bounds = utf8(table.column("text").combine_chunks())
        size = np.diff(bounds)
        owner = np.repeat(np.arange(len(size), dtype=np.int32), size + 1)
        inside = np.ones(len(owner), bool)
        inside[bounds[1:] + np.arange(len(size))] = False
        text = np.zeros(len(owner), np.uint8)
        # UTF-8 never has 255, so a 0 byte inside a text can stand as 255 and ends stay unique.
        text[inside] = np.where(data == 0, np.uint8(255), data)
        hit = longest_matches(text, owner, rolling, length) >= length
        before = np.concatenate(([False], hit[:-1]))
        after = np.concatenate((hit[1:], [False]))
        first, last = np.flatnonzero(hit & ~before), np.flatnonzero(hit & ~after)
        own = owner[first]
        base = table.column("base").to_numpy()[own] - bounds[own] - own
        return pa.RecordBatch.from_pydict(
            {"key": table.column("key").to_numpy()[own], "start": first + base, "end": last + base + length}
        )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rolling = Rolling()
        held, size = [], 0  # whole grams of one index
        latest, more, gram = [], 0, None  # the gram being read, which the next batch may continue
        for batch in batches:
            grams = batch.column("gram").to_numpy()
            _, bounds = utf8(batch.column("text"))
            starts = np.flatnonzero(np.append(True, grams[1:] != grams[:-1])) if len(grams) else []
            for start, end in pairwise([*starts, len(grams)]):
                if latest and grams[start] != gram:
                    held += latest
                    size += more
                    latest, more = [], 0
                latest.append(batch.slice(start, end - start))
                more += int(bounds[end] - bounds[start])
                gram = grams[start]
                if held and size + more > index_bytes:
                    yield matched(held, rolling)
                    held, size = [], 0
        if held or latest:
            yield matched(held + latest, rolling)

    return run


def _cut(length: int):
    """The pieces of each text that ``parts`` (first, last, gram) names."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, bounds = utf8(batch.column("text"))
            raw = data.tobytes()
            for i, (key, parts) in enumerate(zip(batch.column("key").to_pylist(), batch.column("parts").to_pylist(), strict=True)):
                first = [p["first"] for p in parts]
                text = [raw[bounds[i] + p["first"] : bounds[i] + p["last"] + length] for p in parts]
                yield pa.RecordBatch.from_pydict(
                    {
                        "key": pa.array([key] * len(parts), pa.int64()), "base": pa.array(first, pa.int64()),
                        "gram": pa.array([p["gram"] for p in parts], pa.int64()), "crowded": pa.array([p["crowded"] for p in parts]),
                        "text": pa.array(text, pa.binary()),
                    }
                )

    return run


def _removed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        data, bounds = utf8(batch.column("text"))
        raw, rows = data.tobytes(), []
        for i, spans in enumerate(batch.column("spans").to_pylist()):
            text, merged = raw[bounds[i] : bounds[i + 1]], []
            for start, end in sorted((s["start"], s["end"]) for s in spans or []):
                if merged and start <= merged[-1][1]:
                    merged[-1][1] = max(end, merged[-1][1])
                else:
                    merged.append([start, end])
            kept, at = hashlib.sha256(), 0
            for start, end in merged:
                kept.update(text[at:start])
                at = end
            kept.update(text[at:])
            rows.append((len(text), sum(e - s for s, e in merged), len(merged), kept.hexdigest(), [{"start": s, "end": e} for s, e in merged]))
        columns = list(zip(*rows, strict=True)) or [[]] * 5
        kinds = (pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()})))
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), *[pa.array(c, k) for c, k in zip(columns, kinds, strict=True)]],
            ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "removed"],
        )


def repeated_passages(docs: DataFrame, length: int = LENGTH, gram: int = GRAM, crowd: int = REGIONS,
                      index_bytes: int = INDEX_BYTES) -> DataFrame:
    """``key, start, end``: byte ranges covered by strings of ``length`` bytes that also start elsewhere.

    ``key`` is the hash of a row's doc_id and text. Repeated rows share it, and repeat each other as a whole.
    """
    keyed = docs.select(F.xxhash64("doc_id", "text").alias("key"), F.lit(0).cast("long").alias("base"), "text")
    found = written(keyed.mapInArrow(_find(length, gram), _REGION), "regions")

    def contents(found: DataFrame) -> DataFrame:
        place = F.min(F.struct("key", "first", "last")).alias("place")
        return found.groupBy("gram", "content").agg(F.count("*").alias("times"), place)

    def whole(found: DataFrame, known: DataFrame) -> DataFrame:
        again = known.filter("times > 1").select("gram", "content")
        return found.join(again, ["gram", "content"]).select("key", F.col("first").alias("start"), (F.col("last") + length).alias("end"))

    known = written(contents(found), "contents")
    mixed = known.groupBy("gram").agg(F.count("*").alias("different")).filter("different > 1")
    parts = known.join(mixed, "gram").select(
        "place.key", F.struct("place.first", "place.last", "gram", (F.col("different") > crowd).alias("crowded")).alias("part")
    )
    parts = parts.groupBy("key").agg(F.collect_list("part").alias("parts"))
    pieces = keyed.select("key", "text").join(parts, "key").mapInArrow(
        _cut(length), "key long, base long, gram long, crowded boolean, text binary"
    )
    pieces = written(pieces, "pieces")
    few = pieces.filter("not crowded").repartition("gram").sortWithinPartitions("gram")
    spans = few.select("key", "base", "gram", "text").mapInArrow(_match(length, index_bytes), "key long, start long, end long")
    # With grams as long as the stretches, each stretch is a region of its own and only counts decide.
    single = pieces.filter("crowded").select("key", "base", "text").mapInArrow(_find(length, length), _REGION)
    return whole(found, known).union(spans).union(whole(single, contents(single)))


def remove_repeats(docs: DataFrame, length: int = LENGTH, gram: int = GRAM, crowd: int = REGIONS,
                   index_bytes: int = INDEX_BYTES) -> DataFrame:
    """One row per row of ``docs``: doc_id, n_bytes, n_removed, n_spans, kept_sha256 and the ranges ``removed``.

    Texts count as UTF-8 bytes, a null text as empty; texts shorter than ``length`` lose nothing. An empty table
    gives an empty result.
    """
    spans = repeated_passages(docs, length, gram, crowd, index_bytes)
    spans = spans.groupBy("key").agg(F.collect_set(F.struct("start", "end")).alias("spans"))
    texts = docs.select("doc_id", F.xxhash64("doc_id", "text").alias("key"), "text").join(spans, "key", "left")
    return texts.select("doc_id", "text", "spans").mapInArrow(
        _removed,
        "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string, removed array<struct<start:long,end:long>>",
    )


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """What removing repeated passages of 400 bytes leaves of all documents."""
    return remove_repeats(read_table(spark, folder, "documents"))
