"""Benchmark questions inside documents, also when their numbers, names or units were changed.

Words become templates: a number, a unit after a number and a name turn into typed placeholders, everything else into
its lower-cased letters and digits. Only a capital tells a name, which copies in other case lack and ordinary words
have at the start of a sentence. So each text is read in three forms: with names inside sentences as placeholders,
with no names, and with capitalised first words of sentences as names too. Windows of five template words are
hash-joined between documents and benchmark items, and one form in common is enough. Windows at the same distance
belong to one occurrence; they are looked up only where a document has one of an item's rarest windows. In it, a window does not count if it replaces a value that is kept or replaced otherwise
elsewhere. A document leaks an item when it holds at least 0.8 of the item's windows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from telemetry_lake.llm.tables import written
from telemetry_lake.llm.texts import Rolling, chunks, lower_ascii, mix, utf8, words
from telemetry_lake.session import read_table

WIDTH = 5
SHARE = 0.8

#: Words that are a unit when a number stands before them.
UNITS = """
mm cm m km inch inches foot feet yard yards mile miles mg g kg gram grams kilogram kilograms ton tons tonne tonnes
ounce ounces pound pounds ml l liter liters litre litres gallon gallons second seconds minute minutes hour hours day
days week weeks month months year years percent cent cents dollar dollars euro euros mph kmh volt volts watt watts
degree degrees
""".split()

#: Bits of the filter that spares the join windows of no benchmark item; 2 MB whatever the benchmark's size.
FILTER_BITS = 1 << 24

#: Forms of a text: names inside sentences are placeholders, none are, or first words of sentences are as well.
INSIDE, PLAIN, OPENERS = range(3)

_WINDOW = "key long, at int, form int, template long, slots array<long>"


def templates(column: pa.Array, rolling: Rolling) -> tuple[list[tuple[np.ndarray, np.ndarray]], np.ndarray]:
    """For each form, template word hashes and the values in placeholders (0 elsewhere); and each text's bounds.

    Words without a letter or digit are left out. Accented Latin letters are lower-cased like A-Z.
    """
    raw, bounds = utf8(column)
    data = lower_ascii(raw)
    accented = np.zeros(len(data), bool)
    accented[1:] = (data[:-1] == 0xC3) & (data[1:] >= 0x80) & (data[1:] <= 0x9E) & (data[1:] != 0x97)
    data = data + (accented * np.uint8(0x20))
    starts, ends, _ = words(data, bounds)
    letter = np.zeros(256, bool)
    letter[[*range(48, 58), *range(97, 123), *range(128, 256)]] = True
    solid = np.flatnonzero(letter[data])
    first, last = np.searchsorted(solid, starts), np.searchsorted(solid, ends)
    full = first < last
    starts, ends, first, last = starts[full], ends[full], solid[first[full]], solid[last[full] - 1] + 1
    per_text = np.searchsorted(starts, bounds)
    word = rolling.ranges(rolling.sums(data), first, last)

    def is_capital(at: np.ndarray) -> np.ndarray:
        return (raw[at] >= 65) & (raw[at] <= 90)

    number = (data[first] >= 48) & (data[first] <= 57)
    opens = np.zeros(len(word) + 1, bool)  # the first word of a text or sentence
    opens[per_text] = True
    opens[1:] |= np.isin(raw[ends - 1], list(b".!?:"))
    name = is_capital(first) & ~is_capital(np.minimum(first + 1, last - 1)) & (last - first > 1)
    letters = np.frombuffer("".join(UNITS).encode(), np.uint8)
    stops = np.cumsum([len(u) for u in UNITS])
    unit = np.isin(word, rolling.ranges(rolling.sums(letters), np.concatenate(([0], stops[:-1])), stops))
    unit[1:] &= number[:-1]
    unit[:1] = False
    unit &= ~opens[:-1]
    forms = []
    for names in (name & ~opens[:-1], np.zeros(len(word), bool), name):
        template = word.copy()
        for kind, chosen in enumerate((number, unit, names), 1):
            template[chosen] = kind
        forms.append((template, np.where(number | unit | names, word, np.uint64(0))))
    return forms, per_text


def _windows(width: int, bitmap: bytes | None):
    """Rows of _WINDOW for every window of template words; a shorter text has one window of all its words.

    Every window has the form INSIDE, and the others where they differ from it.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rolling = Rolling()
        salt = mix(np.arange(1, width + 1, dtype=np.uint64))
        wanted = None if bitmap is None else np.frombuffer(bitmap, np.uint8)
        for batch in batches:
            for part in chunks(batch):
                forms, bounds = templates(part.column("text"), rolling)
                keys = part.column("key").to_numpy()
                n = np.diff(bounds)
                owners = np.repeat(np.arange(len(n)), np.maximum(n - width + 1, np.minimum(n, 1)))
                places = np.arange(len(owners)) - np.searchsorted(owners, owners)
                inside = None
                for form, pair in enumerate(forms):
                    word, value = (np.concatenate((x, np.zeros(width, np.uint64))) for x in pair)
                    owner, at = owners, places
                    if form != INSIDE:
                        other = np.concatenate(([0], np.cumsum(word != inside)))
                        start = bounds[owner] + at
                        differs = other[start + np.minimum(n[owner], width)] > other[start]
                        owner, at = owner[differs], at[differs]
                    else:
                        inside = word
                    start = bounds[owner] + at
                    size = np.minimum(n[owner], width)
                    template = np.zeros(len(owner), np.uint64)
                    for k in range(width):
                        template += np.where(k < size, mix(word[start + k] ^ salt[k]), np.uint64(0))
                    if wanted is not None:
                        bit = template & np.uint64(FILTER_BITS - 1)
                        hit = (wanted[bit >> np.uint64(3)] >> (bit & np.uint64(7)).astype(np.uint8)) & 1 == 1
                        owner, at, start, size, template = owner[hit], at[hit], start[hit], size[hit], template[hit]
                    slots = np.stack([np.where(k < size, value[start + k], np.uint64(0)) for k in range(width)], axis=1)
                    lists = pa.ListArray.from_arrays(
                        pa.array(np.arange(0, slots.size + 1, width, dtype=np.int32)), pa.array(slots.ravel().view(np.int64))
                    )
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(keys[owner]), pa.array(at.astype(np.int32)), pa.array(np.full(len(at), form, np.int32)),
                         pa.array(template.view(np.int64)), lists],
                        ["key", "at", "form", "template", "slots"],
                    )

    return run


def _bitmap(windows: DataFrame) -> bytes:
    """One bit for each template hash, modulo FILTER_BITS: a filter of fixed size for benchmarks of any size."""
    low = F.col("template").bitwiseAND(FILTER_BITS - 1) + 1  # Spark's bitmaps count from 1
    parts = windows.groupBy(F.bitmap_bucket_number(low).alias("part")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position(low)).alias("bits")
    )
    out = bytearray(FILTER_BITS // 8)
    for r in parts.collect():
        start = (r["part"] - 1) * len(r["bits"])
        out[start : start + len(r["bits"])] = r["bits"]
    return bytes(out)


def candidates(found: DataFrame, wanted: DataFrame, share: float) -> DataFrame:
    """``key, item`` of documents and items that have one of the item's rarest windows in common.

    A document that holds ``share`` of an item's windows lacks too few to lack all of these. So phrases that many items
    have in common don't pair every document with every item.
    """
    holders = wanted.groupBy("template").agg(F.count_distinct("item").alias("holders"))
    places = wanted.join(holders, "template").groupBy("item", "item_at").agg(F.max("holders").alias("holders"), F.collect_set("template").alias("templates"))
    item = W.partitionBy("item")  # as many rows as one benchmark item has words
    places = places.withColumns({"place": F.row_number().over(item.orderBy("holders", "item_at")), "all": F.count("*").over(item)})
    rarest = places.filter(F.col("place") <= F.floor((1 - share) * F.col("all") + 1e-6) + 1)
    rarest = rarest.select("item", F.explode("templates").alias("template")).distinct()
    return found.select("key", "template").join(rarest, "template").select("key", "item").distinct()


def leaks(docs: DataFrame, benchmark: DataFrame, share: float = SHARE, width: int = WIDTH) -> DataFrame:
    """``key, item_id, share`` for every document and benchmark item that it leaks.

    ``key`` is the hash of a document's doc_id and text, so repeated rows share it. Texts without words leak
    nothing and are leaked by nothing; items without item_id are searched like others. Empty tables give an empty
    result.
    """
    items = benchmark.select("item_id", F.xxhash64("item_id", "text").alias("key"), "text").dropDuplicates(["key"])
    wanted = written(items.select("key", "text").mapInArrow(_windows(width, None), _WINDOW), "benchmark-windows")
    sizes = wanted.groupBy("key").agg(F.count_if(F.col("form") == INSIDE).alias("windows")).join(items.select("key", "item_id"), "key")
    wanted = wanted.select(F.col("key").alias("item"), F.col("at").alias("item_at"), F.col("form").alias("item_form"), "template", F.col("slots").alias("item_slots"))
    bitmap = _bitmap(wanted)
    found = docs.select(F.xxhash64("doc_id", "text").alias("key"), "text").mapInArrow(_windows(width, bitmap), _WINDOW)
    found = written(found, "windows")
    pairs = F.array_distinct(
        F.filter(
            F.arrays_zip(F.col("item_slots").alias("old"), F.col("slots").alias("new")), lambda p: p["old"] != 0
        )
    )
    openers = (F.col("form") == OPENERS) | (F.col("item_form") == OPENERS)
    hits = candidates(found, wanted, share).join(wanted, "item").join(found, ["key", "template"]).select(
        "key", "item", (F.col("at") - F.col("item_at")).alias("distance"), F.struct("item_at", openers.alias("openers"), pairs.alias("pairs")).alias("window")
    )
    # Lists below hold at most a few entries for each window of one benchmark item.
    occurrence = hits.groupBy("key", "item", "distance").agg(F.collect_set("window").alias("windows"))

    def conflicts(pair: Column, others: Column) -> Column:
        return (pair["old"] != pair["new"]) & F.exists(others, lambda o: (o["old"] == pair["old"]) & (o["new"] != pair["new"]))

    def fitting(lists: Column) -> Column:
        """Windows without a conflict. First words of sentences are often no names, so they spoil no other windows."""
        fits = lambda w, others: ~F.exists(w["pairs"], lambda p: conflicts(p, others))
        return F.filter(lists["windows"], lambda w: F.when(w["openers"], fits(w, lists["every"])).otherwise(fits(w, lists["inner"])))

    every = F.array_distinct(F.flatten("windows.pairs")).alias("every")
    inner = F.array_distinct(F.flatten(F.filter("windows", lambda w: ~w["openers"])["pairs"])).alias("inner")
    # As an argument of transform, the lists are made once for an occurrence and not for each pair.
    fits = F.transform(F.array(F.struct("windows", every, inner)), fitting)[0]
    held = occurrence.select("key", "item", F.explode(fits["item_at"]).alias("at")).groupBy("key", "item").agg(F.count_distinct("at").alias("held"))
    held = held.join(sizes.select(F.col("key").alias("item"), "windows", "item_id"), "item")
    return held.select("key", "item_id", (F.col("held") / F.col("windows")).alias("share")).filter(F.col("share") >= share)


def document_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the benchmark items that it leaks."""
    docs = read_table(spark, folder, "documents")
    found = leaks(docs, read_table(spark, folder, "benchmark")).groupBy("key").agg(F.sort_array(F.collect_set("item_id")).alias("item_ids"), F.max("share").alias("share"))
    ids = docs.select("doc_id", F.xxhash64("doc_id", "text").alias("key"))
    items = F.coalesce("item_ids", F.array().cast("array<long>"))
    return ids.join(found, "key", "left").select(
        "doc_id", F.col("share").isNotNull().alias("contaminated"), items.alias("item_ids"), F.coalesce("share", F.lit(0.0)).alias("share")
    )
