"""Word pairs, triples and quadruples that belong together, by language.

Texts are far richer in rare phrases than a job can hold counters for. So phrases are first hashed into partitions, each
with a Misra-Gries summary: a bounded set of counters, from all of which the same amount is taken when there are too
many. With more counters than a partition's phrases divided by the count asked for, no phrase that reaches that count
can vanish. Summaries of parts merge into one of the whole. The survivors mark a bit set of fixed size, and a second pass
counts exactly what hits it. Phrases that hit it by chance are counted as well and then fall short of the count.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from telemetry_lake.llm.tables import written
from telemetry_lake.llm.texts import Rolling, chunks, lower_ascii, mix, utf8, words
from telemetry_lake.session import read_table

#: Words of the longest phrase.
LONGEST = 4

#: Phrases that occur less often are not reported.
LEAST = 30

#: Phrases reported for each language.
TOP = 2000

#: A phrase goes when a longer one covers this many hundredths of its occurrences.
COVERED = 80

#: Counters that a partition's summary needs on average; the number of partitions follows from it.
COUNTERS = 1 << 20

#: Summaries have this many times the counters that the guarantee asks for, so fewer rare phrases survive by chance.
SLACK = 2

#: log2 of the bits that mark survivors: 8 MB at any size of the corpus.
MARK_BITS = 26

#: Text that is counted at once in a task.
CHUNK = 4 << 20

#: Punctuation and line breaks end a piece of text; no phrase goes beyond it. Spaces and tabs only part words.
ENDS = tuple(b".,;:!?\n\x0b\x0c\r")
GAPS = tuple(b" \t")


def _codes(batch: pa.RecordBatch) -> tuple[np.ndarray, list[bytes], np.ndarray, np.ndarray]:
    """Each word's number, the distinct words by number, the words left in its piece (itself included), and its row."""
    data, bounds = utf8(batch.column("text"))
    data = lower_ascii(data)
    starts, ends, per_text = words(data, bounds, GAPS + ENDS)
    table = np.zeros(256, bool)
    table[list(ENDS)] = True
    piece = np.cumsum(table[data])[starts]
    row = np.repeat(np.arange(batch.num_rows), np.diff(per_text))
    # A word is the last of its piece when the next one stands behind an end or in another text.
    last = np.ones(len(starts), bool)
    last[:-1] = (piece[1:] != piece[:-1]) | (row[1:] != row[:-1])
    stops = np.flatnonzero(last)
    left = stops[np.searchsorted(stops, np.arange(len(starts)))] - np.arange(len(starts)) + 1
    table[list(GAPS)] = True
    offsets = np.concatenate(([0], np.cumsum(ends - starts)))
    packed = pa.Array.from_buffers(
        pa.large_binary(), len(starts), [None, pa.py_buffer(offsets), pa.py_buffer(data[~table[data]])]
    ).dictionary_encode()
    return packed.indices.to_numpy(), packed.dictionary.to_pylist(), left, row


def _hashes(code: np.ndarray, distinct: list[bytes], lang: np.ndarray, longest: int) -> Iterator[np.ndarray]:
    """For 1 to ``longest`` words, the hash of the phrase that starts at each word, with its language."""
    joined = np.frombuffer(b"".join(distinct), np.uint8)
    ends = np.cumsum([len(w) for w in distinct], dtype=np.int64)
    rolling = Rolling()
    word = rolling.ranges(rolling.sums(joined), ends - [len(w) for w in distinct], ends)[code]
    salt = mix(np.arange(1, longest + 1, dtype=np.uint64))
    total = lang.copy()
    for k in range(longest):
        total = total[: len(word) - k] + mix(word[k:] ^ salt[k])
        yield mix(total)


def _languages(batch: pa.RecordBatch) -> np.ndarray:
    """A hash of each row's language."""
    data, bounds = utf8(batch.column("lang"))
    rolling = Rolling()
    return rolling.ranges(rolling.sums(data), bounds[:-1], bounds[1:])


def summarise(keys: np.ndarray, counts: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray, int]:
    """Merge counters of equal keys and keep at most ``size`` of them; also what was taken from each.

    Every key has lost at most total / (size + 1), as each unit taken was taken from more than ``size`` keys.
    """
    order = np.argsort(keys, kind="stable")
    keys, counts = keys[order], counts[order]
    first = np.flatnonzero(np.concatenate(([True], keys[1:] != keys[:-1]))) if len(keys) else np.zeros(0, np.int64)
    keys, counts = keys[first], np.add.reduceat(counts, first) if len(first) else counts
    if len(keys) <= size:
        return keys, counts, 0
    taken = int(np.partition(counts, len(counts) - size - 1)[len(counts) - size - 1])
    held = counts > taken
    return keys[held], counts[held] - taken, taken


def _part_summaries(part_bits: int, longest: int):
    """Counters of each chunk of text by partition: 32-bit keys and their counts, as bytes."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in (c for batch in batches for c in chunks(batch, size=CHUNK)):
            code, distinct, left, row = _codes(chunk)
            if not len(code):
                continue
            found = [h[left[: len(h)] > k] for k, h in enumerate(_hashes(code, distinct, _languages(chunk)[row], longest))]
            # The top bits name the partition, the next 32 the counter in it. Phrases that share both share a counter.
            found = np.concatenate(found) >> np.uint64(32 - part_bits)
            found.sort()
            first = np.flatnonzero(np.concatenate(([True], found[1:] != found[:-1])))
            counts = np.diff(np.append(first, len(found))).astype(np.uint32)
            found = found[first]
            parts = (found >> np.uint64(32)).astype(np.int64)
            cuts = np.flatnonzero(np.concatenate(([True], parts[1:] != parts[:-1])))
            keys, stops = found.astype(np.uint32), np.append(cuts[1:], len(found))
            yield pa.RecordBatch.from_pydict(
                {
                    "part": pa.array(parts[cuts]),
                    "keys": pa.array([keys[a:b].tobytes() for a, b in zip(cuts, stops)], pa.binary()),
                    "counts": pa.array([counts[a:b].tobytes() for a, b in zip(cuts, stops)], pa.binary()),
                }
            )

    return run


def _survivors(part_bits: int, least: int, slack: int):
    """The marks of one partition's phrases that may occur ``least`` times."""

    def run(group: pa.Table) -> pa.Table:
        pieces = [
            (np.frombuffer(k.as_py(), np.uint32), np.frombuffer(c.as_py(), np.uint32).astype(np.int64))
            for k, c in zip(group.column("keys"), group.column("counts"))
        ]
        size = slack * sum(int(c.sum()) for _, c in pieces) // least + 1
        keys, counts, taken = np.zeros(0, np.uint32), np.zeros(0, np.int64), 0
        waiting: list[tuple[np.ndarray, np.ndarray]] = []
        for i, piece in enumerate(pieces):
            waiting.append(piece)
            if i + 1 == len(pieces) or sum(len(k) for k, _ in waiting) > size:
                merged = [np.concatenate(columns) for columns in zip((keys, counts), *waiting)]
                keys, counts, lost = summarise(*merged, size)
                taken, waiting = taken + lost, []
        part = np.uint64(group.column("part")[0].as_py() << 32)
        may = keys[counts + taken >= least].astype(np.uint64) | part
        return pa.table({"mark": np.unique(_marks(may, part_bits)).astype(np.int64)})

    return run


def _marks(keys: np.ndarray, part_bits: int) -> np.ndarray:
    """The place in the bit set of keys of 32 + ``part_bits`` bits."""
    return mix(keys) >> np.uint64(64 - MARK_BITS)


def _exact_counts(marked, part_bits: int, longest: int):
    """How often each marked phrase occurs in each chunk of text. Phrases are told apart by their words, not by hashes."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits = np.frombuffer(marked.value, np.uint8)
        for chunk in (c for batch in batches for c in chunks(batch, size=CHUNK)):
            code, distinct, left, row = _codes(chunk)
            langs, lang = np.unique(chunk.column("lang").to_numpy(zero_copy_only=False).astype(object), return_inverse=True)
            if not len(code):
                continue
            at, same = np.arange(len(code)), lang[row]
            spoken = np.bincount(same, minlength=len(langs))
            yield _counted(langs, 0, [b""] * len(langs), spoken)
            for k, h in enumerate(_hashes(code, distinct, _languages(chunk)[row], longest)):
                # A frequent phrase has a frequent beginning, so only starts that were marked before can go on.
                going = left[at] > k
                at, same = at[going], same[going]
                mark = _marks(h[at] >> np.uint64(32 - part_bits), part_bits)
                hit = (bits[mark >> np.uint64(3)] >> (mark & np.uint64(7)).astype(np.uint8)) & 1 == 1
                at, same = at[hit], same[hit]
                _, first, same, n = np.unique(
                    same.astype(np.int64) * len(distinct) + code[at + k], return_index=True, return_inverse=True, return_counts=True
                )
                begin = at[first]
                spelled = [b" ".join([distinct[c] for c in code[i : i + k + 1]]) for i in begin]
                yield _counted(langs[lang[row[begin]]], k + 1, spelled, n)

    return run


def _counted(langs: np.ndarray, words: int, spelled: list[bytes], n: np.ndarray) -> pa.RecordBatch:
    phrases = pa.array(spelled, pa.binary()).cast(pa.string())
    size = pa.array(np.full(len(n), words, np.int32))
    return pa.RecordBatch.from_pydict({"lang": pa.array(langs, pa.string()), "words": size, "phrase": phrases, "n": pa.array(n)})


def frequent_phrases(docs: DataFrame, longest: int = LONGEST, least: int = LEAST, counters: int = COUNTERS) -> DataFrame:
    """``lang, words, phrase, n`` of every phrase of 1 to ``longest`` words that occurs ``least`` times in its language.

    Letters A-Z are lower-cased. A null language is ``und``; a null text is empty. Words are joined by one space. The row
    of 0 words counts all words of a language.
    """
    spark = docs.sparkSession
    docs = docs.select("text", F.coalesce("lang", F.lit("und")).alias("lang"))
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    # Some six bytes make a word, and each word starts a phrase of every length. An error here only changes how many
    # counters a partition gets, as each counts its own phrases.
    part_bits = max(5, int(np.ceil(np.log2(1 + SLACK * longest * size / 6 / least / counters))))
    found = docs.mapInArrow(_part_summaries(part_bits, longest), "part long, keys binary, counts binary")
    marks = found.groupBy("part").applyInArrow(_survivors(part_bits, least, SLACK), "mark long")
    place = F.col("mark") + 1
    sets = marks.groupBy(F.bitmap_bucket_number(place).alias("bucket")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("bits")
    )
    marked = np.zeros(1 << (MARK_BITS - 3), np.uint8)
    for bucket, bits in sets.collect():
        marked[(bucket - 1) * len(bits) : bucket * len(bits)] = np.frombuffer(bits, np.uint8)
    counted = docs.mapInArrow(
        _exact_counts(spark.sparkContext.broadcast(marked.tobytes()), part_bits, longest),
        "lang string, words int, phrase string, n long",
    )
    return counted.groupBy("lang", "words", "phrase").agg(F.sum("n").alias("n")).filter((F.col("n") >= least) | (F.col("words") == 0))


def collocations(
    docs: DataFrame, longest: int = LONGEST, least: int = LEAST, top: int = TOP, covered: int = COVERED, counters: int = COUNTERS
) -> DataFrame:
    """The ``top`` phrases of each language: lang, rank, phrase, a, l, r, n and score.

    ``a`` is how often the phrase occurs. A cut parts it in two phrases that occur ``l`` and ``r`` times, and
    2,000,000 * a / (l + r), rounded down, says how much the two belong together. The lowest-scoring cut counts; of equal
    ones, the first. A phrase inside a longer one that has at least ``covered`` hundredths of its occurrences is left out.
    ``n`` is the number of words in the language. An empty table gives an empty result.
    """
    known = written(frequent_phrases(docs, longest, least, counters), "phrases")
    total = known.filter("words = 0").select("lang", "n")
    whole = known.filter("words > 1").select("lang", "words", "phrase", F.col("n").alias("a"), F.split("phrase", " ").alias("w"))

    def part(start, length):
        return F.array_join(F.slice("w", start, length), " ")

    cuts = whole.withColumn("k", F.explode(F.sequence(F.lit(1), F.col("words") - 1)))
    head, tail = part(F.lit(1), F.col("k")), part(F.col("k") + 1, F.col("words") - F.col("k"))
    cuts = cuts.select("lang", "phrase", "a", "k", head.alias("head"), tail.alias("tail"))
    heads = known.select("lang", F.col("phrase").alias("head"), F.col("n").alias("l"))
    tails = known.select("lang", F.col("phrase").alias("tail"), F.col("n").alias("r"))
    # Decimals hold what 64 bits can't.
    score = F.expr("cast(2000000 as decimal(7,0)) * cast(a as decimal(19,0)) div (cast(l as decimal(19,0)) + r)")
    best = F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut")
    scored = cuts.join(heads, ["lang", "head"]).join(tails, ["lang", "tail"]).groupBy("lang", "phrase", "a").agg(best)

    inner = whole.filter("words > 2").withColumn("size", F.explode(F.sequence(F.lit(2), F.col("words") - 1)))
    inner = inner.withColumn("start", F.explode(F.sequence(F.lit(1), F.col("words") - F.col("size") + 1)))
    inner = inner.groupBy("lang", part(F.col("start"), F.col("size")).alias("phrase")).agg(F.max("a").alias("longer"))
    apart = F.expr(f"longer is null or 100 * cast(longer as decimal(19,0)) < {covered} * cast(a as decimal(19,0))")
    kept = scored.join(inner, ["lang", "phrase"], "left").filter(apart).select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score")
    order = W.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = kept.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= top)
    return ranked.join(F.broadcast(total), "lang").select(
        "lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score"
    )


def document_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """Collocations in all documents."""
    return collocations(read_table(spark, folder, "documents"))
