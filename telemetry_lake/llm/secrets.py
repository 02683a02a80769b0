"""Secrets in texts: three fixed patterns, and long strings that pass as random.

A string over a known alphabet is put to three tests of randomness: a chi-squared test of how evenly it uses the
alphabet's letters, a runs test about the alphabet's middle, and the correlation of neighbours. A counter is too even
to be random, and words are not even enough, so both sides count. Each test gives a standard normal value; their
squares together have a chi-squared distribution with 3 degrees of freedom, whose tail is the string's p-value.

Random strings have p-values spread evenly over 0 to 1, all others have small ones. So those above one half tell how
many random strings there are among strings of similar length, and how many of the strings above any other level are
not random. The lowest level at which these stay a small share of what is reported is taken.

Everything is a column expression.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from telemetry_lake.llm.tables import written
from telemetry_lake.session import read_table

#: Kinds in the order in which spans with equal starts are listed.
KINDS = ("assign", "access", "hex", "random")

ASSIGN = r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS = r"AKIA[A-Z0-9]{16,}"
HEX = r"[0-9a-f]{24,}"
CANDIDATE = r"[A-Za-z0-9+/_-]{20,}"

#: Alphabets by name: a pattern that the whole string matches, and the letters in order.
ALPHABETS = {
    "decimal": ("^[0-9]+$", "0123456789"),
    "hex": ("^[0-9a-f]+$", "0123456789abcdef"),
    "upper hex": ("^[0-9A-F]+$", "0123456789ABCDEF"),
    "base32": ("^[A-Z2-7]+$", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"),
    "base64": ("", "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/"),
}

#: Share of the reported strings that may be ordinary.
FALSE_DISCOVERIES = 0.05

#: P-values are counted in bins of a twentieth of a decade: up to bin EVEN they are above one half, and LAST holds the rest.
EVEN, LAST = 6, 120


def pieces_of(text: Column, pattern: str, kind: int, group: int = 0) -> Column:
    """Leftmost non-overlapping matches in order, each with the lengths of itself and of the gap before it.

    The text after the last match is a gap without a match.
    """
    whole = F.regexp_extract_all(text, F.lit(f"({pattern})"), F.lit(1))
    value = F.regexp_extract_all(text, F.lit(f"({pattern})"), F.lit(group + 1))
    parts = F.arrays_zip(F.split(text, pattern, -1).alias("gap"), whole.alias("whole"), value.alias("value"))
    pieces = F.transform(parts, lambda p, i: F.struct(
        F.lit(kind).alias("kind"), i.alias("i"), F.length(p["gap"]).alias("gap"), F.length(p["whole"]).alias("length"), p["value"].alias("value")
    ))
    return F.when(text.rlike(pattern), pieces).otherwise(F.array().cast("array<struct<kind:int,i:int,gap:int,length:int,value:string>>"))


def spans_of(pieces: DataFrame) -> DataFrame:
    """``row, kind, start, end, value`` of the matches (code points, end exclusive) from the pieces of each row.

    Positions are running sums over a row's pieces, so the work grows in proportion to the matches. Strings that may be
    random count only where no fixed pattern found something.
    """
    each = W.partitionBy("row", "kind").orderBy("i")
    spans = pieces.repartition("row").withColumn("end", F.sum(F.col("gap") + F.coalesce("length", F.lit(0))).over(each).cast("int"))
    spans = spans.filter("length is not null and (kind > 0 or length(value) >= 6)")
    spans = spans.select("row", "kind", (F.col("end") - F.col("length")).alias("start"), "end", "value")
    fixed, row = F.col("kind") < KINDS.index("random"), W.partitionBy("row")
    before = row.orderBy("start", "kind").rowsBetween(W.unboundedPreceding, -1)
    after = row.orderBy(F.desc("start"), F.desc("kind")).rowsBetween(W.unboundedPreceding, -1)
    spans = spans.withColumns({"last": F.max(F.when(fixed, F.col("end"))).over(before), "next": F.min(F.when(fixed, F.col("start"))).over(after)})
    return spans.filter(fixed | (F.expr("coalesce(last <= start, true)") & F.expr("coalesce(next >= end, true)"))).drop("last", "next")


def squared_counts(codes: Column) -> Column:
    """How often each letter occurs, squared and summed over the letters."""
    start = F.struct(F.lit(-1).alias("letter"), F.lit(0).cast("long").alias("run"), F.lit(0).cast("long").alias("total"))

    def add(seen: Column, letter: Column) -> Column:
        run = F.when(seen["letter"] == letter, seen["run"] + 1).otherwise(F.lit(1).cast("long"))
        return F.struct(letter.alias("letter"), run.alias("run"), (seen["total"] + 2 * run - 1).alias("total"))

    return F.aggregate(F.sort_array(codes), start, add, lambda seen: seen["total"])


def tail(x: Column) -> Column:
    """-log10 of the probability that a chi-squared variable with 3 degrees of freedom exceeds ``x``."""
    # The normal tail by Hastings' approximation, with an error under 0.00003.
    t = 1 / (1 + 0.47047 * F.sqrt(x / 2))
    normal = t * (0.3480242 + t * (-0.0958798 + t * 0.7478556))
    return x / 2 / math.log(10) - F.log10(normal + F.sqrt(2 * x / math.pi))


def surprise(value: Column) -> Column:
    """-log10 of the probability that a random string over the same alphabet deviates as much."""
    alphabet = F.lit(ALPHABETS["base64"][1])
    for name in ("base32", "upper hex", "hex", "decimal"):
        pattern, letters = ALPHABETS[name]
        alphabet = F.when(value.rlike(pattern), F.lit(letters)).otherwise(alphabet)
    letters = F.filter(F.split(F.translate(value, "-_", "+/"), ""), lambda c: c != "")

    def coded(s: Column) -> Column:
        codes = F.transform(s["letters"], lambda c: F.instr(s["alphabet"], c) - 1)
        return F.struct(codes.alias("x"), F.length(s["alphabet"]).cast("double").alias("k"))

    def tests(s: Column) -> Column:
        x, k = s["x"], s["k"]
        n = F.size(x).cast("double")
        # The cube root of a chi-squared variable is nearly normal.
        spare = 2 / (9 * (k - 1))
        even = (F.cbrt((k / n * squared_counts(x) - n) / (k - 1)) - 1 + spare) / F.sqrt(spare)
        pairs = F.zip_with(F.slice(x, F.lit(1), F.size(x) - 1), F.slice(x, F.lit(2), F.size(x) - 1), lambda a, b: F.struct(a.alias("a"), b.alias("b")))
        middle = k / 2
        changes = F.size(F.filter(pairs, lambda p: (p["a"] < middle) != (p["b"] < middle)))
        runs = (changes - (n - 1) / 2) / F.sqrt((n - 1) / 4)
        mean, spread = (k - 1) / 2, (k * k - 1) / 12
        serial = F.aggregate(pairs, F.lit(0.0), lambda t, p: t + (p["a"] - mean) * (p["b"] - mean)) / spread / F.sqrt(n - 1)
        return even * even + runs * runs + serial * serial

    # As an argument of transform, each step's value is computed once, however often the next one uses it.
    steps = F.array(F.struct(letters.alias("letters"), alphabet.alias("alphabet")))
    for step in (coded, tests, tail):
        steps = F.transform(steps, step)
    return steps[0]


def length_class(length: Column) -> Column:
    """Strings compete with those of similar length: a class for each doubling, from 20 letters."""
    return F.floor(F.log2(length / F.lit(20.0))).cast("int")


def report_levels(found: DataFrame, share: float = FALSE_DISCOVERIES) -> DataFrame:
    """``class, level``: strings of a class whose surprise is below its level are reported.

    ``share`` bounds the ordinary ones among them, as estimated from the strings with a p-value above one half.
    """
    bins = found.groupBy("class", F.least(F.floor(F.col("surprise") * 20), F.lit(LAST)).alias("bin")).count()
    each = W.partitionBy("class")
    ranked = bins.withColumns({
        "reported": F.sum("count").over(each.orderBy("bin")),
        "even": F.coalesce(F.sum(F.when(F.col("bin") < EVEN, F.col("count"))).over(each), F.lit(0)),
    })
    upto = F.greatest(F.col("bin") + 1, F.lit(EVEN))
    chance = lambda b: F.pow(F.lit(10.0), -b / 20)
    random = (F.col("even") + 1) / (1 - chance(F.lit(EVEN))) * (1 - chance(upto))
    fine = (F.col("bin") < LAST) & (F.col("reported") - random <= share * F.col("reported"))
    return ranked.groupBy("class").agg((F.coalesce(F.max(F.when(fine, upto)), F.lit(EVEN)) / 20).alias("level"))


def scan(docs: DataFrame, share: float = FALSE_DISCOVERIES) -> DataFrame:
    """``doc_id`` and ``found``, an array of (start, kind, end) ordered by start, then kind; kinds count as in KINDS.

    One row per row of ``docs``. A null text counts as empty and has no spans. Random strings are added only
    where no fixed pattern already found something. An empty table gives an empty result.
    """
    text = F.coalesce("text", F.lit(""))
    pieces = F.concat(pieces_of(text, ASSIGN, 0, 1), pieces_of(text, ACCESS, 1), pieces_of(text, HEX, 2), pieces_of(text, CANDIDATE, 3))
    known = written(docs.select("doc_id", F.monotonically_increasing_id().alias("row"), pieces.alias("pieces")), "pieces")
    random = F.col("kind") == KINDS.index("random")
    spans = spans_of(known.select("row", F.inline("pieces"))).select(
        "row", F.struct("start", "kind", "end").alias("span"),
        F.when(random, length_class(F.length("value"))).alias("class"), F.when(random, surprise(F.col("value"))).alias("surprise"),
    )
    spans = written(spans, "spans")
    levels = report_levels(spans.filter("class is not null"), share)  # one row for each doubling of length
    reported = spans.join(F.broadcast(levels), "class", "left").filter("class is null or surprise < level")
    found = reported.groupBy("row").agg(F.array_sort(F.collect_list("span")).alias("found"))
    found = known.select("doc_id", "row").join(found, "row", "left")
    found = found.select("doc_id", F.coalesce("found", F.array().cast("array<struct<start:int,kind:int,end:int>>")).alias("found"))
    return found.select("doc_id", F.filter("found", lambda s: s["kind"] < KINDS.index("random")).alias("base"), "found")


def listed(spans: Column) -> Column:
    """Spans as kind:start:end, joined by commas."""
    names = F.array(*[F.lit(k) for k in KINDS])
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", names[s["kind"]], s["start"], s["end"])), ",")


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets of all documents: counts by fixed pattern, a digest of their spans, and all spans."""
    found = scan(read_table(spark, folder, "documents"))
    count = lambda kind: F.size(F.filter("base", lambda s: s["kind"] == KINDS.index(kind))).cast("long")
    return found.select(
        "doc_id", *[count(k).alias(f"n_{k}") for k in KINDS[:3]],
        F.sha2(listed(F.col("base")), 256).alias("base_sha256"), listed(F.col("found")).alias("spans"),
    )
