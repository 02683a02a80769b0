"""Exact duplicates, with frequent texts resolved without a shuffle.

Texts are equal when they are identical after every run of spaces, tabs and line breaks became one space.
Misra-Gries summaries of the digests name every digest that may be frequent; an exact count confirms them,
and the few confirmed winners are broadcast, so their copies are settled where they are read. All other
digests are grouped by an ordinary shuffle, in which no group is large.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from telemetry_lake.llm.tables import written
from telemetry_lake.session import read_table

#: Counters of each summary. A digest that holds more than 1 / (COUNTERS + 1) of the rows always keeps one.
COUNTERS = 500

_KEPT = ["doc_id", "keep_id", "group_size", "kept", "text_sha256"]


def misra_gries(counts: Iterator[tuple[str, int]], size: int) -> dict[str, int]:
    """At most ``size`` keys with lower bounds of their counts; each bound is low by total / (size + 1) at most."""
    held: dict[str, int] = {}
    for key, n in counts:
        if key in held or len(held) < size:
            held[key] = held.get(key, 0) + n
            continue
        least = min(n, min(held.values()))
        held = {k: v - least for k, v in held.items() if v > least}
        if n > least:
            held[key] = n - least
    return held


def _summaries(size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def counted():
            for batch in batches:
                for pair in batch.column(0).value_counts().to_pylist():
                    yield pair["values"], pair["counts"]

        held = misra_gries(counted(), size)
        yield pa.RecordBatch.from_pydict({"digest": pa.array(held, pa.string()), "n": pa.array(held.values(), pa.int64())})

    return run


def frequent_digests(digests: DataFrame, size: int = COUNTERS) -> DataFrame:
    """At most ``size`` digests: the largest merged counters, which include every digest above the bound."""
    found = digests.select("digest").mapInArrow(_summaries(size), "digest string, n long")
    return found.groupBy("digest").agg(F.sum("n").alias("n")).orderBy(F.desc("n"), "digest").limit(size).select("digest")


def deduplicate(docs: DataFrame, size: int = COUNTERS) -> DataFrame:
    """One row per row of ``docs``: doc_id, keep_id, group_size, kept and text_sha256.

    The row with the smallest doc_id stays; of rows that share it, exactly one. A row without doc_id stays
    only if no equal text has one. A null text counts as empty, and all empty texts are equal. An empty table
    gives an empty result.
    """
    spaced = F.regexp_replace(F.coalesce("text", F.lit("")), r"[\x20\x09-\x0D]+", " ")
    digests = written(
        docs.select("doc_id", F.sha2(spaced, 256).alias("digest")).withColumn("row", F.monotonically_increasing_id()),
        "digests",
    )
    # Rows order by (has no id, id, row): a struct compares field by field, so one min() finds the row that stays.
    order = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "row")
    group = [F.min(order).alias("keep"), F.count("*").alias("group_size")]
    winners = written(
        digests.join(F.broadcast(frequent_digests(digests, size)), "digest").groupBy("digest").agg(*group), "winners"
    )
    marked = digests.join(F.broadcast(winners), "digest", "left")
    hot = marked.filter("keep is not null")
    rest = marked.filter("keep is null").select("doc_id", "digest", "row")
    each = W.partitionBy("digest")
    rest = rest.withColumn("keep", F.min(order).over(each)).withColumn("group_size", F.count("*").over(each))
    return (
        hot.select(*rest.columns)
        .union(rest)
        .select(
            "doc_id",
            F.col("keep.doc_id").alias("keep_id"),
            "group_size",
            (F.col("row") == F.col("keep.row")).alias("kept"),
            F.col("digest").alias("text_sha256"),
        )
    )


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Exact duplicates among all documents."""
    return deduplicate(read_table(spark, folder, "documents"))
