"""Which records the landing queries took once, repeatedly or never, by their progress reports.

Reports name ranges of offsets. Each range opens and closes at an offset, and the running sum of openings and closings says how
many batches took what lies between. Where one batch ends and the next begins, both cancel out, so only faults leave
boundaries, and the ranges never have to be expanded into offsets.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from telemetry_lake.operators.monitor import OFFSET_MAP
from telemetry_lake.operators.ranges import range_join

REPORT = (
    f"name string, id string, batchId bigint, sources array<struct<startOffset {OFFSET_MAP}, endOffset {OFFSET_MAP}>>, "
    "timestamp string, durationMs struct<triggerExecution bigint>"
)

PLACE = ["query", "topic", "partition"]

#: Offsets that are matched with their range at once. Each record is compared with all ranges of its block.
BLOCK = 1 << 12


def taken_ranges(progress: DataFrame) -> DataFrame:
    """``query, id, batch, topic, partition, start, end`` of every source's range in every report, and the end of its batch (``ended_us``).

    A partition without a start is read from 0. A source without any start takes nothing: its range is empty.
    """
    reports = progress.select(F.from_json("json", REPORT).alias("r")).select("r.*").dropna(subset=["name", "id", "batchId", "sources"])
    took = F.coalesce("durationMs.triggerExecution", F.lit(0)) * 1000
    ended = (F.unix_micros(F.try_to_timestamp("timestamp")) + took).alias("ended_us")
    sources = reports.select(F.col("name").alias("query"), "id", F.col("batchId").alias("batch"), ended, F.explode("sources").alias("s"))
    topics = sources.select("query", "id", "batch", "ended_us", "s.startOffset", F.explode("s.endOffset").alias("topic", "ends"))
    ends = topics.select("*", F.explode("ends").alias("p", "end")).where("end is not null")
    first = F.coalesce(F.try_element_at(F.try_element_at("startOffset", F.col("topic")), F.col("p")), F.lit(0))
    start = F.when(F.col("startOffset").isNull(), F.col("end")).otherwise(first)
    return ends.select("query", "id", "batch", "topic", F.col("p").cast("int").alias("partition"), start.alias("start"), "end", "ended_us").distinct()


def coverage(ranges: DataFrame) -> DataFrame:
    """Per query and topic partition, ``[from_us, to_us)`` ranges of offsets and by how many batches they were taken.

    Reports of one batch count as one, also if their ranges overlap.
    """
    batch = Window.partitionBy(*PLACE, "id", "batch").orderBy("start", "end")
    reached = F.max("end").over(batch.rowsBetween(Window.unboundedPreceding, -1))
    apart = ranges.where("start < end").withColumn("start", F.greatest("start", reached)).where("start < end")
    edges = apart.select(*PLACE, F.explode(F.array(
        F.struct(F.col("start").alias("at"), F.lit(1).alias("more")), F.struct(F.col("end").alias("at"), F.lit(-1).alias("more"))
    )).alias("e"))
    edges = edges.groupBy(*PLACE, "e.at").agg(F.sum("e.more").alias("more")).where("more <> 0")
    along = Window.partitionBy(*PLACE).orderBy("at")
    depths = edges.select(*PLACE, F.col("at").alias("from_us"), F.lead("at").over(along).alias("to_us"), F.sum("more").over(along).alias("batches"))
    return depths.where("batches > 0")


def audited_records(envelopes: DataFrame, progress: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Each query's topic partitions with the offset they were read up to, and each of their envelopes with its ``fate``."""
    ranges = taken_ranges(progress)
    followed = ranges.groupBy(*PLACE).agg(F.max("end").alias("read_to"))
    records = range_join(envelopes.join(followed, ["topic", "partition"]), coverage(ranges), PLACE, "offset", BLOCK)
    fate = (
        F.when(F.col("batches") == 1, "taken_once")
        .when(F.col("batches") > 1, "taken_again")
        .when(F.col("offset") < F.col("read_to"), "missed")
        .otherwise("waiting")
    )
    return followed, records.withColumn("fate", fate).drop("from_us", "to_us", "batches", "read_to")


def landing_audit(followed: DataFrame, records: DataFrame) -> DataFrame:
    """Per query and topic partition, how many records there are and how many of each fate."""
    fates = ["taken_once", "taken_again", "missed", "waiting"]
    counts = records.groupBy(*PLACE).agg(F.count("*").alias("records"), *[F.count_if(F.col("fate") == f).alias(f) for f in fates])
    return followed.select(*PLACE).join(counts, PLACE, "left").fillna(0, ["records", *fates])
