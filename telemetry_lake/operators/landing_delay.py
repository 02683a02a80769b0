"""How long records waited between their record time and the end of the first batch that landed them."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from telemetry_lake.operators.landing_audit import PLACE, taken_ranges
from telemetry_lake.operators.ranges import HOUR_US, ordered_range_join

#: Offsets of a topic partition that are ordered at once.
ORDERED = 1 << 18


def first_landings(ranges: DataFrame) -> DataFrame:
    """Ranges of offsets ``[from_us, to_us)`` that don't overlap, with the end of the first batch that took them.

    Batches that took the same records again are cut where others begin or end, so each part has one first batch. A part meets
    the batches around it only: batches are kept by cells of their own size, the next power of 16, and parts look into one cell of each size.
    """
    spans = ranges.where("start < end").groupBy(*PLACE, "start", "end").agg(F.min("ended_us").alias("ended_us"))
    cuts = spans.select(*PLACE, F.explode(F.array("start", "end")).alias("at")).distinct()
    parts = cuts.withColumn("until", F.lead("at").over(Window.partitionBy(*PLACE).orderBy("at"))).where("until is not null")
    sized = spans.withColumn("bits", F.expr("4 * least(length(hex(end - start - 1)), 15)"))
    cells = sized.withColumn("cell", F.explode(F.expr("sequence(shiftright(start, bits), shiftright(end - 1, bits))")))
    looks = parts.join(F.broadcast(sized.select(*PLACE, "bits").distinct()), PLACE).withColumn("cell", F.expr("shiftright(at, bits)"))
    taken = looks.join(cells, [*PLACE, "bits", "cell"]).where("at >= start and at < end")
    return taken.groupBy(*PLACE, F.col("at").alias("from_us"), F.col("until").alias("to_us")).agg(F.min("ended_us").alias("ended_us"))


def landing_delays(envelopes: DataFrame, progress: DataFrame) -> DataFrame:
    """Per query, topic and hour of the record time (UTC): records, those landed, and quantiles of their delay."""
    ranges = taken_ranges(progress).where("ended_us is not null")
    records = envelopes.select("topic", "partition", "offset", F.unix_micros("timestamp").alias("recorded_us"))
    records = records.join(ranges.select(*PLACE).distinct(), ["topic", "partition"])
    landed = ordered_range_join(records, first_landings(ranges), PLACE, "offset", ORDERED)
    hour = F.timestamp_micros(F.floor(F.col("recorded_us") / HOUR_US) * HOUR_US).alias("hour")
    delays = landed.select("query", "topic", hour, (F.col("ended_us") - F.col("recorded_us")).alias("delay"))
    groups = delays.groupBy("query", "topic", "hour").agg(
        F.count("*").alias("records"), F.count("delay").alias("landed"),
        F.percentile_approx("delay", [0.5, 0.95], 10_000).alias("p"), F.max("delay").alias("max_delay_us"),
    )
    return groups.select("query", "topic", "hour", "records", "landed", F.get("p", 0).alias("p50_us"), F.get("p", 1).alias("p95_us"), "max_delay_us")
