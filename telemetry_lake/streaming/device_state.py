"""The current state of every device, kept from the reading streams.

All parts of a state are least or greatest values, so neither the order in which readings arrive nor repeated records change it.
Spark's state store holds them between micro-batches. Each batch appends the states that it changed to a table, in which the
newest entry of a device counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from telemetry_lake.operators.validation import checked_readings
from telemetry_lake.session import path_exists

STATE = (
    "device_id string, first_seen timestamp, last_seen timestamp, battery_level int, motion_detected boolean, "
    "lowest_battery int, last_motion timestamp"
)


def device_states(readings: DataFrame) -> DataFrame:
    """Per device of clean readings: first and last contact, battery and motion then, lowest battery, and last motion.

    Of several readings at the last contact, the one with the lowest battery counts, then one without motion.
    """
    newest = F.max(F.struct("ts", (-F.col("battery_level")).alias("drained"), (~F.col("motion_detected")).alias("still")))
    states = readings.groupBy("device_id").agg(
        F.min("ts").alias("first_seen"),
        newest.alias("newest"),
        F.min("battery_level").alias("lowest_battery"),
        F.max(F.when(F.col("motion_detected"), F.col("ts"))).alias("last_motion"),
    )
    return states.select(
        "device_id",
        "first_seen",
        F.col("newest.ts").alias("last_seen"),
        (-F.col("newest.drained")).alias("battery_level"),
        (~F.col("newest.still")).alias("motion_detected"),
        "lowest_battery",
        "last_motion",
    )


def keep_device_state(envelopes: DataFrame, root: str, name: str = "device_state", trigger=None) -> StreamingQuery:
    """Follow a stream of envelopes and keep the table under ``root`` up to date; a restart goes on from the kept state."""

    def save(changed: DataFrame, batch_id: int) -> None:
        # A batch that is repeated after a failure finds the same states, so its entries may stand twice.
        changed.write.mode("append").parquet(f"{root}/changes/batch={batch_id}")

    states = device_states(checked_readings(envelopes).where("clean"))
    writer = states.writeStream.outputMode("update").foreachBatch(save).queryName(name)
    writer = writer.option("checkpointLocation", f"{root}/checkpoint")
    return (writer.trigger(**trigger) if trigger else writer).start()


def read_device_state(spark: SparkSession, root: str) -> DataFrame:
    """The state of every device after the last finished micro-batch."""
    if not path_exists(spark, f"{root}/changes"):
        return spark.createDataFrame([], STATE)
    changes = spark.read.schema(f"{STATE}, batch long").parquet(f"{root}/changes")
    state = F.struct(*[c for c in changes.columns if c != "batch"])
    return changes.groupBy("device_id").agg(F.max_by(state, "batch").alias("state")).select("state.*")
