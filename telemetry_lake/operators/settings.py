"""Producer settings from the control-file change log.

Each write to a topic's control file is a row ``(topic, setting, ts, raw)``. A value that does not
parse keeps the previous good value of that topic and setting; negative and NaN values become 0.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from telemetry_lake.functions.numbers import clamp_setting, parse_decimal, parse_whole
from telemetry_lake.operators.ranges import range_join

# Values in force before any control-file write: 5 messages per second per client, 2 clients.
DEFAULTS = {"lambda": 5.0, "producers": 2.0}


def parsed_settings(control_log: DataFrame) -> DataFrame:
    """Distinct control rows with ``parsed_value`` (null when ``raw`` does not parse)."""
    rows = control_log.select("topic", "setting", "ts", "raw").distinct()
    parsed = F.when(F.col("setting") == "lambda", parse_decimal(F.col("raw"))).when(
        F.col("setting") == "producers", parse_whole(F.col("raw"))
    )
    return rows.withColumn("parsed_value", clamp_setting(parsed))


def effective_settings(control_log: DataFrame) -> DataFrame:
    """The value in force after each control write, per topic and setting, in ``(ts, raw)`` order."""
    rows = parsed_settings(control_log)
    w = Window.partitionBy("topic", "setting").orderBy("ts", "raw").rowsBetween(Window.unboundedPreceding, 0)
    default = F.when(F.col("setting") == "lambda", F.lit(DEFAULTS["lambda"])).when(
        F.col("setting") == "producers", F.lit(DEFAULTS["producers"])
    )
    return rows.select(
        "topic",
        "setting",
        "ts",
        "raw",
        F.coalesce(F.last("parsed_value", ignorenulls=True).over(w), default).alias("value"),
        F.col("parsed_value").isNotNull().alias("parsed"),
    )


def settings_timeline(control_log: DataFrame) -> DataFrame:
    """Per topic, ranges ``[from_us, to_us)`` with the lambda and producer count in force."""
    eff = effective_settings(control_log)
    order = Window.partitionBy("topic").orderBy("ts", "setting", "raw")
    upto = order.rowsBetween(Window.unboundedPreceding, 0)
    points = eff.select(
        "topic",
        "ts",
        "setting",
        "raw",
        F.last(F.when(F.col("setting") == "lambda", F.col("value")), ignorenulls=True).over(upto).alias("lambda"),
        F.last(F.when(F.col("setting") == "producers", F.col("value")), ignorenulls=True).over(upto).alias("producers"),
        F.row_number().over(order).alias("_n"),
    )
    # The state after the last write at each instant.
    last_at = points.groupBy("topic", "ts").agg(F.max_by(F.struct("lambda", "producers"), "_n").alias("s"))
    w = Window.partitionBy("topic").orderBy("ts")
    return last_at.select(
        "topic",
        F.unix_micros("ts").alias("from_us"),
        F.lead(F.unix_micros("ts")).over(w).alias("to_us"),
        F.coalesce(F.col("s.lambda"), F.lit(DEFAULTS["lambda"])).alias("lambda"),
        F.coalesce(F.col("s.producers"), F.lit(DEFAULTS["producers"])).alias("producers"),
    )


def setting_in_effect(events: DataFrame, control_log: DataFrame, ts: str = "ts") -> DataFrame:
    """Give each event the lambda and producer count in force for its topic at its time."""
    timeline = settings_timeline(control_log)
    points = events.withColumn("_t_us", F.unix_micros(ts))
    joined = range_join(points, timeline, ["topic"], "_t_us")
    return joined.withColumn("lambda", F.coalesce(F.col("lambda"), F.lit(DEFAULTS["lambda"]))).withColumn(
        "producers", F.coalesce(F.col("producers"), F.lit(DEFAULTS["producers"]))
    ).drop("_t_us", "from_us", "to_us")
