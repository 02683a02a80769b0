"""Tuning experiments seen from all sides: what producers sent, what brokers counted, and how far consumers fell behind."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from telemetry_lake.operators.ranges import spans_of_points
from telemetry_lake.operators.settings import setting_in_effect
from telemetry_lake.operators.workload import KNOBS, US, WARMUP_S, compare_runs, runs_with_sends

DAY_US = 86_400 * US


def counter_increases(readings: DataFrame, series: list[str]) -> DataFrame:
    """Each reading's increase over the one before it in its series, with both times (``before_us``, ``at_us``).

    A fall is a restart, where the new value is the increase. Readings are ordered within days, and only each day's last one is
    carried over, so no task gets a whole series. There is one reading per series and time.
    """
    timed = readings.withColumn("at_us", F.unix_micros("ts")).withColumn("day", F.floor(F.col("at_us") / F.lit(DAY_US)))
    reading = F.struct("at_us", "value")
    last = timed.groupBy(*series, "day").agg(F.max(reading).alias("last"))
    last = last.withColumn("carried", F.lag("last").over(Window.partitionBy(*series).orderBy("day"))).drop("last")
    before = F.lag(reading).over(Window.partitionBy(*series, "day").orderBy("at_us"))
    pairs = timed.withColumn("before", before).join(last, [*series, "day"]).withColumn("before", F.coalesce("before", "carried"))
    rise = F.when(F.col("value") < F.col("before.value"), F.col("value")).otherwise(F.col("value") - F.col("before.value"))
    return pairs.where("before is not null").select(*series, F.col("before.at_us").alias("before_us"), "at_us", rise.alias("increase"))


def experiment_report(
    runs: DataFrame, send_log: DataFrame, control_log: DataFrame, message_counts: DataFrame, backlogs: DataFrame, warmup_s: int = WARMUP_S
) -> DataFrame:
    """One row per run: its knobs, the producers' results, their mean rate setting, broker messages and greatest backlog.

    The last two cover the run after its warm-up: up to its end, or up to its last send if it has none. Runs that overlap each
    count all that falls in their time. ``message_counts`` are the brokers' counter readings (``instance, topic, ts, value``),
    ``backlogs`` the landing queries' batches (``ts, backlog``).
    """
    measured = runs_with_sends(send_log, runs, warmup_s).select("run_id", "topic", "t_us", F.timestamp_micros("t_us").alias("ts"))
    sent = setting_in_effect(measured, control_log).groupBy("run_id").agg(F.avg("lambda").alias("lambda"), F.max("t_us").alias("last_us"))
    report = compare_runs(send_log, runs, warmup_s).select("run_id", *KNOBS, "attempts", "throughput", "error_share")
    report = report.join(sent, "run_id", "left")

    ends = F.coalesce(F.unix_micros("end_ts"), F.col("last_us") + 1)
    spans = runs.join(sent, "run_id", "left").select(
        "run_id", (F.unix_micros("start_ts") + warmup_s * US).alias("from_us"), ends.alias("to_us")
    )
    increases = counter_increases(message_counts, ["instance", "topic"])
    received = spans_of_points(increases, spans, "at_us").where("before_us >= from_us")
    received = received.groupBy("run_id").agg(F.sum("increase").alias("broker_messages"))
    behind = spans_of_points(backlogs.select("backlog", F.unix_micros("ts").alias("at_us")), spans, "at_us")
    behind = behind.groupBy("run_id").agg(F.max("backlog").alias("max_backlog"))
    return report.drop("last_us").join(received, "run_id", "left").join(behind, "run_id", "left")
