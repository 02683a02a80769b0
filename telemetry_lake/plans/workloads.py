"""Workload generation and tuning experiments."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from telemetry_lake.functions.payload import encode_readings
from telemetry_lake.operators import experiments, monitor, workload
from telemetry_lake.operators.send_stats import distinct_sends
from telemetry_lake.plans.brokers import broker_message_counts
from telemetry_lake.session import read_table, run_folder
from telemetry_lake.schemas import ENVELOPE

DEFAULT_SEED = 42


def ramp_schedule(spark: SparkSession, folder: str) -> DataFrame:
    """Ten one-minute steps of per-client rate per run and producer topic."""
    return workload.ramp_schedule(read_table(spark, folder, "runs"))


def poisson_arrivals(spark: SparkSession, folder: str, seed: int = DEFAULT_SEED) -> DataFrame:
    """Seeded Poisson arrival times for every run's ramp, per client."""
    return workload.poisson_arrivals(read_table(spark, folder, "runs"), seed)


def generate_readings(spark: SparkSession, folder: str, seed: int = DEFAULT_SEED) -> DataFrame:
    """Seeded synthetic readings, one per logged send."""
    sends = distinct_sends(read_table(spark, folder, "send_log")).select("seq", "ts")
    return workload.generate_readings(sends, seed).drop("_ts")


def ramp_workload(spark: SparkSession, folder: str, seed: int = DEFAULT_SEED) -> DataFrame:
    """Envelopes for the whole test load: ramp, Poisson arrivals and readings per run and topic."""
    arrivals = workload.poisson_arrivals(read_table(spark, folder, "runs"), seed)
    # Offsets are given before payloads are made, so only times and ids are shuffled and sorted.
    ident = arrivals.select("run_id", "topic", F.coalesce("client_id", F.lit("")).alias("client"), "seq", "ts", F.unix_micros("ts").alias("_t"))
    numbered = workload.dense_offsets(ident, ["topic"], ["_t", "run_id", "client", "seq"], "_t")
    readings = workload.generate_readings(numbered, seed, id_cols=("run_id", "topic", "client", "seq"), keep=("offset",))
    return encode_readings(readings).select(
        F.lit(None).cast("binary").alias("key"),
        "value",
        "topic",
        F.lit(0).alias("partition"),
        F.col("offset").cast("long").alias("offset"),
        F.col("_ts").alias("timestamp"),
        F.lit(0).alias("timestampType"),
    )


def ramp_workload_job(spark: SparkSession, folder: str, seed: int = DEFAULT_SEED, path: str | None = None) -> DataFrame:
    """Build the whole test load and write it as envelope files a topic source can replay."""
    dest = path or f"{run_folder(spark, 'workload')}/envelopes"
    ramp_workload(spark, folder, seed).write.mode("errorifexists").parquet(dest)
    return spark.read.schema(ENVELOPE).parquet(dest)


def tuning_comparison_job(spark: SparkSession, folder: str) -> DataFrame:
    """Per tuning run with its knobs: measured attempts, outcomes, throughput and error share."""
    return workload.compare_runs(read_table(spark, folder, "send_log"), read_table(spark, folder, "runs"))


def tuning_comparison_by_knob(spark: SparkSession, folder: str) -> DataFrame:
    """The tuning comparison summed per implementation and per value of each tuning knob."""
    return workload.tuning_breakdown(tuning_comparison_job(spark, folder))


def experiment_report_job(spark: SparkSession, folder: str) -> DataFrame:
    """Per tuning run: knobs, load, what producers achieved, what brokers received, and how far consumers fell behind."""
    return experiments.experiment_report(
        *[read_table(spark, folder, name) for name in ("runs", "send_log", "control_log")],
        broker_message_counts(spark, folder),
        monitor.progress_backlog(monitor.progress_batches(read_table(spark, folder, "progress"))),
    )


# Reference SQL (DuckDB) for the deterministic workload queries.

RAMP_SCHEDULE_SQL = """
SELECT r.run_id, t.topic, CAST(s.step AS INTEGER) AS step,
       r.start_ts + to_seconds(60 * s.step) AS start_ts,
       CASE WHEN s.step = 9 THEN r.end_ts
            WHEN r.end_ts IS NULL THEN r.start_ts + to_seconds(60 * (s.step + 1))
            ELSE least(r.start_ts + to_seconds(60 * (s.step + 1)), r.end_ts) END AS end_ts,
       5.0 * (s.step + 1) AS rate,
       CAST(CASE WHEN r.impl = 'ckafka' THEN 2 ELSE 1 END AS INTEGER) AS producers,
       5.0 * (s.step + 1) * CASE WHEN r.impl = 'ckafka' THEN 2 ELSE 1 END AS topic_rate
FROM runs r, (VALUES ('topic-json'), ('topic-parq')) t(topic), range(10) s(step)
WHERE r.end_ts IS NULL OR r.start_ts + to_seconds(60 * s.step) < r.end_ts
"""

TUNING_COMPARISON_SQL = """
WITH s AS (SELECT DISTINCT ON (seq) seq, ts, impl, status FROM send_log ORDER BY seq),
r AS (SELECT *, lead(start_ts) OVER (PARTITION BY impl ORDER BY start_ts) AS next_start FROM runs),
m AS (
  SELECT r.run_id, s.ts, s.status FROM s JOIN r
    ON s.impl = r.impl AND s.ts >= r.start_ts AND (r.next_start IS NULL OR s.ts < r.next_start)
   AND (r.end_ts IS NULL OR s.ts < r.end_ts)
  WHERE s.ts >= r.start_ts + INTERVAL 60 SECOND
),
c AS (
  SELECT run_id, count(*) AS attempts, count(*) FILTER (WHERE status = 'ok') AS ok,
         count(*) FILTER (WHERE status = 'failed') AS failed, count(*) FILTER (WHERE status = 'rejected') AS rejected,
         max(ts) AS last_ts
  FROM m GROUP BY run_id
),
j AS (
  SELECT runs.*, coalesce(c.attempts, 0) AS attempts, coalesce(c.ok, 0) AS ok, coalesce(c.failed, 0) AS failed,
         coalesce(c.rejected, 0) AS rejected,
         CASE WHEN runs.end_ts IS NOT NULL THEN (epoch_us(runs.end_ts) - epoch_us(runs.start_ts)) / 1e6 - 60
              ELSE (epoch_us(c.last_ts) - epoch_us(runs.start_ts)) / 1e6 - 60 END AS seconds
  FROM runs LEFT JOIN c USING (run_id)
)
SELECT run_id, impl, linger_ms, batch_size, compression, acks, attempts, ok, failed, rejected, seconds,
       CASE WHEN seconds > 0 AND attempts > 0 THEN ok / seconds END AS throughput,
       CASE WHEN attempts > 0 THEN (failed + rejected) / attempts END AS error_share
FROM j
"""
