"""Seeded load generation and tuning-run comparison.

Random values come from hashes of ``(seed, row identity, field)`` or from counter-based generators
keyed the same way, so a seed gives the same rows whatever the partitioning.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from telemetry_lake.functions.payload import utc_iso_text
from telemetry_lake.operators.ranges import range_join

# The load ramp: per-client rate 5, 10, ... 50 messages per second, one step per minute.
RAMP_TOPICS = ["topic-json", "topic-parq"]
RAMP_STEPS = 10
RAMP_INITIAL = 5.0
RAMP_STEP = 5.0
RAMP_INTERVAL_S = 60
# Clients per producer implementation.
CLIENTS = {"ckafka": 2, "kpython": 1}
# Synthetic readings: devices iot_device_1 .. iot_device_50, battery 20 .. 100.
DEVICES = 50
BATTERY_MIN, BATTERY_MAX = 20, 100
WARMUP_S = 60
US = 1_000_000


def uniform(seed: int, *parts: Column | str) -> Column:
    """A uniform double in (0, 1) from a hash of the seed and identifying columns."""
    h = F.xxhash64(F.lit(seed), *[F.col(p) if isinstance(p, str) else p for p in parts])
    return (F.pmod(h, F.lit(1 << 32)).cast("double") + 0.5) / F.lit(float(1 << 32))


def ramp_schedule(runs: DataFrame, topics=RAMP_TOPICS, steps: int = RAMP_STEPS) -> DataFrame:
    """Per run and topic, ``steps`` one-minute steps of per-client rate; the last lasts until
    ``end_ts`` (open when null) and steps starting at or after ``end_ts`` are left out."""
    producers = F.coalesce(
        *[F.when(F.col("impl") == k, F.lit(v)) for k, v in CLIENTS.items()], F.lit(1)
    ).cast("int")
    base = runs.select(
        "run_id",
        F.col("start_ts").alias("run_start"),
        F.col("end_ts").alias("run_end"),
        producers.alias("producers"),
        F.explode(F.array(*[F.lit(t) for t in topics])).alias("topic"),
        F.explode(F.sequence(F.lit(0), F.lit(steps - 1))).alias("step"),
    )
    start = F.timestamp_add("SECOND", F.col("step") * RAMP_INTERVAL_S, F.col("run_start"))
    nxt = F.timestamp_add("SECOND", (F.col("step") + 1) * RAMP_INTERVAL_S, F.col("run_start"))
    rate = (F.lit(RAMP_INITIAL) + F.col("step") * F.lit(RAMP_STEP)).cast("double")
    steps_df = base.select(
        "run_id",
        "topic",
        F.col("step").cast("int").alias("step"),
        start.alias("start_ts"),
        F.when(F.col("step") == steps - 1, F.col("run_end")).otherwise(F.least(nxt, F.col("run_end"))).alias("end_ts"),
        rate.alias("rate"),
        "producers",
        "run_end",
    )
    return steps_df.where(F.col("run_end").isNull() | (F.col("start_ts") < F.col("run_end"))).select(
        "run_id", "topic", "step", "start_ts", "end_ts", "rate", "producers", (F.col("rate") * F.col("producers")).alias("topic_rate")
    )


def client_steps(runs: DataFrame, topics=RAMP_TOPICS, steps: int = RAMP_STEPS) -> DataFrame:
    """One row per run, topic, client and ramp step; an open last step lasts one interval."""
    sched = ramp_schedule(runs, topics, steps).join(runs.select("run_id", "impl"), "run_id")
    sched = sched.withColumn(
        "end_ts", F.coalesce(F.col("end_ts"), F.timestamp_add("SECOND", F.lit(RAMP_INTERVAL_S), F.col("start_ts")))
    )
    n_clients = F.col("producers")
    client = F.when(F.col("impl") == "kpython", F.lit(None).cast("string")).otherwise(
        F.concat(F.col("topic"), F.lit("-p"), F.col("_c").cast("string"))
    )
    return sched.withColumn("_c", F.explode(F.sequence(F.lit(1), n_clients))).select(
        "run_id",
        "topic",
        client.alias("client_id"),
        "step",
        F.unix_micros("start_ts").alias("start_us"),
        F.unix_micros("end_ts").alias("end_us"),
        "rate",
    )


def _arrival_generator(seed: int, slice_rows: int = 1_000_000):
    def generate(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        current, next_seq = None, 1
        for pdf in batches:
            for row in pdf.itertuples(index=False):
                key = (row.run_id, row.topic, row.client_id)
                if key != current:
                    current, next_seq = key, 1
                key_hi = ((seed & 0xFFFFFFFF) << 32) | (int(row.run_id) & 0xFFFFFFFF)
                key_lo = ((int(row.step) & 0xFFFFFFFF) << 32) | _text_key(row.topic, row.client_id)
                rng = np.random.Generator(np.random.Philox(key=[key_hi, key_lo]))
                span = (row.end_us - row.start_us) / US
                t, chunk = 0.0, max(64, int(row.rate * span * 1.1) + 64)
                while True:
                    gaps = rng.exponential(1.0 / row.rate, size=chunk)
                    times = t + np.cumsum(gaps)
                    inside = times[times < span]
                    if len(inside):
                        for a in range(0, len(inside), slice_rows):
                            part = inside[a : a + slice_rows]
                            n = len(part)
                            yield pd.DataFrame(
                                {
                                    "run_id": row.run_id,
                                    "topic": row.topic,
                                    "client_id": row.client_id,
                                    "step": row.step,
                                    "seq": np.arange(next_seq, next_seq + n, dtype=np.int64),
                                    "t_us": row.start_us + np.floor(part * US).astype(np.int64),
                                }
                            )
                            next_seq += n
                    if len(inside) < len(times):
                        break
                    t = float(times[-1])

    return generate


def _text_key(topic: str, client_id: str | None) -> int:
    return zlib.crc32(f"{topic}|{client_id or ''}".encode())


def poisson_arrivals(runs: DataFrame, seed: int) -> DataFrame:
    """Arrival times per run, topic and client: independent Exp(rate) gaps within each ramp step.

    The generator is keyed by (seed, run, step, topic, client), so the rows do not depend on how
    the work is partitioned; ``seq`` numbers a client's arrivals from 1 in time order.
    """
    steps = client_steps(runs)
    schema = "run_id long, topic string, client_id string, step int, seq long, t_us long"
    arrivals = (
        steps.repartition("run_id", "topic", "client_id")
        .sortWithinPartitions("run_id", "topic", "client_id", "step")
        .mapInPandas(_arrival_generator(seed), schema)
    )
    return arrivals.select(
        "run_id", "topic", "client_id", "step", "seq", F.timestamp_micros("t_us").alias("ts")
    )


def generate_readings(ids: DataFrame, seed: int, id_cols=("seq",), ts: str = "ts", devices: int = DEVICES, keep=()) -> DataFrame:
    """Synthetic readings with independent uniform fields, one per input row.

    ``device_id`` is ``iot_device_<k>``, k uniform on 1..devices; battery uniform on 20..100
    inclusive; motion a fair coin; ``timestamp`` the row's time as UTC ISO text with 'Z'. Columns to ``keep`` stay.
    """
    ident = [F.col(c) for c in id_cols]
    k = F.floor(uniform(seed, *ident, F.lit("device")) * devices) + 1
    span = BATTERY_MAX - BATTERY_MIN + 1
    battery = F.floor(uniform(seed, *ident, F.lit("battery")) * span) + BATTERY_MIN
    return ids.select(
        *ident,
        F.concat(F.lit("iot_device_"), k.cast("string")).alias("device_id"),
        battery.cast("int").alias("battery_level"),
        (uniform(seed, *ident, F.lit("motion")) < 0.5).alias("motion_detected"),
        utc_iso_text(ts).alias("timestamp"),
        F.col(ts).alias("_ts"),
        *keep,
    )


def dense_offsets(rows: DataFrame, keys: list[str], order: list[str], ts_us: str, bucket_us: int = 60 * US) -> DataFrame:
    """Number rows 0, 1, 2 ... per key in ``order`` without a whole-key window.

    Rows are counted per (key, time bucket); a running sum over that small table gives each
    bucket's first number, and ``row_number`` inside the bucket adds the rest.
    """
    b = rows.withColumn("_b", F.floor(F.col(ts_us) / F.lit(bucket_us)))
    counts = b.groupBy(*keys, "_b").agg(F.count("*").alias("_n"))
    before = Window.partitionBy(*keys).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    firsts = counts.withColumn("_first", F.coalesce(F.sum("_n").over(before), F.lit(0))).drop("_n")
    inner = Window.partitionBy(*keys, "_b").orderBy(*order)
    return (
        b.join(firsts, [*keys, "_b"])
        .withColumn("offset", F.col("_first") + F.row_number().over(inner) - 1)
        .drop("_b", "_first")
    )


# ---------------------------------------------------------------- tuning runs


def runs_with_sends(send_log: DataFrame, runs: DataFrame, warmup_s: int = WARMUP_S) -> DataFrame:
    """Measured sends with their run: the latest run of the same impl started at or before the
    send, if the send is before that run's end; the warm-up after the start is dropped."""
    sends = send_log.dropDuplicates(["seq"]).select("seq", "topic", "impl", "status", F.unix_micros("ts").alias("t_us"))
    w = Window.partitionBy("impl").orderBy("start_ts")
    ranges = runs.select(
        "impl",
        "run_id",
        F.unix_micros("start_ts").alias("from_us"),
        F.least(F.unix_micros("end_ts"), F.lead(F.unix_micros("start_ts")).over(w)).alias("to_us"),
    )
    joined = range_join(sends, ranges, ["impl"], "t_us", how="inner")
    return joined.where(F.col("t_us") >= F.col("from_us") + F.lit(warmup_s * US))


def compare_runs(send_log: DataFrame, runs: DataFrame, warmup_s: int = WARMUP_S) -> DataFrame:
    """Per run with its tuning knobs: attempts, outcomes, measured seconds, throughput, error share."""
    measured = runs_with_sends(send_log, runs, warmup_s)
    counts = measured.groupBy("run_id").agg(
        F.count("*").alias("attempts"),
        F.count_if(F.col("status") == "ok").alias("ok"),
        F.count_if(F.col("status") == "failed").alias("failed"),
        F.count_if(F.col("status") == "rejected").alias("rejected"),
        F.max("t_us").alias("_last_us"),
    )
    per_run = runs.join(counts, "run_id", "left").fillna(0, subset=["attempts", "ok", "failed", "rejected"])
    start = F.unix_micros("start_ts")
    seconds = F.when(
        F.col("end_ts").isNotNull(), (F.unix_micros("end_ts") - start) / F.lit(float(US)) - warmup_s
    ).otherwise((F.col("_last_us") - start) / F.lit(float(US)) - warmup_s)
    per_run = per_run.withColumn("seconds", seconds)
    return per_run.select(
        "run_id",
        "impl",
        "linger_ms",
        "batch_size",
        "compression",
        "acks",
        "attempts",
        "ok",
        "failed",
        "rejected",
        "seconds",
        F.when((F.col("seconds") > 0) & (F.col("attempts") > 0), F.col("ok") / F.col("seconds")).alias("throughput"),
        F.when(F.col("attempts") > 0, (F.col("failed") + F.col("rejected")) / F.col("attempts")).alias("error_share"),
    )


KNOBS = ("impl", "linger_ms", "batch_size", "compression", "acks")


def tuning_breakdown(per_run: DataFrame) -> DataFrame:
    """The measures of :func:`compare_runs` summed over the runs that share an implementation or knob setting.

    Every run counts once for each knob. Throughput and its seconds cover the runs that have a throughput.
    """
    settings = F.explode(F.array(*[F.struct(F.lit(k).alias("knob"), F.col(k).cast("string").alias("value")) for k in KNOBS]))
    timed = F.col("throughput").isNotNull()
    seconds = F.sum(F.when(timed, F.col("seconds")))
    return (
        per_run.select("*", settings.alias("_s"))
        .groupBy("_s.knob", "_s.value")
        .agg(
            F.count("*").alias("runs"),
            *[F.sum(c).alias(c) for c in ("attempts", "ok", "failed", "rejected")],
            F.coalesce(seconds, F.lit(0.0)).alias("seconds"),
            (F.sum(F.when(timed, F.col("ok"))) / seconds).alias("throughput"),
            F.when(F.sum("attempts") > 0, F.sum(F.col("failed") + F.col("rejected")) / F.sum("attempts")).alias("error_share"),
        )
    )
