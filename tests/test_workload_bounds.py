"""Seeded generators: distribution bounds, Poisson counts, and independence from partitioning."""

import math

from pyspark.sql import functions as F

from telemetry_lake.operators import workload
from telemetry_lake.plans import workloads


def test_generated_readings_are_uniform_and_repeatable(spark, medium):
    rows = workloads.generate_readings(spark, medium, seed=11)
    n = rows.count()
    assert n == spark.read.parquet(f"{medium}/send_log.parquet").select("seq").distinct().count()
    for col, k in (("device_id", 50), ("battery_level", 81)):
        counts = [r["count"] for r in rows.groupBy(col).count().collect()]
        p = 1 / k
        assert len(counts) == k
        assert all(abs(c - n * p) <= 5 * math.sqrt(n * p * (1 - p)) for c in counts)
    motion = rows.where("motion_detected").count()
    assert abs(motion - n / 2) <= 5 * math.sqrt(n / 4)
    again = workloads.generate_readings(spark, medium, seed=11)
    spread = workload.generate_readings(
        spark.read.parquet(f"{medium}/send_log.parquet").dropDuplicates(["seq"]).select("seq", "ts").repartition(13), 11
    ).drop("_ts")
    assert sorted(again.collect()) == sorted(rows.collect()) == sorted(spread.collect())


def test_poisson_arrivals_match_their_rates(spark, small):
    runs = spark.read.parquet(f"{small}/runs.parquet").orderBy("run_id").limit(4)
    arrivals = workload.poisson_arrivals(runs, seed=3)
    steps = workload.client_steps(runs)
    client = F.coalesce("client_id", F.lit("")).alias("client")
    expected = steps.groupBy("run_id", "topic", client).agg(
        F.sum(F.col("rate") * (F.col("end_us") - F.col("start_us")) / 1e6).alias("m")
    )
    got = arrivals.groupBy("run_id", "topic", client).agg(F.count("*").alias("n"), F.max("seq").alias("last"))
    joined = expected.join(got, ["run_id", "topic", "client"], "left").collect()
    assert joined
    for r in joined:
        assert abs(r.n - r.m) <= 4 * math.sqrt(r.m)
        assert r.last == r.n
    keyed_steps = steps.withColumn("client", F.coalesce("client_id", F.lit(""))).drop("client_id")
    inside = arrivals.withColumn("client", F.coalesce("client_id", F.lit(""))).join(
        keyed_steps, ["run_id", "topic", "client", "step"]
    ).where(
        (F.unix_micros("ts") < F.col("start_us")) | (F.unix_micros("ts") >= F.col("end_us"))
    )
    assert inside.count() == 0
    shuffled = workload.poisson_arrivals(runs.repartition(5), seed=3)
    assert arrivals.exceptAll(shuffled).count() == 0 and shuffled.exceptAll(arrivals).count() == 0
