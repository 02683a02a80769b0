"""Jobs whose work or memory must not outgrow their input. All rows are made up here."""

import json
import random
import time
from datetime import datetime, timedelta, timezone

from pyspark.sql import functions as F

from telemetry_lake.operators.landing_delay import first_landings, landing_delays
from telemetry_lake.operators.ranges import ordered_range_join
from telemetry_lake.plans import landing
from telemetry_lake.schemas import ENVELOPE

DAY = datetime(2026, 3, 10, tzinfo=timezone.utc)


def test_first_landings_of_batches_of_all_sizes(spark):
    rng = random.Random(5)
    spans = [(s, s + n, rng.randrange(1000)) for n in (0, 1, 2, 15, 16, 17, 256, 300, 5000) for s in rng.sample(range(6000), 12)]
    ranges = spark.createDataFrame([("q", "t", 0, *s) for s in spans], "query string, topic string, partition int, start long, end long, ended_us long")
    points = spark.range(12_000).selectExpr("'q' query", "'t' topic", "0 partition", "id offset")
    got = ordered_range_join(points, first_landings(ranges), ["query", "topic", "partition"], "offset", 1000).collect()
    assert len(got) == 12_000
    assert all(r.ended_us == min((e for s, end, e in spans if s <= r.offset < end), default=None) for r in got)


def test_delays_of_many_small_batches_take_no_pairing_of_all_with_all(spark):
    n = 100_000
    report = F.format_string(
        '{"name": "q", "id": "a", "batchId": %d, "timestamp": "2026-03-10T00:00:01.000Z", '
        '"sources": [{"startOffset": {"t": {"0": %d}}, "endOffset": {"t": {"0": %d}}}]}', "id", "id", F.col("id") + 1,
    )
    progress = spark.range(n).select(report.alias("json"))
    envelopes = spark.range(n).selectExpr("'t' topic", "0 partition", "id offset", "timestamp '2026-03-10 00:00:00Z' timestamp")
    start = time.monotonic()
    row, = landing_delays(envelopes, progress).collect()
    assert (row.records, row.landed, row.max_delay_us) == (n, n, 1_000_000)
    assert time.monotonic() - start < 40


def test_more_readings_are_ordered_by_more_tasks(spark, tmp_path, monkeypatch):
    rows = []
    for i in range(60):
        reading = {"device_id": f"d{i % 5}", "battery_level": 50, "motion_detected": i % 3 > 0, "timestamp": (DAY + timedelta(hours=i)).isoformat()}
        rows.append((None, bytearray(json.dumps(reading).encode()), "topic-json", 0, i, DAY, 0))
    spark.createDataFrame(rows, ENVELOPE).write.parquet(f"{tmp_path}/envelopes.parquet")
    few = landing.motion_episodes_job(spark, str(tmp_path))
    monkeypatch.setattr(landing, "TASK_READINGS", 4)
    many = landing.motion_episodes_job(spark, str(tmp_path))
    assert set(few.collect()) == set(many.collect()) and many.count() == few.count() > 0
    assert many.rdd.getNumPartitions() == 2 * 15
