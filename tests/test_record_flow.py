"""Delays of landed records, fields found in payloads, and the split into clean and rejected records. All rows are made up here."""

import json
import random
from collections import defaultdict
from datetime import datetime, timedelta, timezone
from telemetry_lake.plans import landing
from telemetry_lake.schemas import ENVELOPE

DAY = datetime(2026, 3, 10, tzinfo=timezone.utc)


def envelope(value, topic="topic-parq", partition=0, offset=0, recorded=DAY):
    return None, bytearray(value.encode()) if value is not None else None, topic, partition, offset, recorded, 0


def store(spark, tmp_path, rows, mode="error"):
    spark.createDataFrame(rows, ENVELOPE).coalesce(1).write.mode(mode).parquet(f"{tmp_path}/envelopes.parquet")


def test_delays_equal_counting_record_by_record(spark, tmp_path):
    rng = random.Random(3)
    rows = [envelope("x", "t", p, o, DAY + timedelta(seconds=90 * o + p)) for p in (0, 1) for o in range(120) if rng.random() < 0.9]
    takes = [(b, max(0, 9 * b - rng.randrange(12)), 9 * b + rng.randrange(12), rng.randrange(9000), rng.choice([None, 700])) for b in range(12)]
    reports = []
    for b, start, end, at, took in takes:
        r = {"name": "q", "id": "a", "batchId": b, "timestamp": (DAY + timedelta(seconds=at)).strftime("%Y-%m-%dT%H:%M:%S.000Z")}
        r |= {"sources": [{"startOffset": {"t": {"0": start}}, "endOffset": {"t": {"0": end}}}], "durationMs": {"triggerExecution": took} if took else {}}
        reports += [json.dumps(r)] * (1 + b % 2)
    reports += [json.dumps(json.loads(reports[0]) | {"timestamp": "soon"}), "{", "null"]
    store(spark, tmp_path, rows)
    spark.createDataFrame([(r,) for r in reports], "json string").write.parquet(f"{tmp_path}/progress.parquet")
    want = defaultdict(list)
    for *_, partition, offset, recorded, _ in rows:
        if partition == 0:
            ends = [DAY + timedelta(seconds=at, milliseconds=took or 0) for _, s, e, at, took in takes if s <= offset < e]
            want[recorded.replace(minute=0, second=0)].append((min(ends) - recorded) // timedelta(microseconds=1) if ends else None)
    got = landing.landing_delay_job(spark, str(tmp_path)).collect()
    assert len(got) == len(want)
    for r in got:
        delays = want[r.hour.astimezone(timezone.utc)]
        landed = sorted(d for d in delays if d is not None)
        assert (r.query, r.topic, r.records, r.landed, r.max_delay_us) == ("q", "t", len(delays), len(landed), max(landed, default=None))
        for q, value in ((0.5, r.p50_us), (0.95, r.p95_us)):
            assert value is None if not landed else sum(d < value for d in landed) <= (q + 0.01) * len(landed) and sum(d <= value for d in landed) >= (q - 0.01) * len(landed)


def test_fields_and_types_of_payloads(spark, tmp_path):
    values = [
        '{"a": 1, "b": "1", "c": true, "d": null, "e": {"x": 1}, "f": [1, "]"]}', '{ "b" : "tr\\"ue", "a" : -5 }', '{"a": 1.0, "A": 1e5, "a b": ""}',
        '{"a": 123456789012345678901234567890123456789012345, "\\u0062": "{"}', '{"a": "s", "a": "t"}', "[1]", "not json", "", None, "{}",
        json.dumps({"long": '\\"' * 20000}),
    ]
    store(spark, tmp_path, [envelope(v, offset=i, recorded=DAY + timedelta(hours=i)) for i, v in enumerate(values)])
    got = {(r.field, r.type): (r.records, r.first_record.astimezone(timezone.utc).hour, r.last_record.astimezone(timezone.utc).hour)
           for r in landing.payload_field_report(spark, str(tmp_path)).collect()}
    assert got == {
        ("a", "integer"): (3, 0, 3), ("a", "decimal"): (1, 2, 2), ("a", "string"): (1, 4, 4), ("b", "string"): (3, 0, 3), ("c", "boolean"): (1, 0, 0),
        ("d", "null"): (1, 0, 0), ("e", "object"): (1, 0, 0), ("f", "array"): (1, 0, 0), ("A", "decimal"): (1, 2, 2), ("a b", "string"): (1, 2, 2),
        ("long", "string"): (1, 10, 10),
    }
