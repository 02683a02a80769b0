"""Tables kept from the topics and metrics: curated readings, device states, the landing audit, the metric store and experiment
reports. Readings, reports and metrics are made up here, and expected results are worked out row by row."""

import json
import random
from collections import Counter, defaultdict
from datetime import datetime, timedelta, timezone

import pytest

from telemetry_lake.operators import experiments, landing_audit
from telemetry_lake.plans import brokers, dashboards, landing
from telemetry_lake.schemas import ENVELOPE
from telemetry_lake.sources.topics import topic_source

DAY = datetime(2026, 3, 10, tzinfo=timezone.utc)


def at(seconds):
    return DAY + timedelta(seconds=seconds)


def reading(device, battery, motion, time):
    return json.dumps({"device_id": device, "battery_level": battery, "motion_detected": motion, "timestamp": time})


def envelope(value, topic="topic-parq", partition=0, offset=0, recorded=DAY):
    return None, bytearray(value.encode()) if value is not None else None, topic, partition, offset, recorded, 0


def utc(rows):
    """Spark's rows with times as instants."""
    return [tuple(v.astimezone(timezone.utc) if isinstance(v, datetime) else v for v in r) for r in rows]


def test_curated_readings_are_one_per_instant_and_the_rest_is_set_aside(spark, tmp_path):
    six = ["2026-03-01T06:00:00Z", "2026-03-01 00:00:00", "2026-03-01T15:00:00.0000009+09:00"]
    values = [reading("d", 50, True, t) for t in six] + [
        reading("d", 50, False, six[0]), reading("D", 50, True, six[0]), reading("d ", 50, True, six[0]),
        reading("gap", 20, True, "2026-03-08T02:30:00"), reading("twice", 100, True, "2026-11-01T01:30:00"),
        reading("d", 19, None, "soon"), "[1]", None, reading(None, "50", True, six[0]),
    ]
    rows = [envelope(v, ["topic-parq", "topic-json"][i % 2], 1, i, at(-i)) for i, v in enumerate(values)]
    rows += [envelope(values[0], "test-topic", 1, 1), envelope(values[0], "topic-json", 3, 1, at(60))]
    spark.createDataFrame(rows, ENVELOPE).write.parquet(f"{tmp_path}/envelopes.parquet")
    got = utc(landing.curated_readings_job(spark, str(tmp_path), f"{tmp_path}/out").collect())

    first = datetime(2026, 3, 1, 6, tzinfo=timezone.utc)
    assert Counter(got) == Counter([
        ("d", first, 50, True, at(-2), 4), ("d", first, 50, False, at(-3), 1), ("D", first, 50, True, at(-4), 1),
        ("d ", first, 50, True, at(-5), 1), ("gap", datetime(2026, 3, 8, 8, 30, tzinfo=timezone.utc), 20, True, at(-6), 1),
        ("twice", datetime(2026, 11, 1, 6, 30, tzinfo=timezone.utc), 100, True, at(-7), 1),
    ])
    aside = {r.offset: (r.topic, r.partition, set(r.defects)) for r in spark.read.parquet(f"{tmp_path}/out/quarantine").collect()}
    assert aside == {
        8: ("topic-parq", 1, {"battery_out_of_range", "no_motion", "bad_time"}), 9: ("topic-json", 1, {"unreadable"}),
        10: ("topic-parq", 1, {"unreadable"}), 11: ("topic-json", 1, {"no_device", "no_battery"}),
    }


def test_device_states_do_not_depend_on_order_repeats_or_restarts(spark, tmp_path):
    rng, seen, sent = random.Random(8), defaultdict(set), []
    for i in range(300):
        second, battery, motion = rng.randrange(40), rng.randrange(15, 40), rng.random() < 0.3
        device = f"d{rng.randrange(9)}"
        if battery >= 20:
            seen[device].add((at(second), battery, motion))
        sent.append(envelope(reading(device, battery, motion, at(second).isoformat()), rng.choice(["topic-parq", "topic-json"]), 0, i))
    want = set()
    for device, readings in seen.items():
        last = max(t for t, _, _ in readings)
        battery, motion = min((b, m) for t, b, m in readings if t == last)
        moved = [t for t, _, m in readings if m]
        want.add((device, min(readings)[0], last, battery, motion, min(b for _, b, _ in readings), max(moved, default=None)))

    rng.shuffle(sent)
    root, got = f"{tmp_path}/state", None
    for part in (sent[:100], sent[50:250], sent[250:]):
        spark.createDataFrame(part, ENVELOPE).coalesce(1).write.mode("append").parquet(f"{tmp_path}/envelopes.parquet")
        before, got = got, landing.device_state_stream_job(spark, str(tmp_path), root).collect()
        assert len(got) >= len(before or [])
    assert set(utc(got)) == want and len(got) == len(want)


def report(name, batch, start, end, id="a", run="r"):
    """A progress report over partitions 0 and up; None as start means that the source had none."""
    def offsets(by_part):
        return {"t": {str(p): o for p, o in enumerate(by_part) if o is not None}}
    source = {"description": "made up", "startOffset": None if start is None else offsets(start), "endOffset": offsets(end)}
    return json.dumps({"name": name, "id": id, "runId": run, "batchId": batch, "sources": [source]})


def test_landing_audit_equals_counting_offset_by_offset(spark, tmp_path):
    rng = random.Random(2)
    takes = []
    for name in ("q1", "q2"):
        for batch in range(12):
            start = [rng.choice([None, rng.randrange(90)]) if rng.random() < 0.3 else batch * 8 for _ in range(3)]
            takes.append((name, batch, start, [(s or 0) + rng.randrange(10) for s in start], rng.choice("ab")))
    reports = [report(n, b, s, e, i) for n, b, s, e, i in takes]
    reports += [report(n, b, s, e, i, "again") for n, b, s, e, i in takes[::3]]
    reports += [report("q1", 50, None, [None, None, 120]), report("q3", 0, [5], [5]), "{", "[]", '{"name": "q9", "id": "a"}', "null"]
    takes += [("q1", 50, None, [None, None, 120], "a"), ("q3", 0, [5], [5], "a")]
    rows = [envelope(f"{p}/{o}", "t", p, o) for p in (0, 2) for o in range(0, 130) if rng.random() < 0.9]
    spark.createDataFrame(rows, ENVELOPE).write.parquet(f"{tmp_path}/envelopes.parquet")
    spark.createDataFrame([(r,) for r in reports], "json string").write.parquet(f"{tmp_path}/progress.parquet")

    want, missed = {}, defaultdict(set)
    for name in ("q1", "q2", "q3"):
        for p in range(1 if name == "q3" else 3):
            mine = [(b, i, s and (s[p] or 0), e[p]) for n, b, s, e, i in takes if n == name and e[p] is not None]
            fates = Counter()
            for o in (r[4] for r in rows if r[3] == p):
                taken = len({(b, i) for b, i, s, e in mine if s is not None and s <= o < e})
                below = o < max(e for *_, e in mine)
                fate = "once" if taken == 1 else "again" if taken else "missed" if below else "waiting"
                fates[fate] += 1
                if fate == "missed":
                    missed[name].add((p, o))
            want[name, "t", p] = (fates.total(), *[fates[f] for f in ("once", "again", "missed", "waiting")])
    got = landing.landing_audit_job(spark, str(tmp_path), f"{tmp_path}/replay").collect()
    assert {tuple(r[:3]): tuple(r[3:]) for r in got} == want and len(got) == len(want)
    for name, places in missed.items():
        replay = topic_source(spark, "t", path=f"{tmp_path}/replay/query={name}", streaming=False)
        assert {(r.partition, r.offset) for r in replay.collect()} == places
        assert all(r.value.decode() == f"{r.partition}/{r.offset}" for r in replay.collect())


def test_neighbouring_batches_leave_one_range(spark):
    reports = [(report("q", b, [10 * b], [10 * b + 10]),) for b in range(1, 30)]
    ranges = landing_audit.coverage(landing_audit.taken_ranges(spark.createDataFrame(reports, "json string"))).collect()
    assert [(r.from_us, r.to_us, r.batches) for r in ranges] == [(10, 300, 1)]


def test_metric_store_holds_both_inputs_with_their_labels(spark, small, tmp_path):
    store = dashboards.metric_store_job(spark, small, str(tmp_path))
    scraped, exported = dashboards.scrape_body_samples(spark, small), brokers.jmx_exporter_job(spark, small)
    assert store.count() == scraped.count() + exported.count()
    assert dashboards.topic_rate_panel(spark, str(tmp_path)).columns == dashboards.topic_rate_panel(spark, small).columns


def test_scraped_labels_win_over_those_of_the_target(spark, tmp_path):
    body = 'rate{topic="a",service="own"} 1\nrate{instance="mine",job="j"} NaN\n'
    spark.createDataFrame([("h:1", DAY, body), ("h:2", DAY, "up 1")], "instance string, ts timestamp, body string").write.parquet(f"{tmp_path}/scrapes.parquet")
    targets = [("jobs", "h:1", {"service": "s", "impl": "i", "instance": "x"}), ("alpha", "h:1", {"role": "r"}), ("zeta", "h:3", {})]
    spark.createDataFrame(targets, "job string, instance string, labels map<string,string>").write.parquet(f"{tmp_path}/targets.parquet")
    spark.createDataFrame([], "instance string, ts timestamp, path string, value double").write.parquet(f"{tmp_path}/beans.parquet")
    got = dashboards.metric_store_job(spark, str(tmp_path), f"{tmp_path}/store").collect()
    assert sorted((r.metric, sorted(r.labels.items())) for r in got) == [
        ("rate", [("instance", "h:1"), ("job", "alpha"), ("role", "r"), ("service", "own"), ("topic", "a")]),
        ("rate", [("instance", "mine"), ("job", "j"), ("role", "r")]),
        ("up", [("instance", "h:2")]),
    ]


@pytest.mark.parametrize("seed", [1, 2])
def test_experiment_report_equals_adding_up_by_hand(spark, seed):
    rng = random.Random(seed)
    runs = [(i, at(rng.randrange(200_000)), i % 2) for i in range(8)]
    runs = [(i, s, s + timedelta(seconds=rng.randrange(30, 90_000)) if i else None, "ab"[k], 5, 10, "none", "all") for i, s, k in runs]
    counts = {(b, t, rng.randrange(0, 300_000, 60)): float(rng.randrange(1000)) for b in "xy" for t in "pq" for _ in range(60)}
    batches = [(at(rng.randrange(300_000)), rng.choice([None, rng.randrange(500)])) for _ in range(80)]
    sends = [(i, at(rng.randrange(300_000)), "p", "ab"[i % 2], None, "ok", 1) for i in range(400)]
    settings = [("p", "lambda", at(100_000), "20"), ("p", "lambda", at(200_000), "8")]
    got = experiments.experiment_report(
        spark.createDataFrame(runs, "run_id long, start_ts timestamp, end_ts timestamp, impl string, linger_ms int, batch_size int, compression string, acks string"),
        spark.createDataFrame(sends, "seq long, ts timestamp, topic string, impl string, client_id string, status string, delay_us long"),
        spark.createDataFrame(settings, "topic string, setting string, ts timestamp, raw string"),
        spark.createDataFrame([(b, t, at(s), v) for (b, t, s), v in counts.items()], "instance string, topic string, ts timestamp, value double"),
        spark.createDataFrame(batches, "ts timestamp, backlog long"),
    ).collect()
    assert len(got) == len(runs)
    for run_id, start, end, impl, *_ in runs:
        later = [s for _, s, _, i, *_ in runs if i == impl and s > start]
        mine = [t for _, t, _, i, *_ in sends if i == impl and t >= start + timedelta(seconds=60)]
        mine = [t for t in mine if (end is None or t < end) and all(t < s for s in later)]
        last = end or (max(mine) + timedelta(microseconds=1) if mine else start)

        def inside(t, start=start, last=last):
            return start + timedelta(seconds=60) <= t < last

        rises = []
        for series in {k[:2] for k in counts}:
            times = sorted(s for b, t, s in counts if (b, t) == series)
            for a, b in zip(times, times[1:]):
                if inside(at(a)) and inside(at(b)):
                    v, w = counts[*series, a], counts[*series, b]
                    rises.append(w if w < v else w - v)
        rates = [5.0 if t < at(100_000) else 20.0 if t < at(200_000) else 8.0 for t in mine]
        behind = [b for t, b in batches if b is not None and inside(t)]
        row = next(r for r in got if r.run_id == run_id)
        assert row.attempts == len(mine)
        assert row["lambda"] == (pytest.approx(sum(rates) / len(rates)) if rates else None)
        assert row.broker_messages == (sum(rises) if rises else None)
        assert row.max_backlog == max(behind, default=None)
