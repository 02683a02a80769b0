"""Hand-worked cases for the rules that are easy to get wrong, on small rows the tests build."""

from datetime import date, datetime, timezone

import pytest
from pyspark.sql import functions as F

from telemetry_lake.functions.numbers import NON_ASCII_DIGITS
from telemetry_lake.functions.payload import encode_readings, utc_iso_text
from telemetry_lake.operators import flush_windows as fw
from telemetry_lake.operators import jmx, send_stats, settings
from telemetry_lake.schemas import READING, SEND_LOG
from telemetry_lake.sources.exposition import metrics_text_export, metrics_text_scan
from telemetry_lake.sources.run_logs import run_log_rows
from telemetry_lake.streaming import send_stats_stream

UTC = timezone.utc


def ts(s: float, base=datetime(2026, 3, 1, tzinfo=UTC)) -> datetime:
    return datetime.fromtimestamp(base.timestamp() + s, tz=UTC)


PAYLOAD = '{"device_id": "iot_device_1", "battery_level": 55, "motion_detected": true, "timestamp": "%s"}'

TIME_CASES = [
    ("2024-01-01T03:00:00.123456Z", date(2024, 1, 1), 21, date(2023, 12, 31)),
    ("2024-01-01T06:00:00Z", date(2024, 1, 1), 0, date(2024, 1, 1)),
    ("2024-01-01T03:00:00", date(2024, 1, 1), 3, date(2024, 1, 1)),
    ("2024-01-01T03:00:00+09:00", date(2024, 1, 1), 12, date(2023, 12, 31)),
    ("2024-03-10T07:59:59Z", date(2024, 3, 10), 1, date(2024, 3, 10)),
    ("2024-03-10T08:00:00Z", date(2024, 3, 10), 3, date(2024, 3, 10)),
    ("2024-11-03T06:30:00Z", date(2024, 11, 3), 1, date(2024, 11, 3)),
    ("2024-11-03T07:30:00Z", date(2024, 11, 3), 1, date(2024, 11, 3)),
    ("2024-01-01 03:00:00", date(2024, 1, 1), 3, date(2024, 1, 1)),
    ("not-a-time", None, None, None),
    ("1772327821", None, None, None),
]


def envelopes(spark, values):
    rows = [(None if v is None else bytearray(v.encode()), "topic-parq", 0, i) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "value binary, topic string, partition int, offset long")


def test_encode_then_parse_is_identity(spark):
    readings = spark.createDataFrame(
        [("iot_device_1", 55, True, "2024-01-01T03:00:00.123456Z"), ('odd "name"\\ é', 20, False, "2024-01-01T03:00:00")],
        READING,
    )
    back = encode_readings(readings).select(F.from_json(F.col("value").cast("string"), READING).alias("r")).select("r.*")
    assert sorted(back.collect()) == sorted(readings.collect())


def test_utc_iso_text(spark):
    df = spark.createDataFrame([(ts(0.123456),), (ts(5),), (datetime(1969, 12, 31, 23, 59, 59, 500000, tzinfo=UTC),)], "t timestamp")
    got = [r[0] for r in df.select(utc_iso_text("t")).collect()]
    assert got == ["2026-03-01T00:00:00.123456Z", "2026-03-01T00:00:05Z", "1969-12-31T23:59:59.500000Z"]


def _sends(spark, rows):
    return spark.createDataFrame(rows, SEND_LOG)


def test_counting_rules(spark):
    window = [(0.1, "ok", 100_000), (1, "ok", 200_000), (2, "rejected", 700_000), (3, "failed", 600_000)]
    topic = _sends(spark, [(i, ts(t), "topic-json", "kpython", None, s, d) for i, (t, s, d) in enumerate(window)])
    client = _sends(spark, [(i, ts(t), "topic-json", "ckafka", "topic-json-p1", s, d) for i, (t, s, d) in enumerate(window)])
    a = send_stats.topic_send_stats(topic).first()
    assert (a.msg_count, a.error_count, a.dropped_count) == (4, 1, 1)
    assert (a.rate, a.error_rate, a.avg_delay) == pytest.approx((0.4, 0.1, 0.4))
    b = send_stats.client_send_stats(client).first()
    assert (b.msg_count, b.error_count, b.dropped_count) == (3, 1, 0)
    assert (b.rate, b.error_rate, b.avg_delay) == pytest.approx((0.3, 0.1, 0.3))


def brute_force_windows(rows, interval=10.0, gap=60.0):
    """The producer's loop, one send at a time (reference for the distributed form); equal times keep their order."""
    out, run, open_t, counts, last = [], None, None, None, None
    for t, err, drop, delay in sorted(rows, key=lambda r: r[0]):
        if last is None or t - last > gap:
            run, open_t, counts = t, t, [1, err, drop, delay]
        else:
            counts = [counts[0] + 1, counts[1] + err, counts[2] + drop, counts[3] + delay]
            if t - open_t >= interval:
                out.append((run, open_t, t, *counts))
                open_t, counts = t, [0, 0, 0, 0]
        last = t
    return out


def test_flush_windows_example(spark):
    # Sends at 0, 4, 9, 12, 15, 22, 25 s give windows 0-12 (4 sends) and 12-22 (2 sends).
    rows = [(i, ts(t), "topic-json", "kpython", None, "ok", 1000) for i, t in enumerate([0, 4, 9, 12, 15, 22, 25])]
    got = fw.topic_flush_windows(_sends(spark, rows)).orderBy("window_start").collect()
    assert [(r.msg_count, round(r.rate, 6)) for r in got] == [(4, round(1 / 3, 6)), (2, 0.2)]
    assert got[0].elapsed_seconds == 12 and got[1].elapsed_seconds == 22


def test_flush_windows_match_brute_force(spark):
    import random

    rnd = random.Random(7)
    rows, t, seq = [], 0.0, 0
    for _ in range(1500):
        t += rnd.choice([rnd.expovariate(2.0), rnd.expovariate(0.01)])  # bursts and long gaps
        status = rnd.choice(["ok", "ok", "ok", "rejected", "failed"])
        rows.append((seq, ts(round(t, 6)), "topic-json", "kpython", None, status, rnd.randint(0, 900_000)))
        seq += 1
    rows.append(rows[10])  # a send logged twice
    got = sorted(
        (r.run_start.timestamp(), r.window_start.timestamp(), r.window_end.timestamp(), r.msg_count, r.error_count, r.dropped_count)
        for r in fw.topic_flush_windows(_sends(spark, rows)).collect()
    )
    uniq = {r[0]: r for r in rows}.values()
    ref = brute_force_windows([(r[1].timestamp(), int(r[5] == "rejected"), int(r[5] == "rejected"), r[6]) for r in uniq])
    want = sorted((round(a, 6), round(b, 6), round(c, 6), n, e, d) for a, b, c, n, e, d, _ in ref)
    got = [(round(a, 6), round(b, 6), round(c, 6), n, e, d) for a, b, c, n, e, d in got]
    assert got == want


def test_a_long_run_is_cut_into_chunks_without_changing_its_windows(spark):
    import random

    rnd = random.Random(3)
    rows, t = [], 0.0
    for seq in range(3000):  # some two hours without a pause of a minute, with ties
        rows.append((seq, ts(round(t, 6)), "t", "ckafka", None, rnd.choice(["ok", "failed"]), seq))
        t += rnd.choice([0, 0, rnd.uniform(0, 14)])
    sends = _sends(spark, rows)
    got = sorted(
        (round(r.window_start.timestamp(), 6), round(r.window_end.timestamp(), 6), r.msg_count, r.error_count, round(r.avg_delay, 9))
        for r in fw.client_flush_windows(sends).collect()
    )
    ref = brute_force_windows([(r[1].timestamp(), int(r[5] == "failed"), 0, r[6]) for r in rows])
    assert got == sorted((round(a, 6), round(b, 6), n, e, round(d / n / 1e6, 9)) for _, a, b, n, e, _, d in ref)
    assert got[-1][1] - got[0][0] > 6 * fw.CHUNK_S


def test_streams_take_late_sends_and_restart(spark, tmp_path):
    times = [0, 4, 9, 12, 15, 22, 25, 100, 111, 140, 3700]
    rows = [(i, ts(t), "topic-json", "kpython", None, "ok", 1000) for i, t in enumerate(times)]
    shuffled = [rows[k] for k in (7, 2, 9, 0, 5, 10, 3, 8, 1, 6, 4, 7)]  # the first send is logged twice
    source, out = str(tmp_path / "sends"), str(tmp_path)
    for i in range(0, len(shuffled), 3):
        _sends(spark, shuffled[i : i + 3]).coalesce(1).write.mode("append").parquet(source)
        if i % 2:  # each round restarts both queries on what has come since
            stream = send_stats_stream.send_log_stream(spark, source, {"maxFilesPerTrigger": 1})
            now = {"availableNow": True}
            send_stats_stream.start_flush_windows(stream, "topic", f"{out}/windows", "windows", now).awaitTermination()
            send_stats_stream.start_stream_stats(stream, "topic", f"{out}/stats", f"{out}/c2", "stats", now).awaitTermination()
    sends = _sends(spark, rows)
    windows = fw.closed_windows(send_stats_stream.read_flush_windows(spark, f"{out}/windows", "topic"), "topic")
    assert sorted(windows.collect()) == sorted(fw.topic_flush_windows(sends).collect()) != []
    stats = send_stats_stream.read_stream_stats(spark, f"{out}/stats", "topic")
    assert sorted(stats.collect()) == sorted(send_stats.topic_send_stats(sends).collect())


@pytest.mark.parametrize("late", [0, 300])
def test_streamed_windows_go_on_from_the_open_one(spark, tmp_path, late):
    import random

    rnd, rows, t = random.Random(late), [], 0.0
    for seq in range(400):  # two clients, ties, and pauses that end a run
        t += rnd.choice([0, rnd.uniform(0, 8), rnd.uniform(0, 8), rnd.uniform(40, 80)])
        rows.append((seq, ts(round(t, 6)), "t", "ckafka", rnd.choice([None, "c"]), rnd.choice(["ok", "failed", "rejected"]), seq))
    arrived = sorted(rows, key=lambda r: r[1].timestamp() + rnd.uniform(0, late))
    source, root = str(tmp_path / "sends"), str(tmp_path / "kept")
    for i in range(0, 400, 80):
        _sends(spark, arrived[i : i + 80] + arrived[max(i - 2, 0) : i]).coalesce(1).write.mode("append").parquet(source)
        stream = send_stats_stream.send_log_stream(spark, source)
        send_stats_stream.start_flush_windows(stream, "client", root, "going_on", {"availableNow": True}).awaitTermination()
    got = send_stats_stream.read_flush_windows(spark, root, "client")
    want = fw.windows_of_runs(fw.producer_runs(_sends(spark, rows), "client"), "client")
    key = lambda r: (str(r.client_id), r.window_start_us)
    assert sorted(got.select(want.columns).collect(), key=key) == sorted(want.collect(), key=key) != []


def test_effective_settings_example(spark):
    rows = [("t", "lambda", ts(i), raw) for i, raw in enumerate(["x", "12", "abc", "-3", " 7.5 "])]
    rows += [("t", "producers", ts(i), raw) for i, raw in enumerate(["3", "2.5", "-1"])]
    rows += [("t", "lambda", ts(10), NON_ASCII_DIGITS[10:12]), ("t", "lambda", ts(11), "1e1\n")]
    out = settings.effective_settings(spark.createDataFrame(rows, "topic string, setting string, ts timestamp, raw string"))
    got = {(r.setting, r.t): r.value for r in out.select("setting", F.unix_seconds("ts").alias("t"), "value").collect()}
    assert [got[("lambda", int(ts(i).timestamp()))] for i in range(5)] == [5, 12, 12, 0, 7.5]
    assert [got[("producers", int(ts(i).timestamp()))] for i in range(3)] == [3, 3, 0]
    assert got[("lambda", int(ts(11).timestamp()))] == 10


def test_run_log_without_line_breaks(spark):
    text = "elapsed_seconds,rate,msg_count,error_count,dropped_count,avg_delay10.12,4.94,50,0,0,0.203120.30,5.11,52,1,1,0.1957"
    files = spark.createDataFrame([("s3a://lake/logs/topic-json_run1_20240101_000000.csv", text)], "path string, content string")
    rows = run_log_rows(files).orderBy("row_no").collect()
    assert [(r.row_no, r.elapsed_seconds, r.msg_count, r.avg_delay) for r in rows] == [(1, 10.12, 50, 0.2031), (2, 20.30, 52, 0.1957)]
    assert rows[0].topic == "topic-json" and rows[0].run_id == 1
    assert rows[0].started.replace(tzinfo=UTC) == datetime(2024, 1, 1, tzinfo=UTC)


JMX_CASES = [
    ("kafka.server<type=ReplicaManager, name=LeaderCount><>Value", "kafka_server_replicamanager_leadercount", {}),
    ("kafka.server<type=T, name=N, topic=a><>Value", "kafka_server_t_n_topic_a", {}),
    ("kafka.log<type=Log, name=Size, topic=a, partition=0><>Value", "kafka_log_log_size", {"topic": "a", "partition": "0"}),
    ("java.lang<type=GarbageCollector, name=G1><>CollectionCount", "jvm_gc_collection_count", {"gc_collector": "G1"}),
]


@pytest.mark.parametrize("path,name,labels", JMX_CASES)
def test_jmx_rewrite(spark, path, name, labels):
    beans = spark.createDataFrame([("kafka0.lab.invalid:7071", ts(0), path, 1.0)], "instance string, ts timestamp, path string, value double")
    targets = spark.createDataFrame([("kafka", "kafka0.lab.invalid:7071", {"service": "kafka"})], "job string, instance string, labels map<string,string>")
    row = jmx.jmx_samples(beans, targets).first()
    assert row.metric == name
    assert row.labels == {**labels, "instance": "kafka0.lab.invalid:7071", "job": "kafka", "service": "kafka"}


def test_exposition_round_trip(spark):
    samples = spark.createDataFrame(
        [
            ("m", {"a": 'q"uote', "b": "back\\slash", "c": "new\nline"}, ts(1), 1.5),
            ("m", {"a": 'q"uote', "b": "back\\slash", "c": "new\nline"}, ts(2), float("nan")),
            ("n", {}, ts(1), 1e-7),
            ("n", {"z": "1"}, ts(1), float("inf")),
        ],
        "metric string, labels map<string,string>, ts timestamp, value double",
    )
    lines = metrics_text_export(samples)
    latest = {r.metric + r.labels_text: r for r in lines.collect()}
    assert latest['m{a="q\\"uote",b="back\\\\slash",c="new\\nline"}'].line.endswith(" NaN")
    body = "\r\n".join(r.line for r in lines.collect()) + "\n# HELP m text\nbroken{line\n"
    scraped = metrics_text_scan(spark.createDataFrame([("i", ts(3), body)], "instance string, ts timestamp, body string"))
    back = {(r.metric, tuple(sorted(r.labels.items()))): r.value for r in scraped.collect()}
    assert back[("n", ())] == 1e-7 and back[("n", (("z", "1"),))] == float("inf")
    assert (("a", 'q"uote'), ("b", "back\\slash"), ("c", "new\nline")) in [k[1] for k in back]
