"""Edge cases: hour boundaries, null clients, hostile scrape bodies, unrelated streams, knob totals."""

from datetime import datetime, timedelta

import pytest

from telemetry_lake.operators import flush_windows, metrics, series_stats, workload
from telemetry_lake.operators.settings import setting_in_effect
from telemetry_lake.sources.exposition import metrics_text_scan

HOUR = datetime(2026, 3, 2, 1)


def test_setting_holds_for_the_last_event_on_an_hour(spark):
    control = spark.createDataFrame(
        [("t", "lambda", HOUR - timedelta(minutes=30), "12")], "topic string, setting string, ts timestamp, raw string"
    )
    events = spark.createDataFrame([("t", HOUR), ("t", HOUR - timedelta(minutes=40))], "topic string, ts timestamp")
    got = {r["ts"]: r["lambda"] for r in setting_in_effect(events, control).collect()}
    assert got == {HOUR: 12.0, HOUR - timedelta(minutes=40): 5.0}


def test_open_run_keeps_a_send_on_an_hour(spark):
    sends = spark.createDataFrame(
        [(1, HOUR, "t", "ckafka", None, "ok", 10)],
        "seq long, ts timestamp, topic string, impl string, client_id string, status string, delay_us long",
    )
    runs = spark.createDataFrame(
        [(7, HOUR - timedelta(minutes=20), None, "ckafka", 5, 100, "zstd", "all")],
        "run_id long, start_ts timestamp, end_ts timestamp, impl string, linger_ms int, batch_size int, compression string, acks string",
    )
    per_run = workload.compare_runs(sends, runs)
    assert [r["attempts"] for r in per_run.collect()] == [1]
    by_knob = workload.tuning_breakdown(per_run).collect()
    assert {(r["knob"], r["value"]) for r in by_knob} == {
        ("impl", "ckafka"), ("linger_ms", "5"), ("batch_size", "100"), ("compression", "zstd"), ("acks", "all")
    }
    assert all(r["attempts"] == 1 for r in by_knob)


def test_a_null_client_is_one_run_over_several_minutes(spark):
    rows = spark.createDataFrame(
        [("t", None, i * 30_000_000, i) for i in range(20)], "topic string, client_id string, t_us long, seq long"
    )
    got = flush_windows.assign_runs(rows, ["topic", "client_id"]).select("run_us").distinct().collect()
    assert [r["run_us"] for r in got] == [0]


def test_scrape_bodies_survive_long_labels_repeated_names_and_huge_times(spark):
    long = 'x\\"' * 40_000  # made up for the test
    body = f'a{{k="{long}"}} 1\nb{{k="1",k="2"}} 2\nc 3 99999999999999999999\nd 4 1000\n'
    got = metrics_text_scan(spark.createDataFrame([("i", HOUR, body)], "instance string, ts timestamp, body string"))
    by = {r["metric"]: r for r in got.collect()}
    assert set(by) == {"a", "b", "d"}
    assert by["a"]["labels"]["k"] == 'x"' * 40_000
    assert by["b"]["labels"] == {"k": "1"}


def test_heatmap_leaves_out_series_without_a_bucket_bound(spark):
    rows = [
        ("h_bucket", labels, HOUR + timedelta(seconds=s), float(s * rate))
        for labels, rate in (({"le": "0.1"}, 1), ({"le": "+Inf"}, 3), ({"x": "1"}, 9))
        for s in (0, 60, 120)
    ]
    samples = spark.createDataFrame(rows, "metric string, labels map<string,string>, ts timestamp, value double")
    assert {r["le"] for r in metrics.histogram_heatmap(samples, "h").collect()} == {"0.1", "+Inf"}


def _series(spark, levels):
    rows = [("m", {"s": name}, HOUR + timedelta(seconds=i), v) for name, values in levels.items() for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "metric string, labels map<string,string>, ts timestamp, value double")


def test_series_rank_by_spread_and_distance(spark):
    samples = _series(spark, {"a": [1.0, 1.0], "b": [0.0, 8.0], "c": [2.0, 2.0], "d": [0.0, 8.5], "e": [90.0, 90.0]})
    ranked = sorted(series_stats.rank_series(samples, "m").collect(), key=lambda r: r["rank"])
    assert [r["rank"] for r in ranked] == [1, 2, 3, 4, 5]
    assert [next(k for k in "abcde" if f'"{k}"' in r["series"] or f"={k}" in r["series"]) for r in ranked] == list("dbace")
    far = sorted(series_stats.outlier_series(samples, "m").collect(), key=lambda r: r["rank"])
    assert far[0]["level"] == 90.0 and [r["rank"] for r in far] == [1, 2, 3, 4, 5]
    assert series_stats.rank_series(samples, "none").collect() == series_stats.outlier_series(samples, "none").collect() == []


@pytest.mark.parametrize("threshold,want", [(0.0, [10.0, 20.0, 70.0]), (0.1, [10.0, 20.0, 70.0]), (0.2, [30.0, 70.0])])
def test_two_or_more_small_shares_merge(spark, threshold, want):
    shares = series_stats.share_of_total(_series(spark, {"a": [1.0], "b": [2.0], "c": [7.0]}), "m", threshold).collect()
    assert sorted(r["percent"] for r in shares) == pytest.approx(want)
    assert sum(r["label"] == "Other" for r in shares) == (len(want) == 2)


def test_shares_of_nothing_are_null(spark):
    assert [r["percent"] for r in series_stats.share_of_total(_series(spark, {"a": [0.0]}), "m").collect()] == [None]
