"""Results worked out by hand: dashboard metrics, and landing jobs over a small topic that is made up here."""

from datetime import date, datetime, timedelta

import pytest

from telemetry_lake.operators import metrics
from telemetry_lake.plans import landing
from telemetry_lake.schemas import ENVELOPE
from telemetry_lake.streaming.compaction import compaction_plan

START = datetime(2026, 3, 2, 1)
SAMPLE = "metric string, labels map<string,string>, ts timestamp, value double"


def rising(metric, labels, to):
    """A counter that rises from 0 to ``to`` in 100 seconds."""
    return [(metric, labels, START, 0.0), (metric, labels, START + timedelta(seconds=100), float(to))]


@pytest.fixture(scope="module")
def delays(spark):
    rows = []
    for le, to in (("1", 100), ("2", 300), ("+Inf", 400)):
        rows += rising("d_bucket", {"topic": "t", "le": le}, to)
    rows += rising("d_sum", {"topic": "t"}, 50) + rising("d_count", {"topic": "t"}, 100)
    rows += rising("d_sum", {"topic": "idle"}, 0) + rising("d_count", {"topic": "idle"}, 0)
    return spark.createDataFrame(rows, SAMPLE)


def test_heatmap_takes_the_next_smaller_bucket_off(delays):
    got = metrics.histogram_heatmap(delays, "d").collect()
    assert {r["le"]: (r["cumulative"], r["rate"]) for r in got} == {"1": (1.0, 1.0), "2": (3.0, 2.0), "+Inf": (4.0, 1.0)}


def test_quantiles_interpolate_inside_their_bucket(delays):
    got = metrics.histogram_quantile(delays, "d", (0.25, 0.5, 0.9)).collect()
    assert {r["q"]: r["value"] for r in got} == {0.25: 1.0, 0.5: 1.5, 0.9: 2.0}


def test_mean_delay_is_null_where_nothing_was_sent(delays):
    assert {r["topic"]: r["mean_delay"] for r in metrics.summary_mean(delays, "d").collect()} == {"t": 0.5, "idle": None}


def test_label_values_leave_out_empty_and_absent(spark):
    rows = [("m", {"topic": "a", "impl": ""}, START, 1.0), ("m", {"topic": "a"}, START, 1.0), ("m", {"topic": "b"}, START, 1.0)]
    got = metrics.label_values(spark.createDataFrame(rows, SAMPLE), ["topic", "impl"]).collect()
    assert sorted(map(tuple, got)) == [("topic", "a"), ("topic", "b")]


def test_time_range_leaves_out_its_start(spark):
    rows = [("m", {}, START + timedelta(minutes=k), float(k)) for k in (0, 1, 15, 16)]
    samples = spark.createDataFrame(rows, SAMPLE)
    assert sorted(r["value"] for r in metrics.time_range(samples).collect()) == [15.0, 16.0]
    end = START + timedelta(minutes=15)
    assert sorted(r["value"] for r in metrics.time_range(samples, end).collect()) == [1.0, 15.0]


def test_equal_rows_are_split_over_files(spark):
    rows = spark.createDataFrame([(None, None, None)] * 1000, "device_id string, date date, hour int")
    sizes = compaction_plan(rows, rows_per_file=100).groupBy("_file").count().collect()
    assert len(sizes) == 10 and sum(r["count"] for r in sizes) == 1000


PAYLOAD = '{"device_id": "%s", "battery_level": 50, "motion_detected": true, "timestamp": "2026-03-02T10:15:00"}'


def publish(spark, folder, topic, values, first=0):
    rows = [(None, bytearray(v, "utf-8"), topic, 0, first + i, START, 0) for i, v in enumerate(values)]
    spark.createDataFrame(rows, ENVELOPE).coalesce(1).write.mode("append").parquet(f"{folder}/envelopes.parquet")


def test_landing_jobs_keep_every_record(spark, tmp_path):
    publish(spark, tmp_path, "topic-parq", [PAYLOAD % "a", "broken"])
    publish(spark, tmp_path, "topic-json", [PAYLOAD % "b", "broken"])
    folder = str(tmp_path)
    for job, device in ((landing.land_parquet_job, "a"), (landing.land_json_job, "b")):
        got = {r["device_id"]: r for r in job(spark, folder).collect()}
        assert set(got) == {device, None}
        assert (got[device]["battery_level"], got[device]["motion_detected"]) == (50, True)
        assert (got[device]["date"], got[device]["hour"]) == (date(2026, 3, 2), 10)
        assert got[None]["date"] is None
    assert {r["device_id"] for r in landing.flat_parquet_job(spark, folder).collect()} == {"a", None}
    assert {(r["value"], r["timestamp"]) for r in landing.raw_json_archive_job(spark, folder).collect()} == {
        (PAYLOAD % "b", START), ("broken", START)
    }
    assert sorted(str(r["device_id"]) for r in landing.compact_landed_partitions(spark, folder).collect()) == ["None", "a"]
    assert {(r["sink"], r["device_id"]) for r in landing.run_both_landing_jobs(spark, folder).collect()} == {
        ("parquet", "a"), ("parquet", None), ("json", "b"), ("json", None)
    }


def test_console_view_prints_every_row(spark, tmp_path, capsys):
    publish(spark, tmp_path, "test-topic", [f"message {i} " + "x" * 40 for i in range(50)])
    assert landing.console_topic_view(spark, str(tmp_path)).count() == 50
    assert capsys.readouterr().out.count("x" * 40) == 50


def test_console_view_never_holds_a_whole_batch(spark, tmp_path, capsys, monkeypatch):
    def refuse(*args, **kwargs):
        raise MemoryError("the whole batch in one string")

    publish(spark, tmp_path, "test-topic", ["first\nline", "second"])
    monkeypatch.setattr(type(spark.range(0)), "show", refuse)
    assert landing.console_topic_view(spark, str(tmp_path)).count() == 2
    lines = capsys.readouterr().out.splitlines()
    assert lines[0] == "|key|value|timestamp|" and sum("first\\nline" in x or "second" in x for x in lines) == 2
