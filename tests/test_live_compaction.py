"""Compaction of a live table: the sink log swaps in one step, and the landing query carries on."""

import json
import os

import pytest

from telemetry_lake.operators.sink_logs import log_problems
from telemetry_lake.streaming import live_compaction

HOURS = 3


def test_the_log_interval_follows_the_compact_logs():
    assert [live_compaction.log_interval(c, 10) for c in ([], [9], [4], [19], [29], [9, 19], [3, 7, 11])] == [10, 10, 5, 20, 10, 10, 4]


def test_problems_between_log_and_folder(spark):
    def log(*entries):
        return "v1\n" + "\n".join(json.dumps(dict(zip(("path", "size", "action"), e))) for e in entries)

    files = [
        ("s/_spark_metadata/8", 1, log(("s/date=1/old", 5, "add"))),
        ("s/_spark_metadata/9", 1, log(("s/date=1/never", 5, "add"))),
        ("s/_spark_metadata/9.compact", 1, log(("s/date=1/a", 5, "add"), ("s/date=1/gone", 6, "add"), ("s/date=1/b", 7, "add"))),
        ("s/_spark_metadata/10", 1, log(("s/date=1/c", 5, "add"), ("s/date=1/b", 7, "delete"), ("s/date=1/d", 1, "add")) + '\nnoise\n{"path": "x"}'),
        ("s/_spark_metadata/11", 1, log(("s/date=1/d", 9, "add"))),
        ("s/_spark_metadata/x.compact", 1, log(("s/date=1/zzz", 5, "add"))),
        ("s/_spark_metadata/12", 1, None),
        *[(f"s/date=1/{n}", size, None) for n, size in [("a", 5), ("b", 7), ("c", 6), ("d", 9), ("old", 5), (".a.crc", 1), ("_x", 1)]],
        ("other/date=1/a", 5, None), ("s/date=0/t/_spark_metadata/0", 1, "v1"), ("s/date=0/t/date=3/f", 4, None),
    ]
    found = log_problems(spark.createDataFrame(files, "path string, length long, content string")).collect()
    assert sorted(map(tuple, found)) == [
        ("s", "s/date=0/t/_spark_metadata/0", "unlisted", 1), ("s", "s/date=0/t/date=3/f", "unlisted", 4), ("s", "s/date=1/b", "unlisted", 7), ("s", "s/date=1/c", "wrong_size", 6),
        ("s", "s/date=1/gone", "missing", None), ("s", "s/date=1/old", "unlisted", 5), ("s/date=0/t", "s/date=0/t/date=3/f", "unlisted", 4),
    ]
    assert log_problems(spark.createDataFrame([], "path string, length long, content string")).collect() == []
