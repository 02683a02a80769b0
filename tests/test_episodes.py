"""Episodes, motion and outages on rows made up for the tests, against a walk through each series."""

import random
from datetime import datetime, timedelta, timezone

import pytest
from telemetry_lake.operators.episodes import episodes


def at(seconds):
    return datetime(2026, 3, 1, tzinfo=timezone.utc) + timedelta(seconds=seconds)


def walk(rows):
    """Episodes of all series, moment by moment."""
    moments, out = {}, []
    for key, t, on in rows:
        series = moments.setdefault(key, {})
        series[t] = series.get(t, False) or on
    for key, series in moments.items():
        run = None
        for t in sorted(series):
            if series[t]:
                run = (run[0], t, run[2] + 1) if run else (t, t, 1)
            elif run:
                out.append((key, run[0], run[1], t, run[2]))
                run = None
        if run:
            out.append((key, run[0], run[1], None, run[2]))
    return out


def seconds(t):
    return None if t is None else round(t.timestamp() - at(0).timestamp())


@pytest.mark.parametrize("period", [7, 60, 86_400])
def test_episodes_equal_a_walk_through_each_series(spark, period):
    rng = random.Random(period)
    rows = [(rng.choice(["a", "b", None]), rng.randrange(900), rng.random() < share) for share in (0.1, 0.9) for _ in range(300)]
    rows += [("still", t, False) for t in (1, 50)] + [("always", t, True) for t in range(0, 300, 9)] + rows[:50]
    rng.shuffle(rows)
    df = spark.createDataFrame([(k, at(t), on) for k, t, on in rows], "k string, ts timestamp, on boolean")
    got = [(r.k, *map(seconds, (r.started, r.ended, r.cleared)), r.moments) for r in episodes(df, ["k"], "on", period_s=period).collect()]
    assert sorted(got, key=str) == sorted(walk(rows), key=str)
    assert episodes(df.limit(0), ["k"], "on").collect() == []
