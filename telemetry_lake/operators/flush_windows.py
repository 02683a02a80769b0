"""The producers' own statistics windows.

A producer keeps counters per series and flushes them on the first send at least ``interval``
after the window opened: that send counts in the closing window, closes it and opens the next one
at its own time. A run starts at a series' first send and again after a gap of more than ``gap``
between sends; the window open when a run ends is never reported.

Where a window opens depends on the one before, back to the start of the run, yet no run has to fit in one task:

1. Run starts are found with ``lag`` inside (series, minute) buckets plus the last time of the
   previous minute bucket; a gap over 60 s also always shows up as an empty bucket boundary.
2. Runs are cut into chunks of ``CHUNK_S`` seconds. For every time at which a chunk's first window could close, its
   task finds when the chunk's last window would then open. Such chains soon merge, so a few steps describe a chunk.
3. Each run's steps, a small table, are walked once to find the window open at the start of every chunk.
4. Chunks count their windows side by side; the parts of a window that spans chunks are summed.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from telemetry_lake.operators.send_stats import CLIENT_RULE, TOPIC_RULE, counting_rule

US = 1_000_000

#: Length of the pieces of a run that tasks work on.
CHUNK_S = 900


def _rule_rows(send_log: DataFrame, rule: str) -> tuple[DataFrame, list[str]]:
    r = counting_rule(rule)
    rows = send_log.where((F.col("impl") == r["impl"]) & r["counted"]).dropDuplicates(["seq"])
    rows = rows.select(
        *r["keys"],
        F.unix_micros("ts").alias("t_us"),
        "seq",
        r["error"].cast("long").alias("err"),
        r["dropped"].cast("long").alias("drop"),
        F.col("delay_us").alias("delay"),
    )
    return rows, r["keys"]


def assign_runs(rows: DataFrame, keys: list[str], gap_s: int = 60) -> DataFrame:
    """Add ``run_us``: the time of the first send of the row's run (gap over ``gap_s`` starts a run)."""
    gap = gap_s * US
    # As one struct, keys with null parts still equal themselves in joins.
    bucketed = rows.withColumn("_key", F.struct(*keys)).withColumn("_b", F.floor(F.col("t_us") / F.lit(gap)))
    last_in_bucket = bucketed.groupBy("_key", "_b").agg(F.max("t_us").alias("_prev_bucket_last"))
    prev = last_in_bucket.withColumn("_b", F.col("_b") + 1)
    order = Window.partitionBy("_key", "_b").orderBy("t_us", "seq")
    with_prev = bucketed.join(prev, ["_key", "_b"], "left").withColumn(
        "_prev", F.coalesce(F.lag("t_us").over(order), F.col("_prev_bucket_last"))
    )
    starts = with_prev.withColumn(
        "_start", F.when(F.col("_prev").isNull() | (F.col("t_us") - F.col("_prev") > gap), F.col("t_us"))
    )
    upto = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    starts = starts.withColumn("_start_here", F.last("_start", ignorenulls=True).over(upto))
    # Carry the latest run start of earlier buckets into buckets that start mid-run.
    per_bucket = starts.groupBy("_key", "_b").agg(F.max("_start").alias("_bucket_start"))
    carry_w = Window.partitionBy("_key").orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    carry = per_bucket.withColumn("_carry", F.last("_bucket_start", ignorenulls=True).over(carry_w)).select(
        "_key", "_b", "_carry"
    )
    return (
        starts.join(carry, ["_key", "_b"], "left")
        .withColumn("run_us", F.coalesce(F.col("_start_here"), F.col("_carry")))
        .drop("_key", "_b", "_prev_bucket_last", "_prev", "_start", "_start_here", "_carry")
    )


def _steps(interval: int):
    """Per chunk: a first close after the last step's ``until`` and up to this one's leaves a window open at ``leave``."""

    def run(chunk: pa.Table) -> pa.Table:
        t = np.sort(chunk.column("t_us").to_numpy())
        following = np.searchsorted(t, t + interval)
        last = np.where(following < len(t), following, np.arange(len(t)))
        while (last[last] != last).any():
            last = last[last]
        # The window open at the start closes at the first send ``interval`` after the chunk's first one, or before.
        leave = t[last[: following[0] + 1]]
        ends = np.flatnonzero(np.append(leave[1:] != leave[:-1], True))
        steps = chunk.select(["run", "chunk"]).take(np.zeros(len(ends), np.int64))
        return steps.append_column("until", pa.array(t[ends])).append_column("leave", pa.array(leave[ends]))

    return run


def _openings(interval: int):
    """Per run: when the window open at the start of each chunk was opened."""

    def run(steps: pa.Table) -> pa.Table:
        steps = steps.sort_by([("chunk", "ascending"), ("until", "ascending")])
        chunk, until, leave = (steps.column(c).to_numpy() for c in ("chunk", "until", "leave"))
        starts = np.flatnonzero(np.append(True, chunk[1:] != chunk[:-1]))
        opened, opens = steps.column("run")[0].as_py()["run_us"], []
        for start, end in zip(starts, [*starts[1:], len(chunk)], strict=True):
            opens.append(opened)
            step = start + np.searchsorted(until[start:end], opened + interval)
            if step < end:
                opened = int(leave[step])
        return steps.select(["run", "chunk"]).take(starts).append_column("open_us", pa.array(opens, pa.int64()))

    return run


def _parts(interval: int):
    """Per chunk: its share of every window; a window that stays open has no end yet."""

    def run(chunk: pa.Table, opening: pa.Table) -> pa.Table:
        chunk = chunk.sort_by([("t_us", "ascending"), ("seq", "ascending")])
        t = chunk.column("t_us").to_numpy()
        opens, closes = [opening.column("open_us")[0].as_py()], []
        while (close := int(np.searchsorted(t, opens[-1] + interval))) < len(t):
            closes.append(close)
            opens.append(int(t[close]))
        bounds = np.array([0, *(c + 1 for c in closes), len(t)])
        out = {"open_us": pa.array(opens), "end_us": pa.array([*opens[1:], None], pa.int64()), "msg": pa.array(np.diff(bounds))}
        out["last"] = pa.array(t[bounds[1:] - 1])
        for name in ("err", "drop", "delay"):
            out[name] = pa.array(np.diff(np.append(0, np.cumsum(chunk.column(name).to_numpy()))[bounds]))
        runs = chunk.select(["run"]).take(np.zeros(len(opens), np.int64))
        return pa.table({"run": runs.column("run"), **out})

    return run


def closed_windows(windows: DataFrame, rule: str) -> DataFrame:
    """The statistics of those ``windows_of_runs`` that were closed: only these are reported."""
    span = (F.col("window_end_us") - F.col("window_start_us")) / F.lit(float(US))
    return windows.where("window_end_us is not null").select(
        *counting_rule(rule)["keys"],
        F.timestamp_micros("run_us").alias("run_start"),
        F.timestamp_micros("window_start_us").alias("window_start"),
        F.timestamp_micros("window_end_us").alias("window_end"),
        ((F.col("window_end_us") - F.col("run_us")) / F.lit(float(US))).alias("elapsed_seconds"),
        "msg_count",
        "error_count",
        "dropped_count",
        (F.col("msg_count") / span).alias("rate"),
        (F.col("error_count") / span).alias("error_rate"),
        (F.col("delay_sum") / F.col("msg_count") / F.lit(float(US))).alias("avg_delay"),
    )


def producer_runs(send_log: DataFrame, rule: str, gap_s: int = 60) -> DataFrame:
    """The sends a rule counts, once each, with the start of their run. Write it once to derive several results."""
    return assign_runs(*_rule_rows(send_log, rule), gap_s)


def windows_of_runs(runs: DataFrame, rule: str, interval_s: int = 10, chunk_s: int = CHUNK_S) -> DataFrame:
    """All windows of ``producer_runs``, per series of the counting rule: the one left open by a run has no end.

    ``last_us`` is the time of the last send in the window, or the window's start if there is none.
    """
    keys, interval = counting_rule(rule)["keys"], interval_s * US
    # As one struct, series with null parts still equal themselves.
    rows = runs.select(
        F.struct(*keys, "run_us").alias("run"), F.floor(F.col("t_us") / F.lit(chunk_s * US)).alias("chunk"), "t_us", "seq", "err", "drop", "delay"
    )
    run = f"run {rows.schema['run'].dataType.simpleString()}"
    steps = rows.select("run", "chunk", "t_us").groupBy("run", "chunk").applyInArrow(_steps(interval), f"{run}, chunk long, until long, leave long")
    openings = steps.groupBy("run").applyInArrow(_openings(interval), f"{run}, chunk long, open_us long")
    parts = rows.groupBy("run", "chunk").cogroup(openings.groupBy("run", "chunk")).applyInArrow(
        _parts(interval), f"{run}, open_us long, end_us long, msg long, last long, err long, drop long, delay long"
    )
    windows = parts.groupBy("run", F.col("open_us").alias("window_start_us")).agg(
        F.max("end_us").alias("window_end_us"),
        F.max("last").alias("last_us"),
        F.sum("msg").alias("msg_count"),
        F.sum("err").alias("error_count"),
        F.sum("drop").alias("dropped_count"),
        F.sum("delay").alias("delay_sum"),
    )
    return windows.select("run.*", "*").drop("run")


def ends_of_runs(windows: DataFrame, rule: str) -> DataFrame:
    """Per series and run of ``windows_of_runs``: its first and last counted send."""
    keys = counting_rule(rule)["keys"]
    ends = windows.groupBy(*keys, "run_us").agg(F.max("last_us").alias("last_us"))
    return ends.select(*keys, F.timestamp_micros("run_us").alias("run_start"), F.timestamp_micros("last_us").alias("run_end"))


def windows_from(sends: DataFrame, resume: DataFrame, rule: str, interval_s: int = 10, gap_s: int = 60) -> DataFrame:
    """``windows_of_runs`` from a known window on: what comes before it is not needed.

    ``resume`` has, per ``series`` (a struct of the rule's keys), the start ``from_us`` of a window and the start
    ``run_us`` of its run. ``sends`` has all sends of these series from then on, and may have more.
    """
    rows, keys = _rule_rows(sends, rule)
    series = F.struct(*keys)
    rows = rows.withColumn("series", series).join(resume.select("series", "from_us"), "series").where("t_us >= from_us")
    # The send that opened a window by closing the one before was counted there.
    opener = rows.groupBy("series").agg(F.min_by(F.struct("err", "drop", "delay"), F.struct("t_us", "seq")).alias("opener"))
    windows = windows_of_runs(assign_runs(rows.drop("series", "from_us"), keys, gap_s), rule, interval_s)
    known = resume.select("series", "from_us", F.col("run_us").alias("known_us")).join(opener, "series")
    windows = windows.withColumn("series", series).join(known, "series")
    counted = (F.col("window_start_us") == F.col("from_us")) & (F.col("known_us") < F.col("from_us"))
    less = {"msg_count": F.lit(1), "error_count": "opener.err", "dropped_count": "opener.drop", "delay_sum": "opener.delay"}
    columns = {name: F.col(name) - F.when(counted, F.col(of) if isinstance(of, str) else of).otherwise(0) for name, of in less.items()}
    columns["run_us"] = F.when(F.col("run_us") == F.col("from_us"), F.col("known_us")).otherwise(F.col("run_us"))
    return windows.withColumns(columns).drop("series", "from_us", "known_us", "opener")


def topic_flush_windows(send_log: DataFrame, interval_s: int = 10, gap_s: int = 60) -> DataFrame:
    """The first producer's windows: per topic, every attempt counts."""
    return closed_windows(windows_of_runs(producer_runs(send_log, TOPIC_RULE, gap_s), TOPIC_RULE, interval_s), TOPIC_RULE)


def client_flush_windows(send_log: DataFrame, interval_s: int = 10, gap_s: int = 60) -> DataFrame:
    """The second producer's windows: per topic and client, accepted sends only."""
    return closed_windows(windows_of_runs(producer_runs(send_log, CLIENT_RULE, gap_s), CLIENT_RULE, interval_s), CLIENT_RULE)
