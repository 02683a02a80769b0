"""Producer send statistics over the send log.

Two counting rules exist, one per producer implementation:

============  =============================  ==================================
status        first producer (per topic)     second producer (per topic+client)
============  =============================  ==================================
ok            message                        message
rejected      message, error and dropped     not counted at all
failed        message                        message and error
============  =============================  ==================================

``aligned_send_stats`` computes both over tumbling windows aligned to the epoch, batch or stream.
The producers' own windows are not tumbling: see ``telemetry_lake.operators.flush_windows``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TOPIC_RULE = "topic"  # first producer: every attempt counts, rejected sends are errors and drops
CLIENT_RULE = "client"  # second producer: only accepted sends count, failed sends are errors


def counting_rule(rule: str) -> dict:
    """Keys, row filter and measures of a counting rule."""
    status = F.col("status")
    if rule == TOPIC_RULE:
        return {
            "impl": "kpython",
            "keys": ["topic"],
            "counted": F.lit(True),
            "error": status == "rejected",
            "dropped": status == "rejected",
        }
    if rule == CLIENT_RULE:
        return {
            "impl": "ckafka",
            "keys": ["topic", "client_id"],
            "counted": status.isin("ok", "failed"),
            "error": status == "failed",
            "dropped": F.lit(False),
        }
    raise ValueError(f"unknown counting rule {rule!r}")


def distinct_sends(send_log: DataFrame) -> DataFrame:
    """One row per ``seq``: rows logged twice are copies, so any one of them stands for the send."""
    return send_log.dropDuplicates(["seq"])


def aligned_send_stats(send_log: DataFrame, rule: str, window: str = "10 seconds", seconds: float = 10.0) -> DataFrame:
    """Per key and tumbling window: message, error and dropped counts, rates and mean delay.

    Rates divide by the window length. Duplicate ``seq`` rows must already be removed. Works on a
    batch or a streaming DataFrame (aggregates are partial and combined map-side).
    """
    r = counting_rule(rule)
    rows = send_log.where((F.col("impl") == r["impl"]) & r["counted"])
    agg = rows.groupBy(*r["keys"], F.window("ts", window).alias("w")).agg(
        F.count("*").alias("msg_count"),
        F.count_if(r["error"]).alias("error_count"),
        F.count_if(r["dropped"]).alias("dropped_count"),
        F.sum("delay_us").alias("_delay_sum"),
    )
    return agg.select(
        *r["keys"],
        F.col("w.start").alias("window_start"),
        F.col("w.end").alias("window_end"),
        "msg_count",
        "error_count",
        "dropped_count",
        (F.col("msg_count") / F.lit(seconds)).alias("rate"),
        (F.col("error_count") / F.lit(seconds)).alias("error_rate"),
        (F.col("_delay_sum") / F.col("msg_count") / F.lit(1e6)).alias("avg_delay"),
    )


def _of_rule(send_log: DataFrame, rule: str) -> DataFrame:
    """The sends a rule counts, filtered before deduplication: copies are equal, and the scan skips the rest."""
    return send_log.where(F.col("impl") == counting_rule(rule)["impl"])


def topic_send_stats(send_log: DataFrame, window: str = "10 seconds") -> DataFrame:
    """Aligned statistics per topic under the first producer's counting rule."""
    return aligned_send_stats(distinct_sends(_of_rule(send_log, TOPIC_RULE)), TOPIC_RULE, window, _seconds(window))


def client_send_stats(send_log: DataFrame, window: str = "10 seconds") -> DataFrame:
    """Aligned statistics per topic and client under the second producer's counting rule."""
    return aligned_send_stats(distinct_sends(_of_rule(send_log, CLIENT_RULE)), CLIENT_RULE, window, _seconds(window))


def _seconds(window: str) -> float:
    n, unit = window.split()
    scale = {"second": 1, "seconds": 1, "minute": 60, "minutes": 60, "hour": 3600, "hours": 3600}[unit]
    return float(n) * scale


def delay_quantiles(send_log: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate 50th, 90th and 99th percentile of the drawn pause per topic, impl and UTC hour.

    ``percentile_approx`` is a mergeable sketch, so the aggregation stays partial map-side and a
    hot group costs no more memory than any other. Its rank error is at most ``1 / accuracy``.
    """
    sends = distinct_sends(send_log)
    hour = F.timestamp_micros(F.floor(F.unix_micros("ts") / F.lit(3_600_000_000)) * F.lit(3_600_000_000))
    agg = sends.groupBy("topic", "impl", hour.alias("hour")).agg(
        F.count("*").alias("n"),
        F.percentile_approx("delay_us", [0.5, 0.9, 0.99], accuracy).alias("p"),
    )
    return agg.select(
        "topic",
        "impl",
        "hour",
        "n",
        F.col("p")[0].alias("p50"),
        F.col("p")[1].alias("p90"),
        F.col("p")[2].alias("p99"),
    )
