"""Producer statistics jobs over the send log and control log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from telemetry_lake.operators import flush_windows as fw
from telemetry_lake.operators import send_stats, settings
from telemetry_lake.operators.send_stats import CLIENT_RULE, TOPIC_RULE
from telemetry_lake.session import read_table, run_folder, table_path
from telemetry_lake.sources.run_logs import run_log_sink
from telemetry_lake.streaming import send_stats_stream

STAT_COLUMNS = ["window_start", "window_end", "msg_count", "error_count", "dropped_count", "rate", "error_rate", "avg_delay"]


def topic_send_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Aligned 10-second statistics per topic, first producer's counting rule."""
    return send_stats.topic_send_stats(read_table(spark, folder, "send_log"))


def client_send_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Aligned 10-second statistics per topic and client, second producer's counting rule."""
    return send_stats.client_send_stats(read_table(spark, folder, "send_log"))


def _streaming_stats(spark: SparkSession, folder: str, rule: str, name: str) -> DataFrame:
    root = run_folder(spark, name)
    q = send_stats_stream.start_stream_stats(
        send_stats_stream.send_log_stream(spark, table_path(folder, "send_log")),
        rule,
        f"{root}/table",
        f"{root}/checkpoint",
        name,
        trigger={"availableNow": True},
    )
    q.awaitTermination()
    return send_stats_stream.read_stream_stats(spark, f"{root}/table", rule)


def streaming_topic_send_stats(spark: SparkSession, folder: str) -> DataFrame:
    """The per-topic aligned statistics computed by a checkpointed streaming aggregation."""
    return _streaming_stats(spark, folder, TOPIC_RULE, "topic_send_stats_stream").select("topic", *STAT_COLUMNS)


def streaming_client_send_stats(spark: SparkSession, folder: str) -> DataFrame:
    """The per-client aligned statistics computed by a checkpointed streaming aggregation."""
    return _streaming_stats(spark, folder, CLIENT_RULE, "client_send_stats_stream").select(
        "topic", "client_id", *STAT_COLUMNS
    )


def _streamed_windows(spark: SparkSession, folder: str, rule: str, kept: str) -> DataFrame:
    """All windows after the sends that a stream over the send log has taken so far, in whatever order they came."""
    sends = send_stats_stream.send_log_stream(spark, table_path(folder, "send_log"))
    query = send_stats_stream.start_flush_windows(sends, rule, kept, f"{rule}_windows", {"availableNow": True})
    query.awaitTermination()
    return send_stats_stream.read_flush_windows(spark, kept, rule)


def _written(windows: DataFrame, path: str) -> DataFrame:
    """Windows written once for all that is derived from them."""
    windows.write.parquet(path)
    return windows.sparkSession.read.parquet(path)


def kpython_producer_stats_job(
    spark: SparkSession, folder: str, run_log_path: str | None = None, kept: str | None = None
) -> DataFrame:
    """The first producer's own statistics windows per topic, from the send log read as a stream.

    Also writes run-log CSV files (one folder per topic and run, with header; seconds and rate at 2 decimals, delay
    at 4) and the gauges of each closed window. ``kept`` names the folder of the stream's state: a later call with the
    same one reads only the sends that are new.
    """
    root = run_folder(spark, "topic-windows")
    windows = _written(_streamed_windows(spark, folder, TOPIC_RULE, kept or f"{root}/kept"), f"{root}/windows")
    windows = fw.closed_windows(windows, TOPIC_RULE)
    run_log_sink(windows, run_log_path or f"{root}/logs")
    stats_to_gauges(windows, "kpython").write.parquet(f"{root}/gauges")
    return windows.select("topic", "run_start", *STAT_COLUMNS[:2], "elapsed_seconds", *STAT_COLUMNS[2:])


def ckafka_producer_stats_job(
    spark: SparkSession, folder: str, gauge_path: str | None = None, kept: str | None = None
) -> DataFrame:
    """The second producer's own statistics windows per topic and client (accepted sends only), from the send log read
    as a stream. Also writes the gauges of each closed window, and the zeros set when a client stops. ``kept`` is as in
    ``kpython_producer_stats_job``."""
    root = run_folder(spark, "client-windows")
    windows = _written(_streamed_windows(spark, folder, CLIENT_RULE, kept or f"{root}/kept"), f"{root}/windows")
    closed = fw.closed_windows(windows, CLIENT_RULE)
    stats_to_gauges(closed, "ckafka").unionByName(stop_zeros(windows)).write.parquet(gauge_path or f"{root}/gauges")
    return closed.select("topic", "client_id", *STAT_COLUMNS)


GAUGES = [
    ("kafka_producer_message_rate", "rate"),
    ("kafka_producer_dropped_messages", "dropped_count"),
    ("kafka_producer_error_rate", "error_rate"),
    ("kafka_producer_avg_delay", "avg_delay"),
]
ZEROED_ON_STOP = ["kafka_producer_message_rate", "kafka_producer_error_rate", "kafka_producer_avg_delay"]


def stats_to_gauges(windows: DataFrame, impl: str) -> DataFrame:
    """Four gauge samples per closed window, stamped at the window's end."""
    client = F.col("client_id") if "client_id" in windows.columns else F.lit(None).cast("string")
    samples = windows.select(
        "topic",
        client.alias("client_id"),
        F.lit(impl).alias("impl"),
        F.col("window_end").alias("ts"),
        F.explode(
            F.array(*[F.struct(F.lit(m).alias("metric"), F.col(c).cast("double").alias("value")) for m, c in GAUGES])
        ).alias("g"),
    )
    return samples.select("g.metric", "topic", "client_id", "impl", "ts", "g.value")


def stop_zeros(windows: DataFrame) -> DataFrame:
    """The zeros that a second-producer client's gauges get when its run ends; dropped messages keep their value."""
    return fw.ends_of_runs(windows, CLIENT_RULE).select(
        F.explode(F.array(*[F.lit(m) for m in ZEROED_ON_STOP])).alias("metric"),
        "topic",
        "client_id",
        F.lit("ckafka").alias("impl"),
        F.col("run_end").alias("ts"),
        F.lit(0.0).alias("value"),
    )


def send_stats_gauges(spark: SparkSession, folder: str) -> DataFrame:
    """The gauge samples both producers export: per closed window, zeros when a second-producer
    client's run ends (never for dropped), and the per-topic rate setting after each write."""
    send_log, root = read_table(spark, folder, "send_log"), run_folder(spark, "gauges")
    topics, clients = (
        _written(fw.windows_of_runs(fw.producer_runs(send_log, rule), rule), f"{root}/{rule}") for rule in (TOPIC_RULE, CLIENT_RULE)
    )
    topic_g = stats_to_gauges(fw.closed_windows(topics, TOPIC_RULE), "kpython")
    client_g, ends = stats_to_gauges(fw.closed_windows(clients, CLIENT_RULE), "ckafka"), stop_zeros(clients)
    lam = settings.effective_settings(read_table(spark, folder, "control_log")).where(F.col("setting") == "lambda")
    lam = lam.select(
        F.lit("kafka_producer_lambda").alias("metric"),
        "topic",
        F.lit(None).cast("string").alias("client_id"),
        F.lit(None).cast("string").alias("impl"),
        "ts",
        "value",
    )
    return topic_g.unionByName(client_g).unionByName(ends).unionByName(lam)


def send_delay_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile pause per topic, impl and hour."""
    return send_stats.delay_quantiles(read_table(spark, folder, "send_log"))


def effective_settings(spark: SparkSession, folder: str) -> DataFrame:
    """The rate and producer-count setting in force after each control-file write."""
    return settings.effective_settings(read_table(spark, folder, "control_log"))


def sends_with_settings(spark: SparkSession, folder: str) -> DataFrame:
    """Each send with the rate and producer count in force for its topic when it was sent."""
    sends = send_stats.distinct_sends(read_table(spark, folder, "send_log")).select("seq", "topic", "ts")
    joined = settings.setting_in_effect(sends, read_table(spark, folder, "control_log"))
    return joined.select("seq", "topic", "ts", "lambda", F.col("producers").cast("long").alias("producers"))


def offered_vs_achieved_rate(spark: SparkSession, folder: str) -> DataFrame:
    """Per topic, impl and minute: sends, clients, achieved rate, lambda at the minute's start and
    the offered rate lambda x clients."""
    sends = send_stats.distinct_sends(read_table(spark, folder, "send_log"))
    minute = F.timestamp_micros(F.floor(F.unix_micros("ts") / F.lit(60_000_000)) * F.lit(60_000_000))
    per_minute = sends.groupBy("topic", "impl", minute.alias("minute")).agg(
        F.count("*").alias("sends"),
        F.count_distinct(F.coalesce(F.col("client_id"), F.lit("\u0000"))).alias("clients"),
    )
    with_lambda = settings.setting_in_effect(per_minute, read_table(spark, folder, "control_log"), ts="minute")
    return with_lambda.select(
        "topic",
        "impl",
        "minute",
        "sends",
        "clients",
        (F.col("sends") / 60.0).alias("achieved_rate"),
        "lambda",
        (F.col("lambda") * F.col("clients")).alias("offered_rate"),
    )


# Reference SQL (DuckDB) for the aligned statistics, batch and streaming alike.

TOPIC_SEND_STATS_SQL = """
WITH s AS (SELECT DISTINCT ON (seq) * FROM send_log ORDER BY seq),
k AS (
  SELECT topic, to_timestamp(floor(epoch_us(ts) / 10000000) * 10) AS window_start, status, delay_us
  FROM s WHERE impl = 'kpython'
)
SELECT topic, window_start, window_start + INTERVAL 10 SECOND AS window_end,
       count(*) AS msg_count,
       count(*) FILTER (WHERE status = 'rejected') AS error_count,
       count(*) FILTER (WHERE status = 'rejected') AS dropped_count,
       count(*) / 10.0 AS rate,
       count(*) FILTER (WHERE status = 'rejected') / 10.0 AS error_rate,
       avg(delay_us) / 1e6 AS avg_delay
FROM k GROUP BY topic, window_start
"""

CLIENT_SEND_STATS_SQL = """
WITH s AS (SELECT DISTINCT ON (seq) * FROM send_log ORDER BY seq),
k AS (
  SELECT topic, client_id, to_timestamp(floor(epoch_us(ts) / 10000000) * 10) AS window_start, status, delay_us
  FROM s WHERE impl = 'ckafka' AND status IN ('ok', 'failed')
)
SELECT topic, client_id, window_start, window_start + INTERVAL 10 SECOND AS window_end,
       count(*) AS msg_count,
       count(*) FILTER (WHERE status = 'failed') AS error_count,
       0 AS dropped_count,
       count(*) / 10.0 AS rate,
       count(*) FILTER (WHERE status = 'failed') / 10.0 AS error_rate,
       avg(delay_us) / 1e6 AS avg_delay
FROM k GROUP BY topic, client_id, window_start
"""
