"""Broker and coordinator metrics from JMX attribute readings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from telemetry_lake.operators import jmx
from telemetry_lake.operators.metrics import window_rates
from telemetry_lake.session import read_table

MESSAGES_IN = r"^kafka\.server<type=BrokerTopicMetrics, name=MessagesInPerSec, topic=(.+)><>Count$"
GC_COUNT = r"^java\.lang<type=GarbageCollector, name=(.+)><>CollectionCount$"
LOG_SIZE = r"^kafka\.log<type=Log, name=(Size|LogEndOffset), topic=(.+), partition=(.+)><>Value$"


def _beans(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "beans")


def _counter_series(beans: DataFrame, pattern: str, label: str) -> DataFrame:
    """Readings of one counter family: NaN skipped, repeated (instance, path, ts) merged keeping the greater."""
    rows = beans.where(F.col("path").rlike(pattern) & ~F.isnan("value"))
    merged = rows.groupBy("instance", "path", "ts").agg(F.max("value").alias("value"))
    return merged.withColumn(label, F.regexp_extract("path", pattern, 1))


def broker_message_counts(spark: SparkSession, folder: str) -> DataFrame:
    """The brokers' readings of their message counters: instance, topic, ts and value."""
    return _counter_series(_beans(spark, folder), MESSAGES_IN, "topic").select("instance", "topic", "ts", "value")


def broker_topic_message_rate(spark: SparkSession, folder: str, window_s: int = 300) -> DataFrame:
    """Messages in per second per broker and topic, per five-minute window."""
    return window_rates(broker_message_counts(spark, folder), ["instance", "topic"], window_s).select("window_start", "instance", "topic", "rate")


def broker_gc_rate(spark: SparkSession, folder: str, window_s: int = 300) -> DataFrame:
    """Garbage collections per second per instance and collector, per five-minute window."""
    series = _counter_series(_beans(spark, folder), GC_COUNT, "collector")
    return window_rates(series, ["instance", "collector"], window_s).select(
        "window_start", "instance", "collector", "rate"
    )


def broker_partition_sizes(spark: SparkSession, folder: str) -> DataFrame:
    """Latest log size and log end offset per instance, topic and partition."""
    beans = _beans(spark, folder).where(F.col("path").rlike(LOG_SIZE) & ~F.isnan("value"))
    keyed = beans.select(
        "instance",
        F.regexp_extract("path", LOG_SIZE, 2).alias("topic"),
        F.regexp_extract("path", LOG_SIZE, 3).try_cast("int").alias("partition"),
        F.regexp_extract("path", LOG_SIZE, 1).alias("name"),
        F.struct(F.col("ts").alias("ts"), F.col("value").alias("value")).alias("r"),
    ).where(F.col("partition").isNotNull())
    latest = keyed.groupBy("instance", "topic", "partition").agg(
        F.max(F.when(F.col("name") == "Size", F.col("r"))).alias("size"),
        F.max(F.when(F.col("name") == "LogEndOffset", F.col("r"))).alias("end"),
    )
    return latest.select(
        "instance",
        "topic",
        "partition",
        F.col("size.value").alias("size_bytes"),
        F.col("end.value").alias("log_end_offset"),
        F.greatest(F.col("size.ts"), F.col("end.ts")).alias("as_of"),
    )


def jmx_exporter_job(spark: SparkSession, folder: str) -> DataFrame:
    """JMX readings rewritten into named, labelled samples with the exporters' ordered rules."""
    return jmx.jmx_samples(_beans(spark, folder), read_table(spark, folder, "targets"))


# Reference SQL (DuckDB) for the broker queries above.

def _counter_rate_sql(pattern: str, label: str) -> str:
    return f"""
WITH b AS (
  SELECT instance, regexp_extract(path, '{pattern}', 1) AS {label}, ts, max(value) AS value
  FROM beans WHERE regexp_matches(path, '{pattern}') AND lower(CAST(value AS VARCHAR)) <> 'nan'
  GROUP BY instance, path, ts
), w AS (SELECT *, floor(epoch_us(ts) / 300000000) AS wi FROM b),
p AS (
  SELECT instance, {label}, wi,
         CASE WHEN value < lag(value) OVER s THEN value ELSE value - lag(value) OVER s END AS inc,
         (epoch_us(ts) - lag(epoch_us(ts)) OVER s) / 1e6 AS el
  FROM w WINDOW s AS (PARTITION BY instance, {label}, wi ORDER BY ts)
)
SELECT to_timestamp(wi * 300) AS window_start, instance, {label}, sum(inc) / sum(el) AS rate
FROM p GROUP BY wi, instance, {label} HAVING count(*) >= 2
"""


BROKER_TOPIC_MESSAGE_RATE_SQL = _counter_rate_sql(MESSAGES_IN, "topic")
BROKER_GC_RATE_SQL = _counter_rate_sql(GC_COUNT, "collector")

BROKER_PARTITION_SIZES_SQL = f"""
WITH b AS (
  SELECT instance, regexp_extract(path, '{LOG_SIZE}', 2) AS topic,
         TRY_CAST(regexp_extract(path, '{LOG_SIZE}', 3) AS INTEGER) AS "partition",
         regexp_extract(path, '{LOG_SIZE}', 1) AS name, ts, value
  FROM beans WHERE regexp_matches(path, '{LOG_SIZE}') AND lower(CAST(value AS VARCHAR)) <> 'nan'
), latest AS (
  SELECT instance, topic, "partition", name, max(ts) AS ts FROM b GROUP BY ALL
), v AS (
  SELECT b.instance, b.topic, b."partition", b.name, b.ts, max(b.value) AS value
  FROM b JOIN latest l USING (instance, topic, "partition", name, ts) GROUP BY ALL
)
SELECT instance, topic, "partition",
       max(value) FILTER (WHERE name = 'Size') AS size_bytes,
       max(value) FILTER (WHERE name = 'LogEndOffset') AS log_end_offset,
       max(ts) AS as_of
FROM v WHERE "partition" IS NOT NULL GROUP BY instance, topic, "partition"
"""
