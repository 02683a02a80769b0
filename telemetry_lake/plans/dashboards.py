"""Dashboard panels and metric analytics over the stored samples.

Each panel is one lazy plan: attach target labels, select series, read them on the 10-second grid,
then sum or reduce by labels.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from telemetry_lake.operators import metrics as m
from telemetry_lake.operators import jmx, series_stats
from telemetry_lake.session import read_table, run_folder
from telemetry_lake.sources.exposition import metrics_text_export, metrics_text_scan

MESSAGE_RATE = "kafka_producer_message_rate"
ERROR_RATE = "kafka_producer_error_rate"
PRODUCER_GAUGES = [
    "kafka_producer_message_rate",
    "kafka_producer_error_rate",
    "kafka_producer_avg_delay",
    "kafka_producer_dropped_messages",
    "kafka_producer_lambda",
]
SENT_TOTAL = "kafka_producer_messages_sent_total"
SEND_DELAY = "kafka_producer_send_delay_seconds"


def _samples(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "samples")


def _labelled(spark: SparkSession, folder: str, metric: str | None = None) -> DataFrame:
    samples = _samples(spark, folder)
    if metric:
        samples = samples.where(F.col("metric") == metric)
    return m.attach_target_labels(samples, read_table(spark, folder, "targets"))


def labelled_samples(spark: SparkSession, folder: str) -> DataFrame:
    """Every sample with its scrape target's job and static labels (the sample's own labels win)."""
    return _labelled(spark, folder)


def gauge_grid(spark: SparkSession, folder: str) -> DataFrame:
    """Each producer gauge series read on the 10-second grid, holding values up to five minutes."""
    grid = m.sample_gauges(_samples(spark, folder).where(F.col("metric").isin(PRODUCER_GAUGES)))
    return grid.select("metric", m.series_text("labels").alias("series"), "ts", "value")


def gauge_breakdown(spark: SparkSession, folder: str) -> DataFrame:
    """Mean message rate across series by topic on the grid."""
    grid = m.sample_gauges(_samples(spark, folder).where(F.col("metric") == MESSAGE_RATE))
    return grid.groupBy("ts", m.label("topic").alias("topic")).agg(
        F.avg("value").alias("value"), F.count("*").alias("series")
    )


def target_up_breakdown(spark: SparkSession, folder: str) -> DataFrame:
    """Worst ``up`` status per job on the grid (smaller value kept on equal times)."""
    grid = m.sample_gauges(_samples(spark, folder).where(F.col("metric") == "up"), tie="min")
    return grid.groupBy("ts", m.label("job").alias("job")).agg(F.min("value").alias("value"), F.count("*").alias("series"))


def _panel_rows(grid: DataFrame) -> DataFrame:
    return grid.select(
        m.label("topic").alias("topic"),
        m.label("impl").alias("impl"),
        m.label("client_id").alias("client_id"),
        m.series_text("labels").alias("series"),
        "ts",
        "value",
        m.legend_format("{{client_id}}").alias("legend"),
    )


def per_producer_rate_panel(spark: SparkSession, folder: str) -> DataFrame:
    """Each message-rate series on the grid, named by its client."""
    return _panel_rows(m.sample_gauges(_labelled(spark, folder, MESSAGE_RATE)))


def client_error_panel(spark: SparkSession, folder: str, impl_pattern: str = ".*") -> DataFrame:
    """Each client's error-rate series on the grid, restricted to implementations matching a pattern."""
    labelled = m.select_series(_labelled(spark, folder, ERROR_RATE), ERROR_RATE, matches={"impl": impl_pattern})
    return _panel_rows(m.sample_gauges(labelled))


def dual_stack_dashboard(spark: SparkSession, folder: str) -> DataFrame:
    """Message rate summed by topic and implementation on the grid."""
    summed = m.sum_by(m.sample_gauges(_labelled(spark, folder, MESSAGE_RATE)), ["topic", "impl"])
    return summed.select(
        "topic", "impl", "ts", "value", "series", F.concat("topic", F.lit(" "), "impl").alias("legend")
    )


def impl_comparison_panel(spark: SparkSession, folder: str) -> DataFrame:
    """Total message rate per implementation on the grid."""
    summed = m.sum_by(m.sample_gauges(_labelled(spark, folder, MESSAGE_RATE)), ["impl"])
    return summed.select("impl", "ts", "value", F.col("impl").alias("legend"))


def topic_rate_panel(spark: SparkSession, folder: str) -> DataFrame:
    """Message rate of all producer series summed by topic on the grid."""
    summed = m.sum_by(m.sample_gauges(_samples(spark, folder).where(F.col("metric") == MESSAGE_RATE)), ["topic"])
    return summed.select("topic", "ts", "value", "series", F.col("topic").alias("legend"))


def dashboard_label_values(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct non-empty values of the topic, impl and instance labels of the message-rate metric."""
    return m.label_values(_labelled(spark, folder, MESSAGE_RATE), ["topic", "impl", "instance"])


def recent_samples_window(spark: SparkSession, folder: str, end=None, span_s: int = 15 * 60) -> DataFrame:
    """The samples of the trailing 15 minutes before ``end`` (default: the newest sample time)."""
    return m.time_range(_samples(spark, folder), end, span_s)


def counter_rate(spark: SparkSession, folder: str) -> DataFrame:
    """Per-second increase of the sent-message counter per five-minute window, summed by topic."""
    return m.counter_rate(_samples(spark, folder), SENT_TOTAL)


def summary_mean(spark: SparkSession, folder: str) -> DataFrame:
    """Mean send delay per topic and five-minute window: rate of the sum over rate of the count."""
    return m.summary_mean(_samples(spark, folder), SEND_DELAY)


def histogram_heatmap(spark: SparkSession, folder: str) -> DataFrame:
    """Send-delay rate per histogram bucket range and five-minute window."""
    return m.histogram_heatmap(_samples(spark, folder), SEND_DELAY)


def histogram_quantile(spark: SparkSession, folder: str) -> DataFrame:
    """Median, 90th and 99th percentile send delay per five-minute window."""
    return m.histogram_quantile(_samples(spark, folder), SEND_DELAY)


def rank_series(spark: SparkSession, folder: str) -> DataFrame:
    """Message-rate series ordered by variability, most variable first."""
    return series_stats.rank_series(_samples(spark, folder), MESSAGE_RATE)


def reduce_series(spark: SparkSession, folder: str) -> DataFrame:
    """Minimum, maximum, mean, current and total per message-rate series."""
    return series_stats.reduce_series(_samples(spark, folder), MESSAGE_RATE)


def share_of_total(spark: SparkSession, folder: str, threshold: float = 0.0) -> DataFrame:
    """Each message-rate series' current value as a share of the total, small shares merged."""
    return series_stats.share_of_total(_samples(spark, folder), MESSAGE_RATE, threshold)


def outlier_series(spark: SparkSession, folder: str) -> DataFrame:
    """Message-rate series ordered by how far their level lies from the other series."""
    return series_stats.outlier_series(_samples(spark, folder), MESSAGE_RATE)


def scrape_body_samples(spark: SparkSession, folder: str) -> DataFrame:
    """One metric sample per sample line of the archived scrape bodies."""
    return metrics_text_scan(read_table(spark, folder, "scrapes"))


def metric_store_job(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Merge the scraped series of the producers and the brokers' and coordinators' readings into one table of samples.

    It is written as ``<root>/samples.parquet``, so panels read it when they are given ``root`` as their folder. Rows are sorted
    by metric within files, so a panel skips most of them.
    """
    root = root or run_folder(spark, "metric-store")
    targets = read_table(spark, folder, "targets")
    scraped = m.attach_scrape_labels(metrics_text_scan(read_table(spark, folder, "scrapes")), targets)
    columns = ["metric", "labels", "ts", "value"]
    store = m.merge_series(scraped.select(columns), jmx.jmx_samples(read_table(spark, folder, "beans"), targets).select(columns))
    store.sortWithinPartitions("metric", "ts").write.parquet(f"{root}/samples.parquet")
    return _samples(spark, root)


def gauge_text_export(spark: SparkSession, folder: str, path: str | None = None) -> DataFrame:
    """The latest value of every stored series as one exposition line, also written as text."""
    lines = metrics_text_export(_samples(spark, folder))
    dest = path or f"{run_folder(spark, 'exposition')}/metrics"
    lines.select("line").write.mode("overwrite").text(dest)
    return lines


# Reference SQL (DuckDB) for panels and analytics that SQL states exactly.

_SERIES_KEY = "list_sort(map_entries(labels))"


def _label_sql(name: str, labels: str = "labels") -> str:
    return f"coalesce(list_extract(map_extract({labels}, '{name}'), 1), '')"


# Series text: labels sorted by name as name=value joined by ','.
_SERIES_TEXT = "array_to_string(list_transform(list_sort(map_entries(labels)), lambda e: e.key || '=' || e.value), ',')"


def _grid_sql(source: str, pick: str = "max") -> str:
    """Each series read on the 10-second grid from ``source`` (metric, labels, ts, value)."""
    return f"""
WITH d AS (
  SELECT metric, {_SERIES_KEY} AS k, any_value(labels) AS labels, ts, {pick}(value) AS value
  FROM ({source}) WHERE lower(CAST(value AS VARCHAR)) <> 'nan' GROUP BY metric, k, ts
), n AS (
  SELECT *, epoch_us(ts) AS t, lead(epoch_us(ts)) OVER (PARTITION BY metric, k ORDER BY ts) AS nt FROM d
), r AS (
  SELECT *, least(coalesce(nt, t + 300000000), t + 300000000) AS until FROM n
)
SELECT metric, labels, k, make_timestamp(g) AS ts, value
FROM (SELECT *, unnest(generate_series(CAST(ceil(t / 10000000) * 10000000 AS BIGINT),
                                       CAST(floor((until - 1) / 10000000) * 10000000 AS BIGINT),
                                       10000000)) AS g FROM r)
"""


GAUGE_GRID_SQL = f"""
WITH g AS ({_grid_sql("SELECT * FROM samples WHERE metric IN ('kafka_producer_message_rate', 'kafka_producer_error_rate', 'kafka_producer_avg_delay', 'kafka_producer_dropped_messages', 'kafka_producer_lambda')")})
SELECT metric, {_SERIES_TEXT} AS series, ts, value FROM g
"""

TOPIC_RATE_PANEL_SQL = f"""
WITH g AS ({_grid_sql("SELECT * FROM samples WHERE metric = 'kafka_producer_message_rate'")})
SELECT {_label_sql('topic')} AS topic, ts, sum(value) AS value, count(*) AS series, {_label_sql('topic')} AS legend
FROM g GROUP BY ALL
"""

GAUGE_BREAKDOWN_SQL = f"""
WITH g AS ({_grid_sql("SELECT * FROM samples WHERE metric = 'kafka_producer_message_rate'")})
SELECT ts, {_label_sql('topic')} AS topic, avg(value) AS value, count(*) AS series FROM g GROUP BY ALL
"""

TARGET_UP_BREAKDOWN_SQL = f"""
WITH g AS ({_grid_sql("SELECT * FROM samples WHERE metric = 'up'", "min")})
SELECT ts, {_label_sql('job')} AS job, min(value) AS value, count(*) AS series FROM g GROUP BY ALL
"""

# Samples with target labels attached: job and static labels only for names the sample lacks.
LABELLED_SAMPLES_SQL = f"""
WITH t AS (
  SELECT instance, arg_min(job, job) AS job, arg_min(labels, job) AS tl FROM targets GROUP BY instance
)
SELECT s.metric,
       CASE WHEN t.instance IS NULL THEN s.labels ELSE map_from_entries(list_concat(
         map_entries(s.labels),
         list_filter(list_concat([{{'key': 'job', 'value': t.job}}],
                                 list_filter(map_entries(t.tl), lambda e: e.key <> 'job')),
                     lambda e: NOT list_contains(map_keys(s.labels), e.key)))) END AS labels,
       s.ts, s.value
FROM samples s LEFT JOIN t ON {_label_sql('instance', 's.labels')} = t.instance
"""

DUAL_STACK_DASHBOARD_SQL = f"""
WITH g AS ({_grid_sql("SELECT * FROM (" + LABELLED_SAMPLES_SQL + ") WHERE metric = 'kafka_producer_message_rate'")})
SELECT {_label_sql('topic')} AS topic, {_label_sql('impl')} AS impl, ts, sum(value) AS value, count(*) AS series,
       {_label_sql('topic')} || ' ' || {_label_sql('impl')} AS legend
FROM g GROUP BY ALL
"""

REDUCE_SERIES_SQL = f"""
WITH d AS (
  SELECT {_SERIES_KEY} AS k, any_value({_SERIES_TEXT}) AS series, ts, max(value) AS value
  FROM samples WHERE metric = 'kafka_producer_message_rate' AND lower(CAST(value AS VARCHAR)) <> 'nan' GROUP BY k, ts
)
SELECT any_value(series) AS series, count(*) AS n, min(value) AS min, max(value) AS max, avg(value) AS avg,
       arg_max(value, ts) AS current, sum(value) AS total
FROM d GROUP BY k
"""

COUNTER_RATE_SQL = f"""
WITH d AS (
  SELECT {_SERIES_KEY} AS k, any_value(labels) AS labels, ts, max(value) AS value
  FROM samples WHERE metric = 'kafka_producer_messages_sent_total' AND lower(CAST(value AS VARCHAR)) <> 'nan' GROUP BY k, ts
), w AS (SELECT *, floor(epoch_us(ts) / 300000000) AS wi FROM d),
p AS (
  SELECT k, labels, wi,
         CASE WHEN value < lag(value) OVER s THEN value ELSE value - lag(value) OVER s END AS inc,
         (epoch_us(ts) - lag(epoch_us(ts)) OVER s) / 1e6 AS el
  FROM w WINDOW s AS (PARTITION BY k, wi ORDER BY ts)
), r AS (
  SELECT k, any_value(labels) AS labels, wi, sum(inc) / sum(el) AS rate FROM p GROUP BY k, wi HAVING count(*) >= 2
)
SELECT to_timestamp(wi * 300) AS window_start, {_label_sql('topic')} AS topic, sum(rate) AS rate, count(*) AS series
FROM r GROUP BY ALL
"""
