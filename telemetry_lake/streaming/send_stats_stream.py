"""Send statistics kept up to date while the send log is read as a stream.

Rows may arrive in any time order and none is dropped as late. Instead of holding state for every send, a stream adds
new sends to a table partitioned by hour, and what depends on them is derived from that table. Statistics are
recomputed for the hours that a micro-batch touched and replace those hours, so a repeated micro-batch changes nothing.

The producers' own windows depend on the ones before. Each micro-batch goes on from the window that was open when its
first send of a series was made, and adds the windows from there on to a table, where they replace that series' earlier
ones. Sends that come in order touch the open window only; a late one renews the windows after it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from telemetry_lake.operators.flush_windows import US, windows_from
from telemetry_lake.operators.send_stats import aligned_send_stats, counting_rule, distinct_sends
from telemetry_lake.schemas import SEND_LOG
from telemetry_lake.session import path_exists
from telemetry_lake.sources.topics import stream_path


def send_log_stream(spark: SparkSession, path: str, options: dict | None = None) -> DataFrame:
    """The send log read as a file stream with its fixed schema."""
    reader = spark.readStream.schema(SEND_LOG)
    for k, v in (options or {}).items():
        reader = reader.option(k, str(v))
    return reader.parquet(stream_path(spark, path))


def _hour(ts: str):
    return F.floor(F.unix_seconds(ts) / 3600).alias("hour")


def _replace(df: DataFrame, path: str, *parts: str) -> None:
    """Write ``df``, replacing only the partitions it has rows for."""
    df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*parts).parquet(path)


def start_stream_stats(sends: DataFrame, rule: str, out: str, checkpoint: str, name: str, trigger: dict | None = None) -> StreamingQuery:
    """Start the checkpointed query that keeps the sends of a rule, and their 10-second statistics, under ``out``."""

    def take(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        _replace(batch.select("*", _hour("ts"), F.lit(batch_id).alias("batch")), f"{out}/sends", "hour", "batch")
        kept = spark.read.schema(f"{_ddl(batch)}, hour long, batch long").parquet(f"{out}/sends")
        touched = kept.where(F.col("batch") == batch_id).select("hour").distinct()
        stats = aligned_send_stats(distinct_sends(kept.join(touched, "hour", "left_semi")), rule)
        _replace(stats.select("*", _hour("window_start")).repartition("hour"), f"{out}/stats", "hour")

    wanted = sends.where(F.col("impl") == counting_rule(rule)["impl"])
    writer = wanted.writeStream.foreachBatch(take).option("checkpointLocation", checkpoint).queryName(name)
    return (writer.trigger(**trigger) if trigger else writer).start()


def _ddl(df: DataFrame) -> str:
    return ", ".join(f"{name} {kind}" for name, kind in df.dtypes)


def read_stream_stats(spark: SparkSession, out: str, rule: str) -> DataFrame:
    """The statistics that ``start_stream_stats`` keeps; none before its first rows."""
    like = aligned_send_stats(spark.createDataFrame([], SEND_LOG), rule)
    return spark.read.schema(like.schema).parquet(f"{out}/stats").select(like.columns)


COUNTS = ("window_start_us", "window_end_us", "last_us", "msg_count", "error_count", "dropped_count", "delay_sum")


def start_flush_windows(
    sends: DataFrame, rule: str, root: str, name: str, trigger: dict | None = None, interval_s: int = 10, gap_s: int = 60
) -> StreamingQuery:
    """Start the checkpointed query that keeps the producers' own windows under ``root``; a restart reads new sends only."""
    r = counting_rule(rule)
    series = F.struct(*r["keys"]).alias("series")

    def take(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        _replace(batch.select("*", _hour("ts"), F.lit(batch_id).alias("batch")), f"{root}/sends", "hour", "batch")
        kept = spark.read.schema(f"{_ddl(batch)}, hour long, batch long").parquet(f"{root}/sends")
        first = kept.where((F.col("batch") == batch_id) & r["counted"]).groupBy(series).agg(F.min(F.unix_micros("ts")).alias("first_us"))
        before = _windows_before(spark, root, rule, batch_id).select(series, "run_us", *COUNTS[:3])
        before = before.join(first, "series").where("window_start_us < first_us")
        at = before.groupBy("series").agg(F.max_by(F.struct("run_us", *COUNTS[:3]), "window_start_us").alias("at"))
        # A window that was still open goes on unless its run had ended by then.
        goes_on = F.col("at.window_end_us").isNotNull() | (F.col("at.last_us") >= F.col("first_us") - gap_s * US)
        resume = first.join(at, "series", "left").select(
            "series",
            F.when(goes_on, F.col("at.window_start_us")).otherwise(F.col("first_us")).alias("from_us"),
            F.when(goes_on, F.col("at.run_us")).otherwise(F.col("first_us")).alias("run_us"),
        )
        resume.write.mode("overwrite").parquet(f"{root}/resumed/batch={batch_id}")
        resume = spark.read.schema(resume.schema).parquet(f"{root}/resumed/batch={batch_id}")
        earliest = resume.agg(F.min("from_us")).first()[0]
        if earliest is not None:
            recent = kept.where((F.col("hour") >= earliest // (3600 * US)) & (F.col("batch") <= batch_id))
            windows_from(recent, resume, rule, interval_s, gap_s).write.mode("overwrite").parquet(f"{root}/windows/batch={batch_id}")

    wanted = sends.where(F.col("impl") == r["impl"])
    writer = wanted.writeStream.foreachBatch(take).option("checkpointLocation", f"{root}/checkpoint").queryName(name)
    return (writer.trigger(**trigger) if trigger else writer).start()


def _windows_before(spark: SparkSession, root: str, rule: str, batch_id: int | None = None) -> DataFrame:
    """The windows that count after all micro-batches before ``batch_id``, or after all."""
    keys = counting_rule(rule)["keys"]
    schema = ", ".join([*(f"{k} string" for k in keys), *(f"{c} long" for c in ("run_us", *COUNTS, "batch"))])
    if not path_exists(spark, f"{root}/windows"):
        return spark.createDataFrame([], schema).drop("batch")
    windows = spark.read.schema(schema).parquet(f"{root}/windows").withColumn("series", F.struct(*keys))
    if batch_id is not None:
        windows = windows.where(F.col("batch") < batch_id)
    # A micro-batch replaces all windows of a series from the first one that it wrote.
    firsts = windows.groupBy("series", "batch").agg(F.min("window_start_us").alias("first_us"))
    later = Window.partitionBy("series").orderBy(F.desc("batch")).rowsBetween(Window.unboundedPreceding, -1)
    replaced = firsts.select("series", "batch", F.min("first_us").over(later).alias("replaced_us"))
    current = windows.join(replaced, ["series", "batch"]).where("replaced_us is null or window_start_us < replaced_us")
    return current.drop("series", "batch", "replaced_us")


def read_flush_windows(spark: SparkSession, root: str, rule: str) -> DataFrame:
    """All windows, open ones included, that ``start_flush_windows`` keeps; see ``flush_windows.windows_of_runs``."""
    return _windows_before(spark, root, rule)
