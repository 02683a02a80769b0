"""Producer run logs: six-column statistics per topic and run.

Run logs may be written with no line breaks at all, so a file is one long line. Rows are still
recoverable because every field has a fixed shape (the last one exactly four decimals), so the
scanner finds rows by pattern instead of splitting lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from telemetry_lake.schemas import RUN_LOG_COLUMNS

HEADER = ",".join(RUN_LOG_COLUMNS)
RUN_LOG_FILE = r"/([^/]+)_run([0-9]+)_([0-9]{8})_([0-9]{6})\.csv$"
RUN_LOG_ROW = r"([0-9]+\.[0-9]{2}),([0-9]+\.[0-9]{2}),([0-9]+),([0-9]+),([0-9]+),([0-9]+\.[0-9]{4})"


def run_log_rows(files: DataFrame) -> DataFrame:
    """Rows of run-log files given as ``path, content``: topic, run and start time come from the
    file name, rows from the text after the header, numbered from 1 in file order."""
    logs = files.where(F.col("path").rlike(RUN_LOG_FILE) & F.col("content").isNotNull())
    ymd = F.regexp_extract("path", RUN_LOG_FILE, 3)
    hms = F.regexp_extract("path", RUN_LOG_FILE, 4)
    started = F.try_make_timestamp(
        F.substring(ymd, 1, 4).cast("int"),
        F.substring(ymd, 5, 2).cast("int"),
        F.substring(ymd, 7, 2).cast("int"),
        F.substring(hms, 1, 2).cast("int"),
        F.substring(hms, 3, 2).cast("int"),
        F.substring(hms, 5, 2).cast("decimal(16,6)"),
        F.lit("UTC"),
    )
    body = F.when(
        F.col("content").startswith(HEADER), F.expr(f"substring(content, {len(HEADER) + 1})")
    ).otherwise(F.col("content"))
    fields = [F.regexp_extract_all(body, F.lit(RUN_LOG_ROW), i) for i in range(1, 7)]
    parsed = logs.select(
        "path",
        F.regexp_extract("path", RUN_LOG_FILE, 1).alias("topic"),
        F.regexp_extract("path", RUN_LOG_FILE, 2).cast("long").alias("run_id"),
        started.alias("started"),
        F.posexplode(F.arrays_zip(*fields)).alias("pos", "r"),
    )
    zipped = parsed.select(
        "path", "topic", "run_id", "started", "pos", *[F.col("r").getField(str(i)).alias(f"f{i}") for i in range(6)]
    )
    cols = [f"f{i}" for i in range(6)]
    return zipped.select(
        "path",
        "topic",
        "run_id",
        "started",
        (F.col("pos") + 1).cast("int").alias("row_no"),
        F.col(cols[0]).cast("double").alias("elapsed_seconds"),
        F.col(cols[1]).cast("double").alias("rate"),
        F.col(cols[2]).cast("long").alias("msg_count"),
        F.col(cols[3]).cast("long").alias("error_count"),
        F.col(cols[4]).cast("long").alias("dropped_count"),
        F.col(cols[5]).cast("double").alias("avg_delay"),
    )


def run_log_scan(lake_files: DataFrame) -> DataFrame:
    """Run logs found in a lake listing (``path, modified, length, content``)."""
    return run_log_rows(lake_files.select("path", "content"))


def run_log_sink(windows: DataFrame, path: str) -> None:
    """Write statistics windows as CSV with header, one folder per topic and run.

    Runs are numbered from 1 per topic in start order; the run folder also carries the run's UTC
    start time. Seconds and rate have 2 decimals and the mean delay 4.
    """
    runs = windows.select("topic", "run_start").distinct()
    numbered = runs.withColumn("n", F.row_number().over(Window.partitionBy("topic").orderBy("run_start")))
    started = F.concat(
        F.regexp_replace(
            F.date_from_unix_date(F.floor(F.unix_micros("run_start") / 86_400_000_000).cast("int")).cast("string"), "-", ""
        ),
        F.lit("_"),
        F.lpad((F.floor(F.unix_micros("run_start") / 3_600_000_000) % 24).cast("string"), 2, "0"),
        F.lpad((F.floor(F.unix_micros("run_start") / 60_000_000) % 60).cast("string"), 2, "0"),
        F.lpad((F.floor(F.unix_micros("run_start") / 1_000_000) % 60).cast("string"), 2, "0"),
    )
    tagged = windows.join(numbered, ["topic", "run_start"]).withColumn(
        "run", F.concat(F.col("n").cast("string"), F.lit("_"), started)
    )
    rows = tagged.select(
        "topic",
        "run",
        F.format_string("%.2f", "elapsed_seconds").alias("elapsed_seconds"),
        F.format_string("%.2f", "rate").alias("rate"),
        "msg_count",
        "error_count",
        "dropped_count",
        F.format_string("%.4f", "avg_delay").alias("avg_delay"),
        "window_end",
    )
    (
        rows.repartition("topic", "run")
        .sortWithinPartitions("topic", "run", "window_end")
        .drop("window_end")
        .write.mode("append")
        .partitionBy("topic", "run")
        .option("header", True)
        .csv(path)
    )
