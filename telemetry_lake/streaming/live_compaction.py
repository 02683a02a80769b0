"""Compaction of a table that a streaming query keeps appending to, in place and in one atomic step.

Readers of such a table see the files in the sink's log, not those in its folders. So the merged files are written beside
the old ones, unseen, and then a new log lists them in place of those they replace. Spark starts reading at the newest
compact log, and only certain batch numbers have one. The compaction therefore takes the batch numbers up to the next of
these for itself, as batches without rows, in the log and in the query's checkpoint. The file that ends with that
number's compact log appears by one rename: before it readers see the old files, after it the new ones. The query goes on
with the number after it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from telemetry_lake.operators.sink_logs import live_entries
from telemetry_lake.session import copy_files, list_names, read_text, run_folder, write_text

TARGET_BYTES = 128 << 20


class OpenBatchError(RuntimeError):
    """The query has a batch that it didn't finish; it has to run again before its table can be compacted."""


def batch_numbers(spark: SparkSession, folder: str) -> list[int]:
    """Numbers of the batches logged in ``folder``, in order."""
    return sorted({int(n.removesuffix(".compact")) for n in list_names(spark, folder) if n.removesuffix(".compact").isdigit()})


def log_interval(compact: list[int], default: int) -> int:
    """Every how many batches a sink log with these compact logs has one, as Spark finds it from their names."""
    if not compact:
        return default
    if len(compact) > 1:
        return compact[-1] - compact[-2]
    first = compact[0] + 1
    return next((n for n in range(default, first // 2 + 1) if first % n == 0), first) if 2 * default < first else first


def live_files(spark: SparkSession, path: str) -> DataFrame:
    """The sink log's live entries, with the partition folder (``part``) of each file.

    Spark reads no files in a log folder, so this reads a copy.
    """
    copy = copy_files(spark, f"{path}/_spark_metadata", f"{run_folder(spark, 'sink-log')}/log")
    log = F.concat(F.lit(f"{path}/_spark_metadata/"), F.col("_metadata.file_name")).alias("path")
    lines = spark.read.text(copy).select(log, F.col("value").alias("line"))
    return live_entries(lines).withColumn("part", _partition("path"))


def _partition(file: str) -> F.Column:
    """The ``key=value`` folders that a file lies in."""
    return F.regexp_extract(file, r"((?:/[^/=]+=[^/]*)*)/[^/]*$", 1)


def _data_files(spark: SparkSession, path: str, first_key: str) -> DataFrame:
    """All files in the table's partition folders, whether listed or not, in the form of log entries."""
    found = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(f"{path}/{first_key}=*")
    return found.select(
        # Local paths have three slashes in sink logs.
        F.regexp_replace("_metadata.file_path", "^file:/(?!/)", "file:///").alias("path"),
        F.col("_metadata.file_size").alias("size"),
        F.lit(False).alias("isDir"),
        F.unix_millis("_metadata.file_modification_time").alias("modificationTime"),
        F.lit(1).alias("blockReplication"),
        F.lit(TARGET_BYTES).alias("blockSize"),
        F.lit("add").alias("action"),
    )


def compact_live_table(
    spark: SparkSession,
    path: str,
    checkpoint: str,
    schema,
    partition_by: tuple[str, ...] = ("date", "hour"),
    target_bytes: int = TARGET_BYTES,
) -> int:
    """Merge the small files of each partition of the Parquet table at ``path``; returns how many files were replaced.

    A partition is rewritten if files of ``target_bytes`` would be fewer than it has. The query that writes the table must be
    stopped, with its last batch finished. Replaced files stay in their folders for readers that still use them; they are no
    longer listed. If this breaks off, the table reads as before, and the query can simply be started again.
    """
    log = f"{path}/_spark_metadata"
    logged = batch_numbers(spark, log)
    last = logged[-1]
    if not batch_numbers(spark, f"{checkpoint}/offsets")[-1] == batch_numbers(spark, f"{checkpoint}/commits")[-1] == last:
        raise OpenBatchError(f"start the query of {checkpoint} again to finish its last batch, then compact")

    wanted = F.ceil(F.sum("size") / target_bytes).cast("int")
    live = live_files(spark, path)
    crowded = live.groupBy("part").agg(F.count("*").alias("files"), F.greatest(wanted, F.lit(1)).alias("wanted")).where("files > wanted")
    work = run_folder(spark, "live-compaction")
    crowded.write.parquet(f"{work}/crowded")
    crowded = spark.read.schema(crowded.schema).parquet(f"{work}/crowded")
    replaced = crowded.agg(F.sum("files")).first()[0]
    if not replaced:
        return 0

    before = _data_files(spark, path, partition_by[0]).select("path")
    before.write.parquet(f"{work}/before")
    rows = spark.read.schema(schema).parquet(path).select("*", _partition("_metadata.file_path").alias("part"))
    rows = rows.join(crowded, "part").withColumn("slot", F.pmod(F.monotonically_increasing_id(), "wanted"))
    merged = rows.repartition("part", "slot").drop("part", "slot", "files", "wanted")
    merged.write.mode("append").partitionBy(*partition_by).parquet(path)

    old = spark.read.schema(before.schema).parquet(f"{work}/before")
    new = _data_files(spark, path, partition_by[0]).join(old, "path", "left_anti")
    kept = live.join(crowded, "part", "left_anti").select("entry")
    entries = kept.union(new.select(F.to_json(F.struct(*new.columns))))

    compact = [n for n in logged if f"{n}.compact" in set(list_names(spark, log))]
    interval = log_interval(compact, int(spark.conf.get("spark.sql.streaming.fileSink.log.compactInterval", "10")))
    swap = (last + 1) // interval * interval + interval - 1
    offsets, commit = (read_text(spark, f"{checkpoint}/{kind}/{last}") for kind in ("offsets", "commits"))
    for batch in range(last + 1, swap + 1):
        write_text(spark, f"{checkpoint}/offsets/{batch}", [offsets])
        if batch < swap:
            write_text(spark, f"{log}/{batch}", ["v1"])
        else:
            # One line per file, as every reader of the table loads them too.
            write_text(spark, f"{log}/{batch}.compact", (line for part in (["v1"], (e[0] for e in entries.toLocalIterator())) for line in part))
        write_text(spark, f"{checkpoint}/commits/{batch}", [commit])
    return replaced
