"""The commit logs that streaming file sinks keep: which files readers see, and where log and folder disagree.

A sink's ``_spark_metadata`` folder holds a log per micro-batch, named by its number, and now and then a ``.compact`` log that
repeats all entries so far. Each log has a version line and then one JSON object per file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LOG_FILE = r"^(?s)(.*)/_spark_metadata/([0-9]+)(\.compact)?$"

ENTRY = "path string, size bigint, action string"


def live_entries(lines: DataFrame) -> DataFrame:
    """``sink, path, size, entry`` of the files that readers of each sink see; ``entry`` is the log's own line.

    ``lines`` has the ``path`` of a log and one ``line`` of it. The newest compact log counts, with all later ones. Lines that
    are no complete entry are skipped, and files that any of these logs deletes are gone.
    """
    logs = lines.where(F.col("path").rlike(LOG_FILE)).select(
        F.regexp_extract("path", LOG_FILE, 1).alias("sink"),
        F.regexp_extract("path", LOG_FILE, 2).cast("decimal(38,0)").alias("n"),
        (F.regexp_extract("path", LOG_FILE, 3) != "").alias("compact"),
        "line",
    )
    newest = logs.where("compact").groupBy("sink").agg(F.max("n").alias("from_n"))
    counted = logs.join(newest, "sink", "left").where("from_n is null or n > from_n or (n = from_n and compact)")
    entries = counted.where(F.ltrim("line").startswith("{")).select(
        "sink", F.from_json("line", ENTRY).alias("e"), F.col("line").alias("entry")
    )
    entries = entries.select("sink", "e.*", "entry").dropna(subset=["path", "size", "action"])
    deleted = entries.where("action = 'delete'").select("sink", "path").distinct()
    return entries.where("action <> 'delete'").join(deleted, ["sink", "path"], "left_anti").drop("action")


def log_problems(files: DataFrame) -> DataFrame:
    """Files of each sink that its log and the listing ``files`` (``path, length, content``) disagree on.

    ``unlisted``: a data file that readers don't see. ``missing``: a file that readers expect but that is gone.
    ``wrong_size``: present, with a length that no entry gives.
    """
    logs = files.where(F.col("path").rlike(LOG_FILE))
    live = live_entries(logs.select("path", F.explode(F.split("content", "\n")).alias("line")))
    live = live.groupBy("sink", "path").agg(F.collect_set("size").alias("sizes"))
    sinks = logs.select(F.regexp_extract("path", LOG_FILE, 1).alias("sink")).distinct()

    # A sink's own path may hold a date= folder, so each folder above one is looked up.
    name = F.substring_index("path", "/", -1)
    parts = F.split("path", "/date=")
    above = F.transform(F.sequence(F.lit(1), F.size(parts) - 1), lambda k: F.array_join(F.slice(parts, 1, k), "/date="))
    data = files.where(F.col("path").contains("/date=") & ~name.startswith(".") & ~name.startswith("_"))
    data = data.select(F.explode(above).alias("sink"), "path", "length").join(sinks, "sink")

    unlisted = data.join(live, ["sink", "path"], "left_anti").select("sink", "path", F.lit("unlisted").alias("problem"), "length")
    found = live.join(files.select("path", "length", F.lit(True).alias("there")), "path", "left")
    problem = F.when(F.col("there").isNull(), "missing").when(~F.array_contains("sizes", F.coalesce("length", F.lit(-1))), "wrong_size")
    return found.select("sink", "path", problem.alias("problem"), "length").where("problem is not null").unionByName(unlisted)
