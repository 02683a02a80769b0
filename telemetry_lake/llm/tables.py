"""Intermediate tables and row keys shared by the corpus operators."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from telemetry_lake.session import run_folder


def written(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once to the session's shared folder and read it back.

    Later steps then neither repeat its work nor depend on the executors that did it.
    """
    path = f"{run_folder(df.sparkSession, 'corpus')}/{name}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def held_out(doc_id: str, folds: int, fold: int) -> Column:
    """Whether a row belongs to the held-out fold: crc32 of the id's text, modulo ``folds``. Null ids count as ''."""
    digits = F.coalesce(F.col(doc_id).cast("string"), F.lit(""))
    return F.crc32(F.encode(digits, "UTF-8")) % folds == fold


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, folds: int, fold: int, rows: int) -> pa.Table:
    """``text`` and ``label`` (0 or 1) of at most ``rows`` labelled documents outside the held-out fold.

    The sample is the same on every run: the ids with the smallest hashes. A document with contradicting labels
    counts as 1; labels other than 0 and 1 are ignored.
    """
    known = labels.select("doc_id", F.col(label).cast("int").alias("label"))
    known = known.filter(F.col("label").isin(0, 1) & F.col("doc_id").isNotNull() & ~held_out("doc_id", folds, fold))
    known = known.groupBy("doc_id").agg(F.max("label").alias("label")).orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows)
    return docs.select("doc_id", "text").join(F.broadcast(known), "doc_id").select("text", "label").limit(rows).toArrow()
