"""Prepare a training corpus from raw documents, stage by stage.

Each stage takes the documents that the one before kept, and returns documents with the same columns; the last adds
the shard of each. Whoever runs the stages writes each result before the next stage reads it; ``run`` does so in the
session's shared folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from telemetry_lake.llm import decontamination, mixing, near_dedup, sharding, toxicity
from telemetry_lake.llm.tables import written
from telemetry_lake.session import read_table

#: Documents are near duplicates here from this many hundredths of shared shingles. Shorter and more minhash groups
#: than the operator's own find links of so little similarity: all but 1 in 70,000.
NEAR = {"percent": 80, "width": 5, "collection": 30}


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the toxicity classifier does not reject."""
    model = toxicity.train(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"))
    return toxicity.toxicity_scores(docs, model).filter("predicted = 0").select("row.*")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The document with the least doc_id of each group of near duplicates. Rows without doc_id stay.

    Rows that share a doc_id but not their text are different documents.
    """
    known = docs.filter("doc_id is not null").select(F.struct("*").alias("row"), "doc_id", F.xxhash64("doc_id", "text").alias("near_key"))
    groups = near_dedup.near_duplicates(known.select(F.col("near_key").alias("doc_id"), "row.text"), **NEAR)
    groups = groups.select(F.col("doc_id").alias("near_key"), "component_id").distinct()
    first = known.select("doc_id", "near_key").join(groups, "near_key").groupBy("component_id").agg(F.min(F.struct("doc_id", "near_key")).alias("first"))
    one = known.join(first.select("first.near_key"), "near_key", "left_semi").dropDuplicates(["near_key"])
    return one.select("row.*").union(docs.filter("doc_id is null"))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that hold no benchmark item, as it is or with other numbers, names or units."""
    leaks = decontamination.leaks(docs, read_table(spark, folder, "benchmark")).select(F.col("key").alias("leak")).distinct()
    return docs.join(leaks, F.xxhash64(docs.doc_id, docs.text) == leaks.leak, "left_anti")


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """A sample whose tokens approach the target shares of sources, languages and topics."""
    return mixing.sample_to_targets(docs).filter("sampled").select("row.*")


def shard(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents with ``shard`` and ``slot``, their place in it. These replace columns of the same names."""
    return sharding.assign_shards(docs.drop("shard", "slot")).select("row.*", "shard", "slot")


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("benchmark leaks", drop_benchmark_leaks),
    ("mixing", mix_sources),
    ("sharding", shard),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents in ``folder``."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
