"""Rewrite a landed, partitioned table into few large files per partition.

The compacted table is written as a new folder by one batch job, so readers of either table never
see a partition half-replaced and the streaming sink's own commit log is left untouched.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def compaction_plan(landed: DataFrame, partition_by=("date", "hour"), rows_per_file: int = 2_000_000) -> DataFrame:
    """Rows tagged with the output file they go to.

    Each partition gets ``ceil(rows / rows_per_file)`` files; rows are dealt to them by their place in the
    scan, so a partition holding a third of the table is split across tasks even if all its rows are equal.
    """
    keys = list(partition_by)
    sizes = landed.groupBy(*keys).agg(F.count("*").alias("_rows"))
    files = F.greatest(F.lit(1), F.ceil(F.col("_rows") / F.lit(rows_per_file))).cast("int")
    sizes = sizes.select(*[F.col(k).alias(f"_k_{k}") for k in keys], files.alias("_files"))
    # Null-safe keys keep the null partition (unparseable payload times) in the plan.
    cond = [F.col(k).eqNullSafe(F.col(f"_k_{k}")) for k in keys]
    placed = landed.withColumn("_place", F.monotonically_increasing_id())
    sized = placed.join(sizes, cond, "left").drop(*[f"_k_{k}" for k in keys])
    slot = F.pmod(F.col("_place"), F.coalesce(F.col("_files"), F.lit(1)))
    return sized.withColumn("_file", slot).drop("_files", "_place")


def compact_partitions(
    landed: DataFrame,
    dest: str,
    fmt: str = "parquet",
    partition_by=("date", "hour"),
    rows_per_file: int = 2_000_000,
) -> None:
    """Write ``landed`` to ``dest`` with about ``rows_per_file`` rows per file in each partition."""
    keys = list(partition_by)
    plan = compaction_plan(landed, keys, rows_per_file)
    (
        plan.repartition(*[F.col(k) for k in keys], F.col("_file"))
        .drop("_file")
        .write.mode("errorifexists")
        .partitionBy(*keys)
        .format(fmt)
        .save(dest)
    )
