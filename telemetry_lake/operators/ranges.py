"""As-of and range joins, expressed as equi-joins on time buckets.

Spark has no native range join. Joining on the key alone would pair every point with every range
of that key, so each range is exploded into the fixed-size time buckets it overlaps and points
join on ``(key, bucket)`` followed by the exact range test. Each point meets only the few ranges
of its own bucket, whatever the key's size, and Spark picks broadcast or sort-merge by size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

HOUR_US = 3_600_000_000


def validity_ranges(changes: DataFrame, keys: list[str], ts: str = "ts") -> DataFrame:
    """Turn change points into ranges ``[from_us, to_us)``; the last range per key stays open (null)."""
    w = Window.partitionBy(*keys).orderBy(ts)
    return changes.withColumn("from_us", F.unix_micros(ts)).withColumn(
        "to_us", F.lead(F.unix_micros(ts)).over(w)
    )


def range_join(
    points: DataFrame,
    ranges: DataFrame,
    keys: list[str],
    point_us: str,
    bucket_us: int = HOUR_US,
    how: str = "left",
) -> DataFrame:
    """Attach to each point the range of its key with ``from_us <= point < to_us`` (null ``to_us``
    never ends). Ranges must not overlap within a key, so each key has one open range at most; it is
    joined on the key alone, and all others through their buckets."""
    payload = [c for c in ranges.columns if c not in keys]
    ranges = ranges.select(*[F.col(k).alias(f"_key_{k}") for k in keys], F.struct(*payload).alias("_range"))
    same_key = [points[k] == F.col(f"_key_{k}") for k in keys]
    closed = ranges.where("_range.to_us > _range.from_us").withColumn(
        "_range_bucket",
        F.explode(
            F.sequence(
                F.floor(F.col("_range.from_us") / F.lit(bucket_us)),
                F.floor((F.col("_range.to_us") - 1) / F.lit(bucket_us)),
            )
        ),
    )
    inside = [
        F.floor(points[point_us] / F.lit(bucket_us)) == F.col("_range_bucket"),
        points[point_us] >= F.col("_range.from_us"),
        points[point_us] < F.col("_range.to_us"),
    ]
    joined = points.join(closed, same_key + inside, "left").select(*points.columns, F.col("_range").alias("_closed"))
    open_ended = ranges.where("_range.to_us is null")
    after = [joined[k] == open_ended[f"_key_{k}"] for k in keys] + [joined[point_us] >= F.col("_range.from_us")]
    joined = joined.join(open_ended, after, "left").withColumn("_range", F.coalesce("_closed", "_range"))
    if how == "inner":
        joined = joined.where("_range is not null")
    return joined.select(*points.columns, *[F.col(f"_range.{c}").alias(c) for c in payload])


def spans_of_points(
    points: DataFrame, spans: DataFrame, point_us: str, bucket_us: int = HOUR_US, keys: tuple[str, ...] = ()
) -> DataFrame:
    """Each point once for every span ``[from_us, to_us)`` of equal ``keys`` that holds it; spans may overlap. Spans without an end hold nothing."""
    bucket = F.sequence(F.floor(F.col("from_us") / F.lit(bucket_us)), F.floor((F.col("to_us") - 1) / F.lit(bucket_us)))
    cut = spans.where("to_us > from_us").withColumn("_bucket", F.explode(bucket))
    placed = points.withColumn("_bucket", F.floor(F.col(point_us) / F.lit(bucket_us)))
    inside = (F.col(point_us) >= F.col("from_us")) & (F.col(point_us) < F.col("to_us"))
    return placed.join(cut, [*keys, "_bucket"]).where(inside).drop("_bucket")


def ordered_range_join(points: DataFrame, ranges: DataFrame, keys: list[str], at: str, block: int) -> DataFrame:
    """What ``range_join`` does, for ranges as many as the points: both are put in order and each point takes the last range before it.

    Ranges must have an end and must not overlap within a key. Each ``block`` of positions of a key is ordered on its own.
    """
    payload = [c for c in ranges.columns if c not in keys]
    blocks = F.sequence(F.floor(F.col("from_us") / F.lit(block)), F.floor((F.col("to_us") - 1) / F.lit(block)))
    opened = ranges.where("to_us > from_us").select(*keys, F.struct(*payload).alias("_range"), F.explode(blocks).alias("_block"))
    opened = opened.withColumn("_at", F.greatest("_range.from_us", F.col("_block") * block))
    placed = points.select(*keys, F.struct(*points.columns).alias("_point"), F.floor(F.col(at) / F.lit(block)).alias("_block"), F.col(at).alias("_at"))
    both = placed.unionByName(opened, allowMissingColumns=True)
    before = Window.partitionBy(*keys, "_block").orderBy("_at", F.col("_point").isNotNull())
    last = F.last("_range", ignorenulls=True).over(before.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    found = both.withColumn("_range", last).where("_point is not null")
    held = F.when(F.col("_at") < F.col("_range.to_us"), F.col("_range"))
    return found.select("_point.*", held.alias("_range")).select(*points.columns, *[F.col(f"_range.{c}").alias(c) for c in payload])
